"""Phrases whose words go together more often than apart, found with FM-indexes.

Texts are cut into shards of one language.  Each shard is stored as the
Burrows-Wheeler transform of its words, from which every phrase comes out as
an interval of suffixes in order: the interval of "a b c" is what word "a" cuts
out of the interval of "b c" on its left, and lies within that of "a b", which
it extends on the right.  So all phrases up to a length are listed with their
counts in as many steps as they have words.

Counts of all shards are summed by phrase.  For that, a phrase travels as a
hash; only phrases that are frequent over all shards return to one of their
shards, which spells them out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.exchange import cut, from_bytes, to_bytes
from cartlens.llm.hashing import blocks, mix, text_bytes, word_hashes
from cartlens.session import ensure_checkpoint_dir

#: Bytes of text of a shard, at most but for longer texts, and words whose phrases are summed in one task, about.
SHARD_BYTES = 6 << 20
BUCKET_WORDS = 1_000_000
#: Parts that a language is ranked in first.
RANKED_PARTS = 64

INDEX_TYPE = "shard string, lang string, n_words long, words binary, transform binary"
_INDEX = pa.schema([("shard", pa.string()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.binary()), ("transform", pa.binary())])
COUNTS_TYPE = "bucket int, shard string, phrases binary, counts binary"
_COUNTS = pa.schema([("bucket", pa.int32()), ("shard", pa.string()), ("phrases", pa.binary()), ("counts", pa.binary())])
_SPELLED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])

# Space and tab part words; these characters end a piece of text, which no phrase crosses.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = 1
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of texts, A-Z as a-z, and the texts as word numbers from 1, with a 0 after each piece."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    kinds = _KINDS[data]
    solid, ends = kinds == 0, kinds == 2
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0]
    first[rows], ends[rows] = solid[rows], True
    piece = np.cumsum(ends, dtype=np.int32)[first]
    letters, starts = data[solid], np.flatnonzero(first[solid]).astype(np.int32)
    offsets = np.append(starts, np.int32(len(letters)))
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    breaks = np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
    numbers = np.zeros(len(starts) + (int(breaks[-1]) + 1 if len(starts) else 0), np.int64)
    numbers[np.arange(len(starts)) + breaks] = words.indices.to_numpy() + 1
    return words.dictionary, numbers


def transform(numbers: np.ndarray) -> np.ndarray:
    """The Burrows-Wheeler transform: the number before each suffix, in the order of the suffixes.

    Suffixes are ordered by twice as many words in every step.  Each 0 differs
    from all others, so no comparison goes beyond a piece.
    """
    gap = numbers == 0
    rank = np.where(gap, np.cumsum(gap), gap.sum() + numbers)
    key = rank * (rank.max(initial=0) + 1) + np.roll(rank, -1)
    at, depth, n = np.arange(len(numbers)), 2, len(numbers)
    order = np.zeros(n, np.int64)
    suffixes = at
    while len(at):
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        order[at] = suffixes
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[suffixes] = at[np.maximum.accumulate(np.where(new[:-1], np.arange(len(at)), 0))]
        tied = ~(new[:-1] & new[1:])
        at, suffixes = at[tied], suffixes[tied]
        key = rank[suffixes] * n + rank[(suffixes + depth) % n]
        depth *= 2
    return numbers[order - 1]


def intervals(before: np.ndarray, max_words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases of each length up to ``max_words``: their first word, the number of the phrase that follows it, and their count."""
    later = np.argsort(before, kind="stable")  # where the suffix without its first word is
    first, rest, found = before[later], np.zeros(len(before), np.int64), []
    for _ in range(max_words):
        rows = np.flatnonzero((first > 0) & (rest >= 0))
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(first[rows]) != 0) | (np.diff(rest[rows]) != 0)
        starts = np.flatnonzero(new)
        found.append((first[rows[starts]], rest[rows[starts]], np.diff(np.append(starts, len(rows)))))
        phrase = np.full(len(before), -1)
        phrase[rows] = np.cumsum(new) - 1
        rest = phrase[later]
    return found


def _hashes(row: dict, max_words: int) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's phrases by length, and for all of them a hash, another one to deal them out by, and the count."""
    found = intervals(from_bytes(row["transform"], 4, np.int64), max_words)
    words = np.append(np.uint64(0), word_hashes(pa.array([row["words"]], pa.binary()))[0])
    lang = word_hashes(pa.array(["lang" + row["lang"].encode().hex()]))[0]
    hashes, places = [], []
    own = place = np.zeros(1, np.uint64)
    for first, rest, _ in found:
        own = mix(own[rest] * np.uint64(0x9E3779B97F4A7C15) + words[first] + lang)
        place = mix(place[rest] * np.uint64(0xC2B2AE3D27D4EB4F) + (words[first] ^ np.uint64(0x165667B19E3779F9)))
        hashes.append(own)
        places.append(place)
    return found, np.concatenate(hashes), np.concatenate(places), np.concatenate([n for *_, n in found])


def index_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An FM-index for each shard of the texts, from ``lang, text``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                for block in blocks([batch.filter(pc.equal(batch.column("lang"), lang))], size=shard_bytes):
                    words, numbers = numbered_words(block.column("text"))
                    if len(numbers):
                        data, _ = text_bytes(pc.binary_join(pa.array([words.cast(pa.binary()).to_pylist()], pa.list_(pa.binary())), b" "))
                        before = to_bytes(transform(numbers), 4)
                        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([uuid.uuid4().hex, lang.as_py(), int((numbers > 0).sum()), data.tobytes(), before], _INDEX.types)], schema=_INDEX)

    return docs.mapInArrow(build, INDEX_TYPE)


def frequent_phrases(indexes: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, phrase, size, n``: every phrase of up to ``max_words`` words that occurs ``min_count`` times in all shards."""
    n_buckets = 1 + (indexes.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                _, hashes, places, counts = _hashes(row, max_words)
                buckets = ((places >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
                rows = [(b, row["shard"], hashes[at].tobytes(), to_bytes(counts[at], 4)) for b, at in cut(buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _COUNTS.types)], schema=_COUNTS)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.select(["phrases", "counts"]).to_pylist()
        hashes = [np.frombuffer(r["phrases"], np.uint64) for r in rows]
        shard, hashes = np.repeat(np.arange(len(rows)), [len(x) for x in hashes]), np.concatenate(hashes)
        counts = np.concatenate([from_bytes(r["counts"], 4, np.int64) for r in rows])
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1]))
        totals = np.add.reduceat(counts[order], starts)
        frequent = totals >= min_count
        holder, hashes, totals = shard[order[starts[frequent]]], hashes[order[starts[frequent]]], totals[frequent]
        found = [(0, table.column("shard")[k].as_py(), hashes[at].tobytes(), totals[at].tobytes()) for k, at in cut(holder)]
        return pa.Table.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(_COUNTS.types)], schema=_COUNTS)

    def spell(index: pa.Table, frequent: pa.Table) -> pa.Table:
        if not frequent.num_rows:
            return _SPELLED.empty_table()
        row = index.to_pylist()[0]
        levels, hashes, _, _ = _hashes(row, max_words)
        wanted, totals = (np.frombuffer(b"".join(frequent.column(c).to_pylist()), t) for c, t in (("phrases", np.uint64), ("counts", np.int64)))
        order = np.argsort(hashes)
        at = order[np.searchsorted(hashes, wanted, sorter=order)]
        words = pa.array([b"", *row["words"].split(b" ")], pa.binary()).cast(pa.string())
        found, start = [], 0
        for size, (first, _, _) in enumerate(levels, 1):
            mine = (at >= start) & (at < start + len(first))
            phrase, parts = at[mine] - start, []
            for first_word, rest, _ in levels[size - 1 :: -1]:
                parts.append(words.take(pa.array(first_word[phrase])))
                phrase = rest[phrase]
            n = int(mine.sum())
            found.append(pa.table([pa.array([row["lang"]] * n, pa.string()), pc.binary_join_element_wise(*parts, " "), np.full(n, size, np.int32), totals[mine]], schema=_SPELLED))
            start += len(first)
        return pa.concat_tables(found)

    frequent = indexes.mapInArrow(count, COUNTS_TYPE).groupBy("bucket").applyInArrow(add_up, COUNTS_TYPE)
    return indexes.groupBy("shard").cogroup(frequent.groupBy("shard")).applyInArrow(spell, "lang string, phrase string, size int, n long")


def score(cuts: DataFrame) -> DataFrame:
    """``cuts`` with ``score``, floor(1,000,000 a a / (l r)), exact for counts below 10**15."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    products = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "below": l * r})
    return products.withColumn("score", F.expr("above div below")).drop("above", "below")


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``max_words`` words.

    A phrase occurs ``a`` times, ``min_count`` at least.  Cut in two, its parts
    occur ``l`` and ``r`` times, and it scores floor(1,000,000 a a / (l r)) at
    the cut where that is lowest (of equal ones the first).  ``n`` counts the
    language's words.  A phrase is left out if a longer one that holds it
    occurs ``absorbed_percent`` of its times.  Ties in score go to the more
    frequent phrase, then to the first by UTF-8 bytes.

    Words are parted by space and tab and lower-cased within A-Z; phrases don't
    cross ``.,;:!?`` or line ends.  A null language is ``und``, a null text
    empty; repeated rows count each time.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    indexes = index_texts(texts).checkpoint()
    counts = frequent_phrases(indexes, max_words, min_count).checkpoint()
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    size = F.col("size")
    candidates = counts.where("size > 1")

    # The longest count of a phrase that holds this one, over all phrases inside longer ones.
    inner_sizes = F.explode(F.sequence(F.lit(2), size - 1)).alias("inner")
    inner = candidates.where("size > 2").select("lang", "phrase", "n", size, inner_sizes)
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("inner") + 1)))
    holders = inner.groupBy("lang", part(F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("n").alias("longer"))
    left = candidates.join(holders, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {absorbed_percent} * n")

    cuts = left.select("lang", "phrase", F.col("n").alias("a"), size, F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    scored = score(cuts).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))).orderBy(*best)
    ranked = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    sizes = indexes.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

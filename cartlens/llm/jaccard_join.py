"""Find near-duplicate documents by the word shingles they share.

Two documents are linked if their sets of shingles overlap by a given share
of their union.  Candidates come from a matrix of tokens (shingles) and groups
of documents rather than from pairs:

1. A document can only have a partner if enough of its shingles occur in
   other documents at all.
2. Documents left are grouped around leaders with the same minimum hashes, if
   they share half of their shingles with them.  Leaders have the fewest
   shingles of their own, so of many edited copies it is the least edited.
3. The matrix has, for every group, the shingles its members hold together,
   as far as another group has them too.  A document stays in play only if
   enough of its shingles are in that part of the matrix.
4. Of two groups, members of the smaller one visit the larger.  A document
   still in play looks up its rarest shingles in the matrix, and visits a group
   only if the group's shingles together overlap it enough.
5. Members and visitors of a group that are like its leader are linked by it.
   Any other pair must be close to what the leader shares with others, or
   differ from that in much the same way, so only documents that share rare
   differences are compared exactly.

No step leaves out a pair that belongs together, so the links are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.exchange import from_bytes, shared_keys
from cartlens.llm.hashing import PART_BYTES, blocks, mix, shingle_hashes, word_hashes
from cartlens.llm.repeats import identified
from cartlens.operators.components import connected_components
from cartlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: Bytes kept of a shingle's hash.
TOKEN_BYTES = 6
#: Leaders are sought by so many pairs of minimum hashes.
LEADER_KEYS = 8
#: A document joins a leader's group if they share so much of their union.
GROUP_PERCENT = 50


def _distinct_shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, by row, cut to TOKEN_BYTES for equality and whole for the bucket."""
    hashes, rows = shingle_hashes(*word_hashes(batch.column("text"), lower=True), width)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def shingle_sets(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_hash``: the size of each document's set and a hash that only equal sets share."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=PART_BYTES):
            hashes, rows = _distinct_shingles(batch, width)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sets = (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(sets)], names=["doc_id", "n_shingles", "set_hash"]
            )

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, set_hash long")


def _leader_keys(reps: DataFrame) -> DataFrame:
    """``doc_id, leader_key``: hashes of pairs of minimum hashes of each document's tokens."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, 2 * LEADER_KEYS + 1, dtype=np.uint64))
        for batch in batches:
            found = np.zeros((batch.num_rows, 2 * LEADER_KEYS), np.uint64)
            for k, keys in enumerate(batch.column("keys")):
                tokens = from_bytes(keys.as_py())
                found[k] = [mix(tokens ^ salt).min() for salt in salts]
            keys = mix(mix(found[:, ::2]) + found[:, 1::2] + salts[::2])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(), LEADER_KEYS)), pa.array(keys.reshape(-1).view(np.int64))],
                names=["doc_id", "leader_key"],
            )

    return reps.select("doc_id", "keys").mapInArrow(smallest, "doc_id long, leader_key long")


def _alike(pairs: DataFrame, reps: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough, compared exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            both = np.array(
                [
                    len(np.intersect1d(from_bytes(a.as_py()), from_bytes(b.as_py()), assume_unique=True))
                    for a, b in zip(batch.column("a_keys"), batch.column("b_keys"))
                ],
                np.int64,
            )
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= min_percent * (sizes - both)))

    side = lambda c: reps.select(F.col("doc_id").alias(c), F.col("keys").alias(f"{c}_keys"), F.col("n_shingles").alias(f"{c}_size"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_keys", "b_keys", "a_size", "b_size").mapInArrow(compare, "a long, b long")


def _held(keys: str, found: str):
    """Number of tokens in one binary set that are in another as well; 0 where that is null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [
                np.intersect1d(from_bytes(a.as_py()), from_bytes(b.as_py()), assume_unique=True) if b.is_valid else np.zeros(0, np.uint64)
                for a, b in zip(batch.column(keys), batch.column(found))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("group"),
                    batch.column("n_shingles"),
                    pa.array([t.view(np.int64) for t in both], pa.list_(pa.int64())),
                ],
                names=["doc_id", "group", "n_shingles", "tokens"],
            )

    return count


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix with arrays of tokens in place of binary sets."""
    for batch in batches:
        tokens = [from_bytes(keys.as_py()).view(np.int64) for keys in batch.column("matrix_keys")]
        yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(tokens, pa.list_(pa.int64()))], names=["group", "union"])


def _differences(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """For pairs (doc_id, group): both sizes, how many shingles only one of the document and the group's leader has, and which.

    Only such ``tokens`` are listed as other documents hold as well; ``leader_only`` counts the leader's that none does.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(from_bytes(a.as_py()), from_bytes(b.as_py())) for a, b in zip(batch.column("keys"), batch.column("leader_keys"))]
            tokens = [np.setxor1d(a, b, assume_unique=True).view(np.int64) for a, b in sets]
            both = np.array([(len(a) + len(b) - len(t)) // 2 for (a, b), t in zip(sets, tokens)], np.int64)
            leader_size = batch.column("leader_size").to_numpy()
            differing = batch.column("n_shingles").to_numpy() + leader_size - 2 * both
            leader_only = leader_size - np.array([len(b) for _, b in sets], np.int64)
            columns = [batch.column(c) for c in ("doc_id", "group", "n_shingles", "leader_size")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(differing), pa.array(leader_only), pa.array(tokens, pa.list_(pa.int64()))],
                names=["doc_id", "group", "n_shingles", "leader_size", "differing", "leader_only", "tokens"],
            )

    leaders = reps.select(F.col("doc_id").alias("group"), F.col("keys").alias("leader_keys"), F.col("n_shingles").alias("leader_size"))
    return (
        pairs.join(reps.select("doc_id", "keys", "n_shingles"), "doc_id")
        .join(leaders, "group")
        .select("doc_id", "group", "n_shingles", "leader_size", "keys", "leader_keys")
        .mapInArrow(
            compare, "doc_id long, group long, n_shingles long, leader_size long, differing long, leader_only long, tokens array<long>"
        )
    )


def _is_like_leader(min_percent: int):
    """Whether a document of ``_differences`` overlaps its group's leader enough."""
    return F.col("differing") * (100 + min_percent) <= (F.col("n_shingles") + F.col("leader_size")) * (100 - min_percent)


def _visits(reps: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """``doc_id, group``: the groups other than its own in which a document may have a partner."""
    grouped = reps.join(members.select("doc_id", "group"), "doc_id", "left").select(
        "doc_id", "keys", "n_shingles", F.coalesce("group", "doc_id").alias("group")
    )

    def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = [from_bytes(k.as_py()) for k in batch.column("keys")]
        sizes = [len(s) for s in sets]
        found = np.concatenate([np.zeros(0, np.uint64), *sets])
        # The kept bytes are the low ones; the bucket needs high bits that depend on them alone.
        return found | (mix(found) << np.uint64(8 * TOKEN_BYTES)), np.repeat(batch.column("doc_id").to_numpy(), sizes)

    matrix = shared_keys(grouped.select(F.col("group").alias("doc_id"), "keys"), tokens, width=TOKEN_BYTES, sized_by="keys")
    matrix = matrix.select(F.col("doc_id").alias("group"), F.col("keys").alias("matrix_keys"))
    open_docs = (
        grouped.join(matrix, "group")
        .mapInArrow(_held("keys", "matrix_keys"), "doc_id long, group long, n_shingles long, tokens array<long>")
        .where(F.size("tokens") * 100 >= F.col("n_shingles") * min_percent)
        .checkpoint()
    )
    groups = open_docs.groupBy("group").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )
    unions = matrix.mapInArrow(_listed, "group long, union array<long>").join(groups, "group").checkpoint()
    cells = unions.select("group", "members", "least", "most", F.explode("union").alias("token"))
    spread = cells.groupBy("token").agg(F.count("*").alias("groups"), F.max(F.struct("members", "group")).alias("largest"))

    # Only shingles that a larger group holds can lead a document to one.
    above = (
        cells.join(spread, "token")
        .where(F.col("largest") > F.struct("members", "group"))
        .groupBy("group", "members")
        .agg(F.collect_list("token").alias("above"))
    )
    asking = (
        open_docs.join(above, "group")
        .select("doc_id", "group", "members", "n_shingles", F.array_intersect("tokens", "above").alias("tokens"))
        .where(F.size("tokens") * 100 >= F.col("n_shingles") * min_percent)
        .checkpoint()
    )
    document = ["doc_id", "group", "members", "n_shingles"]
    ranked = (
        asking.select(*document, F.explode("tokens").alias("token"))
        .join(spread, "token")
        .groupBy(*document)
        .agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("ranked"))
    )

    # Two sets of sizes a and b are alike from an overlap of p / (100 + p) * (a + b); the smaller has p % of the larger at least.
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n_shingles") * min_percent / 100))
    needed = F.ceil((F.col("n_shingles") + smallest) * min_percent / (100 + min_percent))
    fits = (F.col("most") * 100 >= F.col("n_shingles") * min_percent) & (F.col("least") * min_percent <= F.col("n_shingles") * 100)
    larger = F.struct("members", "group") > F.struct("own_members", "own")

    # Two sets that overlap enough share one at least of their rarest tokens: as many as the overlap leaves out, and one more.
    first = (F.size("ranked") - F.ceil(F.col("n_shingles") * min_percent / 100) + 1).cast("int")
    asked = ranked.select(
        "doc_id",
        F.col("group").alias("own"),
        F.col("members").alias("own_members"),
        "n_shingles",
        F.size("ranked").alias("held"),
        F.posexplode(F.slice("ranked", 1, first)).alias("place", "rare"),
    ).withColumn("token", F.col("rare.token"))
    reached = (
        asked.join(cells, "token")
        .where(larger & fits & (F.col("place") <= F.col("held") - needed))
        .select("doc_id", "group", needed.alias("needed"))
        .distinct()
    )
    return (
        reached.join(asking.select("doc_id", "tokens"), "doc_id")
        .join(unions.select("group", "union"), "group")
        .where(F.size(F.array_intersect("tokens", "union")) >= F.col("needed"))
        .select("doc_id", "group")
    )


def _pairs_apart_from_leaders(present: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) in one group that may be alike though the group's leader doesn't link them.

    With A and B as their differences from those shingles of the leader that
    other documents hold too, two documents differ in |A| + |B| - 2 |A and B|
    shingles, and A and B overlap in listed tokens only.  The documents are
    alike if that is within a share of their sizes.  With ``excess`` as what a
    document's differences have beyond its part of that share, A and B must
    overlap in half the sum of both.  Where that is nothing, each of the two is
    also alike to the group's document of least excess, and paired with it.
    """
    unit = 2 * (100 + min_percent)
    excess = (F.col("differing") - F.col("leader_only")) * (100 + min_percent) - F.col("n_shingles") * (100 - min_percent)
    marked = present.withColumns({"far": ~_is_like_leader(min_percent), "excess": excess})
    groups = (
        marked.groupBy("group")
        .agg(F.min(F.struct("excess", "doc_id", "far")).alias("closest"), F.min(F.when(F.col("far"), F.col("excess"))).alias("far_excess"))
        .where("far_excess IS NOT NULL")
    )
    marked = marked.join(groups, "group")
    close = marked.where("doc_id <> closest.doc_id AND (far OR closest.far) AND excess + closest.excess <= 0").select(
        F.least("doc_id", "closest.doc_id").alias("a"), F.greatest("doc_id", "closest.doc_id").alias("b")
    )

    # The overlap that a document needs with any partner; one that is like the leader only needs partners that aren't.
    partner = F.when(F.col("far"), F.col("closest.excess")).otherwise(F.col("far_excess"))
    marked = marked.withColumn("least", F.greatest(F.ceil((F.col("excess") + partner) / unit), F.lit(1)))
    entries = marked.select("group", "doc_id", "member", "far", "excess", "least", F.explode("tokens").alias("token"))
    holders = entries.groupBy("group", "token").agg(
        F.count("*").alias("holders"), F.count_if("far").alias("far_holders"), F.count_if("member").alias("members")
    )
    holders = holders.where("holders > 1 AND far_holders > 0 AND members > 0").drop("far_holders", "members")
    own = Window.partitionBy("group", "doc_id")
    rare = (
        entries.join(holders, ["group", "token"])
        .withColumn("place", F.row_number().over(own.orderBy("holders", "token")))
        .withColumn("held", F.count("*").over(own))
        .where(F.col("place") <= F.col("held") - F.col("least") + 1)
        .drop("least", "holders")
        .checkpoint()
    )
    a, b = rare.where("far").alias("a"), rare.alias("b")
    col = lambda name: (F.col(f"a.{name}"), F.col(f"b.{name}"))
    needed = F.ceil((F.col("a.excess") + F.col("b.excess")) / unit)
    rare_in_both = [F.col(f"{c}.place") <= F.col(f"{c}.held") - needed + 1 for c in "ab"]
    once = F.when(F.col("b.far"), F.col("a.doc_id") < F.col("b.doc_id")).otherwise(True)
    same = (F.col("a.group") == F.col("b.group")) & (F.col("a.token") == F.col("b.token"))
    return (
        a.join(b, same & once & (F.col("a.member") | F.col("b.member")) & rare_in_both[0] & rare_in_both[1])
        .select(F.least(*col("doc_id")).alias("a"), F.greatest(*col("doc_id")).alias("b"))
        .union(close)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document that has an id.

    A document's set has its distinct shingles of ``width`` words, A-Z taken
    as a-z; with fewer words, its whole sequence as one; without words none,
    and then it is linked with nothing.  Documents are linked if 100 times the
    intersection is at least ``min_percent`` times the union, and
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Rows that share an id are compared one by one but stand for the
    same document.  Other columns are not read.
    """
    known = identified(docs, id_column, text_column)
    ensure_checkpoint_dir(docs.sparkSession)

    def shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows = _distinct_shingles(batch, width)
        return hashes, batch.column("doc_id").to_numpy()[rows]

    sets = shingle_sets(known, width).checkpoint()
    enough = F.octet_length("keys") / 8 * 100 >= F.col("n_shingles") * min_percent
    reps = (
        shared_keys(known, shingles, width=TOKEN_BYTES)
        .join(sets, "doc_id")
        .where(enough)
        .groupBy("n_shingles", "set_hash")
        .agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
        .checkpoint()
    )
    keys = _leader_keys(reps).checkpoint()
    own = F.col("n_shingles") - F.octet_length("keys") / 8
    leaders = keys.join(reps.select("doc_id", own.alias("own")), "doc_id").groupBy("leader_key")
    least_edited = leaders.agg(F.min(F.struct("own", "doc_id")).alias("leader"))
    led = (
        keys.join(least_edited, "leader_key")
        .where("leader.doc_id <> doc_id")
        .groupBy("doc_id", "leader")
        .agg(F.count("*").alias("agreed"))
        .groupBy("doc_id")
        .agg(F.min(F.struct(F.col("agreed") < 2, "leader")).alias("first"))
        .select("doc_id", F.col("first.leader.doc_id").alias("group"))
    )
    members = _differences(led, reps).where(_is_like_leader(min(GROUP_PERCENT, min_percent))).checkpoint()
    visitors = _differences(_visits(reps, members, min_percent), reps).checkpoint()
    present = members.withColumn("member", F.lit(True)).unionByName(visitors.withColumn("member", F.lit(False)))
    links = present.where(_is_like_leader(min_percent)).select(F.col("doc_id").alias("a"), F.col("group").alias("b"))
    others = _alike(_pairs_apart_from_leaders(present, min_percent), reps, min_percent)
    found = connected_components(links.unionByName(others), "a", "b")
    classes = reps.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "n_shingles", "set_hash", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sets.join(classes, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Count the pairs of items in baskets without a row for every single pair.

Pairs grow with the square of a basket's size, so a log has many times more of
them than items.  Each task numbers the items of some hundred thousand baskets
and counts their pairs as numbers.  The counts then move in packs, one for each
of ``BUCKETS`` hash values of a pair's text, and are added up bucket by bucket,
so that no task holds more than a few buckets at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.baskets import spread_baskets

#: Pairs and items that a task counts at a time, counts that it adds up at once, and hash values that pairs are dealt to (a power of two).
TASK_PAIRS = 1 << 23
TASK_ITEMS = 1 << 21
MERGED_COUNTS = 1 << 20
BUCKETS = 2048
KINDS = pa.array(["rule", "fq", "baskets"])
#: Counts as they move from task to task, packed as one value for each bucket.
COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")
COUNTS = pa.schema({"by": pa.string(), "kind": pa.int8(), "antecedent": pa.string(), "consequent": pa.string(), "n": pa.int64()})


def _packed(counts: pa.RecordBatch) -> bytes:
    """Counts as one compressed value: sorting by bucket holds these in memory, and item texts shrink several times."""
    packed = pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, COUNTS, options=COMPRESSED) as stream:
        stream.write_batch(counts)
    return packed.getvalue().to_pybytes()


def _places(start: np.ndarray, size: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the first and the second items of all pairs whose first item is one of its basket's ``own`` first."""
    whole = own >= size
    for n in np.unique(size[whole & (size > 1)]):
        i, j = np.triu_indices(n, 1)
        rows = start[whole & (size == n)]
        step = max(1, TASK_PAIRS // len(i))
        for k in range(0, len(rows), step):
            some = rows[k : k + step, None]
            yield (some + i).ravel(), (some + j).ravel()
    for s, n, k in zip(start[~whole], size[~whole], own[~whole]):
        for p in range(s, s + k):
            yield np.full(s + n - p - 1, p), np.arange(p + 1, s + n)


def _text_hashes(values: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(str(v).encode()) for v in values.to_pylist()], np.int64)


def _count(baskets: pa.Table, ordered: bool, with_items: bool) -> Iterator[pa.RecordBatch]:
    """The counts of some baskets: buckets, each with its packed counts."""
    lists = baskets.column("items").combine_chunks()
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    items = lists.flatten().dictionary_encode(null_encoding="encode")
    names, code = items.dictionary, items.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    by = baskets.column("by").combine_chunks().dictionary_encode(null_encoding="encode")
    group = by.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    if not ordered:  # numbers follow the text, so that the smaller item can come first
        by_text = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(names), np.int64)
        rank[by_text] = np.arange(len(names))
        names, code = names.take(pa.array(by_text)), rank[code]
    own = np.minimum(baskets.column("own").to_numpy(), size)
    none = len(names)  # stands for no item
    first_key = np.repeat(group, size) * (none + 1) + code

    def keys() -> Iterator[np.ndarray]:
        if with_items:
            place = np.arange(len(code))
            yield first_key[place < np.repeat(start + own, size)] * (none + 1) + none
            head = baskets.column("head").to_numpy()
            yield (group[head] * (none + 1) + none) * (none + 1) + none
        for i, j in _places(start, size, own):
            if ordered:
                yield first_key[i] * (none + 1) + code[j]
            else:
                low, high = np.minimum(code[i], code[j]), np.maximum(code[i], code[j])
                yield (first_key[i] - code[i] + low) * (none + 1) + high

    hashes = np.append(_text_hashes(names), 0)
    by_hashes = _text_hashes(by.dictionary)

    def rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, n = np.unique(np.concatenate(held), return_counts=True)
        both = key // (none + 1)  # remainders by hand, as numpy's are several times slower than its quotients
        of, second = both // (none + 1), key - both * (none + 1)
        first = both - of * (none + 1)
        bucket = ((by_hashes[of] + 3 * hashes[first] + 5 * hashes[second]) & (BUCKETS - 1)).astype(np.uint16)
        order = np.argsort(bucket, kind="stable")
        of, first, second = of[order], first[order], second[order]
        kind = pa.array(((first == none) * 1 + (second == none)).astype(np.int8))
        texts = [names.take(pa.array(c, mask=c == none)) for c in (first, second)]
        sums = pa.RecordBatch.from_arrays([by.dictionary.take(pa.array(of)), kind, *texts, pa.array(n[order])], schema=COUNTS)
        ends = np.cumsum(np.bincount(bucket, minlength=BUCKETS)).tolist()
        cuts = [(k, begin, end) for k, (begin, end) in enumerate(zip([0, *ends], ends)) if end > begin]
        for k in range(0, len(cuts), 64):
            packed = [(number, _packed(sums.slice(begin, end - begin))) for number, begin, end in cuts[k : k + 64]]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in packed], pa.int32()), pa.array([p[1] for p in packed], pa.binary())], names=["bucket", "counts"])

    held, waiting = [], 0
    for key in keys():
        held.append(key)
        waiting += len(key)
        if waiting >= TASK_PAIRS:
            yield from rows(held)
            held, waiting = [], 0
    if waiting:
        yield from rows(held)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair's whole count, from packed counts in the order of their buckets."""

    def added(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.Table.from_batches(held)
        keys = [c for c in COUNTS.names[:-1] if counts.column(c).null_count < len(counts)]  # without a ``by``, it is null
        sums = counts.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
        columns = [sums.column(c) if c in sums.column_names else pa.nulls(len(sums), COUNTS.field(c).type) for c in COUNTS.names]
        sums = pa.table(columns, names=COUNTS.names).set_column(1, "kind", KINDS.take(sums.column("kind")))
        yield from sums.to_batches(max_chunksize=1 << 16)

    held, waiting, last = [], 0, None
    for batch in batches:
        for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("counts")):
            if waiting >= MERGED_COUNTS and bucket != last:
                yield from added(held)
                held, waiting = [], 0
            held.append(pa.ipc.open_stream(packed.as_buffer()).read_next_batch())
            waiting, last = waiting + held[-1].num_rows, bucket
    if held:
        yield from added(held)


def counted_pairs(baskets: DataFrame, by: str | None = None, ordered: bool = True, with_items: bool = False) -> DataFrame:
    """Occurrences of each positional pair: kind ('rule'), antecedent, consequent, frequency.

    ``by`` names a text column whose values are counted apart; it comes first in
    the result.  Without ``ordered`` the antecedent is the smaller item of a pair,
    wherever it stands.  ``with_items`` adds the occurrences of each item (kind
    'fq', no consequent) and the number of baskets (kind 'baskets', neither
    item), from the same reading.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs, items = [], 0, 0
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("own")))
            size = pc.list_value_length(batch.column("items")).to_numpy(zero_copy_only=False).astype(np.int64)
            held.append(batch)
            pairs, items = pairs + int((size * (size - 1) // 2).sum()), items + int(size.sum())
            if pairs >= TASK_PAIRS or items >= TASK_ITEMS:
                yield from _count(pa.Table.from_batches(held), ordered, with_items)
                held, pairs, items = [], 0, 0
        if held:
            yield from _count(pa.Table.from_batches(held), ordered, with_items)

    keep = [by] if by else []
    spread = spread_baskets(baskets, keep)
    ahead = F.when(F.col("first") == 0, F.col("items")).otherwise(F.slice("items", F.col("first") + 1, F.size("items")))
    rows = spread.select(
        F.lit(None if by is None else F.col(by)).cast("string").alias("by"), ahead.alias("items"), F.when(F.col("own").isNotNull(), F.size("own")).cast("long").alias("own"), (F.col("first") == 0).alias("head")
    )
    parts = rows.mapInArrow(count, "bucket int, counts binary").repartition("bucket").sortWithinPartitions("bucket")
    found = parts.mapInArrow(_add_up, "by string, kind string, antecedent string, consequent string, n long")
    return found.select(*([F.col("by").alias(by)] if by else []), "kind", "antecedent", "consequent", F.col("n").alias("frequency"))

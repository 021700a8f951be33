"""Which documents hold the same keys, for keys as many as the words of a corpus.

One shuffled row per word would cost several times the corpus.  Here every
task packs its (key, document) entries into one row per bucket of keys,
column by column, so that a whole entry takes about the bytes of its hash.
Each bucket is then compared at once, and what it finds is packed again by
document.

Entries that a task can settle alone, because several of its own documents
hold the key, are not sent to the key's bucket: only the smallest document
is.  A key held by a third of all documents thus sends one entry per block of
text to its bucket, and no row is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.hashing import PART_BYTES, blocks, mix, release_memory

PACKED_TYPE = "bucket int, settled boolean, ids binary, runs binary, keys binary"
_PACKED = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("runs", pa.binary()), ("keys", pa.binary())]
)
KEYS_TYPE = "doc_id long, keys binary"
_KEYS = pa.schema([("doc_id", pa.int64()), ("keys", pa.binary())])


def bucket_count(df: DataFrame) -> int:
    """One bucket for each shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def over_buckets(packed: DataFrame, buckets: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``work`` makes of each bucket's rows, each bucket in a partition of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield from work(pa.Table.from_batches(rows)).to_batches()
        del rows
        release_memory()

    return packed.repartitionById(buckets, "bucket").mapInArrow(run, schema)


def to_bytes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, byte by byte, which compresses far better than value by value."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_bytes(data: bytes, width: int = 8, dtype=np.uint64) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(dtype)


def bucket_of(values: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the highest 20 bits, which the lower bytes that are kept don't repeat."""
    return ((values >> np.uint64(44)) * np.uint64(buckets) >> np.uint64(20)).astype(np.int32)


def cut(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the positions of its entries in their order."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(order))):
        yield int(buckets[order[start]]), order[start:end]


def pack(keys: np.ndarray, ids: np.ndarray, buckets: np.ndarray, settled: bool, width: int = 8) -> list[dict]:
    """One row per bucket; documents that follow one another are stored once."""
    rows = []
    for bucket, at in cut(buckets):
        runs = np.flatnonzero(np.diff(ids[at], prepend=ids[at[0]] - 1))
        rows.append(
            {
                "bucket": bucket,
                "settled": settled,
                "ids": to_bytes(ids[at][runs]),
                "runs": to_bytes(np.diff(np.append(runs, len(at))).astype(np.int64), 4),
                "keys": to_bytes(keys[at], width),
            }
        )
    return rows


def unpack(table: pa.Table, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """All keys and documents of packed rows."""
    keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in table.select(["ids", "runs", "keys"]).to_pylist():
        keys.append(from_bytes(row["keys"], width))
        ids.append(np.repeat(from_bytes(row["ids"], dtype=np.int64), from_bytes(row["runs"], 4, np.int64)))
    return np.concatenate(keys), np.concatenate(ids)


def distinct_entries(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, document) entries by key, whether each is its key's smallest document, and whether its key has several."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    new = new_key.copy()
    new[1:] |= ids[1:] != ids[:-1]
    keys, ids, lowest = keys[new], ids[new], new_key[new]
    starts = np.flatnonzero(lowest)
    sizes = np.diff(np.append(starts, len(keys)))
    return keys, ids, lowest, np.repeat(sizes > 1, sizes)


def shared_keys(
    docs: DataFrame,
    entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    only_later: bool = False,
    mark_later: bool = False,
    width: int = 8,
    sized_by: str = "text",
) -> DataFrame:
    """Per document, its keys that other documents hold too: ``doc_id, keys`` (64-bit keys, see ``from_bytes``).

    ``docs`` has the columns doc_id and ``sized_by``, whose bytes set how much
    a task compares at a time, and any that ``entries`` reads; that function
    turns a batch into keys and their documents.  With
    ``only_later`` the smallest document of a key doesn't get it back.  With
    ``mark_later`` the lowest bit of a key, which must be 0, comes back as 1
    where a smaller document holds it (a document may get a key both ways).
    ``width`` is the number of low bytes kept of each key.  Documents without
    such keys have no row.
    """
    buckets = bucket_count(docs)

    def found(keys, ids):
        keys, ids, lowest, several = distinct_entries(keys, ids)
        back = keys | (~lowest).astype(np.uint64) if mark_later else keys
        return keys, back, ids, lowest, several & ~lowest if only_later else several

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, sized_by):
            # Hashing takes many times a text's size, so a block is hashed in parts and then compared as a whole.
            parts = [entries(part) for part in blocks([batch], sized_by, PART_BYTES)]
            keys, back, ids, lowest, done = found(*(np.concatenate(x) for x in zip(*parts)))
            rows = pack(keys[lowest], ids[lowest], bucket_of(keys[lowest], buckets), False, width)
            rows += pack(back[done], ids[done], by_document(ids[done], buckets), True, width)
            yield pa.RecordBatch.from_pylist(rows, _PACKED)

    def compare(table: pa.Table) -> pa.Table:
        settled = table.column("settled").to_numpy()
        _, keys, ids, _, done = found(*unpack(table.filter(pa.array(~settled)), width))
        old_keys, old_ids = unpack(table.filter(pa.array(settled)), width)
        keys, ids = np.concatenate([keys[done], old_keys]), np.concatenate([ids[done], old_ids])
        order = np.argsort(ids, kind="stable")
        return pa.Table.from_pylist(pack(keys[order], ids[order], by_document(ids[order], buckets), True, width), _PACKED)

    compared = over_buckets(docs.mapInArrow(send, PACKED_TYPE), buckets, compare, PACKED_TYPE)
    return by_documents(compared, buckets, width)


def by_document(ids: np.ndarray, buckets: int) -> np.ndarray:
    return bucket_of(mix(ids.view(np.uint64) + np.uint64(1)), buckets)


def by_documents(packed: DataFrame, buckets: int, width: int = 8) -> DataFrame:
    """One row per document with its distinct keys in order, from rows packed by document."""

    def gather(table: pa.Table) -> pa.Table:
        keys, ids = unpack(table, width)
        order = np.lexsort((keys, ids))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids = keys[new], ids[new]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        parts = [to_bytes(part) for part in np.split(keys, starts[1:])] if len(ids) else []
        return pa.Table.from_arrays([pa.array(ids[starts]), pa.array(parts, pa.binary())], schema=_KEYS)

    return over_buckets(packed, buckets, gather, KEYS_TYPE)

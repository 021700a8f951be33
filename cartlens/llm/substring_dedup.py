"""Remove passages that an earlier document holds word for word.

Every document is cut into blocks of half a window; any window of a document
then holds one of its blocks whole.  The blocks are the reference index, and
all rolling windows of block length probe it.  Blocks that another document
holds at any position are anchors, from which the repeats are extended to
their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.exchange import (
    PACKED_TYPE,
    bucket_count,
    bucket_of,
    by_document,
    by_documents,
    cut,
    distinct_entries,
    from_bytes,
    over_buckets,
    pack,
    to_bytes,
    unpack,
)
from cartlens.llm.hashing import blocks, rows_of, window_hashes, word_hashes
from cartlens.llm.repeats import covered, even, own_keys, repeated_windows, with_keys

#: Words that a passage must have to count as repeated.
WINDOW = 50

_PROBED_TYPE = f"{PACKED_TYPE}, probes binary"
_PROBED = pa.schema(
    [
        ("bucket", pa.int32()),
        ("settled", pa.bool_()),
        ("ids", pa.binary()),
        ("runs", pa.binary()),
        ("keys", pa.binary()),
        ("probes", pa.binary()),
    ]
)
#: Bytes of a probe; with its bucket, a chance match is rare and only costs a later comparison.
_PROBE_BYTES = 4


def shared_blocks(docs: DataFrame, width: int) -> DataFrame:
    """Per document, its reference blocks that another document holds anywhere: ``doc_id, keys``."""
    buckets = bucket_count(docs)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, offsets = word_hashes(batch.column("text"))
            hashes, at = window_hashes(words, offsets, width)
            rows = rows_of(offsets)[at]
            ids = batch.column("doc_id").to_numpy()[rows]
            keys, _, lowest, several = distinct_entries(hashes, ids)
            twice = keys[lowest & several]
            on_grid = (at - offsets[rows]) % width == 0
            hashes, ids = hashes[on_grid], ids[on_grid]
            here = np.isin(hashes, twice)
            out = pack(hashes[here], ids[here], by_document(ids[here], buckets), True)
            out += pack(hashes[~here], ids[~here], bucket_of(hashes[~here], buckets), False)
            probes = np.concatenate([keys[lowest], twice])  # a key that several documents hold goes twice
            for bucket, found in cut(bucket_of(probes, buckets)):
                out.append({"bucket": bucket, "settled": False, "probes": to_bytes(probes[found], _PROBE_BYTES)})
            yield pa.RecordBatch.from_pylist(out, _PROBED)

    def match(table: pa.Table) -> pa.Table:
        probes = [from_bytes(p, _PROBE_BYTES) for p in table.column("probes").drop_null().to_pylist()]
        probes = np.sort(np.concatenate([np.zeros(0, np.uint64), *probes]))
        twice = probes[1:][probes[1:] == probes[:-1]]
        known = table.filter(pc.is_valid(table.column("keys")))
        settled = known.column("settled").to_numpy()
        keys, ids = unpack(known.filter(pa.array(~settled)))
        found = np.isin(keys & np.uint64((1 << 8 * _PROBE_BYTES) - 1), twice)
        old_keys, old_ids = unpack(known.filter(pa.array(settled)))
        keys, ids = np.concatenate([keys[found], old_keys]), np.concatenate([ids[found], old_ids])
        rows = pack(keys, ids, by_document(ids, buckets), True)
        return pa.Table.from_pylist(rows, _PROBED).drop_columns("probes")

    return by_documents(over_buckets(docs.mapInArrow(probe, _PROBED_TYPE), buckets, match, PACKED_TYPE), buckets)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` without the passages that an earlier document holds, with ``n_words`` and ``n_removed``.

    A word goes if any ``window`` consecutive words around it also stand,
    exactly alike, in a document with a smaller id; texts are compared as
    given, not as left.  A text that loses nothing stays as it is; otherwise
    the words left are joined by single spaces.  Null texts stay null and have
    no words.  Rows without an id are returned unchanged and compared with
    nothing; rows that share an id count as one document.  Columns named
    n_words or n_removed are replaced.
    """
    width = window // 2
    others = [c for c in docs.columns if c not in (id_column, text_column, "n_words", "n_removed")]
    inner = {c: f"other_{k}" for k, c in enumerate(others)}
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *(F.col(c).alias(i) for c, i in inner.items())
    )
    known = rows.where("doc_id IS NOT NULL")
    repeated = repeated_windows(
        known,
        shared_blocks(known.select("doc_id", "text"), width),
        lambda words, offsets: window_hashes(words, offsets, width),
        width,
        window,
        only_later=True,
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, offsets = word_hashes(batch.column("text"))
            hashes, at = window_hashes(words, offsets, window)
            again = own_keys(even(hashes), rows_of(offsets)[at], batch.column("keys"))
            gone = covered(at[again], window, len(words))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
            texts = batch.column("text")
            changed = np.flatnonzero(removed)
            if len(changed):
                texts = texts.to_pylist()
                for row in changed:
                    kept = np.flatnonzero(~gone[offsets[row] : offsets[row + 1]])
                    split = texts[row].encode().split()
                    texts[row] = b" ".join([split[k] for k in kept]).decode()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.string()),
                    *(batch.column(i) for i in inner.values()),
                    pa.array(np.diff(offsets)),
                    pa.array(removed.astype(np.int64)),
                ],
                names=["doc_id", "text", *inner.values(), "n_words", "n_removed"],
            )

    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    unnamed = rows.where("doc_id IS NULL").withColumns(
        {"n_words": F.when(F.col("text").isNull(), 0).otherwise(words).cast("long"), "n_removed": F.lit(0).cast("long")}
    )
    stripped = with_keys(known, repeated, "left").mapInArrow(strip, unnamed.schema).unionByName(unnamed)
    back = {"doc_id": id_column, "text": text_column} | {i: c for c, i in inner.items()}
    return stripped.select(*(F.col(i).alias(c) for i, c in back.items()), "n_words", "n_removed").select(
        *(c for c in docs.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed"
    )

"""Passages that several documents hold, found from anchors.

An anchor is a key of a few consecutive words that several documents share.
Around each, every window of ``window`` words is compared exactly by its own
hash, so the repeats extend left and right as far as the texts agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.exchange import from_bytes, shared_keys
from cartlens.llm.hashing import mix, rows_of, window_hashes, word_hashes

Anchors = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The columns doc_id and text of the rows that have an id."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id IS NOT NULL")


def with_keys(docs: DataFrame, keys: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with each document's keys; the texts are shuffled but not sorted."""
    return docs.join(keys.hint("shuffle_hash"), "doc_id", how)


def own_keys(hashes: np.ndarray, rows: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Whether each hash is among the keys of its own row."""
    salts = mix(np.arange(1, len(keys) + 1, dtype=np.uint64))
    own = [from_bytes(k.as_py()) if k.is_valid else np.zeros(0, np.uint64) for k in keys]
    salted = np.concatenate([k ^ salt for k, salt in zip(own, salts)]) if own else np.zeros(0, np.uint64)
    return np.isin(hashes ^ salts[rows], salted)


def covered(starts: np.ndarray, widths: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window that starts at one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + widths, n), -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_windows(
    docs: DataFrame, shared: DataFrame, anchors: Anchors, width: int, window: int, **ranks: bool
) -> DataFrame:
    """Per document, hashes of its windows that other documents hold too: ``doc_id, keys``.

    ``shared`` has each document's shared anchor keys, ``anchors`` finds all
    anchor keys of a batch with the words they start at, and ``width`` is an
    anchor's number of words.  ``ranks`` goes to ``shared_keys``.
    """

    def near_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = word_hashes(batch.column("text"))
        rows = rows_of(offsets)
        keys, at = anchors(words, offsets)
        at = at[own_keys(keys, rows[at], batch.column("keys"))]
        reach = window - width
        near = covered(np.maximum(at - reach, 0), reach + 1, len(words))
        hashes, at = window_hashes(words, offsets, window)
        at_near = near[at]
        ids = batch.column("doc_id").to_numpy()
        return even(hashes[at_near]), ids[rows[at[at_near]]]

    return shared_keys(with_keys(docs, shared), near_anchors, **ranks)


def even(hashes: np.ndarray) -> np.ndarray:
    """Hashes with a free lowest bit."""
    return hashes & ~np.uint64(1)

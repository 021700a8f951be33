"""Find passages that several documents hold, with a sparse suffix array.

A full suffix array has an entry for every word.  Here only the suffixes at
minimisers stay: in every run of ``GAP`` positions the one whose next words
hash lowest, which is the same position in every copy of a passage.  The
suffixes are ordered by their words, a group of words at a time, over ranges
that are sorted independently, and neighbours that agree in all groups are
anchors, extended to both sides as far as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.exchange import shared_keys
from cartlens.llm.hashing import blocks, rows_of, window_hashes, word_hashes
from cartlens.llm.repeats import covered, even, identified, own_keys, repeated_windows, with_keys

#: Words that a passage must have to count as repeated.
WINDOW = 50
#: Positions of which one suffix at least is kept, and words hashed to choose it.
GAP = 16
SEED_WORDS = 8

_SPANS = pa.list_(pa.struct([("start_word", pa.int64()), ("n_words", pa.int64()), ("in_earlier", pa.bool_())]))


def _reduce_ahead(values: np.ndarray, n: int, keep) -> np.ndarray:
    """``keep`` (minimum or maximum) of each value and the ``n`` - 1 after it, as far as there are any."""
    span = 1
    while span < n:
        step = min(span, n - span)
        values = np.concatenate([keep(values[:-step], values[step:]), values[-step:]]) if len(values) > step else values
        span += step
    return values


def minimisers(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each word starts a kept suffix."""
    seeds = np.full(len(words), np.iinfo(np.uint64).max)
    hashes, at = window_hashes(words, offsets, SEED_WORDS)
    seeds[at] = hashes
    lowest = _reduce_ahead(seeds, GAP, np.minimum)
    return _reduce_ahead(lowest[::-1], GAP, np.maximum)[::-1] == seeds


def suffixes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of the kept suffixes' first ``length`` words, and the word that each starts at.

    The first group of words gives the highest bits, so keys are in the order
    of the first group, then the second, then the third.
    """
    kept = minimisers(words, offsets)
    _, at = window_hashes(words, offsets, length)
    at = at[kept[at]]
    keys, start = np.zeros(len(at), np.uint64), 0
    for bits, end in ((24, length // 3), (20, 2 * length // 3), (20, length)):
        hashes, found = window_hashes(words, offsets, end - start)
        group = np.zeros(len(words), np.uint64)
        group[found] = hashes
        keys = keys << np.uint64(bits) | group[at + start] >> np.uint64(64 - bits)
        start = end
    return keys, at


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """``doc_id, n_words, n_repeated, n_removable, passages`` of every document that shares a passage with another.

    A passage is a maximal run of words covered by windows of ``window`` words
    that another document holds exactly alike.  ``passages`` lists them in
    order by first word (from 0) and length; where only a part also stands in
    a document with a smaller id, that part is an entry of its own with
    ``in_earlier`` set, and ``n_removable`` counts such words.  Null and empty
    texts and rows without an id share nothing; rows with the same id count as
    one document.  Other columns are not read.
    """
    length = window - GAP + 1
    known = identified(docs, id_column, text_column)

    def kept(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = word_hashes(batch.column("text"))
        keys, at = suffixes(words, offsets, length)
        return keys, batch.column("doc_id").to_numpy()[rows_of(offsets)[at]]

    repeated = repeated_windows(
        known, shared_keys(known, kept), lambda words, offsets: suffixes(words, offsets, length), length, window, mark_later=True
    )

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, offsets = word_hashes(batch.column("text"))
            hashes, at = window_hashes(words, offsets, window)
            rows, keys = rows_of(offsets), batch.column("keys")
            later = own_keys(even(hashes) | np.uint64(1), rows[at], keys)
            shared = later | own_keys(even(hashes), rows[at], keys)
            state = covered(at[shared], window, len(words)).astype(np.int64) + covered(at[later], window, len(words))
            new = np.ones(len(words), bool)
            new[1:] = (state[1:] != state[:-1]) | (rows[1:] != rows[:-1])
            starts = np.flatnonzero(new)
            sizes = np.diff(np.append(starts, len(words)))
            lists = [[] for _ in range(batch.num_rows)]
            for start, size in zip(starts[state[starts] > 0], sizes[state[starts] > 0]):
                row = rows[start]
                lists[row].append({"start_word": start - offsets[row], "n_words": size, "in_earlier": state[start] == 2})
            count = lambda mask: pa.array(np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), count(state > 0), count(state == 2), pa.array(lists, _SPANS)],
                names=["doc_id", "n_words", "n_repeated", "n_removable", "passages"],
            )

    return with_keys(known, repeated).mapInArrow(
        spans,
        "doc_id long, n_words long, n_repeated long, n_removable long, "
        "passages array<struct<start_word: long, n_words: long, in_earlier: boolean>>",
    )

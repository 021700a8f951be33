"""Vectorised word and window hashes of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and
``\\x09``-``\\x0D``).  A word's hash is a polynomial in its bytes, a window's
a polynomial in its words' hashes, both modulo 2**64 with odd multipliers, so
that running sums give every window at once.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, and bytes of text handed on at a time: usually, and where only hashes stay.
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[_SPACE] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BARE_VALUES = _LOWER_VALUES.copy()
_BARE_VALUES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, SLICE_BYTES)
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables[0][:n], self.tables[1][:n]


_IN_WORD, _IN_WINDOW = _Powers(0x9E3779B97F4A7C15), _Powers(0xC2B2AE3D27D4EB4F)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string (UTF-8) or binary column and the offsets of its rows; null is empty."""
    if pa.types.is_binary(texts.type):
        texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    else:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def release_memory() -> None:
    """Give memory that isn't used any more back to the system.

    Python workers live on between tasks, and would each keep the most that
    any task has taken, beside the JVM and the other workers.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only glibc has this call
        ctypes.CDLL(None).malloc_trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, one row at least; memory is released in the end."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def word_hashes(
    texts: pa.Array, lower: bool = False, bare: bool = False, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words start and end.

    ``lower`` takes A-Z as a-z; ``bare`` does so too and overlooks ASCII
    punctuation after a word; ``stem_bytes`` reads only so many bytes of each word.
    """
    data, offsets = text_bytes(texts)
    values = _BARE_VALUES if bare else _LOWER_VALUES if lower else _BYTE_VALUES
    begin, stop = int(offsets[0]), int(offsets[-1])
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while begin < stop:
        end = min(begin + SLICE_BYTES, stop)
        while end < stop and not _SPACE[data[end - 1]]:  # end a slice after white space
            spaces = np.flatnonzero(_SPACE[data[end : min(end + SLICE_BYTES, stop)]])
            end = end + int(spaces[0]) + 1 if len(spaces) else min(end + SLICE_BYTES, stop)
        part = data[begin:end]
        solid = ~_SPACE[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        rows = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        first[rows] = solid[rows]
        at = np.flatnonzero(first)
        if len(at):
            powers, inverses = _IN_WORD.upto(len(part))
            found = values[part] * powers
            if stem_bytes:
                found[at[0] :][np.arange(at[0], len(part)) - np.repeat(at, np.diff(at, append=len(part))) >= stem_bytes] = 0
            hashes.append(mix(np.add.reduceat(found, at) * inverses[at]))
            starts.append(at + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets).astype(np.int64)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words within one row, and the word that each starts at."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers, inverses = _IN_WINDOW.upto(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    at = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= width)
    return mix((sums[at + width] - sums[at]) * inverses[at] + np.uint64(width)), at


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's shingles of ``width`` words, and the row of each.

    A row with fewer words has its whole sequence as its only shingle.
    """
    hashes, at = window_hashes(words, offsets, width)
    rows = rows_of(offsets)[at]
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if not len(short):
        return hashes, rows
    powers, inverses = _IN_WINDOW.upto(len(words))
    weighted = words * powers
    whole = np.array([weighted[offsets[r] : offsets[r + 1]].sum(dtype=np.uint64) for r in short], np.uint64)
    whole = mix(whole * inverses[offsets[short]] + sizes[short].astype(np.uint64))
    return np.concatenate([hashes, whole]), np.concatenate([rows, short])

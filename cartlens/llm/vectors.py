"""Vectors of an Arrow list column as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Scaled components lie within this distance of 0, so that sums of products fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a vector, and floor(scale * x) of all their components, in double precision.

    A null vector, or one with a null or non-finite component, counts as none.
    Shorter vectors are filled up with zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    there = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    vectors = vectors.take(pa.array(there))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((len(there), lengths.max(initial=0)))
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    proper = np.isfinite(values).all(1)
    scaled = np.floor(values[proper] * scale)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"a component is too large: times {scale} it must lie within {LARGEST} of 0")
    return there[proper], scaled.astype(np.int64)

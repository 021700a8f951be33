"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are fitted by rounds of assignment and averaging over all vectors, in
whole numbers, so the same table always gives the same codes.  To find a
part's nearest entry, the grid cell that the part lies in is looked up first.
An entry is of no use anywhere in a cell if even its nearest corner is farther
than the farthest corner of another entry.  Those left are remembered for the
cell, and the part is compared with them alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.vectors import whole_vectors
from cartlens.session import ensure_checkpoint_dir

#: Side of a grid cell, in scaled units, and cells that a task remembers at most.
CELL = 64
REMEMBERED_CELLS = 50_000

_ROWS = 1024


class NearestEntries:
    """The nearest entry of one codebook, with the entries worth comparing remembered by grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.cells = entries, {}

    def _worth_comparing(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that may be nearest to a point in it."""
        nearest, farthest = np.zeros((2, len(cells), len(self.entries)), np.int64)
        for column, own in zip(cells.T, self.entries.T):
            places, at = np.unique(column, return_inverse=True)
            before, after = places[:, None] * CELL - own, own - (places[:, None] * CELL + CELL - 1)
            nearest += (np.maximum(np.maximum(before, after), 0) ** 2)[at]
            farthest += (np.minimum(before, after) ** 2)[at]
        useful = nearest <= farthest.min(1, keepdims=True)
        return np.split(np.nonzero(useful)[1], np.cumsum(useful.sum(1))[:-1])

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the nearest entries and squared distances; ties go to the lower number."""
        if not len(parts):
            return np.zeros((2, 0), np.int64)
        found = [self._find(parts[k : k + _ROWS]) for k in range(0, len(parts), _ROWS)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = parts // CELL
        names = [cell.tobytes() for cell in cells]
        if len(self.cells) > REMEMBERED_CELLS:
            self.cells.clear()
        new = {name: k for k, name in enumerate(names) if name not in self.cells}
        if new:
            self.cells.update(zip(new, self._worth_comparing(cells[list(new.values())])))
        choices = [self.cells[name] for name in names]
        sizes = np.array([len(x) for x in choices])
        entry, starts = np.concatenate(choices), np.cumsum(sizes) - sizes
        distances = ((np.repeat(parts, sizes, 0) - self.entries[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distances, starts)
        first = np.where(distances == np.repeat(least, sizes), entry, len(self.entries))
        return np.minimum.reduceat(first, starts), least


def _parts(vectors: np.ndarray, n_parts: int) -> list[np.ndarray]:
    if vectors.shape[1] % n_parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {n_parts} equal parts")
    return np.split(vectors, n_parts, 1)


def fit_codebooks(vectors: DataFrame, n_parts: int, n_entries: int, rounds: int, scale: int) -> list[np.ndarray]:
    """One codebook for each part, from ``vec_id, vector``.

    They start as the parts of the vectors with the smallest ids.  In every
    round each entry moves to the average of the parts nearest to it, rounded
    down; an entry without any stays.  The driver holds the codebooks alone.
    """

    def proper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(whole_vectors(batch.column("vector"), scale)[0]))

    start = vectors.mapInArrow(proper, vectors.schema).orderBy("vec_id", "vector").limit(n_entries).toArrow()
    _, values = whole_vectors(start.column("vector"), scale)
    books = _parts(values, n_parts)
    for _ in range(rounds if len(values) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books=tuple(books)) -> Iterator[pa.RecordBatch]:
            nearest = [NearestEntries(book) for book in books]
            sums = np.zeros((len(books), *books[0].shape), np.int64)
            counts = np.zeros(sums.shape[:2], np.int64)
            for batch in batches:
                _, values = whole_vectors(batch.column("vector"), scale)
                for k, part in enumerate(_parts(values, n_parts) if len(values) else []):
                    entry, _ = nearest[k].find(part)
                    np.add.at(sums[k], entry, part)
                    counts[k] += np.bincount(entry, minlength=counts.shape[1])
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

        added = vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
        books = [book.copy() for book in books]
        for row in added.agg(F.sum("n"), *[F.sum(F.col("sums")[k]) for k in range(books[0].shape[1])]).collect():
            books[row[0]][row[1]] = np.array(row[3:]) // row[2]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], scale: int) -> DataFrame:
    """``vectors`` with ``code``, the numbers of the nearest entries as one byte each, and ``error``, their squared distances summed.

    Rows without a proper vector have no row in the result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in books]
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), scale)
            found = [near.find(part) for near, part in zip(nearest, _parts(values, len(books)))] if len(rows) else []
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8) if found else []
            errors = sum((distance for _, distance in found), np.zeros(len(rows), np.int64))
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)], names=[*batch.schema.names, "code", "error"])

    types = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(encode, f"{types}, code binary, error long")


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, code, error, label_error`` for every proper vector, and the codebooks.

    ``code`` has one byte for each of ``n_parts`` equal parts; ``n_entries``
    is 256 at most.  ``error`` is the squared distance between the vector, as
    floor(scale * x), and its code's entries; ``label_error`` sums it over all
    rows with the same label, null being a label too.  Rows whose vector is
    null or has null or non-finite components are left out.  All others must
    have the same length.  Repeated rows count, and are returned, as often as
    they occur.  A table without vectors gives no rows and empty codebooks.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    books = fit_codebooks(rows.select("vec_id", "vector"), n_parts, n_entries, rounds, scale)
    coded = encode_vectors(rows, books, scale).drop("vector").checkpoint()
    sums = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    found = coded.join(sums, F.col("label").eqNullSafe(F.col("same_label")))
    return found.select("vec_id", "code", "error", "label_error"), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

"""Exact search for the vectors with the largest inner products, on bit-sliced indexes.

Vectors are dealt into blocks.  A block's index holds, for each component and
each bit of its values, one bitmap over the block's vectors.  A query's inner
products with all of them are sums of such bitmaps, shifted and negated by the
digits of the query's own components, and so come out as bitmaps too: one for
each bit of the score.  Going down from the highest bit, these tell the best
rows without a score being read.  Where rows tie at the border, the smallest
ids are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.vectors import whole_vectors

#: Vectors of a block and queries that search it in one task, about.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 256

INDEX_TYPE = "block int, ids binary, lows binary, components binary, bits binary, slices binary"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def _by_id(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their whole-number vectors; of rows that share an id the one with the smallest vector counts."""
    rows, values = whole_vectors(table.column("vector"), scale)
    ids = table.column("vec_id").to_numpy()[rows]
    order = np.lexsort((*values.T[::-1], ids))
    order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
    return ids[order], values[order]


class BitSlices:
    """One bitmap over all rows for each bit of each component, counted from the component's lowest value."""

    def __init__(self, lows: np.ndarray, components: np.ndarray, bits: np.ndarray, slices: np.ndarray):
        self.lows, self.components, self.bits, self.slices = lows, components, bits, slices

    @classmethod
    def of(cls, values: np.ndarray) -> BitSlices:
        lows = values.min(0)
        above = values - lows
        places = [(c, b) for c, most in enumerate(above.max(0)) for b in range(int(most).bit_length())]
        padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
        padded[: len(values)] = above
        slices = [np.packbits((padded[:, c] >> b & 1).astype(np.uint8), bitorder="little").view(np.uint64) for c, b in places]
        components, bits = np.array(places, np.int64).reshape(-1, 2).T
        return cls(lows, components, bits, np.stack(slices) if slices else np.zeros((0, len(padded) // 64), np.uint64))

    def products(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Bitmaps of all rows' inner products with the query, lowest bit first, and the number to add to each."""
        width = min(len(query), len(self.lows))
        factors = np.zeros(len(self.lows), np.int64)
        factors[:width] = query[:width]
        size, base = np.abs(factors), int(factors @ self.lows)
        # Digits 1 and -1 of each factor, of which no two neighbours are set.
        plus, minus = (3 * size & ~size) >> 1, (size & ~(3 * size)) >> 1
        plus, minus = np.where(factors < 0, minus, plus)[self.components], np.where(factors < 0, plus, minus)[self.components]
        totals, carried, bit = [], [], 0
        last = int(self.bits.max(initial=0)) + int(max(plus.max(initial=0), minus.max(initial=0))).bit_length()
        while bit <= last or carried:
            digit = np.clip(bit - self.bits, 0, 62)
            here = bit >= self.bits
            added, taken = np.flatnonzero(here & (plus >> digit & 1 == 1)), np.flatnonzero(here & (minus >> digit & 1 == 1))
            base -= len(taken) << bit  # -x is the opposite bit less one
            rows = np.concatenate([self.slices[added], ~self.slices[taken], *carried])
            carried = []
            while len(rows) > 1:
                if len(rows) == 2:
                    carried.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
                else:
                    third = len(rows) // 3
                    a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                    either = a ^ b
                    carried.append(a & b | either & c)
                    rows = np.concatenate([either ^ c, rows[3 * third :]])
            totals.append(rows[0] if len(rows) else np.zeros(self.slices.shape[1], np.uint64))
            bit += 1
        return np.stack(totals), base


def best_rows(totals: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` allowed rows with the largest totals; of rows that tie the first ones."""
    sure, open_rows, missing = np.zeros_like(allowed), allowed, k
    for bitmap in totals[::-1]:
        higher = open_rows & bitmap
        n = int(np.bitwise_count(higher).sum())
        if n > missing:
            open_rows = higher
        else:
            sure, open_rows, missing = sure | higher, open_rows & ~bitmap, missing - n
        if not missing:
            break
    return np.concatenate([_rows(sure), _rows(open_rows)[:missing]])


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner products.

    Both tables have an id and a vector; components x count as floor(scale *
    x), so scores are exact whole numbers.  Ties go to the smaller id.  A query
    doesn't find rows with its own id.  Rows without an id, and vectors that
    are null or hold null or non-finite values, take no part; of different
    vectors with one id the smallest counts.  Vectors of unequal length are
    compared over the components that both have.  All pairs of a query and a
    vector are looked at, a block of each at a time.
    """
    typed = [t.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where("vec_id IS NOT NULL") for t in (vectors, queries)]
    n_blocks, n_parts = (max(1, -(-t.count() // size)) for t, size in zip(typed, (BLOCK_ROWS, BLOCK_QUERIES)))

    def index(table: pa.Table) -> pa.Table:
        ids, values = _by_id(table, scale)
        if not len(ids):
            return pa.table({"block": pa.array([], pa.int32())} | {c: pa.array([], pa.binary()) for c in ("ids", "lows", "components", "bits", "slices")})
        made = BitSlices.of(values)
        parts = {"ids": ids, "lows": made.lows, "components": made.components, "bits": made.bits, "slices": made.slices}
        return pa.table({"block": table.column("block")[:1]} | {c: pa.array([x.tobytes()], pa.binary()) for c, x in parts.items()})

    def search(blocks: pa.Table, asked: pa.Table) -> pa.Table:
        found = [_FOUND.empty_table()]
        if blocks.num_rows and asked.num_rows:
            block = {c: np.frombuffer(blocks.column(c)[0].as_py(), np.int64) for c in blocks.column_names[2:]}
            ids = block["ids"]
            slices = BitSlices(block["lows"], block["components"], block["bits"], block["slices"].view(np.uint64).reshape(len(block["bits"]), -(-len(ids) // 64)))
            everyone = np.packbits(np.arange(-(-len(ids) // 64) * 64) < len(ids), bitorder="little").view(np.uint64)
            for query_id, query in zip(*_by_id(asked, scale)):
                totals, base = slices.products(query)
                own = int(np.searchsorted(ids, query_id))
                allowed = everyone.copy()
                if own < len(ids) and ids[own] == query_id:
                    allowed[own // 64] &= _ONES ^ np.uint64(1 << own % 64)
                rows = best_rows(totals, allowed, k)
                bits = (totals[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
                scores = base + (bits << np.arange(len(bits))[:, None]).sum(0)
                found.append(pa.table([np.full(len(rows), query_id), ids[rows], scores], schema=_FOUND))
        return pa.concat_tables(found)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int").alias("part")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    indexes = typed[0].select(block, "vec_id", "vector").groupBy("block").applyInArrow(index, INDEX_TYPE)
    indexes = indexes.select(every(n_parts, "part"), "*").groupBy("block", "part")
    asked = typed[1].select(every(n_blocks, "block"), part, "vec_id", "vector").groupBy("block", "part")
    found = indexes.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

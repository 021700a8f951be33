"""Items that are linked to the same others, found by multiplying matrices block by block.

Nearly all items of a large shop are linked to nearly all others, so a join over
common links has a row for every three items.  Here, each task multiplies the
weights of two blocks of items, and only the best finds of each item leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most items of a block, fewest blocks, and links multiplied at a time.
BLOCK_ITEMS = 2048
LEAST_BLOCKS = 5
COLUMNS = 4096
#: Likeness is compared in millionths.
PARTS = 1_000_000


def unlinked_alike(links: DataFrame, n_items: int, k: int) -> DataFrame:
    """For each item, the ``k`` items without a link to it whose links are most like its own.

    ``links`` has item and other, numbers from 0 to ``n_items`` - 1, and weight, once
    for each direction.  Likeness is the cosine of two items' weights, rounded to six
    decimals; zeros are left out.  Columns: item, item_rank, other, similarity; of
    equally similar items the smaller numbers come first.
    """
    blocks = max(LEAST_BLOCKS, -(-n_items // BLOCK_ITEMS))
    side = -(-n_items // blocks)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of the same block of items, as lists."""
        for batch in batches:
            block = batch.column("item").to_numpy() % blocks
            ends = pa.array(np.append(0, np.cumsum(np.bincount(block, minlength=blocks))), pa.int32())
            links = batch.take(pa.array(np.argsort(block, kind="stable")))
            lists = [pa.ListArray.from_arrays(ends, links.column(c)) for c in ("item", "other", "weight")]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), *lists], names=["block", "item", "other", "weight"])

    def best(score: np.ndarray, own: int, others: int) -> pa.RecordBatch:
        order = score * side + np.arange(side - 1, -1, -1)
        top = np.argpartition(order, -k, axis=1)[:, -k:] if side > k else np.tile(np.arange(side), (side, 1))
        found = np.take_along_axis(score, top, 1)
        row, place = np.nonzero(found)
        columns = [row * blocks + own, top[row, place] * blocks + others, found[row, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "other", "score"])

    def compare(rows: pa.Table) -> pa.Table:
        left, right = rows.column("left")[0].as_py(), rows.column("right")[0].as_py()
        item, other, weight = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("item", "other", "weight"))
        length = np.sqrt(np.bincount(item, weight * weight, n_items))
        score = np.zeros((side, side))
        for start in range(0, n_items, COLUMNS):
            now = (other >= start) & (other < start + COLUMNS) & (weight > 0)
            halves = []
            for block in (left, right):
                own = now & (item % blocks == block)
                halves.append(np.zeros((side, min(COLUMNS, n_items - start))))
                halves[-1][item[own] // blocks, other[own] - start] = weight[own] / length[item[own]]
            score += halves[0] @ halves[1].T
        score = np.floor(score * PARTS + 0.5).astype(np.int64)
        linked = (item % blocks == left) & (other % blocks == right)
        score[item[linked] // blocks, other[linked] // blocks] = 0
        if left == right:
            np.fill_diagonal(score, 0)
            return pa.Table.from_batches([best(score, left, right)])
        return pa.Table.from_batches([best(score, left, right), best(score.T, right, left)])

    numbers = links.select(F.col("item").cast("int"), F.col("other").cast("int"), "weight")
    lists = numbers.mapInArrow(gather, "block int, item array<int>, other array<int>, weight array<double>")
    pairs = lists.where(F.size("item") > 0).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = pairs.select(F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"), "item", "other", "weight")
    found = pairs.groupBy("left", "right").applyInArrow(compare, "item long, other long, score long")
    ranked = found.withColumn("item_rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "other")))
    return ranked.where(F.col("item_rank") <= k).select("item", "item_rank", "other", (F.col("score") / F.lit(float(PARTS))).alias("similarity"))

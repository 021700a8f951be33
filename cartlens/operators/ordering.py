"""Ordering helpers that stay distributed.

A global ``row_number()`` window without a partition moves every row into a
single task.  ``with_global_position`` instead range-partitions and sorts in
parallel, counts the rows of each partition, and adds each partition's
offset, which is a table of one row per partition.

Row ids depend on the partition a row lands in, and adaptive execution may
coalesce shuffle partitions differently for each consumer of a shuffle, so
the sorted, id-tagged rows are checkpointed once (to the shared checkpoint
folder) and both the size count and the final join read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, *order_cols, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending order of ``order_cols``.

    The order columns must identify rows (unique keys) for the positions to
    be gap-free and deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ensure_checkpoint_dir(df.sparkSession)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True).select(
        "*",
        F.shiftright("_rid", _LOCAL_BITS).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: small by construction, so broadcasting it is safe.
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("long")
    return joined.withColumn(name, pos).drop("_rid", "_part", "_local", "_offset")

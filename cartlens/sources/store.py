"""Partitioned Parquet tables: declared schemas, partition replacement and
small manifests that make batch jobs idempotent.

Partition replacement writes the new rows of the touched partitions to a
fresh staging folder first and then overwrites only those partitions
(dynamic partition overwrite), because Spark cannot overwrite a path it is
reading in the same job.  The staging folder was made by the same run and is
removed afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from cartlens.sources.files import path_exists, remove_own_dir

BASKET_TABLE_SCHEMA = StructType(
    [
        StructField("source_path", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("date_text", StringType(), True),
        StructField("sale_date", DateType(), True),
        StructField("items", ArrayType(StringType(), True), True),
        StructField("month", StringType(), True),
    ]
)

RECEIPT_BASKET_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), True),
        StructField("store_code", StringType(), True),
        StructField("sold_at", TimestampNTZType(), True),
        StructField("items", ArrayType(StringType(), True), True),
        StructField("month", StringType(), True),
    ]
)

MONTHLY_COUNT_SCHEMA = StructType(
    [
        StructField("item", StringType(), True),
        StructField("item_count", LongType(), True),
        StructField("month", StringType(), True),
    ]
)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df`` and leave the others.

    Rows are rebalanced by partition first: small partitions get one file, and
    one that holds most rows is split over as many tasks and files as its size
    asks for (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each).
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned table read with its declared schema (partition values stay text)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, staging_root: str) -> None:
    """Overwrite the touched partitions of ``path`` with ``rows`` (which may
    be derived from ``path`` itself) through a staging copy."""
    staging = f"{staging_root}/staging-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(staging)
    write_partitions(spark.read.parquet(staging), path, partition_col)
    remove_own_dir(spark, staging)


def manifest_has(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Whether a batch id is already recorded in a manifest folder."""
    if not path_exists(spark, path):
        return False
    return spark.read.parquet(path).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def batch_count(spark: SparkSession, path: str) -> int:
    """Number of batches recorded in a manifest folder."""
    if not path_exists(spark, path):
        return 0
    return spark.read.parquet(path).count()


def record_batch(spark: SparkSession, path: str, batch_id: str, **fields) -> None:
    """Append one row for a finished batch to a manifest folder."""
    row = {"batch_id": batch_id, **{k: str(v) for k, v in fields.items()}}
    spark.createDataFrame([row]).write.mode("append").parquet(path)


class SnapshotTable:
    """A table that is published as a whole, so that rows which are gone from a new result are gone from the table.

    Every ``publish`` writes all rows to a folder of its own under ``root`` and
    then records it.  Readers take the latest recorded snapshot, so they never
    see half of one, and a run that stops early changes nothing.  Earlier
    snapshots stay until the owner of the folder deletes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.published = self.root + "/published"

    def publish(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the table."""
        name = f"snapshot-{uuid.uuid4().hex[:12]}"
        number = batch_count(self.spark, self.published) + 1
        rows.hint("rebalance").write.mode("errorifexists").parquet(f"{self.root}/{name}")
        record_batch(self.spark, self.published, name, number=number)

    def read(self) -> DataFrame:
        """The rows published last; fails if there are none yet."""
        latest = self.spark.read.parquet(self.published).orderBy(F.col("number").cast("long").desc(), F.col("batch_id").desc()).first()
        return self.spark.read.parquet(f"{self.root}/{latest.batch_id}")

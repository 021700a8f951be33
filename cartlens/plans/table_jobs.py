"""Jobs that build and maintain stored basket and count tables.

* ``basket_table_load_job``: till logs parsed once into a basket table
  partitioned by month; undated lines quarantined; a rerun over the same
  input replaces its partitions instead of duplicating rows.
* ``receipt_basket_load_job``: receipt lines assembled into one basket per
  receipt, partitioned by month.
* ``ReceiptBasketStore``: the receipt basket table kept current as late lines
  arrive.  Each merged batch writes new versions of the receipts it touches
  only; readers take each receipt's latest version.  Batches are recorded,
  so replaying one changes nothing.
* ``MonthlyCountStore``: monthly item counts kept current as new log files
  arrive, adding to existing counts without recounting history; merged files
  are recorded so a replayed batch adds nothing.
* ``basket_text_export_job``: receipt baskets written as log lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartlens.functions.columns import calendar_date, unpadded_month, utc_instant
from cartlens.operators import receipts as RC
from cartlens.operators import sales as S
from cartlens.operators.baskets import log_lines, parse_lines
from cartlens.plans.report_jobs import load_log_lines, undated_lines
from cartlens.session import ensure_checkpoint_dir, fresh_dir
from cartlens.sources.files import LINE_SCHEMA, path_exists, require_new_dir
from cartlens.sources.store import (
    BASKET_TABLE_SCHEMA,
    MONTHLY_COUNT_SCHEMA,
    RECEIPT_BASKET_SCHEMA,
    batch_count,
    manifest_has,
    read_table,
    record_batch,
    replace_partitions,
    write_partitions,
)
from cartlens.sources.tables import receipt_lines, table_path, till_log

BASKET_COLUMNS = ("source_path", "line_no", "date_text", "month", "sale_date", "items")
RECEIPT_COLUMNS = ("receipt_id", "store_code", "sold_at", "month", "items")


# ---------------------------------------------------------- log baskets


def validated_baskets(lines: DataFrame) -> DataFrame:
    """Baskets with a month, plus sale_date when the date text is a real date."""
    return (
        parse_lines(lines)
        .where(F.col("month").isNotNull())
        .withColumn("sale_date", calendar_date("date_text"))
        .select(*BASKET_COLUMNS)
    )


def basket_table_load_job(spark: SparkSession, inputs, table_dir: str, input_format: str = "table") -> DataFrame:
    """Parse till logs into the basket table at ``table_dir``.

    Lines without a month go to ``<table_dir>_quarantine`` with their raw
    text; empty lines are dropped.  Partitions are replaced, so rerunning over
    the same input leaves one row per line.
    """
    lines = load_log_lines(spark, inputs, input_format)
    undated_lines(lines).write.mode("overwrite").parquet(table_dir + "_quarantine")
    write_partitions(validated_baskets(lines), table_dir, "month")
    return read_table(spark, table_dir, BASKET_TABLE_SCHEMA).select(*BASKET_COLUMNS)


def run_basket_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_table_load_job(spark, [table_path(data_dir, "till_log")], fresh_dir(spark, "basket_table"))


# ------------------------------------------------------- receipt baskets


def receipt_basket_load_job(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Receipt lines to one deduplicated basket per receipt, partitioned by month."""
    write_partitions(RC.receipt_baskets(lines), table_dir, "month")
    return read_table(spark, table_dir, RECEIPT_BASKET_SCHEMA).select(*RECEIPT_COLUMNS)


def run_receipt_basket_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_basket_load_job(spark, receipt_lines(spark, data_dir), fresh_dir(spark, "receipt_baskets"))


_LINE = StructType([StructField("line_no", IntegerType(), True), StructField("item", StringType(), True)])
RECEIPT_STATE_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), True),
        StructField("store_code", StringType(), True),
        StructField("sold_at", TimestampNTZType(), True),
        StructField("lines", ArrayType(_LINE, True), True),
        StructField("version", LongType(), True),
    ]
)


class ReceiptBasketStore:
    """Receipt baskets kept current under late and repeated lines.

    Layout under ``root``: ``versions/`` holds one row per receipt and merged
    batch (receipt_id, store_code, sold_at, its distinct non-null lines and
    the batch's version number), partitioned by version; ``batches/`` lists
    merged batch ids with their version.
    A merge rewrites only the receipts its lines touch; every other receipt
    keeps the file it was written to.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = self.root + "/versions"
        self.batches = self.root + "/batches"

    def _all_versions(self) -> DataFrame:
        return read_table(self.spark, self.versions, RECEIPT_STATE_SCHEMA)

    def current(self) -> DataFrame:
        """The latest version of every receipt (one shuffle on receipt_id)."""
        latest = self._all_versions().groupBy("receipt_id").agg(
            F.max_by(F.struct("store_code", "sold_at", "lines"), F.col("version")).alias("v")
        )
        return latest.select("receipt_id", "v.store_code", "v.sold_at", "v.lines")

    def baskets(self) -> DataFrame:
        """receipt_id, store_code, sold_at, month, items of the current versions."""
        cur = self.current()
        return cur.select(
            "receipt_id",
            "store_code",
            "sold_at",
            unpadded_month("sold_at").alias("month"),
            F.transform("lines", lambda e: e["item"]).alias("items"),
        )

    def merge(self, lines: DataFrame, batch_id: str) -> bool:
        """Merge receipt lines as batch ``batch_id``; False if already merged."""
        if manifest_has(self.spark, self.batches, batch_id):
            return False
        version = batch_count(self.spark, self.batches) + 1
        entry = F.when(F.col("item").isNotNull(), F.struct(F.col("line_no").cast("int").alias("line_no"), "item"))
        incoming = lines.groupBy("receipt_id").agg(
            F.min("store_code").alias("n_store"),
            F.min("sold_at").alias("n_sold"),
            F.collect_set(entry).alias("n_lines"),
        )
        touched = incoming.select("receipt_id")
        old = self.current().join(touched, "receipt_id", "left_semi")
        merged = incoming.join(old, "receipt_id", "left").select(
            "receipt_id",
            F.least("store_code", "n_store").alias("store_code"),
            F.least("sold_at", "n_sold").alias("sold_at"),
            F.array_sort(F.array_union(F.coalesce("lines", F.array().cast(ArrayType(_LINE))), "n_lines")).alias(
                "lines"
            ),
            F.lit(version).cast("long").alias("version"),
        )
        staged = fresh_dir(self.spark, "receipt-merge")
        merged.write.mode("errorifexists").parquet(staged)
        self.spark.read.schema(RECEIPT_STATE_SCHEMA).parquet(staged).write.mode("append").partitionBy(
            "version"
        ).parquet(self.versions)
        record_batch(self.spark, self.batches, batch_id, version=version)
        return True

    def compact(self, root: str) -> "ReceiptBasketStore":
        """Write the current version of every receipt as a single version of
        a new store at ``root`` (a new folder), keeping the merged batch ids
        so replays stay no-ops.  Readers switch to the new store; this store
        is left as it is."""
        target = ReceiptBasketStore(self.spark, root)
        if path_exists(self.spark, target.versions):
            raise FileExistsError(f"store already exists: {root}")
        self.current().withColumn("version", F.lit(1).cast("long")).write.partitionBy("version").parquet(
            target.versions
        )
        if path_exists(self.spark, self.batches):
            self.spark.read.parquet(self.batches).withColumn("version", F.lit("1")).write.parquet(target.batches)
        return target


DEFAULT_RECEIPT_CUTOFF = "2024-12-01 00:00:00"


def basket_table_upsert_job(spark: SparkSession, lines: DataFrame, root: str,
                            cutoff: str = DEFAULT_RECEIPT_CUTOFF) -> DataFrame:
    """Build the receipt basket table from lines loaded before ``cutoff``, then
    merge the lines loaded at or after it (twice, to show a replay is a
    no-op); returns the current baskets."""
    store = ReceiptBasketStore(spark, root)
    cut = utc_instant(cutoff)
    store.merge(lines.where(F.col("loaded_at") < cut), f"loaded-before-{cutoff}")
    late = lines.where(F.col("loaded_at") >= cut)
    store.merge(late, f"loaded-from-{cutoff}")
    store.merge(late, f"loaded-from-{cutoff}")
    return store.baskets()


def run_basket_table_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_table_upsert_job(spark, receipt_lines(spark, data_dir), fresh_dir(spark, "receipt_upsert"))


# --------------------------------------------------- monthly count store


class MonthlyCountStore:
    """Monthly item counts updated by batches of new log files.

    Every merge writes the counts of its files, their paths and their undated
    lines to folders of its own, and last of all one row to ``commits/``.
    Readers add up the counts of committed merges, so a merge that stops
    anywhere leaves nothing behind that counts, and can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = self.root + "/commits"

    def _committed(self, name: str, schema: StructType) -> DataFrame:
        rows = read_table(self.spark, f"{self.root}/{name}", StructType([*schema.fields, StructField("merge", StringType())]))
        commits = read_table(self.spark, self.commits_path, StructType([StructField("batch_id", StringType())]))
        return rows.join(commits.select(F.col("batch_id").alias("merge")), "merge", "left_semi").drop("merge")

    def counts(self) -> DataFrame:
        added = self._committed("counts", MONTHLY_COUNT_SCHEMA)
        return added.groupBy("month", "item").agg(F.sum("item_count").cast("long").alias("item_count"))

    def merge(self, till_log_rows: DataFrame, batch_id: str) -> None:
        """Add the counts of files not merged yet from ``till_log_rows``."""
        seen = self._committed("files", StructType([StructField("source_path", StringType())]))
        fresh = till_log_rows.join(seen, "source_path", "left_anti")
        ensure_checkpoint_dir(self.spark)
        files = fresh.select("source_path").distinct().checkpoint()
        if files.isEmpty():
            return
        merge, lines = f"{batch_id}-{uuid.uuid4().hex[:12]}", log_lines(fresh)
        undated_lines(lines).write.parquet(f"{self.root}/quarantine/merge={merge}")
        S.monthly_item_counts(parse_lines(lines)).write.parquet(f"{self.root}/counts/merge={merge}")
        files.write.parquet(f"{self.root}/files/merge={merge}")
        record_batch(self.spark, self.commits_path, merge)


DEFAULT_FILE_CUTOFF = "2024-07-01 00:00:00"


def monthly_counts_merge_job(spark: SparkSession, till_log_rows: DataFrame, root: str,
                             cutoff: str = DEFAULT_FILE_CUTOFF) -> DataFrame:
    """Store counts of files modified before ``cutoff``, then merge the later
    files (twice, to show a replay adds nothing); returns the stored counts."""
    store = MonthlyCountStore(spark, root)
    cut = utc_instant(cutoff)
    store.merge(till_log_rows.where(F.col("file_modified_at") < cut), "history")
    later = till_log_rows.where(F.col("file_modified_at") >= cut)
    store.merge(later, "new-files")
    store.merge(later, "new-files-replayed")
    return store.counts()


def run_monthly_counts_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts_merge_job(spark, till_log(spark, data_dir), fresh_dir(spark, "monthly_count_store"))


# ------------------------------------------------------------ text export


def basket_text_export_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Receipt baskets written as ``yyyy-M-d,item,...`` text lines.

    Receipts whose items cannot survive the format go to
    ``<output>_rejected`` with the reason.  Returns receipt_id and line of the
    written baskets.
    """
    require_new_dir(spark, output_dir)
    ensure_checkpoint_dir(spark)
    export = RC.log_line_export(RC.receipt_baskets(lines)).checkpoint(eager=True)
    export.where(F.col("reject_reason").isNotNull()).select("receipt_id", "reject_reason").write.mode(
        "errorifexists"
    ).parquet(output_dir + "_rejected")
    ok = export.where(F.col("reject_reason").isNull()).select("receipt_id", "line")
    ok.select("line").write.mode("errorifexists").text(output_dir)
    return ok


def run_basket_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_text_export_job(spark, receipt_lines(spark, data_dir), fresh_dir(spark, "basket_text_export"))


def read_exported_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines written by ``basket_text_export_job``, as a one-column table."""
    return spark.read.schema(LINE_SCHEMA).text(output_dir)

"""Jobs that build tables for planning from the receipt export.

* ``store_daily_sales_job``: receipts, units and revenue per store and day.
* ``demand_forecast_job``: how many units of each item the next month will
  sell, with the error that such a forecast had.
* ``sales_history_job``: one clean, dated basket table from the archive, the
  till logs and the receipts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import calendar_date, clean_item_lists, trimmed_text
from cartlens.operators import forecast as FC
from cartlens.operators import receipts as RC
from cartlens.operators import sales as S
from cartlens.operators.baskets import log_baskets
from cartlens.operators.quality import duplicate_lines
from cartlens.session import fresh_dir
from cartlens.sources.files import require_new_dir
from cartlens.sources.store import SnapshotTable
from cartlens.sources.tables import price_list, read_table, receipt_lines, till_log


def store_daily_sales_job(spark: SparkSession, lines: DataFrame, prices: DataFrame, table_dir: str) -> DataFrame:
    """Publish the daily sales of every store at ``table_dir`` and return them as stored.

    A rerun replaces the whole table: a day whose receipts were deleted since
    has no row any more, and lines that were loaded again change nothing.
    """
    table = SnapshotTable(spark, table_dir)
    table.publish(S.store_daily_sales(RC.receipt_baskets(lines), prices))
    return table.read()


def run_store_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_daily_sales_job(spark, receipt_lines(spark, data_dir), price_list(spark, data_dir), fresh_dir(spark, "store_daily_sales"))


def demand_forecast_job(spark: SparkSession, lines: DataFrame, output_dir: str, target_month: str = "2024-12") -> DataFrame:
    """Forecast each item's units in ``target_month`` from the receipts sold before it.

    Writes the forecasts to ``output_dir``, a new folder, and beside it, in
    ``<output>_errors``, how far they and the units of last month and last
    year were from what was sold.  Returns the forecasts as written.
    """
    require_new_dir(spark, output_dir)
    monthly = RC.receipt_monthly_counts(RC.receipt_baskets(lines))
    FC.forecast_units(monthly, target_month).write.parquet(output_dir)
    forecasts = spark.read.parquet(output_dir)
    FC.forecast_errors(forecasts).write.parquet(output_dir + "_errors")
    return forecasts


def run_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_forecast_job(spark, receipt_lines(spark, data_dir), fresh_dir(spark, "demand_forecast"))


def _without_copies(rows: DataFrame, value) -> DataFrame:
    """Rows of stored files, without files that hold the same lines as another under a copy's name."""
    copies = duplicate_lines(rows.select("source_path", "line_no", value.alias("value"))).where("kind = 'copied_file'")
    return rows.join(copies.select("source_path"), "source_path", "left_anti")


def all_baskets(archive: DataFrame, till_log_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Baskets of all three sources: source, basket_id, date_text, sale_date (null unless it is a real date), items (cleaned)."""
    logs = {
        "log": log_baskets(_without_copies(till_log_rows, F.col("value"))),
        "archive": _without_copies(archive, F.to_json(F.struct("date_text", "items"))).dropDuplicates(["source_path", "line_no"]),
    }
    rows = RC.receipt_baskets(lines).select(
        F.lit("receipt").alias("source"),
        F.col("receipt_id").cast("string").alias("basket_id"),
        F.col("sold_at").cast("string").alias("date_text"),
        F.to_date("sold_at").alias("sale_date"),
        "items",
    )
    for source, baskets in logs.items():
        basket_id = F.concat("source_path", F.lit(":"), F.col("line_no").cast("string"))
        date = calendar_date(trimmed_text("date_text"))
        rows = rows.unionByName(baskets.select(F.lit(source).alias("source"), basket_id.alias("basket_id"), "date_text", date.alias("sale_date"), "items"))
    return rows.withColumn("items", clean_item_lists("items"))


def sales_history_job(spark: SparkSession, archive: DataFrame, till_log_rows: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Publish the baskets of all sources that have a real date at ``table_dir``, and the others at ``<table_dir>_quarantine``.

    A rerun replaces both tables as a whole.  Loading rows again, or a copied
    file, changes nothing.
    """
    history, undated = SnapshotTable(spark, table_dir), SnapshotTable(spark, table_dir + "_quarantine")
    baskets = all_baskets(archive, till_log_rows, lines).persist(StorageLevel.DISK_ONLY)  # both tables come from one reading
    try:
        undated.publish(baskets.where("sale_date IS NULL").drop("sale_date"))
        history.publish(baskets.where("sale_date IS NOT NULL").drop("date_text"))
    finally:
        baskets.unpersist()
    return history.read()


def run_sales_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "stored_baskets", ["source_path", "line_no", "date_text", "items"])
    return sales_history_job(spark, archive, till_log(spark, data_dir), receipt_lines(spark, data_dir), fresh_dir(spark, "sales_history"))

"""Readers for the stored tables the jobs consume.

Each reader takes the folder holding the tables and returns a lazy DataFrame
with only the columns the jobs use, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TILL_LOG_COLUMNS = ("source_path", "line_no", "value", "file_modified_at")
RECEIPT_COLUMNS = ("receipt_id", "line_no", "store_code", "sold_at", "item", "loaded_at")
PRICE_COLUMNS = ("item", "price")
COUNT_REPORT_COLUMNS = ("report_path", "line_no", "value")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def till_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw till log lines: source_path, line_no, value, file_modified_at."""
    return read_table(spark, data_dir, "till_log", TILL_LOG_COLUMNS)


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured receipt export rows, one per receipt line load."""
    return read_table(spark, data_dir, "receipt_lines", RECEIPT_COLUMNS)


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit prices in cents, one row per canonical item spelling."""
    return read_table(spark, data_dir, "price_list", PRICE_COLUMNS)


def count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of saved item and pair count reports from earlier rule runs."""
    return read_table(spark, data_dir, "count_reports", COUNT_REPORT_COLUMNS)


def stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log baskets as the basket table load writes them."""
    return read_table(spark, data_dir, "stored_baskets", ("source_path", "line_no", "items"))

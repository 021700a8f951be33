"""Small inputs built inside the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TILL_LOG_DDL = "source_path string, line_no bigint, value string, file_modified_at timestamp"
RECEIPT_DDL = (
    "receipt_id bigint, line_no int, store_code string, sold_at timestamp_ntz, item string, loaded_at timestamp"
)
MODIFIED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def till_log(spark: SparkSession, lines, path: str = "tills/s001/2016-01/t0001.log") -> DataFrame:
    """A till log holding ``lines`` in one file, numbered from 1."""
    rows = [(path, i + 1, v, MODIFIED) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, TILL_LOG_DDL)


def till_log_rows(spark: SparkSession, rows) -> DataFrame:
    """A till log from explicit (source_path, line_no, value) rows."""
    return spark.createDataFrame([(p, n, v, MODIFIED) for p, n, v in rows], TILL_LOG_DDL)


def receipts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RECEIPT_DDL)


def prices(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "item string, price bigint")


# The documented six-basket sample; the spaces before chicken and meat are data.
SAMPLE = [
    "2015-4-29,fish",
    "2015-4-30,fish, chicken",
    "2015-4-30,fish, meat",
    "2015-5-29,meat",
    "2015-5-5,pesce,dolce,vino,uova",
    "2015-9-14,pane",
]

# Order, repeats and ties across two months.
ORDERED = [
    "2016-2-1,pane,latte",
    "2016-2-9,latte,pane",
    "2016-2-20,pesce,vino,vino",
    "2016-10-3,pane,latte,uova",
    "2016-10-7,pane",
]

# Unit prices of the sample's revenue program: pesce 10, the rest 2.
SAMPLE_PRICES = [
    ("pesce", 10),
    ("latte", 2),
    ("uova", 2),
    ("formaggio", 2),
    ("dolce", 2),
    ("vino", 2),
    ("pane", 2),
    ("insalata", 2),
]


def rows(df: DataFrame, *cols):
    """Collected rows as sorted tuples of the given columns."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())

"""Saved count reports: parsing and confidence without rescanning baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import saved_counts as SC
from cartlens.sources.tables import count_reports


def saved_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, each (report_path, line_no) once.

    Rows sharing a (report_path, line_no) are copies, so de-duplicating whole
    rows is a hash aggregate (no sort) with the same result.
    """
    return count_reports(spark, data_dir).select("report_path", "line_no", "value").distinct()


def read_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved report lines that parse, as typed item and pair rows."""
    return SC.read_saved_counts(saved_report_lines(spark, data_dir))


def confidence_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule confidence per run from saved item and pair counts."""
    rules, _ = SC.confidence_from_saved_counts(read_saved_counts(spark, data_dir))
    return rules

"""Merge the many small files that tills write into one clean text log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import has_line_break
from cartlens.operators.baskets import log_lines
from cartlens.operators.quality import duplicate_lines
from cartlens.session import fresh_dir
from cartlens.sources.files import LINE_SCHEMA, require_new_dir, write_text
from cartlens.sources.tables import till_log


def clean_log_lines(till_log_rows: DataFrame) -> DataFrame:
    """Each basket line once (source_path, line_no, value), fit to be a line of text where that is possible.

    Files that were loaded again count once, and copies of files not at all.
    Byte-order marks before and carriage returns after a line are taken off;
    lines that are empty then are left out.  All else stays as the till wrote it.
    """
    copies = duplicate_lines(till_log_rows).where("kind = 'copied_file'").select("source_path")
    value = F.regexp_replace("value", "^\\x{FEFF}+|\\r+\\z", "")
    lines = log_lines(till_log_rows, keep_empty=False).join(copies, "source_path", "left_anti")
    return lines.withColumn("value", value).where("value != ''")


def log_consolidation_job(spark: SparkSession, till_log_rows: DataFrame, output_dir: str) -> DataFrame:
    """Write all basket lines into few large text files in ``output_dir``, which must not exist yet.

    Lines with a line break inside can't be written as one line of text; they
    go to ``<output>_rejected`` with their path and line number.  Returns the
    log as read back (``line``), where a file of any size is read in splits.
    """
    require_new_dir(spark, output_dir)
    lines = clean_log_lines(till_log_rows)
    broken = has_line_break(F.col("value"))
    lines.where(broken).write.mode("errorifexists").parquet(output_dir + "_rejected")
    write_text(lines.where(~broken), output_dir)
    return spark.read.schema(LINE_SCHEMA).text(output_dir).withColumnRenamed("value", "line")


def run_log_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_consolidation_job(spark, till_log(spark, data_dir), fresh_dir(spark, "till_log_text"))

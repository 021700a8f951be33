"""Till log files picked up as they land, parsed into the basket table.

Each new file is read whole (till files hold one till's month) and split into
numbered lines, so baskets keep their (source_path, line_no) key.  The file
stream source records processed paths in the checkpoint: a file delivered
again under the same path is skipped, while a copy under another name is a
new file.  Baskets and quarantined lines go to Parquet file sinks, whose
commit logs make each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cartlens.plans.report_jobs import undated_lines
from cartlens.plans.table_jobs import validated_baskets
from cartlens.sources.files import number_lines, qualified_path
from cartlens.sources.store import BASKET_TABLE_SCHEMA, read_table

_TEXT = StructType([StructField("value", StringType(), True)])


def log_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered lines of new log files: source_path (relative to the landing
    folder), line_no and value."""
    reader = spark.readStream.schema(_TEXT).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return number_lines(reader.text(landing_dir, wholetext=True), qualified_path(spark, landing_dir))


def start_log_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True, month_writers: int = 4) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two sinks: baskets (partitioned by month) and quarantine."""
    lines = log_file_stream(spark, landing_dir)

    def _start(df, path, ck, part=None):
        w = df.writeStream.format("parquet").option("checkpointLocation", ck).option("path", path)
        if part:
            w = w.partitionBy(part)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    # Each month is written by at most ``month_writers`` tasks per micro-batch
    # (the path salt keeps one busy month from landing on a single task).
    salt = F.pmod(F.xxhash64("source_path"), F.lit(month_writers))
    baskets = _start(
        validated_baskets(lines).repartition(F.col("month"), salt), table_dir, checkpoint_dir + "/baskets", "month"
    )
    quarantine = _start(undated_lines(lines), table_dir + "_quarantine", checkpoint_dir + "/quarantine")
    return baskets, quarantine


def ingested_baskets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The basket table written by the ingest stream."""
    return read_table(spark, table_dir, BASKET_TABLE_SCHEMA).select(
        "source_path", "line_no", "date_text", "month", "sale_date", "items"
    )


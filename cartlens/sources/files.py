"""Text logs in, key TAB value reports out.

Reports are written the way a line-based reader can consume them: one line
per key, ``key<TAB>value``, files sorted by key bytes (range partitioning
keeps the sort distributed), and keys holding a carriage return or line feed
diverted to a side output because no line format can carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartlens.functions.columns import has_line_break
from cartlens.operators.joins import broadcast_if_small
from cartlens.session import ensure_checkpoint_dir

LINE_SCHEMA = StructType([StructField("value", StringType(), True)])

TILL_LOG_SCHEMA = StructType(
    [
        StructField("source_path", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def require_new_dir(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def scan_text(spark: SparkSession, paths) -> DataFrame:
    """Lines of text files or folders as (source_path, value).

    A path given twice, or two overlapping paths, are read twice: every
    location contributes its lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [
        spark.read.schema(LINE_SCHEMA).text(p).select(F.col("_metadata.file_path").alias("source_path"), "value")
        for p in paths
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included)."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def _decoded(path):
    """A file's path from its URI (a literal '+' stays '+')."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def number_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Whole files (``value`` holding a file's text, with ``_metadata``) to
    numbered lines: source_path, line_no (from 1) and value.

    Lines are split at line feeds only, so a carriage return stays part of
    its line; a final line feed ends the last line.  ``source_path`` is the
    decoded file path, relative to ``root`` when it lies under it.
    """
    path = _decoded(F.col("_metadata.file_path"))
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    body = F.regexp_replace("value", r"\n\z", "")
    lines = F.when(F.col("value") == "", F.array()).otherwise(F.split(body, "\n", -1))
    return files.select(path.alias("source_path"), F.posexplode(lines).alias("_pos", "value")).select(
        "source_path", (F.col("_pos") + 1).cast("long").alias("line_no"), "value"
    )


BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def _numbered_splits(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of the files under ``path``, each file read by as many tasks as it has splits.

    A first pass counts the lines of every split.  A line's number is then its
    place within its split, plus the lines of the splits before.  The text
    reader leaves out a byte-order mark at the start of a file; where a file is
    longer than its lines by those three bytes, the mark is put back.
    """
    lines = (
        spark.read.schema(LINE_SCHEMA)
        .options(recursiveFileLookup=True, lineSep="\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    splits = lines.groupBy("file", "start", "file_size").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    in_file = Window.partitionBy("file").orderBy("start")
    before = F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    missing = F.col("file_size") - F.sum("bytes").over(Window.partitionBy("file"))  # one byte less without a last line feed
    marked = (F.col("start") == 0) & missing.isin(2, 3) & ~F.col("file").rlike(_COMPRESSED)
    splits = splits.select("file", "start", "first_place", F.coalesce(before, F.lit(0)).alias("before"), marked.alias("marked"))
    splits = splits.checkpoint()
    number = F.col("place") - F.col("first_place") + F.col("before") + 1
    mark = F.when(F.col("marked") & (number == 1), F.lit(BYTE_ORDER_MARK)).otherwise("")
    return lines.join(broadcast_if_small(splits), ["file", "start"]).select(
        _decoded(F.col("file")).alias("source_path"), number.alias("line_no"), F.concat(mark, "value").alias("value")
    )


def read_numbered_text(spark: SparkSession, paths) -> DataFrame:
    """Text log files as numbered lines (source_path, line_no, value).

    Lines end at line feeds only, so a carriage return stays part of its line.
    Files may be of any size.  A path given twice contributes its lines twice.
    """
    ensure_checkpoint_dir(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    out = _numbered_splits(spark, paths[0])
    for path in paths[1:]:
        out = out.unionByName(_numbered_splits(spark, path))
    return out


def read_till_log_tables(spark: SparkSession, paths) -> DataFrame:
    """Till log tables (source_path, line_no, value) read with a declared schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(TILL_LOG_SCHEMA).parquet(*paths)


def scan_prefixes(lines: DataFrame, prefixes) -> DataFrame:
    """Lines under each of several path prefixes, once per matching prefix.

    A line under two overlapping prefixes appears twice, and a prefix given
    twice yields its lines twice.  One scan serves all prefixes: the
    matching prefixes of each line are exploded, and the prefix test is
    pushed down to the Parquet reader as an OR of starts-with filters.
    """
    prefixes = list(prefixes)
    if not prefixes:
        return lines.select(F.lit(None).cast("string").alias("path_arg"), *lines.columns).limit(0)
    any_match = F.lit(False)
    for p in prefixes:
        any_match = any_match | F.col("source_path").startswith(p)
    args = F.array(*[F.lit(p) for p in prefixes])
    matches = F.filter(args, lambda p: F.startswith(F.col("source_path"), p))
    return lines.where(any_match).select(F.explode(matches).alias("path_arg"), *lines.columns)


def kv_lines(report: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``line = key TAB value`` (null where the key holds a line break)."""
    line = F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string"))
    return report.withColumn("line", F.when(~has_line_break(F.col(key)), line))


def write_sorted_lines(spark: SparkSession, lines: DataFrame, output_dir: str, key: str = "key",
                       partitions: int | None = None) -> None:
    """Write ``line`` sorted by ``key`` bytes across ordered part files.

    Fails if ``output_dir`` exists (the text writer's error-if-exists mode).
    """
    n = partitions or spark.sparkContext.defaultParallelism
    (
        lines.repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .select("line")
        .write.mode("errorifexists")
        .text(output_dir)
    )


def write_text(lines: DataFrame, output_dir: str) -> None:
    """Write the ``value`` column as text files whose size follows the data, not the tasks that made it.

    Rows are rebalanced first: small partitions are merged and large ones
    split, to about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    Fails if ``output_dir`` exists.
    """
    lines.select("value").hint("rebalance").write.mode("errorifexists").text(output_dir)


def write_kv_report(spark: SparkSession, report: DataFrame, output_dir: str, rejected_dir: str,
                    key: str = "key", value: str = "value") -> DataFrame:
    """Write a key/value report as sorted text lines; divert unwritable keys.

    Returns the written lines as read back from ``output_dir``.  Rows whose
    key holds a carriage return or line feed go to ``rejected_dir`` (Parquet,
    with key and value) instead.
    """
    require_new_dir(spark, output_dir)
    rendered = kv_lines(report, key, value)
    write_sorted_lines(spark, rendered.where(F.col("line").isNotNull()), output_dir, key)
    rendered.where(F.col("line").isNull()).select(key, value).write.mode("errorifexists").parquet(rejected_dir)
    return spark.read.schema(LINE_SCHEMA).text(output_dir).withColumnRenamed("value", "line")

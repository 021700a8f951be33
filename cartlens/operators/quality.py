"""Data-quality reports over the till log: lines the monthly jobs cannot use,
invalid dates, repeated loads and copied files, spelling variants, items
without a price, and counts after cleaning spellings.

Cleaning an item text (outer white space and U+FEFF removed, Unicode NFC,
full lower-casing) needs Python's Unicode tables, so it runs as a pandas UDF;
every report applies it after aggregating, to distinct texts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import calendar_date, clean_item_text, line_date, month_of_date_text
from cartlens.operators.baskets import LINE_KEY, log_lines

# Outer white space and byte-order marks, in Java regex syntax.
_OUTER_SPACE_JAVA = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+\z"
COPY_SUFFIX = " (1).log"


def malformed_lines(till_log: DataFrame) -> DataFrame:
    """Lines the monthly jobs cannot bucket: empty ('empty') or without a month ('no_month')."""
    lines = log_lines(till_log)
    month = month_of_date_text(line_date("value"))
    reason = F.when(F.col("value") == "", F.lit("empty")).when(month.isNull(), F.lit("no_month"))
    return lines.select(*LINE_KEY, "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def invalid_date_lines(baskets: DataFrame) -> DataFrame:
    """Baskets whose date text is not a real ``yyyy-M-d`` calendar date."""
    return baskets.where(calendar_date("date_text").isNull()).select(*LINE_KEY, "date_text", "month")


def duplicate_lines(till_log: DataFrame) -> DataFrame:
    """Lines loaded more than once ('reloaded') and files stored twice ('copied_file').

    A file is a copy when its path ends in `` (1).log`` and the path without
    `` (1)`` holds exactly the same set of (line_no, value) pairs.  The sets
    are compared exactly with a full outer join on (base path, line_no,
    value), never by collecting a file's lines in one place.
    """
    reloaded = (
        till_log.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("reloaded").alias("kind"), "source_path", "line_no", "copies")
    )
    distinct = till_log.select("source_path", "line_no", "value").distinct()
    is_copy = F.col("source_path").endswith(COPY_SUFFIX)
    base_of_copy = F.concat(
        F.expr(f"substring(source_path, 1, length(source_path) - {len(COPY_SUFFIX)})"), F.lit(".log")
    )
    copies = distinct.where(is_copy).select(
        F.col("source_path").alias("copy_path"), base_of_copy.alias("base"), "line_no", "value"
    )
    bases = copies.select("base").distinct()
    originals = distinct.join(bases.withColumnRenamed("base", "source_path"), "source_path", "left_semi").select(
        F.col("source_path").alias("base"), "line_no", "value", F.lit(True).alias("_in_base")
    )
    pairs = copies.select("copy_path", "base").distinct()
    matched = copies.join(originals, ["base", "line_no", "value"], "full_outer")
    # Lines present only in the base have no copy_path; attach it through the
    # copy paths of that base.
    per_base = matched.groupBy("base").agg(
        F.count(F.when(F.col("copy_path").isNull() | F.col("_in_base").isNull(), 1)).alias("_diff"),
        F.count(F.when(F.col("_in_base"), 1)).alias("_base_lines"),
    )
    copied = (
        pairs.join(per_base, "base")
        .where((F.col("_diff") == 0) & (F.col("_base_lines") > 0))
        .select(
            F.lit("copied_file").alias("kind"),
            F.col("copy_path").alias("source_path"),
            F.lit(None).cast("long").alias("line_no"),
            F.lit(2).cast("long").alias("copies"),
        )
    )
    return reloaded.unionByName(copied)


def spelling_variants(items: DataFrame) -> DataFrame:
    """Raw item spellings that clean to the same text, with their counts.

    ``items`` has one row per distinct raw item (item, item_count).
    """
    cleaned = items.select(clean_item_text("item").alias("cleaned"), "item", "item_count")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("cleaned"))
    return cleaned.withColumn("_n", spellings).where(F.col("_n") >= 2).select("cleaned", "item", "item_count")


def unpriced_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items without a byte-exact price, with the price their cleaned spelling would get."""
    unpriced = items.join(catalog.select("item"), "item", "left_anti")
    cleaned = unpriced.select("item", "item_count", clean_item_text("item").alias("cleaned"))
    by_clean = catalog.select(F.col("item").alias("cleaned"), F.col("price").alias("cleaned_price"))
    return cleaned.join(by_clean, "cleaned", "left").select("item", "item_count", "cleaned", "cleaned_price")


def normalized_month(date_text) -> "F.Column":
    """``yyyy-M`` from a date text that starts with ``yyyy-M-`` (one or two
    digit month, leading zero dropped) after removing outer white space and
    U+FEFF; null otherwise."""
    stripped = F.regexp_replace(date_text, _OUTER_SPACE_JAVA, "")
    pattern = r"^([0-9]{4})-([0-9]{1,2})-"
    year = F.regexp_extract(stripped, pattern, 1)
    month = F.regexp_extract(stripped, pattern, 2)
    return F.when(stripped.rlike(pattern), F.concat(year, F.lit("-"), month.cast("int").cast("string")))


def normalized_monthly_item_counts(baskets: DataFrame) -> DataFrame:
    """Monthly units per cleaned item and normalised month.

    Raw (month, item) pairs are counted first; the cleaning UDF then runs
    once per distinct raw item text, its mapping is joined back, and a
    second aggregate merges the spellings.
    """
    raw = (
        baskets.select(normalized_month(F.col("date_text")).alias("month"), "items")
        .where(F.col("month").isNotNull())
        .select("month", F.explode_outer("items").alias("raw_item"))
        .where(F.col("raw_item").isNotNull())
        .groupBy("month", "raw_item")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spellings = raw.select("raw_item").distinct()
    cleaned = spellings.select("raw_item", clean_item_text("raw_item").alias("item"))
    return (
        raw.join(cleaned, "raw_item")
        .where(F.col("item") != "")
        .groupBy("month", "item")
        .agg(F.sum("_n").cast("long").alias("item_count"))
    )

"""Gaps in what was delivered: till files and lines that never arrived, and
receipts that arrived after their month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.receipts import receipt_baskets
from cartlens.operators.sales import sales_totals

#: Store, year, month and till of a log file's path.
_FILE_PATTERN = r"(?s)^tills/([^/]+)/([0-9]{4})-(0[1-9]|1[0-2])/([^/]+?)(?: \(1\))?\.log\z"
#: Line numbers that are looked at together, so that one long file is checked by many tasks.
LINES_TOGETHER = 1_000_000


def missing_files(till_log: DataFrame) -> DataFrame:
    """One row per month without a file between a till's first and last one, with the path that file would have."""
    part = lambda k: F.regexp_extract("source_path", _FILE_PATTERN, k)
    month = part(2).try_cast("int") * 12 + part(3).try_cast("int") - 1
    found = till_log.where(F.col("source_path").rlike(_FILE_PATTERN)).select(part(1).alias("store"), part(4).alias("till"), month.alias("month")).distinct()
    later = F.lead("month").over(Window.partitionBy("store", "till").orderBy("month"))
    gaps = found.withColumn("later", later).where("later > month + 1")
    gaps = gaps.select("store", "till", F.explode(F.sequence(F.col("month") + 1, F.col("later") - 1)).alias("month"))
    path = F.format_string("tills/%s/%04d-%02d/%s.log", "store", F.expr("month div 12"), F.col("month") % 12 + 1, "till")
    return gaps.select(F.lit("missing_file").alias("kind"), path.alias("source_path"), F.lit(None).cast("long").alias("first_line"), F.lit(None).cast("long").alias("last_line"))


def missing_lines(till_log: DataFrame) -> DataFrame:
    """One row per unbroken range of line numbers that a file lacks, from 1 to its highest one."""
    block = F.expr(f"line_no div {LINES_TOGETHER}")
    lines = till_log.where("line_no > 0").select("source_path", block.alias("block"), "line_no").distinct()
    before = F.lag("line_no").over(Window.partitionBy("source_path", "block").orderBy("line_no"))
    within = lines.withColumn("before", before).select("source_path", "before", "line_no")
    ends = lines.groupBy("source_path", "block").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last"))
    before = F.coalesce(F.lag("last").over(Window.partitionBy("source_path").orderBy("block")), F.lit(0))
    between = ends.select("source_path", before.alias("before"), "line_no")
    return within.unionByName(between).where("line_no > before + 1").select(
        F.lit("missing_lines").alias("kind"), "source_path", (F.col("before") + 1).alias("first_line"), (F.col("line_no") - 1).alias("last_line")
    )


def month_close_restatement(lines: DataFrame, prices: DataFrame, closing_day: int = 5) -> DataFrame:
    """Each month's and store's receipts, units and revenue as reported at its close, and as known now.

    A month closes at 00:00 UTC on ``closing_day`` of the next one; what was
    loaded from then on is in the current figures only.  Items without a
    byte-exact price add nothing to revenue.
    """
    close = F.date_add(F.add_months(F.trunc("sold_at", "month"), 1), closing_day - 1)
    close_micros = F.datediff(close, F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
    known = {"reported": lines.where(F.unix_micros("loaded_at") < close_micros), "current": lines}
    figures, keys = ("receipts", "units", "revenue"), {"month": F.col("month"), "store_code": F.col("store_code")}
    sides = []
    for side, rows in known.items():
        totals = sales_totals(receipt_baskets(rows), keys, prices)
        sides.append(totals.select(*keys, *[(F.col(f) if s == side else F.lit(0).cast("long")).alias(f"{s}_{f}") for s in known for f in figures]))
    both = sides[0].unionByName(sides[1]).groupBy(*keys)
    names = [f"{s}_{f}" for s in known for f in figures]
    return both.agg(*[F.sum(n).alias(n) for n in names]).withColumn("revenue_change", F.col("current_revenue") - F.col("reported_revenue"))

"""Saved item and pair count reports read back into typed rows.

A report folder ``.../run-N/`` holds one part file per reducer.  Item lines
are ``fq:ITEM<TAB>count``; pair lines are ``rule:A,B<TAB>support-count`` where
support and count are float text (``5.555556-1.0``, ``1.0E-4-1.0``).  The
number text is split at its last TAB and the pair text at its last dash, so
items with spaces and supports in E notation survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Decimal or E-notation number text, as Java prints floats.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def parse_saved_counts(lines: DataFrame) -> DataFrame:
    """Every report line with its parse: report_path, line_no, value, run,
    kind, antecedent, consequent, count, support_pct and ``problem`` (null
    when the line parsed)."""
    before_last = lambda text, last: F.left(text, F.length(text) - F.length(last) - 1)
    after_tab, file_name = F.substring_index("value", "\t", -1), F.substring_index("report_path", "/", -1)
    split = lines.select(
        "report_path",
        "line_no",
        "value",
        before_last(F.col("report_path"), file_name).alias("run"),
        (F.instr("value", "\t") > 0).alias("_tab"),
        before_last(F.col("value"), after_tab).alias("_key"),
        after_tab.alias("_num"),
    )
    key, num = F.col("_key"), F.col("_num")
    fields = split.select(
        "*",
        (F.col("_tab") & key.startswith("fq:")).alias("_fq"),
        F.when(F.col("_tab") & key.startswith("rule:"), F.substring(key, 6, 1 << 30)).alias("_rest"),
        before_last(num, F.substring_index(num, "-", -1)).alias("_support"),
        F.substring_index(num, "-", -1).alias("_pair"),
    )
    rest = F.col("_rest")
    is_fq = F.col("_fq")
    is_rule = ~is_fq & rest.isNotNull() & (F.instr(rest, ",") > 0)
    numbers_ok = (F.instr(num, "-") > 0) & F.col("_support").rlike(_NUMBER) & F.col("_pair").rlike(_NUMBER)
    fields = fields.withColumn("_count", F.col("_pair").try_cast("double")).withColumn("_whole", F.col("_count").try_cast("long"))
    pair, whole = F.col("_count"), F.col("_whole")
    problem = (
        F.when(~F.col("_tab"), F.lit("no tab"))
        .when(is_fq & ~num.rlike(_INTEGER), F.lit("count is not an integer"))
        .when(is_fq & num.try_cast("long").isNull(), F.lit("count is too large"))
        .when(is_fq, F.lit(None))
        .when(~is_rule, F.lit("key is neither fq:ITEM nor rule:A,B"))
        .when(~numbers_ok, F.lit("support-count is not two numbers"))
        .when(F.abs(F.col("_support").try_cast("double")) == float("inf"), F.lit("support is too large"))
        .when(whole.isNull(), F.lit("pair count is too large"))
        .when(pair != whole.cast("double"), F.lit("pair count is not a whole number"))
    )
    ok_rule = is_rule & numbers_ok
    parsed = F.struct(
        F.when(is_fq, F.lit("fq")).when(is_rule, F.lit("rule")).alias("kind"),
        F.when(is_fq, F.substring(key, 4, 1 << 30)).when(is_rule, F.substring_index(rest, ",", 1)).alias("antecedent"),
        F.when(is_rule, F.expr("substring(_rest, instr(_rest, ',') + 1)")).alias("consequent"),
        F.when(is_fq, num.try_cast("long")).when(ok_rule, whole).alias("count"),
        F.when(ok_rule, F.col("_support").try_cast("double")).alias("support_pct"),
        problem.alias("problem"),
    )
    # A generator of one row: filters on the parsed columns stay behind it.  In front of it they
    # would repeat the whole parse for every mention of a column, some hundred times a line.
    return fields.select("report_path", "line_no", "value", "run", F.inline_outer(F.array(parsed)))


def read_report_folders(spark: SparkSession, *paths: str) -> DataFrame:
    """The lines of all part files of report folders: report_path, line_no (null), value."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
    return lines.select(F.col("_metadata.file_path").alias("report_path"), F.lit(None).cast("long").alias("line_no"), "value")


def read_saved_counts(lines: DataFrame) -> DataFrame:
    """The lines that parse, as typed rows (see ``parse_saved_counts``)."""
    return parse_saved_counts(lines).where(F.col("problem").isNull()).drop("problem", "value")


def saved_count_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that do not parse, with the raw text and the reason."""
    parsed = parse_saved_counts(lines)
    return parsed.where(F.col("problem").isNotNull()).select("report_path", "line_no", "run", "value", "problem")


def confidence_from_saved_counts(counts: DataFrame) -> DataFrame:
    """Rule confidence (a ratio) from saved counts, runs kept apart.

    Returns (rules, orphans): rules whose antecedent has an fq row in the
    same run with confidence = pair count / antecedent count, and the rule
    rows that have none.
    """
    fq = counts.where(F.col("kind") == "fq").select(
        "run", "antecedent", F.col("count").alias("antecedent_count")
    )
    rules = counts.where(F.col("kind") == "rule").select(
        "run", "antecedent", "consequent", F.col("count").alias("pair_count")
    )
    joined = rules.join(fq, ["run", "antecedent"], "inner").select(
        "run",
        "antecedent",
        "consequent",
        "pair_count",
        "antecedent_count",
        (F.col("pair_count").cast("double") / F.col("antecedent_count").cast("double")).alias("confidence"),
    )
    orphans = rules.join(fq, ["run", "antecedent"], "left_anti")
    return joined, orphans


def merge_runs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged rules, incomplete runs) of saved counts (run, kind, antecedent, consequent, count).

    A run is complete if every item on its rule lines has a count of its own.
    Runs that lack one have lost lines and are left out as a whole; the second
    table lists them with the items they lack.  Counts of all complete runs
    add up; an item counts in runs without the rule too.
    """
    rules, items = counts.where("kind = 'rule'"), counts.where("kind = 'fq'").select("run", F.col("antecedent").alias("item"), "count")
    needed = rules.select("run", F.explode(F.array("antecedent", "consequent")).alias("item")).distinct()
    incomplete = needed.join(items.select("run", "item").distinct(), ["run", "item"], "left_anti")
    lost = incomplete.select("run").distinct()
    totals = items.join(lost, "run", "left_anti").groupBy(F.col("item").alias("antecedent")).agg(F.sum("count").alias("antecedent_count"))
    merged = (
        rules.join(lost, "run", "left_anti")
        .groupBy("run", "antecedent", "consequent")
        .agg(F.sum("count").alias("count"))
        .groupBy("antecedent", "consequent")
        .agg(F.sum("count").alias("pair_count"), F.count("*").alias("run_count"))
        .join(totals, "antecedent")
    )
    confidence = F.when(F.col("antecedent_count") != 0, F.col("pair_count") / F.col("antecedent_count"))
    return merged.select("antecedent", "consequent", "pair_count", "antecedent_count", "run_count", confidence.alias("confidence")), incomplete

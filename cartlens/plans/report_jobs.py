"""Batch jobs that turn till logs into written reports.

Each job takes one or more input locations and an output folder that must
not exist yet.  The report is ``key<TAB>value`` text sorted by key bytes;
side outputs sit next to it:

* ``<output>_quarantine``: log lines without a month (path, line number, text);
* ``<output>_rejected``: rows whose key holds a line break;
* ``<output>_unpriced``: unpriced occurrences per month and item (revenue job).

The counted result is checkpointed once (to the session's shared checkpoint
folder), so writing the report and returning the rows do not count twice.
Inputs are till log tables (Parquet with source_path, line_no, value) or, with
``input_format='text'``, plain text logs where every line of every location
is a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import float32_percent, float32_text, line_date, month_of_date_text
from cartlens.operators import rules as R
from cartlens.operators import sales as S
from cartlens.operators.baskets import log_lines, parse_lines, sql_item_names
from cartlens.operators.ordering import with_global_position
from cartlens.operators.pair_counting import counted_pairs
from cartlens.session import ensure_checkpoint_dir, fresh_dir
from cartlens.sources import saved_counts as SC
from cartlens.sources.files import (
    kv_lines,
    read_numbered_text,
    read_till_log_tables,
    require_new_dir,
    write_kv_report,
    write_sorted_lines,
)
from cartlens.sources.tables import count_reports, price_list, table_path, till_log


def load_log_lines(spark: SparkSession, inputs, input_format: str = "table") -> DataFrame:
    """Log lines from tables (one row per (source_path, line_no)) or from
    text files (numbered per file; every location read, repeats kept)."""
    if input_format == "text":
        return read_numbered_text(spark, inputs)
    if input_format != "table":
        raise ValueError("input_format is 'table' or 'text'")
    return log_lines(read_till_log_tables(spark, inputs))


def undated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines whose basket has no month: they cannot be bucketed."""
    month = month_of_date_text(line_date("value"))
    return lines.where((F.col("value") != "") & month.isNull()).select("source_path", "line_no", "value")


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _report(df: DataFrame, key, value) -> DataFrame:
    """Add key, value and report_line (null where the key holds a line break)."""
    return kv_lines(df.withColumn("key", key).withColumn("value", value))


def _write_report(spark: SparkSession, rows: DataFrame, output_dir: str) -> None:
    write_sorted_lines(spark, rows.where(F.col("line").isNotNull()), output_dir, "key")
    rows.where(F.col("line").isNull()).drop("line").write.mode("errorifexists").parquet(output_dir + "_rejected")


def monthly_item_count_job(spark: SparkSession, inputs, output_dir: str, input_format: str = "table") -> DataFrame:
    """Units per month and item written as ``month-item<TAB>count`` lines.

    Returns month, item, item_count and report_line (null for rejected keys).
    """
    require_new_dir(spark, output_dir)
    lines = load_log_lines(spark, inputs, input_format)
    undated_lines(lines).write.mode("errorifexists").parquet(output_dir + "_quarantine")
    counts = _materialize(spark, S.monthly_item_counts(parse_lines(lines)))
    rows = _report(counts, F.concat("month", F.lit("-"), "item"), F.col("item_count"))
    _write_report(spark, rows, output_dir)
    return rows.select("month", "item", "item_count", F.col("line").alias("report_line"))


def best_seller_report_job(spark: SparkSession, inputs, output_dir: str, input_format: str = "table") -> DataFrame:
    """Each month's best sellers (ties kept) written as ``month-item<TAB>count`` lines."""
    require_new_dir(spark, output_dir)
    lines = load_log_lines(spark, inputs, input_format)
    undated_lines(lines).write.mode("errorifexists").parquet(output_dir + "_quarantine")
    best = _materialize(spark, S.most_sold_per_month(parse_lines(lines), 1))
    rows = _report(best, F.concat("month", F.lit("-"), "item"), F.col("item_count"))
    _write_report(spark, rows, output_dir)
    return rows.select("month", "item", "item_count", F.col("line").alias("report_line"))


def monthly_revenue_job(spark: SparkSession, inputs, prices: DataFrame, output_dir: str,
                        input_format: str = "table") -> DataFrame:
    """Revenue per month and item written as ``month-item<TAB>revenue`` lines.

    The price list must hold one price per item (checked while running).
    Unpriced occurrences are counted per month and item into
    ``<output>_unpriced`` instead of stopping the job.
    """
    require_new_dir(spark, output_dir)
    lines = load_log_lines(spark, inputs, input_format)
    undated_lines(lines).write.mode("errorifexists").parquet(output_dir + "_quarantine")
    revenue = _materialize(spark, S.monthly_item_revenue(parse_lines(lines), prices))
    revenue.where(F.col("price").isNull()).select("month", "item", "item_count").write.mode(
        "errorifexists"
    ).parquet(output_dir + "_unpriced")
    priced = revenue.where(F.col("price").isNotNull())
    rows = _report(priced, F.concat("month", F.lit("-"), "item"), F.col("revenue"))
    _write_report(spark, rows, output_dir)
    return rows.select("month", "item", "revenue", F.col("line").alias("report_line"))


def _counts_with_basket_total(baskets: DataFrame) -> DataFrame:
    """Item, pair and basket counts from one reading and one aggregate."""
    return counted_pairs(baskets, with_items=True)


def rule_values(rules: DataFrame, n_baskets) -> DataFrame:
    """What a rule line says after its TAB, once for every frequency: frequency, support_pct, rule_value.

    Millions of pairs share a few thousand frequencies, and the text of a
    32-bit float takes far longer to find than a pair takes to count.
    """
    text = F.concat(float32_text(float32_percent("frequency", n_baskets)), F.lit("-"), float32_text("frequency"))
    return rules.select("frequency").distinct().select("frequency", R.percent("frequency", n_baskets).alias("support_pct"), text.alias("rule_value"))


def support_count_job(spark: SparkSession, inputs, output_dir: str, input_format: str = "table") -> DataFrame:
    """Item and positional pair counts from a single pass, written as the
    ``fq:ITEM<TAB>count`` / ``rule:A,B<TAB>support-count`` report.

    Support is pair count over the number of baskets, times 100, each step
    rounded to a 32-bit float, and both numbers are written as Java writes
    floats (``5.555556-1.0``).
    """
    require_new_dir(spark, output_dir)
    lines = load_log_lines(spark, inputs, input_format)
    counts = _materialize(spark, _counts_with_basket_total(parse_lines(lines)))
    n = counts.where(F.col("kind") == "baskets").agg(F.coalesce(F.sum("frequency"), F.lit(0))).scalar()
    records = counts.where(F.col("kind") != "baskets")
    is_rule = F.col("kind") == "rule"
    key = F.when(is_rule, F.concat(F.lit("rule:"), "antecedent", F.lit(","), "consequent")).otherwise(
        F.concat(F.lit("fq:"), "antecedent")
    )
    rendered = _materialize(spark, rule_values(records.where(is_rule), n))
    # k different frequencies take k * k / 2 pairs to count, so even the largest log has few enough to send to every task.
    rows = records.join(F.broadcast(rendered), "frequency", "left")
    rows = rows.withColumn("support_pct", F.when(is_rule, F.col("support_pct")))
    rows = _report(rows, key, F.when(is_rule, F.col("rule_value")).otherwise(F.col("frequency").cast("string")))
    _write_report(spark, rows, output_dir)
    return rows.select(
        "kind", "antecedent", "consequent", "frequency", "support_pct", F.col("line").alias("report_line")
    )


def saved_report_confidence_job(spark: SparkSession, reports: DataFrame, output_dir: str) -> DataFrame:
    """Rule confidence from saved count reports, every part file of every run.

    Writes the confidence table (Parquet) to ``output_dir`` and, to
    ``<output>_quarantine``, unparsable lines and rules whose antecedent has
    no item count in its run, each with the run and the reason.
    """
    require_new_dir(spark, output_dir)
    parsed = _materialize(spark, SC.parse_saved_counts(reports))
    good = parsed.where(F.col("problem").isNull()).drop("problem", "value")
    rules, orphans = SC.confidence_from_saved_counts(good)
    bad_lines = parsed.where(F.col("problem").isNotNull()).select(
        "run", "report_path", "line_no", "value", F.col("problem").alias("reason")
    )
    orphan_rows = orphans.select(
        "run",
        F.lit(None).cast("string").alias("report_path"),
        F.lit(None).cast("long").alias("line_no"),
        F.concat(F.lit("rule:"), "antecedent", F.lit(","), "consequent").alias("value"),
        F.lit("antecedent has no item count in its run").alias("reason"),
    )
    bad_lines.unionByName(orphan_rows).write.mode("errorifexists").parquet(output_dir + "_quarantine")
    rules.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def merged_rule_report_job(spark: SparkSession, reports: DataFrame, output_dir: str) -> DataFrame:
    """One rule table from the saved reports of many runs, without reading baskets again.

    Writes the rules to ``output_dir``, a new folder, runs that lost lines with
    the items they lack to ``<output>_incomplete``, and lines that don't parse
    to ``<output>_quarantine``.
    """
    require_new_dir(spark, output_dir)
    parsed = _materialize(spark, SC.parse_saved_counts(reports))
    bad = parsed.where(F.col("problem").isNotNull())
    bad.select("run", "report_path", "line_no", "value", "problem").write.mode("errorifexists").parquet(output_dir + "_quarantine")
    rules, incomplete = SC.merge_runs(parsed.where(F.col("problem").isNull()))
    incomplete.write.mode("errorifexists").parquet(output_dir + "_incomplete")
    rules.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def support_confidence_job(spark: SparkSession, inputs, output_dir: str, input_format: str = "table") -> DataFrame:
    """Write the item and pair report of the logs, then give every rule in it its confidence, from the report alone."""
    support_count_job(spark, inputs, output_dir, input_format)
    saved = SC.read_saved_counts(SC.read_report_folders(spark, output_dir))
    items = saved.where("kind = 'fq'").select("run", "antecedent", F.col("count").alias("antecedent_count"))
    rules = saved.where("kind = 'rule'").withColumnRenamed("count", "pair_count").join(items, ["run", "antecedent"])
    confidence = F.col("pair_count") / F.col("antecedent_count")
    return rules.select("antecedent", "consequent", "pair_count", "antecedent_count", "support_pct", confidence.alias("confidence"))


def sorted_report(counts: DataFrame) -> DataFrame:
    """Monthly counts as (position, key, value) in key byte order."""
    keyed = counts.select(F.concat("month", F.lit("-"), "item").alias("key"), F.col("item_count").alias("value"))
    return with_global_position(keyed, "key").select("position", "key", "value")


def spark_monthly_counts_job(spark: SparkSession, baskets: DataFrame) -> DataFrame:
    """Monthly counts produced through the SQL view ``item``, with printable lines.

    Registers the view of every item occurrence, groups it by month and
    name in SQL and renders ``month-item: n`` lines.  The session stays open.
    """
    sql_item_names(spark, baskets, view="item")
    counts = spark.sql(
        "SELECT month, name AS item, count(*) AS item_count FROM item WHERE month IS NOT NULL GROUP BY month, name"
    )
    return counts.select(
        "month", "item", "item_count", F.format_string("%s-%s: %d", "month", "item", "item_count").alias("line")
    )


def spark_rule_report_job(spark: SparkSession, baskets: DataFrame, show: bool = True) -> DataFrame:
    """Positional rules with support over item occurrences, computed once; prints the first twenty."""
    rules = _materialize(spark, R.association_rules(baskets, "items"))
    if show:
        R.preview(rules).show(20, truncate=False)
    return rules


# ------------------------------------------- runs over a folder of tables


def _log_input(data_dir: str) -> list:
    return [table_path(data_dir, "till_log")]


def run_monthly_item_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_item_count_job(spark, _log_input(data_dir), fresh_dir(spark, "monthly_item_counts"))


def run_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_job(
        spark, _log_input(data_dir), price_list(spark, data_dir), fresh_dir(spark, "monthly_revenue")
    )


def run_support_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_count_job(spark, _log_input(data_dir), fresh_dir(spark, "support_counts"))


def run_support_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_confidence_job(spark, _log_input(data_dir), fresh_dir(spark, "support_confidence"))


def run_best_seller_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_seller_report_job(spark, _log_input(data_dir), fresh_dir(spark, "best_sellers"))


def run_saved_report_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = count_reports(spark, data_dir).select("report_path", "line_no", "value").distinct()
    return saved_report_confidence_job(spark, lines, fresh_dir(spark, "saved_confidence"))


def run_write_kv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item counts written as ``item<TAB>count`` lines, read back."""
    items = S.item_counts(parse_lines(log_lines(till_log(spark, data_dir))))
    out = fresh_dir(spark, "item_count_report")
    return write_kv_report(spark, items, out, out + "_rejected", key="item", value="item_count")


def run_sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_report(S.monthly_item_counts(parse_lines(log_lines(till_log(spark, data_dir)))))


def run_spark_monthly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark_monthly_counts_job(spark, parse_lines(log_lines(till_log(spark, data_dir))))


def run_spark_rule_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark_rule_report_job(spark, parse_lines(log_lines(till_log(spark, data_dir))))


def run_merged_rule_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_rule_report_job(spark, count_reports(spark, data_dir), fresh_dir(spark, "merged_rules"))

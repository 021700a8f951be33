"""Analyses of the till log (and the price list), one function per result.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import baskets as B
from cartlens.operators import completeness as C
from cartlens.operators import rules as R
from cartlens.operators import quality as Qa
from cartlens.operators import sales as S
from cartlens.session import ensure_checkpoint_dir
from cartlens.sources.files import scan_prefixes
from cartlens.sources.tables import price_list, read_table, stored_baskets, till_log


def log_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.log_baskets(till_log(spark, data_dir))


# ------------------------------------------------------------ lines, baskets


def scan_basket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line once, raw text untouched (empty lines included)."""
    return B.log_lines(till_log(spark, data_dir))


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per non-empty log line: date text, month and ordered items."""
    return log_baskets(spark, data_dir).select(*B.BASKET_COLUMNS)


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text with its month bucket and basket count."""
    return B.month_key(log_baskets(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item occurrence with its basket key and 0-based position."""
    return B.explode_items(log_baskets(spark, data_dir))


def monthly_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (month, item) row per occurrence in baskets with a month."""
    return B.monthly_item_rows(log_baskets(spark, data_dir))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positional pair (i < j) of every basket, repeats kept."""
    return B.item_pairs(log_baskets(spark, data_dir))


def tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item records and pair records of every basket, tagged by kind."""
    return B.tagged_rows(log_baskets(spark, data_dir))


def filter_by_kind(spark: SparkSession, data_dir: str, kind: str = "rule") -> DataFrame:
    """The tagged records of one kind ('rule' or 'fq')."""
    return B.filter_by_kind(B.tagged_rows(log_baskets(spark, data_dir)), kind)


def sql_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item names of every occurrence, selected through the SQL view ``item``."""
    return B.sql_item_names(spark, log_baskets(spark, data_dir))


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of baskets in the log."""
    return B.basket_count(log_baskets(spark, data_dir))


def total_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of item occurrences in the log."""
    return B.total_item_count(log_baskets(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets and pairs per basket size."""
    sizes = log_baskets(spark, data_dir).select(F.size("items").alias("basket_size"))
    return (
        sizes.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .select(
            F.col("basket_size").cast("int"),
            "baskets",
            F.expr("baskets * basket_size * (basket_size - 1) div 2").cast("long").alias("pairs"),
        )
    )


def monthly_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: baskets, item occurrences, distinct items and largest basket."""
    b = log_baskets(spark, data_dir).where(F.col("month").isNotNull())
    volume = b.groupBy("month").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("long").alias("item_occurrences"),
        F.max(F.size("items")).cast("int").alias("max_basket_size"),
    )
    # Distinct items via a (month, item) pre-aggregate: no per-month set is
    # ever held in one place.
    gen, present = B.explode_each("items")
    distinct = (
        b.select("month", gen)
        .where(present)
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("distinct_items"))
    )
    return volume.join(distinct, "month", "left").select(
        "month",
        "baskets",
        "item_occurrences",
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
        "max_basket_size",
    )


# ------------------------------------------------------------- monthly sales


def monthly_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per month and item over the whole log."""
    return S.monthly_item_counts(log_baskets(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each item over all baskets."""
    return S.item_counts(log_baskets(spark, data_dir))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ``month-item: n`` lines of the monthly counts."""
    return S.report_lines(monthly_item_counts(spark, data_dir))


def most_sold_per_month(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each month's best-selling items by units, ties kept."""
    return S.most_sold_per_month(log_baskets(spark, data_dir), k)


def price_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated price list: one price per item or a failure naming the item."""
    return S.price_catalog(price_list(spark, data_dir))


def priced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly occurrences with their byte-exact unit price (null when unpriced)."""
    return S.priced_items(log_baskets(spark, data_dir), price_list(spark, data_dir))


def monthly_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, price and revenue per month and item."""
    return S.monthly_item_revenue(log_baskets(spark, data_dir), price_list(spark, data_dir))


def monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and best-seller flag per month and item."""
    return S.monthly_sales_summary(log_baskets(spark, data_dir), price_list(spark, data_dir))


def total_revenue_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time units and revenue per item."""
    return S.total_revenue_per_item(log_baskets(spark, data_dir), price_list(spark, data_dir))


def top_revenue_item_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's highest-revenue priced items, ties kept."""
    return S.top_revenue_item_per_month(log_baskets(spark, data_dir), price_list(spark, data_dir))


# --------------------------------------------------------------------- rules


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ordered positional pair."""
    return R.pair_counts(log_baskets(spark, data_dir))


def pairs_with_antecedent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the occurrence count of the antecedent."""
    b = log_baskets(spark, data_dir)
    return R.pairs_with_antecedent_count(R.pair_counts(b), S.item_counts(b))


def pairs_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the total number of item occurrences."""
    return R.pairs_with_total(log_baskets(spark, data_dir))


def support_by_baskets(spark: SparkSession, data_dir: str, n: float | None = None) -> DataFrame:
    """Support of each positional rule as a percentage of baskets (or of ``n``)."""
    return R.support(log_baskets(spark, data_dir), "baskets" if n is None else n)


def support_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each positional rule as a percentage of item occurrences."""
    return R.support(log_baskets(spark, data_dir), "items")


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence of each positional rule in percent."""
    return R.rule_confidence(log_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str, denominator="baskets") -> DataFrame:
    """The full positional rule report."""
    return R.association_rules(log_baskets(spark, data_dir), denominator)


def positional_rules_from_baskets_table(spark: SparkSession, data_dir: str, denominator="baskets") -> DataFrame:
    """The positional rule report of baskets that an earlier load has parsed and stored."""
    baskets = stored_baskets(spark, data_dir).withColumn("items", F.filter("items", lambda item: item.isNotNull()))
    return R.association_rules(baskets, denominator)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty positional rules in report order."""
    return R.preview(R.association_rules(log_baskets(spark, data_dir), first=20), 20)


def item_and_pair_counts(spark: SparkSession, data_dir: str, denominator="baskets") -> DataFrame:
    """Item and pair counts in one pass, with support on pair rows."""
    return R.item_and_pair_counts(log_baskets(spark, data_dir), denominator)


def rules_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional rules computed within each month."""
    return R.rules_per_month(log_baskets(spark, data_dir))


def association_rules_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-based rules over distinct items per basket."""
    return R.association_rules_set(log_baskets(spark, data_dir))


def association_rules_with_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-based rules with consequent count and lift."""
    return R.association_rules_set(log_baskets(spark, data_dir), with_lift=True)


def filtered_rules(
    spark: SparkSession, data_dir: str, min_support_pct: float = 0.1, min_confidence_pct: float = 20.0
) -> DataFrame:
    """Set-based rules meeting minimum support and confidence (exact ratios)."""
    b = log_baskets(spark, data_dir)
    return R.filtered_rules(R.association_rules_set(b), min_support_pct, min_confidence_pct, R.basket_total(b))


def top_rules_per_antecedent(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each item's most confident set-based consequents."""
    return R.top_rules_per_antecedent(association_rules_set(spark, data_dir), k)


# ------------------------------------------------------------- data quality


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines the monthly jobs cannot use, with the reason."""
    return Qa.malformed_lines(till_log(spark, data_dir))


def invalid_date_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets whose date is not a real year-month-day date."""
    return Qa.invalid_date_lines(log_baskets(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than once and files stored twice under another name."""
    return Qa.duplicate_lines(till_log(spark, data_dir))


def item_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings sharing one cleaned text, with their counts."""
    return Qa.spelling_variants(item_counts(spark, data_dir))


def unpriced_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold items without a byte-exact price and their cleaned-spelling price."""
    return Qa.unpriced_items(item_counts(spark, data_dir), S.lookup_prices(price_list(spark, data_dir)))


def normalized_monthly_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per item after cleaning spellings and padding of months."""
    return Qa.normalized_monthly_item_counts(log_baskets(spark, data_dir))


def monthly_item_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items sell more or less than in the month before, by cleaned spelling."""
    ensure_checkpoint_dir(spark)
    return S.monthly_item_movers(normalized_monthly_item_counts(spark, data_dir).checkpoint())


# Path prefixes read together by default: one store, an overlapping
# sub-prefix of it, and a second store.
DEFAULT_PREFIXES = ("tills/s001/", "tills/s001/2024-", "tills/s002/")


def scan_multi_path(spark: SparkSession, data_dir: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Lines under several path prefixes as one input, once per matching prefix."""
    return scan_prefixes(B.log_lines(till_log(spark, data_dir)), prefixes).select(
        "path_arg", "source_path", "line_no", "value"
    )


def monthly_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-based rules with lift within each month, to spot seasonal pairs."""
    return R.monthly_set_rules_with_lift(log_baskets(spark, data_dir))


def store_monthly_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store, month and item."""
    return S.store_monthly_item_counts(log_baskets(spark, data_dir))


def missing_till_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till log files that never arrived, and lines that files lack."""
    log = read_table(spark, data_dir, "till_log", ["source_path", "line_no"])
    return C.missing_files(log).unionByName(C.missing_lines(log))

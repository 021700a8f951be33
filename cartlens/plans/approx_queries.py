"""Frequent itemsets and approximate summaries of the till log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import approx as A
from cartlens.operators import itemsets as I
from cartlens.operators import sales as S
from cartlens.operators.baskets import log_baskets
from cartlens.sources.tables import till_log


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_baskets(till_log(spark, data_dir))


def frequent_itemsets_apriori(spark: SparkSession, data_dir: str, min_support: float = 0.005) -> DataFrame:
    """All item sets held by at least min_support of the log baskets."""
    return I.frequent_itemsets(_baskets(spark, data_dir), min_support)


def multi_item_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                                 min_confidence: float = 0.3) -> DataFrame:
    """Rules with one or more antecedent items from the frequent itemsets."""
    b = _baskets(spark, data_dir)
    n = b.agg(F.count(F.lit(1))).scalar()
    return I.multi_item_rules(I.frequent_itemsets(b, min_support), n, min_confidence)


def approx_distinct_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items sold per month (within 5%)."""
    return A.approx_distinct_items_per_month(_baskets(spark, data_dir))


def approx_top_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's heavy-hitter items by units."""
    return A.approx_top_items_per_month(S.monthly_item_counts(_baskets(spark, data_dir)))


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of positional pair counts (never below the truth)."""
    return A.approx_pair_counts(_baskets(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9% quantiles of basket sizes."""
    return A.approx_basket_size_quantiles(_baskets(spark, data_dir))


def sampled_association_rules(spark: SparkSession, data_dir: str, min_support_pct: float = 1.0) -> DataFrame:
    """Set-based rules estimated from a sized random sample of baskets."""
    lines = till_log(spark, data_dir).count()  # from the files' metadata; loaded twice or not hardly matters here
    return A.sampled_association_rules(_baskets(spark, data_dir), min_support_pct, n_baskets=lines)

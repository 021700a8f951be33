"""Analyses of the structured receipt export and of customers' orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import completeness as C
from cartlens.operators import planning as P
from cartlens.operators import receipts as RC
from cartlens.operators import rules as R
from cartlens.operators import sales as S
from cartlens.operators.baskets import log_baskets
from cartlens.operators.communities import communities
from cartlens.sources.tables import price_list, read_table, receipt_lines, till_log


def receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deduplicated basket per receipt."""
    return RC.receipt_baskets(receipt_lines(spark, data_dir))


def receipt_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per receipt line with first load time and copy count."""
    return RC.receipt_line_dedup(receipt_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Receipt lines first loaded more than the lateness bound after the sale."""
    return RC.late_lines(receipt_line_dedup(spark, data_dir), lateness_seconds)


def receipt_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-based association rules over receipt baskets."""
    return R.association_rules_set(receipt_baskets(spark, data_dir))


def recommend_next_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 suggestions for receipts from December 2024 on, from earlier receipts' rules."""
    return RC.recommend_next_items(receipt_baskets(spark, data_dir))


def recommendation_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hit rate of suggestions for the last item of later receipts."""
    return RC.holdout_evaluation(receipt_baskets(spark, data_dir))


def unified_monthly_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per item from the till log and the receipt export."""
    log_counts = S.monthly_item_counts(log_baskets(till_log(spark, data_dir)))
    receipt_counts = RC.receipt_monthly_counts(receipt_baskets(spark, data_dir))
    return RC.unified_monthly_item_counts(log_counts, receipt_counts)


def co_purchase_groups(spark: SparkSession, data_dir: str, min_pair_count: int = 10, min_lift: int = 2) -> DataFrame:
    """Items that are bought together more than with others, in groups for shelves and bundles.

    Two items are linked if at least ``min_pair_count`` receipts hold both, and
    ``min_lift`` times as many as chance would have it.
    """
    pairs = R.associated_pairs(receipt_baskets(spark, data_dir), min_pair_count, min_lift)
    return communities(pairs, "a", "b", "pair_count").withColumnRenamed("node", "item")


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lines loaded after a month's close changed its sales per store."""
    return C.month_close_restatement(receipt_lines(spark, data_dir), price_list(spark, data_dir))


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a store sold none of an item that it normally sells."""
    return P.suspected_stockouts(receipt_baskets(spark, data_dir))


def substitute_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five replacements for every item that has any."""
    return P.substitute_items(receipt_baskets(spark, data_dir))


def promotion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty items for a flyer that together are on the most receipts."""
    return P.promotion_reach(spark, receipt_baskets(spark, data_dir))


def next_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy on the visit after they bought an item, from their orders."""
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    lines = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_partkey"])
    parts = read_table(spark, data_dir, "part", ["p_partkey", "p_name"])
    bought = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(parts, F.col("l_partkey") == F.col("p_partkey"))
    return P.next_purchase_rules(bought.select(F.col("o_custkey").alias("customer"), F.col("o_orderdate").alias("day"), F.col("p_name").alias("item")))

"""Frequent itemsets of any size and rules with multi-item antecedents.

Itemsets come from Spark ML's parallel FP-Growth, which counts item
frequencies with a distributed aggregate, ships each transaction's frequent
prefix to item groups and mines those groups in parallel.  The set of
frequent single items it keeps on the driver is bounded by the support
threshold (at most item occurrences / minimum count).  Rules are then plain
DataFrame joins over the itemset table.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.rules import basket_item_sets


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005, partitions: int | None = None) -> DataFrame:
    """Every item set held by at least ``min_support`` × N baskets.

    N counts all baskets, empty ones included.  Columns: itemset (sorted by
    UTF-8 bytes), size, basket_count and support = basket_count / N.
    """
    sets = basket_item_sets(baskets)
    # The smallest basket count meeting min_support × N, computed exactly;
    # FP-Growth is given a support that its own ceil(support × N) maps back
    # to that count, so an itemset exactly at the threshold is kept.
    total = sets.count()
    min_count = max(1, math.ceil(Decimal(str(min_support)) * total))
    fp_support = (min_count - 0.5) / total if total else min_support
    fp = FPGrowth(itemsCol="items", minSupport=fp_support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(sets)
    n = F.lit(total)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("basket_count"),
        (F.col("freq").cast("double") / n.cast("double")).alias("support"),
    )


def multi_item_rules(itemsets: DataFrame, n_baskets, min_confidence: float = 0.3) -> DataFrame:
    """Rules A -> c for every frequent set S (size >= 2) and item c of S, with
    A = S without c: confidence = count(S) / count(A), support = count(S) / N,
    lift = confidence / (count({c}) / N); rows below ``min_confidence`` dropped.
    """
    n = n_baskets.cast("double")
    big = itemsets.where(F.col("size") >= 2).select(
        "itemset", "basket_count", F.explode("itemset").alias("consequent")
    )
    rules = big.select(
        F.array_sort(F.array_remove("itemset", F.col("consequent"))).alias("antecedent"),
        "consequent",
        F.col("basket_count").alias("set_count"),
    )
    ante = itemsets.select(F.col("itemset").alias("antecedent"), F.col("basket_count").alias("antecedent_count"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("basket_count").alias("consequent_count")
    )
    conf = F.col("set_count").cast("double") / F.col("antecedent_count").cast("double")
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .select(
            "antecedent",
            "consequent",
            conf.alias("confidence"),
            (F.col("set_count").cast("double") / n).alias("support"),
            (conf / (F.col("consequent_count").cast("double") / n)).alias("lift"),
        )
        .where(F.col("confidence") >= F.lit(min_confidence))
    )

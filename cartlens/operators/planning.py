"""Answers for buying and promotion: items to offer next, substitutes, empty
shelves and flyers with the widest reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import clean_item_lists, clean_item_text
from cartlens.operators.joins import broadcast_if_small
from cartlens.operators.likeness import unlinked_alike
from cartlens.operators.ordering import with_global_position
from cartlens.operators.rules import association_rules_set, percent
from cartlens.session import ensure_checkpoint_dir


def clean_item_sets(receipt_baskets: DataFrame) -> DataFrame:
    """Each receipt's distinct items by their cleaned spelling: receipt_id, items."""
    return receipt_baskets.select("receipt_id", F.array_distinct(clean_item_lists("items")).alias("items"))


def next_purchase_rules(purchases: DataFrame) -> DataFrame:
    """What customers buy on the visit after they bought an item.

    ``purchases`` has customer, day and item; all items of a customer and day
    are one visit, each counted once, and rows with a null are left out.  Every
    visit with a later one forms a step to the next.  One row per pair of items
    with a step from a visit with the first to a visit with the second.
    """
    bought = purchases.dropna(subset=["customer", "day", "item"]).select("customer", "day", "item").distinct()
    later = F.lead("day").over(Window.partitionBy("customer").orderBy("day"))
    steps = bought.select("customer", "day").distinct().withColumn("next_day", later).where("next_day IS NOT NULL")
    first = steps.join(bought.withColumnRenamed("item", "antecedent"), ["customer", "day"])
    second = steps.join(bought.select("customer", F.col("day").alias("next_day"), F.col("item").alias("consequent")), ["customer", "next_day"])
    pairs = first.join(second.select("customer", "day", "consequent"), ["customer", "day"])
    counts = pairs.groupBy("antecedent", "consequent").agg(F.count("*").alias("pair_count"))
    counts = counts.join(first.groupBy("antecedent").agg(F.count("*").alias("antecedent_count")), "antecedent")
    counts = counts.join(second.groupBy("consequent").agg(F.count("*").alias("consequent_count")), "consequent")
    n = steps.agg(F.count("*")).scalar().cast("double")
    return counts.select(
        "antecedent",
        "consequent",
        "pair_count",
        "antecedent_count",
        "consequent_count",
        percent("pair_count", "antecedent_count").alias("confidence_pct"),
        (F.col("pair_count") * n / (F.col("antecedent_count").cast("double") * F.col("consequent_count"))).alias("lift"),
    )


def suspected_stockouts(receipt_baskets: DataFrame, min_expected_units: int = 7) -> DataFrame:
    """Runs of open days on which a store sold none of an item that it would have sold ``min_expected_units`` of.

    A store is open on days with units.  From an item's first sale there, its
    share of the store's units gives what to expect.  Running totals of the
    store's units tell those of any run of days, so no day without a sale
    needs a row.  Baskets without a store are left out.
    """
    raw = (
        receipt_baskets.where("store_code IS NOT NULL")
        .select("store_code", F.to_date("sold_at").alias("day"), F.explode("items").alias("raw"))
        .groupBy("store_code", "day", "raw")
        .agg(F.count("*").alias("units"))
    )
    spellings = raw.select("raw").distinct().select("raw", clean_item_text("raw").alias("item"))
    sold = raw.join(spellings, "raw").where("item != ''").groupBy("store_code", "day", "item").agg(F.sum("units").alias("units"))

    by_day = Window.partitionBy("store_code").orderBy("day")
    whole = Window.partitionBy("store_code")
    days = sold.groupBy("store_code", "day").agg(F.sum("units").alias("day_units"))
    days = days.select(
        "store_code",
        "day",
        F.row_number().over(by_day).alias("place"),
        F.sum("day_units").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
        "day_units",
        F.lead("day").over(by_day).alias("day_after"),
        F.lag("day").over(by_day).alias("day_before"),
        F.count("*").over(whole).alias("all_days"),
        F.sum("day_units").over(whole).alias("all_units"),
        F.max("day").over(whole).alias("last_open"),
    )
    of_item = Window.partitionBy("store_code", "item")
    ahead = lambda column, at_end: F.coalesce(F.lead(column).over(of_item.orderBy("day")), at_end)
    before_day = F.col("so_far") - F.col("day_units")
    gaps = sold.join(days, ["store_code", "day"]).select(
        "store_code",
        "item",
        F.col("day_after").alias("first_day"),
        ahead("day_before", F.col("last_open")).alias("last_day"),
        (ahead("place", F.col("all_days") + 1) - F.col("place") - 1).cast("long").alias("open_days"),
        (ahead(before_day, F.col("all_units")) - F.col("so_far")).alias("gap_units"),
        F.sum("units").over(of_item).alias("item_units"),
        (F.col("all_units") - F.min(before_day).over(of_item)).alias("span_units"),
    )
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    enough = wide("item_units") * wide("gap_units") >= wide("span_units") * F.lit(min_expected_units)
    expected = F.col("item_units").cast("double") * F.col("gap_units") / F.col("span_units")
    return gaps.where((F.col("open_days") > 0) & enough).select("store_code", "item", "first_day", "last_day", "open_days", expected.alias("expected_units"))


def substitute_items(receipt_baskets: DataFrame, k: int = 5, min_pair_count: int = 10) -> DataFrame:
    """For each item, the ``k`` items that sell with the same things but rarely with the item itself.

    An item's companions share ``min_pair_count`` receipts with it, more than
    chance would have it, and weigh the logarithm of that excess (lift).  Two
    items are as alike as the cosine of these weights.  Pairs bought together
    as often as by chance, or more, aren't substitutes.
    """
    ensure_checkpoint_dir(receipt_baskets.sparkSession)
    sets = clean_item_sets(receipt_baskets).checkpoint()
    n = sets.count()
    names = with_global_position(sets.select(F.explode("items").alias("item")).distinct(), "item").select("item", (F.col("position") - 1).alias("number"))
    names = names.checkpoint()
    rules = association_rules_set(sets, with_lift=True)
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    together, chance = wide("pair_count") * F.lit(n).cast("decimal(18,0)"), wide("antecedent_count") * wide("consequent_count")
    companion = (F.col("pair_count") >= min_pair_count) & (together > chance)
    weight = F.when(companion, F.log(together.cast("double") / chance.cast("double"))).otherwise(0.0)
    linked = rules.where(together >= chance).select("antecedent", "consequent", weight.alias("weight"))
    for role, number in (("antecedent", "item"), ("consequent", "other")):
        linked = linked.join(broadcast_if_small(names.select(F.col("item").alias(role), F.col("number").alias(number))), role)
    alike = unlinked_alike(linked.select("item", "other", "weight"), names.count(), k).withColumnsRenamed({"item": "number", "other": "_other"})
    others = names.select(F.col("number").alias("_other"), F.col("item").alias("substitute"))
    return alike.join(names, "number").join(others, "_other").select("item", "item_rank", "substitute", "similarity")


def promotion_reach(spark: SparkSession, receipt_baskets: DataFrame, n_items: int = 20, never=("carrier bag",)) -> DataFrame:
    """Items for a flyer, each on the most receipts that none of the items before it is on.

    Every choice counts the items of the receipts that aren't reached yet; only
    the chosen item goes to the driver.  The list ends early when no such
    receipt holds an item that may be chosen.
    """
    ensure_checkpoint_dir(spark)
    sets = clean_item_sets(receipt_baskets).select("items").checkpoint()
    n, chosen, reached = sets.count(), [], 0
    for rank in range(1, n_items + 1):
        names = F.array(*[F.lit(c[1]) for c in chosen]).cast("array<string>")
        open_items = sets.where(~F.arrays_overlap("items", names)).select(F.explode("items").alias("item")).where(~F.col("item").isin(*never))
        best = open_items.groupBy("item").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "item").first()
        if best is None:
            break
        reached += best.n
        chosen.append((rank, best.item, best.n, reached, reached / n * 100))
    return spark.createDataFrame(chosen, "item_rank int, item string, new_receipts long, reached_receipts long, reached_pct double")

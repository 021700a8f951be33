"""Structured receipt export: deduplicated lines, receipt baskets, late lines,
log-format export, cross-source counts and rule-based recommendations.

A receipt line is identified by (receipt_id, line_no, item).  Reloads repeat
lines with later ``loaded_at`` values and some rows are repeated exactly;
both count once.  A receipt basket is one row per receipt with its non-null
items ordered by (line_no, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import unpadded_day, unpadded_month
from cartlens.operators.rules import association_rules_set, at_least_percent

LINE_ID = ("receipt_id", "line_no", "item")


def receipt_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per receipt line with its copy count and first load time.

    store_code and sold_at come from the earliest-loaded copy, ties broken by
    the smallest store_code with nulls last.  The aggregate is partial then
    final, so a line loaded many times costs one row per map task.
    """
    first = F.min(
        F.struct(
            F.col("loaded_at"),
            F.col("store_code").isNull().alias("_no_store"),
            F.col("store_code"),
            F.col("sold_at"),
        )
    )
    return lines.groupBy(*LINE_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"), first.alias("_f")
    ).select(*LINE_ID, "_f.store_code", "_f.sold_at", "first_loaded_at", "copies")


def receipt_baskets(lines: DataFrame) -> DataFrame:
    """One basket per receipt: receipt_id, store_code, sold_at, month, items.

    Repeated lines count once (the line set is deduplicated inside the
    aggregate), items are ordered by line number then item bytes, and the
    month is ``yyyy-M`` of the earliest sale time.
    """
    entry = F.when(F.col("item").isNotNull(), F.struct("line_no", "item"))
    g = lines.groupBy("receipt_id").agg(
        F.min("store_code").alias("store_code"),
        F.min("sold_at").alias("sold_at"),
        F.array_sort(F.collect_set(entry)).alias("_lines"),
    )
    return g.select(
        "receipt_id",
        "store_code",
        "sold_at",
        unpadded_month("sold_at").alias("month"),
        F.transform("_lines", lambda e: e["item"]).alias("items"),
    )


def _epoch_micros_ntz(col: str) -> Column:
    # Local wall-clock time read as UTC, in microseconds since the epoch.
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def late_lines(dedup: DataFrame, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Lines first loaded more than ``lateness_seconds`` after the sale
    (sale time read as UTC), with the delay in whole seconds rounded down."""
    delay_us = F.unix_micros("first_loaded_at") - _epoch_micros_ntz("sold_at")
    return dedup.where(delay_us > F.lit(lateness_seconds * 1_000_000)).select(
        "receipt_id",
        "line_no",
        "item",
        "sold_at",
        "first_loaded_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def log_line_export(baskets: DataFrame) -> DataFrame:
    """Receipt baskets rendered as ``yyyy-M-d,item,item,...`` log lines.

    Returns receipt_id, line and reject_reason; a line is null where the
    basket cannot be written so that a log parser gives back its items: an
    item holding a comma or line break, or an empty last item (a trailing
    empty field is dropped when a line is read).
    """
    bad_item = F.exists("items", lambda x: x.rlike("[,\\r\\n]"))
    empty_last = (F.size("items") > 0) & (F.element_at("items", -1) == F.lit(""))
    reason = F.when(bad_item, F.lit("item holds a comma or line break")).when(
        empty_last, F.lit("last item is empty")
    )
    line = F.concat_ws(",", unpadded_day("sold_at"), F.col("items"))
    return baskets.select("receipt_id", F.when(reason.isNull(), line).alias("line"), reason.alias("reject_reason"))


def receipt_monthly_counts(baskets: DataFrame) -> DataFrame:
    """Occurrences per (month, item) in receipt baskets."""
    return (
        baskets.select("month", F.explode("items").alias("item"))
        .groupBy("month", "item")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def unified_monthly_item_counts(log_counts: DataFrame, receipt_counts: DataFrame) -> DataFrame:
    """Log and receipt monthly units side by side, with their sum."""
    log = log_counts.select("month", "item", F.col("item_count").alias("log_count"))
    rec = receipt_counts.select("month", "item", F.col("item_count").alias("receipt_count"))
    j = log.join(rec, ["month", "item"], "full_outer")
    lc = F.coalesce("log_count", F.lit(0)).cast("long")
    rc = F.coalesce("receipt_count", F.lit(0)).cast("long")
    return j.select("month", "item", lc.alias("log_count"), rc.alias("receipt_count"), (lc + rc).alias("item_count")).where(
        F.col("item_count") > 0
    )


def kept_rules(baskets: DataFrame, min_pair_count: int = 20, min_confidence_pct: float = 10.0) -> DataFrame:
    """Set-based rules with at least ``min_pair_count`` baskets and the given
    confidence, compared exactly (pair × 100 >= threshold × antecedent)."""
    rules = association_rules_set(baskets)
    exact_conf = at_least_percent("pair_count", "antecedent_count", min_confidence_pct)
    return rules.where((F.col("pair_count") >= min_pair_count) & exact_conf)


def recommend(rules: DataFrame, context: DataFrame, k: int = 3) -> DataFrame:
    """Top-k suggestions per receipt from rules and each receipt's known items.

    ``context`` has receipt_id and items.  A candidate is the consequent of a
    rule whose antecedent the receipt holds and which the receipt does not
    hold; its score is the largest confidence_pct / 100 among such rules.
    The rule join is an equi-join on the antecedent: adaptive execution
    broadcasts the rules when small and splits a hot antecedent's partition
    when skewed.
    """
    held = context.select("receipt_id", F.explode(F.array_distinct("items")).alias("antecedent"))
    cand = held.join(rules.select("antecedent", "consequent", "confidence_pct"), "antecedent")
    present = held.select("receipt_id", F.col("antecedent").alias("consequent"))
    cand = cand.join(present, ["receipt_id", "consequent"], "left_anti")
    best = cand.groupBy("receipt_id", "consequent").agg((F.max("confidence_pct") / F.lit(100.0)).alias("score"))
    w = Window.partitionBy("receipt_id").orderBy(F.col("score").desc(), F.col("consequent"))
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("receipt_id", F.col("rank").cast("int"), F.col("consequent").alias("item"), "score")
    )


def recommend_next_items(baskets: DataFrame, split_at: str = "2024-12-01 00:00:00", k: int = 3,
                         min_pair_count: int = 20, min_confidence_pct: float = 10.0) -> DataFrame:
    """Suggestions for receipts sold from ``split_at`` on, learned from earlier receipts."""
    cut = F.lit(split_at).cast("timestamp_ntz")
    rules = kept_rules(baskets.where(F.col("sold_at") < cut), min_pair_count, min_confidence_pct)
    return recommend(rules, baskets.where(F.col("sold_at") >= cut), k)


def holdout_evaluation(baskets: DataFrame, split_at: str = "2024-12-01 00:00:00", k: int = 3,
                       min_pair_count: int = 20, min_confidence_pct: float = 10.0) -> DataFrame:
    """Hit rate of top-k suggestions for the last item rung up on later receipts.

    Rules are learned from receipts sold before ``split_at``.  Each later
    receipt with at least two distinct items hides the item on its last line;
    the other items are the context.  A hit is a suggestion list holding the
    hidden item.  One row per month of the later receipts: receipts
    evaluated, receipts with any suggestion, hits, hit_rate and
    precision (hits over suggestions made).  Receipts without items are left
    out.
    """
    cut = F.lit(split_at).cast("timestamp_ntz")
    rules = kept_rules(baskets.where(F.col("sold_at") < cut), min_pair_count, min_confidence_pct)
    test = baskets.where(F.col("sold_at") >= cut).select(
        "receipt_id", "month", F.try_element_at("items", F.lit(-1)).alias("hidden"), F.array_distinct("items").alias("_set")
    ).select("receipt_id", "month", "hidden", F.array_remove("_set", F.col("hidden")).alias("items"))
    test = test.where(F.size("items") >= 1)
    recs = recommend(rules, test.select("receipt_id", "items"), k)
    per_receipt = recs.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("suggested"), F.collect_list("item").alias("suggestions")
    )
    scored = test.join(per_receipt, "receipt_id", "left").select(
        "month",
        F.coalesce("suggested", F.lit(0)).alias("suggested"),
        F.coalesce(F.array_contains("suggestions", F.col("hidden")), F.lit(False)).alias("hit"),
    )
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(F.col("suggested") > 0, 1)).alias("receipts_with_suggestions"),
        F.count(F.when(F.col("hit"), 1)).alias("hits"),
        F.sum("suggested").cast("long").alias("suggestions"),
    ).select(
        "month",
        "receipts",
        "receipts_with_suggestions",
        "hits",
        (F.col("hits") / F.col("receipts")).alias("hit_rate"),
        F.when(F.col("suggestions") > 0, F.col("hits") / F.col("suggestions")).alias("precision"),
    )

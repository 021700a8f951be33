"""Approximate summaries with stated error bounds.

* distinct items per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard error, merged from per-partition sketches;
* basket size quantiles: Spark's Greenwald-Khanna percentile sketch with a
  rank error of at most N / accuracy;
* positional pair counts: a count-min sketch built as a DataFrame of
  depth × width cells (size fixed by the error parameters, so broadcasting
  it is safe); estimates never undercount;
* heavy hitters per month: exact per-(month, item) partial aggregates, which
  already reduce each map task's output to one row per distinct key, with a
  threshold halfway between the must-report and must-not-report fractions;
* set-based rules from a Bernoulli sample of baskets whose size is derived
  from the requested relative error, scaled back to the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.baskets import LINE_KEY, positional_pairs
from cartlens.operators.rules import association_rules_set


def approx_distinct_items_per_month(baskets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct exact item texts per non-null month."""
    dated = baskets.where(F.col("month").isNotNull()).select("month", F.explode_outer("items").alias("item"))
    return dated.groupBy("month").agg(F.approx_count_distinct("item", rsd).cast("long").alias("distinct_items_estimate"))


def approx_basket_size_quantiles(baskets: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                                 accuracy: int = 10_000) -> DataFrame:
    """Basket size at each quantile, rank error at most N / accuracy."""
    qs = [float(q) for q in quantiles]
    est = baskets.agg(F.percentile_approx(F.size("items"), qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("basket_size"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.basket_size").cast("long").alias("basket_size")
    )


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch with additive error epsilon × total
    and failure probability delta."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / epsilon))


def _cells(pairs: DataFrame, depth: int, width: int) -> DataFrame:
    """Each pair once per sketch row, with its column in that row."""
    rows = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn("col", F.pmod(F.xxhash64("row", "antecedent", "consequent"), F.lit(width)))


def approx_pair_counts(baskets: DataFrame, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """Count-min estimates for every distinct positional pair.

    exact <= estimate <= exact + epsilon × (all pair occurrences), each with
    probability at least 1 - delta.
    """
    depth, width = count_min_shape(epsilon, delta)
    # Listing every distinct pair needs one shuffle on the pair anyway; the
    # sketch cells are summed from that shuffle's per-pair totals, so the
    # pairs are generated once.  Each cell still holds the total count of all
    # pairs hashing to it, exactly as per-occurrence updates would.
    per_pair = (
        positional_pairs(baskets)
        .groupBy("antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cells = _cells(per_pair.select("antecedent", "consequent", "_n"), depth, width)
    sketch = cells.groupBy("row", "col").agg(F.sum("_n").alias("cell"))
    # The sketch holds at most depth × width rows whatever the input size.
    lookups = cells.select("antecedent", "consequent", "row", "col").join(F.broadcast(sketch), ["row", "col"])
    return lookups.groupBy("antecedent", "consequent").agg(F.min("cell").cast("long").alias("pair_count_estimate"))


def approx_top_items_per_month(monthly_counts: DataFrame, report_fraction: float = 0.02,
                               exclude_fraction: float = 0.01) -> DataFrame:
    """Items whose share of a month's units reaches the midpoint of the two
    fractions: every item at ``report_fraction`` or above is listed and none
    below ``exclude_fraction``."""
    threshold = (report_fraction + exclude_fraction) / 2.0
    totals = monthly_counts.groupBy("month").agg(F.sum("item_count").alias("_t"))
    return (
        monthly_counts.join(totals, "month")
        .where(F.col("item_count").cast("double") >= F.lit(threshold) * F.col("_t").cast("double"))
        .select("month", "item", F.col("item_count").cast("long").alias("count_estimate"))
    )


def sample_size(rel_error: float = 0.1, min_support: float = 0.005, z: float = 2.576, margin: float = 1.5) -> int:
    """Baskets to sample so a rule with support >= ``min_support`` has its
    count within ``rel_error`` with the normal-approximation confidence ``z``."""
    return int(math.ceil(margin * z * z * (1.0 - min_support) / (rel_error * rel_error * min_support)))


def sampled_association_rules(baskets: DataFrame, min_support_pct: float = 1.0, rel_error: float = 0.1,
                              floor_support_pct: float = 0.5, seed: int = 7,
                              n_baskets: int | None = None) -> DataFrame:
    """Set-based rules estimated from a sample of baskets, scaled to the input.

    Of N baskets the fraction s / (s + N) is taken, s being ``sample_size``:
    the relative error of a count falls with the baskets left out, so it stays
    the same at every size.  A basket is taken by a hash of its line's key,
    which gives the same sample in any partitioning, and for every count.
    ``n_baskets`` saves counting N where it is known, be it roughly.
    """
    n = n_baskets if n_baskets is not None else baskets.count()
    size = sample_size(rel_error, floor_support_pct / 100.0)
    fraction = size / (size + n)
    place = F.pmod(F.xxhash64(F.lit(seed), *LINE_KEY), F.lit(1 << 31)) / F.lit(float(1 << 31))
    sample = baskets.where(place < fraction)
    n = sample.count() / fraction
    rules = association_rules_set(sample)
    scale = 1.0 / fraction
    pair_est = F.round(F.col("pair_count") * F.lit(scale)).cast("long")
    ante_est = F.round(F.col("antecedent_count") * F.lit(scale)).cast("long")
    support = F.col("pair_count").cast("double") * F.lit(scale) / F.lit(float(max(n, 1))) * F.lit(100.0)
    out = rules.select(
        "antecedent",
        "consequent",
        pair_est.alias("pair_count"),
        ante_est.alias("antecedent_count"),
        support.alias("support_pct"),
        "confidence_pct",
    )
    return out.where(F.col("support_pct") >= F.lit(min_support_pct))

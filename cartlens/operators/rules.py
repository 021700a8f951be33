"""Item and pair frequencies, support, confidence and association rules.

Two rule families:

* positional rules count ordered pairs of positions i < j within a basket,
  repeats included, so ``a,b,b`` gives a -> b twice and confidence can pass
  100%;
* set-based rules reduce each basket to its distinct items first and count
  baskets holding both items, in either order, as Apriori defines support.

Every count is a partial-then-final aggregate; denominators are scalar
subqueries evaluated once by Spark, never driver-side constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.baskets import LINE_CHARS, explode_each
from cartlens.operators.pair_counting import counted_pairs
from cartlens.operators.sales import item_counts, top_k_per_group

PAIR_KEY = ("antecedent", "consequent")


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Occurrences of each ordered positional pair."""
    return counted_pairs(baskets).select(*PAIR_KEY, F.col("frequency").alias("pair_count"))


def basket_total(baskets: DataFrame) -> Column:
    """Number of baskets, as a scalar column."""
    return baskets.agg(F.count(F.lit(1))).scalar()


def item_total(baskets: DataFrame) -> Column:
    """Number of item occurrences, as a scalar column (0 when empty)."""
    return baskets.agg(F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("long")).scalar()


def denominator_column(baskets: DataFrame, denominator="baskets") -> Column:
    """Support denominator: 'baskets', 'items' or a positive number."""
    if isinstance(denominator, str):
        if denominator == "baskets":
            return basket_total(baskets)
        if denominator == "items":
            return item_total(baskets)
        raise ValueError(f"unknown denominator {denominator!r}; use 'baskets', 'items' or a number")
    if not denominator or denominator <= 0:
        raise ValueError("a numeric denominator must be positive")
    return F.lit(float(denominator))


def percent(numerator, denominator) -> Column:
    """numerator / denominator × 100 in double precision, dividing first."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return (num.cast("double") / den.cast("double")) * F.lit(100.0)


def pairs_with_antecedent_count(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Pair counts joined to the occurrence count of their antecedent.

    Item counts hold one row per distinct item; adaptive execution turns the
    join into a broadcast when they are small and keeps a shuffle join when
    the catalogue is large.
    """
    ante = items.select(F.col("item").alias("antecedent"), F.col("item_count").alias("antecedent_count"))
    return pairs.join(ante, "antecedent", "inner").select(*PAIR_KEY, "pair_count", "antecedent_count")


def pairs_with_total(baskets: DataFrame) -> DataFrame:
    """Pair counts with the item-occurrence total on every row."""
    return pair_counts(baskets).withColumn("total", item_total(baskets))


def support(baskets: DataFrame, denominator="baskets") -> DataFrame:
    """Pair counts with support_pct = pair_count / denominator × 100."""
    den = denominator_column(baskets, denominator)
    return pair_counts(baskets).select(*PAIR_KEY, "pair_count", percent("pair_count", den).alias("support_pct"))


def rule_confidence(baskets: DataFrame, first: int | None = None) -> DataFrame:
    """Pair counts, antecedent counts and confidence_pct = pair / antecedent × 100.

    With ``first``, only that many rules, in the order of ``preview``; they are
    chosen by their counts before anything is joined to them.
    """
    pairs = pair_counts(baskets)
    if first is not None:
        pairs = preview(pairs.where(F.col("antecedent").isNotNull()), first)
    return pairs_with_antecedent_count(pairs, item_counts(baskets)).withColumn(
        "confidence_pct", percent("pair_count", "antecedent_count")
    )


def association_rules(baskets: DataFrame, denominator="baskets", first: int | None = None) -> DataFrame:
    """The positional rule report for every observed ordered pair, or the ``first`` of them as in ``preview``."""
    den = denominator_column(baskets, denominator)
    return rule_confidence(baskets, first).select(
        *PAIR_KEY,
        "pair_count",
        "antecedent_count",
        percent("pair_count", den).alias("support_pct"),
        "confidence_pct",
    )


def item_and_pair_counts(baskets: DataFrame, denominator="baskets") -> DataFrame:
    """Item and pair records counted in a single pass over the baskets.

    Item rows have kind 'fq', a null consequent and null support; pair rows
    have kind 'rule' and support_pct = frequency / denominator × 100.
    """
    den = denominator_column(baskets, denominator)
    counts = counted_pairs(baskets, with_items=True).where("kind != 'baskets'")
    return counts.select(
        "kind",
        *PAIR_KEY,
        "frequency",
        F.when(F.col("kind") == "rule", percent("frequency", den)).alias("support_pct"),
    )


def rules_per_month(baskets: DataFrame) -> DataFrame:
    """Positional rules computed within each month (baskets with a month only)."""
    dated = baskets.where(F.col("month").isNotNull())
    pairs = counted_pairs(dated, by="month").select("month", *PAIR_KEY, F.col("frequency").alias("pair_count"))
    gen, present = explode_each("items", "antecedent")
    ante = (
        dated.select("month", gen)
        .where(present)
        .groupBy("month", "antecedent")
        .agg(F.count(F.lit(1)).alias("antecedent_count"))
    )
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("_baskets"))
    return (
        pairs.join(ante, ["month", "antecedent"])
        .join(per_month, "month")
        .select(
            "month",
            *PAIR_KEY,
            "pair_count",
            "antecedent_count",
            percent("pair_count", "_baskets").alias("support_pct"),
            percent("pair_count", "antecedent_count").alias("confidence_pct"),
        )
    )


# ---------------------------------------------------------------- set-based


def basket_item_sets(baskets: DataFrame) -> DataFrame:
    """Each basket's distinct items in first-seen order, as ``items``, with
    the basket key columns when the baskets have them."""
    key = [c for c in ("source_path", "line_no", "receipt_id", LINE_CHARS) if c in baskets.columns]
    return baskets.select(*key, F.array_distinct("items").alias("items"))


def baskets_holding(baskets: DataFrame) -> DataFrame:
    """For each item, the number of baskets holding it (``basket_count``)."""
    gen, present = explode_each("items")
    return (
        basket_item_sets(baskets)
        .select(gen)
        .where(present)
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )


def set_pair_counts(baskets: DataFrame) -> DataFrame:
    """For each ordered pair of different items, the baskets holding both.

    Each basket emits every unordered pair of its distinct items once, keyed
    by (smaller, larger) text; the count is then mirrored into both
    directions.  That halves the rows shuffled compared with emitting both
    orders per basket.
    """
    unordered = counted_pairs(basket_item_sets(baskets), ordered=False)
    counts = unordered.select(F.col("antecedent").alias("a"), F.col("consequent").alias("b"), F.col("frequency").alias("pair_count"))
    flip = F.explode(
        F.array(
            F.struct(F.col("a").alias("antecedent"), F.col("b").alias("consequent")),
            F.struct(F.col("b").alias("antecedent"), F.col("a").alias("consequent")),
        )
    )
    return counts.select(flip.alias("_p"), "pair_count").select("_p.antecedent", "_p.consequent", "pair_count")


def association_rules_set(baskets: DataFrame, with_lift: bool = False) -> DataFrame:
    """Set-based rules: pair_count = baskets with both items, antecedent_count =
    baskets with the antecedent, support over all baskets (empty ones
    included), confidence = pair / antecedent; optionally consequent_count and
    lift = pair_count × baskets / (antecedent_count × consequent_count)."""
    holding = baskets_holding(baskets)
    n = basket_total(baskets)
    rules = set_pair_counts(baskets).join(
        holding.select(F.col("item").alias("antecedent"), F.col("basket_count").alias("antecedent_count")),
        "antecedent",
    )
    cols = [
        *PAIR_KEY,
        "pair_count",
        "antecedent_count",
        percent("pair_count", n).alias("support_pct"),
        percent("pair_count", "antecedent_count").alias("confidence_pct"),
    ]
    if not with_lift:
        return rules.select(*cols)
    rules = rules.join(
        holding.select(F.col("item").alias("consequent"), F.col("basket_count").alias("consequent_count")),
        "consequent",
    )
    lift = (F.col("pair_count").cast("double") * n.cast("double")) / (
        F.col("antecedent_count").cast("double") * F.col("consequent_count").cast("double")
    )
    return rules.select(
        *PAIR_KEY,
        "pair_count",
        "antecedent_count",
        "consequent_count",
        percent("pair_count", n).alias("support_pct"),
        percent("pair_count", "antecedent_count").alias("confidence_pct"),
        lift.alias("lift"),
    )


def associated_pairs(baskets: DataFrame, min_pair_count: int, min_lift: int) -> DataFrame:
    """Unordered pairs of items (a < b) that enough baskets hold together, and
    ``min_lift`` times as many as if items were bought independently.

    Lift is compared exactly, as pair_count × baskets >= min_lift ×
    antecedent_count × consequent_count in decimals.
    """
    wide = lambda c: c.cast("decimal(18,0)")
    rules = association_rules_set(baskets, with_lift=True).where(F.col("antecedent") < F.col("consequent"))
    together = wide(F.col("pair_count")) * wide(basket_total(baskets))
    apart = wide(F.col("antecedent_count")) * wide(F.col("consequent_count"))
    return rules.where((F.col("pair_count") >= min_pair_count) & (together >= apart * F.lit(min_lift))).select(
        F.col("antecedent").alias("a"), F.col("consequent").alias("b"), "pair_count"
    )


def at_least_percent(count, total, threshold_pct) -> Column:
    """Exactly whether count / total × 100 >= threshold_pct, in decimals, so a
    ratio sitting on the threshold is never lost to double rounding."""
    c = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    return c.cast("decimal(38,0)") * F.lit(100) >= F.lit(str(threshold_pct)).cast("decimal(38,18)") * t.cast(
        "decimal(38,0)"
    )


def filtered_rules(rules: DataFrame, min_support_pct: float = 0.1, min_confidence_pct: float = 20.0,
                   n_baskets: Column | None = None) -> DataFrame:
    """Rules meeting both thresholds; a rule exactly at a threshold is kept.

    Confidence is compared exactly from the counts; support too when the
    number of baskets is given (otherwise from ``support_pct``).
    """
    conf = at_least_percent("pair_count", "antecedent_count", min_confidence_pct)
    supp = (
        F.col("support_pct") >= min_support_pct
        if n_baskets is None
        else at_least_percent("pair_count", n_baskets, min_support_pct)
    )
    return rules.where(supp & conf)


def top_rules_per_antecedent(rules: DataFrame, k: int = 5) -> DataFrame:
    """Each antecedent's top-k consequents by pair count, ties kept."""
    return top_k_per_group(rules, "antecedent", "pair_count", k).select(
        *PAIR_KEY, "pair_count", "confidence_pct", "rank"
    )


def preview(rules: DataFrame, n: int = 20) -> DataFrame:
    """The first n rules by pair count descending, then antecedent and consequent."""
    return rules.orderBy(F.col("pair_count").desc(), "antecedent", "consequent").limit(n)


def monthly_set_rules_with_lift(baskets: DataFrame) -> DataFrame:
    """Set-based rules with lift computed within each month.

    Per month (baskets with a month only): pair_count = baskets holding both
    items, antecedent_count and consequent_count = baskets holding each,
    support over the month's baskets, confidence and lift.  Unordered pairs
    are counted once per basket and mirrored, as in ``set_pair_counts``.
    """
    dated = baskets.where(F.col("month").isNotNull())
    key = [c for c in ("source_path", "line_no", "receipt_id", LINE_CHARS) if c in dated.columns]
    sets = dated.select(*key, "month", F.array_distinct("items").alias("items"))
    unordered = counted_pairs(sets, by="month", ordered=False)
    counts = unordered.select("month", F.col("antecedent").alias("a"), F.col("consequent").alias("b"), F.col("frequency").alias("pair_count"))
    gen, present = explode_each("items")
    holding = sets.select("month", gen).where(present).groupBy("month", "item").agg(
        F.count(F.lit(1)).alias("holding")
    )
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("baskets"))
    of_a = holding.select("month", F.col("item").alias("a"), F.col("holding").alias("a_count"))
    of_b = holding.select("month", F.col("item").alias("b"), F.col("holding").alias("b_count"))
    both = counts.join(of_a, ["month", "a"]).join(of_b, ["month", "b"]).join(per_month, "month")
    # Mirrored last, so that the joins move each pair once.
    direction = lambda first, second: F.struct(
        F.col(first).alias("antecedent"),
        F.col(second).alias("consequent"),
        F.col(first + "_count").alias("antecedent_count"),
        F.col(second + "_count").alias("consequent_count"),
    )
    j = both.select("month", "pair_count", "baskets", F.inline(F.array(direction("a", "b"), direction("b", "a"))))
    lift = (F.col("pair_count").cast("double") * F.col("baskets").cast("double")) / (
        F.col("antecedent_count").cast("double") * F.col("consequent_count").cast("double")
    )
    return j.select(
        "month",
        *PAIR_KEY,
        "pair_count",
        "antecedent_count",
        "consequent_count",
        percent("pair_count", "baskets").alias("support_pct"),
        percent("pair_count", "antecedent_count").alias("confidence_pct"),
        lift.alias("lift"),
    )

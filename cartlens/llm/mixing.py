"""Mix sources to target weights by hierarchical budgets.

A token budget is divided from the top of a tree (say domain, language,
source) down to its leaves, at each node by the weights of its children.  A
child can take no more than ``max_epochs`` times its own tokens; what it
can't take goes to its siblings by their weights, and only what all of them
together can't take is left to the siblings of their parent.  Each leaf then
reads whole epochs of its documents, and of one more epoch, in an order drawn
from the seed, as many tokens from the start as its budget still holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import broadcast_if_small
from cartlens.session import ensure_checkpoint_dir

#: Parts of an epoch's order that are summed before any part is read in order.
PARTS_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, and 1 at least, so that every document takes room."""
    words = F.size(F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), " "))
    return F.greatest(words, F.lit(1)).cast("long")


def _join_path(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on tree columns, null being a value like any other."""
    renamed = right.select([F.col(c).alias(f"_{c}") if c in columns else F.col(c) for c in right.columns])
    condition = F.lit(True)
    for c in columns:
        condition &= left[c].eqNullSafe(renamed[f"_{c}"])
    return left.join(renamed, condition, how).drop(*[f"_{c}" for c in columns])


def divide(nodes: DataFrame, parents: Sequence[str], order: str) -> DataFrame:
    """``nodes`` (weight, room, budget of the parent) with their ``share`` of that budget.

    All children rise together in proportion to their weights until they are
    full, the one with least room for its weight first.
    """
    level = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
    siblings = Window.partitionBy(*parents)
    by_level = siblings.orderBy("_level", order)
    full_before = F.coalesce(F.sum("room").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col("weight") > 0) & (full_before + F.col("_level") * weight_from <= F.col("budget"))
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("room"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(siblings)
    rest = F.coalesce(F.try_divide((F.col("budget") - taken) * F.col("weight"), open_weight), F.lit(0.0))
    return (
        nodes.withColumn("_level", level)
        .withColumn("_full", full)
        .withColumn("share", F.when(F.col("_full"), F.col("room")).otherwise(F.least(rest, F.col("room"))))
        .drop("_level", "_full")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int
) -> DataFrame:
    """``leaves`` (tree columns and their tokens) with the tokens that each is to give: ``budget``.

    ``weights`` gives the weight of a value at each level, 1 where it names
    none; ``budget_share`` is the whole budget over all tokens there are.
    """
    total = leaves.agg((F.sum("tokens") * F.lit(budget_share)).cast("double").alias("budget"))
    budgets, above = total.withColumn("_root", F.lit(0)), ["_root"]
    leaves = leaves.withColumn("_root", F.lit(0))
    for level in levels:
        named = weights.get(level, {})
        weight = F.coalesce(*(F.when(F.col(level) == value, F.lit(float(w))) for value, w in named.items()), F.lit(1.0))
        nodes = leaves.groupBy(*above, level).agg((F.sum("tokens") * max_epochs).cast("double").alias("room")).withColumn("weight", weight)
        shared = divide(_join_path(nodes, budgets, above), above, level)
        above = [*above, level]
        budgets = shared.select(*above, F.col("share").alias("budget"))
    return _join_path(leaves, budgets, above).drop("_root")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    id_column: str = "doc_id",
    text_column: str = "text",
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """``docs`` in the wanted mixture, with ``epoch`` from 1 and ``n_tokens`` (words) added.

    A document that is read in several epochs has a row for each; one outside
    its leaf's budget has none.  A leaf's last document is taken whole, so the
    leaf may pass its budget by a part of one document.  Null is a value of
    the tree like any other, null and empty texts count as one word, rows with
    the same id or none stand side by side in the order and are taken
    together.  Columns named epoch or n_tokens are replaced.
    """
    tokens = word_count(F.col(text_column))
    narrow = docs.select(*levels, F.col(id_column).alias("_id"), tokens.alias("tokens"))
    ensure_checkpoint_dir(docs.sparkSession)
    leaves = leaf_budgets(narrow.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), levels, weights, budget_share, max_epochs)
    leaves = leaves.select(
        *levels,
        F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_whole"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("_rest"),
    ).checkpoint()

    def placed(rows: DataFrame, id_name: str) -> DataFrame:
        return rows.withColumn("_order", F.xxhash64(F.lit(seed), F.col("_whole") + 1, F.col(id_name)))

    # Sum the parts of the last epoch's order, then read in order only the part where the budget ends.
    rows = placed(_join_path(narrow, broadcast_if_small(leaves), levels), "_id").withColumn("_part", F.shiftright("_order", 64 - PARTS_BITS))
    parts = rows.groupBy(*levels, "_part", "_rest").agg(F.sum("tokens").alias("_tokens"))
    before = F.coalesce(F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = parts.withColumn("_before", before).where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_tokens") >= F.col("_rest")))
    in_part = F.sum("tokens").over(Window.partitionBy(*levels, "_part").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1))
    last = _join_path(rows.drop("_rest"), broadcast_if_small(ends.select(*levels, "_part", "_rest", "_before")), [*levels, "_part"])
    last = last.withColumn("_start", F.col("_before") + F.coalesce(in_part, F.lit(0))).where(F.col("_start") < F.col("_rest"))
    limits = last.groupBy(*levels).agg(F.max("_order").alias("_last"))
    limited = _join_path(leaves.drop("_rest"), limits, levels, "left").checkpoint()

    found = placed(_join_path(docs.drop("epoch", "n_tokens"), broadcast_if_small(limited), levels), id_column)
    epochs = F.col("_whole") + F.when(F.col("_order") <= F.col("_last"), 1).otherwise(0)
    return (
        found.withColumn("_epochs", epochs)
        .where(F.col("_epochs") > 0)
        .withColumn("n_tokens", tokens)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_epochs"))))
        .drop("_whole", "_last", "_order", "_epochs")
    )

"""Split a weighted network into groups whose members are linked with each other more than chance would have it.

The quality of a grouping is its modularity: the sum over groups of
``w / W - (d / 2W)**2``, with ``w`` the weight of the links inside the group,
``d`` the weight of all links at its nodes (inner ones count twice) and ``W``
the weight of all links.

Nodes start alone and move, one by one and in random order, to the neighbouring
group that raises the quality most.  Then groups become the nodes of a smaller
network, and so on until no groups merge.  Several such searches run side by
side, one task each, and the best one counts.

A network with more links than a task should hold is made smaller first, by
rounds of moves over all tables: in each round half of the nodes, chosen by a
hash, may move, so that groups don't chase each other.  The searches start from
that smaller network, and the best of them starts a last series of such rounds
for the whole one.  The network never goes to the driver, which sees one
quality per round.

Every round's table is written and read again.  Spark then plans with the size
of its files.  It would otherwise multiply the estimates of all joins before,
to numbers of millions of digits after some rounds.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import fresh_dir

#: Searches that run side by side, links that a task holds, and rounds of moves over tables at most.
SEARCHES = 8
TASK_LINKS = 500_000
ROUNDS = 10
#: Rises in quality below this count as none.
LEAST_GAIN = 1e-9


class _Network:
    """Links of a node by its neighbours, link weight at each node (inner links twice) and within it."""

    def __init__(self, near: list[dict[int, float]], weight: list[float], total: float):
        self.near, self.weight, self.total = near, weight, total

    def settled(self, group: list[int], rng: random.Random) -> list[int]:
        """``group`` after moves of single nodes, until no move raises the quality."""
        group, totals = list(group), defaultdict(float)
        for node, name in enumerate(group):
            totals[name] += self.weight[node]
        waiting = rng.sample(range(len(group)), len(group))
        while waiting:
            touched = set()
            for node in waiting:
                held, old, draw = defaultdict(float), group[node], self.weight[node] / (2 * self.total)
                for other, w in self.near[node].items():
                    held[group[other]] += w
                totals[old] -= self.weight[node]
                best, most = old, held[old] - draw * totals[old] + LEAST_GAIN * self.total
                for name, w in held.items():
                    if w - draw * totals[name] > most:
                        best, most = name, w - draw * totals[name]
                totals[best] += self.weight[node]
                if best != old:
                    group[node] = best
                    touched.update(other for other in self.near[node] if group[other] != best)
            waiting = rng.sample(sorted(touched), len(touched))
        return group

    def merged(self, group: list[int]) -> tuple[_Network, list[int]]:
        """The network of the groups, and the number of each node's group in it."""
        numbers: dict[int, int] = {}
        place = [numbers.setdefault(name, len(numbers)) for name in group]
        near, weight = [defaultdict(float) for _ in numbers], [0.0] * len(numbers)
        for node, links in enumerate(self.near):
            weight[place[node]] += self.weight[node]
            for other, w in links.items():
                if place[other] != place[node]:
                    near[place[node]][place[other]] += w
        return _Network(near, weight, self.total), place

    def grouped(self, rng: random.Random) -> list[int]:
        """Groups found by moves and merges in turn, until neither changes them."""
        best, n_groups = list(range(len(self.near))), None
        while n_groups != len(set(best)):
            n_groups = len(set(best))
            network, best = self.merged(self.settled(best, rng))
            while True:
                smaller, place = network.merged(network.settled(range(len(network.near)), rng))
                best = [place[name] for name in best]
                if len(smaller.near) == len(network.near):
                    break
                network = smaller
        return best

    def quality(self, group: list[int]) -> float:
        """The modularity, but for links within the nodes themselves, which are the same for every grouping."""
        totals = defaultdict(float)
        for node, name in enumerate(group):
            totals[name] += self.weight[node]
        inner = sum(w for node, links in enumerate(self.near) for other, w in links.items() if group[other] == group[node])
        return inner / (2 * self.total) - sum((d / (2 * self.total)) ** 2 for d in totals.values())


def _search(links: pa.Table) -> pa.Table:
    """Groups of one search's network, from search, node, other, w and weight of the node."""
    links = links.sort_by([("node", "ascending"), ("other", "ascending")])
    node, other, w, weight = (links.column(c).to_pylist() for c in ("node", "other", "w", "weight"))
    numbers = {name: k for k, name in enumerate(dict.fromkeys(node))}
    near, weights = [{} for _ in numbers], [0.0] * len(numbers)
    for a, b, n, all_of_a in zip(node, other, w, weight):
        near[numbers[a]][numbers[b]] = n
        weights[numbers[a]] = all_of_a
    network = _Network(near, weights, links.column("total")[0].as_py())
    search, names = links.column("search")[0].as_py(), list(numbers)
    group = network.grouped(random.Random(search))
    quality = network.quality(group)
    return pa.table({"search": pa.array([search] * len(names), pa.int32()), "node": names, "group": group, "quality": [quality] * len(names)})


def _stored(table: DataFrame) -> DataFrame:
    """``table`` as read from files in the shared folder."""
    path = fresh_dir(table.sparkSession, "communities")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _one_round(nodes: DataFrame, links: DataFrame, weight: float, number: int) -> DataFrame:
    """``nodes`` after one round of moves; ``part`` is each node's share in the quality before it.

    ``nodes`` has node, weight (of its links, inner ones twice), inner (links
    within it), group, and best, the group in the best grouping so far.
    """
    totals = nodes.groupBy("group").agg(F.sum("weight").alias("total"))
    placed = nodes.join(totals, "group")
    ends = placed.select(F.col("node").alias("other"), F.col("group").alias("target"), F.col("total").alias("target_total"))
    near = links.join(ends, "other").groupBy("node", "target").agg(F.sum("w").alias("w"), F.max("target_total").alias("target_total"))
    own = F.col("target") == F.col("group")
    draw = F.col("weight") / (2.0 * weight)
    score = F.struct((F.col("w") - draw * F.col("target_total")).alias("score"), F.col("target"))
    found = (
        placed.join(near, "node", "left")
        .groupBy("node", "weight", "inner", "group", "best", "total")
        .agg(F.max(F.when(~own, score)).alias("move"), F.coalesce(F.max(F.when(own, F.col("w"))), F.lit(0.0)).alias("held"))
    )
    stays = F.col("held") - draw * (F.col("total") - F.col("weight"))
    gains = F.coalesce(F.col("move.score") - stays > LEAST_GAIN * weight, F.lit(False))
    share = 2 if number < 2 * ROUNDS // 3 else 4  # fewer in the end
    moves = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(share)) == 0
    part = (F.col("inner") + F.col("held") / 2 - draw * F.col("total") / 2) / weight
    return found.select(
        "node",
        "weight",
        "inner",
        F.when(gains & moves, F.col("move.target")).otherwise(F.col("group")).alias("group"),
        F.col("group").alias("before"),
        "best",
        part.alias("part"),
        gains.alias("unsettled"),
    )


def _settle(nodes: DataFrame, links: DataFrame, weight: float) -> DataFrame:
    """Nodes with the best grouping that a series of rounds finds from ``group`` on, as ``best``."""
    quality = -2.0
    nodes = nodes.withColumn("best", F.col("group"))
    for number in range(ROUNDS + 1):
        nodes = _stored(_one_round(nodes, links, weight, number))
        now, unsettled = nodes.agg(F.sum("part"), F.max("unsettled")).first()
        best = "best"
        if now > quality + LEAST_GAIN:
            best, quality = "before", now
        nodes = nodes.select("node", "weight", "inner", "group", F.col(best).alias("best"))
        if not unsettled:
            break
    return nodes.select("node", "weight", "inner", "best")


def _shrink(nodes: DataFrame, links: DataFrame, members: DataFrame, total: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes, links and members with the groups that one series of rounds finds as nodes."""
    found = _settle(nodes, links, total)
    group = found.select("node", F.col("best").alias("group"))
    other = group.withColumnsRenamed({"node": "other", "group": "other_group"})
    members = _stored(members.join(group, "node").select("member", F.col("group").alias("node")))
    merged = links.join(group, "node").join(other, "other").groupBy("group", "other_group").agg(F.sum("w").alias("w"))
    merged = _stored(merged.withColumnsRenamed({"group": "node", "other_group": "other"}))
    within = merged.where("node = other").select("node", (F.col("w") / 2).alias("within"))
    sizes = found.groupBy(F.col("best").alias("node")).agg(F.sum("weight").alias("weight"), F.sum("inner").alias("inner"))
    inner = (F.col("inner") + F.coalesce("within", F.lit(0.0))).alias("inner")
    nodes = _stored(sizes.join(within, "node", "left").select("node", "weight", inner, F.col("node").alias("group")))
    return nodes, merged.where("node != other"), members


def communities(links: DataFrame, left: str, right: str, weight: str, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, group_name, group_size`` for every node with a link.

    ``links`` has pairs of different nodes, in either order, with a positive
    weight.  A group is named for its smallest node.  Rows that repeat a pair
    add up; rows with a null, or that link a node with itself, are left out.
    Without links there are no rows.  A search holds ``task_links`` links in
    one task at most.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b"), F.col(weight).cast("double").alias("w")).where("a != b AND w > 0")
    pairs = _stored(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w")))
    n_links, total = pairs.agg(F.count("*"), F.coalesce(F.sum("w"), F.lit(0.0))).first()
    # Nodes are numbered in the order of their names.
    names = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct().orderBy("name")
    names = _stored(names.withColumn("member", F.monotonically_increasing_id()))
    numbered = pairs.join(names.toDF("a", "node"), "a").join(names.toDF("b", "other"), "b")
    all_links = _stored(numbered.select(F.explode(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))).alias("link"), "w").select("link.*", "w"))
    all_nodes = _stored(all_links.groupBy("node").agg(F.sum("w").alias("weight")).withColumn("inner", F.lit(0.0)))

    nodes, now = all_nodes.withColumn("group", F.col("node")), all_links
    members, most, before = all_nodes.select(F.col("node").alias("member"), "node"), n_links, None
    while most > task_links and most != before:
        nodes, now, members = _shrink(nodes, now, members, total)
        most, before = now.count() // 2, most
    if most <= task_links:
        searches = F.explode(F.sequence(F.lit(0), F.lit(SEARCHES - 1))).alias("search")
        typed = now.join(nodes.select("node", "weight"), "node").select(searches, "node", "other", "w", "weight", F.lit(float(total)).alias("total"))
        found = _stored(typed.groupBy("search").applyInArrow(_search, "search int, node long, group long, quality double"))
        best = found.groupBy("search").agg(F.max("quality").alias("quality")).orderBy(F.desc("quality"), "search").first()
        chosen = found.where(F.col("search") == (best.search if best else 0)).select("node", "group")
        # Nodes that have lost all links to others stay alone.
        members = members.join(chosen, "node", "left").select("member", F.coalesce("group", -1 - F.col("node")).alias("node"))
    if n_links > task_links:
        starts = all_nodes.join(members.select(F.col("member").alias("node"), F.col("node").alias("group")), "node")
        members = _settle(starts, all_links, total).select(F.col("node").alias("member"), F.col("best").alias("node"))
    named = members.join(names, "member").select("name", "node")
    groups = named.groupBy("node").agg(F.min("name").alias("group_name"), F.count("*").alias("group_size"))
    return named.join(groups, "node").select(F.col("name").alias("node"), "group_name", "group_size")

"""Frequent itemsets against brute force; approximations within their bounds."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.operators import approx as A
from cartlens.operators import baskets as B
from cartlens.operators import itemsets as I
from cartlens.operators import rules as R
from cartlens.operators import sales as S
from cartlens.sources.tables import till_log as read_till_log
from tests.builders import till_log

BASKETS = [
    "2024-1-1,a,b,c", "2024-1-2,a,b", "2024-1-3,a,c,c", "2024-1-4,b,c", "2024-1-5,a,b,c,d",
    "2024-1-6", "2024-1-7,d", "2024-1-8,a,b,c", "x,a,b", "2024-1-9,e",
]


def _brute_force(lines, min_support):
    sets = [set(line.split(",")[1:]) for line in lines]
    n = len(sets)
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for s in sets if set(combo) <= s)
            if c >= min_support * n:
                out[combo] = c
    return out, n


def test_frequent_itemsets_match_brute_force(spark):
    b = B.log_baskets(till_log(spark, BASKETS))
    got = {tuple(r["itemset"]): (r["basket_count"], r["size"], r["support"]) for r in I.frequent_itemsets(b, 0.3).collect()}
    want, n = _brute_force(BASKETS, 0.3)
    assert set(got) == set(want)
    for k, c in want.items():
        assert got[k][0] == c and got[k][1] == len(k) and got[k][2] == pytest.approx(c / n)


def test_multi_item_rules(spark):
    b = B.log_baskets(till_log(spark, BASKETS))
    sets = I.frequent_itemsets(b, 0.3)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in I.multi_item_rules(sets, F.lit(10), 0.5).collect()}
    want, n = _brute_force(BASKETS, 0.3)
    r = rules[(("a", "b"), "c")]
    assert r["confidence"] == pytest.approx(want[("a", "b", "c")] / want[("a", "b")])
    assert r["lift"] == pytest.approx(r["confidence"] / (want[("c",)] / n))
    assert all(x["confidence"] >= 0.5 for x in rules.values())


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def real_baskets(spark):
    return B.log_baskets(read_till_log(spark, _sf("sf0.01"))).cache()


def test_distinct_estimates_within_five_percent(real_baskets):
    est = {r["month"]: r["distinct_items_estimate"] for r in A.approx_distinct_items_per_month(real_baskets).collect()}
    exact = {
        r["month"]: r["n"]
        for r in real_baskets.where("month IS NOT NULL")
        .select("month", F.explode_outer("items").alias("i"))
        .groupBy("month")
        .agg(F.countDistinct("i").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_count_min_never_undercounts(real_baskets):
    est = A.approx_pair_counts(real_baskets)
    exact = R.pair_counts(real_baskets)
    joined = est.join(exact, ["antecedent", "consequent"], "full_outer")
    total = exact.agg(F.sum("pair_count")).first()[0]
    stats = joined.agg(
        F.count(F.when(F.col("pair_count").isNull() | F.col("pair_count_estimate").isNull(), 1)).alias("unmatched"),
        F.count(F.when(F.col("pair_count_estimate") < F.col("pair_count"), 1)).alias("under"),
        F.count(F.when(F.col("pair_count_estimate") > F.col("pair_count") + 0.001 * total, 1)).alias("over"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["unmatched"] == 0 and stats["under"] == 0
    assert stats["over"] <= 0.01 * stats["n"]


def test_quantile_ranks(real_baskets):
    sizes = sorted(r[0] for r in real_baskets.select(F.size("items")).collect())
    n = len(sizes)
    for r in A.approx_basket_size_quantiles(real_baskets).collect():
        q, v = r["quantile"], r["basket_size"]
        lo = sum(1 for s in sizes if s < v)
        hi = sum(1 for s in sizes if s <= v)
        assert lo <= (q + 0.001) * n and hi >= (q - 0.001) * n


def test_heavy_hitters_bounds(real_baskets):
    counts = S.monthly_item_counts(real_baskets)
    got = {(r["month"], r["item"]): r["count_estimate"] for r in A.approx_top_items_per_month(counts).collect()}
    totals = Counter()
    exact = {}
    for r in counts.collect():
        totals[r["month"]] += r["item_count"]
        exact[(r["month"], r["item"])] = r["item_count"]
    for k, c in exact.items():
        t = totals[k[0]]
        if c >= 0.02 * t:
            assert k in got
        if c < 0.01 * t:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= 0.01 * t


def test_sampled_rules_bounds(real_baskets):
    exact = {(r["antecedent"], r["consequent"]): r for r in R.association_rules_set(real_baskets).collect()}
    got = {(r["antecedent"], r["consequent"]): r for r in A.sampled_association_rules(real_baskets).collect()}
    for k, r in exact.items():
        if r["support_pct"] >= 1.5:
            assert k in got
    for k, r in got.items():
        e = exact[k]
        assert e["support_pct"] >= 0.5
        for c in ("pair_count", "antecedent_count", "support_pct", "confidence_pct"):
            assert abs(r[c] - e[c]) <= 0.1 * e[c]


def test_sample_size_grows_with_precision():
    assert A.sample_size(0.1, 0.005) > A.sample_size(0.2, 0.005)
    assert A.count_min_shape(0.001, 0.01) == (5, 2719)


def test_itemset_exactly_at_threshold_is_kept(spark):
    # 7 of 100 baskets hold {a, b}; 0.07 * 100 is 7.000000000000001 in doubles.
    lines = ["2024-1-1,a,b"] * 7 + ["2024-1-1,c"] * 93
    b = B.log_baskets(till_log(spark, lines))
    got = {tuple(r["itemset"]): r["basket_count"] for r in I.frequent_itemsets(b, 0.07).collect()}
    assert got == {("a",): 7, ("b",): 7, ("a", "b"): 7, ("c",): 93}

"""Monthly sales, prices and rule reports on the documented samples."""

import pytest

from cartlens.operators import baskets as B
from cartlens.operators import rules as R
from cartlens.operators import sales as S
from tests.builders import ORDERED, SAMPLE, SAMPLE_PRICES, prices, rows, till_log


@pytest.fixture()
def ordered(spark):
    return B.log_baskets(till_log(spark, ORDERED))


@pytest.fixture()
def sample(spark):
    return B.log_baskets(till_log(spark, SAMPLE))


def test_sample_monthly_counts_and_best_sellers(sample):
    counts = rows(S.monthly_item_counts(sample))
    assert len(counts) == 9
    assert ("2015-4", "fish", 3) in counts
    assert all(c == 1 for m, i, c in counts if (m, i) != ("2015-4", "fish"))
    best = rows(S.most_sold_per_month(sample))
    assert len(best) == 7
    assert ("2015-4", "fish", 3, 1) in best
    assert sum(1 for r in best if r[0] == "2015-5") == 5


def test_ordered_counts_revenue_and_best(spark, ordered):
    rev = rows(S.monthly_item_revenue(ordered, prices(spark, SAMPLE_PRICES)), "month", "item", "item_count", "revenue")
    assert rev == [
        ("2016-10", "latte", 1, 2),
        ("2016-10", "pane", 2, 4),
        ("2016-10", "uova", 1, 2),
        ("2016-2", "latte", 2, 4),
        ("2016-2", "pane", 2, 4),
        ("2016-2", "pesce", 1, 10),
        ("2016-2", "vino", 2, 4),
    ]
    best = rows(S.most_sold_per_month(ordered), "month", "item")
    assert best == [("2016-10", "pane"), ("2016-2", "latte"), ("2016-2", "pane"), ("2016-2", "vino")]
    summary = {(r["month"], r["item"]): r["is_best_seller"] for r in S.monthly_sales_summary(ordered, prices(spark, SAMPLE_PRICES)).collect()}
    assert summary[("2016-2", "pesce")] is False and summary[("2016-2", "vino")] is True


def test_unpriced_items_get_null_revenue(spark, sample):
    rev = {(r["month"], r["item"]): r["revenue"] for r in S.monthly_item_revenue(sample, prices(spark, SAMPLE_PRICES)).collect()}
    assert rev[("2015-4", "fish")] is None
    assert rev[("2015-5", "pesce")] == 10


def test_price_catalog_refuses_ambiguous_lists(spark):
    with pytest.raises(Exception, match="more than one price for item: pane"):
        S.price_catalog(prices(spark, [("pane", 2), ("pane", 3)])).collect()
    with pytest.raises(Exception, match="no price for item: vino"):
        S.price_catalog(prices(spark, [("vino", None)])).collect()
    with pytest.raises(Exception, match="without an item"):
        S.price_catalog(prices(spark, [(None, 1)])).collect()


def test_revenue_is_64_bit(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1," + ",".join(["gold"] * 3)]))
    rev = S.monthly_item_revenue(b, prices(spark, [("gold", 2_000_000_000)])).first()
    assert rev["revenue"] == 6_000_000_000


def test_positional_rules_on_ordered(ordered):
    got = {
        (r["antecedent"], r["consequent"]): r
        for r in R.association_rules(ordered).collect()
    }
    assert set(got) == {
        ("latte", "pane"), ("latte", "uova"), ("pane", "latte"), ("pane", "uova"), ("pesce", "vino"), ("vino", "vino")
    }
    r = got[("pesce", "vino")]
    assert (r["pair_count"], r["antecedent_count"]) == (2, 1)
    assert r["support_pct"] == pytest.approx(40.0)
    assert r["confidence_pct"] == pytest.approx(200.0)
    assert got[("pane", "latte")]["confidence_pct"] == pytest.approx(50.0)
    items = {(r["antecedent"], r["consequent"]): r["support_pct"] for r in R.support(ordered, "items").collect()}
    assert items[("pane", "latte")] == pytest.approx(2 / 11 * 100)
    fixed = {(r["antecedent"], r["consequent"]): r["support_pct"] for r in R.support(ordered, 18).collect()}
    assert fixed[("pane", "latte")] == pytest.approx(2 / 18 * 100)


def test_set_rules_on_ordered(ordered):
    got = {(r["antecedent"], r["consequent"]): r for r in R.association_rules_set(ordered, with_lift=True).collect()}
    assert len(got) == 8
    assert (got[("latte", "pane")]["pair_count"], got[("latte", "pane")]["antecedent_count"]) == (3, 3)
    assert got[("pane", "latte")]["confidence_pct"] == pytest.approx(75.0)
    assert got[("pesce", "vino")]["pair_count"] == 1
    for (a, c), r in got.items():
        assert r["confidence_pct"] <= 100.0
        assert got[(c, a)]["pair_count"] == r["pair_count"]
        assert got[(c, a)]["lift"] == pytest.approx(r["lift"])


def test_item_and_pair_counts_match_their_parts(ordered):
    both = R.item_and_pair_counts(ordered, 18)
    fq = rows(both.where("kind = 'fq'"), "antecedent", "frequency")
    assert fq == rows(S.item_counts(ordered))
    rule = rows(both.where("kind = 'rule'"), "antecedent", "consequent", "frequency")
    assert rule == rows(R.pair_counts(ordered))


def test_rules_per_month_sum_to_dated_pairs(spark):
    b = B.log_baskets(till_log(spark, ORDERED + ["nodate,pane,latte"]))
    per_month = R.rules_per_month(b).groupBy("antecedent", "consequent").sum("pair_count")
    total = {(r[0], r[1]): r[2] for r in per_month.collect()}
    assert total[("pane", "latte")] == 2


def test_filtered_rules_keep_threshold_rules(ordered):
    rules = R.association_rules_set(ordered)
    kept = rows(R.filtered_rules(rules, 20.0, 100.0), "antecedent", "consequent")
    assert ("latte", "pane") in kept and ("pesce", "vino") in kept and ("pane", "latte") not in kept


def test_top_rules_keep_ties(ordered):
    top = rows(R.top_rules_per_antecedent(R.association_rules_set(ordered), 1), "antecedent", "consequent", "rank")
    assert ("uova", "latte", 1) in top and ("uova", "pane", 1) in top


def test_preview_order(ordered):
    got = [(r["antecedent"], r["consequent"]) for r in R.preview(R.association_rules(ordered), 3).collect()]
    assert got == [("pane", "latte"), ("pesce", "vino"), ("latte", "pane")]


def test_unpriced_policies(spark, sample):
    p = prices(spark, SAMPLE_PRICES)
    assert S.priced_items(sample, p, "drop").where("item = 'fish'").count() == 0
    assert S.priced_items(sample, p).where("item = 'fish' AND price IS NULL").count() == 3
    with pytest.raises(Exception, match="no price for sold item: fish"):
        S.monthly_item_revenue(sample, p, "error").collect()
    with pytest.raises(ValueError):
        S.priced_items(sample, p, "ignore")


def test_thresholds_compare_exact_ratios(spark):
    # 29 of 100 baskets: 0.29 * 100 is 28.999999999999996 in doubles.
    lines = ["2024-1-1,a,b"] * 29 + ["2024-1-1,a"] * 71
    b = B.log_baskets(till_log(spark, lines))
    kept = R.filtered_rules(R.association_rules_set(b), 29.0, 29.0, R.basket_total(b))
    assert rows(kept, "antecedent", "consequent") == [("a", "b"), ("b", "a")]
    stricter = R.filtered_rules(R.association_rules_set(b), 29.0, 29.5, R.basket_total(b))
    assert rows(stricter, "antecedent", "consequent") == [("b", "a")]


def test_monthly_pairs_are_mirrored_after_the_joins(spark):
    baskets = spark.createDataFrame([("2024-5", ["b", "a"]), ("2024-5", ["a"])], "month string, items array<string>")
    rules = R.monthly_set_rules_with_lift(baskets)
    got = {(r.antecedent, r.consequent): (r.pair_count, r.antecedent_count, r.consequent_count, r.lift) for r in rules.collect()}
    assert got == {("a", "b"): (1, 2, 1, 1.0), ("b", "a"): (1, 1, 2, 1.0)}
    plan = rules._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")

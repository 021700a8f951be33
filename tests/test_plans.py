"""Physical plan shapes: JVM-only hot paths, pushdown, bounded broadcasts."""

import os

import pytest

from cartlens.plans import log_queries as Q


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["monthly_item_counts", "pair_counts", "association_rules", "association_rules_set", "rules_per_month"]
)
def test_core_queries_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, data_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = Q.monthly_item_counts(spark, data_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "file_modified_at" not in text


def test_best_sellers_limit_groups_before_the_shuffle(spark, data_dir):
    df = Q.most_sold_per_month(spark, data_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_price_lookup_is_a_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in _plan(Q.monthly_item_revenue(spark, data_dir))


def test_price_lookup_broadcasts_only_within_its_bound(spark):
    from cartlens.operators import sales as S

    prices = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "item string, price bigint")
    small = S.lookup_prices(prices, max_rows=10)
    large = S.lookup_prices(prices, max_rows=2)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()

"""Laws that tie the analyses together, checked on the real tables."""

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import baskets as B
from cartlens.operators import rules as R
from cartlens.operators import sales as S
from cartlens.plans import report_jobs as J
from cartlens.sources import saved_counts as SC
from cartlens.sources.tables import price_list, till_log


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def baskets(spark, data_dir):
    return B.log_baskets(till_log(spark, data_dir)).cache()


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_item_totals_agree(baskets):
    total = B.total_item_count(baskets).first()["total"]
    assert _sum(S.item_counts(baskets), "item_count") == total
    dated = baskets.where("month IS NOT NULL").agg(F.sum(F.size("items"))).first()[0]
    assert _sum(S.monthly_item_counts(baskets), "item_count") == dated


def test_pair_total_is_sum_of_triangles(baskets):
    triangles = baskets.agg(F.sum(F.expr("size(items) * (size(items) - 1) div 2"))).first()[0]
    assert _sum(R.pair_counts(baskets), "pair_count") == triangles


def test_revenue_is_count_times_price(spark, data_dir, baskets):
    rev = S.monthly_item_revenue(baskets, price_list(spark, data_dir))
    assert rev.where("revenue IS NOT NULL AND revenue != item_count * price").count() == 0
    assert rev.where("price IS NULL AND revenue IS NOT NULL").count() == 0


def test_one_pass_counts_equal_separate_counts(baskets):
    both = R.item_and_pair_counts(baskets)
    fq = both.where("kind = 'fq'").select(F.col("antecedent").alias("item"), F.col("frequency").alias("item_count"))
    assert fq.exceptAll(S.item_counts(baskets)).count() == 0 and S.item_counts(baskets).exceptAll(fq).count() == 0
    rule = both.where("kind = 'rule'").select("antecedent", "consequent", F.col("frequency").alias("pair_count"))
    assert rule.exceptAll(R.pair_counts(baskets)).count() == 0


def test_saved_report_confidence_matches_rule_confidence(spark, data_dir, scratch):
    out = os.path.join(scratch, "reports", "run-00007")
    J.support_count_job(spark, [os.path.join(data_dir, "till_log.parquet")], out)
    text = spark.read.text(out).select(
        F.regexp_extract("_metadata.file_path", r"(reports/.*)$", 1).alias("report_path"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
    )
    saved, _ = SC.confidence_from_saved_counts(SC.read_saved_counts(text))
    direct = R.rule_confidence(B.log_baskets(till_log(spark, data_dir))).where(
        "antecedent NOT RLIKE '[\\r\\n]' AND consequent NOT RLIKE '[\\r\\n]'"
    )
    j = saved.join(direct, ["antecedent", "consequent"], "full_outer")
    assert j.where("confidence IS NULL OR confidence_pct IS NULL").count() == 0
    assert j.where("abs(confidence * 100 - confidence_pct) > 1e-9 * confidence_pct").count() == 0


def test_set_rules_are_symmetric(baskets):
    rules = R.association_rules_set(baskets)
    mirror = rules.select(
        F.col("consequent").alias("antecedent"), F.col("antecedent").alias("consequent"),
        F.col("pair_count").alias("mirror_count"),
    )
    j = rules.join(mirror, ["antecedent", "consequent"], "full_outer")
    assert j.where("pair_count IS NULL OR mirror_count IS NULL OR pair_count != mirror_count").count() == 0
    assert rules.where("confidence_pct > 100").count() == 0


def test_repartitioning_changes_nothing(baskets):
    a = R.association_rules(baskets)
    b = R.association_rules(baskets.repartition(13, "month"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

"""Odd lines of saved reports, float text and receipts without items."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cartlens.functions.columns import float32_text
from cartlens.operators.approx import sampled_association_rules
from cartlens.operators.baskets import log_baskets
from cartlens.operators.receipts import holdout_evaluation
from cartlens.operators.sales import monthly_item_movers
from cartlens.plans.report_jobs import saved_report_confidence_job, support_confidence_job
from cartlens.sources.saved_counts import parse_saved_counts
from tests.builders import till_log


def test_odd_saved_lines(spark, scratch):
    # Made-up report lines: line separators within items, numbers out of range and a trailing carriage return.
    values = [
        "fq:a\u2028b\t4",
        "rule:a\u2028b,c\u0085d\t5.5-2.0",
        "fq:x\t4\r",
        "fq:x\t99999999999999999999",
        "rule:x,y\t5.5-1.0E30",
        "rule:x,y\t5.5-1.5",
    ]
    lines = spark.createDataFrame([("r/run-1/part-0", k, v) for k, v in enumerate(values)], "report_path string, line_no long, value string")
    found = {r.line_no: r for r in parse_saved_counts(lines).collect()}
    assert (found[0].antecedent, found[0]["count"], found[0].problem) == ("a\u2028b", 4, None)
    assert (found[1].antecedent, found[1].consequent, found[1]["count"], found[1].support_pct) == ("a\u2028b", "c\u0085d", 2, 5.5)
    assert all(found[k].problem for k in (2, 3, 4, 5))
    rules = saved_report_confidence_job(spark, lines, scratch + "/confidence").collect()
    assert [(r.antecedent, r.consequent, r.confidence) for r in rules] == [("a\u2028b", "c\u0085d", 0.5)]
    assert spark.read.parquet(scratch + "/confidence_quarantine").count() == 4


def test_float_text_has_the_fewest_digits(spark):
    numbers = [0, 1, 82896249, 4_000_000_000, *np.random.default_rng(0).integers(0, 4_000_000_000, 3000).tolist()]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", float32_text("n").alias("text")).collect()
    for row in rows:
        value = np.float32(row.n)
        assert np.float32(row.text) == value
        digits = np.format_float_scientific(value, unique=True, trim="-").split("e")[0].replace(".", "")
        assert len(row.text.split("E")[0].replace(".", "").strip("0")) <= len(digits)
    assert {r.text for r in rows if r.n == 82896249} == {"8.289625E7"}


def test_rules_from_the_written_report(spark, scratch):
    till_log(spark, ["2024-1-1,a,b,b", "2024-1-2,a", "x,b,a"]).write.parquet(scratch + "/log")
    found = support_confidence_job(spark, [scratch + "/log"], scratch + "/report").collect()
    assert sorted((r.antecedent, r.consequent, r.pair_count, r.antecedent_count, r.confidence) for r in found) == [
        ("a", "b", 2, 3, 2 / 3),
        ("b", "a", 1, 3, 1 / 3),
        ("b", "b", 1, 3, 1 / 3),
    ]


def test_movers_follow_the_calendar(spark):
    counts = [("2023-12", "tea", 5), ("2024-2", "tea", 3), ("2024-2", "jam", 1), ("2024-13", "jam", 9)]
    found = monthly_item_movers(spark.createDataFrame(counts, "month string, item string, item_count long")).collect()
    assert sorted(map(tuple, found)) == [("2024-1", "tea", 0, 5, -5), ("2024-2", "jam", 1, 0, 1), ("2024-2", "tea", 3, 0, 3)]


def test_holdout_leaves_out_receipts_without_items(spark):
    early, late = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 5)
    baskets = [(k, "2024-11", early, ["tea", "milk"]) for k in range(30)]
    baskets += [(100, "2024-12", late, ["tea", "milk"]), (101, "2024-12", late, []), (102, "2024-12", late, ["tea", "jam"])]
    table = spark.createDataFrame(baskets, "receipt_id long, month string, sold_at timestamp_ntz, items array<string>")
    assert [tuple(r) for r in holdout_evaluation(table).collect()] == [("2024-12", 2, 2, 1, 0.5, 0.5)]


def test_sample_is_the_same_in_any_partitioning(spark):
    baskets = log_baskets(till_log(spark, ["2024-1-1,a,b"] * 3000 + ["2024-1-1,a,c"] * 1000))
    found = [sorted(map(tuple, sampled_association_rules(b, n_baskets=400_000).collect())) for b in (baskets, baskets.repartition(7, F.col("line_no")))]
    assert found[0] == found[1]
    counts = {(r[0], r[1]): r for r in found[0]}
    assert abs(counts["a", "b"][2] - 3000) < 300 and counts["a", "b"][2] != 3000

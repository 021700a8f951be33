"""Daily sales, demand forecasts, consolidated logs and item groups."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators.forecast import forecast_errors, forecast_units
from cartlens.plans.log_jobs import log_consolidation_job
from cartlens.plans.receipt_queries import co_purchase_groups
from cartlens.plans.sales_jobs import demand_forecast_job, sales_history_job, store_daily_sales_job
from tests.builders import prices, receipts, rows, till_log_rows

LOADED = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
COUNTS = "month string, item string, item_count long"


def test_daily_sales_follow_the_receipts(spark, scratch):
    noon, late = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 2, 23, 59)
    lines = [
        (1, 1, "R1", noon, "tea", LOADED),
        (1, 2, "R1", noon, "tea", LOADED),
        (1, 3, "R1", noon, "Tea", LOADED),  # a spelling without a price
        (2, 1, "R1", noon, None, LOADED),
        (3, 1, None, late, "jam", LOADED),
    ]
    expected = [(None, late.date(), 1, 1, 0, 300, 300.0), ("R1", noon.date(), 2, 3, 1, 200, 100.0)]
    cost, table = prices(spark, [("tea", 100), ("jam", 300)]), os.path.join(scratch, "daily")
    found = lambda some: sorted((tuple(r) for r in store_daily_sales_job(spark, receipts(spark, some), cost, table).collect()), key=str)
    assert found(lines) == sorted(expected, key=str)
    assert found(lines + [(*lines[0][:5], LOADED + dt.timedelta(1)), lines[1]]) == sorted(expected, key=str)
    assert found(lines[:4]) == expected[1:]  # the other day is gone from the table


def history(growth: float = 1.0) -> list[tuple]:
    """Made-up units of three years: steady ones, some that double each December, and some that sell in December alone."""
    found = []
    for k in range(36):
        month, december = f"{2022 + k // 12}-{k % 12 + 1}", k % 12 == 11
        level = growth**k
        found += [(month, "steady", round(400 * level)), (month, "gifts", round(100 * level * (2 if december else 1)))]
        found += [(month, "crackers", round(900 * level))] if december else []
    return found


@pytest.mark.parametrize("growth", [1.0, 1.02])
def test_forecast_beats_last_month_and_last_year(spark, growth):
    forecasts = forecast_units(spark.createDataFrame(history(growth), COUNTS), "2024-12")
    errors = forecast_errors(forecasts).first()
    assert errors.items == 3 and errors.actual_units >= 1500
    assert errors.forecast_error < errors.last_month_error
    assert growth == 1.0 or errors.forecast_error < errors.last_year_error


def test_forecast_learns_from_earlier_months_only(spark):
    known = [r for r in history() if r[0] != "2024-12"]
    odd = [("2025-1", "steady", 10**6), ("nodate", "steady", 5), ("2024-13", "steady", 5), (None, "x", 5), ("2024-12", "new", 7)]
    one = rows(forecast_units(spark.createDataFrame(known, COUNTS), "2024-12"), "item", "forecast_units", "last_month_units", "last_year_units")
    two = forecast_units(spark.createDataFrame(history() + odd, COUNTS), "2024-12")
    assert rows(two, "item", "forecast_units", "last_month_units", "last_year_units") == one
    assert rows(two, "item", "actual_units") == [("crackers", 900), ("gifts", 200), ("steady", 400)]
    assert all(units >= 0 for _, units, *_ in one)


def test_forecast_with_little_history(spark):
    few = spark.createDataFrame([("2024-10", "tea", 4), ("2024-11", "tea", 6), ("2024-11", "jam", 2)], COUNTS)
    assert rows(forecast_units(few, "2024-10")) == []
    found = {r.item: r for r in forecast_units(few, "2024-12").collect()}
    assert found["tea"].forecast_units + found["jam"].forecast_units == pytest.approx(6.0)
    assert (found["tea"].last_month_units, found["tea"].last_year_units, found["tea"].actual_units) == (6, 0, 0)


def test_forecast_job_on_stored_receipts(spark, scratch, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "receipt_lines.parquet"))
    output = os.path.join(scratch, "forecast")
    forecasts = demand_forecast_job(spark, lines, output)
    errors = spark.read.parquet(output + "_errors").first()
    assert errors.items == forecasts.count() > 1000 and errors.actual_units > 1000
    assert errors.forecast_error <= min(errors.last_month_error, errors.last_year_error)
    with pytest.raises(FileExistsError):
        demand_forecast_job(spark, lines, output)


def test_consolidated_log_has_each_line_once(spark, scratch):
    one, copy, other = (f"tills/s001/2024-05/{name}.log" for name in ("t1", "t1 (1)", "t2"))
    # Made-up till lines with marks, carriage returns and a line break inside.
    lines = ["﻿﻿2024-5-1, a,,", "2024-5-1,b\r\r", "", "\r", "  ", "nodate,É", "2024-5-1,b"]
    log = [(path, n, line) for path in (one, copy) for n, line in enumerate(lines, 1)] + [(other, 1, "2024-5-1,b"), (other, 2, "x\ry"), (other, 3, "x\ny\r")]
    expected = sorted(["2024-5-1, a,,", "2024-5-1,b", "  ", "nodate,É", "2024-5-1,b", "2024-5-1,b"])
    for k, some in enumerate([log, log + log[:5], [r for r in log if r[0] != copy]]):
        output = os.path.join(scratch, f"text{k}")
        assert [r[0] for r in rows(log_consolidation_job(spark, till_log_rows(spark, some).repartition(7), output))] == expected
        assert rows(spark.read.parquet(output + "_rejected")) == [(other, 2, "x\ry"), (other, 3, "x\ny")]
        assert len([f for f in os.listdir(output) if f.startswith("part-")]) == 1
    with pytest.raises(FileExistsError):
        log_consolidation_job(spark, till_log_rows(spark, log), output)


def test_items_are_grouped_by_joint_purchases(spark, scratch):
    day = dt.datetime(2024, 5, 1)
    baskets = [["tea", "milk", "bag"]] * 12 + [["nail", "hammer", "bag"]] * 11 + [["tea", "nail"]] * 3 + [["bag"]] * 30 + [["jam", "bread"]] * 9
    lines = [(k, n, "R1", day, item, LOADED) for k, items in enumerate(baskets) for n, item in enumerate(items)]
    receipts(spark, lines).write.parquet(os.path.join(scratch, "receipt_lines.parquet"))
    assert rows(co_purchase_groups(spark, scratch)) == [("hammer", "hammer", 2), ("milk", "milk", 2), ("nail", "hammer", 2), ("tea", "milk", 2)]


def test_sales_history_reads_receipts_once_for_both_tables(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(item):
        reads.add(1)
        return item

    lines = spark.sql("SELECT id AS receipt_id, 1 AS line_no, 'R1' AS store_code, TIMESTAMP_NTZ'2024-05-08 10:00:00' AS sold_at, concat('tea ', id) AS item FROM range(5)")
    archive = spark.createDataFrame([], "source_path string, line_no long, date_text string, items array<string>")
    log = spark.createDataFrame([("tills/a.log", 1, "nodate,tea")], "source_path string, line_no long, value string")
    history = sales_history_job(spark, archive, log, lines.withColumn("item", counted("item")), str(tmp_path / "history"))
    assert history.count() == 5 and reads.value == 5

"""Forecast how many units of each item the next month will sell.

An item's units in a month are taken as its share of all units sold then.  The
share is learned from the item's own months, recent ones counting more.  The
units of all items in the target month follow from the same month of the year
before and from how sales have grown since, which brings in the season.  An
item with a season of its own, such as one sold for Christmas, is lifted in
that month by how far it exceeded its share in the same month of earlier years;
without much history that factor stays near 1.

All items are fitted in one aggregation.  Only one number for each calendar
month goes to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months after which an item's units count half, and the units that the season of an item is held against.
HALF_LIFE = 12
SEASON_UNITS = 50
#: Weight of the latest month.  Whole weights make the same sums in any order.
FULL_WEIGHT = 1 << 20


def month_number(month: str) -> int:
    """``yyyy-M`` as months since year 0."""
    year, _, number = month.partition("-")
    return int(year) * 12 + int(number) - 1


def month_number_of(month: Column) -> Column:
    """``yyyy-M`` as months since year 0; null if it has another form."""
    parts = [F.regexp_extract(month, r"^([0-9]{4})-([0-9]{1,2})$", k) for k in (1, 2)]
    return F.when(parts[1].try_cast("int").between(1, 12), parts[0].try_cast("int") * 12 + parts[1].try_cast("int") - 1)


def expected_total(totals: dict[int, float], target: int) -> float:
    """Units of all items in the target month, from the totals of the months before it.

    With less than a year of history, or none sold a year before, this is the
    average of the last three months.
    """
    first = min(totals, default=target)
    recent = sum(totals.get(target - k, 0.0) for k in range(1, 4)) / max(1, min(3, target - first))
    months = min(12, target - first - 12)  # compared with as many a year before
    if months < 1:
        return recent
    now, before = (sum(totals.get(target - k - gap, 0.0) for k in range(1, months + 1)) for gap in (0, 12))
    return totals[target - 12] * now / before if before and totals.get(target - 12) else recent


def forecast_units(monthly_counts: DataFrame, target_month: str) -> DataFrame:
    """``item, forecast_units, last_month_units, last_year_units, actual_units``.

    ``monthly_counts`` has month (``yyyy-M``), item and item_count.  One row
    for each item with units before ``target_month``; later months only show
    in ``actual_units``, the target month's units.  Rows with another form of
    month are left out.
    """
    target = month_number(target_month)
    counts = monthly_counts.select(month_number_of(F.col("month")).alias("place"), "item", "item_count").where(f"place <= {target} AND item_count > 0")
    past = F.col("place") < target
    totals = {place: float(n) for place, n in counts.where(past).groupBy("place").agg(F.sum("item_count")).collect()}

    age = F.lit(target - 1) - F.col("place")
    recent = F.floor(FULL_WEIGHT * F.pow(F.lit(0.5), age / HALF_LIFE))
    season = F.pmod(F.lit(target) - F.col("place"), F.lit(12)) == 0
    units = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("item_count"))), F.lit(0))
    fitted = counts.groupBy("item").agg(
        units(past).alias("known"),
        F.sum(F.when(past, F.col("item_count") * recent)).alias("recent"),
        units(past & season).alias("in_season"),
        *[units(F.col("place") == target - gap).cast("long").alias(name) for gap, name in ((1, "last_month_units"), (12, "last_year_units"), (0, "actual_units"))],
    )
    share = F.col("recent") / (sum(n * int(FULL_WEIGHT * 0.5 ** ((target - 1 - place) / HALF_LIFE)) for place, n in totals.items()) or 1.0)
    all_in_season = float(sum(n for place, n in totals.items() if (target - place) % 12 == 0))
    own_season = (F.col("in_season") + SEASON_UNITS) / (share * all_in_season + SEASON_UNITS)
    return fitted.where("known > 0").select(
        "item", (share * own_season * expected_total(totals, target)).alias("forecast_units"), "last_month_units", "last_year_units", "actual_units"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: items, units sold, and the squared errors of the forecast, of last month and of last year as forecasts, summed."""
    error = lambda column: F.coalesce(F.sum(F.pow(F.col(column) - F.col("actual_units"), F.lit(2))), F.lit(0.0))
    return forecasts.agg(
        F.count("*").alias("items"),
        F.coalesce(F.sum("actual_units"), F.lit(0)).alias("actual_units"),
        error("forecast_units").alias("forecast_error"),
        error("last_month_units").alias("last_month_error"),
        error("last_year_units").alias("last_year_error"),
    )

"""Monthly sales: item counts, prices, revenue, best sellers and report rows.

Counting always aggregates before joining: prices are attached to one row per
(month, item), not to every occurrence, and Spark's partial aggregation
combines popular items (``carrier bag`` is in a third of baskets) on the map
side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.baskets import explode_each, monthly_item_rows
from cartlens.operators.joins import broadcast_if_small


def monthly_item_counts(baskets: DataFrame) -> DataFrame:
    """Units sold per month and item (byte-exact), baskets without a month left out."""
    return monthly_item_rows(baskets).groupBy("month", "item").agg(F.count(F.lit(1)).alias("item_count"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Occurrences of each item over all baskets (not baskets holding it)."""
    gen, present = explode_each("items")
    return baskets.select(gen).where(present).groupBy("item").agg(F.count(F.lit(1)).alias("item_count"))


def price_catalog(prices: DataFrame) -> DataFrame:
    """One price per item, exactly as stored.

    Fails when the result is read if an item appears twice, or an item or a
    price is null, naming the item.  The check is an aggregate over the price
    list, so it costs one small shuffle and no driver round trip.
    """
    g = prices.groupBy("item").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("price").alias("_priced"),
        F.min("price").alias("_price"),
    )
    price = (
        F.when(F.col("item").isNull(), F.raise_error(F.lit("price list has a row without an item")))
        .when(
            F.col("_rows") > 1,
            F.raise_error(F.concat(F.lit("price list has more than one price for item: "), F.col("item"))),
        )
        .when(
            F.col("_priced") < F.col("_rows"),
            F.raise_error(F.concat(F.lit("price list has no price for item: "), F.col("item"))),
        )
        .otherwise(F.col("_price"))
    )
    return g.select("item", price.cast("long").alias("price"))


def lookup_prices(prices: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The validated catalog, broadcast when the raw list is small enough."""
    catalog = price_catalog(prices)
    kwargs = {} if max_rows is None else {"max_rows": max_rows}
    return broadcast_if_small(catalog, size_source=prices, **kwargs)


ON_MISSING = ("null", "drop", "error")


def _missing_price(priced: DataFrame, on_missing: str) -> DataFrame:
    """Apply the unpriced-item policy: keep a null price, drop the row, or fail
    naming the item (checked when the price column is read)."""
    if on_missing == "null":
        return priced
    if on_missing == "drop":
        return priced.where(F.col("price").isNotNull())
    if on_missing == "error":
        guarded = F.coalesce(
            F.col("price"), F.raise_error(F.concat(F.lit("no price for sold item: "), F.col("item"))).cast("long")
        )
        return priced.withColumn("price", guarded)
    raise ValueError(f"on_missing is one of {ON_MISSING}")


def priced_items(baskets: DataFrame, prices: DataFrame, on_missing: str = "null") -> DataFrame:
    """Each monthly occurrence with its byte-exact price, null when unpriced
    (or dropped, or a failure, by ``on_missing``)."""
    priced = monthly_item_rows(baskets).join(lookup_prices(prices), "item", "left")
    return _missing_price(priced, on_missing).select("month", "item", "price")


def attach_price(counts: DataFrame, prices: DataFrame, count_col: str = "item_count", on_missing: str = "null") -> DataFrame:
    """Add ``price`` and ``revenue = count × price`` (null without a price)."""
    priced = _missing_price(counts.join(lookup_prices(prices), "item", "left"), on_missing)
    return priced.withColumn("revenue", (F.col(count_col) * F.col("price")).cast("long"))


def monthly_item_revenue(baskets: DataFrame, prices: DataFrame, on_missing: str = "null") -> DataFrame:
    """Units, unit price and revenue per month and item; revenue null without
    a price unless ``on_missing`` drops such rows or fails on them."""
    return attach_price(monthly_item_counts(baskets), prices, on_missing=on_missing).select(
        "month", "item", "item_count", "price", "revenue"
    )


def top_k_per_group(df: DataFrame, group: str, value: str, k: int = 1, name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly larger value) is at most k.

    Ties are all kept.  A rank filter over a partitioned window lets Spark
    insert a group limit before the shuffle, so each map task sends at most
    about k rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("long"))


def monthly_item_movers(monthly_counts: DataFrame) -> DataFrame:
    """Each item's units in a month against the calendar month before.

    ``monthly_counts`` has months like ``2024-5``; those with no month number
    from 1 to 12 are left out.  Items that sold in either month have a row,
    for every month after the first with units up to the last.
    """
    number = F.split_part("month", F.lit("-"), F.lit(2)).cast("int")
    place = F.split_part("month", F.lit("-"), F.lit(1)).cast("int") * 12 + number - 1
    sold = monthly_counts.where(number.between(1, 12)).select(place.alias("place"), "item", "item_count")
    now = sold.select("place", "item", "item_count", F.lit(0).cast("long").alias("previous_count"))
    before = sold.select(F.col("place") + 1, "item", F.lit(0).cast("long"), "item_count")
    first, last = sold.agg(F.min("place")).scalar(), sold.agg(F.max("place")).scalar()
    return (
        now.union(before)
        .groupBy("place", "item")
        .agg(F.sum("item_count").alias("item_count"), F.sum("previous_count").alias("previous_count"))
        .where((F.col("place") > first) & (F.col("place") <= last))
        .select(
            F.concat_ws("-", F.lpad(F.expr("place div 12").cast("string"), 4, "0"), (F.col("place") % 12 + 1).cast("string")).alias("month"),
            "item",
            "item_count",
            "previous_count",
            (F.col("item_count") - F.col("previous_count")).alias("change"),
        )
    )


def most_sold_per_month(baskets: DataFrame, k: int = 1) -> DataFrame:
    """Each month's top-k items by units, all ties kept."""
    return top_k_per_group(monthly_item_counts(baskets), "month", "item_count", k).select(
        "month", "item", "item_count", "rank"
    )


def report_lines(counts: DataFrame) -> DataFrame:
    """``month-item: n`` lines, one per monthly count, left distributed."""
    return counts.select(F.format_string("%s-%s: %d", "month", "item", "item_count").alias("line"))


def monthly_sales_summary(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Units, revenue and a best-seller flag per month and item.

    Each month's highest count is aggregated and joined back, so no task has
    to hold and sort all items of a month.
    """
    revenue = monthly_item_revenue(baskets, prices)
    top = monthly_item_counts(baskets).groupBy("month").agg(F.max("item_count").alias("top"))
    return revenue.join(top, "month").select(
        "month", "item", "item_count", "revenue", (F.col("item_count") == F.col("top")).alias("is_best_seller")
    )


def total_revenue_per_item(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """All-time units, price and revenue per item, null revenue without a price."""
    return attach_price(item_counts(baskets), prices).select("item", "item_count", "price", "revenue")


def top_revenue_item_per_month(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Each month's highest-revenue priced items, ties kept."""
    rev = monthly_item_revenue(baskets, prices).where(F.col("revenue").isNotNull())
    return top_k_per_group(rev, "month", "revenue", 1).select("month", "item", "item_count", "revenue")


def store_of_path(source_path) -> "F.Column":
    """The till folder a log file sits in: the second path segment
    (``tills/s001/2024-05/t0001.log`` gives ``s001``), null if absent."""
    return F.get(F.split(source_path, "/", -1), 1)


def store_monthly_item_counts(baskets: DataFrame) -> DataFrame:
    """Units per store, month and item (baskets with a month only)."""
    gen, present = explode_each("items")
    return (
        baskets.where(F.col("month").isNotNull())
        .select(store_of_path(F.col("source_path")).alias("store"), "month", gen)
        .where(present)
        .groupBy("store", "month", "item")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def sales_totals(receipt_baskets: DataFrame, keys: dict[str, Column], prices: DataFrame) -> DataFrame:
    """receipts, units, unpriced_units and revenue (in cents) of receipt baskets, by the given columns.

    Receipts without items count as receipts.  Items are counted before prices
    are joined; one without a byte-exact price adds to ``unpriced_units``
    instead of revenue.
    """
    items = receipt_baskets.select(*[c.alias(name) for name, c in keys.items()], F.posexplode_outer("items").alias("pos", "item"))
    counted = items.groupBy(*keys, "item").agg(F.count("item").alias("n"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first"))
    priced = counted.join(lookup_prices(prices), "item", "left")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return priced.groupBy(*keys).agg(
        total("first").alias("receipts"),
        total("n").alias("units"),
        total(F.when(F.col("price").isNull(), F.col("n"))).alias("unpriced_units"),
        total(F.col("n") * F.col("price")).alias("revenue"),
    )


def store_daily_sales(receipt_baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Receipts, units, unpriced units, revenue and average receipt (in cents) per store and day.

    The day is that of ``sold_at`` as it stands.  Receipts without a store are
    one group.
    """
    keys = {"store_code": F.col("store_code"), "sale_day": F.to_date("sold_at")}
    return sales_totals(receipt_baskets, keys, prices).withColumn("average_receipt", F.col("revenue") / F.col("receipts"))

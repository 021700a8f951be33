"""Streaming aggregates over receipt lines as they are loaded.

Repeated copies of a receipt line, even days apart in different
micro-batches, count once: the streaming de-duplication keeps the line keys
in the state store (RocksDB, on local disk and in the checkpoint, when the
session has no other provider configured).

Result tables are Parquet partitioned by month and updated in place: every
micro-batch rewrites only the months whose counts changed, through a staging
copy.  Replaying a micro-batch after a failure writes the same values again,
so the tables stay exact.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cartlens.functions.columns import unpadded_month
from cartlens.operators.pair_counting import counted_pairs
from cartlens.operators.sales import lookup_prices
from cartlens.sources.store import MONTHLY_COUNT_SCHEMA, read_table, replace_partitions, write_partitions

RECEIPT_LINE_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("store_code", StringType(), True),
        StructField("sold_at", TimestampNTZType(), True),
        StructField("item", StringType(), True),
        StructField("loaded_at", TimestampType(), True),
    ]
)

LINE_ID = ["receipt_id", "line_no", "item"]
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is already chosen.

    The store's own count of its rows is left off unless the session sets it:
    it looks up every key once more before each change.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)
    if spark.conf.get(_COUNT_STATE_ROWS, None) is None:
        spark.conf.set(_COUNT_STATE_ROWS, "false")


def receipt_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipt line files arriving in ``source_dir`` (Parquet), as a stream."""
    reader = spark.readStream.schema(RECEIPT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def monthly_count_updates(lines: DataFrame) -> DataFrame:
    """Running (month, item, item_count) over distinct receipt lines with an item."""
    return (
        lines.dropDuplicates(LINE_ID)
        .where(F.col("item").isNotNull())
        .groupBy(unpadded_month("sold_at").alias("month"), "item")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


class MonthlyCountTables:
    """The result tables a monthly count stream keeps current under ``root``.

    ``counts/`` always; ``revenue/`` when a price list is given; ``leaders/``
    (each month's best sellers, ties kept) when ``leaders`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, prices: DataFrame | None = None, leaders: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prices = prices
        self.leaders = leaders

    @property
    def counts_path(self) -> str:
        return self.root + "/counts"

    def counts(self) -> DataFrame:
        return read_table(self.spark, self.counts_path, MONTHLY_COUNT_SCHEMA).select("month", "item", "item_count")

    def revenue(self) -> DataFrame:
        schema = StructType(
            [
                StructField("item", StringType()),
                StructField("item_count", LongType()),
                StructField("price", LongType()),
                StructField("revenue", LongType()),
                StructField("month", StringType()),
            ]
        )
        return read_table(self.spark, self.root + "/revenue", schema).select(
            "month", "item", "item_count", "price", "revenue"
        )

    def best_sellers(self) -> DataFrame:
        schema = StructType(
            [
                StructField("item", StringType()),
                StructField("item_count", LongType()),
                StructField("rank", LongType()),
                StructField("month", StringType()),
            ]
        )
        return read_table(self.spark, self.root + "/leaders", schema).select("month", "item", "item_count", "rank")

    def apply(self, updates: DataFrame, epoch_id: int) -> None:
        """foreachBatch handler: fold one micro-batch of updated counts in."""
        updates = updates.persist()
        try:
            if updates.isEmpty():
                return
            months = updates.select("month").distinct()
            old = self.counts().join(months, "month", "left_semi")
            merged = old.join(updates.select("month", "item"), ["month", "item"], "left_anti").unionByName(
                updates.select("month", "item", F.col("item_count").cast("long"))
            )
            replace_partitions(self.spark, merged.select("item", "item_count", "month"), self.counts_path, "month", self.root)
            touched = self.counts().join(months, "month", "left_semi")
            if self.prices is not None:
                priced = touched.join(lookup_prices(self.prices), "item", "left").select(
                    "item",
                    "item_count",
                    "price",
                    (F.col("item_count") * F.col("price")).cast("long").alias("revenue"),
                    "month",
                )
                replace_partitions(self.spark, priced, self.root + "/revenue", "month", self.root)
            if self.leaders:
                top = F.max("item_count").over(Window.partitionBy("month"))
                best = touched.withColumn("_top", top).where(F.col("item_count") == F.col("_top")).select(
                    "item", "item_count", F.lit(1).cast("long").alias("rank"), "month"
                )
                replace_partitions(self.spark, best, self.root + "/leaders", "month", self.root)
        finally:
            updates.unpersist()


def start_monthly_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, tables: MonthlyCountTables,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the monthly count stream writing into ``tables``."""
    use_disk_state_store(spark)
    writer = (
        monthly_count_updates(receipt_line_stream(spark, source_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(tables.apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


# ------------------------------------------------------------ pair counts

_PAIR_DELTA = StructType(
    [
        StructField("antecedent", StringType()),
        StructField("consequent", StringType()),
        StructField("delta", LongType()),
        StructField("batch", LongType()),
    ]
)


def _pairs(items):
    return Counter(combinations(items, 2))


def receipt_pair_deltas(key, batches, state):
    """Per receipt: merge newly seen lines into the kept line set and emit the
    change in its positional pair counts (new pairs minus old pairs).

    For ``applyInPandasWithState`` on streams of few receipts; it is called
    for each receipt, which ``start_pair_count_deltas`` avoids.
    """
    if state.exists:
        nos, items = state.get
        known = set(zip(nos, items))
    else:
        known = set()
    before = sorted(known)
    for pdf in batches:
        for no, item in zip(pdf["line_no"], pdf["item"]):
            known.add((int(no), item))
    if len(known) == len(before):
        return
    after = sorted(known)
    delta = _pairs([i for _, i in after])
    delta.subtract(_pairs([i for _, i in before]))
    state.update(([n for n, _ in after], [i for _, i in after]))
    rows = [(a, c, n) for (a, c), n in delta.items() if n]
    if rows:
        yield pd.DataFrame(rows, columns=["antecedent", "consequent", "delta"])


def receipts_with_new_lines(lines: DataFrame) -> DataFrame:
    """Each receipt that a micro-batch brings lines for: receipt_id, entries, now.

    ``entries`` are the lines seen so far with the time of their micro-batch,
    ``now`` is the time of this one.  They are state keyed by receipt_id.
    """
    entry = F.struct("line_no", "item", F.col("_arrived").alias("arrived"))
    seen = lines.withColumn("_arrived", F.current_timestamp()).groupBy("receipt_id").agg(F.collect_set(entry).alias("entries"))
    return seen.withColumn("now", F.current_timestamp())


def pair_deltas(receipts: DataFrame) -> DataFrame:
    """How the new lines of receipts change pair counts: pairs of all lines minus pairs of the lines known before."""
    items = lambda lines: F.transform(F.array_sort(F.array_distinct(F.transform(lines, lambda e: F.struct(e["line_no"], e["item"])))), lambda e: e["item"])
    known = items(F.filter("entries", lambda e: e["arrived"] != F.col("now")))
    both = receipts.select(items(F.col("entries")).alias("after"), known.alias("before")).where(F.size("after") > F.size("before"))
    versions = F.array(F.struct(F.lit("1").alias("sign"), F.col("after").alias("items")), F.struct(F.lit("-1").alias("sign"), F.col("before").alias("items")))
    baskets = both.select(F.inline(versions)).where(F.size("items") > 1)
    changes = counted_pairs(baskets, by="sign").groupBy("antecedent", "consequent").agg(F.sum(F.col("sign").cast("long") * F.col("frequency")).alias("delta"))
    return changes.where("delta != 0")


def start_pair_count_deltas(spark: SparkSession, source_dir: str, checkpoint_dir: str, deltas_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Stream positional pair count changes of receipt baskets into ``deltas_dir``.

    Each receipt's distinct lines are state keyed by receipt_id; a late or
    repeated line updates that receipt only.  Every micro-batch has a partition
    of its own, which a replay after a failure writes again, so each counts once.
    """
    use_disk_state_store(spark)
    lines = receipt_line_stream(spark, source_dir).where(F.col("item").isNotNull()).select(
        "receipt_id", "line_no", "item"
    )

    def write(receipts: DataFrame, epoch_id: int) -> None:
        receipts = receipts.persist()
        try:
            write_partitions(pair_deltas(receipts).withColumn("batch", F.lit(epoch_id)), deltas_dir, "batch")
        finally:
            receipts.unpersist()

    writer = receipts_with_new_lines(lines).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pair_counts_from_deltas(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """Current pair counts: the sum of all committed deltas per pair."""
    d = read_table(spark, deltas_dir, _PAIR_DELTA)
    return (
        d.groupBy("antecedent", "consequent")
        .agg(F.sum("delta").cast("long").alias("pair_count"))
        .where(F.col("pair_count") > 0)
    )


# -------------------------------------------------- watermarked day counts


def sale_instant(col: str = "sold_at"):
    """A local sale time read as a UTC instant, for event-time windows."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})"))


def daily_item_counts(lines: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Item counts per sale day, finalised once the watermark passes the day.

    The watermark trails the latest sale time seen by ``lateness``; repeated
    lines within it count once, and lines for days already closed are dropped.
    """
    timed = lines.where(F.col("item").isNotNull()).withColumn("sale_time", sale_instant())
    return (
        timed.withWatermark("sale_time", lateness)
        .dropDuplicatesWithinWatermark(LINE_ID)
        .groupBy(F.window("sale_time", "1 day").alias("day"), "item")
        .agg(F.count(F.lit(1)).alias("item_count"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int")).alias("sale_day"),
            "item",
            "item_count",
        )
    )


def start_daily_item_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            lateness: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Closed days' item counts appended to a Parquet file sink partitioned by
    sale month (each month's closed days written by one task per batch)."""
    use_disk_state_store(spark)
    closed = daily_item_counts(receipt_line_stream(spark, source_dir), lateness).withColumn(
        "sale_month", F.substring(F.col("sale_day").cast("string"), 1, 7)
    )
    writer = (
        closed.repartition("sale_month")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("sale_month")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

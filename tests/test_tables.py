"""Stored tables: reruns, upserts, replays and compaction."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlens.plans import table_jobs as T
from cartlens.sources.files import read_numbered_text
from cartlens.sources.store import write_partitions
from tests.builders import receipts, rows, till_log

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 11, 30, 12, 0)


def test_basket_table_rerun_replaces(spark, scratch):
    path = os.path.join(scratch, "till_log.parquet")
    till_log(spark, ["2024-5-1,a", "nodate,b", "", "2024-13-2,c"]).write.parquet(path)
    table = os.path.join(scratch, "baskets")
    first = rows(T.basket_table_load_job(spark, [path], table), "line_no", "month", "sale_date")
    again = rows(T.basket_table_load_job(spark, [path], table), "line_no", "month", "sale_date")
    assert first == again == [(1, "2024-5", dt.date(2024, 5, 1)), (4, "2024-13", None)]
    assert rows(spark.read.parquet(table + "_quarantine"), "line_no", "value") == [(2, "nodate,b")]


def test_receipt_upsert_replay_and_compaction(spark, scratch):
    before = dt.datetime(2024, 11, 30, 13, 0, tzinfo=UTC)
    after = dt.datetime(2024, 12, 2, 9, 0, tzinfo=UTC)
    lines = receipts(
        spark,
        [
            (1, 1, "R1", T0, "tea", before),
            (1, 3, "R1", T0, "jam", after),  # a late line
            (1, 1, "R1", T0, "tea", after),  # a reload
            (2, 1, None, T0, "milk", before),
            (3, 1, "R3", T0, "bread", after),  # a new receipt
        ],
    )
    root = os.path.join(scratch, "store")
    store = T.ReceiptBasketStore(spark, root)
    cut = T.utc_instant("2024-12-01 00:00:00")
    assert store.merge(lines.where(lines.loaded_at < cut), "early")
    untouched = rows(store._all_versions().where("receipt_id = 2"), "receipt_id", "version")
    assert store.merge(lines.where(lines.loaded_at >= cut), "late")
    assert not store.merge(lines.where(lines.loaded_at >= cut), "late")
    got = rows(store.baskets(), "receipt_id", "items")
    assert got == [(1, ["tea", "jam"]), (2, ["milk"]), (3, ["bread"])]
    assert rows(store._all_versions().where("receipt_id = 2"), "receipt_id", "version") == untouched
    compacted = store.compact(os.path.join(scratch, "store2"))
    assert rows(compacted.baskets(), "receipt_id", "items") == got
    assert not compacted.merge(lines, "late")


def test_monthly_count_store_ignores_replayed_files(spark, scratch):
    log = till_log(spark, ["2024-5-1,a,b", "2024-5-2,a"])
    store = T.MonthlyCountStore(spark, os.path.join(scratch, "counts"))
    store.merge(log, "one")
    store.merge(log, "one-again")
    more = till_log(spark, ["2024-5-3,a", "2024-6-1,c", "x,d"], path="tills/s002/2024-05/t0001.log")
    store.merge(more, "two")
    assert rows(store.counts()) == [("2024-5", "a", 3), ("2024-5", "b", 1), ("2024-6", "c", 1)]


def test_interrupted_merge_counts_once(spark, scratch, monkeypatch):
    log = till_log(spark, ["2024-5-1,a,b", "2024-5-2,a"])
    store = T.MonthlyCountStore(spark, os.path.join(scratch, "counts"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(T, "record_batch", stop)
        with pytest.raises(RuntimeError):
            store.merge(log, "one")
    assert store.counts().count() == 0
    store.merge(log, "one")
    assert rows(store.counts()) == [("2024-5", "a", 2), ("2024-5", "b", 1)]


def test_partitions_have_few_files(spark, scratch):
    path = os.path.join(scratch, "table")
    write_partitions(spark.range(5000, numPartitions=40).selectExpr("id", "concat('m', id % 3) AS month"), path, "month")
    files = [len([f for f in os.listdir(os.path.join(path, d)) if f.startswith("part-")]) for d in os.listdir(path) if d.startswith("month=")]
    assert files == [1, 1, 1]


def test_large_partition_is_written_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "table")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(60_000, numPartitions=12).selectExpr("uuid() AS id", "if(id % 100 = 0, 'tiny', 'large') AS month")
        write_partitions(rows, path, "month")
    finally:
        spark.conf.set(size, before)
    files = {d: len([f for f in os.listdir(os.path.join(path, d)) if f.startswith("part-")]) for d in os.listdir(path) if d.startswith("month=")}
    assert files["month=large"] > 8 and files["month=tiny"] <= 2
    assert spark.read.parquet(path).count() == 60_000


def test_one_large_text_log_is_read_by_several_tasks(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up logs: one with a byte-order mark, accents and empty lines, one of a single line.
    lines = ["\ufeff2024-5-1,caffè"] + ["" if k % 50 == 0 else f"2024-5-{k % 28 + 1},thé {k}" + "\r" * (k % 3 == 0) for k in range(1, 4000)]
    for name, text in (("large.log", "\n".join(lines)), ("one.log", "2024-1-1,a\n"), ("none.log", "")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        read = read_numbered_text(spark, folder)
        assert read.where("source_path LIKE '%large.log'").select(F.spark_partition_id()).distinct().count() > 5
        found = rows(read.select(F.element_at(F.split("source_path", "/"), -1).alias("name"), "line_no", "value"))
    finally:
        spark.conf.set(size, before)
    assert found == [("large.log", k, line) for k, line in enumerate(lines, 1)] + [("one.log", 1, "2024-1-1,a")]


def test_text_logs_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "tills", "s001")
    os.makedirs(folder)
    # Made-up till file: a byte-order mark, a carriage return, an empty line
    # and a line without a month.
    with open(os.path.join(folder, "t 1+2.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeff2024-5-1,a\n2024-5-2,b\r\n\nnodate,c\n2024-5-3,d")
    got = rows(T.basket_table_load_job(spark, [os.path.join(scratch, "tills")], os.path.join(scratch, "tb"), "text"),
               "line_no", "month", "items")
    assert got == [(1, "\ufeff2024-5", ["a"]), (2, "2024-5", ["b\r"]), (5, "2024-5", ["d"])]
    paths = {r["source_path"] for r in spark.read.parquet(os.path.join(scratch, "tb")).collect()}
    assert len(paths) == 1 and paths.pop().endswith("tills/s001/t 1+2.log")

"""Streaming jobs on small arriving batches built by the tests."""

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import pandas as pd

from cartlens.streaming import receipts as RS
from tests.builders import receipts, rows

T0 = dt.datetime(2024, 5, 3, 10, 0, 0)
UTC = dt.timezone.utc


class _State:
    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, v):
        self.value = v


def _deltas(state, lines):
    pdf = pd.DataFrame(lines, columns=["line_no", "item"])
    out = list(RS.receipt_pair_deltas((1,), iter([pdf]), state))
    return Counter() if not out else Counter({(a, c): n for a, c, n in out[0].itertuples(index=False)})


def test_pair_deltas_add_up_to_the_complete_basket():
    state = _State()
    total = Counter()
    total.update(_deltas(state, [(1, "a"), (3, "c")]))
    total.update(_deltas(state, [(2, "b"), (1, "a")]))  # a late line and a repeat
    assert _deltas(state, [(3, "c")]) == Counter()  # nothing new
    total.update(_deltas(state, [(4, "a")]))
    want = Counter(combinations(["a", "b", "c", "a"], 2))
    assert +total == want


def _slice(spark, landing, rows_):
    receipts(spark, rows_).write.mode("append").parquet(landing)


def test_monthly_count_stream_resumes_and_counts_copies_once(spark, scratch):
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    tables = RS.MonthlyCountTables(spark, os.path.join(scratch, "out"), leaders=True)
    loaded = T0.replace(tzinfo=UTC)
    _slice(spark, landing, [(1, 1, "R1", T0, "tea", loaded), (1, 2, "R1", T0, "jam", loaded),
                            (2, 1, "R1", T0, "tea", loaded)])
    RS.start_monthly_counts(spark, landing, ck, tables).awaitTermination()
    assert rows(tables.counts()) == [("2024-5", "jam", 1), ("2024-5", "tea", 2)]
    # The same line again days later, a new line and a line without an item.
    later = (T0 + dt.timedelta(days=3)).replace(tzinfo=UTC)
    _slice(spark, landing, [(1, 1, "R1", T0, "tea", later), (3, 1, "R2", T0, "jam", later),
                            (3, 2, "R2", T0, "jam", later), (3, 3, "R2", T0, None, later)])
    RS.start_monthly_counts(spark, landing, ck, tables).awaitTermination()
    assert rows(tables.counts()) == [("2024-5", "jam", 3), ("2024-5", "tea", 2)]
    assert rows(tables.best_sellers()) == [("2024-5", "jam", 3, 1)]


def test_pair_delta_stream(spark, scratch):
    landing, ck, out = (os.path.join(scratch, x) for x in ("landing", "ck", "deltas"))
    loaded = T0.replace(tzinfo=UTC)
    _slice(spark, landing, [(1, 1, None, T0, "a", loaded), (1, 3, None, T0, "c", loaded)])
    RS.start_pair_count_deltas(spark, landing, ck, out).awaitTermination()
    _slice(spark, landing, [(1, 2, None, T0, "b", loaded), (1, 1, None, T0, "a", loaded)])
    RS.start_pair_count_deltas(spark, landing, ck, out).awaitTermination()
    assert rows(RS.pair_counts_from_deltas(spark, out)) == [("a", "b", 1), ("a", "c", 1), ("b", "c", 1)]


def test_daily_counts_hold_every_line_that_came_in_time(spark, scratch):
    landing, ck, out = (os.path.join(scratch, x) for x in ("landing", "ck", "daily"))
    loaded = T0.replace(tzinfo=UTC)
    day = lambda n: T0 + dt.timedelta(days=n)
    slices = [
        [(1, 1, "R1", day(0), "tea", loaded), (1, 1, "R1", day(0), "tea", loaded), (1, 2, "R1", day(0), "jam", loaded), (2, 1, "R1", day(1) - dt.timedelta(hours=1), "jam", loaded)],
        [(3, 1, "R1", day(0), "tea", loaded), (3, 2, "R1", day(0), None, loaded)],  # 23 hours behind, so in time
        [(4, 1, "R1", day(9), "milk", loaded)],  # closes the days before
        [(5, 1, "R1", day(0), "tea", loaded), (6, 1, "R1", day(19), "milk", loaded)],  # the first one is too late
    ]
    for lines in slices:
        _slice(spark, landing, lines)
        RS.start_daily_item_counts(spark, landing, ck, out).awaitTermination()
    closed = spark.read.parquet(out).where(f"sale_day <= date'{day(1).date()}'")
    assert rows(closed, "sale_day", "item", "item_count") == [(day(0).date(), "jam", 1), (day(0).date(), "tea", 2), (day(1).date(), "jam", 1)]


def test_new_lines_of_many_receipts_change_pairs_together(spark):
    entries = "array<struct<line_no: int, item: string, arrived: int>>"
    receipts = spark.createDataFrame(
        [
            (1, [(1, "a", 1), (3, "c", 1), (2, "b", 2), (1, "a", 2)], 2),  # a late line, and a repeated one
            (2, [(1, "a", 1), (2, "b", 1), (2, "b", 2)], 2),  # only a repeated line
            (3, [(2, "b", 2), (1, "a", 2)], 2),  # a new receipt
        ],
        f"receipt_id long, entries {entries}, now int",
    )
    assert rows(RS.pair_deltas(receipts), "antecedent", "consequent", "delta") == [("a", "b", 2), ("b", "c", 1)]


def test_state_rows_are_not_counted_unless_the_session_says_so(spark):
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        RS.use_disk_state_store(spark)
        assert spark.conf.get(key) == "false"
        spark.conf.set(key, "true")
        RS.use_disk_state_store(spark)
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)

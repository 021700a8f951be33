"""Receipt export handling and data-quality reports."""

import datetime as dt

import pytest

from cartlens.operators import baskets as B
from cartlens.operators import quality as Qa
from cartlens.operators import receipts as RC
from cartlens.operators import sales as S
from tests.builders import prices, receipts, rows, till_log, till_log_rows

T0 = dt.datetime(2024, 5, 3, 10, 0, 0)
UTC = dt.timezone.utc


def _loaded(hours):
    return (T0 + dt.timedelta(hours=hours)).replace(tzinfo=UTC)


@pytest.fixture()
def lines(spark):
    # Made-up receipts: a repeated line, a reload with a later time, a late
    # line, two items sharing a line number, and null items.
    return receipts(
        spark,
        [
            (1, 1, "R2", T0, "milk", _loaded(0.1)),
            (1, 1, "R2", T0, "milk", _loaded(0.1)),
            (1, 2, None, T0, "bread", _loaded(0.1)),
            (1, 1, "R1", T0, "milk", _loaded(48)),
            (1, 3, "R2", T0, "carrier bag", _loaded(30)),
            (2, 1, None, T0, "tea", _loaded(0.2)),
            (2, 1, None, T0, "jam", _loaded(0.2)),
            (2, 2, None, T0, None, _loaded(0.2)),
            (3, 1, "R9", T0, None, _loaded(0.3)),
        ],
    )


def test_line_dedup(lines):
    got = {(r["receipt_id"], r["line_no"], r["item"]): r for r in RC.receipt_line_dedup(lines).collect()}
    assert got[(1, 1, "milk")]["copies"] == 3
    assert got[(1, 1, "milk")]["store_code"] == "R2"
    assert got[(1, 1, "milk")]["first_loaded_at"].replace(tzinfo=None) == _loaded(0.1).replace(tzinfo=None)
    assert (2, 2, None) in got and got[(2, 1, "tea")]["copies"] == 1


def test_receipt_baskets(lines):
    got = {r["receipt_id"]: r for r in RC.receipt_baskets(lines).collect()}
    assert got[1]["items"] == ["milk", "bread", "carrier bag"]
    assert got[1]["store_code"] == "R1" and got[1]["month"] == "2024-5"
    assert got[2]["items"] == ["jam", "tea"]
    assert got[3]["items"] == [] and got[3]["store_code"] == "R9"


def test_late_lines(lines):
    got = rows(RC.late_lines(RC.receipt_line_dedup(lines)), "receipt_id", "line_no", "item", "delay_seconds")
    assert got == [(1, 3, "carrier bag", 30 * 3600)]


def test_export_round_trip(spark, lines):
    extra = receipts(spark, [(4, 1, None, T0, "a,b", _loaded(1)), (5, 1, None, T0, "x", _loaded(1)),
                             (5, 2, None, T0, "", _loaded(1)), (6, 1, None, T0, "", _loaded(1)),
                             (6, 2, None, T0, "y", _loaded(1))])
    export = RC.log_line_export(RC.receipt_baskets(lines.unionByName(extra)))
    got = {r["receipt_id"]: r for r in export.collect()}
    assert got[1]["line"] == "2024-5-3,milk,bread,carrier bag"
    assert got[3]["line"] == "2024-5-3"
    assert got[4]["line"] is None and got[5]["line"] is None and got[6]["line"] == "2024-5-3,,y"
    ok = [(r["receipt_id"], r["line"]) for r in got.values() if r["line"] is not None]
    parsed = B.parse_lines(spark.createDataFrame(ok, "receipt_id long, value string"))
    back = {r["receipt_id"]: r["items"] for r in parsed.collect()}
    baskets = {r["receipt_id"]: r["items"] for r in RC.receipt_baskets(lines.unionByName(extra)).collect()}
    assert all(back[k] == baskets[k] for k in back)


def test_recommendations(spark):
    # Made-up history: tea and milk bought together; jam with toast.
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 12, 5)
    rows_ = []
    rid = 0
    for _ in range(25):
        rid += 1
        rows_ += [(rid, 1, None, early, "tea", _loaded(0)), (rid, 2, None, early, "milk", _loaded(0))]
    for _ in range(3):
        rid += 1
        rows_ += [(rid, 1, None, early, "jam", _loaded(0)), (rid, 2, None, early, "toast", _loaded(0))]
    rows_ += [(900, 1, None, late, "tea", _loaded(0)), (901, 1, None, late, "jam", _loaded(0))]
    b = RC.receipt_baskets(receipts(spark, rows_))
    got = rows(RC.recommend_next_items(b), "receipt_id", "rank", "item", "score")
    assert got == [(900, 1, "milk", 1.0)]


def test_unified_counts(spark):
    log = S.monthly_item_counts(B.log_baskets(till_log(spark, ["2024-5-1,tea,tea", "2024-05-2,tea"])))
    rec = RC.receipt_monthly_counts(
        RC.receipt_baskets(receipts(spark, [(1, 1, None, T0, "tea", _loaded(0)), (1, 2, None, T0, "jam", _loaded(0))]))
    )
    got = rows(RC.unified_monthly_item_counts(log, rec))
    assert got == [("2024-05", "tea", 1, 0, 1), ("2024-5", "jam", 0, 1, 1), ("2024-5", "tea", 2, 1, 3)]


def test_quarantine_and_invalid_dates(spark):
    log = till_log(spark, ["", "   ", "nodate,a", "2024-13-1,a", "2024-2-30,b", "2024-02-29,c", "\ufeff2024-1-1,d",
                           "2024-1-1\r", "2024-1-1,e"])
    q = rows(Qa.malformed_lines(log), "line_no", "reason")
    # A line of spaces is a basket whose date has no month, so it is listed.
    assert q == [(1, "empty"), (2, "no_month"), (3, "no_month")]
    bad = [r[0] for r in rows(Qa.invalid_date_lines(B.log_baskets(log)), "line_no")]
    assert bad == [2, 3, 4, 5, 7, 8]


def test_duplicate_files(spark):
    log = till_log_rows(
        spark,
        [
            ("s/a.log", 1, "x"), ("s/a.log", 2, "y"), ("s/a.log", 2, "y"),
            ("s/a (1).log", 1, "x"), ("s/a (1).log", 2, "y"),
            ("s/b.log", 1, "x"), ("s/b (1).log", 1, "z"),
            ("s/c (1).log", 1, "x"),
        ],
    )
    got = rows(Qa.duplicate_lines(log), "kind", "source_path", "line_no", "copies")
    assert got == [("copied_file", "s/a (1).log", None, 2), ("reloaded", "s/a.log", 2, 2)]


def test_spelling_variants_and_unpriced(spark):
    b = B.log_baskets(till_log(spark, ["2024-1-1, Pane ,pane,café,café,PANE\r,tea"]))
    items = S.item_counts(b)
    variants = rows(Qa.spelling_variants(items), "cleaned", "item")
    assert ("pane", " Pane ") in variants and ("pane", "PANE\r") in variants and ("café", "café") in variants
    assert not any(c == "tea" for c, _ in variants)
    unpriced = {r["item"]: r for r in Qa.unpriced_items(items, S.price_catalog(prices(spark, [("pane", 2), ("tea", 1)]))).collect()}
    assert unpriced[" Pane "]["cleaned_price"] == 2 and "pane" not in unpriced and "tea" not in unpriced
    assert unpriced["café"]["cleaned_price"] is None


def test_normalized_counts(spark):
    b = B.log_baskets(till_log(spark, ["2024-05-08, Pane ,pane", "\ufeff 2024-5-9,PANE\r,", "2024-5,pane", "x,pane"]))
    got = rows(Qa.normalized_monthly_item_counts(b))
    assert got == [("2024-5", "pane", 3)]

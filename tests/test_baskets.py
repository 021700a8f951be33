"""Parsing lines into baskets and the row generators built on them."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators import baskets as B
from tests.builders import ORDERED, SAMPLE, rows, till_log, till_log_rows


def test_sample_parses_into_six_baskets(spark):
    b = B.log_baskets(till_log(spark, SAMPLE))
    got = rows(b, "line_no", "date_text", "month", "items")
    assert len(got) == 6
    assert got[1] == (2, "2015-4-30", "2015-4", ["fish", " chicken"])
    assert sum(len(r[3]) for r in got) == 11


def test_edge_case_lines(spark):
    lines = [
        "2016-3-1,a,,b",
        "2016-3-2,a,b,,",
        "2016-03-3,a",
        "2016-3-4",
        "2016-3-5,ice-cream,A",
        "2016-13-40,a,fq:b",
        "nodate,a,b",
        "",
        "   ",
        "2016-3-6,a\r",
        "\ufeff2016-3-7,b",
        ",,,",
        "2016--5,x",
        "-5,y",
    ]
    b = {r["line_no"]: r for r in B.log_baskets(till_log(spark, lines)).collect()}
    assert b[1]["items"] == ["a", "", "b"]
    assert b[2]["items"] == ["a", "b"]
    assert b[3]["month"] == "2016-03"
    assert b[4]["items"] == [] and b[4]["month"] == "2016-3"
    assert b[5]["items"] == ["ice-cream", "A"]
    assert b[6]["month"] == "2016-13" and b[6]["items"] == ["a", "fq:b"]
    assert b[7]["month"] is None and b[7]["items"] == ["a", "b"]
    assert 8 not in b
    assert b[9]["date_text"] == "   " and b[9]["month"] is None and b[9]["items"] == []
    assert b[10]["items"] == ["a\r"]
    assert b[11]["month"] == "\ufeff2016-3"
    assert b[12]["date_text"] == "" and b[12]["items"] == [] and b[12]["month"] is None
    assert b[13]["month"] == "2016-"
    assert b[14]["month"] == "-5"


def test_repeated_loads_are_one_line_but_copies_are_not(spark):
    log = till_log_rows(
        spark,
        [
            ("a.log", 1, "2016-1-1,x"),
            ("a.log", 1, "2016-1-1,x"),
            ("a (1).log", 1, "2016-1-1,x"),
        ],
    )
    assert B.log_baskets(log).count() == 2


def test_positional_pairs_keep_order_and_repeats(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1,a,b,b", "2016-1-2,c"]))
    got = rows(B.item_pairs(b), "i", "j", "antecedent", "consequent")
    assert got == [(0, 1, "a", "b"), (0, 2, "a", "b"), (1, 2, "b", "b")]


def test_large_basket_gives_all_pairs(spark):
    items = ",".join(f"i{k}" for k in range(400))
    b = B.log_baskets(till_log(spark, ["2016-1-1," + items]))
    assert B.item_pairs(b).count() == 400 * 399 // 2


def test_tagged_rows_kind_never_comes_from_text(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1,fq:x,rule:y"]))
    got = rows(B.tagged_rows(b), "kind", "antecedent", "consequent")
    assert got == [("fq", "fq:x", None), ("fq", "rule:y", None), ("rule", "fq:x", "rule:y")]
    assert B.filter_by_kind(B.tagged_rows(b), "fq").count() == 2


def test_totals_and_empty_input(spark):
    b = B.log_baskets(till_log(spark, ORDERED))
    assert B.basket_count(b).first()["baskets"] == 5
    assert B.total_item_count(b).first()["total"] == 11
    empty = B.log_baskets(till_log(spark, []).limit(0))
    assert B.basket_count(empty).first()["baskets"] == 0
    assert B.total_item_count(empty).first()["total"] == 0


def test_sql_item_names_keeps_duplicates(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1,a,a", "x,a"]))
    assert rows(B.sql_item_names(spark, b)) == [("a",), ("a",), ("a",)]


def test_month_key(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1,a", "2016-1-1,b", "2016/1/1,c"]))
    assert rows(B.month_key(b)) == [("2016-1-1", "2016-1", 2), ("2016/1/1", None, 1)]


def test_scan_prefixes_repeats_per_matching_prefix(spark):
    from cartlens.sources.files import scan_prefixes

    lines = B.log_lines(
        till_log_rows(spark, [("tills/s001/2024-01/a.log", 1, "x"), ("tills/s002/2023-01/b.log", 1, "y")])
    )
    got = scan_prefixes(lines, ["tills/s001/", "tills/s001/2024-", "tills/s001/"]).select("path_arg", "value")
    assert rows(got) == [("tills/s001/", "x"), ("tills/s001/", "x"), ("tills/s001/2024-", "x")]
    assert scan_prefixes(lines, []).count() == 0


@pytest.mark.parametrize("threshold,block", [(3, 2), (4, 3), (1, 1), (8, 5), (0, 4)])
def test_pairs_of_cut_baskets_are_the_same(spark, threshold, block):
    lines = ["2016-1-1," + ",".join(f"i{k % 7}" for k in range(n)) for n in (0, 1, 2, 3, 5, 9, 17, 40)]
    b = B.log_baskets(till_log(spark, lines + ["x,a,b,a,c", "2016-1-2,,,x,"]))
    want = rows(B.positional_pairs(b, keep=B.LINE_KEY, large_basket_items=10**6))
    got = rows(B.positional_pairs(b, keep=B.LINE_KEY, large_basket_items=threshold, block=block))
    assert got == want


@pytest.mark.parametrize("with_baskets", [False, True])
def test_tagged_rows_of_cut_baskets_are_the_same(spark, monkeypatch, with_baskets):
    lines = ["2016-1-1," + ",".join(f"i{k % 7}" for k in range(n)) for n in (0, 1, 2, 5, 17, 40)]
    b = B.log_baskets(till_log(spark, [*lines, "x,a,b,a,c"]))
    want = B.tagged_rows(b, with_baskets).groupBy("kind", "antecedent", "consequent").count()
    assert want.where("kind = 'baskets'").agg(F.sum("count")).first()[0] == (7 if with_baskets else None)
    want = sorted(map(str, want.collect()))
    monkeypatch.setattr(B.spread_baskets, "__defaults__", ((), "items", 3, 2))
    assert sorted(map(str, B.tagged_rows(b, with_baskets).groupBy("kind", "antecedent", "consequent").count().collect())) == want


def test_a_huge_basket_is_spread_over_tasks(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1," + ",".join(f"i{k}" for k in range(10_000)), "2016-1-1,a,b", "2016-1-1"]))
    spread = B.spread_baskets(b).select("first", F.size("own").alias("n"), F.spark_partition_id().alias("task")).collect()
    huge = [r for r in spread if r.n == 512 or r["first"]]
    assert sum(r.n for r in huge) == 10_000 and len({r.task for r in huge}) > 4
    assert B.item_pairs(b).where("i % 1000 = 0").count() == sum(9_999 - i for i in range(0, 10_000, 1000)) + 1


def test_pairs_of_cut_receipt_baskets_are_the_same(spark):
    from cartlens.operators.receipts import receipt_baskets
    from tests.builders import receipts
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    lt = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    b = receipt_baskets(receipts(spark, [(1, k, None, t, f"x{k % 3}", lt) for k in range(1, 30)]))
    want = rows(B.positional_pairs(b, large_basket_items=10**6), "antecedent", "consequent")
    got = rows(B.positional_pairs(b, large_basket_items=5, block=4), "antecedent", "consequent")
    assert got == want and len(got) == 29 * 28 // 2


def test_undated_baskets_can_stop_monthly_work(spark):
    b = B.log_baskets(till_log(spark, ["2016-1-1,a", "nodate,b", "nodate"]))
    assert rows(B.monthly_item_rows(b)) == [("2016-1", "a")]
    with pytest.raises(Exception, match="no month in date text: nodate"):
        B.monthly_item_rows(b, on_undated="error").collect()
    ok = B.log_baskets(till_log(spark, ["2016-1-1,a", "nodate"]))
    assert rows(B.monthly_item_rows(ok, on_undated="error")) == [("2016-1", "a")]

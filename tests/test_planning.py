"""Substitutes, empty shelves, flyers, visits and late or missing deliveries, on small rows worked out by hand."""

import datetime as dt
import random
from collections import Counter

import numpy as np

from cartlens.operators import completeness as C
from cartlens.operators import likeness as L
from cartlens.operators import planning as P
from cartlens.operators.receipts import receipt_baskets
from tests.builders import prices, receipts, rows, till_log_rows

DAY = dt.datetime(2024, 5, 1, 9)
LOADED = dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)


def baskets(spark, lists, days=None, stores=None):
    lines = [
        (k, n, stores[k] if stores else "R1", DAY + dt.timedelta(days[k] if days else 0), item, LOADED)
        for k, items in enumerate(lists)
        for n, item in enumerate(items or [None], 1)
    ]
    return receipt_baskets(receipts(spark, lines))


def test_each_flyer_item_reaches_the_most_new_receipts(spark):
    rng = random.Random(1)
    lists = [[rng.choice(["a", "B ", "b", "c", "d", "e", "carrier bag"]) for _ in range(rng.randint(0, 3))] for _ in range(60)]
    left, expected, reached = [{i.strip().lower() for i in items} - {"carrier bag"} for items in lists], [], 0
    for rank in range(1, 21):
        counts = Counter(i for items in left for i in items)
        if not counts:
            break
        item = min(counts, key=lambda i: (-counts[i], i))
        reached += counts[item]
        expected.append((rank, item, counts[item], reached, reached / 60 * 100))
        left = [items for items in left if item not in items]
    assert rows(P.promotion_reach(spark, baskets(spark, lists))) == expected
    assert P.promotion_reach(spark, baskets(spark, [["carrier bag"], []])).count() == 0


def test_a_run_of_days_without_an_item_is_found(spark):
    # Bread sells ten times a day with nine other units, then not at all for two open days, and again not at the end.
    days = {0: 10, 1: 10, 2: 0, 5: 0, 6: 10, 7: 0}
    lists = [["Bread"] * n + ["milk"] * 9 for n in days.values()]
    found = P.suspected_stockouts(baskets(spark, lists, list(days)), min_expected_units=6)
    first, last = (DAY + dt.timedelta(2)).date(), (DAY + dt.timedelta(5)).date()
    assert rows(found) == [("R1", "bread", first, last, 2, 30 * 18 / 84)]
    low = rows(P.suspected_stockouts(baskets(spark, lists, list(days)), min_expected_units=3), "first_day", "open_days")
    assert low == [(first, 2), ((DAY + dt.timedelta(7)).date(), 1)]
    assert P.suspected_stockouts(baskets(spark, lists, list(days), [None] * 6), 1).count() == 0


def test_substitutes_share_companions_but_not_receipts(spark):
    lists = [["butter", "bread"]] * 12 + [["margarine", "bread"]] * 11 + [["nail", "hammer"]] * 15 + [["water"]] * 20
    found = rows(P.substitute_items(baskets(spark, lists)))
    assert found == [("butter", 1, "margarine", 1.0), ("margarine", 1, "butter", 1.0)]


def test_items_of_all_blocks_are_compared_by_their_links(spark, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_ITEMS", 4)
    monkeypatch.setattr(L, "COLUMNS", 7)
    rng, n = np.random.default_rng(1), 30
    linked = np.triu(rng.random((n, n)) < 0.5, 1)
    weight = np.triu(rng.integers(0, 3, (n, n)), 1) * linked  # small numbers, so that many are equally alike
    linked, weight = linked | linked.T, (weight + weight.T).astype(float)
    links = [(i, j, float(weight[i, j])) for i in range(n) for j in range(n) if linked[i, j]]
    unit = weight / np.linalg.norm(weight, axis=1, keepdims=True)
    alike = np.round(unit @ unit.T, 6)
    expected = []
    for i in range(n):
        others = sorted((-alike[i, j], j) for j in range(n) if i != j and not linked[i, j] and alike[i, j] > 0)
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(others[:3], 1)]
    assert rows(L.unlinked_alike(spark.createDataFrame(links, "item long, other long, weight double"), n, 3)) == expected


def test_next_visit_rules(spark):
    bought = [(1, 1, "pram"), (1, 1, "pram"), (1, 2, "nappies"), (1, 4, "nappies"), (2, 1, "pram"), (2, 9, "nappies"), (2, 9, "tea"), (3, 1, "tea"), (None, 1, "tea"), (3, 2, None)]
    found = rows(P.next_purchase_rules(spark.createDataFrame(bought, "customer long, day int, item string")))
    assert found == [("nappies", "nappies", 1, 1, 3, 100.0, 1.0), ("pram", "nappies", 2, 2, 3, 100.0, 1.0), ("pram", "tea", 1, 2, 1, 50.0, 1.5)]


def test_missing_files_and_lines(spark, monkeypatch):
    monkeypatch.setattr(C, "LINES_TOGETHER", 4)
    path = lambda month, till="t1": f"tills/s1/{month}/{till}.log"
    log = [(path("2023-11"), n, "x") for n in (2, 3, 9, 9, 14)] + [(path("2024-02", "t1 (1)"), 1, "x"), (path("2024-02", "t2"), 1, "x"), ("other.log", 3, "x"), (path("2024-13"), 1, "x")]
    log = till_log_rows(spark, log)
    assert rows(C.missing_files(log), "source_path") == [(path("2023-12"),), (path("2024-01"),)]
    assert rows(C.missing_lines(log), "source_path", "first_line", "last_line") == [
        ("other.log", 1, 2), (path("2023-11"), 1, 1), (path("2023-11"), 4, 8), (path("2023-11"), 10, 13),
    ]


def test_lines_after_the_close_change_current_figures_only(spark):
    sold = dt.datetime(2024, 1, 31, 23, 59)
    before, after = (dt.datetime(2024, 2, day, hour, 59, tzinfo=dt.timezone.utc) for day, hour in ((4, 23), (5, 0)))
    lines = [(1, 1, "R1", sold, "tea", before), (1, 2, "R1", sold, "jam", after), (2, 1, None, sold, "tea", after), (1, 1, "R1", sold, "tea", after)]
    found = {r.store_code: tuple(r)[2:] for r in C.month_close_restatement(receipts(spark, lines), prices(spark, [("tea", 100)])).collect()}
    assert found == {"R1": (1, 1, 100, 1, 2, 100, 0), None: (0, 0, 0, 1, 1, 100, 100)}

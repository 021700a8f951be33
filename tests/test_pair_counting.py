"""Counted pairs are those that the pairs one by one give."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlens.operators import baskets as B
from cartlens.operators import pair_counting as P
from cartlens.operators import rules as R

ITEMS = [["b", "a", "b", "b"], [], ["a"], ["é", "a", "fq:x", ""], ["c", "b", "a", "é", "b", "c", "a", "a"], ["b", "a"]]


@pytest.fixture
def baskets(spark):
    rows = [(i, f"2024-{i % 2}" if i else None, items) for i, items in enumerate(ITEMS * 3)]
    return spark.createDataFrame(rows, "line_no long, month string, items array<string>")


def counted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("large", [2048, 3])
def test_counts_by_month_equal_those_of_single_pairs(baskets, monkeypatch, large):
    want = B.positional_pairs(baskets, ["month"]).groupBy("month", "antecedent", "consequent").count()
    want = counted(want)
    monkeypatch.setattr(B.spread_baskets, "__defaults__", ((), "items", large, 2))
    got = P.counted_pairs(baskets, by="month").drop("kind")
    assert counted(got) == want


@pytest.mark.parametrize("large", [2048, 3])
def test_items_and_baskets_are_counted_in_the_same_reading(baskets, monkeypatch, large):
    want = counted(B.tagged_rows(baskets, with_baskets=True).groupBy("kind", "antecedent", "consequent").count())
    monkeypatch.setattr(B.spread_baskets, "__defaults__", ((), "items", large, 2))
    assert counted(P.counted_pairs(baskets, with_items=True)) == want


def test_unordered_pairs_start_with_the_smaller_item(baskets):
    pairs = B.positional_pairs(baskets).select(F.least("antecedent", "consequent").alias("a"), F.greatest("antecedent", "consequent").alias("b"))
    assert counted(P.counted_pairs(baskets, ordered=False).drop("kind")) == counted(pairs.groupBy("a", "b").count())


def test_no_table_of_single_pairs_is_aggregated(baskets):
    plan = P.counted_pairs(baskets)._jdf.queryExecution().executedPlan().toString()
    assert "posexplode" not in plan and "HashAggregate" not in plan


def test_first_rules_are_chosen_before_the_join(baskets):
    found = R.preview(R.association_rules(baskets, first=3), 3)
    assert found.collect() == R.preview(R.association_rules(baskets), 3).collect()
    assert found._jdf.queryExecution().sparkPlan().toString().count("TakeOrderedAndProject") == 2


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("2024-1-2,a,,b,,",), ("2024-1-2",), (",",)], "value string")
    items = B.parse_lines(lines).select("items")
    assert [r.items for r in items.collect()] == [["a", "", "b"], [], []]
    assert items._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_packed_counts_are_compressed():
    names = [f"semi skimmed milk {k % 9} multipack" for k in range(2000)]
    counts = pa.RecordBatch.from_pydict({"by": [None] * 2000, "kind": [0] * 2000, "antecedent": names, "consequent": names[::-1], "n": range(2000)}, schema=P.COUNTS)
    packed = P._packed(counts)
    assert len(packed) < counts.nbytes / 4 and pa.ipc.open_stream(packed).read_next_batch().equals(counts)

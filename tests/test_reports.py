"""Written reports: line format, ordering, rejected keys and round trips."""

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import baskets as B
from cartlens.operators import sales as S
from cartlens.plans import report_jobs as J
from cartlens.sources import saved_counts as SC
from cartlens.sources.files import write_kv_report
from tests.builders import ORDERED, SAMPLE_PRICES, prices, rows, till_log

# The item and pair report of the ordered sample with 18 as the denominator.
ORDERED_REPORT_18 = [
    "fq:latte\t3",
    "fq:pane\t4",
    "fq:pesce\t1",
    "fq:uova\t1",
    "fq:vino\t2",
    "rule:latte,pane\t5.555556-1.0",
    "rule:latte,uova\t5.555556-1.0",
    "rule:pane,latte\t11.111112-2.0",
    "rule:pane,uova\t5.555556-1.0",
    "rule:pesce,vino\t11.111112-2.0",
    "rule:vino,vino\t5.555556-1.0",
]


def _table(spark, scratch, lines, name="till_log.parquet"):
    path = os.path.join(scratch, name)
    till_log(spark, lines).write.parquet(path)
    return path


def _read_lines(spark, folder):
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for f in files:
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_support_count_report_text(spark, scratch):
    # 13 extra date-only baskets make 18 baskets in all, the denominator.
    path = _table(spark, scratch, ORDERED + ["2016-2-2"] * 13)
    out = os.path.join(scratch, "report")
    got = J.support_count_job(spark, [path], out)
    assert _read_lines(spark, out) == ORDERED_REPORT_18
    r = {(x["kind"], x["antecedent"], x["consequent"]): x for x in got.collect()}
    assert r[("rule", "pane", "latte")]["support_pct"] == pytest.approx(2 / 18 * 100)
    assert r[("fq", "pane", None)]["support_pct"] is None
    with pytest.raises(FileExistsError):
        J.support_count_job(spark, [path], out)


def test_small_support_prints_in_e_notation(spark, scratch):
    path = _table(spark, scratch, ["2016-1-1,a,b"] + ["2016-1-1"] * 9999)
    out = os.path.join(scratch, "report")
    J.support_count_job(spark, [path], out)
    assert "rule:a,b\t0.01-1.0" in _read_lines(spark, out)
    path2 = _table(spark, scratch, ["2016-1-1,a,b"] + ["2016-1-1"] * 99_999, "t2.parquet")
    out2 = os.path.join(scratch, "report2")
    J.support_count_job(spark, [path2], out2)
    # In 32-bit float steps 1 / 100000 * 100 is 9.999999E-4, below 10^-3.
    assert "rule:a,b\t9.999999E-4-1.0" in _read_lines(spark, out2)


def test_saved_report_round_trip_over_many_part_files(spark, scratch):
    path = _table(spark, scratch, ORDERED + ["2016-2-2"] * 13)
    out = os.path.join(scratch, "reports", "run-00001")
    J.support_count_job(spark, [path], out)
    text = spark.read.text(out).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(reports/.*)$", 1).alias("report_path"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
    )
    parsed = SC.read_saved_counts(text)
    rules, orphans = SC.confidence_from_saved_counts(parsed)
    got = {(r["antecedent"], r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got[("pesce", "vino")] == pytest.approx(2.0)
    assert got[("pane", "latte")] == pytest.approx(0.5)
    assert orphans.count() == 0
    counts = {(r["kind"], r["antecedent"]): r["count"] for r in parsed.collect() if r["kind"] == "fq"}
    assert counts[("fq", "pane")] == 4


def test_saved_counts_parse_edge_lines(spark):
    # Made-up report lines, including broken ones.
    lines = [
        "fq: pane\t4",
        "rule: pane,latte\t1.0E-4-1.0",
        "rule:a,b,c\t2.5-3.0",
        "no tab here",
        "fq:x\t1.5",
        "rule:ab\t1.0-1.0",
    ]
    df = spark.createDataFrame([("reports/run-1/part-r-00000", i + 1, v) for i, v in enumerate(lines)],
                               "report_path string, line_no long, value string")
    good = {r["line_no"]: r for r in SC.read_saved_counts(df).collect()}
    assert good[1]["antecedent"] == " pane" and good[1]["count"] == 4
    assert good[2]["support_pct"] == pytest.approx(0.0001) and good[2]["count"] == 1
    assert good[3]["antecedent"] == "a" and good[3]["consequent"] == "b,c"
    assert sorted(r["line_no"] for r in SC.saved_count_quarantine(df).collect()) == [4, 5, 6]
    assert good[1]["run"] == "reports/run-1"


def test_kv_report_sorted_and_rejects_line_breaks(spark, scratch):
    b = B.log_baskets(till_log(spark, ["2016-1-1,b,a,a\r", "2016-1-2, a,A,é"]))
    items = S.item_counts(b)
    out = os.path.join(scratch, "kv")
    got = write_kv_report(spark, items, out, out + "_rejected", key="item", value="item_count")
    assert sorted(r["line"] for r in got.collect()) == sorted([" a\t1", "A\t1", "a\t1", "b\t1", "é\t1"])
    assert _read_lines(spark, out) == [" a\t1", "A\t1", "a\t1", "b\t1", "é\t1"]
    assert rows(spark.read.parquet(out + "_rejected")) == [("a\r", 1)]
    with pytest.raises(FileExistsError):
        write_kv_report(spark, items, out, out + "_rejected2", key="item", value="item_count")


def test_monthly_jobs_quarantine_and_sort(spark, scratch):
    path = _table(spark, scratch, ORDERED + ["nodate,pane", "2016-2-1,x\ry"])
    out = os.path.join(scratch, "monthly")
    got = J.monthly_item_count_job(spark, [path], out)
    assert _read_lines(spark, out)[:2] == ["2016-10-latte\t1", "2016-10-pane\t2"]
    assert rows(spark.read.parquet(out + "_quarantine"), "value") == [("nodate,pane",)]
    assert [r["item"] for r in got.where("report_line IS NULL").collect()] == ["x\ry"]
    rev_out = os.path.join(scratch, "revenue")
    rev = J.monthly_revenue_job(spark, [path], prices(spark, SAMPLE_PRICES), rev_out)
    assert ("2016-2", "pesce", 10, "2016-2-pesce\t10") in rows(rev)
    assert rows(spark.read.parquet(rev_out + "_unpriced")) == [("2016-2", "x\ry", 1)]


def test_sorted_report_orders_by_key_bytes(spark):
    b = B.log_baskets(till_log(spark, ORDERED + ["2016-2-3, pane"]))
    got = [(r["position"], r["key"]) for r in J.sorted_report(S.monthly_item_counts(b)).orderBy("position").collect()]
    assert [p for p, _ in got] == list(range(1, len(got) + 1))
    keys = [k for _, k in got]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert keys.index("2016-10-latte") < keys.index("2016-2- pane") < keys.index("2016-2-latte")


def test_text_input_reads_every_location(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as fh:
        fh.write("2016-1-1,a,b\n2016-1-2,a\n")
    out = os.path.join(scratch, "twice")
    got = J.monthly_item_count_job(spark, [folder, folder], out, input_format="text")
    assert rows(got, "item", "item_count") == [("a", 4), ("b", 2)]


def _java_float_text(x):
    """A 32-bit float as Java prints it, from numpy's shortest round trip."""
    import numpy as np

    x = np.float32(x)
    a = abs(float(x))
    if a != 0 and (a < 1e-3 or a >= 1e7):
        mantissa, exp = np.format_float_scientific(x, unique=True, trim="k").split("e")
        mantissa = mantissa + "0" if mantissa.endswith(".") else mantissa
        mantissa = mantissa if "." in mantissa else mantissa + ".0"
        return f"{mantissa}E{int(exp)}"
    text = np.format_float_positional(x, unique=True, trim="k")
    text = text + "0" if text.endswith(".") else text
    return text if "." in text else text + ".0"


@pytest.mark.parametrize("denominator", [18, 147236, 7])
def test_float32_support_text_is_shortest_round_trip(spark, denominator):
    import numpy as np

    from cartlens.functions.columns import float32_percent, float32_text

    df = spark.range(1, 20001).select(
        F.col("id").alias("n"), float32_text(float32_percent("id", F.lit(denominator))).alias("s")
    )
    for r in df.collect():
        q = np.float32(np.float32(r["n"]) / np.float32(denominator)) * np.float32(100)
        assert r["s"] == _java_float_text(q), r


def test_scan_text_reads_each_location(spark, scratch):
    from cartlens.sources.files import read_numbered_text, scan_text

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as fh:
        fh.write("2016-1-1,a\n\n2016-1-2,b\n")
    assert scan_text(spark, [folder, folder]).count() == 6
    numbered = rows(read_numbered_text(spark, folder), "line_no", "value")
    assert numbered == [(1, "2016-1-1,a"), (2, ""), (3, "2016-1-2,b")]


def test_rule_text_is_made_once_for_every_frequency(spark):
    from cartlens.plans.report_jobs import rule_values

    rules = spark.createDataFrame([(2,)] * 3 + [(1,)] * 5, "frequency long")
    got = {r.frequency: r.rule_value for r in rule_values(rules, F.lit(18)).collect()}
    assert rule_values(rules, F.lit(18)).count() == 2 and got == {1: "5.555556-1.0", 2: "11.111112-2.0"}


def test_filters_do_not_repeat_the_parse_of_saved_lines(spark):
    from cartlens.sources.saved_counts import read_saved_counts

    lines = spark.createDataFrame([("runs/run-1/part-0", 1, "rule:a,b\t5.5-1.0"), ("runs/run-1/part-0", 2, "fq:a\tx")], "report_path string, line_no long, value string")
    rules = read_saved_counts(lines).where("kind = 'rule' AND count > 0 AND antecedent IS NOT NULL")
    assert [(r.run, r.antecedent, r.consequent, r["count"], r.support_pct) for r in rules.collect()] == [("runs/run-1", "a", "b", 1, 5.5)]
    plan = rules._jdf.queryExecution().optimizedPlan().toString()
    assert not any("value#" in line and "Filter" in line for line in plan.splitlines())


def test_undated_lines_are_found_without_splitting_lines(spark):
    values = ["2024-5-8,tea", "nodate,tea,milk", ",,,", "2024,tea", "-,tea", "2024-5,,", ""]
    lines = spark.createDataFrame([("tills/a.log", n, v) for n, v in enumerate(values)], "source_path string, line_no long, value string")
    undated = J.undated_lines(lines)
    assert sorted(r.line_no for r in undated.collect()) == [1, 2, 3, 4]
    assert "split(" not in undated._jdf.queryExecution().optimizedPlan().toString()

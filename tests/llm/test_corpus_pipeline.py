"""Stages of the corpus pipeline on small built rows."""

from corpus_pipeline import drop_near_copies


def test_near_copies_are_dropped_row_by_row(spark, scratch):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (5, text("a")), (5, text("c")), (7, text("b") + " end"), (None, text("a")), (9, None), (9, None)]
    path = scratch + "/documents"
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    left = [tuple(r) for r in drop_near_copies(spark, spark.read.parquet(path), scratch).collect()]
    expected = [(1, text("a")), (2, text("b")), (5, text("c")), (None, text("a")), (9, None), (9, None)]
    assert sorted(left, key=str) == sorted(expected, key=str)

"""Fit a model on a bounded sample of labelled texts, in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold of each row, from its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text, label`` of at most ``per_label`` documents of each label, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and label; an id with
    several labels counts with each.  The chosen ids are as few as their bound
    and are sent to all tasks, so the texts of other documents aren't shuffled.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .select("doc_id", "label")
        .distinct()
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= per_label)
        .drop("_n")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", F.xxhash64("doc_id").alias("place"))


def fit(sample: DataFrame, train: Callable[[pa.Array, list], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """What ``train`` makes of the texts and labels of a sample, as named arrays.

    The model comes back to the driver; its size is set by the trainer's
    parameters, not by the data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=SAMPLE) for b in batches], SAMPLE)
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])  # the same order in every run
        model = train(table.column("text").combine_chunks(), table.column("label").to_pylist())
        rows = [{"name": k, "type": v.dtype.str, "shape": list(v.shape), "data": v.tobytes()} for k, v in model.items()]
        yield pa.RecordBatch.from_pylist(rows, MODEL)

    SAMPLE = pa.schema([("text", pa.string()), ("label", pa.string()), ("place", pa.int64())])
    MODEL = pa.schema([("name", pa.string()), ("type", pa.string()), ("shape", pa.list_(pa.int64())), ("data", pa.binary())])
    typed = sample.select("text", F.col("label").cast("string"), "place").repartition(1)
    rows = typed.mapInArrow(run, "name string, type string, shape array<long>, data binary").collect()
    return {r["name"]: np.frombuffer(bytes(r["data"]), r["type"]).reshape(r["shape"]) for r in rows}

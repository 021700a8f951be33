"""Score texts for toxicity with a sparse linear model.

Features are hashed words, the beginnings of words (which inflected forms
share), pairs of neighbouring words and pairs with one word between them,
each counted once per text.  FTRL-proximal logistic regression gives every
feature its own learning rate and, by its L1 penalty, a weight of zero unless
the feature tells texts apart, so the model that goes to all tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.hashing import blocks, mix, rows_of, word_hashes
from cartlens.llm.training import fit, sampled_texts

FEATURE_BITS = 20
STEM_BYTES = 4
#: Texts of each label that the model is fitted on at most.
TEXTS_PER_LABEL = 6000

ALPHA, BETA, L1, L2, EPOCHS = 0.3, 1.0, 2.0, 0.01, 3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All features of the texts and the row of each, in no order and with repeats; feature 0 isn't used."""
    words, offsets = word_hashes(texts, bare=True)
    stems, _ = word_hashes(texts, bare=True, stem_bytes=STEM_BYTES)
    rows = rows_of(offsets)
    kinds = [(words, rows), (mix(stems + np.uint64(1)), rows)]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        kinds.append((mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same], rows[gap:][same]))
    found = np.concatenate([k for k, _ in kinds]) >> np.uint64(64 - FEATURE_BITS)
    return np.maximum(found, 1).astype(np.int64), np.concatenate([r for _, r in kinds])


def _distinct(found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << FEATURE_BITS | found)
    return both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS


def train(texts: pa.Array, labels: list) -> dict[str, np.ndarray]:
    """``index`` and ``weight`` of the features that count; index 0 is the constant."""
    examples = []
    for batch in blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
        found, rows = _distinct(*features(batch.column("text")))
        ends = np.searchsorted(rows, np.arange(1, batch.num_rows + 1))
        examples += [np.append(part, 0).astype(np.int32) for part in np.split(found, ends)[: batch.num_rows]]
    wanted = [float(int(y) > 0) for y in labels]
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= L1, 0.0, (np.sign(zs) * L1 - zs) / ((BETA + np.sqrt(ns)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            x = examples[k]
            zs, ns = z[x], n[x]
            w = weights(zs, ns)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - wanted[k]
            z[x] = zs + error - (np.sqrt(ns + error**2) - np.sqrt(ns)) / ALPHA * w
            n[x] = ns + error**2
    w = weights(z, n)
    index = np.flatnonzero(w)
    return {"index": index, "weight": w[index]}


def learn(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> dict[str, np.ndarray]:
    """A model from documents (doc_id, text) and labels (doc_id, label: 0 or 1); without labelled texts an empty one."""
    return fit(sampled_texts(docs, labels, per_label), train)


def score_texts(docs: DataFrame, model: dict[str, np.ndarray], text_column: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with how likely each text is toxic, from 0 to 1, in ``into``.

    Every word of every text counts.  Null and empty texts get the score of a
    text without any known feature, and all texts 0 if the model is empty.  A
    column that has the name ``into`` is replaced.
    """
    if not model:
        return docs.drop(into).withColumn(into, F.lit(0.0))
    schema = docs.drop(into).withColumn(into, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model["index"]] = model["weight"]
        for batch in blocks(batches, text_column):
            found, rows = features(batch.column(text_column))
            known = weights[found] != 0
            found, rows = _distinct(found[known], rows[known])
            sums = np.bincount(rows, weights[found], batch.num_rows) + weights[0]
            kept = [k for k, name in enumerate(batch.schema.names) if name != into]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))],
                names=[*(batch.schema.names[k] for k in kept), into],
            )

    return docs.mapInArrow(score, schema)

"""Tell the language of texts from averaged subword embeddings.

Every run of three and of four bytes within a text (A-Z as a-z) has an
embedding, shared by runs with the same hash.  The mean over a text goes
through a linear softmax.  Both are fitted by stochastic gradient descent.  On
texts set aside, a temperature makes the scores fit how often they are right,
and the lowest score is found from which predictions can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.hashing import blocks, text_bytes
from cartlens.llm.training import fit, sampled_texts

SUBWORD_BITS = 16
SUBWORD_BYTES = (3, 4)
DIMENSIONS = 16
#: Bytes of text at a time; each has two subwords, whose scores are held for every language.
BLOCK_BYTES = 1 << 19
#: Texts of each language that the model is fitted on at most.
TEXTS_PER_LANGUAGE = 1500

RATE, EPOCHS = 20.0, 6
#: Share of the texts set aside, and share of trusted predictions that must be right.
SET_ASIDE, TRUSTED = 0.2, 0.99

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all texts, text by text, and where each text's start and end."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    found, of_row = [], []
    for size in SUBWORD_BYTES:
        n = max(len(data) - size + 1, 0)
        codes = np.full(n, size, np.uint32)
        for k in range(size):
            codes = (codes ^ data[k : k + n]) * np.uint32(0x01000193)
        inside = rows[:n] == rows[len(rows) - n :]
        codes ^= codes >> np.uint32(15)
        found.append((codes * np.uint32(0x85EBCA6B) >> np.uint32(32 - SUBWORD_BITS))[inside])
        of_row.append(rows[:n][inside])
    found, of_row = np.concatenate(found).astype(np.int64), np.concatenate(of_row)
    order = np.argsort(of_row, kind="stable")
    return found[order], np.searchsorted(of_row[order], np.arange(len(offsets)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: pa.Array, labels: list) -> dict[str, np.ndarray]:
    """``languages``, a score of each language for every subword, and the least score to trust."""
    languages = sorted(set(labels))
    wanted = np.array([languages.index(y) for y in labels])
    examples = []
    for batch in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], size=BLOCK_BYTES):
        found, ends = subwords(batch.column("text"))
        for start, end in zip(ends[:-1], ends[1:]):
            kinds, counts = np.unique(found[start:end], return_counts=True)
            examples.append((kinds.astype(np.int32), (counts / max(end - start, 1)).astype(np.float32)))
    rng = np.random.default_rng(0)
    order = rng.permutation(len(examples))
    aside, used = np.split(order, [int(len(order) * SET_ASIDE)])
    embeddings = rng.normal(0, 0.1, (1 << SUBWORD_BITS, DIMENSIONS))
    softmax, constant = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps, done = EPOCHS * len(used), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(used):
            kinds, share = examples[k]
            mean = share @ embeddings[kinds]
            error = _softmax(mean @ softmax + constant)
            error[wanted[k]] -= 1
            rate = 1 - done / steps
            back = softmax @ error
            softmax -= 0.2 * rate * np.outer(mean, error)
            constant -= 0.02 * rate * error
            embeddings[kinds] -= RATE * rate * share[:, None] * back
            done += 1
    scores = embeddings @ softmax
    logits = np.array([examples[k][1] @ scores[examples[k][0]] + constant for k in aside]).reshape(-1, len(languages))
    truth = wanted[aside]
    temperature = min(
        np.geomspace(0.1, 10, 41),
        key=lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).sum(),
    )
    chances = _softmax(logits / temperature)
    surest = np.argsort(-chances.max(1), kind="stable")
    right = np.cumsum((chances.argmax(1) == truth)[surest]) / np.arange(1, len(truth) + 1)
    good = np.flatnonzero(right >= TRUSTED)
    least = chances.max(1)[surest[good[-1]]] if len(good) else 1.0
    return {
        "languages": np.array(languages),
        "scores": (scores / temperature).astype(np.float32),
        "constant": constant / temperature,
        "least": np.array([least]),
    }


def learn(docs: DataFrame, labels: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A model from documents (doc_id, text) and their languages (doc_id, label); without any an empty one."""
    return fit(sampled_texts(docs, labels, per_language), train)


def tell_languages(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, trusted`` of every text, from all of it.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts if the model is empty.  A prediction whose score is below the calibrated limit isn't ``trusted``;
    take it as unknown where a wrong language does harm.  Rows that repeat an
    id or have none get their own prediction.  Other columns are not read.
    """

    if not model:
        return docs.select(F.col(id_column).alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("trusted"))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.append(model["languages"], UNKNOWN)
        for batch in blocks(batches, size=BLOCK_BYTES):
            texts = batch.column("text")
            found, ends = subwords(texts)
            sums = np.stack([np.append(0.0, np.cumsum(column[found], dtype=np.float64)) for column in model["scores"].T], 1)
            means = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(np.diff(ends), 1)[:, None]
            chances = _softmax(means + model["constant"])
            lettered = np.array([bool(t.is_valid and _LETTER.search(t.as_py())) for t in texts])
            best = np.where(lettered, chances.argmax(1), len(languages) - 1)
            score = np.where(lettered, chances.max(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages[best].tolist()), pa.array(score), pa.array(lettered & (score >= model["least"][0]))],
                names=["doc_id", "lang_pred", "score", "trusted"],
            )

    return docs.selectExpr(f"`{id_column}` AS doc_id", f"`{text_column}` AS text").mapInArrow(
        tell, f"doc_id {dict(docs.dtypes)[id_column]}, lang_pred string, score double, trusted boolean"
    )

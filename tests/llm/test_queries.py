"""The registered corpus queries on stored tables, against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import queries as Q


@pytest.fixture(scope="module")
def documents(odd_dir) -> dict:
    return {r["doc_id"]: r for r in pq.read_table(os.path.join(odd_dir, "documents.parquet")).to_pylist()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_token_digests(spark, odd_dir, documents):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(Q.tokenizer_file())
    found = {tuple(r) for r in Q.token_round_trip(spark, odd_dir).collect()}
    expected = set()
    for doc_id, row in documents.items():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.add((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded)))
    assert found == expected


def test_archived_pages(spark, odd_dir):
    pages = pq.read_table(os.path.join(odd_dir, "pages.parquet")).to_pylist()
    same = defaultdict(list)
    for page in pages:
        same[page["html"] or ""].append(page["page_id"])
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        last = max(same[page["html"] or ""])
        again = len(payload) >= 1000 and page["page_id"] < last
        expected.append((page["page_id"], len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last if again else None))
    assert sorted(map(tuple, Q.archived_pages(spark, odd_dir).collect())) == sorted(expected)


def test_models_keep_a_fold_aside(spark, odd_dir, documents):
    scores = {r.doc_id: r for r in Q.toxicity_scores(spark, odd_dir).collect()}
    assert scores.keys() == documents.keys()
    assert all(r.held_out == (remainder(k, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for k, r in scores.items())
    told = {r.doc_id: r for r in Q.text_languages(spark, odd_dir).collect()}
    assert told.keys() == documents.keys()
    assert all(r.held_out == (remainder(k, 4) == 2) and 0 <= r.score <= 1 for k, r in told.items())
    lettered = {k: bool(re.search(r"[^\W\d_]", row["text"] or "")) for k, row in documents.items()}
    assert all((r.lang_pred == "und") == (not lettered[k]) for k, r in told.items())
    judged = [k for k, row in documents.items() if row["lang"] and lettered[k] and told[k].held_out]
    assert sum(told[k].lang_pred == documents[k]["lang"] for k in judged) >= 0.9 * len(judged)


def test_passages_removed(spark, odd_dir, documents):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") for k, row in documents.items()}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for at in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][at : at + 50]), k)
    expected = set()
    for k, own in words.items():
        gone = set()
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < k:
                gone.update(range(at, at + 50))
        expected.add((k, len(own), len(gone), sha(" ".join(w for n, w in enumerate(own) if n not in gone))))
    assert {tuple(r) for r in Q.passages_removed(spark, odd_dir).collect()} == expected


def test_fingerprints_of_edited_texts(spark, odd_dir, documents):
    order, expected = sorted(documents), {}
    for k, following in zip(order, order[1:] + order[:1]):
        text, other = documents[k]["text"] or "", documents[following]["text"] or ""
        half = len(text) // 2
        expected[k] = (len(text), sha(text[: len(text) - half] + other[:half]))
    found = Q.document_fingerprints(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected
    prints = defaultdict(set)
    for r in found:
        prints[documents[r.doc_id]["text"] or ""].add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(some) == 1 for some in prints.values())


def test_mixture_has_documents_of_the_corpus(spark, odd_dir, documents):
    mixed = Q.source_mixture(spark, odd_dir)
    assert mixed.columns == ["doc_id", "epoch", "domain", "lang", "source", "n_tokens"]
    rows = mixed.collect()
    count = lambda k: max(1, len((documents[k]["text"] or "").split()))
    assert all(r.source == documents[r.doc_id]["source"] and r.lang == documents[r.doc_id]["lang"] for r in rows)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert sum(r.n_tokens for r in rows) == pytest.approx(sum(map(count, documents)), rel=0.1)


def test_vector_queries_cover_the_table(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "embeddings.parquet")).to_pylist()
    proper = {r["vec_id"] for r in rows if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    codes = Q.vector_code_table(spark, odd_dir).collect()
    assert {r.vec_id for r in codes} == proper and all(re.fullmatch("[0-9a-f]{8}", r.code) for r in codes)
    assert len({r.codebooks_sha256 for r in codes}) == 1
    nearest = Q.nearest_vectors(spark, odd_dir).groupBy("query_id").agg(F.max("rank").alias("n")).collect()
    assert {r.query_id: r.n for r in nearest} == {k: 5 for k in proper if k % 50 == 0}
    assert {r.vec_id for r in Q.near_duplicate_vectors(spark, odd_dir).collect()} == {r["vec_id"] for r in rows}


def test_pipeline_runs_to_tokens(spark, odd_dir, documents):
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    rows = tokens.collect()
    assert rows and {r.doc_id for r in rows} <= documents.keys()
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_pipeline_stages_without_documents_or_labels(spark, odd_dir, scratch):
    for table in ("documents", "labels"):
        spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).where("false").write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == docs.count()

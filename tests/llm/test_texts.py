"""Tokens, archives, models, mixtures and fingerprints on small built rows."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import fingerprints, language, toxicity
from cartlens.llm.bpe import decode_tokens, encode_texts
from cartlens.llm.mixing import mix_sources, word_count
from cartlens.llm.warc import read_archives, write_archives

TEXTS = [None, "", " ", "a", "don't  stop\n\n now", "x" * 70_000, "naïve 日本語 🎉 \t", "<|endoftext|> and<|endoftext|>", "'re 12345 $$$", "a", "  \x00 end "]


def test_tokens_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("aabethn isd'é-0 \n", k=rng.randint(1, 90))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "token_ids long, text string").withColumnRenamed("token_ids", "id")
    rows = decode_tokens(encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = expected.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == ids
        assert row.decoded == (row.text or "")
    assert encode_texts(docs.where("id < 0"), path).count() == 0


def test_archives_come_back_without_repeated_payloads(spark, scratch):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n" * 80, "y" * 1000
    pages = [(1, "http://a", long), (2, "http://b\r\nX: 1", long), (3, None, other), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (9, "u", long)]
    path = scratch + "/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("size", F.lit(1)), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 6: None, 7: None, 9: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[page_id].payload == (None if page_id in (1, 2) else payload)


def test_archives_keep_every_payload_of_a_repeated_id(spark, scratch):
    one, two, three = ("a" * 2000, "b" * 2000, "c" * 2000)
    pages = [(1, "u", one), (1, "u", two), (1, "u", three), (2, "v", one), (3, "w", two)]
    path = scratch + "/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = [(r.page_id, r.refers_to, r.payload and r.payload.decode()) for r in read_archives(spark, path).collect()]
    assert sorted(found, key=str) == sorted([(1, 2, None), (1, 3, None), (1, None, three), (2, None, one), (3, None, two)], key=str)


def test_archives_hold_a_limited_number_of_records(spark, scratch):
    path = scratch + "/archives"
    pages = spark.range(100, numPartitions=2).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id) AS html")
    write_archives(pages, path, archive_records=15)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) >= 7
    assert sorted(r.page_id for r in read_archives(spark, path).collect()) == list(range(100))


def test_archives_of_other_writers_are_read(spark, scratch):
    # A made-up archive with a description, ids that aren't numbers, digests in base 32 or none, and a member for each record.
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n"
    records = [
        ("warcinfo", "<urn:uuid:1>", "", "software: none\r\n"),
        ("response", "<urn:uuid:2>", f"WARC-Payload-Digest: sha1:{digest}\r\nWARC-Target-URI: http://a\r\n", http + "hello"),
        ("request", "<urn:uuid:3>", "", "GET / HTTP/1.1\r\n\r\n"),
        ("response", "<urn:uuid:4>", "", http + "no digest"),
        ("revisit", "<urn:uuid:5>", f"WARC-Payload-Digest: sha1:{digest}\r\nWARC-Refers-To:<urn:uuid:2>\r\n", "HTTP/1.1 200 OK\r\n\r\n"),
    ]
    os.makedirs(scratch + "/others")
    with open(scratch + "/others/crawl.warc.gz", "wb") as file:
        for kind, record_id, headers, body in records:
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\n{headers}Content-Length: {len(body)}\r\n\r\n"
            file.write(gzip.compress(f"{head}{body}\r\n\r\n".encode()))
    rows = [(r.record_id, r.refers_to_id, r.page_id, r.payload, r.payload_bytes, r.payload_digest) for r in read_archives(spark, scratch + "/others").collect()]
    hello, other = hashlib.sha1(b"hello").hexdigest(), hashlib.sha1(b"no digest").hexdigest()
    assert rows == [
        ("<urn:uuid:2>", None, None, b"hello", 5, hello),
        ("<urn:uuid:4>", None, None, b"no digest", 9, other),
        ("<urn:uuid:5>", "<urn:uuid:2>", None, None, None, hello),
    ]


def test_models_hold_on_texts_they_have_not_seen(spark):
    # Made-up words stand for insults and for two languages.
    rng = random.Random(4)
    plain, bad = [f"word{k}" for k in range(300)], ["grubble", "snarfen"]
    rows = []
    for k in range(600):
        words = rng.choices(plain, k=rng.randint(5, 80))
        if k % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", "!", "s"]))
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = toxicity.learn(docs, docs.where("doc_id < 400").select("doc_id", "label"))
    scored = toxicity.score_texts(docs, model).collect()
    assert len(scored) == 602 and all(0 <= r.toxicity <= 1 for r in scored)
    assert np.mean([(r.toxicity >= 0.5) == r.label for r in scored if 400 <= r.doc_id < 900]) > 0.97

    sounds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ö"]}
    rows = [(k, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, label string")
    model = language.learn(docs, docs.where("doc_id < 120").select("doc_id", "label"))
    found = {r.doc_id: r for r in language.tell_languages(docs, model).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows[120:]]) > 0.97
    assert (found[900].lang_pred, found[901].lang_pred, found[900].score) == ("und", "und", 0.0)


def test_mixture_meets_its_weights_and_hands_on_shortages(spark):
    # Web has plenty; of the books, b runs short, and its rest goes to its sibling c before it goes to the web.
    sizes = {("web", "a"): 4000, ("books", "b"): 100, ("books", "c"): 2000, (None, "d"): 0}
    rows, k = [], 0
    for (domain, source), n in sizes.items():
        for _ in range(n // 10):
            rows.append((k, "x " * 10, domain, source, "clash"))
            k += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string, epoch string")
    mixed = mix_sources(docs, ["domain", "source"], {"domain": {"web": 0.5, "books": 0.5}}, budget_share=0.5, max_epochs=2)
    sums = {r.source: r.n for r in mixed.groupBy("source").agg({"n_tokens": "sum"}).withColumnRenamed("sum(n_tokens)", "n").collect()}
    total = 6100 * 0.5
    assert sums["b"] == 200
    assert abs(sums["c"] - (total / 2 - 200)) <= 10 and abs(sums["a"] - total / 2) <= 10
    assert mixed.where("source = 'b'").groupBy("doc_id").count().where("count <> 2").count() == 0
    again = mix_sources(docs.repartition(7), ["domain", "source"], {"domain": {"web": 0.5, "books": 0.5}}, budget_share=0.5, max_epochs=2)
    assert sorted(map(tuple, again.select("doc_id", "epoch").collect())) == sorted(map(tuple, mixed.select("doc_id", "epoch").collect()))
    assert mix_sources(docs.limit(0), ["domain"], {}).count() == 0


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(2000)]
    texts = [(None, None), (1, None), (2, ""), (3, "x"), (4, "é" * 9), *[(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 600)))) for k in range(5, 60)], (60, "x")]
    rows = fingerprints.fingerprints_with_edits(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) and found[3].fingerprint == found[60].fingerprint

    def likeness(a: str, b: str) -> float:
        a, b = ({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    for k, (doc_id, text) in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited) == (len(text), edited)
        assert abs(row.near_edited - likeness(text, edited)) < 0.2
        assert abs(row.near_next - likeness(text, following)) < 0.2
    assert fingerprints.fingerprints_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_models_without_any_label(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    for some in (docs, docs.where("false")):
        labels = some.select("doc_id", F.col("lang").alias("label")).where("label IS NOT NULL")
        scored = toxicity.score_texts(some, toxicity.learn(some, labels))
        assert {r.toxicity for r in scored.collect()} == ({0.0} if some is docs else set())
        told = language.tell_languages(some, language.learn(some, labels)).collect()
        assert {(r.lang_pred, r.score, r.trusted) for r in told} == ({("und", 0.0, False)} if some is docs else set())


def test_outer_white_space_is_no_word(spark):
    texts = [("a b\n", 2), ("\n a b", 2), (" \t", 1), (None, 1), ("a", 1), ("a\r\nb\x0bc ", 3)]
    rows = spark.createDataFrame(texts, "text string, n long").select("n", word_count(F.col("text")).alias("found")).collect()
    assert [r.found for r in rows] == [r.n for r in rows]

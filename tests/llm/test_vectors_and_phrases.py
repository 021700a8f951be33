"""Vector search, vector codes and phrases against brute force on small built rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartlens.llm import phrases
from cartlens.llm.top_products import top_products
from cartlens.llm.vector_codes import NearestEntries, codebooks_digest, compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, score long, part int"
ODD = [(901, None), (902, [float("nan")] + [1.0] * 7), (903, [1.0] * 7 + [None]), (904, [float("-inf")] * 8)]


def vectors(n: int) -> list[tuple[int, list[float]]]:
    """Random vectors with equal ones, near copies and zeros."""
    rng = np.random.default_rng(n)
    rows = rng.normal(scale=0.3, size=(n, 8)).astype(np.float32)
    rows[n // 2 : n // 2 + 30] = rows[0]
    rows[n // 2 + 30 : n // 2 + 60] = rows[1] + rng.normal(scale=0.01, size=(30, 8))
    rows[5:8] = 0
    return [(k * 5, [float(x) for x in v]) for k, v in enumerate(rows)]


def table(spark, rows):
    return spark.createDataFrame([(k, v, None if k % 3 == 0 else k % 3, 7, 7) for k, v in rows], VECTORS).repartition(4)


@pytest.mark.parametrize("block_rows", [16_384, 100])
def test_top_products_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr("cartlens.llm.top_products.BLOCK_ROWS", block_rows)
    monkeypatch.setattr("cartlens.llm.top_products.BLOCK_QUERIES", 7)
    rows = vectors(300)
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for (query_id, _), query in zip(rows, whole):
        if query_id % 50 == 0:
            scored = sorted((-int(query @ v), k) for (k, _), v in zip(rows, whole) if k != query_id)
            expected += [(query_id, rank, k, -s) for rank, (s, k) in enumerate(scored[:5], 1)]
    docs = table(spark, [*rows, rows[20], *ODD, (950, None)])
    found = top_products(docs, docs.where("vec_id % 50 = 0"))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected


def test_top_products_of_few_or_no_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (50, [0.5, 0.5, 9.0]), (7, [-1.0, 2.0])])
    found = [tuple(r) for r in top_products(few, few.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 50, 32768), (0, 2, 7, -65536), (50, 1, 0, 32768), (50, 2, 7, 32768)]
    assert top_products(few, few.where("vec_id < 0")).count() == top_products(few.where("vec_id < 0"), few).count() == 0


def codes_by_hand(rows, n_entries):
    """All parts compared with all entries, in plain whole numbers."""
    whole = {k: np.floor(1024 * np.array(v)).astype(int).reshape(4, -1) for k, v in rows}
    books = [[whole[k][part] for k in sorted(whole)[:n_entries]] for part in range(4)]
    nearest = lambda part, v: min((int(((v - e) ** 2).sum()), k) for k, e in enumerate(books[part]))
    for _ in range(4):
        near = [[nearest(part, v[part])[1] for v in whole.values()] for part in range(4)]
        for part in range(4):
            for entry in set(near[part]):
                own = [v[part] for v, e in zip(whole.values(), near[part]) if e == entry]
                books[part][entry] = sum(own) // len(own)
    found = {k: [nearest(part, v[part]) for part in range(4)] for k, v in whole.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {k: (bytes(e for _, e in near), sum(d for d, _ in near)) for k, near in found.items()}, digest


def test_vector_codes_match_full_comparison(spark):
    rows = vectors(300)
    expected, digest = codes_by_hand(rows, 32)
    coded, books = compress_vectors(table(spark, rows + ODD), n_entries=32)
    found = {r.vec_id: r for r in coded.collect()}
    assert {k: (bytes(r.code), r.error) for k, r in found.items()} == expected
    assert codebooks_digest(books) == digest
    for rest in range(3):
        sums = {r.label_error for k, r in found.items() if k % 3 == rest}
        assert sums == {sum(error for k, (_, error) in expected.items() if k % 3 == rest)}


def test_vector_codes_of_few_or_no_vectors(spark):
    coded, books = compress_vectors(table(spark, [(3, [0.5, 1.0, -0.25, 0.0]), (1, [0.0] * 4)]))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == [(1, bytes(4), 0), (3, bytes([1, 1, 1, 0]), 0)]
    assert [book.ravel().tolist() for book in books] == [[0, 512], [0, 1024], [0, -256], [0, 0]]
    assert compress_vectors(table(spark, ODD))[0].count() == compress_vectors(table(spark, []))[0].count() == 0


def test_forgotten_cells_change_no_entry(monkeypatch):
    monkeypatch.setattr("cartlens.llm.vector_codes.REMEMBERED_CELLS", 10)
    rng = np.random.default_rng(4)
    entries, parts = rng.integers(-300, 300, (40, 3)), rng.integers(-400, 400, (3000, 3))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    entry, distance = NearestEntries(entries).find(parts)
    assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def texts() -> list[tuple[str | None, str | None]]:
    """Made-up texts full of fixed phrases, copies, odd white space and punctuation, and languages with few words."""
    rng = random.Random(8)
    words = [*"abcdefgh", "Straße", "É", "é", "new york", "New York City", "x x x x", "b c", "-"]
    rows = [(None, "a b"), ("en", None), ("en", ""), ("de", " .,; \n"), ("en", "solo"), ("", "a b " * 12), ("en", "a " * 5000)]
    for _ in range(300):
        lang = rng.choice(["en", "en", "en", "de", "und", None])
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ", ", ".", "\n", "\r\n", " ; "]) for _ in range(rng.randint(0, 60)))
        rows += [(lang, text)] * rng.choice([1, 1, 1, 4])
    return rows


def collocations_by_hand(rows, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang if lang is not None else "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n, ranked = sum(c for p, c in own.items() if len(p) == 1), []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < 10:
                continue
            longer = [c for p, c in own.items() if len(p) == 3 and len(phrase) == 2 and c >= 10 and phrase in (p[:2], p[1:])]
            if any(100 * c >= 50 * a for c in longer):
                continue
            score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return found


@pytest.mark.parametrize("shard_bytes", [6 << 20, 300])
def test_collocations_match_plain_counting(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 3000)
    monkeypatch.setattr(phrases.index_texts, "__defaults__", (shard_bytes,))
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    found = phrases.collocations(docs, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(collocations_by_hand(rows, 40))
    assert phrases.collocations(docs.where("false")).count() == 0


def test_scores_beyond_64_bits(spark):
    a, l, r = 9 * 10**14, 9 * 10**14 + 7, 9 * 10**14 + 1
    assert phrases.score(spark.createDataFrame([(a, l, r)], "a long, l long, r long")).first()["score"] == 1_000_000 * a * a // (l * r)

"""Repeated passages, near-duplicate texts and vectors against brute force on small built rows."""

import random

import numpy as np
import pytest

from cartlens.llm.embedding_dedup import near_duplicate_vectors
from cartlens.llm.jaccard_join import near_duplicates
from cartlens.llm.substring_dedup import remove_repeated_passages
from cartlens.llm.suffix_dedup import repeated_passages

DOCS = "doc_id long, text string, keys int, n_words int"


def texts() -> list[tuple]:
    """Made-up texts with shared passages, copies, edits, long runs of one word, nulls and empty ones."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(800)]
    shared = [rng.choices(vocabulary, k=n) for n in (49, 50, 51, 120)]
    rows = [(0, None), (3, ""), (4, " \t\n"), (5, "one"), (6, "One"), (7, "a " * 300), (9, "a " * 70)]
    for doc_id in range(10, 130):
        words = rng.choices(vocabulary, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        if doc_id % 4 == 0:
            words = rng.choice([r[1].split() for r in rows if r[1] and r[1].strip()])
            words[rng.randrange(len(words))] = "edit"
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
    rows.append((200, " ".join(rng.choices(vocabulary, k=60_000))))
    return [(*row, 1, None) for row in rows]


def edited_copies() -> list[tuple]:
    """Made-up copies of two texts and of each other, with so many edits that some are like others but not like the originals."""
    rng = random.Random(5)
    vocabulary = [f"v{k}" for k in range(500)]
    texts = [rng.choices(vocabulary, k=n) for n in (90, 140)]
    texts.append(texts[0][:60] + texts[1][40:])
    for _ in range(250):
        words = list(rng.choice(texts[:3] if rng.random() < 0.6 else texts))
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 3)] = rng.choices(["edit", "change", *vocabulary[:5]], k=rng.randint(0, 2))
        texts.append(words)
    return [(k, " ".join(words), 1, None) for k, words in enumerate(rng.sample(texts, len(texts)))]


def copies_of_an_edited_text() -> list[tuple]:
    """Made-up copies of one text, each with an edit of its own; two share another edit and are alike, but not like the rest."""
    copies = [(10, None, 1, None), (11, "", 1, None)]
    for doc_id, (own, shared) in enumerate([(20, []), (40, [60]), (80, [60]), (90, [])]):
        words = [f"u{k}" for k in range(104)]
        words[own] = f"own{doc_id}"
        for at in shared:
            words[at] = "shared"
        copies.append((doc_id, " ".join(words), 1, None))
    return copies


def windows(text: str | None, width: int = 50) -> list[tuple]:
    words = (text or "").split()
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]


def test_passages_are_removed_and_listed_exactly(spark):
    rows = texts()
    holders: dict[tuple, set] = {}
    for doc_id, text, *_ in rows:
        for window in windows(text):
            holders.setdefault(window, set()).add(doc_id)
    removed, listed = {}, {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone, shared = [False] * len(words), [False] * len(words)
        for k, window in enumerate(windows(text)):
            if min(holders[window]) < doc_id:
                gone[k : k + 50] = [True] * 50
            if len(holders[window]) > 1:
                shared[k : k + 50] = [True] * 50
        kept = text if not any(gone) else " ".join(w for w, g in zip(words, gone) if not g)
        removed[doc_id] = (kept, len(words), sum(gone))
        if any(shared):
            listed[doc_id] = (sum(shared), sum(gone))
    docs = spark.createDataFrame([*rows, (None, "no id", 1, None)], DOCS).repartition(5)

    left = remove_repeated_passages(docs)
    assert left.columns == ["doc_id", "text", "keys", "n_words", "n_removed"]
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in left.collect()}
    assert found.pop(None) == ("no id", 2, 0)
    assert found == removed

    spans = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert {k: (r.n_repeated, r.n_removable) for k, r in spans.items()} == listed
    assert all(sum(p.n_words for p in r.passages) == r.n_repeated for r in spans.values())


@pytest.mark.parametrize("build", [texts, edited_copies, copies_of_an_edited_text])
def test_near_duplicates_match_all_pairs(spark, build):
    rows = build()
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", 1, None)], DOCS).repartition(5)
    found = near_duplicates(docs).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), component[k]) for k, s in sets.items()}
    assert len(found) == len(sets)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 8))
    vectors = np.concatenate([base, base[:60] + rng.normal(scale=0.1, size=(60, 8)), base[:5], base[:3] * 2])
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0] * 7 + [None]), (904, [float("inf")] * 8)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [found[k].n_links for k in range(len(rows))] == linked.sum(1).tolist()
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(1))
    assert [found[k].component_id for k in range(len(rows))] == component.tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_large_group_of_unequal_near_copies(spark):
    rng = np.random.default_rng(2)
    copies = rng.normal(size=16) + rng.normal(scale=0.2, size=(5000, 16))
    vectors = np.concatenate([rng.normal(size=(3000, 16)), copies])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = np.array([r.n_links for r in near_duplicate_vectors(rows).orderBy("vec_id").collect()])
    assert (found <= links).all()
    assert found.sum() >= 0.999 * links.sum()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert remove_repeated_passages(docs).count() == repeated_passages(docs).count() == near_duplicates(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

"""Groups of a network against the best grouping found by trying all of them."""

import random

import pytest

from cartlens.operators.communities import communities

LINKS = "a string, b string, n long"


def quality(links, group) -> float:
    total, score = sum(n for *_, n in links), 0.0
    for name in set(group.values()):
        inner = sum(n for a, b, n in links if group[a] == group[b] == name)
        ends = sum(n * ((group[a] == name) + (group[b] == name)) for a, b, n in links)
        score += inner / total - (ends / (2 * total)) ** 2
    return score


def best_quality(links) -> float:
    nodes, best = sorted({x for a, b, _ in links for x in (a, b)}), 0.0

    def place(group):
        nonlocal best
        if len(group) == len(nodes):
            best = max(best, quality(links, group))
            return
        for name in range(max(group.values(), default=-1) + 2):
            place(group | {nodes[len(group)]: name})

    place({})
    return best


def small_networks() -> list[list[tuple]]:
    rng = random.Random(6)
    networks = []
    for size, share in ((6, 0.5), (7, 0.35), (7, 0.5)):
        pairs = [(f"i{a}", f"i{b}") for a in range(size) for b in range(a)]
        networks.append([(*p, rng.randint(10, 60)) for p in pairs if rng.random() < share])
    return [*networks, [("a", "b", 10), ("b", "c", 10), ("c", "d", 10), ("d", "a", 10), ("x", "y", 90)]]


@pytest.mark.parametrize("links", small_networks())
def test_quality_is_near_the_best(spark, links):
    found = communities(spark.createDataFrame(links, LINKS), "a", "b", "n").collect()
    group = {r.node: r.group_name for r in found}
    assert len(found) == len(group) == len({x for a, b, _ in links for x in (a, b)})
    for r in found:
        members = [node for node, name in group.items() if name == r.group_name]
        assert r.group_name == min(members) and r.group_size == len(members)
    assert quality(links, group) >= 0.9 * best_quality(links)


@pytest.mark.parametrize("task_links", [500_000, 300])
def test_planted_groups_are_found(spark, task_links):
    links = [(f"g{g}-{a}", f"g{g}-{b}", 20) for g in range(6) for a in range(12) for b in range(a)]
    links += [(f"g{g}-0", f"g{(g + 1) % 6}-1", 15) for g in range(6)]
    found = communities(spark.createDataFrame(links, LINKS), "a", "b", "n", task_links).collect()
    assert {(r.node, r.group_name, r.group_size) for r in found} == {(f"g{g}-{a}", f"g{g}-0", 12) for g in range(6) for a in range(12)}


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    rng = random.Random(3)
    links = [(f"i{a}", f"i{b}", rng.randint(10, 60)) for a in range(60) for b in range(a) if rng.random() < 0.3]
    found = communities(spark.createDataFrame(links, LINKS), "a", "b", "n", 100)
    assert found.count() == 60
    size = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 10**80


def test_without_links(spark):
    odd = [("a", "a", 5), (None, "b", 5), ("c", "d", None)]
    assert communities(spark.createDataFrame(odd, LINKS), "a", "b", "n").count() == 0

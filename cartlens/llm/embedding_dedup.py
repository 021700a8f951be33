"""Find near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again near the median of a random
projection; vectors close to a split go to both sides.  Vectors that meet in a
leaf of any tree are compared exactly.  The trees are drawn from a bounded
sample, every vector is put into them, and leaves stay at about the same size
however many vectors there are.  Equal vectors are compared once.

Splits would part a large group of near copies again and again, so such crowds
are sought in the sample first.  All vectors that may be linked with a member
of a crowd are dealt into blocks, and every two blocks are compared whole.
Members need no tree, as all their links are found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.hashing import mix
from cartlens.operators.components import connected_components
from cartlens.session import ensure_checkpoint_dir

MIN_COSINE = 0.9
TREES = 8
#: Share of a node's vectors that go to both sides.
SPILL = 0.12
#: Vectors of a leaf, about, and of the sample that the splits are taken from.
LEAF_ROWS = 800
SAMPLE_ROWS = 20_000
#: A vector linked with so many others, about, is the centre of a crowd; fewer than this many of the sample may be chance.
CROWD_ROWS = 200
CROWD_SAMPLE = 4
#: Vectors of a crowd's block, about; two blocks are compared at a time.
CROWD_BLOCK = 4000

_BLOCK = 1024


class Tree:
    """Random splits of a sample down to leaves; leaf numbers start at ``first_leaf``."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, first_leaf: int, rng: np.random.Generator):
        self.nodes: list[tuple] = []
        self.next_leaf = first_leaf
        self._grow(sample, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        direction = rng.normal(size=rows.shape[1])
        places = rows @ direction
        low, high = np.quantile(places, [0.5 - SPILL / 2, 0.5 + SPILL / 2]) if len(rows) else (0.0, 0.0)
        left, right = places <= high, places >= low
        if len(rows) <= max(leaf_rows, 2) or max(left.sum(), right.sum()) > 0.9 * len(rows):
            self.nodes[at] = (self.next_leaf,)
            self.next_leaf += 1
        else:
            self.nodes[at] = (direction, low, high, self._grow(rows[left], leaf_rows, rng), self._grow(rows[right], leaf_rows, rng))
        return at

    def place(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves and the positions of the rows in each."""
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            at, some = waiting.pop()
            if not len(some):
                continue
            node = self.nodes[at]
            if len(node) == 1:
                yield node[0], some
            else:
                places = rows[some] @ node[0]
                waiting += [(node[3], some[places <= node[2]]), (node[4], some[places >= node[1]])]


class Crowds:
    """Centres of large groups of near copies in a sample of ``n_vectors``; their pairs of blocks are numbered as leaves."""

    def __init__(self, sample: np.ndarray, n_vectors: int, min_cosine: float):
        self.min_cosine = min_cosine
        # Partners of a vector at the greatest angle from its centre are at twice that angle at most.
        self.reach = 2 * min_cosine**2 - 1 - 1e-9 if min_cosine > 0 else -1.1
        self.centres, self.leaves, self.next_leaf = np.zeros((0, sample.shape[1])), [], 0
        if n_vectors <= LEAF_ROWS:
            return
        share = len(sample) / n_vectors
        small, free, found = sample.astype(np.float32), np.ones(len(sample), bool), []
        links = self._links(small, small)
        while links[best := int(np.where(free, links, 0).argmax())] >= max(CROWD_ROWS * share, CROWD_SAMPLE) and free[best]:
            near = free & (small @ small[best] >= min_cosine)
            near[best] = True
            free &= ~near
            links -= self._links(small, small[near])
            found.append(best)
        self.centres = sample[found]
        for centre in self.centres:
            n_blocks = int(np.ceil((sample @ centre >= self.reach).sum() / share / CROWD_BLOCK))
            pairs = np.full((n_blocks, n_blocks), -1)
            some = np.triu_indices(n_blocks, min(n_blocks - 1, 1))
            pairs[some] = pairs.T[some] = self.next_leaf + np.arange(len(some[0]))
            self.next_leaf += len(some[0])
            self.leaves.append([row[row >= 0] for row in pairs])

    def _links(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many of the others each row is linked with."""
        parts = [(rows[k : k + _BLOCK] @ others.T >= self.min_cosine).sum(1) for k in range(0, len(rows), _BLOCK)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def place(self, ids: np.ndarray, rows: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """Leaves and the positions of the rows in each, and which rows are members of a crowd.

        Two crowds' members meet in the first of both, so a member goes to none after its own.
        """
        placed, member = [], np.zeros(len(rows), bool)
        hashes = mix(ids.astype(np.int64).view(np.uint64))
        for centre, leaves in zip(self.centres, self.leaves):
            cosines = rows @ centre
            block = (hashes % np.uint64(len(leaves))).astype(np.int64)
            here = ~member & (cosines >= self.reach)
            for k in np.unique(block[here]):
                some = np.flatnonzero(here & (block == k))
                placed += [(int(leaf), some) for leaf in leaves[k]]
            member |= cosines >= self.min_cosine
        return placed, member


def plant(sample: np.ndarray, n_vectors: float, next_leaf: int = 0) -> list[Tree]:
    """Trees whose leaves hold about LEAF_ROWS of ``n_vectors`` vectors, numbered from ``next_leaf``."""
    rng, trees = np.random.default_rng(0), []
    for _ in range(TREES):
        trees.append(Tree(sample, LEAF_ROWS * len(sample) / max(n_vectors, 1), next_leaf, rng))
        next_leaf = trees[-1].next_leaf
    return trees


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from 64-bit values as bytes."""
    rows = np.stack([np.frombuffer(v.as_py(), np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_in_leaf(rows: np.ndarray, copies: np.ndarray, met_before: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a leaf, the first row that links lead to, and how many vectors it links with anew.

    ``met_before`` has a column for every earlier leaf, set for the rows that
    were in it; pairs that met there aren't counted again.
    """
    n = len(rows)
    counts, roots = np.zeros(n, np.int64), np.arange(n)
    first_pass = True
    while True:
        lowest = roots.copy()
        for start in range(0, n, _BLOCK):
            part = slice(start, start + _BLOCK)
            linked = rows[part] @ rows.T >= min_cosine
            linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
            best = np.where(linked, roots, n).min(1)
            lowest[part] = np.minimum(lowest[part], best)
            np.minimum.at(lowest, roots[part], best)
            if first_pass:
                counts[part] = (linked & ~(met_before[part] @ met_before.T > 0)) @ copies
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        if (lowest == roots).all():
            return roots, counts
        roots, first_pass = lowest, False


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector that has an id.

    Vectors with a cosine of at least ``min_cosine`` are linked if they meet
    in a leaf or a crowd, which nearly all do; pairs below it never are.  ``n_links``
    counts the linked vectors, ``component_id`` is the smallest id that links
    lead to, and that vector is ``kept``.  Vectors that are null, zero or have
    null or non-finite values link with nothing.  All others must have the
    same length.  Other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.col(vector_column).cast("array<double>")
    proper = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.when(proper, values).alias("vector")).where("vec_id IS NOT NULL")

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v.as_py()).tobytes() if v.is_valid else None for v in batch.column("vector")]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    keyed = rows.mapInArrow(as_bytes, "vec_id long, vector binary").withColumn("same", F.md5("vector"))
    kinds = (
        keyed.where("vector IS NOT NULL")
        .groupBy("same")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    sample = kinds.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    sample, n_vectors = _unit(sample) if len(sample) else np.zeros((0, 1)), kinds.count()
    crowds = Crowds(sample, n_vectors, min_cosine)
    apart = sample[~crowds.place(np.arange(len(sample)), sample)[1]]
    trees = plant(apart, n_vectors * len(apart) / max(len(sample), 1), crowds.next_leaf)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column("vector")) if batch.num_rows else np.zeros((0, 1))
            leaves = [[] for _ in range(batch.num_rows)]
            placed, member = crowds.place(batch.column("vec_id").to_numpy(), unit)
            others = np.flatnonzero(~member)
            placed += [(leaf, others[some]) for tree in trees for leaf, some in tree.place(unit[others])]
            for leaf, some in placed:
                for k in some:
                    leaves[k].append(leaf)
            at = np.repeat(np.arange(batch.num_rows), [len(x) for x in leaves])
            own = pa.array([x for found in leaves for x in found], pa.int32())
            met = pa.array(leaves, pa.list_(pa.int32())).take(pa.array(at))
            some = batch.select(["vec_id", "copies", "vector"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([own, *some.columns, met], names=["leaf", "vec_id", "copies", "vector", "met"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, leaf = table.column("vec_id").to_numpy(), table.column("leaf")[0].as_py()
        met = table.column("met").combine_chunks()
        at, leaves = np.repeat(np.arange(len(ids)), np.diff(met.offsets)), met.values.to_numpy()
        before, column = np.unique(leaves[leaves < leaf], return_inverse=True)
        met_before = np.zeros((len(ids), len(before)), np.float32)
        met_before[at[leaves < leaf], column] = 1
        roots, counts = link_in_leaf(_unit(table.column("vector")), table.column("copies").to_numpy(), met_before, min_cosine)
        return pa.table({"vec_id": ids, "root": ids[roots], "links": counts}).filter(pa.array((ids != ids[roots]) | (counts > 0)))

    found = (
        kinds.mapInArrow(place, "leaf int, vec_id long, copies long, vector binary, met array<int>")
        .groupBy("leaf")
        .applyInArrow(compare, "vec_id long, root long, links long")
        .checkpoint()
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    results = (
        kinds.select("same", "vec_id", "copies")
        .join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "same",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        keyed.select("vec_id", "same")
        .join(results, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )

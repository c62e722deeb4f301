"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their projections on a random
direction; those near a border go to both sides. Borders keep clear of dense
groups, and a group too narrow for any border stays whole. Only vectors that
share a leaf are compared, by their exact cosine; a large leaf is compared in
parts by many tasks. A pair that shares several leaves counts in the first of
them, so tasks can add up each vector's links and never put out the pairs of a
dense group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import cut_lineage
from eventide.llm.components import connected_components, pair_parts, sides, slices, smallest_linked
from eventide.llm.vectors import all_finite, matrix

#: Vectors that the borders are fitted on, those wanted in a leaf, and the least of the sample for a border.
SAMPLE, LEAF, LEAST = 100_000, 500, 16
#: Vectors in each part of a leaf that is too large for one task.
PART = 5000
#: Trees, and how far vectors on both sides of a border reach, in standard deviations of the projection.
TREES, OVERLAP = 6, 0.1


def place_border(along: np.ndarray, reach: float) -> float:
    """The border that leaves the fewest pairs on its two sides; infinite, so that all stay together, if it spares too few."""
    along = np.sort(along)
    tried = along[np.linspace(0, len(along) - 1, 33).astype(int)[1:-1]]
    lower, upper = np.searchsorted(along, tried + reach, "right"), len(along) - np.searchsorted(along, tried - reach, "right")
    pairs = (lower / len(along)) ** 2 + (upper / len(along)) ** 2
    return tried[pairs.argmin()] if pairs.min() < 0.9 else np.inf


class Forest:
    """Directions by tree and level, and each node's border. Nodes are numbered 1, then 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, total: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        share = total / max(1, len(sample))
        # Some levels more than even splits need, as borders beside a dense group split unevenly.
        self.depth = 4 + math.ceil(math.log2(max(1, min(total / LEAF, len(sample) / LEAST)))) if total > LEAF else 0
        self.directions = rng.standard_normal((TREES, self.depth, sample.shape[1]))
        self.borders = [np.full(1 << self.depth, np.nan) for _ in range(TREES)]
        self.reach = np.zeros((TREES, self.depth))
        for tree, borders in enumerate(self.borders):
            members = {1: np.arange(len(sample))}
            for level in range(self.depth):
                along = sample @ self.directions[tree, level]
                self.reach[tree, level] = OVERLAP * along.std()
                split = {n: rows for n, rows in members.items() if len(rows) >= 2 * LEAST and len(rows) * share > LEAF}
                members = {}
                for node, rows in split.items():
                    borders[node] = place_border(along[rows], self.reach[tree, level])
                    lower = along[rows] <= borders[node]
                    members |= {2 * node: rows[lower], 2 * node + 1: rows[~lower]}
        held = [self.leaves(sample[start : start + 2000])[1] for start in range(0, len(sample), 2000)]
        leaves, sizes = np.unique(np.concatenate([np.zeros(0, int), *held]), return_counts=True)
        parts = np.ceil(sizes * share / PART).astype(int)
        self.large, self.cut = leaves[parts > 1], parts[parts > 1]

    def parts(self, leaves: np.ndarray) -> np.ndarray:
        """How many parts each leaf is compared in."""
        if not len(self.large):
            return np.ones(len(leaves), int)
        at = np.minimum(np.searchsorted(self.large, leaves), len(self.large) - 1)
        return np.where(self.large[at] == leaves, self.cut[at], 1)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that each vector is in, leaves numbered through all trees."""
        found = []
        for tree, borders in enumerate(self.borders):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), int)
            for level in range(self.depth):
                border = borders[nodes]
                over = (vectors @ self.directions[tree, level])[rows] - border
                ended, reach = np.isnan(border), self.reach[tree, level]
                found.append((rows[ended], nodes[ended] + (tree << 40)))
                lower, upper = ~ended & (over <= reach), ~ended & (over > -reach)
                rows, nodes = np.concatenate([rows[lower], rows[upper]]), np.concatenate([2 * nodes[lower], 2 * nodes[upper] + 1])
            found.append((rows, nodes + (tree << 40)))
        rows, leaves = (np.concatenate(x) for x in zip(*found, strict=True))
        return rows, leaves


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # first, so that squares neither vanish nor overflow
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_in_leaf(leaf: int, side: np.ndarray, ids: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, leaves: list[np.ndarray], least: float):
    """(id, links counted here, smallest id of its group here) of the rows that link with another across the sides."""
    order = np.argsort(ids)
    side, ids, sizes, x = side[order], ids[order], sizes[order], unit(vectors[order])

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (x[a] @ x[b].T >= least) & (a[:, None] != b)

    some, (a, b) = np.zeros(len(ids), bool), sides(side)
    for rows in slices(a, b):
        found = near(rows, b)
        some[rows] |= found.any(1)
        some[b] |= found.any(0)
    kept = np.flatnonzero(some)
    side, ids, sizes, x = side[kept], ids[kept], sizes[kept], x[kept]
    if not len(ids):
        return ids, ids, ids
    before = [own[own < leaf] for own in (leaves[i] for i in order[kept])]
    known, column = np.unique(np.concatenate(before), return_inverse=True)
    earlier = np.zeros((len(ids), len(known)), "f4")
    earlier[np.repeat(np.arange(len(ids)), [len(own) for own in before]), column] = 1
    links, (a, b) = np.zeros(len(ids), "i8"), sides(side)
    for rows in slices(a, b):
        new = near(rows, b) & (earlier[rows] @ earlier[b].T == 0)
        links[rows] += new @ sizes[b]
        if side.any():
            links[b] += sizes[rows] @ new
    return ids, links, ids[smallest_linked(near, side)]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` of every vector, linked where the cosine is at least ``least``.

    Pairs that share no leaf of any tree are missed; none below ``least`` is
    linked. Equal vectors are compared as one and all link with each other.
    Vectors that are null or zero, or hold null or non-finite components, link
    with nothing. Ids are whole numbers; repeated rows stay repeated.
    """
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].alias("vector"))
    usable = rows.where(all_finite("vector") & F.exists("vector", lambda x: x != 0))
    distinct = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("size")))
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    fitted = matrix(sample)
    forest = distinct.sparkSession.sparkContext.broadcast(Forest(unit(fitted) if len(fitted) else np.zeros((0, 1)), total))

    def deal(batches):
        width = forest.value.directions.shape[2]
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                at, leaf = forest.value.leaves(unit(matrix(part["vector"].to_pylist(), width))[:, :width])
                order = np.lexsort((leaf, at))
                at, leaf = at[order], leaf[order]
                own = np.split(leaf, np.flatnonzero(np.diff(at)) + 1)
                row, low, high, side = pair_parts(part["id"].to_numpy()[at], forest.value.parts(leaf))
                for some in np.split(np.arange(len(row)), range(20_000, len(row), 20_000)):
                    of = at[row[some]]
                    members = part.take(pa.array(of))
                    yield pa.RecordBatch.from_arrays([*(pa.array(c[some]) for c in (leaf[row], low, high, side)), *members.columns,
                                                      pa.array([own[i] for i in of], pa.list_(pa.int64()))],
                                                     ["leaf", "low", "high", "side", *members.schema.names, "leaves"])

    def compare(table: pa.Table) -> pa.Table:
        found = links_in_leaf(table["leaf"][0].as_py(), table["side"].to_numpy(), table["id"].to_numpy(), table["size"].to_numpy(),
                              matrix(table["vector"].to_pylist()), [np.array(x) for x in table["leaves"].to_pylist()], least)
        return pa.table(dict(zip(("id", "links", "first"), found, strict=True)))

    kind = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.select("id", "size", "vector").mapInArrow(
        deal, f"leaf bigint, low bigint, high bigint, side bigint, id bigint, size bigint, vector {kind}, leaves array<bigint>")
    found = cut_lineage(dealt.groupBy("leaf", "low", "high").applyInArrow(compare, "id bigint, links bigint, first bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "first")).withColumnRenamed("node", "id")
    classes = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         (F.col("id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings are nearly the same?"""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))

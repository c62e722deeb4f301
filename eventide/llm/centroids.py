"""Centroid clustering of embeddings, with zone maps that spare most comparisons.

Vectors are ordered along a Hilbert curve and cut into blocks, so that a block's
vectors lie close together. Each block keeps its smallest and largest component
in every dimension. That box bounds the distance of all its vectors to a
centroid, from below and above; centroids that are farther at best than another
one is at worst are left out, and the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import cut_lineage
from eventide.llm.vectors import all_finite

#: Vectors in a block, and vectors whose spread sets the cells of the curve.
BLOCK, SAMPLE = 1024, 1000
#: Directions that the curve runs through, and bits of a vector's cell in each of them.
DIRECTIONS, BITS = 8, 7


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells, given as one row of whole numbers under ``2^bits`` each.

    Neighbours on the curve are neighbours in space. Each bit tells in which
    half of the cube a cell lies, which turns and mirrors the curve inside that
    half; undoing this from the top bit down leaves the position's bits.
    """
    x = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    position = np.zeros(len(cells), "i8")
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            position = position << 1 | axis >> bit & 1
    return position


class Curve:
    """Places vectors on a curve through a few random directions, scaled to the spread of a sample."""

    def __init__(self, sample: np.ndarray):
        rng = np.random.default_rng(0)
        self.directions = np.linalg.qr(rng.normal(size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))))[0]
        self.low, high = np.quantile(sample @ self.directions, [0.01, 0.99], axis=0)
        self.step = np.maximum(high - self.low, 1e-9) / 2**BITS

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.clip((vectors @ self.directions - self.low) / self.step, 0, 2**BITS - 1).astype("i8")
        return hilbert_positions(cells, BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box from ``low`` to ``high``."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones the first."""
    possible = candidates(low, high, centroids)
    distances = np.empty((len(possible), len(vectors)), "i8")
    for row, c in zip(distances, centroids[possible], strict=True):
        apart = vectors - c
        np.einsum("ij,ij->i", apart, apart, out=row)
    best = distances.argmin(0)
    return possible[best], distances[best, np.arange(len(vectors))]


def zone_maps(vectors: DataFrame, curve: Curve, width: int, scale: int) -> DataFrame:
    """``ids, numbers, low, high``: blocks of neighbours on the curve, with their boxes. Takes ``id, vector``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.floor(batch["vector"].flatten().to_numpy().astype("f8").reshape(-1, width) * scale)
            packed = pa.array([row.tobytes() for row in numbers.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed, pa.array(curve.positions(numbers))], ["id", "numbers", "position"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            numbers = np.frombuffer(b"".join(batch["numbers"].to_pylist()), "<i4").reshape(-1, width)
            boxes = [pa.array([x.tobytes()], pa.binary()) for x in (numbers, numbers.min(0), numbers.max(0))]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["id"]), *boxes], ["ids", "numbers", "low", "high"])

    placed = vectors.mapInArrow(place, "id bigint, numbers binary, position bigint")
    # Equal vectors share a position; their ids spread them over the tasks.
    ordered = placed.repartitionByRange("position", F.xxhash64("id")).sortWithinPartitions("position")
    return cut_lineage(ordered.select("id", "numbers").mapInArrow(pack, "ids array<bigint>, numbers binary, low binary, high binary"))


def blocks_of(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(vectors, low, high) of each block in a batch."""
    for row in zip(*(batch[c].to_pylist() for c in ("numbers", "low", "high")), strict=True):
        numbers, low, high = (np.frombuffer(x, "<i4").astype("i8") for x in row)
        yield numbers.reshape(-1, width), low, high


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: each the mean of its vectors, rounded down; those without vectors stay."""
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), "i8")
        for batch in batches:
            for vectors, low, high in blocks_of(batch, width):
                cluster, _ = nearest(vectors, low, high, centroids)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=len(counts))
        cluster, axis = np.indices(sums.shape)
        columns = [cluster.ravel(), axis.ravel(), sums.ravel(), counts.repeat(width)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "axis", "total", "n"])

    totals = blocks.select("numbers", "low", "high").mapInArrow(add_up, "cluster bigint, axis bigint, total bigint, n bigint")
    after = centroids.copy()
    for r in totals.groupBy("cluster", "axis").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        after[r.cluster, r.axis] = int(r.total) // r.n
    return after


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector, by k-means in whole numbers.

    Components are multiplied by ``scale`` and rounded down. The first centroids
    are the ``k`` vectors whose ``seed:id`` has the smallest SHA-256; after
    ``rounds`` moves to the mean of their vectors, rounded down, each vector gets
    the nearest one, of equally near ones that with the smaller number.
    ``distance`` is squared, inertia its sum over the cluster and over all.

    Vectors that are null, have another width than ``width``, or hold a null or
    non-finite component take no part. Nor do those whose components are so
    large (over 2 million at 64 dimensions) that distances wouldn't fit in 64
    bits. Sums beyond 64 bits stay at the limit. Repeated rows count as often as
    they stand there. With fewer than ``k`` vectors there are fewer clusters.
    """
    reach = 2 ** min(30, int((62 - np.log2(width)) / 2)) / scale
    usable = (F.size("vector") == width) & all_finite("vector") & F.forall("vector", lambda x: F.abs(x) < reach)
    kept = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].alias("vector")).where(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = np.array([r.vector for r in kept.orderBy(order, "vector").limit(max(k, SAMPLE)).collect()], "f8").reshape(-1, width)
    numbers = np.floor(first * scale)
    spark = vectors.sparkSession
    centroids = numbers[:k].astype("i8")
    blocks = zone_maps(kept, Curve(numbers if len(numbers) else np.zeros((1, width))), width, scale)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, (block, low, high) in zip(batch["ids"], blocks_of(batch, width), strict=True):
                cluster, distance = nearest(block, low, high, centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype("i4")), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = cut_lineage(blocks.mapInArrow(assign, "id bigint, cluster int, distance bigint"))
    sums = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    most = 2**63 - 1
    known = [(i, min(most, inertia), min(most, sum(sums.values())), sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, inertia in sums.items()]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Which of 16 clusters does each embedding belong to, and how tight are they?"""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))

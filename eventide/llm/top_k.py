"""Exact top-k search by inner product with the threshold algorithm.

Every shard of candidates keeps a list for each dimension, sorted by that
component. A query reads its lists side by side, from the end that serves it
best, and scores what it meets. Unread rows can't score more than the places
reached add up to; once that is below the k-th result, the search stops.
Blocks of queries meet shards of candidates, so no task holds all of either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.vectors import all_finite, matrix

#: Candidates in a shard, queries in a block, and places that a query first reads of each list.
SHARD, BLOCK, FIRST = 4000, 1000, 16


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


class SortedLists:
    """The candidates of a shard, by each of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.scored = 0

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own``; equal scores go to smaller ids."""
        n, seen = len(self.ids), self.ids == own
        up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        ids, scores = self.ids[:0], (self.vectors[:0] @ query)
        read, upto = 0, min(FIRST, n)
        while True:
            met = np.zeros(n, bool)
            met[self.order[read:upto, up]] = True
            met[self.order[n - upto : n - read, down]] = True
            if upto == n:
                met[:] = True  # also if the query is zero and reads no list
            new = np.flatnonzero(met & ~seen)
            seen |= met
            self.scored += len(new)
            ids, scores = np.append(ids, self.ids[new]), np.append(scores, self.vectors[new] @ query)
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if upto == n:
                return ids, scores
            bound = query[up] @ self.vectors[self.order[upto - 1, up], up] + query[down] @ self.vectors[self.order[n - upto, down], down]
            if len(ids) == k and scores[-1] > bound:
                return ids, scores
            read, upto = upto, min(2 * upto, n)


def search(candidates: tuple[np.ndarray, np.ndarray], queries: tuple[np.ndarray, np.ndarray], k: int) -> tuple[list, list, list]:
    """(query, candidate, score) of the k best candidates of each query."""
    (ids, vectors), (query_ids, query_vectors) = candidates, queries
    largest = np.abs(vectors).max(initial=0) * np.abs(query_vectors).max(initial=0) * vectors.shape[1]
    if largest >= 2**53:  # doubles would round: count in Python's whole numbers
        vectors, query_vectors = (np.vectorize(int, otypes=[object])(x) for x in (vectors, query_vectors))
    lists, out = SortedLists(ids, vectors), ([], [], [])
    for own, query in zip(query_ids.tolist(), query_vectors, strict=True):
        found, scores = lists.best(query, own, k)
        out[0].extend([own] * len(found))
        out[1].extend(found.tolist())
        out[2].extend(max(-(2**63), min(2**63 - 1, int(s))) for s in scores)
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the k candidates with the highest inner product for each query, exactly.

    Components are multiplied by ``scale`` and rounded down first. A query's
    own rows are no candidates; equal scores go to smaller ids. A repeated query
    is searched once (of different vectors with one id, the smallest); repeated
    candidates count as often as they stand there. Vectors that are
    null or hold null or non-finite components take no part; shorter vectors
    count as ending in zeros. Scores beyond 64 bits stay at the limit.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(df[id_col].cast("bigint").alias("id"), df[vector_col].alias("vector")).where(all_finite("vector"))

    shards = max(1, math.ceil(vectors.count() / SHARD))
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    numbered = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>")))
    left = numbered(usable(vectors), "shard", shards, "block", blocks).groupBy("shard", "block")
    right = numbered(asked, "block", blocks, "shard", shards).groupBy("shard", "block")

    def meet(candidates: pa.Table, seeking: pa.Table) -> pa.Table:
        rows = candidates["vector"].to_pylist() + seeking["vector"].to_pylist()
        numbers, n = whole_numbers(matrix(rows), scale), candidates.num_rows
        out = search((candidates["id"].to_numpy(), numbers[:n]), (seeking["id"].to_numpy(), numbers[n:]), k) if rows else ([], [], [])
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.int64())})

    found = left.cogroup(right).applyInArrow(meet, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth embedding, which ten others have the highest inner product?"""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))

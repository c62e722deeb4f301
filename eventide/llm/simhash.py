"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A tree splits fingerprints by their Hamming distance from a vantage point.
Those beyond the border by no more than the linking distance also go to the
inner side: the triangle inequality then puts every pair of linked
fingerprints on one side together, so no link is lost. Upper splits, fitted on
a sample, deal fingerprints out to shards; tasks go on splitting their shards.
A dense group that no border divides is cut into parts, and each two parts are
compared by a task of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import cut_lineage, map_column, noted, without
from eventide.llm.components import connected_components, pair_parts, smallest_linked

#: Fingerprints that the upper splits are fitted on, and those wanted in a shard and in a leaf.
SAMPLE, SHARD, LEAF = 50_000, 30_000, 1000


def fingerprint(text: str, shingle: int) -> int:
    """The majority, bit by bit, of the hashes of a text's word shingles."""
    words = text.encode().lower().split()  # of bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, int)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=int)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def distances(prints: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def split(prints: np.ndarray, bits: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and border, of a few tried, that leave the fewest pairs on the two sides."""
    best = None
    for point in rng.choice(prints, 6):
        at_most = np.cumsum(np.bincount(distances(prints, point), minlength=65)).astype(float)
        inner, outer = np.append(at_most, [at_most[-1]] * bits)[bits : 65 + bits], at_most[-1] - at_most
        border = int(np.argmin(inner**2 + outer**2))
        cost = inner[border] ** 2 + outer[border] ** 2
        if outer[border] and (best is None or cost < best[0]):
            best = cost, point, border
    return best[1:] if best and best[0] < 0.9 * len(prints) ** 2 else None


class Tree:
    """Splits down to about ``size`` fingerprints; ``share``: how many each one of a sample stands for."""

    def __init__(self, prints: np.ndarray, bits: int, size: int, rng: np.random.Generator, share: float = 1.0):
        self.bits = bits
        self.at = split(prints, bits, rng) if len(prints) * share > size and len(prints) > 16 else None
        self.parts = 1 if self.at else max(1, math.ceil(len(prints) * share / size))
        if self.at:
            inner, outer = self.sides(prints)
            self.inner = Tree(prints[inner], bits, size, rng, share)
            self.outer = Tree(prints[outer], bits, size, rng, share)

    def sides(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = distances(prints, self.at[0])
        return np.flatnonzero(far <= self.at[1] + self.bits), np.flatnonzero(far > self.at[1])

    def leaves(self, prints: np.ndarray, rows: np.ndarray, path: int = 1):
        """(leaf, how many parts it is compared in, rows) for all leaves with rows; a row may be in several."""
        if self.at is None:
            if len(rows):
                yield path, self.parts, rows
            return
        inner, outer = self.sides(prints[rows])
        yield from self.inner.leaves(prints, rows[inner], 2 * path)
        yield from self.outer.leaves(prints, rows[outer], 2 * path + 1)


def linked_in_shard(ids: np.ndarray, prints: np.ndarray, bits: int, side: np.ndarray | None = None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all fingerprints which belong together, or those that do across the sides: at most one for each in a leaf."""
    side = np.zeros(len(ids), int) if side is None else side
    ends: tuple[list, list] = ([ids[:0]], [ids[:0]])
    tree = Tree(prints, bits, LEAF, np.random.default_rng(len(prints)))
    for _, _, rows in tree.leaves(prints, np.arange(len(prints))):
        x, of = prints[rows], side[rows]
        first = smallest_linked(lambda a, b, x=x: distances(x[a, None], x[b]) <= bits, of)
        linked = np.flatnonzero(first != np.arange(len(rows)))
        ends[0].append(ids[rows[linked]])
        ends[1].append(ids[rows[first[linked]]])
    return ends


def link_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``a, b`` that connect all of ``id, print`` whose distinct prints differ in at most ``bits`` bits."""
    total = prints.count()
    sample = prints.select("print").orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"].to_numpy("i8").view("u8")
    upper = Tree(sample, bits, SHARD, np.random.default_rng(0), total / max(1, len(sample)))

    def deal(batches):
        for batch in batches:
            values = batch.column(1).to_numpy().view("u8")
            for leaf, parts, rows in upper.leaves(values, np.arange(len(values))):
                row, low, high, side = pair_parts(values[rows], parts)
                part = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), leaf)), *map(pa.array, (low, high, side)), *part.columns],
                                                 ["shard", "low", "high", "side", "id", "print"])

    def link(table: pa.Table) -> pa.Table:
        a, b = map(np.concatenate, linked_in_shard(table["id"].to_numpy(), table["print"].to_numpy().view("u8"), bits, table["side"].to_numpy()))
        return pa.table({"a": a, "b": b})

    dealt = prints.select("id", "print").mapInArrow(deal, "shard bigint, low bigint, high bigint, side bigint, id bigint, print bigint")
    return dealt.groupBy("shard", "low", "high").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` of every whole text.

    Texts link if their fingerprints differ in at most ``bits`` bits; the
    component is the smallest id reachable. Null and empty texts have the
    fingerprint 0 and link like any other. Repeated rows stay repeated. Ids
    are whole numbers.
    """
    def make():
        return lambda texts: {"print": [fingerprint(t or "", shingle) for t in texts]}

    prints = cut_lineage(map_column(docs, id_col, text_col, "print bigint", make))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min(id_col).cast("bigint").alias("id")))
    components = connected_components(link_fingerprints(distinct, bits)).withColumnRenamed("node", "id")
    of_print = distinct.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_print, "print").select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are nearly the same?"""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Of equal rows one stays."""
    groups = cut_lineage(near_duplicates(docs))
    repeated = groups.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = without(docs, groups.where("component_id <> doc_id").select("doc_id").union(repeated))
    return others.unionByName(docs.join(noted(repeated), "doc_id", "left_semi").distinct())

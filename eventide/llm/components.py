"""Connected components: in numpy for rows that are compared in one task, in Spark for links between all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import cut_lineage

#: Pairs of rows compared at once.
PAIRS = 2_500_000


def pair_parts(ids: np.ndarray, parts: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, low part, high part, side) of every comparison that the rows take part in.

    A set too large for one task is cut into parts by a hash of the ids, and
    each two parts meet in a task of their own. ``parts``: how many parts the
    set of each row has. ``side`` is 0 where a part is compared with itself,
    else 1 for rows of the low part and 2 for those of the high one.
    """
    parts = np.broadcast_to(parts, len(ids))
    row = np.repeat(np.arange(len(ids)), parts)
    own = ((ids.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype("i8") % parts)[row]
    other = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    return row, np.minimum(own, other), np.maximum(own, other), np.sign(other - own) % 3


def sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows to compare, and those to compare them with: all with all, or side 1 with side 2."""
    return (np.flatnonzero(side == 1), np.flatnonzero(side == 2)) if side.any() else (np.arange(len(side)),) * 2


def slices(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Rows ``a``, so many at a time that comparing them with all of ``b`` needs little memory."""
    step = max(1, PAIRS // max(1, len(b)))
    return (a[start : start + step] for start in range(0, len(a), step))


def smallest_linked(near: Callable[[np.ndarray, np.ndarray], np.ndarray], side: np.ndarray) -> np.ndarray:
    """For each row, the first row that links between the sides lead to.

    ``near(a, b)`` tells which of the rows ``a`` link with which of ``b``. It
    may be asked again, so all links of a dense group need never be held at once.
    """
    n = len(side)
    first, (a, b) = np.arange(n), sides(side)
    while True:
        before = first.copy()
        for rows in slices(a, b):
            links = near(rows, b)
            first[rows] = np.minimum(first[rows], np.where(links, first[b], n).min(1, initial=n))
            first[b] = np.minimum(first[b], np.where(links, first[rows, None], n).min(0, initial=n))
        first = first[first]
        if (first == before).all():
            return first


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that can be reached, for every node that has a link.

    ``links`` holds pairs of numbers in its first two columns. Alternating
    large and small stars move each node's links to its smallest neighbour
    until every component is a star; a round only adds up and joins, so a node
    with very many links is spread like any other. Links of a node with itself
    and repeated links don't matter; null ends are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return stars.withColumnRenamed("to", "component").unionByName(
                stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = state
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("to", "node")).alias("node"), F.col("least").alias("to"))
        stars = cut_lineage(small.where("node <> to").distinct())

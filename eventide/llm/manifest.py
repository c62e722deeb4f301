"""Merkle manifest of a dataset: one root digest for all rows, and for each row the digests that prove its place below it.

The rows of each group (a language, say) form a tree in the order of their ids,
and the roots of the groups form one more. A row's place is looked up instead
of sorted for: ids are marked in bitmaps, one for each block of ids, and a place
is the number of marks before it. Places then deal the digests into arrays of
equal width, each of which a task reduces by several levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.batches import cut_lineage

#: Levels that one array of digests is reduced by; it has 2^LEVELS slots.
LEVELS = 10
#: Ids that differ in so many low bits share a bitmap.
BLOCK_BITS = 15
#: Bits of a block's number that each level of the directory of bitmaps tells apart.
DIRECTORY_BITS = 17

PROOF = "array<struct<left: string, right: string>>"


def digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of a row's values: each is ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the row up to the root, left before right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda p: F.concat(p["left"], p["right"]))), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to; it differs from the dataset's if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def directory(leaves: DataFrame) -> DataFrame:
    """``tree, block, bits, crowded, start, size``: the bitmap of each block of ids, and the places before it in its tree.

    ``crowded`` blocks hold an id more than once. Blocks are added up in
    parents, and these again, so no running sum covers more than 2^17 of them.
    """
    blocks = cut_lineage(leaves.groupBy("tree", "block").agg(
        F.bitmap_construct_agg(F.coalesce(F.col("id"), F.lit(0)).bitwiseAND(2**BLOCK_BITS - 1)).alias("bits"), F.count("*").alias("n")))
    level = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.shiftright("block", DIRECTORY_BITS * i).alias("key"),
                                         F.shiftright("block", DIRECTORY_BITS * (i + 1)).alias("parent")) for i in range(3)]))
    entries = blocks.select("tree", "block", "n", level.alias("at")).select("tree", "block", "n", "at.*")
    earlier = Window.partitionBy("tree", "level", "parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    before = entries.groupBy("tree", "level", "parent", "key").agg(F.sum("n").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts = entries.drop("n").join(before, ["tree", "level", "parent", "key"]).groupBy("tree", "block").agg(F.sum("before").alias("start"))
    sizes = blocks.groupBy("tree").agg(F.sum("n").alias("size"))
    return blocks.join(starts, ["tree", "block"]).join(sizes, "tree").select(
        "tree", "block", "bits", (F.col("n") > F.bitmap_count("bits")).alias("crowded"), "start", "size")


def with_places(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """``tree, size, place, node, row``: each leaf with its place in its tree, from 0.

    A place is the number of marks before the id in its bitmap, and before the
    bitmap in its tree. Only rows of blocks with repeated ids are put in order.
    """
    found = leaves.join(blocks, ["tree", "block"]).withColumn("bit", F.coalesce(F.col("id"), F.lit(0)).bitwiseAND(2**BLOCK_BITS - 1).cast("int"))
    in_byte = F.expr("bit_count(cast(conv(hex(substring(bits, bit div 8 + 1, 1)), 16, 10) as int) & (shiftleft(1, bit & 7) - 1))")
    rank = F.expr("bitmap_count(substring(bits, 1, cast(bit div 8 as int)))") + in_byte
    in_order = F.row_number().over(Window.partitionBy("tree", "block").orderBy("id", "node")) - 1
    placed = found.where("not crowded").withColumn("place", F.col("start") + rank).unionByName(
        found.where("crowded").withColumn("place", F.col("start") + in_order))
    return placed.select("tree", "size", "place", "node", "row")


def reduce_slots(places: pa.Array, nodes: pa.Array, size: int) -> tuple[np.ndarray, list[list[str]]]:
    """Slots of an array's nodes, and its levels: the nodes in order, then the digests of each two neighbours, and so on."""
    slots = places.to_numpy(zero_copy_only=False) & (2**LEVELS - 1)
    level = np.empty(len(slots), object)
    level[slots] = nodes.to_pylist()
    levels = [level.tolist()]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        level = levels[-1]
        levels.append([sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)])
    return slots, levels


def build(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of each round, from the nodes upwards, and the last node of each tree. ``largest``: nodes of the largest tree."""
    rounds = []
    while True:
        slot = F.shiftright("place", LEVELS).alias("slot")
        arrays = cut_lineage(nodes.groupBy("tree", "size", slot).agg(F.collect_list(F.struct("place", "node", "row")).alias("nodes")))
        rounds.append(arrays)

        def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tops = [reduce_slots(n.values.field("place"), n.values.field("node"), size)[1][-1][0]
                        for n, size in zip(batch["nodes"], batch["size"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch["tree"], batch["size"], batch["slot"], pa.array(tops, pa.string())], ["tree", "size", "place", "node"])

        tops = arrays.select("tree", "size", "slot", F.transform("nodes", lambda n: F.struct(n["place"], n["node"])).alias("nodes")).mapInArrow(
            top, "tree string, size bigint, place bigint, node string")
        if largest <= 2**LEVELS:
            return rounds, cut_lineage(tops)
        largest = -(-largest // 2**LEVELS)
        nodes = tops.select("tree", F.ceil(F.col("size") / 2**LEVELS).alias("size"), "place", "node", F.struct("tree", F.col("place").alias("slot")).alias("row"))


def spread(arrays: DataFrame, above: DataFrame) -> DataFrame:
    """``row, proof, roots`` of every node in ``arrays``. ``above``: ``tree, slot, proof, roots`` of each array's last node."""
    joined = arrays.join(above, ["tree", "slot"]).select("size", "nodes", "proof", "roots")
    row = joined.schema["nodes"].dataType.elementType["row"]
    schema = StructType([row, joined.schema["proof"], joined.schema["roots"]])
    types = to_arrow_schema(schema).types

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes, n = batch["nodes"][i].values, len(batch["nodes"][i])
                slots, levels = reduce_slots(nodes.field("place"), nodes.field("node"), batch["size"][i].as_py())
                left, right = [], []
                for depth, level in enumerate(levels[:-1]):
                    own, none, texts = slots >> depth, len(level), pa.array([*level, ""])
                    left.append(texts.take(pa.array(np.where(own & 1, own - 1, none))))
                    right.append(texts.take(pa.array(np.where((own & 1) | (own + 1 >= none), none, own + 1))))
                for step in batch["proof"][i].as_py():
                    left.append(pa.repeat(step["left"], n))
                    right.append(pa.repeat(step["right"], n))
                steps = len(left)
                by_node = pa.array(np.arange(steps * n).reshape(steps, n).T.ravel())
                sides = [pa.concat_arrays([pa.array([], pa.string()), *side]).take(by_node) for side in (left, right)]
                proof = pa.ListArray.from_arrays(np.arange(n + 1, dtype="i4") * steps, pa.StructArray.from_arrays(sides, ["left", "right"]))
                roots = batch["roots"].take(pa.array(np.full(n, i)))
                yield pa.RecordBatch.from_arrays([a.cast(t) for a, t in zip((nodes.field("row"), proof, roots), types, strict=True)], schema.names)

    return joined.mapInArrow(extend, schema)


def with_proofs(rows: DataFrame, group_col: str = "lang", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """``rows`` as the struct ``row``, with ``subroot`` of their group, ``root`` of all, and ``proof``.

    ``leaf_col`` holds each row's digest (see :func:`digest`). In a group, rows
    ascend by id, a null id first; rows with the same id ascend by digest. Every
    two neighbours become the digest of their own two, an odd last one that of
    itself, until one is left: the subroot. Subroots, by the bytes of the
    group's name and that of the null group first, lead to the root in the same
    way. ``proof`` lists, level by level, the digests to the left and right of
    the node on the row's way up; both are empty where it stands alone. Ids are
    whole numbers, meant to be unique: the repeated ones of a block are sorted
    in one task. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), rows[group_col].cast("string")), F.lit(""))
    block = F.coalesce(F.shiftright(rows[id_col].cast("bigint"), BLOCK_BITS) + 2 ** (63 - BLOCK_BITS), F.lit(0)).alias("block")
    leaves = cut_lineage(rows.select(tree.alias("tree"), block, rows[id_col].cast("bigint").alias("id"), rows[leaf_col].alias("node"), F.struct("*").alias("row")))
    blocks = cut_lineage(directory(leaves))
    largest, trees = blocks.agg(F.coalesce(F.max("size"), F.lit(0)), F.count_distinct("tree")).first()
    lower, subroots = build(with_places(leaves, blocks), largest)
    numbered = subroots.select(
        F.lit("").alias("tree"), F.lit(trees).cast("bigint").alias("size"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("bigint").alias("place"),
        "node", F.struct("tree", F.lit(0).cast("bigint").alias("slot"), F.col("node").alias("subroot")).alias("row"))
    upper, root = build(numbered, trees)
    above = root.select("tree", F.col("place").alias("slot"), F.array().cast(PROOF).alias("proof"), F.struct(F.col("node").alias("root")).alias("roots"))
    for arrays in reversed(upper):
        above = spread(arrays, above).select("row.*", "proof", "roots")
    above = above.select("tree", "slot", "proof", F.struct("subroot", "roots.root").alias("roots"))
    for arrays in reversed(lower[1:]):
        above = spread(arrays, above).select("row.*", "proof", "roots")
    return spread(lower[0], above).select("row", "roots.*", "proof")

"""Packs documents into training sequences of a fixed number of tokens.

Each task runs a bounded-space online best-fit over its documents while it
encodes them. Texts are never shuffled. What is left in open sequences at the
end of the tasks is small; it is brought together from 64 tasks at a time and
packed once more, longest pieces first.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.batches import ROWS, cut_lineage
from eventide.llm.tokens import byte_bpe

#: Tasks whose leftovers are packed together.
TASKS_TOGETHER = 64

PLACED = "piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, sequence_id bigint, offset bigint, full boolean"


class OpenBins:
    """At most ``most`` open bins; bit ``f`` of ``free`` is set while some bin has ``f`` tokens free."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free, self.count = 0, 0
        self.by_free: dict[int, list[list]] = defaultdict(list)

    def take(self, free: int) -> list:
        bins = self.by_free[free]
        taken = bins.pop()
        self.count -= 1
        if not bins:
            self.free ^= 1 << free
        return taken

    def add(self, item, length: int) -> list[list]:
        """Puts the item where the least room stays; returns the bins that this closes."""
        closed = []
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self.take(free)
        else:
            if self.count == self.most:
                closed.append(self.take((self.free & -self.free).bit_length() - 1))
            free, chosen = self.capacity, []
        chosen.append((item, self.capacity - free))
        if free == length:
            closed.append(chosen)
        else:
            self.by_free[free - length].append(chosen)
            self.free |= 1 << (free - length)
            self.count += 1
        return closed

    def rest(self) -> list[list]:
        return [b for bins in self.by_free.values() for b in bins]


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after a first piece with what is over."""
    first = n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def placed(bins: OpenBins, items, names: list[str], schema: pa.Schema, phase: int, last: bool):
    """Record batches of the items with their places. ``items``: (row, length) pairs, a list for each batch."""
    number = (phase << 60) + (TaskContext.get().partitionId() << 32)

    def rows(closed: list[list], full: bool) -> pa.RecordBatch:
        nonlocal number
        out = []
        for members in closed:
            out += [(*row, number, offset, full) for row, offset in members]
            number += 1
        columns = zip(*out, strict=True) if out else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], names)

    for batch in items:
        yield rows([b for row, length in batch for b in bins.add(row, length)], True)
    yield rows(bins.rest(), last)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 0, open_bins: int = 128, with_ids: bool = False) -> DataFrame:
    """Places every document, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents over ``capacity`` tokens are cut. One row per piece:
    ``id_col, piece, start, length, ids_crc32, sequence_id, offset``; with
    ``with_ids`` also ``ids``, the piece's tokens as little-endian 32-bit
    numbers. Null and empty texts are a single ``end_id``; repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = StructType([*docs.select(docs[id_col]).schema.fields, *StructType.fromDDL(PLACED).fields])
    arrow, names = to_arrow_schema(schema), schema.names

    def encoded(batch: pa.RecordBatch):
        bpe = byte_bpe(tokenizer)
        for start in range(0, batch.num_rows, ROWS):
            items = []
            for key, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS).columns), strict=True):
                ids = bpe.encode(text or "").tobytes() + end_id.to_bytes(4, "little")
                for piece, (begin, length) in enumerate(cut(len(ids) // 4, capacity)):
                    part = ids[4 * begin : 4 * (begin + length)]
                    items.append(((key, piece, begin, length, zlib.crc32(part), part if with_ids else None), length))
            yield items

    def first(batches):
        yield from placed(OpenBins(capacity, open_bins), (x for b in batches for x in encoded(b)), names, arrow, 0, False)

    def second(batches):
        items = ([(row[:6], row[3]) for row in zip(*(c.to_pylist() for c in b.columns), strict=True)] for b in batches)
        yield from placed(OpenBins(capacity, open_bins), items, names, arrow, 1, True)

    once = cut_lineage(source.mapInArrow(first, schema))
    tasks = F.shiftright("sequence_id", 32) / TASKS_TOGETHER
    left = once.where("not full").repartition(tasks.cast("long")).sortWithinPartitions(F.desc("length"), id_col, "piece")
    return once.where("full").unionByName(left.mapInArrow(second, schema)).drop("full", *([] if with_ids else ["ids"]))


def pack_for_training(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of the documents in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where does each document go when the corpus is packed into sequences of 2048 tokens?"""
    return pack_for_training(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)

"""Counts SentencePiece tokens by looking up the lengths of words.

A first pass gathers the corpus's frequent words: each task keeps a short list,
and only these lists are added up, never the words of the texts. The table of
their lengths is broadcast. In the second pass each worker looks words up
there, then in a cache of rarer words, and encodes what neither holds.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import ROWS, cut_lineage, map_column

#: A word is frequent if it is at least one in so many; so there are no more than so many.
FREQUENT = 8192
#: Rarer words that a worker remembers, and the longest word kept.
CACHED, LONGEST = 400_000, 64

STRETCHES = re.compile(r"\n[^ \n]*| *[^ \n]+| +")


def words(text: str) -> list[str]:
    """The stretches of a text that are encoded apart, each without one leading space.

    No token holds a line break or a space behind a visible character, so
    tokens never reach over these borders. The model writes spaces as ``▁``, so
    that character counts as one.
    """
    if not text:
        return []
    text = text.replace("▁", " ")
    parts = text.replace("\n", " \n").split(" ")
    if "" not in parts:
        return parts
    return [s if s[0] == "\n" else s[1:] for s in STRETCHES.findall(" " + text)]


@lru_cache(maxsize=2)
def model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model of a file, loaded once per Python worker."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if "\n" in piece or "▁" in piece.lstrip("▁"):
            raise ValueError(f"{path}: the piece {piece!r} reaches over the end of a word")
    return pieces


class Lengths(dict):
    """Tokens by word: frequent words for good, others until there are too many."""

    def __init__(self, frequent: dict[str, int], path: str):
        super().__init__(frequent)
        self.frequent, self.model = frequent, model(path)

    def __missing__(self, word: str) -> int:
        # The encoder puts a space before what it is given; before a line break that space is a token of its own.
        n = len(self.model.encode(word)) - (word[:1] == "\n") if word else 1
        if len(word) <= LONGEST:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def frequent_lengths(docs: DataFrame, path: str, text_col: str) -> dict[str, int]:
    """Tokens of each word that makes up at least one in ``FREQUENT`` of all words."""
    def summarise(batches):
        seen, total = Counter(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for text in batch.slice(start, ROWS).column(0).to_pylist():
                    found = words(text or "")
                    total += len(found)
                    seen.update(found)
                if len(seen) > 16 * FREQUENT:
                    seen = Counter({w: n for w, n in seen.items() if 2 * n * FREQUENT >= total})
        short = {w: n for w, n in seen.items() if n * FREQUENT >= total and len(w) <= LONGEST}
        yield pa.RecordBatch.from_arrays([pa.array([None, *short], pa.string()), pa.array([total, *short.values()], pa.int64())], ["word", "n"])

    lists = docs.select(docs[text_col].alias("text")).mapInArrow(summarise, "word string, n bigint")
    counts = cut_lineage(lists.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word is null").first()
    if not total:
        return {}
    rows = counts.where("word is not null").where(F.col("n") * FREQUENT >= total.n).collect()
    fresh = Lengths({}, path)
    return {r.word: fresh[r.word] for r in rows}


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` of every whole text, by the SentencePiece model at ``path``.

    Null and empty texts have 0 bytes and 0 tokens; repeated rows stay
    repeated; an empty table gives no rows.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path, text_col))

    def make():
        lengths = Lengths(frequent.value, path)
        return lambda texts: {
            "n_bytes": [len((t or "").encode()) for t in texts],
            "n_tokens": [sum(map(lengths.__getitem__, words(t or ""))) for t in texts],
        }

    counted = map_column(docs, id_col, text_col, "n_bytes bigint, n_tokens bigint", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens has each document, and which are too long for a context of 4096?"""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

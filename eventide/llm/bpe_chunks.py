"""Byte-level BPE that encodes passages shared by documents once, and its inverse.

A rolling hash over the characters cuts each text where its content says so;
copied passages are cut alike wherever they stand. Workers keep the ids of the
chunks they have seen. Where two chunks meet, a word may have been cut: the
stretch around the join is encoded again, and widened until both its ends are
ends of tokens in the chunks beside it.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import map_column
from eventide.llm.tokens import ByteBPE, byte_bpe

#: A chunk ends, on average, after this many characters (a power of two).
MEAN_CHUNK = 1024
#: Characters of chunks that a worker remembers.
REMEMBERED = 8_000_000
#: Characters other than letters that no BPE word holds behind its first place.
SPACES = np.array([*range(33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000], "<u4")


def chunk_ends(chars: np.ndarray) -> np.ndarray:
    """Places where a hash of the 32 characters before is zero in its top bits."""
    rolled = chars * np.uint32(0x9E3779B1)
    rolled ^= rolled >> np.uint32(15)
    for width in (1, 2, 4, 8, 16):
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    return np.flatnonzero(rolled < np.uint32(2**32 // MEAN_CHUNK)) + 1


class ChunkEncoder:
    """Encodes texts through a store of chunks; the ids equal those of encoding the whole text."""

    def __init__(self, bpe: ByteBPE):
        self.bpe, self.store, self.size = bpe, OrderedDict(), 0
        self.reused = self.encoded = 0

    def chunk(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The chunk's ids, and the bytes up to the end of each."""
        found = self.store.get(text)
        if found:
            self.reused += 1
            self.store.move_to_end(text)
            return found
        self.encoded += 1
        ids = self.bpe.encode(text)
        found = self.store[text] = ids, np.cumsum(self.bpe.piece_bytes[ids])
        self.size += len(text)
        while self.size > REMEMBERED:
            self.size -= len(self.store.popitem(last=False)[0])
        return found

    def encode(self, text: str) -> np.ndarray:
        if len(text) < 32:
            return self.bpe.encode(text)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
        n = len(chars)
        cuts = [0, *(c for c in chunk_ends(chars).tolist() if 32 <= c < n), n]
        if len(cuts) == 2:
            return self.chunk(text)[0]
        at_byte = np.concatenate(([0], np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))))
        # No word runs from a visible character into a space, so words always begin at these places.
        spaces = np.flatnonzero(chars[1:] == 32)
        safe = np.concatenate(([0], spaces[~np.isin(chars[spaces], SPACES)] + 1, [n]))
        chunks = [self.chunk(text[a:b]) for a, b in zip(cuts, cuts[1:])]

        def tokens_to(k: int, place: int) -> int | None:
            """Tokens of chunk k up to a place in the text; None if the place is inside a token."""
            ends, bytes_in = chunks[k][1], at_byte[place] - at_byte[cuts[k]]
            i = int(np.searchsorted(ends, bytes_in))
            return 0 if bytes_in == 0 else i + 1 if i < len(ends) and ends[i] == bytes_in else None

        out, done = [], 0  # the text before done is encoded
        for k in range(len(chunks)):
            end = cuts[k + 1]
            if done >= end:
                continue
            left = int(np.searchsorted(safe, end, "right")) - 1
            while safe[left] > max(done, cuts[k]) and tokens_to(k, safe[left]) is None:
                left -= 1
            keep = max(int(safe[left]), done)
            if keep > done:
                out.append(chunks[k][0][tokens_to(k, done) : tokens_to(k, keep)])
            if keep == end:
                done = end
                continue
            right = int(np.searchsorted(safe, end))
            while True:  # widen until the end is the end of a token in the chunk it lies in
                to = int(safe[right])
                j = int(np.searchsorted(cuts, to, "left")) - 1
                if to == cuts[j + 1] or tokens_to(j, to) is not None:
                    break
                right += 1
            out.append(self.bpe.encode(text[keep:to]))
            done = to
        return np.concatenate(out)


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer: str) -> ChunkEncoder:
    """One store of chunks per Python worker, for all the tasks that it runs."""
    return ChunkEncoder(byte_bpe(tokenizer))


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: each whole text's tokens as little-endian unsigned 32-bit numbers.

    Null texts count as empty and have no ids; repeated rows stay repeated.
    """
    def make():
        encoder = chunk_encoder(tokenizer)
        return lambda texts: {"ids": [encoder.encode(t or "").tobytes() for t in texts]}

    return map_column(docs, id_col, text_col, "ids binary", make)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids", keep: str = "ids") -> DataFrame:
    """``id_col, ids, text``: the text of each row's ids, special tokens included; null ids give an empty text."""
    def make():
        bpe = byte_bpe(tokenizer)
        return lambda rows: {keep: rows, "text": [bpe.decode(np.frombuffer(r or b"", "<u4")) for r in rows]}

    return map_column(encoded, id_col, ids_col, f"{keep} binary, text string", make)


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens has each document, which are they, and what do they decode to?"""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

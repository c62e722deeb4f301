"""Byte-level BPE from a tokenizer's JSON file, with the ids that the tokenizers library gives."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself if it is printable Latin-1, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does, about four times as fast.

    Strings of special tokens inside a text become those tokens, as is the
    library's default. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        as_byte = byte_of_char()
        ranks = {bytes(as_byte[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        of_id = {i: piece for piece, i in ranks.items()} | {i: piece.encode() for piece, i in special.items()}
        self.pieces = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
        self.piece_bytes = np.array([len(p) for p in self.pieces])

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str) -> np.ndarray:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # white space too long for the fast encoder's pattern
            ids = self.library.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBPE:
    """The tokenizer of a file, loaded once per Python worker."""
    return ByteBPE(path)

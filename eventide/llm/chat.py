"""Chat formatting: conversations as token ids with a loss mask over what the assistant said.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. The two control strings are ids of their own behind the tokenizer's
vocabulary. Roles and texts are encoded apart from them, so a text can never
turn into a control id; and ``<|`` inside a text gets a backslash in between,
so nothing in the readable form looks like a control string either.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import ROWS, map_column
from eventide.llm.tokens import ByteBPE, byte_bpe

CONTROL = ["<|im_start|>", "<|im_end|>"]
SPOKEN = "assistant"


def escape(text: str) -> str:
    """``text`` with a backslash more between each ``<`` and ``|``, so that it holds no control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line breaks become ``\\n``, and backslashes double."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def control_ids(bpe: ByteBPE) -> tuple[int, int]:
    """The ids of the control strings: the first two that the vocabulary leaves free."""
    return len(bpe.pieces), len(bpe.pieces) + 1


def splice(bpe: ByteBPE, heads: list[bytes], texts: list[bytes], spoken: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of all turns, loss mask, length of each turn) from the encoded roles and texts of several turns."""
    start, end = (np.array([i], "<u4") for i in control_ids(bpe))
    line = bpe.encode("\n")
    parts = [p for head, text in zip(heads, texts, strict=True) for p in (start, np.frombuffer(head, "<u4"), line, np.frombuffer(text, "<u4"), end, line)]
    ends = np.cumsum([len(p) for p in parts]).reshape(-1, 6)
    marks = np.zeros(ends[-1, -1] + 1, "i8")
    np.add.at(marks, ends[spoken, 2], 1)
    np.add.at(marks, ends[spoken, 3], -1)
    return np.concatenate(parts), np.cumsum(marks)[:-1] > 0, np.diff(ends[:, -1], prepend=0)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, start, ids, loss``: the formatted turns, each with its first position in its conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The
    turns of a conversation come out together and in order of ``turn``, nulls
    first; equal ones by the ids of role and text, so a repeated row is a turn of
    its own. A null role or text counts as empty, and null conversations as one. ``loss``
    covers the texts of the assistant, and nothing between them. Texts are
    encoded before turns are brought together, wherever their rows lie;
    conversations pass through a task turn by turn, whatever their length.
    """
    def encode():
        bpe = byte_bpe(tokenizer)
        return lambda rows: {"head": [bpe.encode(escape_role(r["role"] or "")).tobytes() for r in rows],
                             "body": [bpe.encode(escape(r["text"] or "")).tobytes() for r in rows],
                             "spoken": [r["role"] == SPOKEN for r in rows]}

    source = turns.select(F.struct("conv_id", "turn").alias("at"), F.struct("role", "text").alias("said"))
    encoded = map_column(source, "at", "said", "head binary, body binary, spoken boolean", encode).select("at.*", "head", "body", "spoken")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "head", "body")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, last, reached = byte_bpe(tokenizer), None, 0
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ids, loss, lengths = splice(bpe, batch["head"].to_pylist(), batch["body"].to_pylist(), batch["spoken"].to_numpy(zero_copy_only=False))
            starts = []
            for conversation, length in zip(batch["conv_id"].to_pylist(), lengths.tolist(), strict=True):
                reached, last = (reached if (conversation,) == last else 0), (conversation,)
                starts.append(reached)
                reached += length
            offsets = pa.array(np.append(0, np.cumsum(lengths)).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(starts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(ids.astype("i4"))),
                 pa.ListArray.from_arrays(offsets, pa.array(loss))], ["conv_id", "start", "ids", "loss"])

    conv_id = turns.select("conv_id").schema[0].dataType.simpleString()
    return ordered.select("conv_id", "head", "body", "spoken").mapInArrow(assemble, f"conv_id {conv_id}, start bigint, ids array<int>, loss array<boolean>")


def read_turn(bpe: ByteBPE, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, str]:
    """(readable form, role, text, text under the loss mask) of a formatted turn."""
    start, end = control_ids(bpe)
    if ids[0] != start or ids[-2] != end or np.isin(ids[1:-2], (start, end)).any():
        raise ValueError("not a formatted turn")
    inside = bpe.decode(ids[1:-2])
    role, text = inside.split("\n", 1)
    return f"{CONTROL[0]}{inside}{CONTROL[1]}\n", unescape_role(role), unescape(text), unescape(bpe.decode(ids[loss]))


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What a reader of formatted conversations finds: turns, texts under the loss mask and length, with SHA-256 digests.

    Takes the rows in the order of :func:`format_conversations`, and holds one
    turn of a conversation at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, conversation, found = byte_bpe(tokenizer), None, None
        done = []

        def close() -> None:
            if found:
                turns, said, lost, spoken, length = found
                done.append((conversation, turns, said.hexdigest(), lost, spoken.hexdigest(), length))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        for batch in batches:
            types = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for i, (own, start) in enumerate(zip(batch["conv_id"].to_pylist(), batch["start"].to_pylist(), strict=True)):
                if start == 0:
                    close()
                    conversation, found = own, [0, sha256(), 0, sha256(), 0]
                shown, role, text, loss = read_turn(bpe, batch["ids"][i].values.to_numpy(), batch["loss"][i].values.to_numpy(zero_copy_only=False))
                found[0] += 1
                found[1].update(f"{role}\n{text}\n".encode())
                found[2] += len(loss)
                found[3].update(loss.encode())
                found[4] += len(shown)
            if done:
                yield rows()
                done.clear()
        close()
        if done:
            yield rows()

    conv_id = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {conv_id}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")

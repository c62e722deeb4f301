"""Token ids and counts against the libraries themselves."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from eventide.llm import bpe_chunks, token_counts
from eventide.llm.packing import OpenBins, cut, pack
from eventide.llm.tokens import byte_bpe

JSON, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test: white space of all kinds, special strings, rare characters.
ODD = ["", " ", "\n", "a", "  a", "a ", "a  b\n\n\nc", "\t\n x\r\n", "a b　 c", "<|endoftext|>", "x <|endoftext|>\n <|endoft", "it's we'll 123 4,5", "\x00\x1c\x1f a",
       "ßİﬁ дом 漢字漢字 😀👩‍👩‍👧", "a" * 5000, " " * 3000 + "b", "漢字" * 3000, "\n" * 500, "<s> </s> ▁▁a"]


def mixed_texts(seed: int, n: int) -> list[str]:
    """Texts that share long passages, with odd strings between them."""
    rng = random.Random(seed)
    letters = "etaoin shrdlu  \n'é.漢"
    passages = ["".join(rng.choices(letters, k=rng.randint(50, 6000))) for _ in range(6)] + ODD
    return ["".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(n)]


def test_ids_equal_the_library():
    library, own = tokenizers.Tokenizer.from_file(JSON), byte_bpe(JSON)
    for text in ODD + mixed_texts(1, 20):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text)) == text


def test_white_space_of_any_length():
    library, own = tokenizers.Tokenizer.from_file(JSON), byte_bpe(JSON)
    for text in (" " * 2_000_000 + "a", "b" + "\n" * 2_000_000, "\t \n" * 700_000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert bpe_chunks.ChunkEncoder(own).encode(text).tolist() == ids


def test_chunks_are_reused_and_joined_exactly():
    own = byte_bpe(JSON)
    encoder = bpe_chunks.ChunkEncoder(own)
    for text in ODD + mixed_texts(2, 150):
        assert np.array_equal(encoder.encode(text), own.encode(text))
    assert encoder.reused > 100


def test_counts_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    lengths = token_counts.Lengths({}, MODEL)
    rng = random.Random(5)
    spaced = ["".join(rng.choices("▁▁  ab\nthe é漢", k=rng.randint(1, 9))) for _ in range(3000)]
    for text in ODD + mixed_texts(3, 40) + spaced:
        assert sum(map(lengths.__getitem__, token_counts.words(text))) == len(library.encode(text))


def test_operators_on_odd_tables(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD, "twice", "twice"])] + [(3, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    library = tokenizers.Tokenizer.from_file(JSON)
    want = sorted((i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows)
    got = bpe_chunks.decode_ids(bpe_chunks.encode_texts(docs, JSON), JSON).collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == want
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counted = token_counts.count_tokens(docs.withColumnRenamed("ids", "n_tokens"), MODEL, limit=100).collect()
    assert sorted(tuple(r) for r in counted) == sorted((i, len((t or "").encode()), n := len(pieces.encode(t or "")), n > 100) for i, t, _ in rows)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def test_open_bins_choose_the_best_fit():
    rng = random.Random(4)
    bins, held, closed = OpenBins(50, 5), [], []
    for item in range(500):
        size = rng.randint(1, 50)
        fitting = [b for b in held if 50 - sum(s for _, s in b) >= size]
        if fitting:
            room = min(50 - sum(s for _, s in b) for b in fitting)
        elif len(held) == 5:
            fullest = max(sum(s for _, s in b) for b in held)
        out = bins.add((item, size), size)
        for b in out:
            assert sum(s for (_, s), _ in b) <= 50
            closed.append(b)
        held = [[x for x, _ in b] for b in bins.rest()]
        assert len(held) <= 5
        if fitting:
            after = next(b for b in [*held, *([x for x, _ in c] for c in out)] if (item, size) in b)
            assert sum(s for _, s in after) == 50 - room + size
        elif len(out) and len(held) == 5:
            assert sum(s for (_, s), _ in out[0]) == fullest
    assert sorted(i for b in closed + bins.rest() for (i, _), _ in b) == list(range(500))


@pytest.mark.parametrize("n, want", [(1, [(0, 1)]), (8, [(0, 8)]), (9, [(0, 1), (1, 8)]), (24, [(0, 8), (8, 8), (16, 8)])])
def test_only_long_documents_are_cut(n, want):
    assert cut(n, 8) == want


def test_packed_sequences_hold_every_token_once(spark):
    texts = [None, *ODD, *mixed_texts(5, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pack(docs.selectExpr("*", "1 as offset").repartition(7), JSON, capacity=256, with_ids=True).collect()
    library = tokenizers.Tokenizer.from_file(JSON)
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(by_doc.setdefault(r.doc_id, [])) and r.length == len(ids)
        by_doc[r.doc_id] += ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for places in by_sequence.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, [*places[1:], (sum(n for _, n in places), 0)]))
        assert places[0][0] == 0 and sum(n for _, n in places) <= 256
    tokens = sum(map(len, by_doc.values()))
    assert len(by_sequence) <= -(-tokens // 256) + 3
    assert pack(docs.limit(0), JSON).count() == 0

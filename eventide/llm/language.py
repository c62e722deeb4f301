"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every byte
probabilities of languages; a document's are the mean over its letters. As the
state starts afresh with each word, a worker runs each distinct word once and
looks it up afterwards. Training is backpropagation through time in numpy, on
a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import map_column, without

#: Labelled documents of each language, about, and words of each, that the network learns from.
SAMPLE_DOCS, SAMPLE_WORDS = 500, 40_000
#: Bytes the network reads at once; longer words are read in pieces.
WINDOW = 16
HIDDEN, STEPS, BATCH = 20, 350, 512
#: Words that a worker remembers.
REMEMBERED = 400_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer; columns of its matrices: update gate, reset gate, candidate."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.h = hidden
        self.inputs = (0.3 * rng.standard_normal((256, 3 * hidden))).astype("f4")
        self.state = (rng.standard_normal((hidden, 3 * hidden)) / np.sqrt(hidden)).astype("f4")

    def forward(self, x: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte. x: (time, batch) bytes; there: 1 where a byte stands, 0 behind the end."""
        h, two = np.zeros((x.shape[1], self.h), "f4"), 2 * self.h
        states = np.empty((*x.shape, self.h), "f4")
        for t in range(len(x)):
            a, b = self.inputs[x[t]], h @ self.state
            gates = sigmoid(a[:, :two] + b[:, :two])
            z, r = gates[:, : self.h], gates[:, self.h :]
            n = np.tanh(a[:, two:] + r * b[:, two:])
            if keep is not None:
                keep.append((h, z, r, n, b[:, two:]))
            h = h + there[t] * (1 - z) * (n - h)
            states[t] = h
        return states

    def backward(self, x: np.ndarray, there: np.ndarray, keep: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both matrices, from those of the states, by going back through time."""
        d_inputs, d_state = np.empty((*x.shape, 3 * self.h), "f4"), np.zeros_like(self.state)
        dh = np.zeros_like(d_states[0])
        for t in reversed(range(len(x))):
            h, z, r, n, b = keep[t]
            dh = dh + d_states[t]
            step = there[t] * dh
            dn = step * (1 - z) * (1 - n * n)
            dz = step * (h - n) * z * (1 - z)
            dr = dn * b * r * (1 - r)
            d_inputs[t] = np.concatenate([dz, dr, dn], 1)
            d_sums = np.concatenate([dz, dr, dn * r], 1)
            d_state += h.T @ d_sums
            dh = dh - step * (1 - z) + d_sums @ self.state.T
        used, place = np.unique(x, return_inverse=True)
        d_all = np.zeros_like(self.inputs)
        one_hot = (place.reshape(-1, 1) == np.arange(len(used))).astype("f4")
        d_all[used] = one_hot.T @ d_inputs.reshape(-1, 3 * self.h)
        return d_all, d_state


def pieces(word: bytes) -> Iterator[bytes]:
    """A word in pieces of up to 16 bytes that hold whole characters."""
    start = 0
    while start < len(word):
        end = start + WINDOW
        while end < len(word) and word[end] & 0xC0 == 0x80:
            end -= 1
        yield word[start:end]
        start = end


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (time, window), 1 where there is one, and each window's word; a long word has several windows."""
    cut = [(piece, k) for k, w in enumerate(words) for piece in pieces(w.encode())]
    lengths = np.array([len(w) for w, _ in cut])
    x = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w, _ in cut), "u1").reshape(-1, WINDOW).T
    there = (np.arange(WINDOW)[:, None] < lengths).astype("f4")[..., None]
    return x, there, np.array([k for _, k in cut])


class ByteNetwork:
    """Two directions over the bytes of a window, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng, HIDDEN), Direction(rng, HIDDEN)
        self.out = (rng.standard_normal((2 * HIDDEN + 1, len(languages))) * 0.1).astype("f4")

    def forward(self, x: np.ndarray, there: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, window, language), and the states of both directions."""
        kept = keep or (None, None)
        states = np.concatenate([self.ahead.forward(x, there, kept[0]), self.back.forward(x[::-1], there[::-1], kept[1])[::-1],
                                 np.ones((*x.shape, 1), "f4")], 2)
        scores = states @ self.out
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), states

    def fit(self, words: list[str], labels: np.ndarray, seed: int = 1) -> ByteNetwork:
        """Adam on the cross-entropy of every byte's label; ``labels``: a language's number for each word."""
        x, there, of = windows(words)
        y, rng = labels[of], np.random.default_rng(seed)
        params = [self.ahead.inputs, self.ahead.state, self.back.inputs, self.back.state, self.out]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(y), BATCH)
            bx, bt, keep = x[:, pick], there[:, pick], ([], [])
            d, states = self.forward(bx, bt, keep)
            d[:, np.arange(BATCH), y[pick]] -= 1
            d *= bt / bt.sum()
            d_states = d @ self.out.T
            grads = [*self.ahead.backward(bx, bt, keep[0], d_states[..., :HIDDEN]),
                     *self.back.backward(bx[::-1], bt[::-1], keep[1], d_states[::-1, :, HIDDEN:-1]),
                     np.tensordot(states, d, ([0, 1], [0, 1]))]
            rate = 0.02 * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * m / (np.sqrt(v) + 1e-6)
        return self

    def pooled(self, words: list[str]) -> np.ndarray:
        """For each word, the sum over its letters of each language's probability."""
        x, there, of = windows(words)
        letters = ((x >= 0x80) | ((x >= 97) & (x <= 122)))[..., None] * there
        sums = np.zeros((len(words), len(self.languages)), "f4")
        for start in range(0, len(of), 2048):
            part = slice(start, start + 2048)
            np.add.at(sums, of[part], (self.forward(x[:, part], there[:, part])[0] * letters[:, part]).sum(0))
        return sums


class Identifier:
    """Labels documents with a trained network and remembers the words it has read."""

    def __init__(self, network: ByteNetwork):
        self.network, self.known = network, {}
        self.table = np.zeros((0, len(network.languages)), "f4")

    def label(self, texts: list[str | None]) -> dict[str, list]:
        split = [(t or "").lower().split() for t in texts]
        new = list(set().union(*split) - self.known.keys())
        if new:
            if len(self.known) > REMEMBERED:
                self.known, self.table, new = {}, self.table[:0], list(set().union(*split))
            self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, self.network.pooled(new)])
        out = {"lang_pred": [], "score": []}
        for text, words in zip(texts, split, strict=True):
            sums = self.table[np.fromiter(map(self.known.__getitem__, words), int, len(words))].sum(0, dtype=float)
            lettered = sums.sum() > 0 and any(map(str.isalpha, text))
            out["lang_pred"].append(self.network.languages[int(sums.argmax())] if lettered else "und")
            out["score"].append(float(sums.max() / sums.sum()) if lettered else 0.0)
        return out


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Fits the network on words of about ``SAMPLE_DOCS`` documents of each language, the same ones each time.

    A language with no more documents than that is learned from all of them.
    Texts of the sample over 10,000 characters are left out. Without any
    labelled text there is no network.
    """
    rows = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang"))
    rows = rows.where("lang is not null and length(text) between 1 and 10000")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 31)) / float(1 << 31)
    sample = rows.join(F.broadcast(sizes), "lang").where(place * F.col("size") < SAMPLE_DOCS)
    words: dict[str, list[str]] = {}
    for r in sample.orderBy("id").select("text", "lang").collect():
        words.setdefault(r.lang, []).extend(r.text.lower().split())
    words = {lang: w for lang, w in sorted(words.items()) if w}
    if not words:
        return None
    rng = np.random.default_rng(0)
    picked = [[w[i] for i in rng.integers(0, len(w), SAMPLE_WORDS)] for w in words.values()]
    return ByteNetwork(list(words)).fit([w for p in picked for w in p], np.repeat(np.arange(len(picked)), SAMPLE_WORDS))


def identify(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` of every whole text, by a network trained on ``labelled``.

    ``und`` with score 0: null texts, texts without a letter, and all texts if
    nothing is labelled. Repeated rows stay repeated.
    """
    network = docs.sparkSession.sparkContext.broadcast(train(labelled))

    def make():
        if network.value is None:
            return lambda texts: {"lang_pred": ["und"] * len(texts), "score": [0.0] * len(texts)}
        return Identifier(network.value).label

    return map_column(docs, id_col, text_col, "lang_pred string, score double", make)


def fold(id_col: str, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 that stays with a document: which rows are held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Which language is each document in? Learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify(docs, docs.where(fold("doc_id", 3) != 1))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str, least: float = 0.4) -> DataFrame:
    """The documents that hold text of one language: those labelled with at least ``least`` of their letters."""
    found = identify(docs, docs.where(fold("doc_id", 3) != 1))
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < least)).select("doc_id")
    return without(docs, rejected)

"""Toxicity learned from labels of whole documents, located in their sentences.

Multiple-instance learning: a sentence is offensive with the logistic of its
words' weights, and a document is toxic if any of its sentences is, which
noisy-or expresses: ``1 - (1 - leak) * product of (1 - p of each sentence)``.
The leak stands for labels that no sentence explains. Weights belong to words
and to their first letters, since insults are inflected.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import map_column, without
from eventide.llm.language import fold, sigmoid

#: Labelled documents of each class that the model learns from.
SAMPLE = 1500
#: Lengths of the word beginnings that have weights.
BEGINNINGS = (4, 5, 6)
#: Words and beginnings that are tied to a label by so many standard errors are worth a weight.
STANDARD_ERRORS = 7.0
LEAK, STEPS = 0.02, 300
REMEMBERED = 400_000

SENTENCE = re.compile(r"[^.!?\n]+")
EDGES = " \t\r,;:|\"'()[]{}<>*_-"


def features(word: str) -> list[str]:
    """The word itself, marked by a space, and its beginnings."""
    word = word.strip(EDGES).lower()
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


class SentenceModel:
    """Weights of words, learned from documents' labels."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def judge(self, text: str) -> tuple[float, list[dict]]:
        """The document's probability, and the sentences that are more likely offensive than not."""
        clean, offending, weight = math.log1p(-LEAK), [], self.weight
        for found in SENTENCE.finditer(text):
            z = self.bias + sum(map(weight, found[0].split(" ")))
            clean -= max(z, 0.0) + math.log1p(math.exp(-abs(z)))
            if z >= 0:
                offending.append({"start": found.start(), "end": found.end(), "score": 1 / (1 + math.exp(-z))})
        return -math.expm1(clean), offending


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> SentenceModel:
    """Gradient descent on the noisy-or likelihood. ``weight``: how many documents each one stands for."""
    number: dict[str, int] = {}
    of_word: dict[str, list[int]] = {}
    doc_of, in_sentences = [], []  # features as numbers: their names would fill the memory
    for doc, text in enumerate(texts):
        for found in SENTENCE.findall(text):
            words = found.split(" ")
            for word in words:
                if word not in of_word:
                    of_word[word] = [number.setdefault(f, len(number)) for f in features(word)]
            doc_of.append(doc)
            in_sentences.append(np.array(sorted({f for word in words for f in of_word[word]}), "i4"))
    doc_of = np.array(doc_of, int)
    in_sentence = np.repeat(np.arange(len(in_sentences)), [len(x) for x in in_sentences])
    of_feature = np.concatenate([np.zeros(0, "i4"), *in_sentences])
    in_doc = np.unique(doc_of[in_sentence] * max(1, len(number)) + of_feature)
    seen = np.stack([np.bincount(in_doc[toxic[in_doc // max(1, len(number))] == label] % max(1, len(number)), minlength=len(number)) for label in (0, 1)])
    docs = np.maximum(np.bincount(toxic, minlength=2), 1)[:, None]
    rate, both = seen / docs, (seen.sum(0) + 1) / (docs.sum() + 2)
    tied = np.abs(rate[1] - rate[0]) > STANDARD_ERRORS * np.sqrt(both * (1 - both) * (1 / docs).sum())
    place, kept = np.cumsum(tied) - 1, {f: k for k, f in enumerate(f for f, i in number.items() if tied[i])}
    used = tied[of_feature]
    in_sentence, of_feature = in_sentence[used], place[of_feature[used]]

    w, bias = np.zeros(len(kept)), -6.0
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    share = weight / weight.sum()
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(in_sentence, w[of_feature], len(doc_of))
        p = sigmoid(z)
        clean = math.log1p(-LEAK) - np.bincount(doc_of, np.logaddexp(0, z), len(texts))
        probability = np.maximum(-np.expm1(clean), 1e-9)
        slope = (share * np.where(toxic == 1, -np.exp(clean) / probability, 1.0))[doc_of] * p
        grad = np.append(np.bincount(of_feature, slope[in_sentence], len(kept)) + 1e-5 * w, slope.sum() + 1e-5 * (bias + 8))
        first += 0.1 * (grad - first)
        second += 0.01 * (grad * grad - second)
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w -= change[:-1]
        bias -= change[-1]
    return SentenceModel({f: float(w[k]) for f, k in kept.items()}, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fits the model on at most ``SAMPLE`` labelled documents of each class, the same ones each time.

    Texts of the sample over 10,000 characters are left out.
    """
    labelled = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    of = {r.id: r.toxic for label in sizes for r in labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()}
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(F.col("id").isin(list(of)) & F.expr("length(text) between 1 and 10000"))
    rows = texts.orderBy("id").collect()
    toxic = np.array([of[r.id] for r in rows], int)
    taken = np.bincount(toxic, minlength=2)
    return fit([r.text for r in rows], toxic, np.array([sizes[t] / taken[t] for t in toxic.tolist()]))


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, offending``: each whole text's probability of being toxic, and where.

    ``offending`` lists sentences as character ranges with their own scores.
    Null and empty texts have the leak as their score; repeated rows stay
    repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        judge = shared.value.judge

        def judged(texts: list[str | None]) -> dict[str, list]:
            scores, offending = zip(*(judge(t or "") for t in texts), strict=True)
            return {"score": scores, "offending": offending}

        return judged

    return map_column(docs, id_col, text_col, "score double, offending array<struct<start int, end int, score double>>", make)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is each document toxic, and which sentences make it so? Learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(fold("doc_id", 5) != 0)))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def keep_clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that are less likely toxic than not."""
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 5) != 0))
    return without(docs, score(docs, model).where("score >= 0.5").select("doc_id"))

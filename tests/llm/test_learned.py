"""The trained models: gradients, small held-out accuracy, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import language, toxicity

DOCS = "doc_id bigint, text string, lang string, score int"


def test_gradients_by_backpropagation_through_time():
    rng = np.random.default_rng(0)
    layer = language.Direction(rng, 5)
    layer.inputs, layer.state = layer.inputs.astype("f8"), layer.state.astype("f8")
    x, there, _ = language.windows(["abcab", "b", "cab"])
    weight = rng.standard_normal((*x.shape, 5))

    def loss() -> float:
        return float((layer.forward(x, there).astype("f8") * weight).sum())

    keep = []
    layer.forward(x, there, keep)
    d_inputs, d_state = layer.backward(x, there, keep, weight)
    for values, slopes, places in ((layer.inputs, d_inputs, [(97, 0), (98, 7), (99, 14)]), (layer.state, d_state, [(0, 1), (2, 6), (4, 12)])):
        for at in places:
            values[at] += 1e-3
            more = loss()
            values[at] -= 2e-3
            less = loss()
            values[at] += 1e-3
            assert abs((more - less) / 2e-3 - slopes[at]) < 1e-2


def test_languages_of_unseen_texts(spark):
    rng = random.Random(0)
    words = {"aa": ["kala", "lako", "okal", "akko"], "bb": ["zürt", "rütz", "turz", "tütz"]}
    make = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(30))
    rows = [(i, make(lang), lang, None) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa", 1), (101, "", None, 1), (102, "12 -- 3!", "bb", 1), (103, make("bb").upper() * 300, None, 1), (104, "漢字", None, 1)]
    labelled = spark.createDataFrame(rows[:60], DOCS)
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[60:] + odd, DOCS), labelled).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang, _ in rows[60:])
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "bb"]
    assert found[104].lang_pred in words
    unlabelled = language.identify(spark.createDataFrame(rows[:2], DOCS), labelled.limit(0)).collect()
    assert [tuple(r) for r in unlabelled] == [(0, "und", 0.0), (1, "und", 0.0)]


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 1)
    last = spark.range(6000).orderBy(F.xxhash64("id").desc()).first().id
    lang, text = (F.when(F.col("id") == last, rare).otherwise(common) for rare, common in (("bb", "aa"), ("zürt rütz turz", "kala lako okal")))
    labelled = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), lang.alias("lang"))
    assert language.train(labelled).languages == ["aa", "bb"]


def toxic_examples(seed: int, n: int):
    """Made-up sentences; toxic documents hold one with an invented insult."""
    rng = random.Random(seed)
    for i in range(n):
        sentences = [" ".join("".join(rng.choices("abcdeghi", k=3)) for _ in range(6)) for _ in range(rng.randint(2, 30))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " zorgl" + rng.choice(["", "en", "ik"])
        yield ". ".join(sentences), int(i % 4 == 0)


def test_documents_labels_teach_sentences():
    texts, labels = zip(*toxic_examples(1, 400))
    model = toxicity.fit(list(texts), np.array(labels), np.ones(len(texts)))
    for text, toxic in toxic_examples(2, 200):
        score, offending = model.judge(text)
        assert (score >= 0.5) == bool(toxic)
        assert [("zorgl" in text[s["start"] : s["end"]]) for s in offending] == [True] * toxic


def test_toxicity_of_odd_rows(spark):
    texts, labels = zip(*toxic_examples(3, 200))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + [(900, None, None, 1), (901, "", None, 1), (902, "zorgl " * 50_000, None, 1), (902, "zorgl", None, 1)], DOCS)
    marks = spark.createDataFrame([*enumerate(labels), (900, 1), (901, None), (0, labels[0])], "doc_id bigint, toxic int")
    rows = [(r.doc_id, r.score) for r in toxicity.score(docs, toxicity.train(docs, marks)).where("doc_id >= 900").collect()]
    assert sorted((i, round(s, 2)) for i, s in rows) == [(900, 0.02), (901, 0.02), (902, 1.0), (902, 1.0)]
    unlearned = toxicity.train(docs, marks.limit(0))
    assert toxicity.score(docs, unlearned).where("score >= 0.5").count() == 0


def test_text_without_spaces_is_cut_between_characters():
    word = "ab" + "สวัสดีชาวโลก" * 3 + "语言😀" * 5
    cut = list(language.pieces(word.encode()))
    assert "".join(p.decode() for p in cut) == word and max(map(len, cut)) <= language.WINDOW

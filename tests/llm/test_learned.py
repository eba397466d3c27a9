"""Operators that learn from the corpus: held-out results, and odd rows.  All texts are made up."""

from __future__ import annotations

import math
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_id, language_model, quality, toxicity


@pytest.fixture(scope="module")
def texts(spark, sf_mid):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def labels(spark, sf_mid):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}


def test_language_of_held_out_documents(spark, sf_mid, texts):
    rows = language_id.identify_documents(spark, sf_mid).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and texts[r.doc_id].lang]
    assert np.mean([r.lang_pred == texts[r.doc_id].lang for r in held]) > 0.98


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (None, "the cat and the dog", "x"), (4, "der Hund und die Katze", None), (4, "der Hund und die Katze", None)], "doc_id int, text string, lang string")
    known = spark.createDataFrame([("en", "the house and the garden"), ("de", "die Burg und der Garten"), (None, "ignored"), ("en", None)], "lang string, text string")
    got = sorted((r.lang_pred for r in language_id.identify(docs, known).collect()))
    assert got == ["de", "de", "en", "und", "und", "und"]
    assert {r.lang_pred for r in language_id.identify(docs, known.limit(0)).collect()} == {"und"}


def test_base_scores_and_gain(spark, sf_mid, texts):
    rows = {r.doc_id: r for r in language_model.score_documents(spark, sf_mid).collect()}
    tokens = {i: [*(r.text or "").encode().lower().split(), b" "] for i, r in texts.items()}
    counts = Counter(t for i, ts in tokens.items() if crc32(str(i).encode()) % 5 != 1 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        want = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert rows[i].base_score == pytest.approx(want)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ts), sum(t in counts for t in ts), total)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_against_a_plain_sum(spark):
    """Each context's probabilities sum to 1, and a score is the sum over the tokens of one text."""
    texts = ["the cat sat on the mat", "the dog sat on the cat", "a dog and a cat", "", "the mat"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learned = docs.select("text")
    settings = language_model.Settings(own_vectors=0.7, endings=4, dimensions=3)
    model, total = language_model.fit(learned, language_model.count_tokens(learned), settings)
    assert total == sum(len(t.split()) + 1 for t in texts) and 2 < model.own < 9
    classes = np.arange(len(model.seen))
    for before in classes:
        assert (model.frequency * 10 ** model.gain(np.full(len(classes), before), classes)).sum() == pytest.approx(1, abs=1e-4)
    counts = Counter(w for t in texts for w in [*t.encode().split(), b" "])
    number = dict(zip(counts, model.look_up(list(counts))[1].tolist()))
    scores = {r.doc_id: r.score for r in language_model.score(docs, docs, settings=settings).collect()}
    for i, text in enumerate(texts):
        want, before = 0.0, number[b" "]
        for word in [*text.encode().split(), b" "]:
            ratio = math.exp(model.context[before] @ model.target[number[word]]) / model.normaliser[before]
            gain = (model.seen[before] * ratio + settings.prior) / (model.seen[before] + settings.prior)
            want += math.log10((counts[word] + 0.5) / 10**model.log_total * gain)
            before = number[word]
        assert scores[i] == pytest.approx(want, abs=1e-3)


def test_vocabulary_grows_with_the_corpus(spark):
    """Every word above the threshold has its own vectors, and a larger corpus has more of them."""
    own = []
    for rows in (50, 800):
        texts = spark.range(rows).select(F.expr("concat_ws(' ', transform(sequence(1, 40), i -> concat('w', int(pow(2, (id * 40 + i) * 0.618 % 1 * 10)))))").alias("text"))
        counts = language_model.count_tokens(texts)
        model, total = language_model.fit(texts, counts, language_model.Settings(own_vectors=0.5, turns=1, steps=2))
        assert model.own == counts.where(F.col("n") >= 0.5 * math.sqrt(total)).count()
        own.append(model.own)
    assert own[1] > 1.5 * own[0]


def test_scores_with_joined_words(spark):
    """Words beyond those that workers hold are joined and give the same scores."""
    docs = spark.createDataFrame([(1, "a b c a"), (2, None), (3, "x y z"), (3, "x y z"), (None, "a b")], "doc_id int, text string")
    few, many = (sorted((tuple(r) for r in language_model.score(docs, docs, settings=language_model.Settings(own_vectors=0.6, shipped_share=n, steps=5)).collect()), key=repr) for n in (1, 100))
    assert [r[:5] for r in few] == [(*r[:4], pytest.approx(r[4])) for r in many]
    assert [r[5] for r in few] == [pytest.approx(r[5], abs=1e-4) for r in many]


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    rows = {r.doc_id: r for r in language_model.score(docs, docs.limit(0)).collect()}
    assert [(rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
    assert all(math.isfinite(r.score) for r in rows.values())
    assert language_model.score(docs.limit(0), docs).count() == 0


def test_quality_of_documents(spark, sf_mid, texts, labels):
    rows = {r.doc_id: r for r in quality.select_documents(spark, sf_mid).collect()}
    assert len(rows) == len(texts)
    good, poor = ([rows[i].selected for i, r in labels.items() if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.1


def test_sampling(spark):
    docs = spark.createDataFrame([(i, f"plain text number {i}", "clash") for i in range(50)] + [(90, None, "clash"), (None, "", "clash")], "doc_id int, text string, selected string")
    good = docs.where("doc_id < 20").select("doc_id")
    assert quality.resample(docs, good, k=10).where("selected").count() == 10
    assert quality.resample(docs, good, k=0).where("selected").count() == 0
    assert quality.resample(docs, good.limit(0)).where("selected").count() == 52
    assert quality.resample(docs.limit(0), good).count() == 0
    values = [float(x) for x in np.random.default_rng(3).normal(0, 100, 999)] + [5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert quality.kth_largest(df, "v", 5000) == min(values)
    assert [quality.kth_largest(df, "v", k) for k in (1, 500, 1001)] == [sorted(values, reverse=True)[k - 1] for k in (1, 500, 1001)]


def test_toxicity_of_held_out_documents(spark, sf_mid, labels):
    rows = [r for r in toxicity.score_documents(spark, sf_mid).collect()]
    held = [(r.predicted, labels[r.doc_id].toxic) for r in rows if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 for r in rows)
    caught = [p for p, t in held if t == 1]
    assert np.mean(caught) > 0.6 and np.mean([p for p, t in held if t == 0]) < 0.03


def test_disguised_words(spark):
    plain = "the weather in the garden was lovely and the people were friendly"
    texts = [f"you are an idiot {plain} {i}" for i in range(12)] + [f"{plain} today {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(100 + i, t) for i, t in enumerate(["what an 1d10t", "what an i d i o t", "IDIOOOOT!", "1d!0t", plain, "", None])], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(52)] + [(None, 1), (60, None)], "doc_id int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert [scores[100 + i] >= 0.7 for i in range(7)] == [True] * 4 + [False] * 3
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.5}


def test_spaced_words(spark):
    """Spaced insults are found whatever stands before them, between their letters or in place of one."""
    plain = "the weather in the garden was lovely and you saw a friendly dog"
    insults = ["idiot", "moron", "git"]
    texts = [f"you are a {insults[i % 3]} {plain} {i}" for i in range(36)] + [f"{plain} today {i}" for i in range(60)]
    spaced = ["what a m o r o n", "y o u i d i o t", "such an i d ! o t", "i  d  i  o  t", "you g i t", "you m.o.r.o.n you", "y o u s a w a d o g", "a b c", "1 2 3 4 5 6"]
    docs = spark.createDataFrame(list(enumerate(texts + spaced)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i < 36)) for i in range(96)], "doc_id int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert [scores[96 + i] >= 0.7 for i in range(9)] == [True] * 6 + [False] * 3


@pytest.mark.parametrize("pattern", ["0 1 2 3 4 5 6 7 8 9 ", "a b c d e f g h ", "1 a 0 b ", "i d i o t "])
def test_long_spaced_texts_take_time_in_proportion(pattern):
    """A table of single figures or letters is read once; the plain version decodes every stretch anew."""
    restorer = toxicity.Restorer({"idiot": 5, "garden": 9, "dog": 20})
    times = []
    for repeats in (100, 400):
        start = time.perf_counter()
        restorer.restore_spaced(pattern * repeats)
        times.append(time.perf_counter() - start)
    assert times[1] < 12 * times[0] + 0.1 and times[1] < 10

"""The stages of the corpus pipeline on odd tables, and masking against a plain replacement."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import spans

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows made up for the test: nulls, repeated rows, a long text and a made-up credential."""
    texts = [None, "", "the same short text", "the same short text", 'token = "f3a9c1d27be84560aa19"', "word " * 60_000]
    rows = [(i, t, None, None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[2:3] + [(None, "a text without an id", "en", "web", 20)], SCHEMA)


def kept(name: str, spark, docs, folder: str) -> list:
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()


def test_stages_on_odd_rows(spark, docs, sf_small):
    near = kept("SimHash near-dedup", spark, docs, sf_small)
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in near) == [(False, 0), (True, 0), (True, 2), (True, 2), (True, 4), (True, 5)]
    assert len(kept("benchmark decontamination", spark, docs, sf_small)) == docs.count()
    masked = {r.doc_id: r for r in kept("secret scans", spark, docs, sf_small)}
    assert "f3a9" not in masked[4].text and masked[4].n_chars == len(masked[4].text)
    assert masked[0].text is None and masked[2].text == "the same short text"
    assert len(kept("BPE encoding", spark, docs, sf_small)) == docs.count()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_without_documents(spark, docs, sf_small, name):
    assert kept(name, spark, docs.limit(0), sf_small) == []


def test_masked_text_equals_a_plain_replacement(spark):
    rng, rows = random.Random(4), []
    for _ in range(60):
        text = "".join(rng.choices("abé😀 ", k=30))
        found = sorted((at := rng.randrange(30), at + rng.randrange(1, 9)) for _ in range(rng.randrange(1, 5)))
        rows.append((text, [(start, 0, min(end, 30), "x", 1.0) for start, end in found]))
    df = spark.createDataFrame(rows, f"text string, spans array<{spans.SPAN}>")
    for row in df.withColumn("masked", spans.masked(F.col("text"), F.col("spans"), "#")).collect():
        hidden = {i for span in row.spans for i in range(span.start, span.end)}
        want = "".join("" if i in hidden and i - 1 in hidden else "#" if i in hidden else c for i, c in enumerate(row.text))
        assert row.masked == want, (row.text, row.spans)

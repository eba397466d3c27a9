"""Benchmark leaks and fingerprints against plain Python.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from marquee.llm import decontamination, sketches


def test_leaks(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (15, 30, 80, 3)]
    around = lambda words: " ".join([word() for _ in range(20)] + words + [word() for _ in range(20)])
    changed = [w if i % 6 else word() for i, w in enumerate(items[1])]
    docs = [(1, around(items[0])), (2, around([w.upper() + "!" for w in items[1]])), (3, around(changed)), (4, around(items[2][10:65])), (5, around(items[3])), (6, around(items[1][:9])), (7, None), (8, ""), (9, around([])), (1, around(items[0])), (None, around(items[0]))]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None)], "item_id int, text string")
    rows = spark.createDataFrame(docs, "doc_id int, text string")
    want = {(1, 0), (2, 1), (3, 1), (4, 2), (5, 3), (None, 0)}
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(rows, benchmark).collect()} == want
    assert decontamination.contaminated(rows, benchmark.limit(0)).collect() == []


def test_short_items_must_be_there_in_full(spark):
    items = ["yes", "two words", "What is it?", "one two three four"]
    docs = ["Well, YES.", "yesterday two; words", "what it is", "what is it", "one two three five", "0 one two three four", "two", ""]
    got = decontamination.contaminated(spark.createDataFrame(enumerate(docs), "doc_id int, text string"), spark.createDataFrame([*enumerate(items), (9, "?")], "item_id int, text string"))
    assert {tuple(r) for r in got.collect()} == {(0, 0, 1.0), (1, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0)}


def test_leaks_with_replaced_words(spark):
    """Wherever the replaced words are, four agreeing words of five are enough and fewer aren't."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(8))
    items = {n: [word() for _ in range(n)] for n in (5, 10, 20, 50, 200)}
    docs, want = [], {}
    for n, item in items.items():
        for extra in (0, 1):
            for _ in range(40):
                part = item[77:127] if n == 200 else item
                replaced = rng.sample(range(len(part)), len(part) // 5 + extra)
                inside = [word() if i in replaced else w for i, w in enumerate(part)]
                docs.append((len(docs), " ".join([word() for _ in range(rng.randrange(300))] + inside + [word() for _ in range(rng.randrange(9))])))
                if not extra:
                    want[len(docs) - 1, n] = 0.8
    benchmark = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id int, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id int, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == want


def test_leaks_in_blocks(spark, sf_small, monkeypatch):
    whole = {tuple(r) for r in decontamination.find_leaks(spark, sf_small).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_SEEDS", 5_000)
    assert whole and {tuple(r) for r in decontamination.find_leaks(spark, sf_small).collect()} == whole


def test_edited_texts(spark, sf_small):
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect())
    rows = {r.doc_id: r for r in sketches.fingerprint_documents(spark, sf_small).collect()}
    assert len(rows) == len(texts)
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert sum(r.near_edited for r in rows.values()) > 20 * sum(r.near_next for r in rows.values())


@pytest.mark.parametrize("rows", [[], [(5, "one")], [(1, None), (1, None), (None, "a b"), (None, "a b"), (7, "é" * 9)]])
def test_odd_fingerprints(spark, rows):
    got = sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.n_chars for r in got) == sorted(len(t or "") for _, t in rows)
    assert all(0 <= r.near_edited <= 1 and r.fingerprint for r in got)


def test_part_of_a_long_text(spark):
    words = [f"w{i}" for i in range(4000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[1000:2000]))], "long string, short string")
    both = sketches.add_fingerprint(sketches.add_fingerprint(df, sketches.F.col("long"), "a"), sketches.F.col("short"), "b")
    assert both.select(sketches.containment(sketches.F.col("a"), sketches.F.col("b"))).first()[0] > 0.99


def test_short_texts_are_found_in_long_ones(spark):
    """Each short text is a stretch of the long one that follows it, so it is contained in full, or not in it at all."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    rows, want = [], {}
    for i in range(120):
        long = [word() for _ in range(400)]
        at, n = rng.randrange(380), rng.randrange(5, 20)
        inside = i % 4 > 0
        want[2 * i] = float(inside)
        rows += [(2 * i, " ".join(long[at : at + n] if inside else [word() for _ in range(n)])), (2 * i + 1, " ".join(long))]
    got = {r.doc_id: r.near_next for r in sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: got[i] for i in want} == want

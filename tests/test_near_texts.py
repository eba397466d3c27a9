"""The nearest text within a few edits, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from marquee.operators.near_texts import nearest_texts
from marquee.plans import movie_documents as M


def edits(one: str, other: str) -> int:
    """Edit distance by filling the whole table."""
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def brute(asked: set, candidates: list, most: int) -> dict:
    """The smallest (distance, id, text) for each asked text."""
    best = {text: min(((edits(text, name), i, name) for i, name in candidates if abs(len(text) - len(name)) <= most), default=None) for text in asked}
    return {text: found for text, found in best.items() if found and found[0] <= most}


def slip(rng: random.Random, text: str, n: int) -> str:
    """A text with up to ``n`` characters inserted, deleted or replaced."""
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "\U0001f600"]) + text[at + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_no_near_text_is_missed(spark, most):
    rng = random.Random(most)
    # Made-up names: very short ones, all alike ones, long ones and one that is empty.
    names = ["", "a", "b", "ab", "é"] + ["".join(rng.choices("abé ", k=rng.randrange(1, 14))) for _ in range(150)] + [f"Night {i:03} (2001)" for i in range(0, 60, 7)] + ["x" * 700 + "y" * 600]
    candidates = [(f"{rng.randrange(999)}", name) for name in names]
    asked = {slip(rng, rng.choice(names), rng.randrange(most + 2)) for _ in range(250)} | {"", "a", slip(rng, names[-1], most), names[-1][1:]}
    got = nearest_texts(spark.createDataFrame([(t,) for t in asked] + [(None,)], "text string"), spark.createDataFrame(candidates + [("0", None)], "id string, text string"), most)
    assert {r.text: (r.distance, r.id, r.found) for r in got.collect()} == brute(asked, candidates, most)


def test_no_pairs_of_all_texts(spark):
    texts = spark.createDataFrame([("a", "1")], "text string, id string")
    plan = nearest_texts(texts, texts)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastExchange" not in plan  # one text gives many hashes
    assert nearest_texts(texts.limit(0), texts).collect() == nearest_texts(texts, texts.limit(0)).collect() == []


def test_titles(spark, sf_small):
    rows = M.resolve_misspelled_titles(spark, sf_small).collect()
    lines = {r.line_no: r.line for r in spark.read.parquet(f"{sf_small}/title_lines.parquet").collect()}
    assert {r.line_no: r.title for r in rows} == lines and len(rows) == len(lines)
    names = [(r._id, r.name) for r in M.latest_movies(spark, sf_small).collect()]
    want = brute(set(lines.values()), names, 2)
    assert {r.title: (r.distance, r._id, r.name) for r in rows if r._id is not None} == want
    assert {found[0] for found in want.values()} == {0, 1, 2} and len(want) < len(set(lines.values()))

"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marquee.llm import simhash
from marquee.llm.components import components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids: list, prints: list[int]) -> dict:
    """Smallest reachable id by comparing all pairs."""
    label = {i: i for i in ids}
    links = [(a, b) for a, x in zip(ids, prints) for b, y in zip(ids, prints) if a < b and (x ^ y).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "É a É\tb " * 9, "x y z " * 500])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_documents(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    prints = [plain_fingerprint(t or "") for t in docs.values()]
    want = groups(list(docs), prints)
    rows = simhash.group_documents(spark, sf_small).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in zip(docs, prints)}
    assert len(set(want.values())) < len(want)


def test_chains_and_dense_groups(spark):
    """Fingerprints made up to lie close together: a dense ball, a long chain, and strays."""
    rng = random.Random(1)
    center, chain, prints = rng.getrandbits(64), rng.getrandbits(64), set()
    for _ in range(150):
        prints.add(center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    for step in range(0, 60, 3):
        chain ^= 7 << step
        prints.add(chain)
    prints |= {rng.getrandbits(64) for _ in range(30)}
    prints = sorted(prints, key=lambda p: rng.random())
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    got = {r.id: r.component for r in simhash.group_close(spark.createDataFrame(rows, "id bigint, fingerprint bigint")).collect()}
    assert got == groups(list(range(len(prints))), prints)


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "no id at all"), (9, "quite another text")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, fingerprint int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(3, 2), (2, 2), (5, 5), (5, 5), (None, 5), (None, None), (9, 9)], key=repr)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_a_key_with_several_texts(spark):
    docs = spark.createDataFrame([(5, "one text"), (5, "another one"), (3, "one text"), (5, "one text")], "doc_id int, text string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 3), (5, 5)]


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {61: 60}


def test_components_around_hubs(spark):
    """Two stars with the smallest node at the end of a ray, and links between the rays of one."""
    links = [(1000, i) for i in range(300)] + [(2000, i) for i in range(1001, 1400)] + [(i, i + 1) for i in range(1001, 1100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in [*range(1, 300), 1000]} | {i: 1001 for i in [*range(1002, 1400), 2000]}

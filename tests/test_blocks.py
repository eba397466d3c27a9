"""Numbers sent along links a block of vertices at a time, against plain sums."""

from __future__ import annotations

import random
from collections import Counter

from marquee.operators import blocks


def test_sums_equal_plain_ones_and_need_few_rows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_BLOCKS", 3)
    monkeypatch.setattr(blocks, "HELD_LINKS", 500)  # links between two blocks come in several pieces
    draw = random.Random(5)
    # Made up for the test: vertex 0 links to all others, and some links are repeated.
    pairs = [(0, i) for i in range(1, 400)] + [(draw.randrange(400), draw.randrange(300)) for _ in range(3000)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    tables = {t.name for t in spark.catalog.listTables()}
    with blocks.Blocks(edges) as graph:
        once = graph.send(graph.filled(1.0)).cache()
        back = graph.send(once, back=True, scale=0.5)
        assert once.count() == 3  # a row for each block, not for each vertex
        got = {r.id: (r.degree, r.once, r.back) for r in graph.vertices.join(graph.by_vertex(once, "once"), "number").join(graph.by_vertex(back, "back"), "number").collect()}
        once.unpersist()
    arrived, degree, returned = Counter(d for _, d in pairs), Counter(s for s, _ in pairs), Counter()
    for s, d in pairs:
        returned[s] += arrived[d] / 2
    assert got == {v: (degree[v], arrived[v], returned[v]) for v in range(400)}
    assert {t.name for t in spark.catalog.listTables()} == tables

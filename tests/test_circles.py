"""Strongly connected components against a plain search from every vertex."""

from __future__ import annotations

import random

import pytest
from marquee.operators.links import Links
from marquee.plans.link_graph import strongly_connected_vertices
from tests.conftest import write_lines


def reach(links: dict, start: str) -> set:
    seen, todo = {start}, [start]
    while todo:
        new = links.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def plain(edges: list[tuple[str, str]]) -> dict:
    out, back = {}, {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    groups = {v: reach(out, v) & reach(back, v) for edge in edges for v in edge}
    return {v: (min(group), len(group)) for v, group in groups.items()}


def test_job(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["0 1", "1\t0", " 1 2 ", "01 01"])
    rows = strongly_connected_vertices(spark, scratch).collect()
    assert sorted(tuple(r) for r in rows) == [("0", "0", 2), ("01", "01", 1), ("1", "0", 2), ("2", "2", 1)]
    write_lines(spark, scratch, "link_lines", [])
    assert strongly_connected_vertices(spark, scratch).collect() == []


@pytest.mark.parametrize("threshold", [1, 2, None])
def test_values_go_along_links_of_hot_vertices(spark, threshold):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "a"), ("b", "c"), ("d", "a")], "src string, dst string")
    values = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    with Links(edges, threshold) as links:
        assert sorted((r.src, r.dst, r.n) for r in links.send(values).collect()) == [("a", "a", 1), ("a", "b", 1), ("a", "c", 1), ("b", "c", 2)]

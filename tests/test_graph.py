"""Graph reports against plain-Python counts over the same edge list."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from marquee.plans import link_graph as L
from marquee.sources.edges import read_edges
from tests.conftest import write_lines


def _pairs(spark, folder):
    return [(r.line_no, r.src, r.dst) for r in read_edges(spark, folder).collect()]


def test_structure_reports_match_python(spark, sf_small):
    edges = _pairs(spark, sf_small)
    verts = {v for _, s, d in edges for v in (s, d)}
    out = Counter(s for _, s, _ in edges)
    inn = Counter(d for _, _, d in edges)
    assert {r.id for r in L.graph_vertices(spark, sf_small).collect()} == verts
    assert {r.id: r.out_degree for r in L.out_degree(spark, sf_small).collect()} == {v: out.get(v, 0) for v in verts}
    assert {r.id: r.in_degree for r in L.in_degree(spark, sf_small).collect()} == {v: inn.get(v, 0) for v in verts}
    assert {r.id for r in L.dangling_vertices(spark, sf_small).collect()} == {v for v in verts if out.get(v, 0) == 0}
    copies = Counter((s, d) for _, s, d in edges)
    assert {(r.src, r.dst): r.copies for r in L.parallel_edge_report(spark, sf_small).collect()} == {
        k: c for k, c in copies.items() if c >= 2
    }
    summary = L.graph_summary(spark, sf_small).first()
    assert summary.n_vertices == len(verts) and summary.n_edges == len(edges)
    assert summary.n_distinct_edges == len(copies)
    assert summary.n_dangling == sum(1 for v in verts if out.get(v, 0) == 0)
    assert summary.n_self_loops == sum(1 for _, s, d in edges if s == d)
    adjacency = {r.id: r.neighbors for r in L.adjacency_lists(spark, sf_small).collect()}
    want = {v: [] for v in verts}
    for _, s, d in sorted(edges):
        want[s].append(d)
    assert adjacency == want


def test_id_collisions_and_padding(spark, scratch):
    # Made-up edge lines with padded and zero-led ids.
    write_lines(spark, scratch, "link_lines", ["  7\t007 ", "07 7", "x y", "+7 8", "8  08"])
    got = {r.int_id: r.ids for r in L.id_narrowing_collisions(spark, scratch).collect()}
    assert got == {7: ["+7", "007", "07", "7"], 8: ["08", "8"]}
    summary = L.graph_summary(spark, scratch).first()
    assert summary.n_vertices == 8 and summary.n_edges == 5


def test_empty_edge_list(spark, scratch):
    write_lines(spark, scratch, "link_lines", [])
    summary = L.graph_summary(spark, scratch).first()
    assert tuple(summary) == (0, 0, 0, 0, 0)
    assert L.pagerank_job(spark, scratch, out_dir=f"{scratch}/out").count() == 0
    assert L.approx_vertex_count(spark, scratch).first().n_vertices_approx == 0
    audit = L.audit_ranks(spark, scratch).first()
    assert audit.n_ranked == 0 and audit.total == 0 and not (audit.sum_ok or audit.all_positive or audit.in_range)


def test_rank_text_is_sorted_and_reads_back(spark, sf_small, scratch):
    out = f"{scratch}/ranks"
    ranks = {r.id: r.page_rank for r in L.pagerank_job(spark, sf_small, out_dir=out, single_file=True).collect()}
    lines = [r.value for r in spark.read.text(out).collect()]
    ids = [line.split(" ")[0] for line in lines]
    assert ids == sorted(ranks)
    assert all(float(line.split(" ")[1]) == ranks[line.split(" ")[0]] for line in lines)
    formatted = {r.id: r for r in L.format_rank_lines(spark, sf_small).collect()}
    for v, rank in ranks.items():
        assert float(formatted[v].line.split(" ")[1]) == rank
        assert formatted[v].display == f"{v} {rank:.6f}"


def test_estimates_are_within_their_bounds(spark, sf_small):
    edges = _pairs(spark, sf_small)
    verts = {v for _, s, d in edges for v in (s, d)}
    est = L.approx_vertex_count(spark, sf_small).first().n_vertices_approx
    assert abs(est - len(verts)) <= 0.05 * len(verts)
    counts = Counter(d for _, _, d in edges)
    top = L.approx_top_in_degree(spark, sf_small).collect()
    e = len(edges)
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20
    for r in top:
        assert abs(r.in_degree - counts[r.id]) <= 0.001 * e
        assert counts[r.id] >= twentieth - 0.002 * e
    ranks = sorted(r.page_rank for r in L.pagerank_job(spark, sf_small).collect())
    n = len(ranks)
    for r in L.approx_rank_quantiles(spark, sf_small).collect():
        pos = ranks.index(r.page_rank)
        assert abs(pos - r.q * n) <= 0.001 * n + 1


def test_edge_and_vertex_profiles(spark, sf_small):
    ranks = {r.id: r.page_rank for r in L.pagerank_job(spark, sf_small).collect()}
    edges = _pairs(spark, sf_small)
    out = Counter(s for _, s, _ in edges)
    rows = L.edges_with_source_rank(spark, sf_small).collect()
    assert len(rows) == len(edges)
    for r in rows:
        assert r.out_degree == out[r.src] and r.page_rank == ranks[r.src]
        assert abs(r.share - 0.85 * ranks[r.src] / out[r.src]) < 1e-18
    prof = {r.id: r for r in L.vertex_rank_profile(spark, sf_small).collect()}
    assert prof.keys() == ranks.keys()
    assert all(p.dangling == (out.get(v, 0) == 0) for v, p in prof.items())


def test_hubs_and_authorities(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["0 1", "0 2", "1 2", "2 0"])
    got = {r.id: (r.hub, r.authority) for r in L.hubs_and_authorities(spark, scratch).collect()}
    assert got["0"][0] == pytest.approx(0.850650806829) and got["2"][1] == pytest.approx(0.850650807203)
    assert got["1"] == pytest.approx((0.525731112390, 0.525731108234))

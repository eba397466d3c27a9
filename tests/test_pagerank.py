"""PageRank: exact small cases, matrix powers on real lines, resume and fixed point."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.blocks import Blocks
from marquee.operators.pagerank import RankWeights, RoundsInterrupted, by_vertex, initial_ranks, iterate, pagerank, prepare_graph, rank_step, run_rounds
from marquee.plans import link_graph
from marquee.sources.edges import read_edges
from tests.brute import matrix_ranks
from tests.conftest import write_lines

# Cases with values computed from the recurrence in exact fractions.
CASES = [
    ([("0", "1"), ("0", "2"), ("2", "3")], 1, {"0": 0.179166666667, "1": 0.214583333333, "2": 0.285416666667, "3": 0.320833333333}),
    ([("0", "1"), ("0", "2"), ("2", "3")], 10, {"0": 0.187616917751, "1": 0.209167137038, "2": 0.271550219287, "3": 0.331665725924}),
    ([("0", "1"), ("0", "1"), ("0", "2")], 10, {"0": 0.333333333333, "1": 0.367674879005, "2": 0.298991787661}),
    ([("0", "1"), ("0", "2")], 10, {"0": 0.333333333333, "1": 0.333333333333, "2": 0.333333333333}),
    ([("0", "0"), ("0", "1")], 10, {"0": 0.654536955524, "1": 0.345463044476}),
    ([("a", "a")], 10, {"a": 1.0}),
    ([("0", "1"), ("1", "2"), ("2", "0")], 10, {"0": 0.333333333333, "1": 0.333333333333, "2": 0.333333333333}),
    ([("2", "10"), ("10", "1"), ("01", "1")], 10, {"01": 0.150175572996, "1": 0.415150356466, "10": 0.284498497543, "2": 0.150175572996}),
]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


@pytest.mark.parametrize("pairs,rounds,expected", CASES)
def test_exact_cases(spark, pairs, rounds, expected):
    got = {r.id: r.page_rank for r in pagerank(_edges(spark, pairs), rounds=rounds).collect()}
    assert got.keys() == expected.keys()
    for v, want in expected.items():
        assert abs(got[v] - want) < 1e-11


@pytest.mark.parametrize("pairs,rounds,expected", CASES[1:4])
def test_hot_sources_take_the_broadcast_path(spark, pairs, rounds, expected):
    got = {r.id: r.page_rank for r in pagerank(_edges(spark, pairs), rounds=rounds, hot_threshold=1).collect()}
    for v, want in expected.items():
        assert abs(got[v] - want) < 1e-11


def test_empty_graph_gives_no_rows(spark):
    assert pagerank(_edges(spark, []), rounds=10).count() == 0


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError):
        RankWeights(0.1, 0.85, 0.10)


def test_matches_matrix_powers_on_link_lines(spark, sf_small):
    edges = read_edges(spark, sf_small)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    want = matrix_ranks(pairs)
    got = {r.id: r.page_rank for r in link_graph.pagerank_job(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[v] - want[v]) for v in want) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_partitioning_changes_nothing(spark, sf_small):
    edges = read_edges(spark, sf_small)
    a = {r.id: r.page_rank for r in pagerank(edges, partitions=3).collect()}
    b = {r.id: r.page_rank for r in pagerank(edges, partitions=7, hot_threshold=20).collect()}
    assert max(abs(a[v] - b[v]) for v in a) < 1e-15


def test_round_trace_tracks_mass(spark, sf_small):
    trace = link_graph.pagerank_round_trace(spark, sf_small).orderBy("round").collect()
    assert [r.round for r in trace] == list(range(1, 11))
    assert all(abs(r.total - 1.0) < 1e-9 for r in trace)
    assert trace[-1].max_change < trace[0].max_change


def test_resume_after_stop_gives_identical_rows(spark, sf_small, scratch):
    full = {r.id: r.page_rank for r in link_graph.pagerank_job(spark, sf_small).collect()}
    state = f"{scratch}/state"
    with pytest.raises(RoundsInterrupted):
        link_graph.pagerank_resume(spark, sf_small, state_dir=state, stop_after=4)
    with pytest.raises(RoundsInterrupted):
        link_graph.pagerank_resume(spark, sf_small, state_dir=state, stop_after=3)
    resumed = {r.id: r.page_rank for r in link_graph.pagerank_resume(spark, sf_small, state_dir=state).collect()}
    assert resumed.keys() == full.keys()
    assert max(abs(resumed[v] - full[v]) for v in full) < 1e-15


def test_fixed_point_is_a_fixed_point(spark, scratch):
    # A small graph with a hub, a dangling vertex and a self-loop, made up for the test.
    write_lines(spark, scratch, "link_lines", ["1 2", "2 1", "3 1", "1 4", "4 4", "5 1"])
    out = link_graph.pagerank_to_fixed_point(spark, scratch).collect()
    got = {r.id: r.page_rank for r in out}
    again = matrix_ranks([("1", "2"), ("2", "1"), ("3", "1"), ("1", "4"), ("4", "4"), ("5", "1")], rounds=None)
    assert max(abs(got[v] - again[v]) for v in got) < 1e-12
    assert all(r.rounds >= 1 for r in out)


def test_closed_circles_settle_in_few_rounds(spark, scratch):
    # Plain rounds would need about 270: the closed circles 3-4 and 5-6-7 keep nine tenths of every change.
    pairs = [("1", "2"), ("2", "1"), ("1", "3"), ("3", "4"), ("4", "3"), ("2", "5"), ("5", "6"), ("6", "7"), ("7", "5"), ("8", "1"), ("1", "9")]
    write_lines(spark, scratch, "link_lines", [" ".join(pair) for pair in pairs])
    out = link_graph.pagerank_to_fixed_point(spark, scratch).collect()
    want = matrix_ranks(pairs, rounds=None)
    assert {r.id for r in out} == want.keys() and max(abs(r.page_rank - want[r.id]) for r in out) < 1e-12
    assert all(1 <= r.rounds < 60 for r in out)


def test_one_round_and_malformed_lines(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["0 1", "0\t 2", " 2 3 "])
    got = {r.id: r.page_rank for r in link_graph.pagerank_one_round(spark, scratch).collect()}
    assert abs(got["3"] - 0.320833333333) < 1e-11
    bad = f"{scratch}/bad"
    write_lines(spark, bad, "link_lines", ["0 1", "0 1 2"])
    with pytest.raises(Exception, match="exactly two tokens"):
        link_graph.graph_vertices(spark, bad).collect()
    blank = f"{scratch}/blank"
    write_lines(spark, blank, "link_lines", ["0 1", ""])
    with pytest.raises(Exception, match="exactly two tokens"):
        link_graph.in_degree(spark, blank).select("in_degree").collect()


def test_iterate_stops_when_asked(spark):
    graph = prepare_graph(_edges(spark, [("0", "1"), ("1", "0")]))
    with pytest.raises(RoundsInterrupted):
        iterate(graph, 10, stop_after=2)
    graph.release()


def test_audit_flags(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["a a"])
    row = link_graph.audit_ranks(spark, scratch).first()
    assert row.n_ranked == 1 and row.missing == 0 and row.extra == 0
    assert row.sum_ok and not row.in_range and not row.differentiated


def test_unsettled_ranks_are_an_error(spark):
    graph = prepare_graph(_edges(spark, [("0", "1"), ("1", "0"), ("2", "0")]))
    with pytest.raises(RuntimeError, match="still change"):
        iterate(graph, None, tolerance=1e-12, max_rounds=2)
    graph.release()


def test_resume_survives_a_crash_and_starts_anew_when_finished(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["0 1", "1 0", "2 0", "0 3"])
    state = f"{scratch}/state"
    tables = {t.name for t in spark.catalog.listTables()}
    with pytest.raises(RoundsInterrupted):
        link_graph.pagerank_resume(spark, scratch, state_dir=state, stop_after=2)
    (run,) = os.listdir(state)
    # A half-written round and its unfinished record, as a crash inside a round leaves them.
    os.makedirs(f"{state}/{run}/rounds/round-00003-00000000")
    os.makedirs(f"{state}/{run}/finished/00003-v0")
    got = {r.id: r.page_rank for r in link_graph.pagerank_resume(spark, scratch, state_dir=state).collect()}
    want = matrix_ranks([("0", "1"), ("1", "0"), ("2", "0"), ("0", "3")])
    assert got.keys() == want.keys() and max(abs(got[v] - want[v]) for v in want) < 1e-12
    write_lines(spark, scratch, "link_lines", ["a b"])
    again = link_graph.pagerank_resume(spark, scratch, state_dir=state)
    assert {r.id for r in again.collect()} == {"a", "b"}
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_rank_of_every_round(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["0 1", "0 2", "2 3"])
    rows = {(r.id, r.round): r for r in link_graph.rank_stability_across_rounds(spark, scratch).collect()}
    assert len(rows) == 40
    assert abs(rows["0", 1].growth - 0.716666666667) < 1e-11 and abs(rows["0", 2].growth - 1.036240310078) < 1e-11
    assert all(abs(sum(rows[v, k].page_rank for v in "0123") - 1) < 1e-12 for k in range(1, 11))


def test_edges_of_a_hot_source_are_spread(spark):
    edges = _edges(spark, [("hub", str(i)) for i in range(2000)] + [("1", "hub")])
    with prepare_graph(edges, partitions=4, hot_threshold=100) as graph:
        assert graph.hot_edges.groupBy(F.input_file_name()).count().count() == 4
        assert graph.edges.count() == 1


def test_vertex_ids_keep_their_type(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    assert {r.id: round(r.page_rank, 12) for r in pagerank(edges).collect()} == {1: 0.5, 2: 0.5}


def test_rounds_do_not_sort_the_links(spark):
    with prepare_graph(_edges(spark, [("0", "1"), ("1", "0"), ("1", "2")])) as graph:
        plan = rank_step(graph, initial_ranks(graph), 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan


def test_rounds_keep_a_row_for_each_block(spark):
    # Made up for the test: a hub that links to all others, whose links are set apart, and a ring.
    pairs = [("hub", str(i)) for i in range(500)] + [(str(i), str((i + 1) % 400)) for i in range(400)]
    with Blocks(_edges(spark, pairs), hot_threshold=100) as graph:
        ranks, history = run_rounds(graph)
        assert ranks.count() == graph.count == 8 and len(history) == 10
        got = {r.id: r.page_rank for r in by_vertex(graph, ranks).collect()}
    want = matrix_ranks(pairs)
    assert got.keys() == want.keys() and max(abs(got[v] - want[v]) for v in want) < 1e-12

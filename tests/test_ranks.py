"""Rank reports: typed text, SQL lookups, joins and the CSV export."""

from __future__ import annotations

import pytest

from marquee.plans import link_graph as L
from marquee.plans import rank_report as R
from tests.conftest import write_lines

# Ranks and names made up for the test: a tie at the top, a padded id, a name of two words.
RANKS = ["2\t0.3", " 05  4.0E-1 ", "9 0.4 spare", "14 1e-3"]
NAMES = ["2 Noor", "5 Ilse Maria", "9 Tam", "14 Ōe"]


@pytest.fixture()
def small(spark, scratch):
    write_lines(spark, scratch, "rank_lines", RANKS)
    write_lines(spark, scratch, "name_lines", NAMES)
    return scratch


def test_lookups(spark, small):
    import struct

    def as_float(x):
        return struct.unpack("f", struct.pack("f", x))[0]

    assert [r.page_rank for r in R.rank_of_vertex(spark, small).collect()] == [as_float(0.3)]
    top = R.top_ranked_vertex(spark, small).first()
    assert (top.id, top.page_rank) == (5, as_float(0.4))


def test_export_csv_round_trip(spark, small, scratch):
    out = f"{scratch}/csv"
    rows = R.rank_names_export(spark, small, out_dir=out).collect()
    assert sorted((r.id, r.name) for r in rows) == [(2, "Noor"), (5, "Ilse"), (9, "Tam"), (14, "Ōe")]
    header = spark.read.text(out).collect()[0].value
    assert header == "id,name,page_rank"
    assert spark.catalog.tableExists("pageranks") and spark.catalog.tableExists("names")


def test_join_multiplies_and_drops(spark, scratch):
    write_lines(spark, scratch, "rank_lines", ["7 0.5", "07 0.25", "8 0.1", "9 nan"])
    write_lines(spark, scratch, "name_lines", ["7 Ann Marie", "+7 Bo", "7 Cy", "10 Dee"])
    joined = R.join_rank_names(spark, scratch).collect()
    assert len(joined) == 6 and {r.name for r in joined} == {"Ann", "Bo", "Cy"}
    missing = sorted(r.id for r in R.ranks_without_names(spark, scratch).collect())
    assert missing == [8, 9]
    dup = R.duplicate_name_ids(spark, scratch).collect()
    assert [(r.id, r.n_lines, r.names) for r in dup] == [(7, 3, ["Ann", "Bo", "Cy"])]
    top = R.top_ranked_vertex(spark, scratch).first()
    assert top.id == 9  # NaN counts as the largest rank
    top_k = R.top_k_named_ranks(spark, scratch).collect()
    assert [r.pos for r in top_k] == [1, 2, 3, 4, 5, 6]
    assert [(r.name, r.page_rank) for r in top_k[:3]] == [("Ann", 0.5), ("Bo", 0.5), ("Cy", 0.5)]


def test_handoff_narrows_ids(spark, scratch):
    write_lines(spark, scratch, "link_lines", ["07 1", "7 1", "1 2"])
    write_lines(spark, scratch, "name_lines", ["7 Seven", "1 One", "2 Two"])
    rows = R.pagerank_names_export(spark, scratch, work_dir=f"{scratch}/work").collect()
    assert sorted((r.id, r.name) for r in rows) == [(1, "One"), (2, "Two"), (7, "Seven"), (7, "Seven")]
    write_lines(spark, scratch, "rank_lines", ["7 0.5", "1 0.25"])
    ranks = {r.id: r.page_rank for r in L.pagerank_job(spark, scratch).collect()}
    drift = {(r.id, r.line_no): r for r in L.rank_drift_vs_earlier(spark, scratch).collect()}
    assert set(drift) == {("07", 1), ("7", 1), ("1", 2)}
    assert drift[("07", 1)].new_rank == ranks["07"] and abs(drift[("1", 2)].delta - (ranks["1"] - 0.25)) < 1e-12


def test_bad_rank_line_fails(spark, scratch):
    write_lines(spark, scratch, "rank_lines", ["1 0.5", "a 0.5"])
    with pytest.raises(Exception, match="32-bit integer"):
        R.parse_rank_lines(spark, scratch).collect()


def test_report_answers_the_lookups(spark, small, scratch):
    R.rank_names_export(spark, small, out_dir=f"{scratch}/csv")
    answers = {q: spark.read.json(R.answers_dir(f"{scratch}/csv", q)).collect() for q in ("rank_of_vertex", "top_ranked")}
    assert [round(r.page_rank, 6) for r in answers["rank_of_vertex"]] == [0.3]
    assert [(r.id, round(r.page_rank, 6)) for r in answers["top_ranked"]] == [(5, 0.4)]


@pytest.mark.parametrize("bad", ["3 abc", "x 0.5"])
@pytest.mark.parametrize("job", [R.rank_of_vertex, R.ranks_without_names, R.top_k_named_ranks, R.top_ranked_vertex])
def test_any_bad_rank_line_fails_every_job(spark, scratch, bad, job):
    write_lines(spark, scratch, "rank_lines", ["2 0.5", "4 0.1", bad])
    write_lines(spark, scratch, "name_lines", ["2 Noor"])
    with pytest.raises(Exception, match="not a number|32-bit integer"):
        job(spark, scratch).collect()


def test_sql_over_text_under_any_schema(spark, scratch):
    with open(f"{scratch}/visits", "w") as file:
        file.write("007 2024-02-29 true 1.50 more words\n 8\t2024-03-01 false 2\n")
    texts = {"visits": ("visits", "page smallint, day date, paid boolean, price decimal(5,2)")}
    rows = R.report_over_text(spark, scratch, "SELECT page, day, price FROM {visits} WHERE paid", texts, f"{scratch}/out", sep=";").collect()
    assert [(r.page, str(r.day), str(r.price)) for r in rows] == [(7, "2024-02-29", "1.50")]
    assert spark.read.text(f"{scratch}/out").first().value == "page;day;price"
    for bad in ("page smallint, day int", "page smallint, day date, paid boolean, price float, a string, b string, c string", "page date"):
        with pytest.raises(Exception, match="not a|fewer than"):
            R.report_over_text(spark, scratch, "SELECT count(*) FROM {visits}", {"visits": ("visits", bad)})


def test_rank_of_linking_pages(spark, scratch):
    for name, lines in {"link_lines": "1 2\n01 2\n3 2\n2 1\n9 1\n", "rank_lines": "1 0.5\n3 0.25\n3 0.75\n", "name_lines": "2 Two\n2 Two again\n2 Deux\n1 One\n"}.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(lines)
    got = R.report_over_text(spark, scratch).collect()
    assert sorted((r.id, r.name, r.n_matches, r.mean_source_rank) for r in got) == [(2, "Deux", 4, 0.5), (2, "Two", 4, 0.5)]

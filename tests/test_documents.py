"""Document jobs: hand-worked documents, the stored collection, and records of the same files."""

from __future__ import annotations

import os

import pytest

from marquee.operators.records import superseded
from marquee.plans import movie_documents as M
from tests.brute import csv_fields, matrix_ranks, records
from tests.conftest import write_lines

TABLES = {
    "movie": "movie_lines",
    "person": "person_lines",
    "director": "director_lines",
    "cast": "cast_lines",
    "movie_director": "movie_director_lines",
}

# Small movie files made up for the test: late corrections, short lines,
# quoted titles, repeated and dangling links.
SMALL = {
    "movie": [
        "1,Alpha (2001),2001,8.1",
        "2,Beta (2002),2002",
        "3,Gamma (2003),2003,",
        "4,Too Short",
        '5," Delta, ""The"" (2005) ",2005,7.0,extra',
        "1,Alpha Redux (2001),2001,8.4",
        "2,Short Again",
        "6,Beta (2002),,",
    ],
    "person": ["10,Ann,Lee,F", "11,Bo,Kim,M", "12,Cy,NoGender", "11,Bob,Kim,M"],
    "director": ["20,Dee,Fox", "21,Eli,Ray"],
    "cast": ["11,1,Hero", "10, 1 ,", "11,1,Hero", "12,1,Dropped person", "99,1,Unknown person", "10,4,Dropped movie", "10,3"],
    "movie_director": ["21,1", "20,1", "20,5", "99,2"],
}


def _doc_dict(row) -> dict:
    d = row.asDict(recursive=True)
    return {k: d[k] for k in ("_id", "name", "year", "rank", "cast", "directors")}


def _documents(spark, folder) -> dict[str, dict]:
    return {r._id: _doc_dict(r) for r in M.movie_documents(spark, folder).collect()}


def _lines_of(spark, folder):
    out = {}
    for kind, table in TABLES.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet").collect()
        out[kind] = [(r.line_no, r.line) for r in rows]
    return out


@pytest.fixture()
def small_dir(spark, scratch):
    for kind, table in TABLES.items():
        write_lines(spark, scratch, table, SMALL[kind])
    return scratch


def test_small_files_build_expected_documents(spark, small_dir):
    got = {r._id: _doc_dict(r) for r in M.movie_documents(spark, small_dir).collect()}
    assert sorted(got) == ["1", "2", "3", "5", "6"]
    assert got["1"]["name"] == "Alpha Redux (2001)" and got["1"]["rank"] == "8.4"
    assert [c["role"] for c in got["1"]["cast"]] == ["Hero", "", "Hero"]
    assert [c["fname"] for c in got["1"]["cast"]] == ["Bob", "Ann", "Bob"]
    assert [d["did"] for d in got["1"]["directors"]] == ["21", "20"]
    assert got["2"]["rank"] is None and got["2"]["cast"] == [] and got["2"]["directors"] == []
    assert got["3"]["rank"] == ""
    assert got["5"]["name"] == 'Delta, "The" (2005)' and [d["did"] for d in got["5"]["directors"]] == ["20"]
    assert got["6"]["year"] == "" and got["6"]["rank"] == ""
    summary = {r._id: r for r in M.summarize_documents(spark, small_dir).collect()}
    assert summary["1"].directors == "Eli Ray, Dee Fox" and summary["1"].cast_count == 3
    hit = M.lookup_movie_by_name(spark, small_dir, "Beta (2002)").collect()
    assert [r._id for r in hit] == ["2"]
    assert M.lookup_movie_by_name(spark, small_dir, "Alpha (2001)").count() == 0


def test_lookup_store_and_json_roundtrip(spark, sf_small, scratch):
    import json

    store = f"{scratch}/store"
    stored = M.load_movie_documents(spark, sf_small, store_dir=store)
    want = _documents(spark, sf_small)
    assert stored.count() == len(want)
    found = M.lookup_in_store(spark, store).collect()
    direct = M.lookup_movie_by_name(spark, sf_small).collect()
    assert found == direct and len(found) == 1
    matches = sorted(k for k, d in want.items() if d["name"] == M.DEFAULT_TITLE)
    assert found[0]._id == matches[0]
    exported = {r._id: json.loads(r.json) for r in M.export_documents_json(spark, sf_small, f"{scratch}/json").collect()}
    assert exported == want


def test_missing_side_files_act_as_empty(spark, scratch):
    write_lines(spark, scratch, "movie_lines", ["1,A,2001", "2,B,2002,9"])
    docs = M.load_movie_documents(spark, scratch, store_dir=f"{scratch}/store").collect()
    assert len(docs) == 2 and all(d.cast == [] and d.directors == [] for d in docs)
    with pytest.raises(Exception):
        M.load_movie_documents(spark, f"{scratch}/nothing-here").collect()


@pytest.mark.parametrize("cut", [0, 3, 200, 10_000_000])
def test_upsert_equals_full_build(spark, sf_small, scratch, cut):
    full = {r._id: _doc_dict(r) for r in M.movie_documents(spark, sf_small).collect()}
    merged = {r._id: _doc_dict(r) for r in M.upsert_documents_incremental(spark, sf_small, cut, f"{scratch}/s").collect()}
    assert merged == full


def test_change_log_against_two_builds(spark, sf_small, scratch):
    cut = 200
    for table in TABLES.values():
        spark.read.parquet(f"{sf_small}/{table}.parquet").where(f"line_no <= {cut}").write.parquet(f"{scratch}/{table}.parquet")
    old, new = _documents(spark, scratch), _documents(spark, sf_small)
    want = {k: ("inserted" if k not in old else "updated") for k in new if old.get(k) != new[k]}
    got = {r._id: r.change for r in M.document_change_log(spark, sf_small, cut).collect()}
    assert got == want


def test_entity_and_link_reports(spark, sf_small):
    lines = _lines_of(spark, sf_small)
    docs = _documents(spark, sf_small)
    movies = {r._id: r for r in M.latest_movies(spark, sf_small).collect()}
    assert movies.keys() == docs.keys()
    assert all(movies[k].name == docs[k]["name"] and movies[k].rank == docs[k]["rank"] for k in docs)
    per_year = {r.year: r.n_movies for r in M.movies_per_year(spark, sf_small).collect()}
    assert sum(per_year.values()) == len(docs)
    names = {}
    for k, d in docs.items():
        names.setdefault(d["name"], []).append(k)
    dup = {r.name: (r.n_movies, r.ids) for r in M.duplicate_movie_names(spark, sf_small).collect()}
    assert dup == {n: (len(v), sorted(v)) for n, v in names.items() if len(v) > 1}
    short = M.quarantine_short_records(spark, sf_small).collect()
    for r in short:
        assert len(csv_fields(r.line)) == r.n_fields
    kinds = {t: k for k, t in TABLES.items()}
    want_short = sum(
        1 for k, v in lines.items() for _, s in v if len(csv_fields(s)) < {"movie": 3, "person": 4, "director": 3, "cast": 3, "movie_director": 2}[k]
    )
    assert len(short) == want_short and all(r.file in kinds for r in short)
    largest = M.largest_casts(spark, sf_small).collect()
    ranked = sorted(docs.values(), key=lambda d: (-len(d["cast"]), d["_id"]))[:10]
    assert [(r.pos, r._id, r.cast_count) for r in largest] == [(i + 1, d["_id"], len(d["cast"])) for i, d in enumerate(ranked)]
    films = {r.pid: (r.movies, r.n_links) for r in M.person_filmography(spark, sf_small).collect()}
    persons = {p[0] for _, p in records(lines["person"], "person")}
    want_films = {}
    for _, p in records(lines["cast"], "cast"):
        if p[1] in docs and p[0] in persons:
            want_films.setdefault(p[0], []).append(p[1])
    assert films == {k: (v, len(v)) for k, v in want_films.items()}
    audit = M.audit_documents(spark, sf_small).first()
    assert audit.n_documents == len(docs) and audit.missing_cast == 0 and audit.nonempty
    assert audit.with_cast == sum(1 for d in docs.values() if d["cast"])


def test_titles_are_looked_up_in_the_store(spark, small_dir, scratch):
    M.load_movie_documents(spark, small_dir, store_dir=f"{scratch}/store")
    write_lines(spark, scratch, "title_lines", ["Beta (2002)", "Beta (2002)", "beta (2002)", "", " Alpha Redux (2001)", "Alpha Redux (2001)"])
    got = {r._id: (r.name, r.directors, r.cast_count) for r in M.lookup_titles_batch(spark, scratch, f"{scratch}/store").collect()}
    assert got == {
        "1": ("Alpha Redux (2001)", "Eli Ray, Dee Fox", 3),
        "2": ("Beta (2002)", "", 0),
        "6": ("Beta (2002)", "", 0),
    }


def test_text_files_give_the_documents_of_the_tables(spark, small_dir, scratch):
    want = {r._id: _doc_dict(r) for r in M.load_movie_documents(spark, small_dir).collect()}
    for kind, lines in SMALL.items():
        os.makedirs(f"{scratch}/text/{TABLES[kind]}")
        # The first file is the shorter one, so order by name differs from order by size.
        for name, part in (("a.txt", lines[:1]), ("b.txt", lines[1:])):
            with open(f"{scratch}/text/{TABLES[kind]}/{name}", "w", encoding="utf-8") as f:
                f.write("".join(f"{line}\n" for line in part))
    got = {r._id: _doc_dict(r) for r in M.load_text_documents(spark, f"{scratch}/text").collect()}
    assert got == want
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        M.load_text_documents(spark, f"{scratch}/missing")


def test_cast_graph_ranks_both_ends_of_embedded_links(spark, small_dir):
    got = {r.id: (r.kind, r.page_rank) for r in M.cast_graph_pagerank(spark, small_dir).collect()}
    # Embedded links: 11-1 twice, 10-1 once; each gives one edge either way.
    want = matrix_ranks([("p:11", "m:1")] * 2 + [("m:1", "p:11")] * 2 + [("p:10", "m:1"), ("m:1", "p:10")])
    assert {k: v[0] for k, v in got.items()} == {"p:11": "person", "p:10": "person", "m:1": "movie"}
    assert max(abs(got[v][1] - want[v]) for v in want) < 1e-12


@pytest.mark.parametrize("span", [1, 7, 1 << 20])
def test_superseded_records_of_one_dominant_id(spark, span):
    """Nine in ten records have one id; its records are spread over many tasks for a small span."""
    rows = [("a" if i % 10 else f"b{i % 3}", 3 * i) for i in range(400)]
    following = {}
    want = set()
    for key, line_no in reversed(rows):
        if key in following:
            want.add((key, line_no, following[key]))
        following[key] = line_no
    got = superseded(spark.createDataFrame(rows, "id string, line_no bigint"), "id", span=span)
    assert {tuple(r) for r in got.collect()} == want

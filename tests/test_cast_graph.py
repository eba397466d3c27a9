"""Persons and movies related through casts: hand-worked cases and a breadth-first search."""

from __future__ import annotations

import pytest

from marquee.operators.blocks import Blocks
from marquee.plans import movie_documents as M
from tests.conftest import write_lines


def _links(spark, pairs):
    return spark.createDataFrame([tuple(pair.split("-")) for pair in pairs.split()], "pid string, mid string")


def test_jobs_use_embedded_entries_only(spark, scratch):
    # Made-up files: person 12 has no record, movie 7 neither, so their links are in no document.
    write_lines(spark, scratch, "movie_lines", ["1,One,2001", "2,Two,2002", "3,Three,2003", "2,Two again,2002"])
    write_lines(spark, scratch, "person_lines", ["10,Ann,Lee,F", "11,Bo,Kim,M", "13,Di,Fox,F", "11,Bob,Kim,M"])
    write_lines(spark, scratch, "cast_lines", ["10,1,", "11,1,", "12,1,", "12,2,", "13,2,", "10,7,", "13,7,"])
    got = {r.pid: (r.fname, r.lname, r.distance) for r in M.degrees_of_separation(spark, scratch, "10").collect()}
    assert got == {"10": ("Ann", "Lee", 0), "11": ("Bob", "Kim", 1), "13": ("Di", "Fox", None)}
    assert [tuple(r) for r in M.related_movies(spark, scratch, "1").collect()] == [("2", "Two again", 0.0)]


def test_separation_equals_a_search_over_documents(spark, sf_small):
    casts = [{entry.pid for entry in r.cast} for r in M.movie_documents(spark, sf_small).select("cast").collect()]
    want = dict.fromkeys(set().union(*casts))
    newest, step = {"1"} & want.keys(), 0
    while newest:
        want.update(dict.fromkeys(newest, step))
        newest = {pid for cast in casts if cast & newest for pid in cast if want[pid] is None}
        step += 1
    assert {r.pid: r.distance for r in M.degrees_of_separation(spark, sf_small).collect()} == want

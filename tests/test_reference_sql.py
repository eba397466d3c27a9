"""Every job with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from marquee.plans import link_graph, movie_documents, rank_report, reference_sql
from marquee.sources import edges as edge_source
from tests.conftest import data_root

MODULES = (movie_documents, link_graph, rank_report, edge_source)
TABLES = (
    "movie_lines", "person_lines", "director_lines", "cast_lines", "movie_director_lines",
    "link_lines", "rank_lines", "name_lines",
)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def canon(value):
    """A comparable form: floats rounded, structs as sorted item tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 12)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=True))
    return value


def duckdb_rows(sql, sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name):
    sf_dir = os.path.join(data_root(), "sf0.001")
    names, want = duckdb_rows(reference_sql()[name], sf_dir)
    df = job(name)(spark, sf_dir)
    assert df.columns == names
    got = [r.asDict(recursive=True) for r in df.collect()]
    assert sorted(repr(canon(r)) for r in got) == sorted(repr(canon(r)) for r in want)

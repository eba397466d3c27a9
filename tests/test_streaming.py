"""Streaming jobs: results equal the batch jobs, restarts neither lose nor repeat."""

from __future__ import annotations

import pytest

from marquee.operators.pagerank import pagerank
from marquee.plans import movie_documents as M
from marquee.streaming.movie_documents import maintain_documents


def _arrive(spark, folder, lines, start=1):
    """Append one arrival file of line-table rows to ``folder``."""
    rows = [(start + i, s) for i, s in enumerate(lines)]
    spark.createDataFrame(rows, "line_no bigint, line string").coalesce(1).write.mode("append").parquet(folder)
    return start + len(lines)


def test_documents_stream_resolves_late_movies(spark, scratch):
    # Made-up movie files arriving in three batches: links before their movie and person.
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    folders = {k: f"{scratch}/in/{k}" for k in ("movie", "person", "director", "cast", "movie_director")}
    _arrive(spark, folders["cast"], ["10,1,Lead", "11,2,"])
    _arrive(spark, folders["movie_director"], ["20,1"])
    _arrive(spark, folders["movie"], ["2,Two (2002),2002"])
    _arrive(spark, folders["person"], ["11,Bo,Kim,M"])
    _arrive(spark, folders["director"], ["21,Eli,Ray"])
    maintain_documents(spark, folders, state, ckpt)
    _arrive(spark, folders["movie"], ["1,One (2001),2001,7"], 2)
    _arrive(spark, folders["person"], ["10,Ann,Lee,F"], 2)
    _arrive(spark, folders["director"], ["20,Dee,Fox"], 2)
    _arrive(spark, folders["cast"], ["10,1,Lead"], 3)
    docs = {r._id: r for r in maintain_documents(spark, folders, state, ckpt).collect()}
    assert sorted(docs) == ["1", "2"]
    assert [(c.pid, c.role) for c in docs["1"].cast] == [("10", "Lead"), ("10", "Lead")]
    assert [d.did for d in docs["1"].directors] == ["20"]
    assert [(c.pid, c.fname) for c in docs["2"].cast] == [("11", "Bo")]
    batch = {r._id: r.asDict(recursive=True) for r in M.movie_documents(spark, _as_dataset(spark, scratch, folders)).collect()}
    assert {k: v.asDict(recursive=True) for k, v in docs.items()} == batch


def _as_dataset(spark, scratch, folders):
    """The arrived files gathered into one dataset folder for the batch job."""
    tables = {"movie": "movie_lines", "person": "person_lines", "director": "director_lines", "cast": "cast_lines", "movie_director": "movie_director_lines"}
    out = f"{scratch}/dataset"
    for kind, folder in folders.items():
        spark.read.parquet(folder).write.mode("overwrite").parquet(f"{out}/{tables[kind]}.parquet")
    return out

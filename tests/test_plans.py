"""Physical plans: pushdown, pruning, top-k without a global sort, no Python."""

from __future__ import annotations

from pyspark.sql import functions as F
from marquee.plans import link_graph, movie_documents, rank_report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_casts_are_counted_without_gathering_them(spark, sf_small):
    for df in (
        movie_documents.summarize_documents(spark, sf_small),
        movie_documents.lookup_movie_by_name(spark, sf_small),
        movie_documents.largest_casts(spark, sf_small),
    ):
        assert "gender" not in _plan(df) and "role" not in _plan(df)


def test_point_lookup_prunes_columns(spark, sf_small):
    plan = _plan(rank_report.rank_of_vertex(spark, sf_small))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


def test_no_python_evaluation_in_the_jobs(spark, sf_small):
    for df in (
        movie_documents.summarize_documents(spark, sf_small),
        link_graph.graph_summary(spark, sf_small),
        rank_report.join_rank_names(spark, sf_small),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

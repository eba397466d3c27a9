"""Rank report jobs: typed rank and name tables, SQL lookups, CSV export.

Rank lines (``rank_lines``) and name lines (``name_lines``) of a dataset
folder are read as typed tables (see :mod:`marquee.sources.rank_text`) and
exposed as the views ``pageranks(id, page_rank)`` and ``names(id, name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import ranks as R
from marquee.plans.link_graph import ranks_of, write_rank_text
from marquee.sources.lines import read_line_table, read_text_lines, table_path
from marquee.sources.rank_text import parse_name_text, parse_rank_text, read_typed_text
from marquee.sources.storage import new_work_dir

JOINED_SCHEMA = "id int, name string, page_rank float"

#: View name, text and schema of what :func:`report_over_text` reads by default.
REPORT_TEXTS = {
    "links": ("link_lines", "src bigint, dst bigint"),
    "pageranks": ("rank_lines", "id bigint, page_rank double"),
    "names": ("name_lines", "id bigint, name string"),
}

# How highly ranked the pages are that link to each named page.  Links are summed up by target before names are joined.
RANK_OF_LINKING_PAGES_SQL = """
WITH linked AS (
    SELECT l.dst AS id, count(*) AS n_matches, sum(p.page_rank) AS total
    FROM {links} l JOIN {pageranks} p ON p.id = l.src
    GROUP BY l.dst
)
SELECT n.id, n.name, linked.n_matches, linked.total / linked.n_matches AS mean_source_rank
FROM (SELECT DISTINCT id, name FROM {names}) n JOIN linked ON linked.id = n.id
"""


def parse_rank_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``line_no, id, page_rank`` for every rank line."""
    return parse_rank_text(read_line_table(spark, table_path(source_dir, "rank_lines")))


def parse_name_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``line_no, id, name`` for every name line."""
    return parse_name_text(read_line_table(spark, table_path(source_dir, "name_lines")))


def rank_of_vertex(spark: SparkSession, source_dir: str, vertex: int = 2) -> DataFrame:
    """``page_rank`` of every rank row whose id is ``vertex``."""
    R.register_views(parse_rank_lines(spark, source_dir))
    return R.rank_of_vertex(spark, vertex)


def top_ranked_vertex(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, page_rank`` of the top rank row (ties to the smallest id)."""
    R.register_views(parse_rank_lines(spark, source_dir))
    return R.top_ranked(spark)


def join_rank_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, name, page_rank``: every rank row paired with every name row of its id."""
    R.register_views(parse_rank_lines(spark, source_dir), parse_name_lines(spark, source_dir))
    return R.join_rank_names(spark)


def top_k_named_ranks(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """``pos, id, name, page_rank``: the first ``k`` joined rows by rank."""
    return R.top_k_joined(join_rank_names(spark, source_dir), k)


def ranks_without_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank rows that the join drops because their id has no name."""
    return R.ranks_without_names(parse_rank_lines(spark, source_dir), parse_name_lines(spark, source_dir))


def duplicate_name_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, n_lines, names`` for ids named on more than one line."""
    return R.duplicate_name_ids(parse_name_lines(spark, source_dir))


def export_csv(joined: DataFrame, out_dir: str) -> None:
    """Write ``id, name, page_rank`` as CSV with a header row, replacing ``out_dir``."""
    joined.select("id", "name", "page_rank").write.mode("overwrite").option("header", True).csv(out_dir)


def read_csv_export(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(JOINED_SCHEMA).option("header", True).csv(out_dir)


def answers_dir(out_dir: str, question: str) -> str:
    """Where :func:`rank_names_export` puts an answer: 'rank_of_vertex' or 'top_ranked', beside the CSV."""
    return f"{out_dir.rstrip('/')}-answers/{question}"


def rank_names_export(spark: SparkSession, source_dir: str, out_dir: str | None = None, vertex: int = 2) -> DataFrame:
    """Load rank and name text, answer the lookups, export the join; returns the CSV rows.

    The ranks of ``vertex`` and the top rank row are written as JSON lines to
    the folders that :func:`answers_dir` names.
    """
    target = out_dir or new_work_dir(spark, "rank-names-csv")
    R.register_views(parse_rank_lines(spark, source_dir), parse_name_lines(spark, source_dir))
    R.rank_of_vertex(spark, vertex).write.mode("overwrite").json(answers_dir(target, "rank_of_vertex"))
    R.top_ranked(spark).write.mode("overwrite").json(answers_dir(target, "top_ranked"))
    export_csv(R.join_rank_names(spark), target)
    return read_csv_export(spark, target)


def pagerank_names_export(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rank the edge list, hand the ranks over as text, join to names, export CSV.

    The hand-off narrows types as a text file does: vertex tokens become
    32-bit ids and ranks 32-bit floats.  Returns the exported CSV rows.
    """
    work = (work_dir or new_work_dir(spark, "pagerank-names")).rstrip("/")
    write_rank_text(ranks_of(spark, source_dir), f"{work}/ranks")
    handed = parse_rank_text(read_text_lines(spark, f"{work}/ranks", in_order=False))
    R.register_views(handed, parse_name_lines(spark, source_dir))
    export_csv(R.join_rank_names(spark), f"{work}/csv")
    return read_csv_export(spark, f"{work}/csv")


def report_over_text(
    spark: SparkSession,
    text_dir: str,
    question: str = RANK_OF_LINKING_PAGES_SQL,
    texts: dict[str, tuple[str, str]] = REPORT_TEXTS,
    out_dir: str | None = None,
    **csv_options: str | bool,
) -> DataFrame:
    """Answer a SQL question over white-space separated text and export the answer as CSV.

    ``texts`` gives each view its text below ``text_dir`` (a file or a folder
    of part files) and the schema to read it under; ``question`` names a view
    as ``{view}``.  The answer replaces ``out_dir``, with a header row unless
    ``csv_options`` say otherwise, and is returned as read from there.
    """
    target = out_dir or new_work_dir(spark, "report-csv")
    views = {view: read_typed_text(spark, f"{text_dir.rstrip('/')}/{text}", schema) for view, (text, schema) in texts.items()}
    answer = spark.sql(question, **views)
    options = {"header": True} | csv_options
    answer.write.mode("overwrite").options(**options).csv(target)
    return spark.read.schema(answer.schema).options(**options).csv(target)

"""Edge lists: one directed edge per line, two white-space separated ids.

Ids are opaque strings ('01' and '1' are different vertices).  A line without
exactly two tokens, a blank line included, fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import split_tokens
from marquee.sources.lines import read_line_table, table_path

EDGE_TABLE = "link_lines"


def parse_edges(lines: DataFrame) -> DataFrame:
    """``line_no, src, dst`` for every line; fails on any malformed line.

    The token array is checked as it is made, and both ids are taken from
    the checked array, so the check runs whenever either id is used and the
    line is split only once.
    """
    tokens = split_tokens(F.col("line"))
    checked = F.when(F.size(tokens) == 2, tokens).otherwise(
        F.raise_error(F.concat(F.lit("edge line without exactly two tokens: line "), F.col("line_no").cast("string")))
    )
    staged = lines.select("line_no", checked.alias("_tok"))
    return staged.select("line_no", F.col("_tok")[0].alias("src"), F.col("_tok")[1].alias("dst"))


def read_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the ``link_lines`` table of a dataset folder."""
    return parse_edges(read_line_table(spark, table_path(source_dir, EDGE_TABLE)))


def parse_edge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every edge line as ``line_no, src, dst`` (tokens kept exactly)."""
    return read_edges(spark, source_dir)

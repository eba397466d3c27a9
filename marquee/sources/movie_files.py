"""The five movie files: CSV parsing into named, stripped fields.

Each file is headerless, comma-separated text with ragged lines.  A field that
starts with a double quote runs to its closing quote (a doubled quote inside
stands for one quote); fields are stripped of Unicode white space; an empty
line has no fields; a quote that never closes fails the job.  A line counts
as a record only when it has at least the file's minimum number of fields;
fields beyond the named ones are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import csv_field_sql, csv_fields_sql
from marquee.sources.lines import read_line_table, read_optional_line_table, table_path


@dataclass(frozen=True)
class MovieFile:
    """Layout of one movie file: its line table, field names and minimum."""

    kind: str
    table: str
    fields: tuple[str, ...]
    min_fields: int
    required: bool = False


MOVIE = MovieFile("movie", "movie_lines", ("mid", "name", "year", "rank"), 3, required=True)
PERSON = MovieFile("person", "person_lines", ("pid", "fname", "lname", "gender"), 4)
DIRECTOR = MovieFile("director", "director_lines", ("did", "fname", "lname"), 3)
CAST = MovieFile("cast", "cast_lines", ("pid", "mid", "role"), 3)
MOVIE_DIRECTOR = MovieFile("movie_director", "movie_director_lines", ("did", "mid"), 2)

MOVIE_FILES = (MOVIE, PERSON, DIRECTOR, CAST, MOVIE_DIRECTOR)


def _with_fields(lines: DataFrame) -> DataFrame:
    """``line_no, line, _raw``: the checked raw field array of every line."""
    return lines.selectExpr("line_no", "line", f"{csv_fields_sql('line', 'line_no')} AS _raw")


_COUNT_SQL = "CAST(CASE WHEN line = '' THEN 0 ELSE size(_raw) END AS INT) AS n_fields"


def parse_delimited(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Split every line into ``line_no, n_fields, <fields...>``.

    No line is dropped: a field the line lacks is null, an empty field is ''.
    Every output column but ``line_no`` derives from the checked field array,
    which is computed once per line.  Each column is one SQL expression, so
    building the plan costs a handful of calls however many fields there are.
    The parsed lines are counted with ``observe``; filters on the parsed
    fields then stay above the parse instead of being pushed below it, which
    would split every line twice.
    """
    exprs = ["line_no", _COUNT_SQL] + [f"{csv_field_sql('_raw', 'line', i)} AS `{name}`" for i, name in enumerate(fields)]
    parsed = _with_fields(lines).selectExpr(*exprs)
    return parsed.observe(f"lines-parsed-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines"))


def read_movie_lines(spark: SparkSession, source_dir: str, spec: MovieFile) -> DataFrame:
    """Line table of one movie file; a missing optional file reads as empty."""
    path = table_path(source_dir, spec.table)
    if spec.required:
        return read_line_table(spark, path)
    return read_optional_line_table(spark, path)


def parse_file(lines: DataFrame, spec: MovieFile) -> DataFrame:
    """Parse a movie file's lines with that file's field names."""
    return parse_delimited(lines, spec.fields)


def valid_records(lines: DataFrame, spec: MovieFile) -> DataFrame:
    """Records of a movie file: lines with at least the minimum field count."""
    parsed = parse_file(lines, spec)
    kept = parsed.where(F.col("n_fields") >= spec.min_fields)
    return kept.select("line_no", "n_fields", *spec.fields)


def short_lines(lines: DataFrame, spec: MovieFile) -> DataFrame:
    """Lines too short to be records: ``file, line_no, n_fields, line``."""
    counted = _with_fields(lines).selectExpr(f"'{spec.table}' AS file", "line_no", _COUNT_SQL, "line")
    return counted.where(F.col("n_fields") < spec.min_fields)

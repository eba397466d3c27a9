"""Line tables: raw text files as (line_no, line) DataFrames.

A line table holds one row per physical line of a text file, in file order:
``line_no`` (BIGINT, larger is later, unique, not necessarily dense) and
``line`` (the text without its line break).  Every job in this package reads
its input in this shape, so a file exported as Parquet and a plain text file
feed the same code.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.sources.storage import new_work_dir

LINES_SCHEMA = "line_no bigint, line string"

#: Session setting: how many partitions a line table is spread over before parsing.
READ_PARTITIONS = "spark.marquee.read.partitions"


def table_path(source_dir: str, table: str) -> str:
    """Location of a named line table inside a dataset folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table; only the two line columns are kept.

    Parsing text is the heaviest per-row work of every job, and a file stored
    as one Parquet row group is read by a single task.  The session setting
    ``spark.marquee.read.partitions`` spreads every line table over that many
    partitions before it is parsed; unset, the scan stays as it is.  The spread
    lines are counted with ``observe``, which also keeps the optimizer from
    moving parse-dependent filters back below the exchange.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    partitions = spark.conf.get(READ_PARTITIONS, None)
    if partitions is None:
        return lines
    return lines.repartition(int(partitions)).observe(f"lines-read-{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines"))


def empty_lines(spark: SparkSession) -> DataFrame:
    """A line table with no rows."""
    return spark.createDataFrame([], LINES_SCHEMA)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_optional_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table, treating a missing file as an empty table."""
    try:
        return read_line_table(spark, path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_lines(spark)
        raise


def stored_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of plain text with their place: ``file, start, row, line``.

    ``start`` is where the split that held the line begins in its file, and
    ``row`` grows along the lines of a split.  Both depend on how Spark reads
    the text, so the lines are written to shared storage once and read from there.

    A line ends at a line feed, a carriage return or both.  Invalid UTF-8
    bytes become U+FFFD.
    """
    stored = new_work_dir(spark, "text-lines")
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    spark.read.text(path).select(*place, F.monotonically_increasing_id().alias("row"), _valid_line()).write.parquet(stored)
    return spark.read.parquet(stored)


def _valid_line() -> Column:
    return F.make_valid_utf8(F.col("value")).alias("line")


def lines_before(splits: DataFrame) -> DataFrame:
    """Add ``before``, the number of lines ``n`` of all earlier splits; there is one row for each split."""
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def read_text_lines(spark: SparkSession, path: str, in_order: bool = True) -> DataFrame:
    """Read a plain text file (or a folder of part files) as a line table.

    ``line_no`` counts the lines from 1 in file-name order, then by place in
    the file.  The lines are first stored with the split they came from; the
    splits' line counts, one row each, are then summed up in order.  With
    ``in_order=False`` nothing is stored and ``line_no`` is only unique.
    """
    if not in_order:
        return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), _valid_line())
    rows = stored_text(spark, path)
    splits = lines_before(rows.groupBy("file", "start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")))
    return rows.join(splits, ["file", "start"]).selectExpr("before + row - first + 1 AS line_no", "line")


def read_optional_text(spark: SparkSession, path: str, read: Callable[[SparkSession, str], DataFrame] = read_text_lines) -> DataFrame:
    """Read plain text as a line table, treating a missing path as an empty file."""
    try:
        return read(spark, path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_lines(spark)
        raise

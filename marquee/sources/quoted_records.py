"""CSV text whose quoted fields may hold line breaks, read in parallel.

Whether a line break ends a record depends on whether it lies inside quotes, and
that on everything before it in the file.  Still no task has to read a file from
its start.  A line does one of a few things to what it finds: it leaves things as
they are, turns inside into outside and back, or ends inside or outside
whichever it was.  The same is true of many lines in a row.  So each split is
worked out for both cases at once; the splits, one row each, are put in line to
see which case holds; and only records that do span lines are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.sources.lines import lines_before, stored_text
from marquee.sources.storage import new_work_dir

# A line that, starting outside quotes, ends inside: whole fields with their commas, then a quote that never closes.
_ENDS_INSIDE = r'^(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+\z'


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field."""


def _after(from_outside: str, from_inside: str, order: WindowSpec) -> tuple[Column, Column]:
    """Whether the text up to each row ends inside quotes, if it began outside and if it began inside.

    The two columns tell the same of each row alone.  What counts is the last
    row that ends alike in both cases, and how often quotes turned since.
    """
    turns = F.sum(F.when(F.col(from_outside) & ~F.col(from_inside), 1).otherwise(0)).over(order) % 2 == 1
    settled = F.last(F.when(F.col(from_outside) == F.col(from_inside), F.col(from_outside) != turns), ignorenulls=True).over(order)
    return F.coalesce(settled, F.lit(False)) != turns, F.coalesce(settled, F.lit(True)) != turns


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV text as a line table with one row for each record.

    ``path`` is a file or a folder of part files, read in name order; a record
    ends with its file at the latest.  ``line_no`` is the number of the record's
    first line.  Line breaks inside a quoted field (a line feed, a carriage
    return or both) become one line feed each; quotes inside an unquoted field
    are ordinary text.  A file that ends inside a quoted field is an error.
    """
    quoted = F.contains("line", F.lit('"'))
    lines = stored_text(spark, path).withColumns({
        "from_outside": quoted & F.col("line").rlike(_ENDS_INSIDE),
        "from_inside": ~quoted | F.concat(F.lit('"'), "line").rlike(_ENDS_INSIDE),
    })
    split = Window.partitionBy("file", "start").orderBy("row")
    outside, inside = _after("from_outside", "from_inside", split)
    lines = lines.select("file", "start", "row", "line", outside.alias("ends_a"), inside.alias("ends_b"))
    lines = lines.withColumns({"begins_a": F.lag("ends_a", 1, False).over(split), "begins_b": F.lag("ends_b", 1, True).over(split)})
    first = lambda begins: F.last(F.when(~F.col(begins), F.col("row")), ignorenulls=True).over(split)
    stored = new_work_dir(spark, "text-records")
    lines.withColumns({"record_a": first("begins_a"), "record_b": first("begins_b")}).write.parquet(stored)
    lines = spark.read.parquet(stored)

    last = lambda name: F.max_by(name, "row").alias(name)
    splits = lines.groupBy("file", "start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), *map(last, ("ends_a", "ends_b", "record_a", "record_b")))
    order = Window.partitionBy("file").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    splits = lines_before(splits).withColumn("ends", _after("ends_a", "ends_b", order)[0])
    splits = splits.withColumn("inside", F.lag("ends", 1, False).over(order))
    record = F.when(F.col("inside"), F.col("record_b")).otherwise(F.col("record_a")) - F.col("first") + F.col("before") + 1
    splits = splits.withColumn("record", record).withColumn("open_record", F.last("record", ignorenulls=True).over(earlier))
    unclosed = splits.groupBy("file").agg(F.max_by("ends", "start").alias("ends"), F.max("record").alias("record")).where("ends").first()
    if unclosed:
        raise UnclosedQuoteError(f"{unclosed.file} ends inside a quoted field of the record that begins in line {unclosed.record}")

    case = lambda name: F.when(F.col("inside"), F.col(f"{name}_b")).otherwise(F.col(f"{name}_a"))
    number = lambda row: F.col("before") + row - F.col("first") + 1
    placed = lines.join(splits.select("file", "start", "first", "before", "inside", "open_record"), ["file", "start"]).select(
        number(F.col("row")).alias("place"),
        F.coalesce(number(case("record")), "open_record").alias("line_no"),
        (case("begins") | case("ends")).alias("joined"),
        "line",
    )
    spread = placed.where("joined").groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return placed.where("not joined").select("line_no", "line").unionByName(spread.select("line_no", F.array_join("lines.line", "\n").alias("line")))

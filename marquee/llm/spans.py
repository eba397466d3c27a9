"""Column expressions that find patterns in a text together with their places."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One find: places count code points and the end is exclusive; ``kind_no`` breaks ties in the order of kinds.
SPAN = "struct<start:int,kind_no:int,end:int,kind:string,score:double>"
#: Characters before and after a match that are its context.
CONTEXT_CHARS = 48
#: What stands between the entries of a list.
LISTED = r"(?i)^[\s,;/&|]*(?:(?:and|or)\s+)?$"


def find(text: Column, pattern: str, kind_no: int, kind: str, valid: Callable[[Column], Column], score: Callable[[Column, Column], Column] | None = None, least: float = 0.0) -> Column:
    """All leftmost, non-overlapping matches of a pattern that pass a check.

    ``valid`` looks at a match, ``score`` at a match and the text before and
    after it; finds below ``least`` are dropped.  Matches in a list share the
    text before the first.  The text between
    matches comes from splitting at the pattern, and summing up the lengths of
    both gives the places.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("first"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["between"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        first = F.when((so_far["at"] > 0) & part["between"].rlike(LISTED), so_far["first"]).otherwise(begin) if score else begin
        near = F.concat_ws("\n", F.substring(text, F.greatest(first - CONTEXT_CHARS, F.lit(0)) + 1, F.least(first, F.lit(CONTEXT_CHARS))), F.substring(text, end + 1, F.lit(CONTEXT_CHARS)))
        points = score(part["match"], near) if score else F.lit(1.0)
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), points.cast("double").alias("score"))
        keep = part["match"].isNotNull() & valid(part["match"]) & (points >= least if score and least else F.lit(True))
        return F.struct(end.alias("at"), first.alias("first"), F.when(keep, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    return F.aggregate(F.arrays_zip(between.alias("between"), matches.alias("match")), start, step, lambda so_far: so_far["found"])


def ordered(*found: Column) -> Column:
    """All finds by place, then in the order of kinds."""
    return F.array_sort(F.concat(*found))


def count(spans: Column, kind: str) -> Column:
    """How many finds are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def listed(spans: Column) -> Column:
    """Finds as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The finds of some kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with ``mask`` in place of every find; finds that touch or overlap share one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        gap = span["start"] - so_far["at"]
        parts = F.when((gap > 0) | (so_far["at"] == 0), F.concat(so_far["parts"], F.array(F.substring(text, so_far["at"] + 1, F.greatest(gap, F.lit(0))), F.lit(mask)))).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(spans, start, step, lambda so_far: F.concat(F.array_join(so_far["parts"], ""), F.substring(text, so_far["at"] + 1, F.length(text))))

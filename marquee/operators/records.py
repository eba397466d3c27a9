"""Keyed records with late corrections: latest record, superseded records.

File order is data: when the same id appears again later, the later valid
record replaces the earlier one entirely.  ``line_no`` carries that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(records: DataFrame, key: str, columns: Sequence[str], order: str = "line_no") -> DataFrame:
    """One row per ``key``: every column from the record with the largest ``order``.

    ``max_by`` over one struct keeps the winning record whole, and as an
    aggregate it combines map-side, so a key repeated many times is reduced
    before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns], F.col(order).alias(order))
    best = records.groupBy(key).agg(F.max_by(payload, F.col(order)).alias("_best"))
    return best.select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in columns], F.col(f"_best.{order}").alias(order))


def superseded(records: DataFrame, key: str, order: str = "line_no", span: int = 1 << 20) -> DataFrame:
    """Records that a later record with the same key overrides.

    Returns ``key, line_no, superseded_by`` where ``superseded_by`` is the next
    record's ``line_no`` for that key.

    A key's records are taken ``span`` places at a time, so however many there
    are, a task sorts at most that many of one key.  The last record of a span
    is followed by the first one of the key's next span, which a table with one
    row for each key and span tells.
    """
    placed = records.select(key, order, F.floor(F.col(order) / span).alias("_span"))
    within = Window.partitionBy(key, "_span").orderBy(order)
    firsts = placed.groupBy(key, "_span").agg(F.min(order).alias("_first"))
    following = firsts.select(key, "_span", F.lead("_first").over(Window.partitionBy(key).orderBy("_span")).alias("_following")).where("_following IS NOT NULL")
    nxt = placed.withColumn("_next", F.lead(order).over(within)).join(following, [key, "_span"], "left")
    return nxt.select(key, order, F.coalesce("_next", "_following").alias("superseded_by")).where("superseded_by IS NOT NULL")

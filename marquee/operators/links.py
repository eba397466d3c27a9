"""Values that go along the links of a graph, round after round.

Algorithms on graphs send a value from every vertex along its links, combine what
arrives, and start again.  :class:`Links` stores the links once, bucketed by the
vertex they leave, and :class:`Rounds` stores what each round gives, bucketed by
vertex into as many buckets.  Joining the two moves neither, so the only
thing a round shuffles is what it sends, combined by target first.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import new_work_dir, remove_own


def write_bucketed(df: DataFrame, key: str, buckets: int, path: str) -> tuple[DataFrame, str]:
    """Write ``df`` to ``path`` bucketed by ``key``; return it read back and its name.

    The table is registered in the session catalog under a fresh name (the
    files live at ``path`` on shared storage), so later joins on ``key`` with
    another table of the same bucket count need no exchange on either side.
    """
    name = f"marquee_{uuid.uuid4().hex[:16]}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name), name


def drop_bucketed(spark: SparkSession, name: str) -> None:
    """Forget a table made by :func:`write_bucketed` (its files are kept)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


class Links:
    """Links stored by the vertex that they leave; use it in a ``with`` block.

    ``links`` has the columns ``src`` and ``dst`` and any others, and should be
    a stored table, as it is read more than once.  Vertices with more than
    ``hot_threshold`` links would fill a bucket of their own.  There are few of
    them, at most the number of links over the threshold, so their links stay
    spread and their values are sent to all executors instead.
    """

    def __init__(self, links: DataFrame, hot_threshold: int | None = None):
        spark = links.sparkSession
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._folder = new_work_dir(spark, "links")
        threshold = hot_threshold or max(2 * math.ceil(links.count() / self.buckets), 100_000)
        self._hot_ids = [row.src for row in links.groupBy("src").count().where(F.col("count") > threshold).collect()]
        self._hot = None
        if self._hot_ids:
            hot = F.broadcast(spark.createDataFrame([(i,) for i in self._hot_ids], "src string"))
            links.join(hot, "src", "left_semi").repartition(self.buckets).write.parquet(f"{self._folder}/hot")
            self._hot = spark.read.parquet(f"{self._folder}/hot")
            links = links.join(hot, "src", "left_anti")
        self._links, self._table = write_bucketed(links.repartition(self.buckets, "src"), "src", self.buckets, f"{self._folder}/links")

    def __enter__(self) -> Links:
        return self

    def __exit__(self, *failure: object) -> None:
        spark = self._links.sparkSession
        drop_bucketed(spark, self._table)
        remove_own(spark, self._folder)

    def send(self, values: DataFrame) -> DataFrame:
        """Every link with the other columns of its source's row in ``values(id, ...)``."""
        values = values.withColumnRenamed("id", "src")
        sent = self._links.join(values.hint("shuffle_hash"), "src")  # links are never sorted
        if self._hot is None:
            return sent
        return sent.unionByName(self._hot.join(F.broadcast(values.where(F.col("src").isin(self._hot_ids))), "src"))


class Rounds:
    """What the rounds of a job give, each written to shared storage and bucketed by ``id``.

    The write cuts the lineage, so a lost executor repeats one round at most.
    The round before is removed.  Use it in a ``with`` block, and read
    ``result`` for the last round, which stays.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self._spark, self._folder = spark, new_work_dir(spark, name)
        self._buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        self._path: str | None = None
        self._table: str | None = None

    def __enter__(self) -> Rounds:
        return self

    def __exit__(self, *failure: object) -> None:
        if self._table:
            drop_bucketed(self._spark, self._table)

    def write(self, values: DataFrame, **figures: Column) -> tuple[DataFrame, dict]:
        """Store a round; returns it with the aggregates ``figures`` of its rows, taken by the same job."""
        watch = Observation(f"round-{uuid.uuid4().hex[:12]}")
        path = f"{self._folder}/{uuid.uuid4().hex}"
        watched = values.observe(watch, F.count(F.lit(1)).alias("rows"), *[figure.alias(name) for name, figure in figures.items()])
        stored, table = write_bucketed(watched, "id", self._buckets, path)
        if self._table:
            drop_bucketed(self._spark, self._table)
            remove_own(self._spark, self._path)
        self._path, self._table = path, table
        return stored, watch.get

    def result(self) -> DataFrame:
        """The last round as plain files, which outlive the ``with`` block."""
        return self._spark.read.parquet(self._path)

"""The nearest text by edit distance, for many texts at once.

Two texts are ``d`` apart if ``d`` inserted, deleted or replaced characters turn
one into the other.  To find all texts within ``most`` edits without comparing
all pairs, each candidate is cut into ``most + 2`` segments.  An edit spoils one
segment at most, so two of them are left whole, and the asked text holds both,
moved by no more characters than there are edits in front of them.  Joining on
pairs of segments therefore misses nothing, and asking for two of them keeps texts
apart that share only a common ending.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import new_work_dir


def _signature(text: Column, length: Column, at: Column, moved: tuple[Column, Column], segments: int) -> Column:
    """A hash of two segments of a text of ``length`` characters, looked up ``moved`` characters further on.

    Null where a segment would begin before the text or end behind it.
    """

    def segment(number: Column, by: Column) -> Column:
        start = F.floor(length * number / segments).cast("int")
        size = F.floor(length * (number + 1) / segments).cast("int") - start
        inside = (start + by >= 0) & (start + by + size <= F.length(text))
        return F.when((size == 0) | inside, F.substring(text, start + by + 1, size))

    one, other = segment(at["one"], moved[0]), segment(at["other"], moved[1])
    return F.when(one.isNotNull() & other.isNotNull(), F.xxhash64(length, at["one"], at["other"], one, other))


def _pairs(segments: int) -> list[Column]:
    return [F.struct(F.lit(one).alias("one"), F.lit(other).alias("other")) for one, other in combinations(range(segments), 2)]


def nearest_texts(asked: DataFrame, candidates: DataFrame, most: int = 2) -> DataFrame:
    """``text, id, found, distance``: for each asked text the nearest candidate within ``most`` edits.

    ``asked`` has the column ``text``, ``candidates`` have ``id`` and ``text``.
    Ties go to the smallest id.  Texts without a candidate that near have no
    row.  Characters are code points, and case, accents and white space count.

    Texts that equal a candidate are answered by a plain join.  Only the others
    are cut up, and what is shuffled for them are hashes and ids.  Each text gives
    many more hashes than the size of its file suggests, so both sides of every
    join are shuffled and none is gathered in one place.
    """
    spark, folder, segments = asked.sparkSession, new_work_dir(asked.sparkSession, "near-texts"), most + 2
    candidates.where("text IS NOT NULL").groupBy("text").agg(F.min("id").alias("id")).write.parquet(f"{folder}/candidates")
    known = spark.read.parquet(f"{folder}/candidates").hint("merge")
    wanted = asked.select("text").where("text IS NOT NULL").distinct()
    same = wanted.join(known, "text").select("text", "id", F.col("text").alias("found"), F.lit(0).alias("distance"))
    wanted.join(known, "text", "left_anti").withColumn("asked", F.monotonically_increasing_id()).write.parquet(f"{folder}/asked")
    others = spark.read.parquet(f"{folder}/asked").hint("merge")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # the texts fill one small file, their hashes many tasks

    # How far the text before, between and behind two whole segments can have grown, with all edits together.
    grown = [by for by in product(range(-most, most + 1), repeat=3) if sum(map(abs, by)) <= most]
    moves = [F.struct(F.lit(a).alias("one"), F.lit(a + b).alias("other"), F.lit(a + b + c).alias("longer")) for a, b, c in grown]
    looked_up = others.repartition(tasks, "asked").select("asked", "text", F.explode(F.array(*moves)).alias("moved")).where(F.length("text") >= F.col("moved.longer"))
    looked_up = looked_up.select("asked", "text", "moved", F.explode(F.array(*_pairs(segments))).alias("at"))
    length = F.length("text") - F.col("moved.longer")
    keys = looked_up.select("asked", _signature(F.col("text"), length, F.col("at"), (F.col("moved.one"), F.col("moved.other")), segments).alias("key"))
    cut = known.select("id", "text", F.explode(F.array(*_pairs(segments))).alias("at"))
    held = cut.select("id", _signature(F.col("text"), F.length("text"), F.col("at"), (F.lit(0), F.lit(0)), segments).alias("key"))

    pairs = keys.where("key IS NOT NULL").distinct().join(held.hint("merge"), "key").select("asked", "id").distinct()
    compared = pairs.join(others, "asked").join(known.withColumnRenamed("text", "found"), "id")
    near = compared.withColumn("distance", F.levenshtein("text", "found", most)).where("distance >= 0")
    best = near.groupBy("text").agg(F.min(F.struct("distance", "id", "found")).alias("best"))
    return same.unionByName(best.select("text", "best.id", "best.found", "best.distance"))

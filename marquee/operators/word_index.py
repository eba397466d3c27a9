"""A stored word index: find records by words, best matches first.

The index is a folder of three tables.  ``entries`` has one row per record and
word with how often the record holds it, sorted by word, so a search reads only
the files and row groups of its own words.  ``names`` has one row per record,
and ``totals`` the two figures that scores need of the whole collection.

Words are the longest runs of letters, marks and decimal digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """All words of a text in order, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def write_index(names: DataFrame, fields: DataFrame, folder: str) -> None:
    """Index ``fields(_id, text, n)``, texts that a record holds ``n`` times, of the records ``names(_id, name)``.

    Words don't reach from one field into the next.  ``folder`` must not exist.
    """
    spark = names.sparkSession
    names.select("_id", "name").write.parquet(f"{folder}/names")
    stored_names = spark.read.schema("_id string, name string").parquet(f"{folder}/names")
    counted = fields.select("_id", F.explode(words(F.col("text"))).alias("word"), "n").groupBy("_id", "word").agg(F.sum("n").alias("n"))
    counted = counted.join(stored_names.select("_id"), "_id", "left_semi")
    lengths = counted.groupBy("_id").agg(F.sum("n").alias("length"))
    entries = counted.join(lengths, "_id").select("word", "_id", "n", "length")
    entries.repartitionByRange("word", "_id").sortWithinPartitions("word", "_id").write.option("parquet.bloom.filter.enabled#word", "true").parquet(f"{folder}/entries")
    held = spark.read.schema("n bigint").parquet(f"{folder}/entries").select(F.lit(0).alias("records"), F.col("n").alias("words"))
    figures = stored_names.select(F.lit(1).alias("records"), F.lit(0).cast("bigint").alias("words")).unionByName(held)
    figures.agg(F.sum("records").alias("records"), F.sum("words").alias("words")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """``_id, name, score``: the records of a stored index that hold at least one word of ``text``.

    Scores are BM25 sums over the distinct words asked for: rare words, and
    words that make up more of a record, count more.
    """
    asked = spark.range(1).select(F.array_distinct(words(F.lit(text))).alias("words")).first().words
    total = spark.read.schema("records bigint, words bigint").parquet(f"{folder}/totals").first()
    mean = (total.words or 1) / (total.records or 1)
    found = spark.read.schema("word string, _id string, n bigint, length bigint").parquet(f"{folder}/entries").where(F.col("word").isin(asked))
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))  # one row for each word asked for
    rarity = F.log(1 + ((total.records or 0) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = 2.2 * F.col("n") / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("length") / mean))
    scores = found.join(F.broadcast(holders), "word").groupBy("_id").agg(F.sum(rarity * weight).alias("score"))
    return scores.join(spark.read.schema("_id string, name string").parquet(f"{folder}/names"), "_id").select("_id", "name", "score")

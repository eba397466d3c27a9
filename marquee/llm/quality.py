"""Quality selection by importance resampling.

Two bag-of-n-grams models are estimated over hashed features, one of a target
text (documents known to be good) and one of the whole raw corpus.  The log of
their ratio is a document's importance weight.  Documents are then sampled
without replacement in proportion to their weights: Gumbel noise is added to
each log-weight and the ``k`` largest sums win.

A feature is a sequence of three bytes, or the fact that a word repeats the one
before it, which short sequences can't show.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.texts import read_documents, saved, small_batches, text_bytes

BUCKETS = 1 << 12
REPEATED = BUCKETS
#: Good documents that the target model is estimated from, at most.
TARGET_DOCUMENTS = 20_000
SMOOTHING = 1.0
#: Features by which long and short texts are weighed alike.
LENGTH = 1000
#: Features that every text gets on top of its own, each as good as the target's average,
#: so that a short text is not judged by a handful of chance features.
PRIOR = 100
#: Share of the target documents whose weight is enough for any document.
REACHED = 0.9995


def features(text: bytes) -> np.ndarray:
    """The hashed three-byte sequences of a text and one feature for each repeated word."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    packed = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else data[:0]
    words = text.split()
    return np.concatenate([packed * np.uint32(2654435761) >> 20, np.full(sum(map(eq, words, words[1:])), REPEATED, np.uint32)])


def feature_counts(docs: DataFrame) -> np.ndarray:
    """Count the features of all texts and of the target texts.

    ``docs`` has the columns ``text`` and ``target`` (boolean).  Returns two
    rows of fixed length: counts of the whole corpus and of the target.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in small_batches(batches):
            for text, target in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                found = np.bincount(features(text), minlength=BUCKETS + 1)
                total[0] += found
                if target:
                    total[1] += found
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"feature": pa.array(at, pa.int32()), "n": pa.array(total[0][at]), "n_target": pa.array(total[1][at])})

    found = docs.select("text", "target").mapInArrow(count, "feature int, n bigint, n_target bigint").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, found["feature"].to_numpy()] = found["n"].to_numpy(), found["n_target"].to_numpy()
    return counts


def log_weight(text: Column, ratios: np.ndarray, average: float) -> Column:
    """Log-ratio of a text's features, as if it had ``LENGTH`` of them; 0 for texts without any.

    ``average`` is the mean ratio of the target text's features, which ``PRIOR`` more features have.
    """

    def ratio(text: bytes) -> float:
        found = features(text)
        return float(LENGTH * (ratios[found].sum() + PRIOR * average) / (len(found) + PRIOR)) if len(found) else 0.0

    @F.arrow_udf(T.DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        parts = small_batches([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array([ratio(x) for part in parts for x in text_bytes(part.column(0))], pa.float64())

    return weigh(text.cast("string"))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact ``k``-th largest value of a column, by counting values in ever narrower bins; the smallest if there are fewer."""
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= rows:
        return low if rows else float("-inf")
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(inside.collect(), key=lambda row: -row.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(docs: DataFrame, good: DataFrame, *, key: str = "doc_id", text: str = "text", k: int | None = None, seed: int = 17, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """Sample ``k`` documents in proportion to how much likelier they are as good text than as raw text.

    ``good`` has the keys of good documents; at most ``target_documents`` of
    them, chosen by hash, make up the target text.  Without ``k``, as many
    documents are sampled as weigh no less than nearly all of the target text
    does (``REACHED`` of its documents).

    Adds three columns to ``docs``, in place of any of the same name:
    ``log_weight``, ``sampling_key`` and ``selected``.  A null or empty text
    has log-weight 0.  Rows with the same key and text are selected or rejected
    together, which can make the sample larger than ``k``; with fewer than ``k``
    rows all are selected.  Without good
    documents there is nothing to compare with, and all rows are selected.
    """
    target = good.select(F.col(key).alias("_target")).where("_target is not null").distinct().orderBy(F.xxhash64("_target", F.lit(seed)), "_target").limit(target_documents)
    marked = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(target), F.col("key") == F.col("_target"), "left").select("key", "text", F.col("_target").isNotNull().alias("target"))
    counts = feature_counts(marked)
    if not counts[1].any():
        return docs.withColumns({"log_weight": F.lit(0.0), "sampling_key": F.lit(0.0), "selected": F.lit(True)})
    average = lambda ratios: float(np.average(ratios, weights=counts[1]))
    raw, wanted = np.log((counts + SMOOTHING) / (counts.sum(1, keepdims=True) + SMOOTHING * counts.shape[1]))

    def weighed(df: DataFrame, key: str, text: str) -> DataFrame:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
        return df.withColumn("log_weight", log_weight(F.col(text), wanted - raw, average(wanted - raw))).withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))

    keys = saved(weighed(marked, "key", "text").select("log_weight", "sampling_key", "target"), "sampling-keys")
    if k is None:
        enough = keys.where("target").agg(F.percentile_approx("log_weight", 1 - REACHED, 100_000)).first()[0]
        k = keys.where(F.col("log_weight") >= enough).count()
    least = kth_largest(keys, "sampling_key", k) if k > 0 else float("inf")
    return weighed(docs, key, text).withColumn("selected", F.col("sampling_key") >= least)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def select_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents against the good ones and tell which are selected."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return resample(docs, good_documents(spark, folder)).select("doc_id", "log_weight", "sampling_key", "selected")

"""Language identification by rank-order profiles.

Each language has a profile: the most frequent sequences of one to three
letters in its training texts, in order of frequency.  A document is ranked the
same way, and its distance to a language is the sum over its sequences of how
far each is out of place in that profile.  The nearest profile wins.

Texts are lower-cased, and everything but letters counts as a word gap.
Texts that are null or have no letter get ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import held_out, read_documents, small_batches

PROFILE_SIZE = 400
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_sequences(text: str) -> np.ndarray:
    """All sequences of one to three letters of a text, each packed into an integer.

    A word gap counts as a letter at either end of a sequence.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
    one, two, three = codes, codes[:-1] | codes[1:] << 21, codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42
    return np.concatenate([one[one > 0], two[two > 0], three[codes[1:-1] > 0]])


def _sum_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, where = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    return values, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent sequences of each language, most frequent first.

    ``texts`` has the columns ``lang`` and ``text``.  All rows are counted; what
    comes back to the driver is ``size`` integers for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in small_batches(batches, 1 << 21):
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, own in by_language.items():
                parts = found.setdefault(lang, [])
                parts.append(np.unique(letter_sequences(" ".join(own)), return_counts=True))
                if len(parts) > 16:
                    found[lang] = [_sum_up(parts)]
        for lang, parts in found.items():
            sequences, n = _sum_up(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "sequence": pa.array(sequences, pa.int64()), "n": pa.array(n, pa.int64())})

    counts = texts.select("lang", "text").where("lang is not null and text is not null").mapInArrow(count, "lang string, sequence bigint, n bigint")
    ranked = counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")))
    profiles: dict[str, np.ndarray] = {}
    for row in ranked.where(F.col("rank") <= size).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "sequence"))).alias("top")).orderBy("lang").collect():
        profiles[row.lang] = np.array([x.sequence for x in row.top])
    return profiles


class Profiles:
    """Compares documents with all profiles at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names, self.size = list(profiles), size
        self.sequences = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        self.ranks = np.full((len(self.sequences), len(profiles)), -1)
        for i, own in enumerate(profiles.values()):
            self.ranks[np.searchsorted(self.sequences, own), i] = np.arange(len(own))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and by what share it is nearer than the next."""
        found, n = np.unique(letter_sequences(text or ""), return_counts=True)
        if not len(found) or not self.names:
            return UNKNOWN, 0.0
        top = found[np.argsort(-n, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.sequences, top), len(self.sequences) - 1)
        known = self.sequences[at] == top
        ranks = self.ranks[at[known]]
        off = np.where(ranks < 0, self.size, np.abs(ranks - np.flatnonzero(known)[:, None])).sum(0) + self.size * (~known).sum()
        best = int(np.argmin(off))
        others = np.append(np.delete(off, best), self.size * len(top)).min()
        return self.names[best], float(1 - off[best] / others) if others else 0.0


def identify(docs: DataFrame, training: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Name the language of every text, from profiles of the labelled ``training`` rows.

    Returns ``key``, ``lang_pred`` and ``score`` from 0 (two languages are
    equally near) to 1.  Training rows without a label or text are ignored;
    with no training row at all, every text gets ``und``.
    """
    profiles = Profiles(learn_profiles(training.select(F.col(lang).alias("lang"), F.col(text).cast("string").alias("text")), profile_size), profile_size)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [profiles.classify(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "lang_pred": pa.array([x for x, _ in found], pa.string()), "score": pa.array([x for _, x in found], pa.float64())})

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("key", key)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of all documents, learning from three quarters of them."""
    docs = read_documents(spark, folder)
    left_out = held_out(F.col("doc_id"), 4, 2)
    return identify(docs, docs.where(~left_out)).select("doc_id", left_out.alias("held_out"), "lang_pred", "score")

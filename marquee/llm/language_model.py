"""Language-model scores of documents from a log-bilinear model.

The probability of a token given the one before it is its frequency times
``exp(context vector . target vector)``, normalised over all tokens.  Each word
above a count threshold has two vectors of its own.  Rarer words share vectors
by their last two letters, which mostly tells their language and form.  The
threshold grows with the square root of the corpus, and so does the number of
words with vectors.  All pairs of neighbouring tokens are counted over the whole
training corpus, as a table on the cluster.

The vectors are trained with noise-contrastive estimation: tell the tokens that
follow a context from noise drawn by frequency.  While the target vectors stand
still, this is a separate logistic regression for each context, and the other
way round.  So the two sides take turns, and tasks fit blocks of rows on their
own.  The expected loss over all noise words is computed exactly, by matrix
products.  The same products give the sum that normalises each context.

Null texts count as empty and consist of the end token.  Documents without an
id belong to the training part.  Each row is scored by itself, repeated or not.
Without training texts, all tokens are equally likely.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import held_out, read_documents, saved, small_batches

#: The token that ends a text; white space is never part of a word.
END = b" "
#: Distinct tokens, or pairs, that a task holds before it hands its counts on.
HELD_TOKENS, HELD_PAIRS = 500_000, 4_000_000
#: Entries of the part of the pair matrix that is fitted at once.
BLOCK_ENTRIES = 1 << 19
#: Tokens of which the vectors are multiplied at once.
SCORED_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Settings:
    """Sizes of the model.

    A word has its own vectors from ``own_vectors * sqrt(tokens)`` occurrences,
    so at most ``sqrt(tokens) / own_vectors`` words do.  Workers also hold the
    counts of words with at least one in ``shipped_share`` tokens; the rest are
    joined, which changes no score.
    """

    own_vectors: float = 0.15
    endings: int = 256
    shipped_share: int = 2_000_000
    dimensions: int = 32
    noise: int = 10
    turns: int = 3
    steps: int = 12
    rate: float = 0.15
    ridge: float = 3.0  # observations' worth of pull towards 0
    prior: float = 30.0  # observations of a context that weigh as much as frequency alone


@dataclass
class Model:
    """What a worker needs to turn tokens into scores.

    Classes are the words with vectors of their own, then the shared endings.
    """

    settings: Settings
    numbers: dict[bytes, int]  # of the shipped words, most frequent first
    log_counts: np.ndarray  # log10(count + 0.5); the last entry is 0 and stands for words that aren't shipped
    classes: np.ndarray  # of the shipped words; the last entry stands for words that aren't shipped
    own: int  # so many words have vectors of their own
    seen: np.ndarray  # occurrences of each class
    frequency: np.ndarray  # smoothed share of each class
    log_base: float  # log10 of what counts are divided by for the base score
    log_total: float  # and for the model
    context: np.ndarray
    target: np.ndarray
    normaliser: np.ndarray  # of each context

    def look_up(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1: not shipped) and classes of distinct tokens."""
        numbers = np.fromiter(map(self.numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        classes = self.classes[numbers]
        for i in np.flatnonzero(numbers < 0).tolist():
            classes[i] = self.own + crc32(distinct[i][-2:]) % self.settings.endings
        return numbers, classes

    def before(self, classes: np.ndarray) -> np.ndarray:
        """The class before each token; a text begins after an end."""
        end = self.numbers.get(END, -1)
        first = end if 0 <= end < self.own else self.own + crc32(END) % self.settings.endings
        return np.concatenate([[first], classes[:-1]])

    def gain(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """By how much (log10) a token is likelier after the one before it than by frequency alone."""
        gains = np.empty(len(classes))
        for i in range(0, len(classes), SCORED_AT_ONCE):
            context, target = before[i : i + SCORED_AT_ONCE], classes[i : i + SCORED_AT_ONCE]
            ratio = np.exp(np.einsum("ij,ij->i", self.context[context], self.target[target])) / self.normaliser[context]
            seen = self.seen[context]
            gains[i : i + SCORED_AT_ONCE] = np.log10((seen * ratio + self.settings.prior) / (seen + self.settings.prior))
        return gains


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens of some texts, each token as a place among them, and how many there are up to the end of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = split.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    stops = split.offsets.to_numpy()[1:]
    places = np.insert(encoded.indices.to_numpy().astype(np.int64), stops, len(distinct))
    empty = distinct.index(b"") if b"" in distinct else -1  # found where white space begins or ends a text
    kept = places != empty
    ends = np.cumsum(kept)[stops + np.arange(len(stops))]
    return [*distinct, END], places[kept], ends


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in a table with the one column ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in small_batches(batches):
            distinct, places, _ = tokens(batch.column(0))
            for token, n in zip(distinct, np.bincount(places, minlength=len(distinct)).tolist()):
                found[token] += n
            if len(found) > HELD_TOKENS:
                yield _counted(found)
                found.clear()
        yield _counted(found)

    return texts.mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n")).where("n > 0")


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"token": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})


def count_pairs(texts: DataFrame, model) -> DataFrame:
    """How often each class follows each other class: ``context``, ``target``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        held: list[np.ndarray] = []
        for batch in small_batches(batches):
            distinct, places, _ = tokens(batch.column(0))
            classes = known.look_up(distinct)[1][places]
            held.append(known.before(classes) * len(known.seen) + classes)
            if sum(map(len, held)) > HELD_PAIRS:
                yield _distinct(held)
                held = []
        if held:
            yield _distinct(held)

    size = len(model.value.seen)
    counted = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select(F.expr(f"int(pair div {size})").alias("context"), F.expr(f"int(pair % {size})").alias("target"), "n")


def _distinct(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int64()), "n": pa.array(n, pa.int64())})


def fit_rows(rows: np.ndarray, seen: np.ndarray, noise: np.ndarray, fixed: np.ndarray, settings: Settings) -> np.ndarray:
    """Fit vectors that tell what was ``seen`` from ``noise`` (expected counts), given the other side's vectors."""
    weight = seen.sum(1, keepdims=True) + settings.ridge
    both = seen + noise
    mean, square = np.zeros_like(rows), np.zeros_like(rows)
    for step in range(1, settings.steps + 1):
        # The share of noise that is taken for data; a score of 0 means as frequent as in noise.
        taken = rows @ fixed.T
        np.clip(taken, -30, 30, out=taken)
        np.negative(taken, out=taken)
        np.exp(taken, out=taken)
        taken *= settings.noise
        taken += 1
        np.divide(both, taken, out=taken)
        gradient = ((seen - taken) @ fixed - settings.ridge * rows) / weight
        mean = 0.8 * mean + 0.2 * gradient
        square = 0.95 * square + 0.05 * gradient**2
        pace = settings.rate * (1 - step / (settings.steps + 1))
        rows = rows + pace * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.95**step)) + 1e-6)
    return rows


def train(pairs: DataFrame, model: Model) -> None:
    """Fit the vectors of ``model`` to counted pairs, one side at a time."""
    spark, settings, size = pairs.sparkSession, model.settings, len(model.seen)
    height = max(1, BLOCK_ENTRIES // size)
    blocks = -(-size // height)

    def turn(side: str, other: str) -> None:
        shared = spark.sparkContext.broadcast(model)

        def fit_block(table: pa.Table) -> pa.Table:
            known = shared.value
            ids, others = table[side].to_numpy(), table[other].to_numpy()
            start = int(ids[0]) // height * height
            chosen = slice(start, min(start + height, size))
            seen = np.zeros((chosen.stop - start, size), np.float32)
            seen[ids - start, others] = table["n"].to_numpy()
            contexts, targets = known.seen.astype(np.float32), known.frequency.astype(np.float32)
            if side == "context":
                noise, fixed = np.outer(contexts[chosen], targets * settings.noise), known.target
            else:
                noise, fixed = np.outer(targets[chosen], contexts * settings.noise), known.context
            rows = fit_rows(getattr(known, side)[chosen], seen, noise, fixed, settings)
            total = np.exp(rows @ fixed.T) @ targets if side == "context" else np.ones(len(rows))
            return pa.table({"id": pa.array(range(start, chosen.stop), pa.int32()), "vector": pa.array([x.tobytes() for x in rows.astype(np.float32)], pa.binary()), "total": pa.array(total, pa.float64())})

        block = F.expr(f"{side} div {height}").alias("block")
        fitted = pairs.select(block, "context", "target", "n").repartition(blocks, "block").groupBy("block").applyInArrow(fit_block, "id int, vector binary, total double").toArrow()
        ids, vectors = fitted["id"].to_numpy(), getattr(model, side).copy()
        if len(ids):
            vectors[ids] = np.frombuffer(b"".join(fitted["vector"].to_pylist()), np.float32).reshape(len(ids), -1)
        setattr(model, side, vectors)
        if side == "context":
            model.normaliser[ids] = fitted["total"].to_numpy()
        shared.unpersist()

    for _ in range(settings.turns):
        turn("target", "context")
        turn("context", "target")


def fit(texts: DataFrame, counts: DataFrame, settings: Settings) -> tuple[Model, int]:
    """Train on a table with the one column ``text`` and its token counts; also returns the number of tokens."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    bar = settings.own_vectors * math.sqrt(total)
    top = counts.where(F.col("n") >= min(bar, total / settings.shipped_share)).toArrow()
    top = top.sort_by([("n", "descending"), ("token", "ascending")])
    n = top["n"].to_numpy()
    own = int((n >= bar).sum())
    seen, words = np.zeros(own + settings.endings), np.ones(own + settings.endings)
    seen[:own] = n[:own]
    ending = F.crc32(F.substring("token", -2, 2)) % settings.endings
    for row in counts.where(F.col("n") < bar).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        seen[own + row.ending], words[own + row.ending] = row.n, row.words + 1  # one more for words never seen
    mass = seen + 0.5 * words
    shipped = top["token"].to_numpy().tolist()
    classes = [i if i < own else own + crc32(x[-2:]) % settings.endings for i, x in enumerate(shipped)]
    shape = (len(seen), settings.dimensions)
    model = Model(
        settings,
        {x: i for i, x in enumerate(shipped)},
        np.append(np.log10(n + 0.5), 0),
        np.array([*classes, -1]),
        own,
        seen,
        mass / mass.sum(),
        math.log10(total + 0.5 * (distinct + 1)),
        math.log10(mass.sum()),
        np.random.default_rng(7).normal(0, 1, shape).astype(np.float32),
        np.zeros(shape, np.float32),
        np.ones(len(seen)),
    )
    pairs = saved(count_pairs(texts, texts.sparkSession.sparkContext.broadcast(model)), "token-pairs")
    train(pairs, model)
    return model, total


def score(docs: DataFrame, training: DataFrame, *, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Score all texts of ``docs`` with a model of all texts of ``training``.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by token frequency
    alone) and ``score`` (log10 probability by the model).
    """
    learned = training.select(F.col(text).cast("string").alias("text"))
    counts = saved(count_tokens(learned), "token-counts")
    model, total = fit(learned, counts, settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches):
            distinct, places, ends = tokens(batch.column(1))
            numbers, classes = (found[places] for found in known.look_up(distinct))
            edges = np.array([0, *ends])
            first = edges[:-1]
            shipped = numbers >= 0
            counted = known.log_counts[numbers]
            gain = known.gain(known.before(classes), classes)
            other = np.flatnonzero(~shipped)
            yield pa.RecordBatch.from_pydict(
                {
                    "key": batch.column(0),
                    "n_tokens": pa.array(np.diff(edges), pa.int64()),
                    "n_shipped": pa.array(np.add.reduceat(shipped, first, dtype=np.int64), pa.int64()),
                    "base": pa.array(np.add.reduceat(counted - known.log_base, first), pa.float64()),
                    "model": pa.array(np.add.reduceat(counted - known.log_total + gain, first), pa.float64()),
                    "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(other, edges), pa.int32()), pa.array(distinct, pa.binary()).take(pa.array(places[other]))),
                }
            )

    kind = rows.schema["key"].dataType.simpleString()
    partial = saved(
        rows.mapInArrow(run, f"key {kind}, n_tokens bigint, n_shipped bigint, base double, model double, others array<binary>").withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    others = partial.select("row", F.explode("others").alias("token")).join(counts, "token", "left").groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("n_rest"))
    rest = F.coalesce("rest", F.lit(0.0))
    return partial.drop("others").join(others, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_shipped") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + rest).alias("base_score"),
        (F.col("model") + rest).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fifth."""
    docs = read_documents(spark, folder)
    left_out = held_out(F.col("doc_id"), 5, 1)
    return score(docs, docs.where(~left_out)).select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

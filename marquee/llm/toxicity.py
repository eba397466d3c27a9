"""Toxicity scores that see through disguised spelling.

Writers hide insults by digits and signs that look like letters, by spaces or
signs between letters, and by stretching letters.  Each such word is taken as a
noisy copy of a normal one: every character opens a few readings, and Viterbi
decoding picks the reading that a character model of ordinary words finds most
likely.  Among characters that stand by themselves, each gap is either left out
or ends a word, and the decoding picks that as well.  The restored words are then
scored.

What counts as toxic is learned from labelled documents as a short list of word
beginnings, each with the share of toxic documents among those that have it.
The list is built greedily: the beginning that explains most toxic documents
comes first, and the next is chosen among the documents left.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import held_out, read_documents, saved, small_batches

#: Letters that a digit or sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "!": "i", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "+": "t", "8": "b", "9": "g", "6": "g", "(": "c", "€": "e"}
#: Log-probabilities of the channel: a letter is written as a lookalike, a sign is thrown in, a letter is stretched.
LOOKALIKE, INSERTED, STRETCHED = -1.5, -0.5, -1.0
#: Three or more characters by themselves, with white space or signs between them.
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[!|@$+(€])(?:[\s.*_-]{1,3}(?:[^\W_]|[!|@$+(€])){2,}(?![^\W_])")
GAPS = re.compile(r"[\s.*_-]+")
#: So many figures or signs in line are a number, not part of a word.
NUMBERS = re.compile(r"[\W\d_]{4,}")
#: The only path before anything is read: no text, and nothing in the place of the last two letters.
START = {"  ": (0.0, "")}
#: Characters of a spaced word, at most.
SPACED_CHARS = 20
DISGUISED = re.compile(r"(\w)\1\1|[^\W\d_][^a-zA-Z\s]*[\d!|@$+(€*._-]+[^\W\d_]|[\d@$(€][^\W\d_]|[^\W\d_]\d", re.ASCII)
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 12_000
#: Ordinary words make up at least one in so many of the words in labelled documents, so there are at most that many.
COMMON_SHARE = 500_000
PREFIXES = range(4, 9)
KNOWN_WORDS = 400_000


class Restorer:
    """Decodes disguised words under a character model of ordinary words."""

    def __init__(self, words: dict[str, int]):
        pairs: defaultdict[str, Counter] = defaultdict(Counter)
        for word, n in words.items():
            padded = f"  {word} "
            for i in range(2, len(padded)):
                pairs[padded[i - 2 : i]][padded[i]] += n
        self._chances = {before: {c: math.log(0.98 * n / sum(after.values()) + 0.0005) for c, n in after.items()} for before, after in pairs.items()}
        total = sum(words.values())
        self._words = {word: math.log(n / total) for word, n in words.items()}

    def _chance(self, before: str, letter: str) -> float:
        return self._chances.get(before, {}).get(letter, -7.6)

    def restore(self, word: str) -> str:
        """The likeliest plain word; a word without any letter or lookalike becomes empty."""
        paths = START
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            paths = self._read(paths, run[1], len(run[0]))
        return self._ended(paths)[1]

    def restore_spaced(self, spaced: str) -> list[str]:
        """The likeliest plain words of characters with gaps between them.

        Figures are looked up as letters only where letters are near: behind
        ``NUMBERS`` signs in line without one, a word can't go on.
        """
        signs = NUMBERS.sub(" ", GAPS.sub("", spaced))
        return [word for part in signs.split() for word in self._split(part)]

    def _split(self, signs: str) -> list[str]:
        """The likeliest words that signs in line spell, each at most ``SPACED_CHARS`` long."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(signs)  # the best way to each gap: its chance, where its last word begins, and that word
        for begin in range(len(signs)):
            paths = before = START
            length = replaced = 0
            for end in range(begin + 1, min(begin + SPACED_CHARS, len(signs)) + 1):
                sign = signs[end - 1]
                if length and sign == signs[end - 2]:
                    length += 1
                else:
                    before, length = paths, 1
                paths = self._read(before, sign, length)
                replaced += not sign.isalpha()
                chance, word = self._ended(paths)
                known = self._words.get(word, -math.inf) + LOOKALIKE * replaced
                best[end] = max(best[end], (best[begin][0] + max(chance, known), begin, word))
        words, at = [], len(signs)
        while at:
            _, at, word = best[at]
            words.append(word)
        return words[::-1]

    def _read(self, paths: dict[str, tuple[float, str]], sign: str, length: int) -> dict[str, tuple[float, str]]:
        """Go on by one sign, written ``length`` times; ``paths`` has the likeliest text for each two last letters."""
        if sign.isalpha():
            readings = [(sign * min(length, 2), 0.0 if length < 3 else STRETCHED)] + [(sign, STRETCHED)] * (length > 1)
        else:
            readings = [(letter * min(length, 2), LOOKALIKE) for letter in LOOKALIKES.get(sign, "")] + [(letter, LOOKALIKE + STRETCHED) for letter in LOOKALIKES.get(sign, "") if length > 1]
            readings += [("", INSERTED if not sign.isdigit() else 4 * LOOKALIKE)]
        following: dict[str, tuple[float, str]] = {}
        for before, (chance, text) in paths.items():
            for letters, cost in readings:
                now, last = chance + cost, before
                for letter in letters:
                    now, last = now + self._chance(last, letter), last[1] + letter
                if last not in following or following[last][0] < now:
                    following[last] = (now, text + letters)
        return following

    def _ended(self, paths: dict[str, tuple[float, str]]) -> tuple[float, str]:
        return max((chance + self._chance(last, " "), text) for last, (chance, text) in paths.items())


def plain_words(text: str, restorer: Restorer | None = None) -> set[str]:
    """The distinct lower-case words of a text, disguised ones restored."""
    text = text.lower()
    words = set(text.split())
    if restorer:
        words.update(word for found in SPACED.findall(text) for word in restorer.restore_spaced(found))
    return {_plain(word, restorer) for word in words}


def _plain(word: str, restorer: Restorer | None) -> str:
    if word.isalpha():
        return word if not restorer or not DISGUISED.search(word) else restorer.restore(word)
    if restorer and DISGUISED.search(word):
        return restorer.restore(word)
    return EDGES.sub("", word)


def beginnings(word: str) -> set[str]:
    """What can be learned from a word: its first letters, and the whole word with a mark for its end."""
    return {word[:n] for n in PREFIXES if len(word) >= n} | {word + "."}


def cover(toxic: list[set[str]], clean: dict[str, int], least: int) -> dict[str, float]:
    """Choose beginnings that explain the toxic documents; ``clean`` counts the clean documents that have each."""
    total = Counter(x for doc in toxic for x in doc)
    left, chosen = [set(doc) for doc in toxic], {}
    remaining = Counter(total)
    while remaining:
        best = max(remaining, key=lambda x: (remaining[x] - 4 * clean.get(x, 0), len(x), x))
        if remaining[best] < least or remaining[best] - 4 * clean.get(best, 0) <= 0:
            break
        chosen[best] = (total[best] + 0.5) / (total[best] + clean.get(best, 0) + 1)
        for doc in [x for x in left if best in x]:
            remaining.subtract(doc)
            doc.clear()
    return chosen


class Scorer:
    """Scores texts by the toxic beginnings among their restored words."""

    def __init__(self, restorer: Restorer, chosen: dict[str, float], rest: float):
        self._restorer, self._chosen, self._rest = restorer, chosen, rest
        self._known: dict[str, frozenset[str]] = {}

    def _found(self, word: str) -> frozenset[str]:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= KNOWN_WORDS:
                self._known.clear()
            found = self._known[word] = frozenset(x for x in beginnings(_plain(word, self._restorer)) if x in self._chosen)
        return found

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        words = set(text.split())
        words.update(word for found in SPACED.findall(text) for word in self._restorer.restore_spaced(found))
        found = frozenset().union(*map(self._found, words))
        return 1 - (1 - self._rest) * math.prod(1 - self._chosen[x] for x in sorted(found))


def learn(labelled: DataFrame) -> Scorer:
    """Learn from a bounded table with the columns ``text`` and ``toxic`` (0 or 1)."""
    rows = saved(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")).distinct().repartition(32), "labelled-texts")

    def words(restorer: Restorer | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = [plain_words(x, restorer) for x in batch.column(0).to_pylist()]
                if restorer:
                    found = [set().union(*map(beginnings, x)) for x in found]
                yield pa.RecordBatch.from_pydict({"toxic": batch.column(1), "found": pa.array(map(list, found), pa.list_(pa.string()))})

        return run

    kind = "toxic int, found array<string>"
    common = saved(rows.mapInArrow(words(None), kind).select(F.explode("found").alias("word")).where("word rlike '^\\\\p{L}{2,}$'").groupBy("word").count(), "word-counts")
    total = common.agg(F.sum("count")).first()[0] or 0
    restorer = Restorer({row["word"]: row["count"] for row in common.where(F.col("count") >= max(2, total / COMMON_SHARE)).collect()})

    found = saved(rows.mapInArrow(words(restorer), kind).withColumn("row", F.monotonically_increasing_id()), "word-beginnings")
    n_toxic, n = found.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    least = max(3, n_toxic // 200)
    flat = found.select("row", "toxic", F.explode("found").alias("x"))
    counts = flat.groupBy("x").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where((F.col("toxic") >= least) & (F.col("toxic") > 4 * F.col("clean")))
    candidates = saved(counts, "candidates")
    toxic = flat.where("toxic = 1").join(F.broadcast(candidates.select("x")), "x").groupBy("row").agg(F.collect_list("x").alias("found")).collect()
    sets = [set(row.found) for row in toxic]
    clean = {row.x: row.clean for row in candidates.collect()}
    chosen = cover(sets, clean, least)
    missed = n_toxic - sum(any(x in doc for x in chosen) for doc in sets)
    more = chosen
    while more:  # what toxic documents say besides
        stems = {x[:4] for x in chosen}
        more = cover([{x for x in doc if x[:4] not in stems} for doc in sets], clean, max(6, n_toxic // 30))
        chosen = chosen | more
    return Scorer(restorer, chosen, (missed + 0.5) / (n - n_toxic + missed + 1))


def score(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every text for toxicity, learning from labelled documents.

    ``labels`` has ``key`` and ``toxic``; at most ``training_documents`` of its
    rows, chosen by hash, are learned from.  Rows without a label or key are
    left out.  Returns ``key`` and ``score`` from 0 to 1.  Null and empty texts
    get the score of a text in which nothing toxic is found.  Without labels,
    that is 0.5 for all.
    """
    sample = labels.select(F.col(key).alias("labelled"), "toxic").dropna().dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(training_documents)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    scorer = rows.sparkSession.sparkContext.broadcast(learn(rows.join(F.broadcast(sample), F.col("key") == F.col("labelled"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "score": pa.array(map(scorer.value.score, batch.column(1).to_pylist()), pa.float64())})

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from the labels outside the held-out third."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 3, 1))
    scores = score(read_documents(spark, folder), labels)
    return scores.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

"""Benchmark decontamination by spaced seeds.

A mask takes four words out of a stretch of five.  Hashing the taken words at
every position finds all stretches in which at most one word has been replaced.
Any text that agrees with an item in four words of five has such a stretch, so
none is missed.  Items of fewer words than that are hashed whole.  The hashes of
all documents are joined with those of the benchmark.  A hit only tells how an item and a document line up: from there, all
words of the item are compared with those of the document, and the document
counts as contaminated if enough of them agree.

Everything runs as SQL functions.  The join needs the benchmark's hashes on
every executor, so a benchmark beyond ``BLOCK_SEEDS`` of them is taken in
blocks of items, each joined with all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import read_documents

#: Places of the four words that each mask takes out of a stretch.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
STRETCH = 5
#: Words in line that count as a whole item, and the share of them that must agree.
COMPARED_WORDS = 50
SIMILARITY = 0.8
#: Words before the place of a hit that can belong to the same ``COMPARED_WORDS``.
LEAD = COMPARED_WORDS - len(MASKS[0])
#: Positions of a document that are handled together with the words around them.
PIECE = 128
#: Hashes of the benchmark that are sent to the executors at once (about 30 bytes each, and the items' words).
BLOCK_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text: runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def pieces(rows: DataFrame, hashes: str) -> DataFrame:
    """Cut word hashes into pieces of ``PIECE`` positions, with the words before and after (null beyond the ends).

    Adds the ``piece`` and the position ``start`` of its first own word, in place of the hashes.
    """
    missing = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n)
    kept = [c for c in rows.columns if c != hashes]
    padded = rows.where(F.size(hashes) > 0).select(*kept, F.concat(missing(LEAD), hashes, missing(COMPARED_WORDS)).alias("padded"), F.explode(F.sequence(F.lit(0), F.size(hashes) - 1, F.lit(PIECE))).alias("start"))
    return padded.select(*kept, "start", F.slice("padded", F.col("start") + 1, LEAD + PIECE + COMPARED_WORDS).alias("piece"))


def whole(n: int, words: list[Column]) -> Column:
    """The seed of an item of ``n`` words that is too short for the masks."""
    return F.xxhash64(F.lit(-n), *words)


def seeds(cut: DataFrame, short: list[int]) -> DataFrame:
    """One row for each mask and position of the pieces, with its ``seed`` and the place ``at`` in the piece.

    ``short`` lists the lengths below ``STRETCH`` for which all words in line make up a seed as well.
    """
    shifted = F.arrays_zip(*[F.slice("piece", LEAD + 1 + i, PIECE).alias(f"word_{i}") for i in range(STRETCH)])
    spread = cut.select("*", F.posexplode(shifted).alias("at", "stretch"))
    word = lambda place: F.col(f"stretch.word_{place}")
    taken = [F.when(word(mask[-1]).isNotNull(), F.xxhash64(F.lit(i), *map(word, mask))) for i, mask in enumerate(MASKS)]
    taken += [F.when(word(n - 1).isNotNull(), whole(n, [word(i) for i in range(n)])) for n in short]
    return spread.select(*cut.columns, "at", F.explode(F.array(*taken)).alias("seed")).where("seed is not null")


def most_agreeing(one: Column, other: Column, width: Column) -> Column:
    """The most places in line, ``width`` at a time, at which two arrays of equal length agree; nulls never do."""
    same = F.zip_with(one, other, lambda a, b: F.when(a == b, 1).otherwise(0))
    pairs = F.zip_with(same, F.concat(F.array_repeat(F.lit(0), width), F.slice(same, 1, F.size(one) - width)), lambda enters, leaves: enters - leaves)
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    moved = lambda so_far, change: F.struct((so_far["now"] + change).alias("now"), F.greatest(so_far["most"], so_far["now"] + change).alias("most"))
    return F.aggregate(pairs, start, moved, lambda so_far: so_far["most"])


def contaminated(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Find documents that hold a benchmark item, word by word or with some words replaced.

    Returns one row for each document and item with ``key``, ``item_key`` and
    ``similarity``, the best share of agreeing words.  Case, punctuation and
    white space don't count.  Of items beyond 50 words, 80 % of 50 words in line
    are enough.  Items below five words must be there in full.  Null and empty
    texts, and items without words, hold nothing; rows that share a key are one
    document.
    """
    items = benchmark.select(F.col(item_key).alias("_item"), word_hashes(F.col(item_text)).alias("_words")).where(F.size("_words") > 0).distinct()
    cut = pieces(items.select("_item", F.xxhash64("_item", "_words").alias("text_no"), F.size("_words").alias("n_words"), "_words"), "_words")
    place = ("text_no", "start", F.col("at").alias("item_at"))
    found = seeds(cut.where(F.col("n_words") >= STRETCH), []).select("seed", *place)
    short = [row.n_words for row in cut.where(F.col("n_words") < STRETCH).select("n_words").distinct().collect()]
    for n in short:
        entire = whole(n, [F.get("piece", F.lit(LEAD + i)) for i in range(n)])
        found = found.unionByName(cut.where(F.col("n_words") == n).select(entire.alias("seed"), "text_no", "start", F.lit(0).alias("item_at")))
    blocks = -(-found.count() // BLOCK_SEEDS) or 1
    rows = seeds(pieces(docs.select(F.col(key).alias("_key"), word_hashes(F.col(text)).alias("_words")), "_words").drop("start"), short)
    around = lambda piece, at: F.slice(piece, F.col(at) + 1, LEAD + COMPARED_WORDS)

    def hits(block: int) -> DataFrame:
        inside = F.pmod("text_no", F.lit(blocks)) == block
        near = rows.join(F.broadcast(found.where(inside)), "seed").select("_key", "text_no", "start", "item_at", around("piece", "at").alias("near"))
        return near.join(F.broadcast(cut.where(inside)), ["text_no", "start"]).select("_key", "_item", "near", around("piece", "item_at").alias("wanted"), F.least("n_words", F.lit(COMPARED_WORDS)).alias("width"))

    shares = reduce(DataFrame.unionAll, map(hits, range(blocks))).select("_key", "_item", (most_agreeing(F.col("near"), F.col("wanted"), F.col("width")) / F.col("width")).alias("similarity"))
    return shares.where(F.col("similarity") >= similarity).groupBy("_key", "_item").agg(F.max("similarity").alias("similarity")).select(F.col("_key").alias(key), F.col("_item").alias(item_key), "similarity")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table of a dataset folder."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold items of the benchmark."""
    return contaminated(read_documents(spark, folder), read_benchmark(spark, folder))

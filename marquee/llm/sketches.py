"""Document fingerprints that estimate how much of one text is in another.

A fingerprint keeps every hash of a five-word shingle that is below a fixed
share of all possible hashes.  As the bound is the same for all texts, the
fingerprint of a collection is the union of those of its parts, and a short
text can be looked up in a long one.  A text so short that no hash of it is below
the bound is compared by all of its hashes instead.

Everything runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import read_documents, words

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 8
LARGEST = -(2**63) + 2**64 // SCALE


def shingle_hashes(words: Column) -> Column:
    """Hashes of all shingles; of the whole text if it is shorter than one."""
    spread = F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
    return F.when(F.size(words) >= SHINGLE_WORDS, spread).otherwise(F.array(F.xxhash64(words)))


def add_fingerprint(df: DataFrame, text: Column, into: str) -> DataFrame:
    """Add the fingerprint of a text as a sorted array of hashes.

    A text of which no hash is below the bound keeps its smallest one, so no
    fingerprint is empty.  Null, empty and blank texts all have the same.
    """
    # Each step is a column of its own: inside a lambda it would be worked out again for every element.
    spread = df.withColumn("_words", words(text)).withColumn("_hashes", shingle_hashes(F.col("_words")))
    kept = F.array_sort(F.array_distinct(F.filter("_hashes", lambda h: h < LARGEST)))
    return spread.withColumn(into, kept).withColumn(into, F.when(F.size(into) > 0, F.col(into)).otherwise(F.array(F.array_min("_hashes")))).drop("_words", "_hashes")


def containment(one: Column, other: Column) -> Column:
    """The estimated share of the smaller text's shingles that the larger one has, from 0 to 1."""
    return F.size(F.array_intersect(one, other)) / F.least(F.size(one), F.size(other))


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str, str, str]]) -> DataFrame:
    """Add the containment of two texts for each entry of ``pairs``: name, both texts and both fingerprints.

    Fingerprints are compared where both have hashes below the bound.  Elsewhere
    one text is short, and all shingles of the two are compared.
    """
    for name, (one, other, one_print, other_print) in pairs.items():
        bare = (F.get(one_print, F.lit(0)) >= LARGEST) | (F.get(other_print, F.lit(0)) >= LARGEST)
        df = df.withColumn("_bare", bare & (F.col(one_print) != F.col(other_print)))
        for side, text in (("_one", one), ("_other", other)):
            df = df.withColumn("_words", F.when(F.col("_bare"), words(F.col(text))))
            df = df.withColumn(side, F.when(F.col("_bare"), F.array_distinct(shingle_hashes(F.col("_words")))))
        df = df.withColumn(name, F.when(F.col("_bare"), containment(F.col("_one"), F.col("_other"))).otherwise(containment(F.col(one_print), F.col(other_print))))
    return df.drop("_bare", "_words", "_one", "_other")


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers of 16 digits, one after the other."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add to each row the ``columns`` of the row with the next larger key, as ``next_...``.

    The last row is followed by the first.  Rows without a key come first, and
    rows with equal keys follow each other in the order of their hashes.

    The keys are cut into many ranges at quantiles.  The first row of each
    range is copied to the end of the range before, so each range can be worked
    on by itself.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(df.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []))
    number = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col(key))) if cuts else F.lit(0)
    placed = df.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(number))
    order = F.struct(F.col(key), F.xxhash64(*columns).alias("_hash"))
    firsts = sorted(placed.select("_range", key, *columns).groupBy("_range").agg(F.min(key).alias("key"), F.max(F.col(key).isNull()).alias("keyless")).collect())
    if not firsts:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    first: list = [None] * (len(cuts) + 1)
    previous: list = [None] * (len(cuts) + 1)
    for (number, smallest, keyless), (before, *_) in zip(firsts, [firsts[-1], *firsts[:-1]]):
        first[number], previous[number] = None if keyless else smallest, before
    at = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("_range"))
    before = F.when(F.col(key).eqNullSafe(at(first, "bigint")), at(previous, "int"))
    copies = F.array_compact(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")), F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("copy")))))
    window = Window.partitionBy("_at.range").orderBy("_at.copy", order)
    following = placed.withColumn("_at", F.explode(copies)).select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return following.where("not _at.copy").drop("_at", "_range")


def compare_with_edits(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next document.

    The edited version has the second half of the text replaced by as much of
    the beginning of the next document by key.  Null texts count as empty.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    both = with_next(add_fingerprint(rows, F.col("text"), "own"), "key", ["text", "own"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next_text"), F.lit(1), half))
    compared = add_fingerprint(both.select("key", length.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next_own", "text", "next_text"), F.col("edited"), "changed")
    compared = add_likeness(compared, {"near_edited": ("text", "edited", "own", "changed"), "near_next": ("text", "next_text", "own", "next_own")})
    return compared.select(
        F.col("key").alias(key),
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and compare each with its edited version and the next document."""
    return compare_with_edits(read_documents(spark, folder))

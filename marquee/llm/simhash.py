"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Each is the majority vote of the same bit of the
hashes of all word shingles, so texts that share most shingles differ in few
bits.  To find all pairs within ``distance`` bits, the fingerprint is cut into
``distance + 2`` blocks.  By the pigeonhole principle a close pair agrees in at
least two of them, so it is enough to compare fingerprints that share two
blocks.

Equal fingerprints are merged first, and documents are then linked in two
steps, so that a dense group never yields all of its pairs: each fingerprint is
first linked to the smallest one that shares its blocks, and only fingerprints
still apart after that are joined with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marquee.llm.components import components
from marquee.llm.texts import read_documents, saved, small_batches, text_bytes

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(x), SEED) for x in shingles]), np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i : i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every row; null texts count as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [fingerprint(x, shingle_words) for x in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "fingerprint": pa.array(found, pa.int64())})

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint bigint").withColumnRenamed("key", key)


def block_keys(bits: Column, distance: int) -> Column:
    """What two fingerprints share at least once if they differ in at most ``distance`` bits."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [int.from_bytes((a | b).to_bytes(8, "big"), "big", signed=True) for a, b in combinations(blocks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("blocks"), bits.bitwiseAND(F.lit(mask)).alias("shared")) for i, mask in enumerate(masks)])


def group_close(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group fingerprints that a chain of links within ``distance`` bits connects.

    ``nodes`` has a unique ``fingerprint`` and an ``id`` of the same order type
    in each row.  Returns ``id`` and ``component``, the smallest id in reach.
    """
    close = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= distance
    keyed = lambda df: df.select("*", F.explode(block_keys(F.col("fingerprint"), distance)).alias("at")).select("*", "at.*").drop("at")

    blocks = keyed(nodes)
    smallest = blocks.groupBy("blocks", "shared").agg(F.min(F.struct("id", F.col("fingerprint").alias("other"))).alias("first"), F.count("*").alias("n")).where("n > 1").select("blocks", "shared", "first.other", F.col("first.id").alias("b"))
    stars = blocks.join(smallest, ["blocks", "shared"]).where((F.col("id") != F.col("b")) & close(F.col("fingerprint"), F.col("other"))).select(F.col("id").alias("a"), "b")
    first = components(stars)

    grouped = nodes.join(first, nodes.id == first.node, "left").select("id", "fingerprint", F.coalesce("component", "id").alias("component"))
    left = keyed(saved(grouped, "grouped-fingerprints"))
    right = left.select("blocks", "shared", F.col("fingerprint").alias("other"), F.col("component").alias("b"))
    apart = left.join(right, (left.blocks == right.blocks) & (left.shared == right.shared) & (left.component > right.b) & close(left.fingerprint, right.other)).select(left.component.alias("a"), "b")
    second = components(apart)
    return grouped.join(second, grouped.component == second.node, "left").select("id", F.coalesce(second.component, grouped.component).alias("component"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it is in.

    Returns one row for each row of ``docs`` with ``key``, ``fingerprint``
    (bigint) and ``component_id``, the smallest key that links can reach, the
    document's own included.  Texts without words have fingerprint 0 and are
    linked like any other.  Rows that repeat a key are linked by their texts
    alone, so a key with several texts can be in several groups.  A row without a
    key takes the group of its fingerprint, or null if all rows of the group lack
    a key.
    """
    prints = saved(fingerprints(docs, key=key, text=text, shingle_words=shingle_words).withColumnRenamed(key, "key"), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("smallest")), "distinct-fingerprints")
    # Keys may repeat, so fingerprints are linked by themselves, and the smallest key of each group is found afterwards.
    grouped = group_close(nodes.select("fingerprint", F.col("fingerprint").alias("id")), distance).withColumnRenamed("id", "fingerprint")
    named = saved(nodes.join(grouped, "fingerprint"), "named-fingerprints")
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n"))
    apart = smallest.where("n > 1").select("component", "component_id")
    groups = named.join(apart, "component", "left").select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles differ in at most three bits."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Prepare the documents of a dataset folder for language-model training.

Five stages, each an operator of ``marquee.llm``: drop poor text, keep one of
each group of near-duplicates, drop what holds benchmark items, mask secrets,
and encode what is left.  Each stage is written to shared storage before the
next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontamination, quality, secrets, simhash, spans
from marquee.llm.texts import read_documents, saved

#: What stands in a text where a secret was.
MASK = "[secret]"


def _beside(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that added columns can't clash with its own."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that importance resampling selects."""
    return quality.resample(_beside(docs), quality.good_documents(spark, folder)).where("selected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    others = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; documents without an id stay."""
    leaks = decontamination.contaminated(docs, decontamination.read_benchmark(spark, folder)).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in all texts and count the characters anew; texts without secrets stay as they are."""
    found = secrets.find_secrets(_beside(docs))
    text = F.when(F.size("secrets") > 0, spans.masked(F.col("text"), F.col("secrets"), MASK)).otherwise(F.col("text"))
    masked = found.select("row.*", text.alias("_masked"))
    counted = {"n_chars": F.length("_masked").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return masked.withColumns({"text": F.col("_masked")} | counted).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    ids = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_poor_text),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Helpers shared by the text operators: reading documents, Arrow batches, shared files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import _fs, new_work_dir

#: Words are runs of anything but the six ASCII white-space characters, as ``bytes.split()`` sees them.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a dataset folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes, or one row.

    What a task derives from a batch (tokens, hashes) is often several times
    as large as the text, so small batches bound the memory of a worker.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        pending = [batch.slice(i, rows) for i in range(0, batch.num_rows, rows)][::-1]
        while pending:
            part = pending.pop()
            if part.num_rows > 1 and part.get_total_buffer_size() and _size(part) > 2 * limit:
                half = part.num_rows // 2
                pending += [part.slice(half), part.slice(0, half)]
            else:
                yield part


def _size(batch: pa.RecordBatch) -> int:
    return batch.nbytes


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def words(text: Column) -> Column:
    """Lower-cased (A-Z only) words of a text; null and blank texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, WORD_GAP), lambda word: word != "")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor repeats no step before the write.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Give every executor a copy of a small file; ``SparkFiles.get`` finds it under the returned name."""
    folder = new_work_dir(spark, name)
    unique = folder.rsplit("/", 1)[-1]
    fs, path = _fs(spark, f"{folder}/{unique}")
    out = fs.create(path)
    try:
        out.write(content)
    finally:
        out.close()
    spark.sparkContext.addFile(f"{folder}/{unique}")
    return unique

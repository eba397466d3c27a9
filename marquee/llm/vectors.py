"""Helpers for tables of vectors: usable rows, whole-number vectors, sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import small_batches


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table of a dataset folder."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def on_grid(vector: Column, scale: int, offset: int = 0) -> Column:
    """The vector in whole numbers: each entry times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint") + offset)


def width_of(df: DataFrame, vector: str) -> int:
    """The length that all vectors of a column share; 0 for no rows.  Differing lengths are an error."""
    shortest, longest = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries; one table needs one length")
    return shortest or 0


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of vectors of one length as a matrix with one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(df: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Add up the arrays that ``work`` makes of the record batches of a table.

    Each task sends the driver's sum one array, so what is collected has the
    fixed size of ``shape``, however many rows there are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float64 if kind == "double" else np.int64)
        for batch in small_batches(batches):
            total += work(batch)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    found = df.mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.float64 if kind == "double" else np.int64)
    total.ravel()[found["place"].to_numpy()] = found["value"].to_numpy()
    return total

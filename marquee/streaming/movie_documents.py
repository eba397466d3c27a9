"""Movie documents maintained while the five movie files arrive as streams.

The five line streams are tagged with their file and unioned into one
streaming query.  Each micro batch

1. appends its lines to a line store (one sub-folder per batch id,
   overwritten if the batch is replayed, so no line is counted twice);
2. merges them into the document collection: only the documents the batch
   can change are rebuilt, from every line seen so far (see
   :func:`marquee.plans.movie_documents.merge_appended_lines`), and written
   as a new collection version.

Because affected documents are rebuilt from all lines, a link that arrives
before its movie or person resolves as soon as they arrive, and the result
does not depend on how lines are cut into batches.  The query checkpoint
records finished batches, so a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.movie_documents import MovieLines, merge_appended_lines, store_documents
from marquee.sources.document_store import EmptyCollectionError, latest_version, read_collection
from marquee.sources.movie_files import MOVIE, MOVIE_FILES
from marquee.streaming.link_ingest import read_line_stream, run_to_end


def _split(lines: DataFrame) -> MovieLines:
    return MovieLines(**{s.kind: lines.where(F.col("file") == s.kind).select("line_no", "line") for s in MOVIE_FILES})


def start_document_stream(streams: dict[str, DataFrame], state_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start maintaining documents from line streams keyed by file kind.

    ``streams`` maps ``movie``, ``person``, ``director``, ``cast`` and
    ``movie_director`` to streams of ``line_no, line``; missing kinds are
    simply never fed.
    """
    state = state_dir.rstrip("/")
    tagged = [df.select("line_no", "line", F.lit(kind).alias("file")) for kind, df in streams.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").partitionBy("file").parquet(f"{state}/lines/batch={batch_id:012d}")
        seen = _split(spark.read.parquet(f"{state}/lines"))
        fresh = _split(spark.read.parquet(f"{state}/lines/batch={batch_id:012d}"))
        store = f"{state}/documents"
        if latest_version(spark, store) is None:
            try:
                store_documents(seen, store)
            except EmptyCollectionError:
                return  # no movie record yet: links wait for their movies
        else:
            merge_appended_lines(spark, store, seen, fresh)

    writer = union.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    return writer.start()


def current_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest complete document collection."""
    return read_collection(spark, f"{state_dir.rstrip('/')}/documents")


def maintain_documents(
    spark: SparkSession, arrivals: dict[str, str], state_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every arrived file of the five streams and return the collection.

    ``arrivals`` maps file kinds to the folders their line files land in; the
    movie folder is required.
    """
    if MOVIE.kind not in arrivals:
        raise ValueError("the movie file stream is required")
    streams = {kind: read_line_stream(spark, path, files_per_batch) for kind, path in arrivals.items()}
    run_to_end(start_document_stream(streams, state_dir, checkpoint_dir))
    return current_documents(spark, state_dir)

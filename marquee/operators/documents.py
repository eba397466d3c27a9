"""Movie documents: resolve links, embed ordered arrays, build and inspect.

A movie document is one row per movie id with two embedded arrays::

    _id STRING, name STRING, year STRING, rank STRING,
    cast      ARRAY<STRUCT<pid, fname, lname, gender, role: STRING>>,
    directors ARRAY<STRUCT<did, fname, lname: STRING>>

Arrays follow link-file order (``line_no``), keep repeated links, drop links
whose movie or person / director has no record, and are never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.records import latest_by_key

CAST_ENTRY = T.StructType([T.StructField(n, T.StringType()) for n in ("pid", "fname", "lname", "gender", "role")])
DIRECTOR_ENTRY = T.StructType([T.StructField(n, T.StringType()) for n in ("did", "fname", "lname")])

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("cast", T.ArrayType(CAST_ENTRY, containsNull=False), nullable=False),
        T.StructField("directors", T.ArrayType(DIRECTOR_ENTRY, containsNull=False), nullable=False),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]


# ---------------------------------------------------------------- entities


def latest_movies(movie_records: DataFrame) -> DataFrame:
    """``_id, name, year, rank, line_no``: the last valid record per movie id.

    ``rank`` is null when the winning line has only three fields.
    """
    movies = movie_records.select(
        F.col("mid").alias("_id"), "name", "year", F.when(F.col("n_fields") >= 4, F.col("rank")).alias("rank"), "line_no"
    )
    return latest_by_key(movies, "_id", ["name", "year", "rank"])


def latest_persons(person_records: DataFrame) -> DataFrame:
    """``pid, fname, lname, gender, line_no``: the last valid record per person id."""
    return latest_by_key(person_records, "pid", ["fname", "lname", "gender"])


def latest_directors(director_records: DataFrame) -> DataFrame:
    """``did, fname, lname, line_no``: the last valid record per director id."""
    return latest_by_key(director_records, "did", ["fname", "lname"])


# ------------------------------------------------------------------- links


def resolve_cast(cast_records: DataFrame, persons: DataFrame) -> DataFrame:
    """Cast links joined to their person's latest record (unknown persons drop).

    Returns ``line_no, mid, pid, fname, lname, gender, role``.  A many-to-one
    equi-join; a person linked very often is a skewed key, which adaptive
    execution's skew-join handling splits on the link side (the person row is
    replicated to each piece).  The link table is read once.
    """
    links = cast_records.select("line_no", "pid", "mid", "role")
    people = persons.select("pid", "fname", "lname", "gender")
    return links.join(people, "pid", "inner").select("line_no", "mid", "pid", "fname", "lname", "gender", "role")


def resolve_directors(link_records: DataFrame, directors: DataFrame) -> DataFrame:
    """Movie-director links joined to the director's latest record.

    Returns ``line_no, mid, did, fname, lname``.
    """
    links = link_records.select("line_no", "did", "mid")
    people = directors.select("did", "fname", "lname")
    return links.join(people, "did", "inner").select("line_no", "mid", "did", "fname", "lname")


def collect_in_order(rows: DataFrame, key: str, entry: Column, name: str, order: str = "line_no") -> DataFrame:
    """Gather ``entry`` per ``key`` ordered by ``order``, repeats kept.

    ``collect_list`` combines map-side; the final array is sorted on the
    (unique) order column and the order column is then dropped.
    """
    pairs = F.collect_list(F.struct(F.col(order).alias("k"), entry.alias("v")))
    ordered = F.transform(F.array_sort(pairs), lambda x: x["v"])
    return rows.groupBy(key).agg(ordered.alias(name))


def cast_entry() -> Column:
    return F.struct(*[F.col(n) for n in CAST_ENTRY.fieldNames()])


def director_entry() -> Column:
    return F.struct(*[F.col(n) for n in DIRECTOR_ENTRY.fieldNames()])


def embed_cast(movies: DataFrame, resolved_cast: DataFrame) -> DataFrame:
    """``_id, cast``: every movie with its resolved cast, ``[]`` when none."""
    arrays = collect_in_order(resolved_cast, "mid", cast_entry(), "cast")
    return _attach(movies.select("_id"), arrays, "cast", CAST_ENTRY)


def embed_directors(movies: DataFrame, resolved_directors: DataFrame) -> DataFrame:
    """``_id, directors``: every movie with its resolved directors, ``[]`` when none."""
    arrays = collect_in_order(resolved_directors, "mid", director_entry(), "directors")
    return _attach(movies.select("_id"), arrays, "directors", DIRECTOR_ENTRY)


def _empty_array(entry_type: T.StructType) -> Column:
    return F.array().cast(T.ArrayType(entry_type, containsNull=False))


def _attach(parents: DataFrame, arrays: DataFrame, name: str, entry_type: T.StructType) -> DataFrame:
    joined = parents.join(arrays.withColumnRenamed("mid", "_id"), "_id", "left")
    cols = [c for c in parents.columns if c != name]
    return joined.select(*cols, F.coalesce(F.col(name), _empty_array(entry_type)).alias(name))


def only_movies(
    only_ids: DataFrame, movies: DataFrame, cast_records: DataFrame, link_records: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Movies, cast links and director links cut down to the movies of ``only_ids(_id)``."""
    ids = only_ids.select("_id").distinct()
    mids = ids.withColumnRenamed("_id", "mid")
    return (
        movies.join(ids, "_id", "left_semi"),
        cast_records.join(mids, "mid", "left_semi"),
        link_records.join(mids, "mid", "left_semi"),
    )


def build_documents(
    movies: DataFrame,
    persons: DataFrame,
    directors: DataFrame,
    cast_records: DataFrame,
    link_records: DataFrame,
    only_ids: DataFrame | None = None,
) -> DataFrame:
    """Denormalize latest entities and link records into movie documents.

    ``movies``, ``persons`` and ``directors`` are latest-record tables;
    ``cast_records`` and ``link_records`` are the valid link records.  When
    ``only_ids`` (a frame with ``_id``) is given, only those documents are
    built and the links are cut down to them before any heavy work.

    The two link tables are gathered separately (joining both to the movie
    first would multiply cast by directors) and each arrives grouped by movie
    id, so the final joins reuse that partitioning.
    """
    if only_ids is not None:
        movies, cast_records, link_records = only_movies(only_ids, movies, cast_records, link_records)
    header = movies.select("_id", "name", "year", "rank")
    cast_arrays = collect_in_order(resolve_cast(cast_records, persons), "mid", cast_entry(), "cast")
    dir_arrays = collect_in_order(resolve_directors(link_records, directors), "mid", director_entry(), "directors")
    docs = header.join(cast_arrays.withColumnRenamed("mid", "_id"), "_id", "left").join(
        dir_arrays.withColumnRenamed("mid", "_id"), "_id", "left"
    )
    return docs.select(
        "_id",
        "name",
        "year",
        "rank",
        F.coalesce("cast", _empty_array(CAST_ENTRY)).alias("cast"),
        F.coalesce("directors", _empty_array(DIRECTOR_ENTRY)).alias("directors"),
    )


def count_cast(cast_records: DataFrame, persons: DataFrame) -> DataFrame:
    """``_id, cast_count``: cast entries a movie's document embeds, without gathering them."""
    known = cast_records.select("mid", "pid").join(persons.select("pid"), "pid", "left_semi")
    return known.groupBy(F.col("mid").alias("_id")).agg(F.count(F.lit(1)).cast("int").alias("cast_count"))


def build_summaries(
    movies: DataFrame,
    persons: DataFrame,
    directors: DataFrame,
    cast_records: DataFrame,
    link_records: DataFrame,
    only_ids: DataFrame | None = None,
) -> DataFrame:
    """What :func:`summarize` gives for the documents of the same records.

    Cast entries are only counted, with partial counts before the shuffle.
    """
    if only_ids is not None:
        movies, cast_records, link_records = only_movies(only_ids, movies, cast_records, link_records)
    casts = count_cast(cast_records, persons)
    docs = embed_directors(movies, resolve_directors(link_records, directors))
    joined = movies.select("_id", "name", "year", "rank").join(docs, "_id").join(casts, "_id", "left")
    return joined.select(
        "_id", "name", "year", "rank", director_names(F.col("directors")).alias("directors"),
        F.coalesce("cast_count", F.lit(0)).alias("cast_count"),
    )


# ------------------------------------------------------------- inspection


def director_names(directors: Column) -> Column:
    """``'fname lname'`` of every director in array order, joined by ', '."""
    return F.array_join(F.transform(directors, lambda d: F.concat(d["fname"], F.lit(" "), d["lname"])), ", ")


def array_count(arr: Column) -> Column:
    """Array length, 0 when the array is missing."""
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def summarize(docs: DataFrame) -> DataFrame:
    """``_id, name, year, rank, directors, cast_count`` for every document."""
    return docs.select(
        "_id", "name", "year", "rank", director_names(F.col("directors")).alias("directors"),
        array_count(F.col("cast")).alias("cast_count"),
    )


def find_by_name(docs: DataFrame, title: str) -> DataFrame:
    """At most one document whose name equals ``title`` exactly; smallest ``_id`` wins."""
    return docs.where(F.col("name") == F.lit(title)).orderBy("_id").limit(1)


def audit(docs: DataFrame) -> DataFrame:
    """One row: document count, null arrays, documents with cast, non-empty flag."""
    return docs.agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("cast").isNull()).alias("missing_cast"),
        F.count_if(F.col("directors").isNull()).alias("missing_directors"),
        F.count_if(F.size("cast") > 0).alias("with_cast"),
    ).select(
        "n_documents", "missing_cast", "missing_directors", "with_cast", (F.col("n_documents") > 0).alias("nonempty")
    )


def find_by_names(docs: DataFrame, titles: DataFrame) -> DataFrame:
    """Every document whose name equals one of ``titles(name)`` exactly, once."""
    return docs.join(titles.select("name").distinct(), "name", "left_semi").select(*DOCUMENT_COLUMNS)


def largest_casts(movies: DataFrame, casts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the largest cast of ``casts(_id, cast_count)``; ties to the smaller ``_id``."""
    counted = movies.select("_id", "name").join(casts, "_id", "left").withColumn("cast_count", F.coalesce("cast_count", F.lit(0)))
    top = counted.orderBy(F.desc("cast_count"), F.asc("_id")).limit(k)
    w = Window.orderBy(F.desc("cast_count"), F.asc("_id"))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "_id", "name", "cast_count")


def duplicate_names(movies: DataFrame) -> DataFrame:
    """Names held by two or more movie ids: ``name, n_movies, ids`` (ids sorted)."""
    grouped = movies.groupBy("name").agg(F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("_id")).alias("ids"))
    return grouped.where(F.col("n_movies") >= 2)


def movies_per_year(movies: DataFrame) -> DataFrame:
    """``year, n_movies``: latest movie records counted per year text."""
    return movies.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))


def filmography(resolved: DataFrame, movies: DataFrame, key: str) -> DataFrame:
    """Per person or director: latest names and linked movie ids in link order.

    ``resolved`` is the output of :func:`resolve_cast` or
    :func:`resolve_directors`; only links whose movie exists count.
    """
    counted = resolved.join(movies.select(F.col("_id").alias("mid")), "mid", "left_semi")
    pairs = F.collect_list(F.struct(F.col("line_no").alias("k"), F.col("mid").alias("v")))
    grouped = counted.groupBy(key).agg(
        F.first("fname").alias("fname"),
        F.first("lname").alias("lname"),
        F.transform(F.array_sort(pairs), lambda x: x["v"]).alias("movies"),
        F.count(F.lit(1)).alias("n_links"),
    )
    return grouped.select(key, "fname", "lname", "movies", "n_links")


def to_json_lines(docs: DataFrame) -> DataFrame:
    """``_id, json``: each document as one JSON object with null ranks kept."""
    body = F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS]), {"ignoreNullFields": "false"})
    return docs.select("_id", body.alias("json"))


def compare_collections(old: DataFrame, new: DataFrame) -> DataFrame:
    """``_id, change``: documents of ``new`` that are absent from or differ in ``old``.

    Whole documents are compared, array contents and order included.
    """
    o = old.select("_id", F.struct(*DOCUMENT_COLUMNS).alias("_old"))
    n = new.select("_id", F.struct(*DOCUMENT_COLUMNS).alias("_new"))
    joined = n.join(o, "_id", "left")
    change = F.when(F.col("_old").isNull(), F.lit("inserted")).when(
        ~F.col("_old").eqNullSafe(F.col("_new")), F.lit("updated")
    )
    return joined.select("_id", change.alias("change")).where(F.col("change").isNotNull())

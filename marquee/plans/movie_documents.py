"""Document jobs over the five movie files.

Every job takes a dataset folder holding the five line tables
(``movie_lines``, ``person_lines``, ``director_lines``, ``cast_lines``,
``movie_director_lines``; see :mod:`marquee.sources.lines`).  Jobs that store
something take the target folder as an argument and otherwise use a fresh
folder under the session's shared checkpoint folder.

The rules shared by all of them:

* CSV fields are parsed per :mod:`marquee.sources.movie_files`; a line is a
  record when it has at least 3 (movie), 4 (person), 3 (director), 3 (cast)
  or 2 (movie-director) fields;
* per movie, person or director id the valid record with the largest
  ``line_no`` wins entirely; ids compare exactly after stripping;
* cast and director arrays follow link-file order, keep repeats, drop links
  with an unknown end, and are empty rather than null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cast_graph
from marquee.operators import documents as D
from marquee.operators.near_texts import nearest_texts
from marquee.operators.pagerank import pagerank
from marquee.operators.records import superseded
from marquee.operators.word_index import search, write_index
from marquee.sources.document_store import latest_version, read_collection, replace_documents, require_documents, write_collection
from marquee.sources.lines import empty_lines, read_line_table, read_optional_text, read_text_lines, table_path
from marquee.sources.movie_files import (
    CAST,
    DIRECTOR,
    MOVIE,
    MOVIE_DIRECTOR,
    MOVIE_FILES,
    PERSON,
    MovieFile,
    parse_file,
    read_movie_lines,
    short_lines,
    valid_records,
)
from marquee.sources.quoted_records import read_quoted_records
from marquee.sources.storage import new_work_dir, stored

DEFAULT_TITLE = "Harbor of Lanterns (2001)"


@dataclass(frozen=True)
class MovieLines:
    """The five movie files as line tables (missing side files are empty)."""

    movie: DataFrame
    person: DataFrame
    director: DataFrame
    cast: DataFrame
    movie_director: DataFrame
    _memo: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, side_files: bool = True) -> MovieLines:
        """Read the five tables; with ``side_files=False`` only the movie file is read."""
        tables = {}
        for spec in MOVIE_FILES:
            if spec is MOVIE or side_files:
                tables[spec.kind] = read_movie_lines(spark, source_dir, spec)
            else:
                tables[spec.kind] = empty_lines(spark)
        return cls(**tables)

    @classmethod
    def read_text(cls, spark: SparkSession, text_dir: str, multiline: bool = False) -> MovieLines:
        """Read plain text: a file or folder per table, named like the table; only the movie file must exist.

        With ``multiline`` a quoted field may hold line breaks, and a record
        has the number of its first line.
        """
        folder, read = text_dir.rstrip("/"), read_quoted_records if multiline else read_text_lines
        tables = {}
        for spec in MOVIE_FILES:
            path = f"{folder}/{spec.table}"
            tables[spec.kind] = read(spark, path) if spec.required else read_optional_text(spark, path, read)
        return cls(**tables)

    def lines(self, spec: MovieFile) -> DataFrame:
        return getattr(self, spec.kind)

    def up_to(self, cut: int) -> MovieLines:
        """The files as they were when their last line had ``line_no <= cut``."""
        return MovieLines(**{s.kind: self.lines(s).where(F.col("line_no") <= cut) for s in MOVIE_FILES})

    def after(self, cut: int) -> MovieLines:
        """The lines appended after ``cut``."""
        return MovieLines(**{s.kind: self.lines(s).where(F.col("line_no") > cut) for s in MOVIE_FILES})

    def _once(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def records(self, spec: MovieFile) -> DataFrame:
        return self._once(spec.kind, lambda: valid_records(self.lines(spec), spec))

    def movies(self) -> DataFrame:
        return self._once("movies", lambda: D.latest_movies(self.records(MOVIE)))

    def persons(self) -> DataFrame:
        return self._once("persons", lambda: D.latest_persons(self.records(PERSON)))

    def directors(self) -> DataFrame:
        return self._once("directors", lambda: D.latest_directors(self.records(DIRECTOR)))

    def embedded_cast(self) -> DataFrame:
        """``pid, mid`` of every cast entry that some document embeds, repeats kept."""
        known = self.records(CAST).select("pid", "mid").join(self.persons().select("pid"), "pid", "left_semi")
        return known.join(self.movies().select(F.col("_id").alias("mid")), "mid", "left_semi")

    def _tables(self) -> tuple[DataFrame, ...]:
        return self.movies(), self.persons(), self.directors(), self.records(CAST), self.records(MOVIE_DIRECTOR)

    def documents(self, only_ids: DataFrame | None = None) -> DataFrame:
        return D.build_documents(*self._tables(), only_ids)

    def summaries(self, only_ids: DataFrame | None = None) -> DataFrame:
        return D.build_summaries(*self._tables(), only_ids)


# ------------------------------------------------------------------ parsing


def _parse(spark: SparkSession, source_dir: str, spec: MovieFile) -> DataFrame:
    return parse_file(read_movie_lines(spark, source_dir, spec), spec)


def parse_movie_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movie line: ``line_no, n_fields, mid, name, year, rank`` (short lines kept)."""
    return _parse(spark, source_dir, MOVIE)


def parse_person_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person line: ``line_no, n_fields, pid, fname, lname, gender``."""
    return _parse(spark, source_dir, PERSON)


def parse_director_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every director line: ``line_no, n_fields, did, fname, lname``."""
    return _parse(spark, source_dir, DIRECTOR)


def parse_cast_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cast line: ``line_no, n_fields, pid, mid, role``."""
    return _parse(spark, source_dir, CAST)


def parse_movie_director_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every movie-director line: ``line_no, n_fields, did, mid``."""
    return _parse(spark, source_dir, MOVIE_DIRECTOR)


def short_records(files: MovieLines) -> DataFrame:
    """Lines of the five files too short to be records."""
    parts = [short_lines(files.lines(spec), spec) for spec in MOVIE_FILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_short_records(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every too-short line to a quarantine table and return that table.

    Columns ``file, line_no, n_fields, line``; the line text is unchanged.
    """
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    short_records(MovieLines.read(spark, source_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ latest records


def latest_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """``_id, name, year, rank, line_no``: the winning record per movie id."""
    return MovieLines.read(spark, source_dir, side_files=False).movies()


def latest_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """``pid, fname, lname, gender, line_no``: the winning record per person id."""
    return D.latest_persons(valid_records(read_movie_lines(spark, source_dir, PERSON), PERSON))


def latest_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """``did, fname, lname, line_no``: the winning record per director id."""
    return D.latest_directors(valid_records(read_movie_lines(spark, source_dir, DIRECTOR), DIRECTOR))


def superseded_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid movie, person and director records that a later record overrides.

    ``file, id, line_no, superseded_by`` with ``superseded_by`` the next
    record's ``line_no`` for the same id.
    """
    out = None
    for spec, label, key in ((MOVIE, "movie", "mid"), (PERSON, "person", "pid"), (DIRECTOR, "director", "did")):
        recs = valid_records(read_movie_lines(spark, source_dir, spec), spec).select(F.col(key).alias("id"), "line_no")
        part = superseded(recs, "id").select(F.lit(label).alias("file"), "id", "line_no", "superseded_by")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_movie_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles held by two or more movies: ``name, n_movies, ids``."""
    return D.duplicate_names(latest_movies(spark, source_dir))


def movies_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """``year, n_movies`` over the winning movie records."""
    return D.movies_per_year(latest_movies(spark, source_dir))


# -------------------------------------------------------------------- links


def resolve_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast records joined to their person's latest record."""
    files = MovieLines.read(spark, source_dir)
    return D.resolve_cast(files.records(CAST), files.persons())


def resolve_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie-director records joined to their director's latest record."""
    files = MovieLines.read(spark, source_dir)
    return D.resolve_directors(files.records(MOVIE_DIRECTOR), files.directors())


def orphans(files: MovieLines) -> DataFrame:
    """Valid link records with an unknown movie or an unknown person / director."""
    movie_ids = files.movies().select(F.col("_id").alias("mid"), F.lit(True).alias("_movie"))

    def side(spec: MovieFile, label: str, key: str, known: DataFrame) -> DataFrame:
        links = files.records(spec).select("line_no", "mid", F.col(key).alias("child_id"))
        kids = known.select(F.col(key).alias("child_id"), F.lit(True).alias("_child"))
        flagged = links.join(movie_ids, "mid", "left").join(kids, "child_id", "left")
        return flagged.select(
            F.lit(label).alias("file"),
            "line_no",
            "mid",
            "child_id",
            F.col("_movie").isNull().alias("unknown_movie"),
            F.col("_child").isNull().alias("unknown_child"),
        ).where(F.col("unknown_movie") | F.col("unknown_child"))

    return side(CAST, "cast", "pid", files.persons()).unionByName(
        side(MOVIE_DIRECTOR, "movie_director", "did", files.directors())
    )


def orphan_links(spark: SparkSession, source_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Write the links the document build drops to a reject table and return it."""
    target = reject_dir or new_work_dir(spark, "orphan-links")
    orphans(MovieLines.read(spark, source_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def embed_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """``_id, cast`` for every movie."""
    files = MovieLines.read(spark, source_dir)
    return D.embed_cast(files.movies(), D.resolve_cast(files.records(CAST), files.persons()))


def embed_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    """``_id, directors`` for every movie."""
    files = MovieLines.read(spark, source_dir)
    return D.embed_directors(files.movies(), D.resolve_directors(files.records(MOVIE_DIRECTOR), files.directors()))


def person_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: latest names and the movies that embed them, in cast order."""
    files = MovieLines.read(spark, source_dir)
    resolved = D.resolve_cast(files.records(CAST), files.persons())
    return D.filmography(resolved, files.movies(), "pid")


def director_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per director: latest names and the movies that embed them, in link order."""
    files = MovieLines.read(spark, source_dir)
    resolved = D.resolve_directors(files.records(MOVIE_DIRECTOR), files.directors())
    return D.filmography(resolved, files.movies(), "did")


def cast_graph_pagerank(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    """Rank movies and persons over the embedded cast links, both directions.

    Every cast link that the document build embeds gives an edge from
    ``'p:' + pid`` to ``'m:' + mid`` and one back; repeats are kept.
    Returns ``id, kind, page_rank`` with ``kind`` 'person' or 'movie'.
    """
    links = MovieLines.read(spark, source_dir).embedded_cast()
    person = F.concat(F.lit("p:"), F.col("pid"))
    movie = F.concat(F.lit("m:"), F.col("mid"))
    pair = F.explode(F.array(F.struct(person.alias("src"), movie.alias("dst")), F.struct(movie.alias("src"), person.alias("dst"))))
    edges = links.select(pair.alias("e")).select("e.src", "e.dst")
    ranks = pagerank(edges, rounds=rounds)
    kind = F.when(F.col("id").startswith("p:"), F.lit("person")).otherwise(F.lit("movie"))
    return ranks.select("id", kind.alias("kind"), "page_rank")


def degrees_of_separation(spark: SparkSession, source_dir: str, pid: str = "1") -> DataFrame:
    """``pid, fname, lname, distance``: shared movies between person ``pid`` and everyone in a cast."""
    files = MovieLines.read(spark, source_dir)
    distances = cast_graph.separation(files.embedded_cast(), pid)
    return distances.join(files.persons(), "pid").select("pid", "fname", "lname", "distance")


def related_movies(spark: SparkSession, source_dir: str, mid: str = "1") -> DataFrame:
    """``_id, name, score``: how closely the casts tie every other movie to movie ``mid``."""
    files = MovieLines.read(spark, source_dir)
    scores = cast_graph.closeness(files.embedded_cast(), mid).withColumnRenamed("mid", "_id")
    return scores.join(files.movies(), "_id").select("_id", "name", "score")


def frequent_costars(spark: SparkSession, source_dir: str, min_movies: int = 2) -> DataFrame:
    """``pid_a, pid_b, name_a, name_b, n_movies, movies``: pairs of persons in at least ``min_movies`` casts together."""
    files = MovieLines.read(spark, source_dir)
    pairs = cast_graph.costars(files.embedded_cast(), min_movies)
    for side in "ab":
        name = F.concat("fname", F.lit(" "), "lname").alias(f"name_{side}")
        pairs = pairs.join(files.persons().select(F.col("pid").alias(f"pid_{side}"), name), f"pid_{side}")
    return pairs.select("pid_a", "pid_b", "name_a", "name_b", "n_movies", "movies")


def career_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The career of every person in a cast and every director of a movie, from the documents that embed them.

    ``kind`` is 'person' or 'director'; the two are separate even where ids are equal.
    """
    files = MovieLines.read(spark, source_dir)

    def side(kind: str, key: str, links: DataFrame, people: DataFrame) -> DataFrame:
        found = cast_graph.careers(links, files.movies(), key).join(people, key)
        return found.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "fname", "lname", "n_movies", "first_year", "last_year", "n_rated", "mean_rank")

    persons = side("person", "pid", files.records(CAST), files.persons())
    return persons.unionByName(side("director", "did", files.records(MOVIE_DIRECTOR), files.directors()))


# ---------------------------------------------------------------- documents


def movie_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document collection as a lazy DataFrame (nothing is stored)."""
    return MovieLines.read(spark, source_dir).documents()


def store_documents(files: MovieLines, store_dir: str) -> str:
    """Build the documents and store them as the new current version.

    Fails before writing anything when no movie record is valid, so the
    previously stored collection stays current.
    """
    require_documents(files.records(MOVIE))
    return write_collection(files.documents(), store_dir)


def load_movie_documents(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Denormalize the five files into documents, store them, return the stored rows."""
    target = store_dir or new_work_dir(spark, "documents")
    store_documents(MovieLines.read(spark, source_dir), target)
    return read_collection(spark, target)


def load_text_documents(spark: SparkSession, text_dir: str, store_dir: str | None = None, multiline: bool = False) -> DataFrame:
    """Build and store the documents from plain text files, as exports arrive; return the stored rows.

    ``text_dir`` holds a text file, or a folder of part files read in name
    order, per table (see :meth:`MovieLines.read_text`).  By default every line
    is a record; with ``multiline`` a quoted field can go on over several lines.
    """
    target = store_dir or new_work_dir(spark, "documents")
    store_documents(MovieLines.read_text(spark, text_dir, multiline), target)
    return read_collection(spark, target)


def index_documents_by_name(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the collection clustered by name and read it back whole.

    The stored layout (range-partitioned and sorted on ``name``, with a bloom
    filter on it) is what makes lookups by name cheap; the rows are exactly
    those of :func:`load_movie_documents`.
    """
    return load_movie_documents(spark, source_dir, store_dir)


def lookup_in_store(spark: SparkSession, store_dir: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Look a title up in a stored collection: header, director names, cast size."""
    return D.summarize(D.find_by_name(read_collection(spark, store_dir), title))


def lookup_movie_by_name(
    spark: SparkSession, source_dir: str, title: str = DEFAULT_TITLE, store_dir: str | None = None
) -> DataFrame:
    """Find one movie by exact title and present it.

    With ``store_dir`` the stored collection is searched.  Without it only the
    matching movie with the smallest id is looked at: the links are cut down to
    it before any join, and its cast is counted, not gathered.
    """
    if store_dir is not None:
        return lookup_in_store(spark, store_dir, title)
    files = MovieLines.read(spark, source_dir)
    match = files.movies().where(F.col("name") == F.lit(title)).agg(F.min("_id").alias("_id"))
    return files.summaries(only_ids=match)


def lookup_titles_batch(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Present every stored document whose name is one of the asked titles (``title_lines``).

    A title is a whole line, compared exactly.  All titles are answered by one
    semi join with the collection in ``store_dir``; without it, the collection
    is stored first.
    """
    docs = load_movie_documents(spark, source_dir) if store_dir is None else read_collection(spark, store_dir)
    asked = read_line_table(spark, table_path(source_dir, "title_lines")).select(F.col("line").alias("name"))
    return D.summarize(D.find_by_names(docs, asked))


def resolve_misspelled_titles(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """``line_no, title, _id, name, distance``: the movie with the nearest name for every asked title.

    A title (``title_lines``) is a whole line.  The nearest name is at most
    ``max_distance`` inserted, deleted or replaced characters away, ties to the
    smallest ``_id``; a title without such a name has nulls.
    """
    asked = read_line_table(spark, table_path(source_dir, "title_lines")).withColumnRenamed("line", "text")
    names = latest_movies(spark, source_dir).select(F.col("_id").alias("id"), F.col("name").alias("text"))
    found = nearest_texts(asked, names, max_distance)
    return asked.join(found, "text", "left").select("line_no", F.col("text").alias("title"), F.col("id").alias("_id"), F.col("found").alias("name"), "distance")


def index_document_words(spark: SparkSession, source_dir: str, index_dir: str) -> None:
    """Store an index of the words in every document's title and the names of its cast and directors."""
    files = MovieLines.read(spark, source_dir)
    fields = files.movies().select("_id", F.col("name").alias("text"), F.lit(1).alias("n"))
    for spec, key, people in ((CAST, "pid", files.persons()), (MOVIE_DIRECTOR, "did", files.directors())):
        entries = files.records(spec).groupBy(F.col("mid").alias("_id"), key).agg(F.count("*").alias("n"))
        names = entries.join(people, key).select("_id", F.explode(F.array("fname", "lname")).alias("text"), "n")
        fields = fields.unionByName(names)
    write_index(files.movies(), fields, index_dir)


def search_documents(spark: SparkSession, source_dir: str, text: str = "winter lantern", index_dir: str | None = None) -> DataFrame:
    """``_id, name, score``: the documents that hold words of ``text``, best matches with the highest scores.

    With ``index_dir`` the stored index there is searched; without it, the
    documents are indexed first.
    """
    if index_dir is None:
        index_dir = new_work_dir(spark, "document-words")
        index_document_words(spark, source_dir, index_dir)
    return search(spark, index_dir, text)


def summarize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document flattened to header fields, director names and cast size."""
    return MovieLines.read(spark, source_dir).summaries()


def audit_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row check of the built collection (reports, never fails)."""
    return D.audit(movie_documents(spark, source_dir))


def largest_casts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with the largest embedded cast."""
    files = MovieLines.read(spark, source_dir)
    return D.largest_casts(files.movies(), D.count_cast(files.records(CAST), files.persons()), k)


def documents_without_side_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents built from the movie file alone; every array is empty."""
    return MovieLines.read(spark, source_dir, side_files=False).documents()


def export_documents_json(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document as one JSON line into ``out_dir`` and return ``_id, json``.

    The folder is replaced only when there is at least one document.
    """
    files = MovieLines.read(spark, source_dir)
    require_documents(files.records(MOVIE))
    target = out_dir or new_work_dir(spark, "documents-json")
    D.to_json_lines(files.documents()).select("json").write.mode("overwrite").text(target)
    back = spark.read.text(target).select(F.col("value").alias("json"))
    return back.select(F.get_json_object("json", "$._id").alias("_id"), "json")


# -------------------------------------------------------- incremental upkeep


def affected_movies(all_files: MovieLines, new_files: MovieLines) -> DataFrame:
    """Movie ids whose document a batch of appended lines can change.

    New movie records, movies named by new links, and movies linked to a
    person or director that has a new record.
    """
    new_movies = new_files.records(MOVIE).select(F.col("mid").alias("_id"))
    new_cast = new_files.records(CAST).select(F.col("mid").alias("_id"))
    new_links = new_files.records(MOVIE_DIRECTOR).select(F.col("mid").alias("_id"))
    new_pids = new_files.records(PERSON).select("pid")
    new_dids = new_files.records(DIRECTOR).select("did")
    via_person = all_files.records(CAST).join(new_pids, "pid", "left_semi").select(F.col("mid").alias("_id"))
    via_director = all_files.records(MOVIE_DIRECTOR).join(new_dids, "did", "left_semi").select(F.col("mid").alias("_id"))
    return new_movies.union(new_cast).union(new_links).union(via_person).union(via_director).distinct()


def merge_appended_lines(spark: SparkSession, store_dir: str, all_files: MovieLines, new_files: MovieLines) -> str:
    """Merge a batch of appended lines into the stored collection.

    Only documents that the batch can change are rebuilt, from all lines, and
    only files that hold one of them are written anew.  The result is a new
    version, so a failed merge leaves the stored collection as it was.  A store
    with no version yet counts as an empty collection.
    """
    touched = stored(affected_movies(all_files, new_files), "affected-movies")
    rebuilt = all_files.documents(only_ids=touched).select(*D.DOCUMENT_COLUMNS)
    if latest_version(spark, store_dir) is None:
        return write_collection(rebuilt, store_dir)
    return replace_documents(store_dir, touched, rebuilt)


def default_cut(files: MovieLines) -> int:
    """Half of the largest movie ``line_no``: a batch that touches every file."""
    top = files.movie.agg(F.max("line_no")).first()[0]
    return int(top or 0) // 2


def upsert_documents_incremental(
    spark: SparkSession, source_dir: str, cut: int | None = None, store_dir: str | None = None
) -> DataFrame:
    """Build the collection from lines up to ``cut``, then merge the later lines.

    The merged collection equals a full load over all lines, whatever ``cut``.
    """
    files = MovieLines.read(spark, source_dir)
    cut = default_cut(files) if cut is None else cut
    target = store_dir or new_work_dir(spark, "documents-upsert")
    before = files.up_to(cut)
    if not before.records(MOVIE).isEmpty():
        store_documents(before, target)
    merge_appended_lines(spark, target, files, files.after(cut))
    return read_collection(spark, target)


def document_change_log(spark: SparkSession, source_dir: str, cut: int | None = None) -> DataFrame:
    """``_id, change``: documents that the lines after ``cut`` insert or update."""
    files = MovieLines.read(spark, source_dir)
    cut = default_cut(files) if cut is None else cut
    old = files.up_to(cut)
    touched = stored(affected_movies(files, files.after(cut)), "affected-movies")
    before = old.documents(only_ids=touched)
    after = files.documents(only_ids=touched)
    return D.compare_collections(before, after)

"""Jobs over the edge list (``link_lines`` in a dataset folder).

Every job parses the edge list strictly (exactly two white-space separated
tokens per line, ids kept as opaque strings) and treats it as a multigraph:
parallel edges and self-loops count and are never removed.  Ranks are the
stay 0.05 / follow 0.85 / teleport 0.10 PageRank of
:mod:`marquee.operators.pagerank`, reported as ``r(v) / N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import graph as G
from marquee.operators import hubs
from marquee.operators import pagerank as PR
from marquee.operators import ranks as R
from marquee.operators.blocks import Blocks
from marquee.operators.circles import strongly_connected
from marquee.sources.document_store import latest_version
from marquee.sources.edges import read_edges
from marquee.sources.lines import read_line_table, table_path
from marquee.sources.rank_text import parse_rank_text
from marquee.sources.storage import exists, list_children, new_work_dir, remove_own, version_name

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


# --------------------------------------------------------------- structure


def graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id``: every distinct token of the edge list."""
    return G.vertices(read_edges(spark, source_dir))


def graph_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of vertex, edge, distinct-edge, dangling and self-loop counts."""
    return G.summary(read_edges(spark, source_dir))


def out_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, out_degree`` for every vertex."""
    return G.out_degree(read_edges(spark, source_dir))


def in_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, in_degree`` for every vertex."""
    return G.in_degree(read_edges(spark, source_dir))


def adjacency_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, neighbors`` in edge-file order, ``[]`` for sinks."""
    return G.adjacency(read_edges(spark, source_dir))


def dangling_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id``: vertices with no outgoing edge."""
    return G.dangling(read_edges(spark, source_dir))


def parallel_edge_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """``src, dst, copies`` for edges that occur more than once."""
    return G.parallel_edges(read_edges(spark, source_dir))


def id_narrowing_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """``int_id, ids``: distinct tokens that name the same integer."""
    return G.id_collisions(read_edges(spark, source_dir))


def strongly_connected_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, component, size``: which vertices reach each other along links."""
    return strongly_connected(read_edges(spark, source_dir))


def hubs_and_authorities(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    """``id, hub, authority``: how well each vertex links, and how well it is linked to."""
    return hubs.hubs_and_authorities(read_edges(spark, source_dir), rounds)


# ------------------------------------------------------------------ ranking


def ranks_of(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    """``id, page_rank`` after ``rounds`` rounds over the edge list."""
    return PR.pagerank(read_edges(spark, source_dir), rounds=rounds)


def write_rank_text(ranks: DataFrame, out_dir: str, single_file: bool = False) -> None:
    """Write ``'<id> <page_rank>'`` lines sorted by id string, replacing ``out_dir``.

    The ranks are range-partitioned and sorted on ``id``, so the part files
    read in name order give the global order; ``single_file`` asks for one
    part file instead.
    """
    lines = R.rank_lines(ranks).select("id", "line")
    ordered = lines.repartition(1) if single_file else lines.repartitionByRange("id")
    ordered.sortWithinPartitions("id").select(F.col("line").alias("value")).write.mode("overwrite").text(out_dir)


def pagerank_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Rank the edge list for ten rounds and write the sorted rank text.

    Returns ``id, page_rank``; the text lines go to ``out_dir``.
    """
    ranks = ranks_of(spark, source_dir)
    write_rank_text(ranks, out_dir or new_work_dir(spark, "pagerank-text"), single_file)
    return ranks


def pagerank_one_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, page_rank`` after a single round from the uniform start."""
    return ranks_of(spark, source_dir, rounds=1)


def pagerank_round_trace(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    """``round, total, dangling_mass, max_change`` for each of the rounds."""
    with Blocks(read_edges(spark, source_dir)) as graph:
        _, history = PR.run_rounds(graph, rounds)
    rows = [(h.round, h.total, h.dangling_mass, h.max_change) for h in history]
    return spark.createDataFrame(rows, "round int, total double, dangling_mass double, max_change double")


def pagerank_to_fixed_point(spark: SparkSession, source_dir: str, tolerance: float = 1e-13) -> DataFrame:
    """``id, page_rank, rounds``: iterate the same update until it settles.

    The update contracts the summed change of ``r / N`` by at least 0.9 per
    round, so stopping once that change is ``tolerance`` leaves every value
    within ``9 * tolerance`` of the fixed point.
    """
    with PR.prepare_graph(read_edges(spark, source_dir)) as graph:
        ranks, history = PR.iterate(graph, None, tolerance=tolerance)
    return PR.normalized(ranks, graph.n).withColumn("rounds", F.lit(len(history)).cast("int"))


def rank_stability_across_rounds(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    """``id, round, page_rank, growth``: every vertex's rank at each round.

    ``growth`` is the rank over that of the round before (1 for a vertex at
    rest).  The rounds are read back as they were saved, side by side, so that
    vertices are looked up once for all rounds.
    """
    saved: list[PR.SavedRound] = []
    with Blocks(read_edges(spark, source_dir)) as graph:
        PR.run_rounds(graph, rounds, on_round=saved.append)
    ranks = graph.vertices.join(graph.by_vertex([spark.read.parquet(done.path) for done in saved], "shares"), "number")
    links = F.greatest("degree", F.lit(1))
    each = ranks.select("id", links.alias("links"), "shares", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    rank, before = F.expr("shares[round - 1] * links"), F.expr("if(round = 1, 1D, shares[round - 2] * links)")
    return each.select("id", "round", (rank / F.lit(float(max(graph.n, 1)))).alias("page_rank"), (rank / before).alias("growth"))


def _unfinished_run(spark: SparkSession, state_dir: str) -> str | None:
    """The newest run in ``state_dir`` if it has its copy of the graph but no result yet."""
    started = [n for n in list_children(spark, state_dir) if exists(spark, f"{state_dir}/{n}/graph/_SUCCESS")]
    if not started or latest_version(spark, f"{state_dir}/{started[-1]}/result") is not None:
        return None
    return f"{state_dir}/{started[-1]}"


def _last_round(spark: SparkSession, run: str) -> PR.SavedRound | None:
    """The newest round of a run whose record is complete."""
    for name in reversed(list_children(spark, f"{run}/finished")):
        if exists(spark, f"{run}/finished/{name}/_SUCCESS"):
            return PR.SavedRound(**spark.read.parquet(f"{run}/finished/{name}").first().asDict())
    return None


def pagerank_resume(
    spark: SparkSession,
    source_dir: str,
    state_dir: str | None = None,
    rounds: int = 10,
    stop_after: int | None = None,
) -> DataFrame:
    """Ten-round PageRank that a restart continues from its last finished round.

    Each run has its own folder in ``state_dir``: a copy of the edge list as it
    was at the first start, its numbered vertices, the rounds, a record of each finished round (its
    number, files and dangling rank), and the result.  A start goes on with the
    newest run if that has no result yet, from its last recorded round; what a
    crash left half-written has no record and is not read.  After a finished
    run, a start begins anew with the present edge list.

    Once the result is written, the copy and the rounds made by this call are
    removed.  Those that an earlier, stopped call made are never read again and
    stay for the owner of ``state_dir`` to delete.  ``stop_after`` stops a run
    after that many rounds, as a crash would.
    """
    state = (state_dir or new_work_dir(spark, "pagerank-resume")).rstrip("/")
    run = _unfinished_run(spark, state)
    made: list[str] = []
    if run is None:
        run = f"{state}/{version_name()}"
        read_edges(spark, source_dir).select("src", "dst").write.parquet(f"{run}/graph")
        made.append(f"{run}/graph")

    def record(done: PR.SavedRound) -> None:
        path = f"{run}/finished/{done.round:05d}-{version_name()}"
        row = spark.createDataFrame([(done.round, done.path, done.dangling_total)], "round int, path string, dangling_total double")
        row.coalesce(1).write.parquet(path)
        made.extend([done.path, path])

    last = _last_round(spark, run)
    if not exists(spark, f"{run}/vertices/_SUCCESS"):
        made.append(f"{run}/vertices")
    with Blocks(spark.read.parquet(f"{run}/graph"), vertices_path=f"{run}/vertices") as graph:
        ranks, _ = PR.run_rounds(graph, rounds, work_dir=f"{run}/rounds", start=last, on_round=record, stop_after=stop_after)
        result = f"{run}/result/{version_name()}"
        PR.by_vertex(graph, ranks).write.parquet(result)
    for path in made:
        remove_own(spark, path)
    return spark.read.parquet(result)


# ---------------------------------------------------------- rank reporting


def audit_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the ten-round ranks against the vertex set (one row)."""
    edges = read_edges(spark, source_dir)
    return R.audit_ranks(PR.pagerank(edges), G.vertices(edges))


def edges_with_source_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every edge with its source's out-degree, rank and the share it carries.

    Degree and rank are first put side by side per vertex (two tables keyed
    by vertex), so the edge list is joined once.
    """
    edges = read_edges(spark, source_dir)
    per_vertex = G.out_degree(edges).join(PR.pagerank(edges), "id").withColumnRenamed("id", "src")
    joined = edges.join(per_vertex, "src")
    return joined.select(
        "line_no", "src", "dst", "out_degree", "page_rank",
        (F.lit(0.85) * F.col("page_rank") / F.col("out_degree")).alias("share"),
    )


def vertex_rank_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, out_degree, in_degree, dangling, page_rank`` for every vertex."""
    edges = read_edges(spark, source_dir)
    deg = G.degrees(edges)
    joined = deg.join(PR.pagerank(edges), "id")
    return joined.select("id", "out_degree", "in_degree", (F.col("out_degree") == 0).alias("dangling"), "page_rank")


def format_rank_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, line, display``: rank-file text and six-decimal display text."""
    return R.rank_lines(ranks_of(spark, source_dir))


def rank_drift_vs_earlier(spark: SparkSession, source_dir: str) -> DataFrame:
    """New ranks against the scores of an earlier run (``rank_lines``)."""
    earlier = parse_rank_text(read_line_table(spark, table_path(source_dir, "rank_lines")))
    return R.rank_drift(ranks_of(spark, source_dir), earlier)


# -------------------------------------------------------------- estimates


def approx_vertex_count(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """``n_vertices_approx``: a HyperLogLog++ estimate of the distinct tokens."""
    edges = read_edges(spark, source_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n_vertices_approx"))


def approx_rank_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``q, page_rank`` for the monitoring quantiles (rank error 1 / accuracy)."""
    ranks = ranks_of(spark, source_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = ranks.agg(F.percentile_approx("page_rank", qs, accuracy).alias("v"))
    out = est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("page_rank"))).alias("z"))
    return out.select(F.col("z.q").alias("q"), F.col("z.page_rank").alias("page_rank")).where(F.col("page_rank").isNotNull())


def approx_top_in_degree(spark: SparkSession, source_dir: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """``id, in_degree``: the ``k`` most linked-to vertices from a frequent-items sketch.

    The sketch keeps ``tracked`` counters, which bounds its count error by
    about ``3.5 / tracked`` of all edges; sketches merge map-side.
    """
    edges = read_edges(spark, source_dir)
    top = edges.agg(F.expr(f"approx_top_k(dst, {int(k)}, {int(tracked)})").alias("t"))
    return top.select(F.explode("t").alias("e")).select(F.col("e.item").alias("id"), F.col("e.count").cast("bigint").alias("in_degree"))

"""PageRank with stay, follow and teleport weights over a directed multigraph.

With ``deg(v)`` the number of edges leaving ``v`` (parallel edges and
self-loops counted), ``N`` the number of vertices, ``D`` the total rank of
vertices with no out-edge, and every vertex starting at ``r0 = 1``::

    r'(v) = teleport + stay * r(v)
            + follow * ( sum over edges u->v of r(u) / deg(u)
                         + (D - [deg(v) = 0] * r(v)) / max(N - 1, 1) )

A dangling vertex spreads its rank over every *other* vertex.  That is the
closed form of linking it to all other vertices, so those N - 1 edges per
dangling vertex are never built.  Total rank stays N; results are reported
as ``r(v) / N``.

A fixed number of rounds (:func:`run_rounds`) sends ranks along links a block of
vertices at a time, see :mod:`marquee.operators.blocks`.  What is kept and sent is
each vertex's rank divided by the number of its links.

Running until ranks settle (:func:`iterate`) keeps a row for every vertex, as it
needs several results of each.  Its plan is designed so the edge table is shuffled
before the first round and never again:

* parallel edges collapse into ``(src, dst, w)``, grouped by both ends so that
  a source with very many links is spread over all tasks; the edge table is
  then written once to shared storage bucketed by ``src``, and every round's
  ranks are written bucketed by ``id`` into the same number of buckets, so the
  join of edges and ranks moves neither table;
* each round joins the previous ranks to the edges, aggregates contributions
  by target with a map-side partial sum (hub targets are pre-combined), adds
  them to every vertex's own term, and is written to a round folder under the
  cluster's shared checkpoint folder in the same job that measures it;
  reading it back cuts the lineage;
* sources with a very large out-degree (above ``hot_threshold``) keep their
  edges spread over all partitions instead, and join a broadcast of their own
  ranks; there are at most ``E / hot_threshold`` of them, which bounds that
  broadcast.

Run until ranks settle, plain rounds can take very long: rank that circulates in
a closed circle of links fades by a tenth per round only.  Each round then starts
from a mix of the last few results, weighted so that their changes cancel out as
far as they can (Anderson acceleration).  The fixed point is the same, and so is
the test for having reached it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.blocks import Batches, Blocks, array_of
from marquee.operators.links import drop_bucketed, write_bucketed
from marquee.sources.storage import new_work_dir, remove_own, stored


#: Results of earlier rounds that a run until ranks settle mixes.
MIXED = 5


@dataclass(frozen=True)
class RankWeights:
    """Shares of a vertex's rank: kept, sent along links, spread uniformly."""

    stay: float = 0.05
    follow: float = 0.85
    teleport: float = 0.10

    def __post_init__(self) -> None:
        if min(self.stay, self.follow, self.teleport) < 0:
            raise ValueError("rank weights must be non-negative")
        if abs(self.stay + self.follow + self.teleport - 1.0) > 1e-12:
            raise ValueError("rank weights must sum to 1")


@dataclass(frozen=True)
class RoundStats:
    """Figures of one finished round, on the ``r / N`` scale."""

    round: int
    total: float
    dangling_mass: float
    max_change: float
    l1_change: float


@dataclass(frozen=True)
class SavedRound:
    """A finished round on shared storage, with all that the next one needs."""

    round: int
    path: str  # Parquet files with all ranks
    dangling_total: float  # rank held by vertices with no out-edge


@dataclass
class RankGraph:
    """A graph prepared for repeated rounds, stored bucketed by source.

    Use it in a ``with`` block: leaving the block releases it, also when a run
    stops half-way.
    """

    edges: DataFrame  # src, dst, w (w = number of parallel lines), bucketed by src
    hot_edges: DataFrame | None  # the same columns, for very high out-degree sources
    vertices: DataFrame  # id, deg
    n: int
    n_edges: int
    n_dangling: int
    hot_threshold: int
    partitions: int
    work_dir: str
    tables: list[str]

    def __enter__(self) -> RankGraph:
        return self

    def __exit__(self, *failure: object) -> None:
        self.release()

    def release(self) -> None:
        """Drop the graph's tables and cached vertices, and remove its folders."""
        spark = self.vertices.sparkSession
        self.vertices.unpersist()
        for name in self.tables:
            drop_bucketed(spark, name)
        remove_own(spark, f"{self.work_dir}/edges")
        remove_own(spark, f"{self.work_dir}/hot-edges")


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_graph(
    edges: DataFrame, partitions: int | None = None, hot_threshold: int | None = None, work_dir: str | None = None
) -> RankGraph:
    """Collapse, classify and store the edges of ``edges(src, dst)``.

    The input is read once and collapsed to ``(src, dst, w)`` by both ends,
    with partial counts before the shuffle.  The vertex table is derived from
    the collapsed edges, with one small action for the counts.  Edges of hot
    sources (out-degree above ``hot_threshold``) are set apart and spread by
    ``dst``; only the others are brought together by ``src`` and written to
    shared storage bucketed by it, so no task receives all edges of a hot
    source.
    """
    spark = edges.sparkSession
    p = _partitions(spark, partitions)
    folder = (work_dir or new_work_dir(spark, "pagerank-graph")).rstrip("/")
    pairs = (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("w").alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("o")),
            )
        ).alias("e")
    ).select("e.id", "e.o")
    verts = ends.groupBy("id").agg(F.sum("o").alias("deg")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = verts.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("deg"), F.lit(0)).alias("e"),
        F.coalesce(F.max("deg"), F.lit(0)).alias("top"),
        F.count_if(F.col("deg") == 0).alias("dangling"),
    ).first()
    n, e, top, n_dangling = int(stats["n"]), int(stats["e"]), int(stats["top"]), int(stats["dangling"])
    threshold = hot_threshold if hot_threshold is not None else max(2 * math.ceil(e / p), 100_000)
    hot_edges = None
    cold = pairs
    if top > threshold:
        # At most e / threshold ids: a proven bound for the broadcast.
        hot_ids = F.broadcast(verts.where(F.col("deg") > threshold).select(F.col("id").alias("src")))
        pairs.join(hot_ids, "src", "left_semi").repartition(p, "dst").write.parquet(f"{folder}/hot-edges")
        hot_edges = spark.read.parquet(f"{folder}/hot-edges")
        cold = pairs.join(hot_ids, "src", "left_anti")
    stored, name = write_bucketed(cold.repartition(p, "src"), "src", p, f"{folder}/edges")
    pairs.unpersist()
    return RankGraph(stored, hot_edges, verts, n, e, n_dangling, threshold, p, folder, [name])


def initial_ranks(graph: RankGraph) -> DataFrame:
    """Every vertex at 1.0: ``id, deg, r``."""
    return graph.vertices.select("id", "deg", F.lit(1.0).alias("r"))


def _double(x: float) -> str:
    """A double constant as SQL text (parsed back to the same 64-bit value)."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def rank_step(graph: RankGraph, ranks: DataFrame, dangling_total: float, weights: RankWeights = RankWeights()) -> DataFrame:
    """One synchronous round: ``id, deg, r, prev`` from ``id, deg, r``.

    Every edge sends its share of the source's rank; these are summed up by
    target, combined map-side, and are all that a round shuffles.  The sums then
    meet the old ranks in their buckets, where each vertex adds its own term
    (teleport, stay and its share of the dangling mass).  That is always a merge
    join: a join chosen while running would group the next sums differently and
    change their last digits from run to run.  Columns are SQL expressions, so
    building a round's plan takes few calls.
    """
    spread = float(max(graph.n - 1, 1))
    senders = ranks.selectExpr("id AS src", "r / deg AS sent", "deg").where("deg > 0").hint("shuffle_hash")
    if graph.hot_edges is None:
        flows = graph.edges.join(senders, "src").selectExpr("dst AS id", "sent * w AS c")
    else:
        cold_senders = senders.where(f"deg <= {int(graph.hot_threshold)}")
        hot_senders = F.broadcast(senders.where(f"deg > {int(graph.hot_threshold)}"))
        flows = graph.edges.join(cold_senders, "src").selectExpr("dst AS id", "sent * w AS c").unionByName(
            graph.hot_edges.join(hot_senders, "src").selectExpr("dst AS id", "sent * w AS c")
        )
    arrived = flows.groupBy("id").agg(F.expr("sum(c) AS arrived"))
    dangling = f"({_double(dangling_total)} - CASE WHEN deg = 0 THEN r ELSE CAST(0 AS DOUBLE) END) / {_double(spread)}"
    new = f"{_double(weights.teleport)} + {_double(weights.stay)} * r + {_double(weights.follow)} * (coalesce(arrived, CAST(0 AS DOUBLE)) + {dangling})"
    kept = [name for name in ranks.columns if name == "past"]
    return ranks.join(arrived.hint("merge"), "id", "left").selectExpr("id", "deg", f"{new} AS r", "r AS prev", *kept)


class Mixing:
    """Start values of the next round from the results of the last ones.

    Every vertex keeps its last results and changes in ``past``, newest first.
    Their products, summed up over all vertices, are all that the weights depend on.
    """

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))
        self._dangling: list[float] = []
        self._change = math.inf

    @staticmethod
    def begun(ranks: DataFrame) -> DataFrame:
        return ranks.selectExpr("id", "deg", "r", "CAST(array() AS array<struct<r: double, change: double>>) AS past")

    @staticmethod
    def noted(ranks: DataFrame) -> DataFrame:
        """A round's result with itself put in front of ``past``."""
        return ranks.selectExpr("id", "deg", "r", "prev", f"slice(concat(array(struct(r, r - prev AS change)), past), 1, {MIXED}) AS past")

    @staticmethod
    def figures() -> list[Column]:
        return [F.expr(f"coalesce(sum((r - prev) * get(past, {i}).change), CAST(0 AS DOUBLE)) AS product{i}") for i in range(MIXED)]

    def mixed(self, ranks: DataFrame, figures: dict, dangling_total: float, change: float) -> tuple[DataFrame, float]:
        """The next start values and the rank that vertices without out-edges hold in them."""
        known = 0 if change > self._change else min(len(self._dangling), MIXED - 1)  # begin anew where mixing did not help
        self._change = change
        self._dangling = [dangling_total, *self._dangling[:known]]
        newest = np.array([figures[f"product{i}"] for i in range(known + 1)])
        self._products = np.block([[newest[:1, None], newest[None, 1:]], [newest[1:, None], self._products[:known, :known]]])
        shares = self._shares()
        start = " + ".join(f"{_double(share)} * past[{i}].r" for i, share in enumerate(shares))
        return ranks.selectExpr("id", "deg", f"{start} AS r", "past"), float(np.dot(shares, self._dangling))

    def _shares(self) -> np.ndarray:
        """Shares, 1 in all, for which the sum of the changes is smallest."""
        size = np.sqrt(np.diag(self._products))
        if size.min() > 0:
            solved = np.linalg.lstsq(self._products / np.outer(size, size), 1 / size, rcond=1e-12)[0] / size
            shares = solved / solved.sum()
            if np.isfinite(shares).all():
                return shares
        return np.eye(len(size))[0]


def _observed_stats(obs: Observation, k: int, n: int) -> RoundStats:
    row = obs.get
    scale = float(max(n, 1))
    return RoundStats(
        k,
        (row.get("total") or 0.0) / scale,
        float(row.get("dangling") or 0) / scale,
        (row.get("maxc") or 0.0) / scale,
        (row.get("l1") or 0.0) / scale,
    )


def write_round(ranks: DataFrame, path: str, k: int, n: int, buckets: int, figures: list[Column] | None = None) -> tuple[RoundStats, DataFrame, str, dict]:
    """Write one round's ``id, deg, r, prev`` to ``path``, bucketed by ``id``.

    The round's figures are gathered by the same job with ``observe``.  The
    dangling rank goes into the next round, so it is summed up as a decimal,
    which gives the same digits in whatever order tasks finish.
    Returns the figures, the stored round, its table name, and all that was
    observed, the aggregates ``figures`` included.
    """
    obs = Observation(f"round-{k}-{uuid.uuid4().hex[:8]}")
    change = F.abs(F.col("r") - F.col("prev"))
    watched = ranks.observe(
        obs,
        F.coalesce(F.sum("r"), F.lit(0.0)).alias("total"),
        F.sum(F.when(F.col("deg") == 0, F.col("r").cast("decimal(38,18)"))).alias("dangling"),
        F.coalesce(F.max(change), F.lit(0.0)).alias("maxc"),
        F.coalesce(F.sum(change), F.lit(0.0)).alias("l1"),
        *(figures or []),
    )
    stored, name = write_bucketed(watched, "id", buckets, path)
    return _observed_stats(obs, k, n), stored, name, obs.get


def iterate(
    graph: RankGraph,
    rounds: int | None = 10,
    weights: RankWeights = RankWeights(),
    tolerance: float | None = None,
    max_rounds: int = 10_000,
    work_dir: str | None = None,
    start: SavedRound | None = None,
    on_round: Callable[[SavedRound], None] | None = None,
    stop_after: int | None = None,
) -> tuple[DataFrame, list[RoundStats]]:
    """Run rounds; returns the final ``id, deg, r`` ranks and per-round stats.

    Runs exactly ``rounds`` rounds, or, with ``tolerance``, rounds from mixed
    results until the summed absolute change of ``r / N`` in a round falls to
    ``tolerance`` or below; if that takes more than ``max_rounds``, it is an
    error.  Every round
    is one job that writes its ranks to ``work_dir/round-<k>`` on shared
    storage, bucketed by vertex like the edges, so the next round joins the
    two without moving either: that write also cuts the lineage, so a lost
    executor costs at most one round.  The final round is returned as plain
    files, without its catalog entry.  Earlier rounds written by this run are
    removed as the next one lands, unless ``on_round`` is given: it is called
    with each finished round, and their files stay.  ``start`` is such a round
    of an earlier run to go on from.  ``stop_after`` ends the run after that
    many rounds of this call, as a stopped job would.
    """
    if graph.n == 0:
        return initial_ranks(graph), []
    spark = graph.vertices.sparkSession
    folder = (work_dir or new_work_dir(spark, "pagerank")).rstrip("/")
    if start is None:
        ranks = initial_ranks(graph)
        dangling_total = float(graph.n_dangling)
    else:
        ranks = spark.read.parquet(start.path)
        dangling_total = start.dangling_total
    mixing = None if tolerance is None else Mixing()
    if mixing is not None:
        ranks = mixing.begun(ranks)
    history: list[RoundStats] = []
    k = 0 if start is None else start.round
    limit = rounds if tolerance is None else max_rounds
    written: str | None = None
    table: str | None = None
    done_here = 0
    settled = False
    try:
        while k < limit:
            if stop_after is not None and done_here >= stop_after:
                raise RoundsInterrupted(k)
            k += 1
            path = f"{folder}/round-{k:05d}-{uuid.uuid4().hex[:8]}"
            result = rank_step(graph, ranks, dangling_total, weights)
            if mixing is not None:
                result = mixing.noted(result)
            stats, stored, name, observed = write_round(result, path, k, graph.n, graph.partitions, mixing and mixing.figures())
            if table is not None:
                drop_bucketed(spark, table)
            if written is not None and on_round is None:
                remove_own(spark, written)
            written, table = path, name
            done_here += 1
            ranks = stored
            dangling_total = stats.dangling_mass * graph.n
            history.append(stats)
            if on_round is not None:
                on_round(SavedRound(k, path, dangling_total))
            settled = tolerance is not None and stats.l1_change <= tolerance
            if settled:
                break
            if mixing is not None:
                ranks, dangling_total = mixing.mixed(stored, observed, dangling_total, stats.l1_change)
        if tolerance is not None and not settled:
            raise RuntimeError(f"ranks still change by more than {tolerance} after {k} rounds")
    finally:
        if table is not None:
            drop_bucketed(spark, table)
    if written is not None:
        ranks = spark.read.schema(stored.schema).parquet(written).drop("past")
    return ranks, history


class RoundsInterrupted(RuntimeError):
    """Raised by :func:`iterate` when ``stop_after`` ends a run early."""

    def __init__(self, finished: int):
        super().__init__(f"stopped after round {finished}")
        self.finished = finished


def normalized(ranks: DataFrame, n: int) -> DataFrame:
    """``id, page_rank = r / N``."""
    return ranks.select("id", (F.col("r") / F.lit(float(max(n, 1)))).alias("page_rank"))


def _updated(graph: Blocks, shares: DataFrame, degrees: DataFrame, dangling_total: float, weights: RankWeights) -> DataFrame:
    """One round: ``id`` (of the block), ``x`` (rank of each vertex over the number of its links) and the block's figures."""
    size, spread = graph.size, float(max(graph.n - 1, 1))

    def update(batches: Batches) -> Batches:
        for batch in batches:
            for i, block in enumerate(batch.column("id").to_pylist()):
                degree, share = array_of(batch.column("degree"), i), array_of(batch.column("share"), i)
                arrived = array_of(batch.column("arrived"), i) if batch.column("arrived")[i].is_valid else np.zeros(size)
                links, dangling = np.maximum(degree, 1), degree == 0
                old = share * links
                new = weights.teleport + weights.stay * old + weights.follow * (arrived + (dangling_total - np.where(dangling, old, 0)) / spread)
                new[degree < 0] = 0  # no vertex there
                change = np.abs(new - old)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([block], pa.int32()), "x": [(new / links).tobytes()],
                    "total": [new.sum()], "dangling": [new[dangling].sum()], "maxc": [change.max()], "l1": [change.sum()],
                })

    old, arrived = shares.selectExpr("id", "x AS share"), graph.send(shares).selectExpr("id", "x AS arrived")
    rows = degrees.selectExpr("id", "x AS degree").join(old.hint("shuffle_hash"), "id").join(arrived.hint("shuffle_hash"), "id", "left")
    return rows.mapInArrow(update, "id int, x binary, total double, dangling double, maxc double, l1 double")


def run_rounds(
    graph: Blocks,
    rounds: int = 10,
    weights: RankWeights = RankWeights(),
    work_dir: str | None = None,
    start: SavedRound | None = None,
    on_round: Callable[[SavedRound], None] | None = None,
    stop_after: int | None = None,
) -> tuple[DataFrame, list[RoundStats]]:
    """Run exactly ``rounds`` rounds; returns the last as blocks, for :func:`by_vertex`, and each round's figures.

    Every round is one job that writes its ranks below ``work_dir`` on shared
    storage, which cuts the lineage.  Earlier rounds are removed as the next one
    lands, unless ``on_round`` is given: it is called with each finished round, and
    their files stay.  ``start`` is such a round of an earlier run over the same
    numbered vertices to go on from.  ``stop_after`` ends the run after that many
    rounds of this call, as a stopped job would.
    """
    spark, folder = graph.spark, (work_dir or new_work_dir(graph.spark, "pagerank")).rstrip("/")
    if graph.n == 0:
        return graph.filled(0.0), []
    tables: list[str] = []
    history: list[RoundStats] = []

    def write(rows: DataFrame, path: str) -> DataFrame:
        kept, table = write_bucketed(rows, "id", graph.buckets, path)
        tables.append(table)
        return kept

    degrees_path = new_work_dir(spark, "degrees")
    try:
        degrees = write(graph.degrees(), degrees_path)
        if start is None:
            k, path = 0, None
            shares = graph.combined(lambda degree: (degree >= 0) / np.maximum(degree, 1), degrees)
            dangling_total = float(graph.vertices.where("degree = 0").count())
        else:
            k, path, dangling_total = start.round, None, start.dangling_total
            shares = spark.read.parquet(start.path)
        while k < rounds:
            if stop_after is not None and len(history) >= stop_after:
                raise RoundsInterrupted(k)
            k, before, path = k + 1, path, f"{folder}/round-{k + 1:05d}-{uuid.uuid4().hex[:8]}"
            watch = Observation(f"round-{k}-{uuid.uuid4().hex[:8]}")
            figures = [F.sum("total").alias("total"), F.sum(F.col("dangling").cast("decimal(38,18)")).alias("dangling"), F.max("maxc").alias("maxc"), F.sum("l1").alias("l1")]
            shares = write(_updated(graph, shares, degrees, dangling_total, weights).observe(watch, *figures), path)
            history.append(_observed_stats(watch, k, graph.n))
            dangling_total = float(watch.get["dangling"])
            if on_round is not None:
                on_round(SavedRound(k, path, dangling_total))
            elif before is not None:
                remove_own(spark, before)
    finally:
        for table in tables:
            drop_bucketed(spark, table)
        remove_own(spark, degrees_path)
    return (shares if path is None else spark.read.parquet(path)), history


def by_vertex(graph: Blocks, shares: DataFrame) -> DataFrame:
    """``id, page_rank`` from a round of :func:`run_rounds`, on shared storage."""
    found = graph.vertices.join(graph.by_vertex(shares, "share"), "number")
    return stored(found.select("id", (F.col("share") * F.greatest("degree", F.lit(1)) / F.lit(float(max(graph.n, 1)))).alias("page_rank")), "ranks")


def pagerank(
    edges: DataFrame,
    rounds: int = 10,
    weights: RankWeights = RankWeights(),
    partitions: int | None = None,
    hot_threshold: int | None = None,
) -> DataFrame:
    """``id, page_rank`` after exactly ``rounds`` rounds over ``edges(src, dst)``."""
    with Blocks(edges, partitions, hot_threshold) as graph:
        return by_vertex(graph, run_rounds(graph, rounds, weights)[0])

"""Numbers that go along the links of a graph, a block of vertices at a time.

Ranks and scores send a number along every link, round after round, and add up
what arrives.  With a row for every link and every sum, most of the time and of
what is shuffled goes into ids.  :class:`Blocks` numbers the vertices once and
cuts them into a few blocks.  The numbers of a block are one array, and the links
that leave it are arrays of places, sorted by target.  What one block sends to
another is added up by target first, and then shuffled without ids: one bit for
each vertex says whether a sum for it follows.

To number the ends of all links, links are first cut into chunks, which name each
of their vertices once.  Only these names are joined to the numbers.

Blocks, chunks and what a task holds of the links have a bounded size.  Vertices
with more links than ``hot_threshold`` have theirs spread over all tasks by target,
and their numbers, which are few, are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.links import drop_bucketed, write_bucketed
from marquee.sources.storage import exists, new_work_dir, remove_own

#: Blocks of a graph at least, vertices of a block at most, links that a task holds at a time, and links of a chunk.
LEAST_BLOCKS, BLOCK_SIZE, HELD_LINKS, CHUNK_LINKS = 8, 4_000_000, 4_000_000, 2_000_000

Batches = Iterator[pa.RecordBatch]


def array_of(values: pa.Array, row: int, kind: str = "<f8") -> np.ndarray:
    """The numbers in one row of a binary column, not copied."""
    return np.frombuffer(values[row].as_buffer(), kind)


def _by_bytes(numbers: np.ndarray) -> bytes:
    """First bytes first: those of similar numbers are alike, which compresses well."""
    return numbers.astype("<f8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(8, -1).T).view("<f8").ravel()


def _chunks(edges: DataFrame) -> DataFrame:
    """The links in chunks: a row for each vertex of a chunk, and one for its links, as places among those vertices."""

    def cut(batches: Batches) -> Batches:
        held, n, chunk = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= CHUNK_LINKS:
                yield from rows(held, chunk)
                held, n, chunk = [], 0, chunk + 1
        if n:
            yield from rows(held, chunk)

    def rows(held: list[pa.RecordBatch], chunk: int) -> Batches:
        links = pa.Table.from_batches(held).drop_null()
        ends = pa.concat_arrays(links["src"].chunks + links["dst"].chunks).dictionary_encode()
        ids, places = ends.dictionary, ends.indices.to_numpy().astype("<i4")
        tails, heads = places[: len(links)], places[len(links) :]
        names = ["chunk", "id", "place", "leaves", "tails", "heads"]
        n, none = len(ids), pa.nulls(len(ids), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, chunk)), ids, pa.array(np.arange(n, dtype="<i4")), pa.array(np.bincount(tails, minlength=n)), none, none], names)
        one = [pa.array([chunk]), pa.nulls(1, ids.type), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64())]
        yield pa.RecordBatch.from_arrays([*one, pa.array([tails.tobytes()]), pa.array([heads.tobytes()])], names)

    kind = edges.schema["src"].dataType.simpleString()
    return edges.select("src", "dst").mapInArrow(cut, f"chunk bigint, id {kind}, place int, leaves bigint, tails binary, heads binary")


class Blocks:
    """The vertices and links of ``edges(src, dst)``; use it in a ``with`` block.

    ``vertices`` has ``id``, ``degree`` (links that leave the vertex) and ``number``,
    and stays on shared storage.  Repeated links count as often as they occur.
    Numbers differ from run to run, unless those kept in ``vertices_path`` are used again.
    """

    def __init__(self, edges: DataFrame, buckets: int | None = None, hot_threshold: int | None = None, vertices_path: str | None = None):
        spark = edges.sparkSession
        self.spark, self._folder = spark, new_work_dir(spark, "blocks")
        self.buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        self._tables: list[str] = []
        _chunks(edges).write.option("compression", "zstd").parquet(f"{self._folder}/chunks")
        named = spark.read.parquet(f"{self._folder}/chunks").where("tails IS NULL").select("chunk", "id", "place", "leaves")
        vertices_path = vertices_path or new_work_dir(spark, "vertices")
        if not exists(spark, f"{vertices_path}/_SUCCESS"):
            found = named.groupBy("id").agg(F.sum("leaves").alias("degree"))
            found.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(vertices_path)
        found = spark.read.parquet(vertices_path).withColumn("part", F.shiftright("place", 33))
        starts, self.n, links = [], 0, 0
        for part, rows, leaves in sorted(found.groupBy("part").agg(F.count("*"), F.sum("degree")).collect()):  # a row for each partition
            starts.append((part, self.n - (part << 33)))
            self.n += rows
            links += leaves
        first = F.broadcast(spark.createDataFrame(starts, "part bigint, first bigint"))
        self.vertices = found.join(first, "part").select("id", "degree", (F.col("place") + F.col("first")).alias("number"))
        self.count = max(LEAST_BLOCKS, math.ceil(self.n / BLOCK_SIZE))
        self.size = max(1, math.ceil(self.n / self.count))
        threshold = hot_threshold or max(2 * math.ceil(links / self.buckets), 100_000)
        self.buckets = min(self.buckets, 2 * self.count)  # more would mostly be empty tasks
        hot = self.vertices.where(F.col("degree") > threshold).select("number").collect()  # at most links / threshold
        self._hot_numbers = np.sort(np.array([row.number for row in hot], np.int64))
        in_chunks = spark.read.parquet(f"{self._folder}/chunks").where("tails IS NOT NULL").select("chunk", "tails", "heads")
        pieces = self._numbered(in_chunks, named)
        self._hot = None
        if hot:
            pieces.write.parquet(f"{self._folder}/pieces")
            pieces = spark.read.parquet(f"{self._folder}/pieces")
            self._merged(pieces.where("hot").repartitionByRange(self.buckets, "dst")).write.parquet(f"{self._folder}/hot")
            self._hot = spark.read.parquet(f"{self._folder}/hot")
        self._ahead = self._store(pieces.where("NOT hot"), "ahead")
        self._back: DataFrame | None = None

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *failure: object) -> None:
        for table in self._tables:
            drop_bucketed(self.spark, table)
        remove_own(self.spark, self._folder)

    def _numbered(self, links: DataFrame, named: DataFrame) -> DataFrame:
        """The links of each chunk from block ``src`` to block ``dst``: their places there.

        Places of hot vertices are those among the hot ones of their block.
        """
        size, hot = self.size, self._hot_numbers
        numbers = named.select("chunk", "place", "id").join(self.vertices.select("id", "number").hint("shuffle_hash"), "id").select("chunk", "place", "number")

        def number(links: pa.Table, names: pa.Table) -> pa.Table:
            numbers = np.empty(len(names), np.int64)
            numbers[names["place"].to_numpy()] = names["number"].to_numpy()
            tails, heads = (numbers[np.frombuffer(links[end][0].as_buffer(), "<i4")] for end in ("tails", "heads"))
            is_hot = np.isin(tails, hot)
            keys = np.stack([is_hot, tails // size, heads // size])
            places = np.where(is_hot, np.searchsorted(hot, tails) - np.searchsorted(hot, keys[1] * size), tails % size).astype("<i4"), (heads % size).astype("<i4")
            order = np.lexsort(keys[::-1])
            keys, (tails, heads) = keys[:, order], (end[order] for end in places)
            starts = np.flatnonzero((np.diff(keys, prepend=-1) != 0).any(axis=0))
            ends = [*starts[1:], len(order)]
            return pa.table({
                "hot": keys[0, starts].astype(bool), "src": keys[1, starts].astype(np.int32), "dst": keys[2, starts].astype(np.int32), "chunk": np.full(len(starts), links["chunk"][0].as_py()),
                "tails": [tails[a:b].tobytes() for a, b in zip(starts, ends)], "heads": [heads[a:b].tobytes() for a, b in zip(starts, ends)],
            })

        return links.groupBy("chunk").cogroup(numbers.groupBy("chunk")).applyInArrow(number, "hot boolean, src int, dst int, chunk bigint, tails binary, heads binary")

    def _merged(self, pieces: DataFrame) -> DataFrame:
        """One row for many links that leave block ``src``, sorted by target; ``ends`` says where those to each of ``blocks`` end."""
        size = self.size

        def merge(batches: Batches) -> Batches:
            held, n, row = [], 0, 0
            for batch in batches:
                for i, (src, dst) in enumerate(zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist())):
                    if held and (n >= HELD_LINKS or held[0][0] != src):
                        yield merged(held, row)
                        held, n, row = [], 0, row + 1
                    held.append((src, dst, array_of(batch.column("tails"), i, "<i4"), array_of(batch.column("heads"), i, "<i4")))
                    n += len(held[-1][2])
            if held:
                yield merged(held, row)

        def merged(held: list[tuple], row: int) -> pa.RecordBatch:
            tails = np.concatenate([piece[2] for piece in held])
            targets = np.concatenate([piece[1] * size + piece[3].astype(np.int64) for piece in held])
            order = np.argsort(targets, kind="stable")
            targets = targets[order]
            blocks = np.unique([piece[1] for piece in held])
            ends = np.searchsorted(targets, (blocks + 1) * size)
            columns = [a.tobytes() for a in (blocks.astype("<i4"), ends.astype("<i8"), tails[order], (targets % size).astype("<i4"))]
            return pa.RecordBatch.from_arrays([pa.array([held[0][0]], pa.int32()), pa.array([row], pa.int32()), *[pa.array([c], pa.binary()) for c in columns]], ["src", "row", "blocks", "ends", "tails", "heads"])

        ordered = pieces.select("src", "dst", "chunk", "tails", "heads").sortWithinPartitions("src", "dst", "chunk")
        return ordered.mapInArrow(merge, "src int, row int, blocks binary, ends binary, tails binary, heads binary")

    def _store(self, pieces: DataFrame, name: str) -> DataFrame:
        stored, table = write_bucketed(self._merged(pieces.repartition(self.buckets, "src")), "src", self.buckets, f"{self._folder}/{name}")
        self._tables.append(table)
        return stored

    def _turned(self) -> DataFrame:
        """The links the other way round, in pieces."""
        size, hot = self.size, self._hot_numbers

        def turn(batches: Batches, is_hot: bool) -> Batches:
            for batch in batches:
                for i, src in enumerate(batch.column("src").to_pylist()):
                    tails, heads = array_of(batch.column("tails"), i, "<i4"), array_of(batch.column("heads"), i, "<i4")
                    if is_hot:
                        tails = (hot[np.searchsorted(hot, src * size) + tails] % size).astype("<i4")
                    start = 0
                    for dst, end in zip(array_of(batch.column("blocks"), i, "<i4").tolist(), array_of(batch.column("ends"), i, "<i8").tolist()):
                        row = [[dst], [src], [batch.column("row")[i].as_py()], [heads[start:end].tobytes()], [tails[start:end].tobytes()]]
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["src", "dst", "chunk", "tails", "heads"])
                        start = end

        schema = "src int, dst int, chunk bigint, tails binary, heads binary"
        turned = self._ahead.mapInArrow(lambda batches: turn(batches, False), schema)
        return turned if self._hot is None else turned.union(self._hot.mapInArrow(lambda batches: turn(batches, True), schema))

    def degrees(self) -> DataFrame:
        """``id`` (of the block) and ``x``, the number of links that leave each vertex; -1 at places without a vertex."""
        size = self.size

        def fill(batches: Batches) -> Batches:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                blocks, places, degrees = (column.to_numpy() for column in batch.columns)
                for block in np.unique(blocks).tolist():
                    here = blocks == block
                    found.setdefault(block, np.full(size, -1.0))[places[here]] = degrees[here]
            for block, x in found.items():
                yield pa.RecordBatch.from_pydict({"id": pa.array([block], pa.int32()), "x": [x.tobytes()]})

        placed = self.vertices.selectExpr(f"CAST(number div {size} AS int) AS id", f"CAST(number % {size} AS int) AS place", "CAST(degree AS double) AS degree")
        return placed.repartition(self.buckets, "id").mapInArrow(fill, "id int, x binary")

    def filled(self, value: float, only: int | None = None) -> DataFrame:
        """``value`` for every vertex, as ``id`` (of the block) and ``x`` (its numbers); with ``only``, 0 for all but that vertex."""
        size = self.size

        def fill(batches: Batches) -> Batches:
            for batch in batches:
                for block in batch.column(0).to_pylist():
                    x = np.full(size, value if only is None else 0.0)
                    if only is not None and only // size == block:
                        x[only % size] = value
                    yield pa.RecordBatch.from_pydict({"id": pa.array([block], pa.int32()), "x": [x.tobytes()]})

        return self.spark.range(self.count).selectExpr("CAST(id AS int) AS id").mapInArrow(fill, "id int, x binary")

    def combined(self, function: Callable[..., np.ndarray], first: DataFrame, *others: DataFrame) -> DataFrame:
        """``function`` of the numbers that each vertex has in several ``values(id, x)``.

        The first must have all blocks; where others lack one, its numbers are 0.
        """
        size = self.size
        rows = first.selectExpr("id", "x AS x0")
        for i, other in enumerate(others, 1):
            rows = rows.join(other.selectExpr("id", f"x AS x{i}").hint("shuffle_hash"), "id", "left")

        def combine(batches: Batches) -> Batches:
            for batch in batches:
                for i, block in enumerate(batch.column("id").to_pylist()):
                    x = function(*[array_of(column, i) if column[i].is_valid else np.zeros(size) for column in batch.columns[1:]])
                    yield pa.RecordBatch.from_pydict({"id": pa.array([block], pa.int32()), "x": [x.tobytes()]})

        return rows.mapInArrow(combine, "id int, x binary")

    def send(self, values: DataFrame, back: bool = False, scale: float = 1.0) -> DataFrame:
        """Sums of what arrives when every vertex sends its number in ``values(id, x)`` along its links.

        With ``back``, numbers go from the targets of links to their sources.  Returns ``id``, ``x``
        and ``squares``, the sum of the squares in ``x``; blocks where nothing arrives have no row.
        Sums are added up in the same order in every run.
        """
        if back and self._back is None:
            self._back = self._store(self._turned(), "back")
        size, hot = self.size, self._hot_numbers

        def leave(batches: Batches) -> Batches:
            for batch in batches:
                for i in range(batch.num_rows):
                    sent = array_of(batch.column("x"), i)[array_of(batch.column("tails"), i, "<i4")]
                    heads, start = array_of(batch.column("heads"), i, "<i4"), 0
                    for block, end in zip(array_of(batch.column("blocks"), i, "<i4").tolist(), array_of(batch.column("ends"), i, "<i8").tolist()):
                        targets = heads[start:end]
                        first = np.flatnonzero(np.diff(targets, prepend=-1))
                        sums, arrived = np.add.reduceat(sent[start:end], first), np.zeros(size, bool)
                        arrived[targets[first[sums != 0]]] = True
                        start = end
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block], pa.int32()), batch.column("src")[i : i + 1], batch.column("row")[i : i + 1], pa.array([np.packbits(arrived).tobytes()]), pa.array([_by_bytes(sums[sums != 0])])],
                            ["id", "src", "row", "arrived", "sums"],
                        )

        def arrive(batches: Batches) -> Batches:
            block, x = None, np.zeros(size)
            for batch in batches:
                for i, target in enumerate(batch.column("id").to_pylist()):
                    if target != block:
                        if block is not None:
                            yield done(block, x)
                        block, x = target, np.zeros(size)
                    arrived = np.unpackbits(array_of(batch.column("arrived"), i, "u1"), count=size).view(bool)
                    x[arrived] += _from_bytes(array_of(batch.column("sums"), i, "u1"))
            if block is not None:
                yield done(block, x)

        def done(block: int, x: np.ndarray) -> pa.RecordBatch:
            x *= scale
            return pa.RecordBatch.from_pydict({"id": pa.array([block], pa.int32()), "x": [x.tobytes()], "squares": [float(x @ x)]})

        def pick(batches: Batches) -> Batches:
            for batch in batches:
                for i, block in enumerate(batch.column("src").to_pylist()):
                    places = hot[np.searchsorted(hot, block * size) : np.searchsorted(hot, (block + 1) * size)] % size
                    yield pa.RecordBatch.from_pydict({"src": pa.array([block], pa.int32()), "x": [array_of(batch.column("x"), i)[places].tobytes()]})

        values, schema = values.selectExpr("id AS src", "x"), "id int, src int, row int, arrived binary, sums binary"
        links = self._back if back else self._ahead
        sent = links.join(values.hint("shuffle_hash"), "src").mapInArrow(leave, schema)
        if self._hot is not None and not back:
            few = F.broadcast(values.mapInArrow(pick, "src int, x binary"))
            sent = sent.union(self._hot.selectExpr("src", "-1 - row AS row", "blocks", "ends", "tails", "heads").join(few, "src").mapInArrow(leave, schema))
        return sent.repartition(self.buckets, "id").sortWithinPartitions("id", "src", "row").mapInArrow(arrive, "id int, x binary, squares double")

    def by_vertex(self, values: DataFrame | list[DataFrame], name: str) -> DataFrame:
        """``number`` and ``name`` for every vertex in the blocks of ``values(id, x)``; ``name`` is an array if these are several."""
        size, n, several = self.size, self.n, isinstance(values, list)
        first, *others = values if several else [values]
        rows = first.selectExpr("id", "x AS x0")
        for i, other in enumerate(others, 1):
            rows = rows.join(other.selectExpr("id", f"x AS x{i}").hint("shuffle_hash"), "id")

        def spread(batches: Batches) -> Batches:
            for batch in batches:
                for i, block in enumerate(batch.column("id").to_pylist()):
                    columns = [array_of(column, i)[: max(0, n - block * size)] for column in batch.columns[1:]]
                    for start in range(0, len(columns[0]), 100_000):
                        piece = np.stack([x[start : start + 100_000] for x in columns], axis=1)
                        numbers, found = block * size + start + np.arange(len(piece)), pa.array(piece.ravel())
                        if several:
                            found = pa.ListArray.from_arrays(pa.array(np.arange(len(piece) + 1, dtype=np.int32) * len(columns)), found)
                        yield pa.RecordBatch.from_pydict({"number": numbers, name: found})

        return rows.mapInArrow(spread, f"number bigint, {name} {'array<double>' if several else 'double'}")

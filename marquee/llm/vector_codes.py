"""Vector compression by product codes, learned with dual-tree rounds.

Vectors are cut into equal parts, and each part is coded as the number of the
nearest entry in the codebook of its position.  The codebooks are improved in
rounds: all parts are assigned to their nearest entries, which then move to the
mean of their parts.

Most parts needn't be compared with most entries.  The parts of a few thousand
vectors at a time are stored as trees of boxes with the sum of the parts inside
them, and the entries form a tree as well.  Walking down both, a pair of boxes
is dropped as soon as other entries are nearer to everything in the box of
parts.  Where a single entry is left, it gets the whole box by its stored sum.
Leaves that are still undecided compare their parts with the entries left.

Vectors come as whole numbers and all bounds are whole numbers too, so ties and
sums are exact and the result doesn't depend on how the vectors were divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import saved, small_batches
from marquee.llm.vectors import is_finite, matrix, on_grid, read_embeddings, summed, width_of

#: Grid that real vectors are put on before they are coded.
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vectors whose parts share a tree, and the most parts in a leaf.
TREE_VECTORS = 4096
LEAF_PARTS = 16
#: Entries of vectors stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Labels whose summed errors are sent to all executors, at most; more are joined by a shuffle.
SENT_LABELS = 1_000_000


class Boxes:
    """Trees of equal shape over groups of points, one for each part position.

    ``points`` has the axes group, place and entry.  Level ``i`` cuts the places
    at ``cuts[i]``; its boxes are numbered by group, then by place.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.points, self.order, self.levels = points, order, levels
        self.cuts = halved(points.shape[1], len(levels))

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Boxes:
        """Halve the points along the widest side of their box until at most ``leaf`` are left in each."""
        groups, n, width = points.shape
        order, levels = np.tile(np.arange(n), (groups, 1)), []
        while True:
            cuts = halved(n, len(levels) + 1)[-1]
            starts = (np.arange(groups)[:, None] * n + cuts[:-1]).ravel()
            flat = points.reshape(-1, width)
            low, high = np.minimum.reduceat(flat, starts), np.maximum.reduceat(flat, starts)
            levels.append((low, high, np.add.reduceat(flat, starts)))
            if np.diff(cuts).max() <= leaf:
                return cls(points, order, levels)
            box = np.repeat(np.arange(len(starts)), np.tile(np.diff(cuts), groups))
            sorted_places = np.lexsort((flat[np.arange(len(flat)), (high - low).argmax(1)[box]], box))
            points, order = flat[sorted_places].reshape(points.shape), order.ravel()[sorted_places].reshape(order.shape)

    def places(self, level: int, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all points in some boxes, as numbers over all groups, and which of the boxes each is in."""
        cuts, n = self.cuts[level], self.points.shape[1]
        group, at = np.divmod(boxes, len(cuts) - 1)
        sizes = cuts[at + 1] - cuts[at]
        which = np.repeat(np.arange(len(boxes)), sizes)
        return (group * n + cuts[at] - np.cumsum(sizes) + sizes)[which] + np.arange(len(which)), which


def halved(n: int, levels: int) -> list[np.ndarray]:
    """Where ``n`` places are cut at each level of a tree."""
    cuts = [np.array([0, n])]
    while len(cuts) < levels:
        last = cuts[-1]
        cuts.append(np.sort(np.concatenate([last, (last[:-1] + last[1:]) // 2])))
    return cuts


def nearest(parts: Boxes, codebooks: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Assign every part to the nearest entry of its codebook, ties to the lower number.

    Returns whole boxes as ``(level, boxes, entries)``, and the places and
    entries of the parts that were compared one by one.
    """
    positions, n_entries, width = codebooks.shape
    full = 1 << (n_entries - 1).bit_length()
    # Copies of the last entry fill up the tree; as they have higher numbers, they lose all ties.
    entries = Boxes.build(np.concatenate([codebooks, np.repeat(codebooks[:, -1:], full - n_entries, 1)], 1), 1)
    whole = []
    p = q = np.arange(positions)
    at_p = at_q = 0
    while len(p):
        low, high, _ = (x[p] for x in parts.levels[at_p])
        entry_low, entry_high, _ = (x[q] for x in entries.levels[at_q])
        near = np.square(np.maximum(np.maximum(entry_low - high, low - entry_high), 0)).sum(1)
        far = np.square(np.maximum(entry_high - low, high - entry_low)).sum(1)
        first = np.flatnonzero(np.diff(p, prepend=-1))
        left = near <= np.repeat(np.minimum.reduceat(far, first), np.diff(first, append=len(p)))
        p, q = p[left], q[left]
        if at_q == len(entries.levels) - 1:
            first = np.flatnonzero(np.diff(p, prepend=-1))
            single = np.diff(first, append=len(p)) == 1
            whole.append((at_p, p[first[single]], entries.order.ravel()[q[first[single]]]))
            undecided = np.repeat(~single, np.diff(first, append=len(p)))
            p, q = p[undecided], q[undecided]
            if at_p == len(parts.levels) - 1:
                break
        else:
            p, q, at_q = np.repeat(p, 2), (2 * q[:, None] + (0, 1)).ravel(), at_q + 1
        if at_p < len(parts.levels) - 1:
            # Children stay in line: each box's pairs are repeated for its first child, then for its second.
            child = np.argsort(np.concatenate([2 * p, 2 * p + 1]), kind="stable")
            p, q, at_p = np.concatenate([2 * p, 2 * p + 1])[child], np.concatenate([q, q])[child], at_p + 1
    boxes, first = np.unique(p, return_index=True)
    places, which = parts.places(at_p, boxes)
    candidates = np.diff(first, append=len(p))[which]
    pair = np.repeat(first[which] - np.cumsum(candidates) + candidates, candidates) + np.arange(candidates.sum())
    row, entry = np.repeat(np.arange(len(places)), candidates), entries.order.ravel()[q[pair]]
    distances = np.full((len(places), full), np.iinfo(np.int64).max)
    flat = parts.points.reshape(-1, width)
    distances[row, entry] = np.square(flat[places[row]] - codebooks[places[row] // parts.points.shape[1], np.minimum(entry, n_entries - 1)]).sum(1)
    return whole, places, distances.argmin(1)


def moments(parts: Boxes, codebooks: np.ndarray) -> np.ndarray:
    """For every codebook entry the sum of its parts and, in the last place, their number."""
    positions, n_entries, width = codebooks.shape
    total = np.zeros((positions * n_entries, width + 1), np.int64)
    whole, places, found = nearest(parts, codebooks)
    for level, boxes, entry in whole:
        group, at = np.divmod(boxes, len(parts.cuts[level]) - 1)
        np.add.at(total, group * n_entries + entry, np.column_stack([parts.levels[level][2][boxes], np.diff(parts.cuts[level])[at]]))
    group = places // parts.points.shape[1]
    np.add.at(total, group * n_entries + found, np.column_stack([parts.points.reshape(-1, width)[places], np.ones_like(places)]))
    return total.reshape(positions, n_entries, width + 1)


def codes(parts: Boxes, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every vector, one number for each part, and its squared distance from what the code stands for."""
    positions, n, width = parts.points.shape
    flat = np.zeros(positions * n, np.int64)
    whole, places, found = nearest(parts, codebooks)
    for level, boxes, entry in whole:
        inside, which = parts.places(level, boxes)
        flat[inside] = entry[which]
    flat[places] = found
    code, error = np.zeros((n, positions), np.uint8), np.zeros(n, np.int64)
    for position, (entry, order) in enumerate(zip(flat.reshape(positions, n), parts.order)):
        code[order, position] = entry
        error[order] += np.square(parts.points[position] - codebooks[position, entry]).sum(1)
    return code, error


STORED = "points binary, places binary, " + ", ".join(f"{name} array<binary>" for name in ("low", "high", "sums"))


def grow_trees(rows: DataFrame, parts: int) -> DataFrame:
    """Store the parts of up to ``TREE_VECTORS`` vectors in each row, with their ``keys`` and ``labels``.

    ``rows`` has the columns ``key``, ``label`` and ``x``, whole numbers below ``LARGEST``.
    """
    kinds = [rows.schema[name].dataType.simpleString() for name in ("key", "label")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                part = batch.slice(start, TREE_VECTORS)
                x = matrix(part.column(2))
                if np.abs(x).max() >= LARGEST:
                    raise OverflowError("vectors are too large to be compared exactly")
                tree = Boxes.build(x.reshape(len(x), parts, -1).transpose(1, 0, 2), LEAF_PARTS)
                levels = zip(*tree.levels)
                columns = [
                    *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.concat_arrays([part.column(i)])) for i in (0, 1)),
                    pa.array([tree.points.astype("<i4").tobytes()]),
                    pa.array([tree.order.astype("<i2").tobytes()]),
                    *(pa.array([[level.astype(kind).tobytes() for level in side]]) for side, kind in zip(levels, ("<i4", "<i4", "<i8"))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["keys", "labels", "points", "places", "low", "high", "sums"])

    return rows.select("key", "label", "x").mapInArrow(run, f"keys array<{kinds[0]}>, labels array<{kinds[1]}>, {STORED}")


def read_trees(batch: pa.RecordBatch, parts: int) -> Iterator[Boxes]:
    """The trees of a record batch with the ``STORED`` columns."""
    for i in range(batch.num_rows):
        points, places, *sides = (batch.column(name)[i].as_py() for name in ("points", "places", "low", "high", "sums"))
        order = np.frombuffer(places, "<i2").reshape(parts, -1)
        read = [[np.frombuffer(level, kind).astype(np.int64).reshape(-1, len(points) // order.size // 4) for level in side] for side, kind in zip(sides, ("<i4", "<i4", "<i8"))]
        yield Boxes(np.frombuffer(points, "<i4").astype(np.int64).reshape(*order.shape, -1), order, list(zip(*read)))


def learn(trees: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Improve codebooks, an array with the axes part, entry and place, by rounds over all trees.

    Entries move to the mean of their parts, rounded down; those without parts stay.
    """
    for _ in range(rounds):

        def work(batch: pa.RecordBatch) -> np.ndarray:
            return sum(moments(tree, codebooks) for tree in read_trees(batch, len(codebooks)))

        total = summed(trees.select("points", "places", "low", "high", "sums"), work, (*codebooks.shape[:2], codebooks.shape[2] + 1), "bigint")
        number = total[..., -1:]
        codebooks = np.where(number > 0, total[..., :-1] // np.maximum(number, 1), codebooks)
    return codebooks


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``key``, ``label``, ``code`` (binary, one byte for each part) and ``error`` of every vector in the trees."""
    kinds = [trees.schema[name].dataType.elementType.simpleString() for name in ("keys", "labels")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for i, tree in enumerate(read_trees(batch, len(codebooks))):
                code, error = codes(tree, codebooks)
                one = batch.slice(i, 1)
                yield pa.RecordBatch.from_pydict({"key": one.column("keys").flatten(), "label": one.column("labels").flatten(), "code": pa.array(map(bytes, code), pa.binary()), "error": error})

    return trees.mapInArrow(run, f"key {kinds[0]}, label {kinds[1]}, code binary, error bigint")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors of all rows with the same label added up; rows without a label share one sum."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    if sums.count() <= SENT_LABELS:
        sums = F.broadcast(sums)
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def compress(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and code each of them.

    The codebooks start as the parts of the ``entries`` vectors with the
    smallest keys.  Returns the coded rows with ``key``, ``label``, ``code``,
    ``error`` and ``label_error``, and the codebooks.

    Rows whose vector is null or holds null, infinite or undefined entries are
    left out.  Repeated rows and ids are coded row by row; rows without an id
    start a codebook only if there are too few others.  With fewer vectors than
    ``entries`` the codebooks are as much smaller; without any they are empty
    and no row is returned.  Vectors of different lengths, or of a length that
    can't be cut into equal parts, are an error.
    """
    placed = rows.where(is_finite(F.col(vector))).select(F.col(key).alias("key"), F.col(label).alias("label"), on_grid(F.col(vector), SCALE).alias("x"))
    width = width_of(placed, "x")
    if width % parts:
        raise ValueError(f"vectors of {width} entries can't be cut into {parts} equal parts")
    first = placed.orderBy(F.asc_nulls_last("key"), "x").limit(entries).select("x").collect()
    codebooks = np.array([row.x for row in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    trees = saved(grow_trees(placed, parts), "part-trees")
    if first:
        codebooks = learn(trees, codebooks, rounds)
    coded = saved(encode(trees, codebooks), "codes")
    return with_label_error(coded).select(F.col("key").alias(key), F.col("label").alias(label), "code", "error", "label_error"), codebooks


def compress_all(spark: SparkSession, folder: str) -> DataFrame:
    """Code all embeddings of a dataset folder; codes are written as two hexadecimal digits for each part."""
    coded, codebooks = compress(read_embeddings(spark, folder))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

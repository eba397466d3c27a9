"""Whitening and product codes against plain versions that hold all vectors at once."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marquee.llm import vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, component string"


def usable(rows) -> list:
    return [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]


def made_up(rng: np.random.Generator, n: int, width: int = 16) -> list[tuple]:
    """Vectors made up around a few centres, with repeated rows, odd ids and unusable vectors."""
    x = (rng.normal(size=(5, width))[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) / 4).astype("f4").tolist()
    rows = [(i, v, i % 3 or None, "clash") for i, v in enumerate(x)]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return rows + rows[:4] + [(None, x[0], 1, "clash")] + [(n + i, v, 1, "clash") for i, v in enumerate(odd) if v != []]


def check_whitening(rows: list, got: list) -> None:
    x = np.floor(np.array([r.embedding for r in rows], np.float64) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
    assert len(got) == len(rows) * min(16, x.shape[1])
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
    signs: dict = {}
    places: dict = {}
    for i, r in enumerate(rows):
        places.setdefault(r.vec_id, i)
    for r in got:
        i = places[r.vec_id]
        assert r.deviation == int(((n * x[i] - sums) ** 2).sum())
        want = white[i, r.component - 1]
        if abs(want) > 1e-3:
            sign = signs.setdefault(r.component, np.sign(want * r.whitened))
            assert abs(r.whitened - sign * want) < 1e-8


def test_whitening(spark, sf_small):
    check_whitening(usable(spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()), whitening.whiten_all(spark, sf_small).collect())
    odd = spark.createDataFrame(made_up(np.random.default_rng(1), 300), SCHEMA)
    check_whitening(usable(odd.collect()), whitening.whiten_embeddings(odd).collect())


def test_whitening_of_unequal_and_flat_directions(spark):
    """The third entry is the sum of the first two, the fourth never changes, and the last is a thousand times as wide."""
    rng = np.random.default_rng(2)
    a, b, wide = rng.integers(-50, 50, (3, 400))
    x = np.column_stack([a, b, a + b, np.full(400, 7), 1000 * wide]) / 64
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<double>")
    got = whitening.whiten_embeddings(rows).collect()
    assert {r.component for r in got} == {1, 2, 3}
    assert max(r.identity_error for r in got) < 1e-9 and abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-9


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id int, embedding array<double>")
    assert whitening.whiten_embeddings(same).collect() == []
    assert whitening.whiten_embeddings(same.limit(0)).collect() == []
    with pytest.raises(ValueError):
        whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>"))


def check_codes(rows: list, got: list, digest: str | None = None) -> None:
    x = np.floor(np.array([r.embedding for r in rows], np.float64) * 4096).astype(np.int64)
    parts = x.reshape(len(x), 8, -1).transpose(1, 0, 2)
    first = sorted(range(len(rows)), key=lambda i: (rows[i].vec_id is None, rows[i].vec_id or 0))[:16]
    books = parts[:, first].copy()

    def assign() -> tuple[np.ndarray, np.ndarray]:
        distances = np.square(parts[:, :, None] - books[:, None]).sum(3)
        return distances.argmin(2), distances.min(2)

    for _ in range(6):
        nearest, _ = assign()
        for part in range(8):
            for entry in range(len(first)):
                if (nearest[part] == entry).any():
                    books[part, entry] = parts[part][nearest[part] == entry].sum(0) // (nearest[part] == entry).sum()
    code, error = assign()
    want = sorted(((r.vec_id, bytes(c.tolist()).hex(), int(e), r.label) for r, c, e in zip(rows, code.T, error.sum(0))), key=repr)
    sums: dict = {}
    for *_, e, label in want:
        sums[label] = sums.get(label, 0) + e
    assert sorted(((r.vec_id, bytes.fromhex(r.code).hex(), r.error, r.label_error) for r in got), key=repr) == sorted(((i, c, e, sums[label]) for i, c, e, label in want), key=repr)
    assert digest in (None, hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest())


def test_codes(spark, sf_small):
    got = vector_codes.compress_all(spark, sf_small).collect()
    check_codes(usable(spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()), got, got[0].codebooks_sha256)


@pytest.mark.parametrize("n", [9, 40, 3000])
def test_codes_of_odd_rows(spark, n):
    odd = spark.createDataFrame(made_up(np.random.default_rng(n), n), SCHEMA).repartition(3)
    got, _ = vector_codes.compress(odd)
    check_codes(usable(odd.collect()), got.selectExpr("vec_id", "hex(code) AS code", "error", "label_error").collect())


def test_whole_boxes_are_assigned_at_once():
    """Far apart clusters: no part has to be compared one by one, ties go to the lower number."""
    rng = np.random.default_rng(3)
    centres = np.arange(4)[:, None] * np.array([10_000, 5_000])
    points = (centres[np.repeat(np.arange(4), 256)] + rng.integers(-9, 9, (1024, 2)))[None]
    tree = vector_codes.Boxes.build(points, 16)
    whole, places, _ = vector_codes.nearest(tree, centres[None])
    assert len(places) == 0 and sum(len(boxes) for _, boxes, _ in whole) == 4
    same = vector_codes.codes(tree, np.repeat(centres[None], 2, 1))[0]
    assert set(same.ravel().tolist()) == {0, 2, 4, 6}


def test_nothing_to_code(spark):
    rows = spark.createDataFrame([(1, None, 1, "")], SCHEMA)
    coded, codebooks = vector_codes.compress(rows)
    assert coded.collect() == [] and codebooks.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9, 1, "")], SCHEMA))

"""Independent versions of single steps, to check the jobs against.

Movie-file fields come from Python's ``csv`` reader.  Ranks are not iterated:
the rank update is one linear map, so its k-th round is a power of a matrix,
and the ranks that no longer change solve a system of equations.
"""

from __future__ import annotations

import csv

import numpy as np

MINIMUM = {"movie": 3, "person": 4, "director": 3, "cast": 3, "movie_director": 2}


def csv_fields(line: str) -> list[str]:
    """Fields of one line as the default ``csv`` dialect reads them."""
    return next(csv.reader([line]), [])


def records(lines: list[tuple[int, str]], kind: str) -> list[tuple[int, list[str]]]:
    """Position and stripped fields of the lines that are long enough."""
    split = [(line_no, [field.strip() for field in csv_fields(line)]) for line_no, line in sorted(lines)]
    return [(line_no, fields) for line_no, fields in split if len(fields) >= MINIMUM[kind]]


def matrix_ranks(edges: list[tuple[str, str]], rounds: int | None = 10) -> dict[str, float]:
    """Ranks after some rounds, or the settled ranks without ``rounds``."""
    names, ends = np.unique(np.array(edges), return_inverse=True)
    source, target = ends.reshape(-1, 2).T
    n = len(names)
    follow = np.zeros((n, n))
    np.add.at(follow, (target, source), 1.0)
    out = follow.sum(0)
    follow[:, out == 0] = (1 - np.eye(n))[:, out == 0]
    follow /= np.maximum(follow.sum(0), 1)
    # One more coordinate, always 1, carries the constant share of each round.
    step = np.block([[0.05 * np.eye(n) + 0.85 * follow, np.full((n, 1), 0.10)], [np.zeros((1, n)), np.ones((1, 1))]])
    if rounds is None:
        ranks = np.linalg.solve(np.eye(n) - step[:n, :n], step[:n, n])
    else:
        ranks = (np.linalg.matrix_power(step, rounds) @ np.ones(n + 1))[:n]
    return dict(zip(names.tolist(), (ranks / n).tolist()))

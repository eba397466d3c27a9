"""Jobs: each takes a SparkSession and a dataset folder and returns a DataFrame.

``reference_sql()`` returns the DuckDB statements kept beside the jobs (one
``<job>.sql`` file per job that plain SQL can state); the tests run them over
the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name, from the ``.sql`` files of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out

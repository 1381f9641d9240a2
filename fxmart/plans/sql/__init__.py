"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the input tables as views named after them.
The test suite runs these statements in DuckDB and compares the results with
the Spark jobs.  They are tests of the jobs, not part of them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))

"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file NAME.sql holds one SELECT over the tables registered as views under
their own names; tests compare the Spark query NAME with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

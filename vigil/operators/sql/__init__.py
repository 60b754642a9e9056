"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` is a query over the raw tables registered as views under
their own names. ``warehouse.sql`` holds the shared steps (staging, facts,
dimensions, terminal history, owners) as common table expressions, written
independently of the Spark operators: the terminal history is replayed over
a grid of every terminal and snapshot day, and pairs come from a plain self-join.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Full DuckDB query for ``name``: the shared steps followed by its own part."""
    body = _read(name)
    if body.lstrip().upper().startswith("WITH"):
        raise ValueError("query files continue the shared WITH list; start with a comma")
    return _read("warehouse") + body

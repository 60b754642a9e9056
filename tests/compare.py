"""Order-free comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Spark rows equal DuckDB rows as multisets (row order ignored)."""
    cols = columns or spark_df.columns
    got = as_bag(tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect())
    want = as_bag(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")

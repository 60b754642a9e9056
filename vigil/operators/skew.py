"""Joins whose keys may be hot: one key can hold a large share of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# The most frequent keys that get spread: every key with more than a thousandth
# of the rows is among them, whatever the size of the table.
FREQUENT_KEYS = 1_000
SALTS = 32


def most_frequent(rows: DataFrame, on: list[str], keys: int = FREQUENT_KEYS) -> DataFrame:
    """The ``keys`` values of the columns ``on`` that most rows have; NULLs are left out."""
    return (rows.dropna(subset=on).groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), *on).limit(keys).select(*on))


def join_spread(rows: DataFrame, values: DataFrame, on: list[str], by: list[str], how: str = "inner",
                frequent: DataFrame | None = None, salts: int = SALTS,
                also: Column | None = None) -> DataFrame:
    """Join ``rows`` to ``values`` with the rows of each frequent key spread over many tasks.

    ``frequent`` lists such keys, by all or some of the columns ``on``; by default
    they are counted in ``rows``. At most ``FREQUENT_KEYS`` of them are used, so
    they are broadcast. Their rows are dealt over ``salts`` parts by the
    columns ``by``, which should differ between rows of one key, and their
    values are repeated for each part; all other keys join plainly. ``how`` is
    "inner" or "left". A NULL key matches nothing. ``also`` is a further condition
    on columns of either side, whose other names should differ.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if frequent is None:
        frequent = most_frequent(rows, on)
    key = frequent.columns
    most = F.broadcast(frequent.limit(FREQUENT_KEYS).withColumn("_hot", F.lit(True)))
    part = F.pmod(F.xxhash64(*by), F.lit(salts)).cast("int")
    unknown = F.greatest(*[F.col(c).isNull() for c in on], F.lit(False))
    dealt = rows.join(most, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | unknown, part).otherwise(F.lit(0))).drop("_hot")
    repeated = values.join(most, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0))))).drop("_hot")
    repeated = repeated.withColumnsRenamed({c: f"_of_{c}" for c in [*on, "_salt"]})
    same = [F.col(c) == F.col(f"_of_{c}") for c in [*on, "_salt"]]
    joined = dealt.join(repeated, reduce(Column.__and__, same if also is None else [*same, also]), how)
    return joined.select(*on, *[c for c in rows.columns if c not in on],
                         *[c for c in values.columns if c not in on])

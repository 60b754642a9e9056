"""Versioned (SCD2) terminal dimension built from daily registry snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from vigil.config import SENTINEL_DATE
from vigil.operators.skew import join_spread

ATTRS = ("terminal_type", "terminal_city", "terminal_address")
HISTORY_COLUMNS = ("terminal_id",) + ATTRS + ("effective_from", "effective_to", "deleted_flg")


def _same_attrs(prefix_a: str, prefix_b: str):
    cond = None
    for a in ATTRS:
        c = F.col(f"{prefix_a}{a}").eqNullSafe(F.col(f"{prefix_b}{a}"))
        cond = c if cond is None else (cond & c)
    return cond


def next_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Each snapshot date with the date of the following snapshot.

    One row per delivery day, so this stays tiny however many terminals the
    registry holds; the ordering runs on that small table alone.
    """
    days = snapshots.select("file_date").distinct()
    return days.withColumn("next_file_date",
                           F.lead("file_date").over(Window.orderBy("file_date")))


def terminal_history_scd2(snapshots: DataFrame,
                          sentinel: _dt.date = SENTINEL_DATE) -> DataFrame:
    """Rebuild the versioned terminal dimension from every snapshot at once.

    ``snapshots`` holds one row per (file_date, terminal_id) with the
    attributes. Applying the snapshots one day after another gives exactly
    this result: a new terminal opens a version; changed attributes (NULL
    equal to NULL) close the open version the day before and open another;
    a terminal missing from a snapshot is closed and gets a tombstone with
    its last attributes; a returning terminal closes its tombstone. Days
    without a snapshot change nothing.

    Only rows where something happens become versions: per terminal, a
    present row starts a live version when it is the first, follows a gap, or
    differs from the previous one; the snapshot after a terminal's last
    consecutive appearance starts a tombstone. Every window is partitioned
    by terminal and holds at most one row per delivery day.
    """
    days = next_snapshot_dates(snapshots)
    rows = snapshots.select("file_date", "terminal_id", *ATTRS).join(
        F.broadcast(days), "file_date")
    w = Window.partitionBy("terminal_id").orderBy("file_date")
    rows = rows.select(
        "*",
        F.lag("next_file_date").over(w).alias("_prev_next"),
        F.lead("file_date").over(w).alias("_next_present"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in ATTRS],
    )
    live_start = (F.col("_prev_next").isNull()
                  | (F.col("_prev_next") != F.col("file_date"))
                  | ~_same_attrs("", "_prev_"))
    gap_after = (F.col("next_file_date").isNotNull()
                 & (F.col("_next_present").isNull()
                    | (F.col("_next_present") != F.col("next_file_date"))))
    starts = rows.select(
        "terminal_id", *ATTRS,
        F.explode(F.array_compact(F.array(
            F.when(live_start, F.struct(F.col("file_date").alias("start"),
                                        F.lit(False).alias("deleted"))),
            F.when(gap_after, F.struct(F.col("next_file_date").alias("start"),
                                       F.lit(True).alias("deleted"))),
        ))).alias("v"))
    w2 = Window.partitionBy("terminal_id").orderBy("v.start")
    return starts.select(
        "terminal_id", *ATTRS,
        F.col("v.start").alias("effective_from"),
        F.coalesce(F.date_sub(F.lead("v.start").over(w2), 1), F.lit(sentinel)).alias("effective_to"),
        F.col("v.deleted").alias("deleted_flg"))


def terminal_history_open_only(snapshots: DataFrame,
                               sentinel: _dt.date = SENTINEL_DATE) -> DataFrame:
    """One never-closed version per terminal, from its first snapshot.

    This is the narrow load that only opens versions for terminals without
    one: later changes, absences and returns are not recorded.
    """
    first = F.min(F.struct("file_date", *ATTRS)).alias("v")
    return (snapshots.groupBy("terminal_id").agg(first)
            .select("terminal_id", *[F.col(f"v.{a}").alias(a) for a in ATTRS],
                    F.col("v.file_date").alias("effective_from"),
                    F.lit(sentinel).alias("effective_to"), F.lit(False).alias("deleted_flg")))


def terminal_change_events(history: DataFrame) -> DataFrame:
    """One row per version, named by what the snapshot did to the registry."""
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    prev_deleted = F.lag("deleted_flg").over(w)
    prev_city = F.lag("terminal_city").over(w)
    kind = (F.when(prev_deleted.isNull(), F.lit("new"))
            .when(F.col("deleted_flg"), F.lit("deleted"))
            .when(prev_deleted, F.lit("returned"))
            .otherwise(F.lit("changed")))
    return history.select("terminal_id", F.col("effective_from").alias("change_date"),
                          kind.alias("change_kind"), prev_city.alias("old_city"),
                          F.col("terminal_city").alias("new_city"))


def live_versions(history: DataFrame) -> DataFrame:
    """Versions of terminals that exist (tombstones removed)."""
    return history.where(~F.col("deleted_flg"))


def terminal_history_as_of(history: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each terminal's live version on ``as_of``."""
    d = F.lit(as_of)
    return (live_versions(history)
            .where((F.col("effective_from") <= d) & (d <= F.col("effective_to")))
            .select("terminal_id", *ATTRS, "effective_from"))


def attach_terminal_version(rows: DataFrame, history: DataFrame, terminal: str = "terminal",
                            ts: str = "transaction_date",
                            columns: tuple[str, ...] = ("terminal_type", "terminal_city"),
                            as_of=None, busy_terminals: DataFrame | None = None) -> DataFrame:
    """Point-in-time join: each row gets its terminal's version valid on its own day.

    A left join on the terminal id with the day inside the version's closed
    range; tombstones never match, and versions of one terminal never
    overlap, so each row matches at most once. ``busy_terminals`` (a column
    ``terminal``) names terminals with a large share of all operations, whose
    rows are then spread over many tasks; without it that is left to the skew
    handling of adaptive execution. ``as_of`` (a date column) replaces the
    row's own day as the lookup date.
    """
    versions = live_versions(history).select(
        F.col("terminal_id").alias("_tid"), *columns,
        F.col("effective_from").alias("version_from"), F.col("effective_to").alias("_vto"))
    day = F.to_date(F.col(ts)) if as_of is None else as_of
    valid = (F.col("version_from") <= day) & (day <= F.col("_vto"))
    if busy_terminals is None:
        return rows.join(versions, (F.col(terminal) == F.col("_tid")) & valid, "left").drop("_tid", "_vto")
    return join_spread(rows, versions.withColumnRenamed("_tid", terminal), [terminal], [ts], "left",
                       busy_terminals.toDF(terminal), also=valid).select(
        *rows.columns, *columns, "version_from")


def apply_snapshots(history: DataFrame, snapshots: DataFrame, last_applied: _dt.date,
                    sentinel: _dt.date = SENTINEL_DATE) -> DataFrame:
    """Apply snapshots dated after ``last_applied`` to an existing history.

    Equals rebuilding from every snapshot, but reads only each terminal's
    open version and the new snapshot rows: closed versions never change.
    Each open version enters as the state on ``last_applied`` (live, or
    absent when it is a tombstone); the new snapshots then open, close and
    tombstone versions exactly as in :func:`terminal_history_scd2`.
    """
    sentinel_lit = F.lit(sentinel)
    open_ = history.where(F.col("effective_to") == sentinel_lit)
    closed = history.where(F.col("effective_to") != sentinel_lit)
    new = snapshots.where(F.col("file_date") > F.lit(last_applied))
    state = open_.select(F.lit(last_applied).alias("file_date"), "terminal_id", *ATTRS,
                         (~F.col("deleted_flg")).alias("_present"), F.lit(True).alias("_init"))
    rows = state.unionByName(new.select("file_date", "terminal_id", *ATTRS,
                                        F.lit(True).alias("_present"),
                                        F.lit(False).alias("_init")))
    days = next_snapshot_dates(new.select("file_date").unionByName(
        new.sparkSession.range(1).select(F.lit(last_applied).alias("file_date"))))
    rows = rows.join(F.broadcast(days), "file_date")
    w = Window.partitionBy("terminal_id").orderBy("file_date")
    rows = rows.select(
        "*",
        F.lag("next_file_date").over(w).alias("_prev_next"),
        F.lag("_present").over(w).alias("_prev_present"),
        F.lead("file_date").over(w).alias("_next_present"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in ATTRS],
    )
    live_start = (~F.col("_init")
                  & (F.col("_prev_present").isNull() | ~F.col("_prev_present")
                     | (F.col("_prev_next") != F.col("file_date"))
                     | ~_same_attrs("", "_prev_")))
    gap_after = (F.col("_present") & F.col("next_file_date").isNotNull()
                 & (F.col("_next_present").isNull()
                    | (F.col("_next_present") != F.col("next_file_date"))))
    starts = rows.select(
        "terminal_id", *ATTRS,
        F.explode(F.array_compact(F.array(
            F.when(live_start, F.struct(F.col("file_date").alias("start"),
                                        F.lit(False).alias("deleted"))),
            F.when(gap_after, F.struct(F.col("next_file_date").alias("start"),
                                       F.lit(True).alias("deleted"))),
        ))).alias("v"))
    w2 = Window.partitionBy("terminal_id").orderBy("v.start")
    added = starts.select(
        "terminal_id", *ATTRS, F.col("v.start").alias("effective_from"),
        F.coalesce(F.date_sub(F.lead("v.start").over(w2), 1), sentinel_lit).alias("effective_to"),
        F.col("v.deleted").alias("deleted_flg"))
    first_new = added.groupBy("terminal_id").agg(F.min("effective_from").alias("_first"))
    reopened = (open_.join(first_new, "terminal_id", "left")
                .withColumn("effective_to", F.coalesce(F.date_sub("_first", 1), sentinel_lit))
                .drop("_first"))
    return closed.unionByName(reopened).unionByName(added)

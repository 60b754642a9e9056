"""The terminal history kept day by day equals a full rebuild."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import as_bag
from vigil.plans.versions import TerminalVersions
from vigil.plans.warehouse import Warehouse
from vigil.operators import history
from vigil.sources.tables import read_raw_tables


def bag(df):
    return as_bag(df.select(*history.HISTORY_COLUMNS).collect())


def test_equals_rebuild_in_any_order(spark, tmp_path):
    """Terminals made up to come, change, go and return, with a day that is late and one repeated."""
    days = {"2024-09-01": "a1 b1", "2024-09-02": "a1 b2 c1", "2024-09-04": "a2 c1", "2024-09-05": "a1 b2",
            "2024-09-06": "", "2024-09-07": "a1 b1 c1"}
    rows = [(d, t[0], t[1]) for d, terminals in days.items() for t in terminals.split()]
    staged = spark.createDataFrame(rows, "day string, terminal_id string, terminal_city string").select(
        F.to_date("day").alias("file_date"), "terminal_id", F.lit("ATM").alias("terminal_type"),
        "terminal_city", F.lit(None).cast("string").alias("terminal_address"))
    want = bag(history.terminal_history_scd2(staged))
    for order in (["2024-09-01", "2024-09-02", "2024-09-04", "2024-09-05", "2024-09-07"],
                  ["2024-09-02", "2024-09-05", "2024-09-04", "2024-09-07", "2024-09-01", "2024-09-05"]):
        versions = TerminalVersions(spark, str(tmp_path / str(len(order))))
        assert versions.read().isEmpty()
        for day in order:
            versions.apply(staged.where(F.col("file_date") == F.to_date(F.lit(day))))
        assert bag(versions.read()) == want


def test_new_day_leaves_earlier_folders_alone(spark, small_dir, tmp_path):
    snapshots = Warehouse(read_raw_tables(spark, small_dir)).staged_snapshots.where(
        "file_date < '2024-09-06'").cache()
    last = snapshots.agg(F.max("file_date")).first()[0]
    versions = TerminalVersions(spark, str(tmp_path))
    versions.apply(snapshots.where(F.col("file_date") < F.lit(last)))
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                     for kind in ("open", "closed") for d, _, names in os.walk(tmp_path / kind)
                     for f in names if not f.strip(".").startswith("_")}
    before = files()
    versions.apply(snapshots.where(F.col("file_date") == F.lit(last)))
    assert before.items() < files().items()
    assert bag(versions.read()) == bag(history.terminal_history_scd2(snapshots))

"""Laws of the daily job: repeatable runs, replay equivalence, resume, report ids."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil import jobs
from vigil.plans import daily
from vigil.plans.storage import Store
from vigil.session import scratch_dir
from vigil.sources.tables import read_raw_tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_tables(spark, small_dir)


def test_same_batch_date_twice_changes_nothing(spark, raw):
    root = scratch_dir(spark, "twice")
    day = dt.date(2024, 9, 10)
    first = bag(daily.daily_batch_run(spark, raw, root, day))
    store = Store(spark, root)
    tables = ["dwh_fact_transactions", "meta_load_files", "rep_fraud", "dwh_dim_terminals_hist",
              "dwh_fact_passport_blacklist", "dwh_dim_clients"]
    before = {t: bag(store.read(t).drop("load_dt") if t == "meta_load_files" else store.read(t))
              for t in tables}
    second = bag(daily.daily_batch_run(spark, raw, root, day))
    after = {t: bag(store.read(t).drop("load_dt") if t == "meta_load_files" else store.read(t))
             for t in tables}
    assert first == second
    assert before == after


def test_full_batch_equals_lazy_report(spark, raw, small_dir):
    root = scratch_dir(spark, "full")
    got = bag(daily.daily_batch_run(spark, raw, root))
    assert got == bag(jobs.fraud_report_rows(spark, small_dir))


def test_one_pass_backfill_equals_day_by_day_replay(spark, raw):
    days = daily.delivery_days(raw)
    chosen = days[:2] + days[20:21]
    replayed = bag(daily.replay_daily_runs(spark, raw, scratch_dir(spark, "replay"), chosen))
    root = scratch_dir(spark, "backfill")
    one_pass = bag(daily.backfill_daily_reports(spark, raw, root, chosen))
    assert replayed == one_pass


def test_backfill_last_day_equals_fraud_counts(spark, small_dir):
    per_day = jobs.backfill_daily_reports(spark, small_dir)
    last = per_day.agg(F.max("report_dt")).first()[0]
    got = {r.event_type: r.hits for r in per_day.where(F.col("report_dt") == last).collect()}
    counts = {r.event_type: r.hits for r in jobs.fraud_counts(spark, small_dir).collect()}
    counts.pop("total")
    assert got == counts


def test_report_ids_are_one_to_n_and_stable(spark, raw):
    root = scratch_dir(spark, "ids")
    store = Store(spark, root)
    from vigil.plans.storage import create_warehouse_tables
    create_warehouse_tables(spark, root)
    lazy = jobs.report_rows(jobs.Warehouse(raw))
    written = daily.write_report(store, lazy, dt.date(2024, 10, 31))
    first = bag(written.rows)
    ids = sorted(row[0] for row in first.elements())
    assert ids == list(range(1, len(ids) + 1))
    counted = Counter(row[written.rows.columns.index("event_type")] for row in first.elements())
    hits = {r.event_type: r.hits for r in written.hits.collect()}
    assert hits.pop("total") == len(ids)
    assert {rule: n for rule, n in hits.items() if n} == counted
    again = daily.write_report(store, lazy, dt.date(2024, 10, 31)).rows
    assert bag(again) == first
    later = daily.write_report(store, lazy, dt.date(2024, 11, 1)).rows
    assert min(r.id for r in later.collect()) == len(ids) + 1


def test_resume_reaches_the_uninterrupted_warehouse(spark, small_dir, raw):
    loaded = jobs.resume_after_stop(spark, small_dir)
    assert loaded.count() > 0
    fact = bag(jobs.load_fact_transactions(spark, small_dir))
    # The resumed warehouse is the newest folder made by the job.
    import glob
    import os
    root = max(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "resume-*")),
               key=os.path.getmtime)
    store = Store(spark, root)
    assert bag(store.read("dwh_fact_transactions")) == fact
    assert bag(store.read("dwh_dim_terminals_hist")) == bag(
        jobs.terminal_history_scd2(spark, small_dir))
    assert bag(store.read("dwh_fact_passport_blacklist")) == bag(
        jobs.load_fact_blacklist(spark, small_dir))
    assert bag(store.read("dwh_dim_accounts")) == bag(jobs.scd1_accounts(spark, small_dir))
    again = daily.resume_after_stop(spark, raw, root, store.read("meta_load_files"))
    assert again.count() == 0


def test_new_files_are_ingested_once(spark, small_dir, raw):
    rows = jobs.ingest_new_files(spark, small_dir).collect()
    ids = [r.id for r in rows]
    assert ids == list(range(119, 119 + len(ids)))
    assert all(r.backup_path == f"archive/{r.file_name}.backup" for r in rows)


def test_day_without_hits_replaces_its_earlier_report(spark, raw):
    store = Store(spark, scratch_dir(spark, "empty-report"))
    day, other = dt.date(2024, 9, 3), dt.date(2024, 9, 4)
    rows = spark.createDataFrame([(dt.datetime(2024, 9, 2), "1", "a", "2", "city_hop", day)],
                                 daily.report_from_store(store, day).schema)
    daily.write_report(store, rows, day)
    daily.write_report(store, rows.withColumn("report_dt", F.lit(other)), other)
    emptied = daily.write_report(store, rows.limit(0), day)
    assert emptied.rows.count() == 0
    assert {r.hits for r in emptied.hits.collect()} == {0}
    assert store.read("rep_fraud").count() == 1


def test_earlier_day_can_run_again_after_later_files(spark, raw):
    store = Store(spark, scratch_dir(spark, "again"))
    first, later = dt.date(2024, 9, 5), dt.date(2024, 9, 8)
    daily.daily_batch_run(spark, raw, store.root, first)
    tables = {"rep_fraud": "report_dt", "load_checks": "batch_date"}
    seen = {t: bag(store.read(t).where(F.col(c) == F.lit(first))) for t, c in tables.items()}
    daily.daily_batch_run(spark, raw, store.root, later)
    daily.daily_batch_run(spark, raw, store.root, first)
    assert seen == {t: bag(store.read(t).where(F.col(c) == F.lit(first))) for t, c in tables.items()}


def test_load_counts_account_for_every_row(spark, small_dir, raw):
    rows = jobs.fact_load_counts(spark, small_dir).collect()
    assert all(r.rows_skipped >= 0 for r in rows)
    total = lambda feed: sum(r.rows_inserted for r in rows if r.file_name.startswith(feed))
    assert total("transactions") == jobs.load_fact_transactions(spark, small_dir).count()
    assert total("passport") == jobs.load_fact_blacklist(spark, small_dir).count()


def test_backfilled_reports_have_consecutive_ids(spark, raw):
    root = scratch_dir(spark, "backfill-ids")
    days = daily.delivery_days(raw)
    daily.backfill_daily_reports(spark, raw, root, days)
    store = Store(spark, root)
    last, rows = 0, store.read("rep_fraud").select("report_dt", "id").collect()
    for day in days:
        ids = sorted(r.id for r in rows if r.report_dt == day)
        assert ids == list(range(last + 1, last + len(ids) + 1)), day
        last += len(ids)
    # Running a day again replaces its rows under the same ids and leaves the others alone.
    daily.write_report(store, daily.report_from_store(store, days[9]), days[9])
    assert sorted(r.id for r in store.read("rep_fraud").select("id").collect()) == list(range(1, last + 1))

"""The daily batch: stage delivered files, load the warehouse, write the report.

Steps of one run for a batch date ``D`` (each is one or two Spark jobs):

1. Create the warehouse tables if they do not exist.
2. Pick the delivered files dated on or before ``D`` that the ledger does
   not mark as processed; a file whose name carries no date or no known feed
   fails alone and the others still load.
3. Check the inputs (key, required-value, length, amount rules) and keep the
   counts with each file.
4. Stage the files' rows, one partition per file date (rerunning a day
   rewrites the same partitions); unloadable transaction rows go to
   quarantine with their reason.
5. Copy the source tables into staging and refresh the three current-state
   dimensions; rebuild the terminal history from every staged snapshot.
6. Load the facts: transactions first delivered by these files and new
   passport listings.
7. Run the four coded rules over the whole warehouse and replace the
   report partition of ``D``; ids continue after the other days' ids.
8. Append one ledger row per file, last.

A failure stops the run before the later steps, so no report is written
over a half-loaded warehouse, and every step can simply be repeated.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vigil import config
from vigil.functions import feed_from_name, file_date_from_name
from vigil.operators import dimensions, facts, history, quality, report, rules, staging
from vigil.operators.history import attach_terminal_version
from vigil.operators.owners import card_owners
from vigil.operators.skew import most_frequent
from vigil.operators.temporal import (
    CLOSE_BUCKET_MINUTES, MICROS_PER_MINUTE, city_hop_partners, close_rows, falling_amount_streak,
    mark_close)
from vigil.functions import epoch_micros
from vigil.plans.fact_ids import FactIds, fact_ids
from vigil.plans.storage import Store, create_warehouse_tables
from vigil.session import stored
from vigil.sources.tables import RawTables

# What makes two report rows of one day the same.
REPORT_ROW = ("event_dt", "passport", "fio", "phone", "event_type")
LEDGER_COLUMNS = ("id", "file_name", "file_date", "load_dt", "processed_flg", "backup_path")


def _together(*steps) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


# Files and the ledger

def discover_daily_files(raw: RawTables) -> DataFrame:
    """Every delivered file of the three feeds with its date, row count and day number.

    ``day_index`` numbers a feed's files 1, 2, ... in file-date order (names
    in ``DDMMYYYY`` form do not sort by date). The ordering runs over one row
    per file.
    """
    parts = [df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
             for df in raw.feeds().values()]
    files = parts[0]
    for part in parts[1:]:
        files = files.unionByName(part)
    files = files.groupBy("file_name").agg(F.sum("rows").alias("rows"))
    files = files.select(feed_from_name("file_name").alias("feed"), "file_name",
                         file_date_from_name("file_name").alias("file_date"),
                         F.col("rows").cast("bigint"))
    order = Window.partitionBy("feed").orderBy(F.col("file_date").asc_nulls_last(), "file_name")
    return files.withColumn("day_index", F.row_number().over(order))


def processed_files(ledger: DataFrame) -> DataFrame:
    """Names of files the ledger records as successfully loaded."""
    return ledger.where(F.col("processed_flg") == F.lit(True)).select("file_name").distinct()


def new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Delivered files the ledger does not mark as processed."""
    return files.join(processed_files(ledger), "file_name", "left_anti")


def delivered_by(files: DataFrame, day: _dt.date) -> DataFrame:
    """Files dated on or before ``day``, and those without a date, which the ledger records."""
    return files.where(F.col("file_date").isNull() | (F.col("file_date") <= F.lit(day)))


def ledger_rows(loaded: DataFrame, previous_max_id: int, load_dt: _dt.datetime) -> DataFrame:
    """Ledger rows for a run's files, ids continuing after ``previous_max_id``.

    Ids follow file date, then name by code point. A file that could not be
    loaded gets ``processed_flg`` false and no backup path. ``loaded`` has
    one row per file, so its ordering is small.
    """
    order = Window.orderBy(F.col("file_date").asc_nulls_last(), "file_name")
    ok = F.col("_ok")
    return loaded.select(
        (F.lit(previous_max_id) + F.row_number().over(order)).cast("bigint").alias("id"),
        "file_name", "file_date",
        F.lit(load_dt).cast("timestamp_ntz").alias("load_dt"),
        ok.alias("processed_flg"),
        F.when(ok, F.concat(F.lit("archive/"), F.col("file_name"), F.lit(".backup")))
        .alias("backup_path"))


def materialize_file_list(files: DataFrame) -> DataFrame:
    """Pin a list of files (one row per delivered file) so later ledger writes cannot change it.

    The list is bounded by the calendar (a few files per day), so it is read
    back and rebuilt as a local relation.
    """
    return files.sparkSession.createDataFrame(files.collect(), files.schema)


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id").alias("m")).first()["m"]
    return int(value or 0)


# Loading

def _rows_of(df: DataFrame, files: DataFrame) -> DataFrame:
    # The file list has one row per delivered file, a size bounded by the
    # calendar, so it is broadcast to filter the feed rows without a shuffle.
    return df.join(F.broadcast(files.select("file_name")), "file_name", "left_semi")


def load_files(store: Store, raw: RawTables, files: DataFrame,
               load_dt: _dt.datetime | None = None, record: bool = True) -> DataFrame:
    """Load the given delivered files into the warehouse; return their ledger rows.

    ``files`` has ``file_name``, ``feed`` and ``file_date`` (as from
    :func:`discover_daily_files`). Loading several files at once gives the
    same warehouse as loading them one day after another in date order.
    With ``record=False`` no ledger rows are appended (the files are already
    recorded, as when a stopped warehouse is rebuilt). A file without a date
    or feed in its name is recorded as not processed while the others load.
    """
    spark = store.spark
    load_dt = load_dt or _dt.datetime.now().replace(microsecond=0)
    files = materialize_file_list(files.select("file_name", "feed", "file_date").withColumn(
        "_ok", F.col("feed").isNotNull() & F.col("file_date").isNotNull()))
    good = files.where("_ok")

    # Checks before anything is written, kept with each file's day.
    keep_checks(store, raw, good)

    # Snapshots already applied, to decide between applying and rebuilding.
    applied_until = store.read("stg_terminals").agg(F.max("file_date").alias("m")).first()["m"]
    first_new_snapshot = (good.where(F.col("feed") == F.lit("terminals"))
                          .agg(F.min("file_date").alias("m")).first()["m"])

    # Staging, one partition per file date.
    tx_rows = _rows_of(raw.card_transactions, good)
    loaded = {(r["feed"], str(r["file_date"])) for r in good.collect()}
    due = lambda feed: lambda day: (feed, day) in loaded
    _together(
        lambda: store.overwrite_partitions(
            "quarantine_transactions",
            staging.quarantine_bad_transactions(tx_rows).withColumn(
                "file_date", file_date_from_name("file_name")), due("transactions")),
        lambda: store.overwrite_partitions("stg_transactions",
                                           staging.ingest_transaction_files(tx_rows), due("transactions")),
        lambda: store.overwrite_partitions("stg_terminals", staging.ingest_terminal_snapshots(
            _rows_of(raw.terminal_snapshots, good)), due("terminals")),
        lambda: store.overwrite_partitions("stg_passport_blacklist", staging.ingest_blacklist_files(
            _rows_of(raw.passport_blacklist, good)), due("passport_blacklist")),
    )

    # Source copies, current-state dimensions, terminal history and facts.
    earliest = (good.where(F.col("feed") == F.lit("transactions"))
                .agg(F.min("file_date").alias("m")).first()["m"])
    steps = [lambda: refresh_dimensions(store, raw),
             lambda: refresh_terminal_history(store, applied_until, first_new_snapshot),
             lambda: load_blacklist_fact(
                 store, good.where(F.col("feed") == F.lit("passport_blacklist")))]
    if earliest is not None:
        steps.append(lambda: load_transaction_fact(store, earliest))
    _together(*steps)
    return _record(store, files, load_dt, record)


def _record(store: Store, files: DataFrame, load_dt: _dt.datetime, record: bool) -> DataFrame:
    """Ledger rows for the files, appended after their data when ``record``.

    A file that fails again has its row already and gets no second one.
    """
    ledger = store.read("meta_load_files")
    known = materialize_file_list(ledger.join(
        F.broadcast(files.where(~F.col("_ok"))), "file_name", "left_semi").select("file_name"))
    rows = materialize_file_list(
        ledger_rows(files.join(known, "file_name", "left_anti"), _max_id(ledger), load_dt))
    if record:
        store.append("meta_load_files", rows)
    return rows


def keep_checks(store: Store, raw: RawTables, files: DataFrame) -> None:
    """Check the rows of ``files`` and the source tables; keep the counts per file and file date.

    Checking a file again replaces its counts. The source tables are copied whole
    by every load, so each of the files' dates gets their counts. A file has one row
    per broken rule at most, so the counts are small enough to merge locally.
    """
    dates = [r["file_date"] for r in files.select("file_date").distinct().collect()]
    if not dates:
        return
    found = quality.check_constraints({
        "card_transactions": _rows_of(raw.card_transactions, files),
        "terminal_snapshots": _rows_of(raw.terminal_snapshots, files),
        "passport_blacklist": _rows_of(raw.passport_blacklist, files),
        "bank_cards": raw.bank_cards, "bank_accounts": raw.bank_accounts,
        "account_holders": raw.account_holders,
    }, per_file=True)
    own_date = F.when(F.col("file_name").isNull(), F.array(*[F.lit(d) for d in dates])).otherwise(
        F.array(file_date_from_name("file_name")))
    found = found.withColumn("batch_date", F.explode(own_date))
    others = (store.read("load_checks").where(F.col("batch_date").isin(dates) & F.col("file_name").isNotNull())
              .join(F.broadcast(files.select("file_name")), "file_name", "left_anti"))
    covered = {d.isoformat() for d in dates}
    store.overwrite_partitions("load_checks", materialize_file_list(found.unionByName(others)),
                               replaces=covered.__contains__)


def load_check_history(store: Store) -> DataFrame:
    """Violations kept with the loads: one row per file date, table, rule and column."""
    return (store.read("load_checks").groupBy("batch_date", "table_name", "rule", "column_name")
            .agg(F.sum("violations").alias("violations")))


def refresh_dimensions(store: Store, raw: RawTables) -> None:
    """Copy the source tables whole into staging and rebuild the SCD1 dimensions."""
    _together(lambda: store.replace("stg_clients", raw.account_holders),
              lambda: store.replace("stg_cards", raw.bank_cards),
              lambda: store.replace("stg_accounts", raw.bank_accounts))
    _together(
        lambda: store.replace("dwh_dim_clients",
                              dimensions.scd1_account_holders(store.read("stg_clients"))),
        lambda: store.replace("dwh_dim_cards", dimensions.scd1_cards(store.read("stg_cards"))),
        lambda: store.replace("dwh_dim_accounts",
                              dimensions.scd1_accounts(store.read("stg_accounts"))))


def refresh_terminal_history(store: Store, applied_until: _dt.date | None,
                             first_new: _dt.date | None) -> None:
    """Bring the terminal history up to every staged snapshot.

    Snapshots arriving after the last applied one (the daily case) are
    applied to the open versions only; a late snapshot older than that, or
    a first load, rebuilds the history from every staged snapshot.
    """
    if first_new is None and applied_until is not None:
        return
    snapshots = store.read("stg_terminals")
    if applied_until is not None and first_new is not None and first_new > applied_until:
        rows = history.apply_snapshots(store.read("dwh_dim_terminals_hist"), snapshots,
                                       applied_until)
    else:
        rows = history.terminal_history_scd2(snapshots)
    store.replace("dwh_dim_terminals_hist", rows)


def load_transaction_fact(store: Store, earliest: _dt.date) -> None:
    """Write the fact partitions that files dated ``earliest`` or later can change.

    A transaction belongs to the partition of the file that first delivered
    it. Files arrive in date order, so normally only the new day's partition
    is written: its ids minus every id already first delivered earlier.
    When an older file arrives late (a resumed run), the partitions from its
    date on are rebuilt from staging, which gives the same fact as loading
    every file in date order.
    """
    known = fact_ids(store)
    store.overwrite_partitions("dwh_fact_transactions", new_transactions(store, known, earliest),
                               replaces=lambda day: day >= earliest.isoformat())
    known.keep(store.read("dwh_fact_transactions"), earliest)


def new_transactions(store: Store, known: FactIds, earliest: _dt.date) -> DataFrame:
    """Staged rows of files dated ``earliest`` or later whose ids no earlier file delivered.

    Only these rows are shuffled; the ids of the history are read where they lie.
    """
    staged = store.read("stg_transactions").where(F.col("file_date") >= F.lit(earliest))
    return known.unseen(facts.first_delivery(known.spread(staged)), earliest)


def load_blacklist_fact(store: Store, files: DataFrame) -> None:
    """Merge the new listings into the blacklist fact (one row per passport and date).

    The fact holds one row per listing, far fewer rows than the staged files
    (each repeats every earlier listing), so it is rebuilt from itself plus
    the new files and written as a new version; a pair keeps the earliest
    file date that listed it.
    """
    new_rows = store.read("stg_passport_blacklist").join(
        F.broadcast(files.select("file_date").distinct()), "file_date", "left_semi")
    current = store.read("dwh_fact_passport_blacklist")
    merged = (current.select("passport", "date", "effective_from")
              .unionByName(new_rows.select("passport", "date",
                                           F.col("file_date").alias("effective_from")))
              .groupBy("passport", "date").agg(F.min("effective_from").alias("effective_from"))
              .select("date", "passport", "effective_from",
                      F.lit(config.SENTINEL_DATE).alias("effective_to")))
    store.replace("dwh_fact_passport_blacklist", merged)


# Report

def report_from_store(store: Store, report_dt: _dt.date) -> DataFrame:
    """The four coded rules over the stored warehouse as it was on the report date.

    Rows first delivered later are left out, so a day can be run again after
    later files were loaded and gives the same report.
    """
    fact = store.read("dwh_fact_transactions").where(F.col("create_dt") <= F.lit(report_dt))
    listings = store.read("dwh_fact_passport_blacklist").where(
        F.col("effective_from") <= F.lit(report_dt))
    accounts = store.read("dwh_dim_accounts")
    own = card_owners(store.read("dwh_dim_cards"), accounts, store.read("dwh_dim_clients"))
    hist = store.read("dwh_dim_terminals_hist")
    marked = stored(mark_close(fact.select(*rules.LOOK_BACK_COLUMNS)), "operations")
    return report.fraud_report(rules.daily_rules(
        marked, own, listings, accounts, hist, report_dt, most_frequent(marked, ["card_num"])))


class WrittenReport(NamedTuple):
    """A day's report as stored: its rows with ids, and the hits per rule with their total."""

    rows: DataFrame
    hits: DataFrame


def write_report(store: Store, rows: DataFrame, report_dt: _dt.date) -> WrittenReport:
    """Replace the report partition of ``report_dt``; return it as stored, with hits per rule.

    A rerun that gives as many rows as before keeps the day's ids; otherwise
    the ids continue after the largest one of every other day.
    """
    stored_rows = store.read("rep_fraud")
    before = stored_rows.where(F.col("report_dt") == F.lit(report_dt)).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).first()
    rows = stored(rows.withColumn("report_dt", F.lit(report_dt)), "report")
    if before["n"] and rows.count() == before["n"]:
        last = before["first"] - 1
    else:
        last = _max_id(stored_rows.where(F.col("report_dt") != F.lit(report_dt)))
    store.overwrite_partitions("rep_fraud", report.assign_report_ids(rows, last),
                               replaces=lambda day: day == report_dt.isoformat())
    written = report_partition(store, report_dt)
    return WrittenReport(written, report.fraud_counts(written))


def report_partition(store: Store, report_dt: _dt.date) -> DataFrame:
    """The stored report rows of one report date, with ids."""
    return store.read("rep_fraud").where(F.col("report_dt") == F.lit(report_dt))


# Jobs

def daily_batch_run(spark: SparkSession, raw: RawTables, root: str,
                    batch_date: _dt.date = config.DEFAULT_REPORT_DT,
                    load_dt: _dt.datetime | None = None) -> DataFrame:
    """Run the daily job for ``batch_date`` on the warehouse under ``root``.

    Returns the report rows written for ``batch_date`` (without ids).
    """
    store = Store(spark, root)
    create_warehouse_tables(spark, root)
    files = delivered_by(discover_daily_files(raw), batch_date)
    todo = materialize_file_list(new_files(files, store.read("meta_load_files")))
    load_files(store, raw, todo, load_dt)
    written = write_report(store, report_from_store(store, batch_date), batch_date)
    return written.rows.select(*rules.REPORT_COLUMNS)


def delivery_days(raw: RawTables) -> list[_dt.date]:
    """Dates of the transaction files, ascending (one per delivery day)."""
    days = (discover_daily_files(raw).where(F.col("feed") == F.lit("transactions"))
            .where(F.col("file_date").isNotNull()).select("file_date").distinct())
    return sorted(r["file_date"] for r in days.collect())


def _hits_per_day(spark: SparkSession, store: Store, days: list[_dt.date]) -> DataFrame:
    stored = store.read("rep_fraud").where(F.col("report_dt").isin(days))
    counts = stored.groupBy("report_dt", "event_type").agg(F.count(F.lit(1)).alias("hits"))
    grid = spark.createDataFrame([(d,) for d in days], "report_dt date").select(
        "report_dt", F.explode(F.array(*[F.lit(r) for r in config.REPORT_RULES])).alias("event_type"))
    return (grid.join(counts, ["report_dt", "event_type"], "left")
            .select("report_dt", "event_type",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def replay_daily_runs(spark: SparkSession, raw: RawTables, root: str,
                      days: list[_dt.date] | None = None) -> DataFrame:
    """Run the daily job once per delivery day, in date order, on one warehouse.

    Each run carries the warehouse of the day before. Returns hits per
    (report_dt, rule) for every replayed day, zero counts included. This is
    the literal replay; :func:`backfill_daily_reports` gives the same
    reports in one pass.
    """
    days = delivery_days(raw) if days is None else sorted(days)
    store = Store(spark, root)
    for day in days:
        daily_batch_run(spark, raw, root, day)
    return _hits_per_day(spark, store, days)


def first_listing_hits(fact: DataFrame, owners: DataFrame, listings: DataFrame) -> DataFrame:
    """Blacklist report rows with ``_since``, the first day whose warehouse state holds them.

    A row needs its transaction loaded (``create_dt``) and a listing of the
    owner's passport dated on or before the operation's day loaded
    (``effective_from``); the earliest such pair of load dates decides.
    A passport has a handful of listings, so the join per passport is small.
    """
    hits = (fact.select("card_num", "transaction_date", "create_dt")
            .join(owners.where(F.col("passport_num").isNotNull())
                  .select("card_num", "passport_num", "fio", "phone"), "card_num")
            .join(listings.select("passport", "date", "effective_from"),
                  F.col("passport_num") == F.col("passport"))
            .where(F.col("date") <= F.to_date("transaction_date")))
    return (hits.groupBy(F.col("transaction_date").alias("event_dt"),
                         F.col("passport_num").alias("passport"), "fio", "phone")
            .agg(F.min(F.greatest("create_dt", "effective_from")).alias("_since"))
            .select("event_dt", "passport", "fio", "phone",
                    F.lit(config.BLACKLISTED_PASSPORT).alias("event_type"), "_since"))


def unsettled_copies(near: DataFrame, days: list[_dt.date], settles) -> tuple[DataFrame, DataFrame]:
    """Per-day copies of the rows whose look-back results can still change.

    ``near`` comes from :func:`vigil.operators.temporal.close_rows`, cut into (card, time bucket) groups
    with a look-back halo. A group *settles* on the largest ``settles`` of
    its rows (the load date, and for location rules the operation's day):
    from that day on its results equal those over the fully loaded fact. Only
    the days before that, and only from each row's own load date, are
    evaluated separately; late rows arrive within days, so this is a short
    span instead of every day since the operation.

    Returns the per-day copies (with ``report_dt``) and the settle day of
    each group.
    """
    settle = near.groupBy("card_num", "_bucket").agg(F.max(settles).alias("_settled"))
    calendar = F.array(*[F.lit(d) for d in days])
    unsettled = near.join(settle, ["card_num", "_bucket"]).select(
        "*", F.explode(F.filter(calendar, lambda d: (d >= F.col("create_dt"))
                                & (d < F.col("_settled")))).alias("report_dt"))
    return unsettled.drop("_settled"), settle


def _settled_since(hits: DataFrame, settle: DataFrame) -> DataFrame:
    bucket = F.floor(epoch_micros("transaction_date") / F.lit(CLOSE_BUCKET_MINUTES * MICROS_PER_MINUTE))
    return (hits.withColumn("_bucket", bucket).join(settle, ["card_num", "_bucket"])
            .withColumnRenamed("_settled", "_since").drop("_bucket"))


def once_a_day(early: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same states with each row at most once in every day's report.

    Rows are grouped with the single days that hold them, never more than there
    are delivery days.
    """
    none = F.lit(None).cast("date")
    held = stored(
        early.select(*REPORT_ROW, "report_dt", none.alias("_since"))
        .unionByName(later.select(*REPORT_ROW, none.alias("report_dt"), "_since"))
        .groupBy(*REPORT_ROW).agg(F.collect_set("report_dt").alias("_days"), F.min("_since").alias("_since")),
        "held")
    single = F.filter("_days", lambda d: F.col("_since").isNull() | (d < F.col("_since")))
    return (held.select(*REPORT_ROW, F.explode(single).alias("report_dt")),
            held.where(F.col("_since").isNotNull()).select(*REPORT_ROW, "_since"))


def amount_guess_states(near: DataFrame, own: DataFrame, days: list[_dt.date],
                        minutes: int = 20) -> tuple[DataFrame, DataFrame]:
    """Amount-guess report rows while late rows still arrive, and once settled.

    The first hold for their ``report_dt`` alone, the second from ``_since`` on. A
    row can be in both, when one client has two such hits at one instant.
    """
    copies, settle = unsettled_copies(near, days, F.col("create_dt"))
    early = falling_amount_streak(copies, 1, minutes, keys=("report_dt",), bucketed=True)
    early = rules.to_report_rows(early, own, config.AMOUNT_GUESS, days[-1], snapshot="report_dt")
    settled = _settled_since(falling_amount_streak(near, 1, minutes, bucketed=True), settle)
    later = rules.to_report_rows(settled, own, config.AMOUNT_GUESS, days[-1],
                                 snapshot="_since").withColumnRenamed("report_dt", "_since")
    return early, later


def city_hop_states(near: DataFrame, own: DataFrame, hist: DataFrame, days: list[_dt.date],
                    minutes: int = 60) -> tuple[DataFrame, DataFrame]:
    """City-hop report rows (one per pair) while late rows still arrive, and once settled.

    A day's state sees a row's terminal as of the row's day, or as of the
    state's day when the row is dated later, so a group settles once the
    state's day also reaches every row's own day. Both parts are as in
    :func:`amount_guess_states`; together they count each pair once a day.
    """
    settles = F.greatest(F.col("create_dt"), F.to_date("transaction_date"))
    copies, settle = unsettled_copies(near, days, settles)
    as_of = F.least(F.to_date("transaction_date"), F.col("report_dt"))
    located = attach_terminal_version(copies, hist, columns=("terminal_city",), as_of=as_of)
    early = city_hop_partners(located, minutes, keys=("report_dt",), bucketed=True)
    located_full = attach_terminal_version(near, hist, columns=("terminal_city",))
    settled = _settled_since(city_hop_partners(located_full, minutes, bucketed=True), settle)

    def rows(hits: DataFrame, state: str) -> DataFrame:
        pairs = hits.where(F.col("partners") > 0).withColumn(
            "_pair", F.explode(F.sequence(F.lit(1), F.col("partners"))))
        return rules.to_report_rows(pairs, own, config.CITY_HOP, days[-1], distinct=False,
                                    snapshot=state)

    return rows(early, "report_dt"), rows(settled, "_since").withColumnRenamed("report_dt", "_since")


def first_contract_hits(fact: DataFrame, own: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contract report rows with ``_since``, the first day whose warehouse state holds them."""
    hits = rules.fraud_invalid_contract(
        fact.withColumnRenamed("create_dt", "report_dt"), own, accounts, snapshot="report_dt")
    return hits.groupBy(*[c for c in hits.columns if c != "report_dt"]).agg(
        F.min("report_dt").alias("_since"))


def write_reports(store: Store, single: DataFrame, lasting: DataFrame, days: list[_dt.date]) -> None:
    """Replace the report partitions of ``days``, ascending; ids continue from day to day.

    ``single`` rows are in the report of their ``report_dt`` alone, ``lasting`` ones in
    every report from ``_since`` on. Both are sorted and numbered once, by that day
    first, so the rows of any day's report carry consecutive numbers and its ids are
    these numbers moved by a constant. A row that stays for many days is repeated only
    in the partitions themselves, where rows of one client lie together and pack well.
    """
    def numbered(rows: DataFrame, day: str) -> tuple[DataFrame, dict[_dt.date, int]]:
        rows = stored(report.assign_report_ids(
            rows.where(F.col(day).isNotNull()).select(day, "passport", "fio", "phone", "event_type", "event_dt")),
            "numbered")
        return rows, {r[day]: r["count"] for r in rows.groupBy(day).count().collect()}

    (single, per_day), (lasting, begun) = numbered(single, "report_dt"), numbered(lasting, "_since")
    columns = [c for c in store.schema("rep_fraud").fieldNames() if c not in ("id", "report_dt")]
    last = _max_id(store.read("rep_fraud").where(~F.col("report_dt").isin(days)))
    steps = []
    for day in days:
        held = sum(n for since, n in begun.items() if since <= day)
        own = last + held - sum(n for other, n in per_day.items() if other < day)
        rows = lasting.where(F.col("_since") <= F.lit(day)).select(
            (F.col("id") + F.lit(last)).alias("id"), *columns).unionByName(
            single.where(F.col("report_dt") == F.lit(day)).select((F.col("id") + F.lit(own)).alias("id"), *columns))
        steps.append((day, rows))
        last += held + per_day.get(day, 0)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda step: store.replace_partition("rep_fraud", step[0].isoformat(), step[1]), steps))


def backfill_daily_reports(spark: SparkSession, raw: RawTables, root: str,
                           days: list[_dt.date] | None = None) -> DataFrame:
    """Every delivery day's report, as the daily job run day after day would write it.

    The warehouse left by day D's run is the fully loaded warehouse cut at
    D: transactions first delivered by D (``create_dt``), listings first
    delivered by D (``effective_from``), the same dimensions, and the
    terminal history as built from the snapshots up to D (whose version on a
    day up to D is the full history's version). So all files up to the last
    day are loaded once, the four rules run once and find each report row with
    the days whose state holds it, and every day's report partition is
    written from these. Returns hits per (report_dt, rule), zero counts included.
    """
    days = delivery_days(raw) if days is None else sorted(days)
    if not days:
        return spark.createDataFrame([], "report_dt date, event_type string, hits bigint")
    store = Store(spark, root)
    create_warehouse_tables(spark, root)
    files = delivered_by(discover_daily_files(raw), days[-1])
    load_files(store, raw, materialize_file_list(new_files(files, store.read("meta_load_files"))))
    full_fact = store.read("dwh_fact_transactions")
    accounts = store.read("dwh_dim_accounts")
    own = card_owners(store.read("dwh_dim_cards"), accounts, store.read("dwh_dim_clients"))
    hist = store.read("dwh_dim_terminals_hist")
    # Blacklist and contract hits never go away as days pass: each report row
    # is found once with the first day whose state holds it.
    listed = first_listing_hits(full_fact, own, store.read("dwh_fact_passport_blacklist"))
    contract = first_contract_hits(full_fact, own, accounts)
    # City hops and amount guesses can change when a late row arrives, but
    # only until the last late row of their look-back reach is loaded.
    near = close_rows(stored(mark_close(
        full_fact.select(*rules.LOOK_BACK_COLUMNS, "create_dt")).where("_close"), "close"))
    hops, settled_hops = city_hop_states(near, own, hist, days)
    guesses, settled_guesses = once_a_day(*amount_guess_states(near, own, days))
    # Each rule's rows are stored on their own, so no single job holds the sorts
    # of every rule at once.
    single = [stored(hops.select(*REPORT_ROW, "report_dt"), "hits"), guesses]
    lasting = [stored(rows.select(*REPORT_ROW, "_since"), "hits") for rows in (listed, contract, settled_hops)]
    write_reports(store, report.fraud_report(single), report.fraud_report([*lasting, settled_guesses]), days)
    return _hits_per_day(spark, store, days)


def resume_after_stop(spark: SparkSession, raw: RawTables, root: str,
                      ledger: DataFrame, batch_date: _dt.date | None = None) -> DataFrame:
    """Load, in date order, every delivered file ``ledger`` does not mark as processed.

    ``root`` holds the warehouse of the stopped runs. Returns one row per
    file loaded now: file_name, feed, file_date and rows_read.
    """
    store = Store(spark, root)
    create_warehouse_tables(spark, root)
    files = discover_daily_files(raw)
    if batch_date is not None:
        files = delivered_by(files, batch_date)
    todo = materialize_file_list(new_files(files, ledger))
    loaded = load_files(store, raw, todo)
    out = (todo.join(loaded.where("processed_flg").select("file_name"), "file_name", "left_semi")
           .select("file_name", "feed", "file_date", F.col("rows").alias("rows_read")))
    return out

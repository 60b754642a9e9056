"""Ready-to-run jobs: each reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
raw inputs as ``<name>.parquet`` (see ``vigil.sources.tables``). Parameters
such as the report date keep their defaults; call the operators directly to
vary them. Jobs that write tables put them in a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil import config, schemas
from vigil.operators import (
    analytics, anomaly, approx, compromise, evidence, facts, history, identity, owners, quality, report,
    rules, staging)
from vigil.operators.temporal import mark_close
from vigil.plans import changes, daily
from vigil.plans.storage import Store, create_warehouse_tables
from vigil.plans.versions import TerminalVersions
from vigil.plans.warehouse import Warehouse
from vigil.session import scratch_dir, stored
from vigil.sources.tables import read_raw_tables


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The lazily derived warehouse over the raw tables in ``tables_dir``."""
    return Warehouse(read_raw_tables(spark, tables_dir))


# Staging and loads

def ingest_transaction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked transaction rows ready for the fact load."""
    return warehouse(spark, tables_dir).staged_transactions


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows the fact cannot take, with the reason."""
    return warehouse(spark, tables_dir).quarantined_transactions


def ingest_terminal_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per terminal and snapshot file."""
    return warehouse(spark, tables_dir).staged_snapshots


def ingest_blacklist_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passport listing rows."""
    return warehouse(spark, tables_dir).staged_blacklist


def scd1_account_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state client dimension."""
    return warehouse(spark, tables_dir).dim_clients


def scd1_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state card dimension."""
    return warehouse(spark, tables_dir).dim_cards


def scd1_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state account dimension."""
    return warehouse(spark, tables_dir).dim_accounts


def terminal_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned terminal dimension from every snapshot."""
    return warehouse(spark, tables_dir).terminal_history


def terminal_history_incremental(spark: SparkSession, tables_dir: str,
                                 day: _dt.date | None = None) -> DataFrame:
    """The stored terminal history after one more snapshot, that of ``day`` (by default the last)."""
    snapshots = warehouse(spark, tables_dir).staged_snapshots
    if day is None:
        day = snapshots.agg(F.max("file_date")).first()[0]
    versions = TerminalVersions(spark, scratch_dir(spark, "terminal-history"))
    versions.apply(snapshots.where(F.col("file_date") < F.lit(day)))
    versions.apply(snapshots.where(F.col("file_date") == F.lit(day)))
    return versions.read()


def terminal_history_open_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal dimension that only ever opens versions."""
    return history.terminal_history_open_only(warehouse(spark, tables_dir).staged_snapshots)


def terminal_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, deleted and returned terminals per snapshot day."""
    return history.terminal_change_events(warehouse(spark, tables_dir).terminal_history)


def terminal_history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terminal registry as it stood on the default as-of date."""
    return history.terminal_history_as_of(warehouse(spark, tables_dir).terminal_history,
                                          config.DEFAULT_AS_OF)


def load_fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction fact loaded from every delivered file."""
    return warehouse(spark, tables_dir).fact_transactions


def load_fact_blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blacklist fact loaded from every delivered file."""
    return warehouse(spark, tables_dir).fact_blacklist


def fact_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every row of each transaction and blacklist file."""
    raw, wh = read_raw_tables(spark, tables_dir), warehouse(spark, tables_dir)
    listings = raw.passport_blacklist
    unusable = listings.where(F.col("date").isNull() | F.col("passport").isNull())
    return facts.load_counts(
        raw.card_transactions, wh.quarantined_transactions, wh.fact_transactions, "create_dt"
    ).unionByName(facts.load_counts(listings, unusable, wh.fact_blacklist, "effective_from"))


def card_owner_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card with its account and client, flagging broken chains."""
    wh = warehouse(spark, tables_dir)
    return owners.card_owner_resolution(wh.dim_cards, wh.dim_accounts, wh.dim_clients)


def transactions_with_terminal_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact transaction with the terminal version valid on its day."""
    wh = warehouse(spark, tables_dir)
    fact = wh.fact_transactions.select("transaction_id", "transaction_date", "terminal")
    return history.attach_terminal_version(fact, wh.terminal_history, busy_terminals=wh.busy_terminals)


# Fraud rules

def fraud_blacklisted_passport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations made after the owner's passport was blacklisted."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_blacklisted_passport(wh.fact_transactions, wh.owners, wh.fact_blacklist,
                                            busy_cards=wh.busy_cards)


def fraud_invalid_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations by clients holding an ended or open-ended contract."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_invalid_contract(wh.fact_transactions, wh.owners, wh.dim_accounts,
                                        busy_cards=wh.busy_cards)


def fraud_invalid_contract_account_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations on a card whose own contract ended or has no end date."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_invalid_contract(wh.fact_transactions, wh.owners, wh.dim_accounts,
                                        scope="account", busy_cards=wh.busy_cards)


def fraud_city_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations in another city within an hour of an earlier one, once per pair."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_city_hop(wh.fact_transactions, wh.owners, wh.terminal_history,
                                busy_terminals=wh.busy_terminals)


def fraud_city_hop_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations in another city within an hour of an earlier one, distinct rows."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_city_hop(wh.fact_transactions, wh.owners, wh.terminal_history,
                                dedupe=True, busy_terminals=wh.busy_terminals)


def fraud_amount_guess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes right after a larger failed attempt within 20 minutes."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_amount_guess(wh.fact_transactions, wh.owners)


def fraud_expired_passport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations after the owner's passport expired."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_expired_passport(wh.fact_transactions, wh.owners,
                                        busy_cards=wh.busy_cards)


def fraud_amount_guess_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successes after three failures with falling amounts within 20 minutes."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_amount_guess_chain(wh.fact_transactions, wh.owners)


def fraud_card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations making more than three on the card within 20 minutes."""
    wh = warehouse(spark, tables_dir)
    return rules.fraud_card_velocity(wh.fact_transactions, wh.owners)


def _operations(wh: Warehouse, *columns: str) -> DataFrame:
    """The stored operations with a card and a time, with those marked that are close to another."""
    return stored(mark_close(wh.fact_transactions.select(*rules.LOOK_BACK_COLUMNS, *columns)), "operations")


def report_rows(wh: Warehouse, report_dt=config.DEFAULT_REPORT_DT, declared: bool = False) -> DataFrame:
    """The four coded rules' hits for one report date.

    ``declared`` adds expired passport, failure chain and velocity. The operations are
    stored first, so that the fact is built once and not by every rule.
    """
    return report.fraud_report(rules.daily_rules(
        _operations(wh), wh.owners, wh.fact_blacklist, wh.dim_accounts, wh.terminal_history,
        report_dt, wh.busy_cards, wh.busy_terminals, declared))


def fraud_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each operation behind the report, the listing, contract or operation that made it a hit."""
    wh = warehouse(spark, tables_dir)
    return evidence.fraud_evidence(
        _operations(wh), wh.owners, wh.fact_blacklist, wh.dim_accounts, wh.terminal_history,
        wh.busy_cards, wh.busy_terminals)


def fraud_report_all_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with all seven rules for the default report date (not written)."""
    return report_rows(warehouse(spark, tables_dir), declared=True)


def fraud_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four coded rules' hits for the default report date, without writing them."""
    return report_rows(warehouse(spark, tables_dir))


# Summaries of the report

def fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per coded rule and in total."""
    return report.fraud_counts(report_rows(warehouse(spark, tables_dir)))


def fraud_hits_by_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report summarised per passport."""
    return report.fraud_hits_by_holder(report_rows(warehouse(spark, tables_dir)))


def fraud_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per transaction day and rule."""
    return report.fraud_daily_trend(report_rows(warehouse(spark, tables_dir)))


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two rules flag the same client at the same moment."""
    return report.rule_overlap(report_rows(warehouse(spark, tables_dir)))


# Operational summaries

def _located_fact(wh: Warehouse) -> DataFrame:
    return history.attach_terminal_version(wh.fact_transactions, wh.terminal_history,
                                           busy_terminals=wh.busy_terminals)


def terminal_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily operations, failures and turnover per terminal."""
    return analytics.terminal_daily_volume(warehouse(spark, tables_dir).fact_transactions)


def city_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily operations, cards and turnover per city as located on each day."""
    return analytics.city_daily_volume(_located_fact(warehouse(spark, tables_dir)))


def card_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and day: operations, failures, time span and largest amount."""
    return analytics.card_daily_activity(warehouse(spark, tables_dir).fact_transactions)


def failure_rate_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed operations per terminal."""
    return analytics.failure_rate_by_terminal(warehouse(spark, tables_dir).fact_transactions)


def top_failing_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten terminals with most failures."""
    return analytics.top_failing_terminals(warehouse(spark, tables_dir).fact_transactions)


def blacklist_size_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the blacklist after each blacklist file."""
    wh = warehouse(spark, tables_dir)
    return analytics.blacklist_size_by_day(wh.fact_blacklist, wh.raw.passport_blacklist)


def holder_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: accounts, cards, ended contracts and operations."""
    wh = warehouse(spark, tables_dir)
    return analytics.holder_portfolio(wh.dim_clients, wh.dim_accounts, wh.dim_cards,
                                      wh.fact_transactions)


def daily_operation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per operation type and result."""
    return analytics.daily_operation_totals(warehouse(spark, tables_dir).fact_transactions)


def expired_account_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, use of its cards after the contract ended."""
    wh = warehouse(spark, tables_dir)
    return analytics.expired_account_usage(wh.fact_transactions, wh.dim_cards, wh.dim_accounts)


# Data quality

def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of key, required-value, length and amount rules in the inputs."""
    raw = read_raw_tables(spark, tables_dir)
    return quality.check_constraints({
        "card_transactions": raw.card_transactions,
        "terminal_snapshots": raw.terminal_snapshots,
        "passport_blacklist": raw.passport_blacklist,
        "bank_cards": raw.bank_cards,
        "bank_accounts": raw.bank_accounts,
        "account_holders": raw.account_holders,
    })


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that lead nowhere, per kind."""
    wh = warehouse(spark, tables_dir)
    located = history.attach_terminal_version(
        wh.fact_transactions.select("transaction_id", "transaction_date", "terminal"),
        wh.terminal_history, busy_terminals=wh.busy_terminals)
    return quality.orphan_references(wh.fact_transactions, located, wh.dim_cards,
                                     wh.dim_accounts, wh.dim_clients)


def duplicate_transaction_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return quality.duplicate_transaction_deliveries(
        read_raw_tables(spark, tables_dir).card_transactions)


def late_transaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered after their operation's day, by file date and delay."""
    return quality.late_transaction_rows(read_raw_tables(spark, tables_dir).card_transactions)


# Approximate answers and models

def approx_distinct_cards_per_terminal_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per terminal and day."""
    return approx.approx_distinct_cards_per_terminal_day(
        warehouse(spark, tables_dir).fact_transactions)


def approx_amount_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated amount percentiles of successful operations per city."""
    return approx.approx_amount_quantiles_by_city(_located_fact(warehouse(spark, tables_dir)))


def approx_heavy_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals carrying at least one percent of all operations."""
    return approx.approx_heavy_terminals(warehouse(spark, tables_dir).fact_transactions)


def sampled_review_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of fact transactions."""
    return approx.sampled_review_set(warehouse(spark, tables_dir).fact_transactions)


def shared_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked by shared phone numbers or passports."""
    return identity.shared_identity_groups(warehouse(spark, tables_dir).dim_clients)


def amount_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operation, how unusual its amount, hour and city are for its card."""
    located = _located_fact(warehouse(spark, tables_dir)).select(
        "transaction_id", "transaction_date", "card_num", "amount", "terminal_city")
    # The profiles and the scores read the rows several times; their cities are looked up once.
    return anomaly.amount_anomaly_scores(stored(located, "located"))


def terminal_compromise_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal, the share of its cards that were attacked after their first use there."""
    return compromise.terminal_compromise_rates(warehouse(spark, tables_dir).fact_transactions)


# Pipeline runs. Each writes a fresh warehouse under the shared checkpoint folder.

def discover_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files of the three feeds with their dates, in date order."""
    return daily.discover_daily_files(read_raw_tables(spark, tables_dir))


def _fresh_store(spark: SparkSession, name: str) -> Store:
    root = scratch_dir(spark, name)
    create_warehouse_tables(spark, root)
    return Store(spark, root)


def extract_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the source tables whole into staging; rows copied per table."""
    raw = read_raw_tables(spark, tables_dir)
    store = _fresh_store(spark, "extract")
    daily.refresh_dimensions(store, raw)
    return staging.rows_per_table({
        "bank_cards": store.read("stg_cards"),
        "bank_accounts": store.read("stg_accounts"),
        "account_holders": store.read("stg_clients"),
    })


def load_check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The violations that the checks of every daily load found, per batch date."""
    raw = read_raw_tables(spark, tables_dir)
    store = _fresh_store(spark, "checks")
    files = daily.discover_daily_files(raw).where(F.col("file_date").isNotNull())
    daily.keep_checks(store, raw, daily.materialize_file_list(files))
    return daily.load_check_history(store)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files the delivered ledger does not show as processed; the ledger rows added."""
    raw = read_raw_tables(spark, tables_dir)
    store = _fresh_store(spark, "ingest")
    store.append("meta_load_files", raw.load_history)
    todo = daily.materialize_file_list(
        daily.new_files(daily.discover_daily_files(raw), store.read("meta_load_files")))
    return daily.load_files(store, raw, todo)


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stopped runs' warehouse from the ledger, then load what is missing."""
    raw = read_raw_tables(spark, tables_dir)
    store = _fresh_store(spark, "resume")
    store.append("meta_load_files", raw.load_history)
    done = daily.materialize_file_list(daily.discover_daily_files(raw).join(
        daily.processed_files(raw.load_history), "file_name", "left_semi"))
    daily.load_files(store, raw, done, record=False)
    return daily.resume_after_stop(spark, raw, store.root, store.read("meta_load_files"))


def daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for the default batch date on a fresh warehouse."""
    store = _fresh_store(spark, "daily")
    return daily.daily_batch_run(spark, read_raw_tables(spark, tables_dir), store.root)


def backfill_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery day replayed through the daily job; hits per day and rule."""
    store = _fresh_store(spark, "backfill")
    return daily.backfill_daily_reports(spark, read_raw_tables(spark, tables_dir), store.root)


def fraud_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits that each delivery day's report adds to or withdraws from the one before."""
    wh = warehouse(spark, tables_dir)
    days = daily.delivery_days(wh.raw)
    if not days:
        return spark.createDataFrame([], schemas.REPORT_CHANGES)
    return changes.fraud_report_changes(
        _operations(wh, "create_dt"), wh.fact_blacklist, stored(wh.owners, "owners"),
        wh.dim_accounts, stored(wh.terminal_history, "terminal-history"), days)


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report for the default report date, written as its own partition."""
    store = _fresh_store(spark, "report")
    written = daily.write_report(store, report_rows(warehouse(spark, tables_dir)),
                                 config.DEFAULT_REPORT_DT)
    return written.rows.select(*rules.REPORT_COLUMNS)


def assign_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default report date's report rows numbered 1..N."""
    store = _fresh_store(spark, "report-ids")
    return daily.write_report(store, report_rows(warehouse(spark, tables_dir)),
                              config.DEFAULT_REPORT_DT).rows

"""Physical plans: no pair explosions, no Python in the rules, pruned scans."""

from __future__ import annotations

import pytest

from vigil import jobs
from vigil.operators import facts

RULE_JOBS = ["fraud_blacklisted_passport", "fraud_invalid_contract",
             "fraud_invalid_contract_account_scope", "fraud_city_hop", "fraud_city_hop_dedupe",
             "fraud_amount_guess", "fraud_expired_passport", "fraud_amount_guess_chain",
             "fraud_card_velocity", "fraud_report_rows"]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RULE_JOBS)
def test_rules_stay_on_the_jvm_without_pair_explosion(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", RULE_JOBS)
def test_rule_windows_are_partitioned(spark, small_dir, name):
    # A window over the whole fact without partition keys would run in one
    # task. The only single-task step allowed orders the distinct snapshot
    # dates (one row per delivery day) for the terminal history.
    lines = plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            assert "HashAggregate(keys=[file_date" in below, line


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    text = plan(jobs.late_transaction_rows(spark, small_dir))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<file_name:string,transaction_date:timestamp_ntz>" in scan
    assert "IsNotNull(transaction_date)" in scan


def test_fact_load_keeps_one_copy_per_id_before_the_shuffle(spark, small_dir):
    # An id delivered many times is cut to one row in every task before it is shuffled.
    lines = plan(jobs.load_fact_transactions(spark, small_dir)).splitlines()
    exchange = next(i for i, line in enumerate(lines)
                    if "Exchange hashpartitioning(transaction_id" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_report_rules_share_one_fact(spark, small_dir):
    # No rule picks the first delivery of every id again.
    text = plan(jobs.fraud_report_rows(spark, small_dir))
    assert "windowspecdefinition(transaction_id" not in text


@pytest.mark.parametrize("name", ["fraud_amount_guess", "fraud_card_velocity", "fraud_city_hop"])
def test_card_windows_are_split_by_time_bucket(spark, small_dir, name):
    # A busy card spreads over (card, time bucket) partitions instead of one task.
    # Only windows ordered by operation time count: the card dimension's own
    # deduplication is also partitioned by card but holds one or two rows per card.
    text = plan(getattr(jobs, name)(spark, small_dir))
    windows = [line for line in text.splitlines() if "windowspecdefinition(card_num" in line
               and ("transaction_date" in line or "_micros" in line)]
    assert windows
    assert all("_bucket" in line for line in windows)


def test_known_ids_are_left_out_without_shuffling_the_new_rows_twice(spark, small_dir):
    staged = jobs.ingest_transaction_files(spark, small_dir)
    text = plan(facts.load_fact_transactions(staged, staged))
    assert text.count("windowspecdefinition(transaction_id") == 1

"""What each day's report adds to the one before it, and what it withdraws.

Reports are never put side by side. Each report row is known by the days whose
warehouse state holds it: from some day on, or, while late rows still arrive, on
single days. A day that gains or loses copies of a row is a change, so all days
are compared in one pass over the hits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, functions as F

from vigil.operators.temporal import close_rows
from vigil.plans import daily

ROW = daily.REPORT_ROW


def _on_or_after(day: Column, days: list[_dt.date], later: int = 0) -> Column:
    """The first delivery day from ``day`` on, or ``later`` days of delivery after it; else NULL."""
    calendar = F.array(*[F.lit(d) for d in days])
    return F.get(F.filter(calendar, lambda d: d >= day), F.lit(later))


def _steps(early: DataFrame, later: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Copies of a row gained (or lost, below zero) by the report of ``report_dt``."""
    since = _on_or_after(F.col("_since"), days)
    single = F.array(
        F.struct(F.col("report_dt").alias("day"), F.lit(1).alias("step")),
        F.struct(_on_or_after(F.col("report_dt"), days, 1).alias("day"), F.lit(-1).alias("step")))
    gone = early.select(*ROW, F.explode(single).alias("s")).select(*ROW, "s.day", "s.step")
    return gone.unionByName(later.select(*ROW, since.alias("day"), F.lit(1).alias("step")))


def fraud_report_changes(marked: DataFrame, listings: DataFrame, owners: DataFrame, accounts: DataFrame,
                         history: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Report rows added or withdrawn by each day's report, with the number of copies.

    ``marked`` is as in :func:`vigil.operators.rules.daily_rules`, with ``create_dt``.
    ``days`` are the delivery days, ascending; the first is compared with an
    empty report. Rows are the same when time, passport, name, phone and rule
    are. Added less withdrawn copies up to a day give that day's report.
    """
    fact, near = marked.where("_core"), close_rows(marked)
    guesses, settled = daily.amount_guess_states(near, owners, days)
    lasting = (daily.first_listing_hits(fact, owners, listings).select(*ROW, "_since")
               .unionByName(daily.first_contract_hits(fact, owners, accounts).select(*ROW, "_since"))
               .unionByName(settled.select(*ROW, "_since")))
    steps = _steps(*daily.once_a_day(guesses, lasting), days).unionByName(
        _steps(*daily.city_hop_states(near, owners, history, days), days))
    changes = (steps.where(F.col("day").isNotNull()).groupBy(F.col("day").alias("report_dt"), *ROW)
               .agg(F.sum("step").alias("_copies")).where(F.col("_copies") != 0))
    return changes.select(
        "report_dt", *ROW, F.when(F.col("_copies") > 0, "added").otherwise("withdrawn").alias("change"),
        F.abs("_copies").alias("copies"))

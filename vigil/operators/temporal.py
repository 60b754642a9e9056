"""Per-card time-series building blocks that stay parallel under skew.

A window partitioned by card alone sends all of one card's rows to one task,
and a few cards make thousands of operations. Every look-back here is short
(20 minutes, an hour), so rows are partitioned by (card, time bucket) and
each bucket also receives the rows of the preceding ``halo``: every row then
sees all the history its predicate can reach, and a hot card spreads over as
many tasks as it has buckets. Halo rows only serve as context and are
dropped after the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from vigil.functions import epoch_micros

MICROS_PER_MINUTE = 60_000_000

# Default bucket length: wide enough that a 20-minute or one-hour halo adds
# few duplicate rows, narrow enough to split a busy card over many tasks.
DEFAULT_BUCKET_MINUTES = 240
# Twice a day is enough for operations that are only compared with their neighbours.
CLOSE_BUCKET_MINUTES = 720

# What rows cut into time buckets carry beside their own columns.
BUCKET_COLUMNS = ("_bucket", "_core", "_micros")


def with_time_buckets(df: DataFrame, ts: str, halo_minutes: int,
                      bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Add ``_bucket`` and ``_core``; rows inside a later bucket's halo are repeated.

    A row is core in the bucket holding its time and a halo row in each later
    bucket whose start lies at most ``halo_minutes`` after it. Rows with a
    NULL time are dropped: no look-back can reach them.
    """
    length = bucket_minutes * MICROS_PER_MINUTE
    halo = halo_minutes * MICROS_PER_MINUTE
    micros = F.col("_micros")
    bucket = F.floor(micros / F.lit(length))
    copies = [F.struct(bucket.alias("b"), F.lit(True).alias("core"))]
    for j in range(1, -(-halo // length) + 1):
        start = (bucket + F.lit(j)) * F.lit(length)
        copies.append(F.when(micros >= start - F.lit(halo),
                             F.struct((bucket + F.lit(j)).alias("b"), F.lit(False).alias("core"))))
    out = (df.where(F.col(ts).isNotNull())
           .withColumn("_micros", epoch_micros(ts))
           .withColumn("_copy", F.explode(F.array_compact(F.array(*copies)))))
    return (out.withColumn("_bucket", F.col("_copy.b")).withColumn("_core", F.col("_copy.core"))
            .drop("_copy"))


def core_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and the helper columns."""
    return df.where(F.col("_core")).drop("_core", "_bucket", "_micros")


def card_sequence_window(key: str = "card_num", ts: str = "transaction_date",
                         tie: str = "transaction_id", keys: tuple[str, ...] = ()) -> Window:
    """Rows of one card in time order, ties by id (code point).

    ``keys`` are further partition columns, such as the report date when
    several warehouse states are evaluated at once.
    """
    return Window.partitionBy(key, *keys, "_bucket").orderBy(F.col(ts), F.col(tie))


def mark_close(fact: DataFrame, minutes: int = 60, bucket_minutes: int = CLOSE_BUCKET_MINUTES,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Operations with ``_close``: whether another one of their card is at most ``minutes`` away.

    Most operations stand alone, and a rule that looks back at most ``minutes`` finds
    the same hits without them. The rows come cut into time buckets, with ``_bucket``
    and ``_core``. Core rows are the operations with a card and a time, each once; close
    rows also hold the halo, and are read with ``bucketed=True``.
    """
    ts = F.col("transaction_date")
    rows = with_time_buckets(fact.where(F.col("card_num").isNotNull()), "transaction_date", minutes,
                             bucket_minutes).drop("_micros").repartition("card_num", *keys, "_bucket")
    # Card numbers begin alike, so they are slow to sort; a hash is not.
    rows = rows.withColumn("_card", F.xxhash64("card_num"))
    w = Window.partitionBy("_card", "card_num", *keys, "_bucket").orderBy(ts)
    rows = rows.select("*", F.lag(ts).over(w).alias("_before"), F.lead(ts).over(w).alias("_after"))
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    close = F.coalesce(ts <= F.col("_before") + reach, F.lit(False)) | F.coalesce(
        F.col("_after") <= ts + reach, F.lit(False))
    return (rows.withColumn("_close", close).drop("_before", "_after", "_card")
            .where(F.col("_core") | F.col("_close")))


def close_rows(marked: DataFrame) -> DataFrame:
    """The close rows of :func:`mark_close`, for rules that take ``bucketed`` rows."""
    return marked.where("_close").drop("_close").withColumn("_micros", epoch_micros("transaction_date"))


def falling_amount_streak(fact: DataFrame, failures: int = 1, minutes: int = 20,
                          success: str = "SUCCESS", failure: str = "FAILURE",
                          bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                          keys: tuple[str, ...] = (), bucketed: bool = False,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Successes right after ``failures`` failed attempts with falling amounts.

    Per card, in time order (ties by id): the row succeeds, the ``failures``
    rows just before it all failed, amounts fall strictly from the oldest of
    them through the success, and the oldest is at most ``minutes`` earlier
    (inclusive). Every row of the card takes part, failed or not; an
    unparseable amount never qualifies. Returns the hit rows with
    ``previous_id``, the id of the row just before. ``bucketed`` rows
    already carry ``_bucket``, ``_core`` and ``_micros``. ``carry`` names further
    columns of the hit to return, such as its amount.
    """
    from vigil.functions import parse_amount

    extra = BUCKET_COLUMNS if bucketed else ()
    rows = (fact.where(F.col("card_num").isNotNull())
            .select("transaction_id", "transaction_date", "card_num", "oper_result", *keys,
                    *extra, "amount", *[c for c in carry if c != "amount"]))
    if not bucketed:
        rows = with_time_buckets(rows, "transaction_date", minutes, bucket_minutes)
    w = card_sequence_window(keys=keys)
    lags = []
    for i in range(1, failures + 1):
        lags += [F.lag("oper_result", i).over(w).alias(f"_res{i}"),
                 F.lag("amount", i).over(w).alias(f"_amt{i}")]
    rows = rows.select("*", F.lag("transaction_id", 1).over(w).alias("previous_id"),
                       F.lag("transaction_date", failures).over(w).alias("_oldest"), *lags)
    # Few rows pass these tests, so only their amounts are parsed.
    likely = F.col("_core") & (F.col("oper_result") == F.lit(success))
    for i in range(1, failures + 1):
        likely = likely & (F.col(f"_res{i}") == F.lit(failure))
    likely = likely & (F.col("transaction_date") <= F.col("_oldest") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(minutes)))
    amounts = [parse_amount(c) for c in ("amount", *[f"_amt{i}" for i in range(1, failures + 1)])]
    falling = [older > newer for newer, older in zip(amounts, amounts[1:])]
    hits = rows.where(reduce(Column.__and__, falling, likely))
    return hits.select("transaction_id", "transaction_date", "card_num", "previous_id", *keys, *carry)


def _range_count(order_micros: Column, partition: list, minutes: int, value: Column) -> Column:
    w = (Window.partitionBy(*partition).orderBy(order_micros)
         .rangeBetween(-minutes * MICROS_PER_MINUTE, 0))
    return F.count(value).over(w)


def operations_in_window(fact: DataFrame, minutes: int = 20,
                         bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                         keys: tuple[str, ...] = (), bucketed: bool = False) -> DataFrame:
    """For each row: operations of its card timed in [t - minutes, t], inclusive.

    Counts the row itself and every row at the same instant. Rows without a
    card or time are left out.
    """
    extra = BUCKET_COLUMNS if bucketed else ()
    rows = (fact.where(F.col("card_num").isNotNull())
            .select("transaction_id", "transaction_date", "card_num", *keys, *extra))
    if not bucketed:
        rows = with_time_buckets(rows, "transaction_date", minutes, bucket_minutes)
    count = _range_count(F.col("_micros"), ["card_num", *keys, "_bucket"], minutes, F.lit(1))
    return core_rows(rows.select("*", count.alias("ops_in_window")))


def city_hop_partners(rows: DataFrame, minutes: int = 60,
                      bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
                      keys: tuple[str, ...] = (), bucketed: bool = False) -> DataFrame:
    """Per row, how many earlier rows of its card in another city it pairs with.

    ``rows`` carries ``terminal_city`` (NULL when the terminal has no live
    version that day). A partner is strictly earlier, at most ``minutes``
    before (inclusive) and in a different city; a NULL city never pairs.
    The count is all partners in range minus those in the same city, each a
    range-window count, so no pair is ever materialised.
    """
    extra = BUCKET_COLUMNS if bucketed else ()
    rows = (rows.where(F.col("card_num").isNotNull() & F.col("terminal_city").isNotNull())
            .select("transaction_id", "transaction_date", "card_num", "terminal_city", *keys,
                    *extra))
    if not bucketed:
        rows = with_time_buckets(rows, "transaction_date", minutes, bucket_minutes)
    m = F.col("_micros")
    by_card = Window.partitionBy("card_num", *keys, "_bucket").orderBy(m)
    by_city = Window.partitionBy("card_num", *keys, "_bucket", "terminal_city").orderBy(m)
    # Two window specs, each with a look-back frame and a same-instant frame,
    # so the rows are sorted twice, not four times.
    look_back = (-minutes * MICROS_PER_MINUTE, 0)
    all_in_range = F.count(F.lit(1)).over(by_card.rangeBetween(*look_back))
    at_same_instant_all = F.count(F.lit(1)).over(by_card.rangeBetween(0, 0))
    same_in_range = F.count(F.lit(1)).over(by_city.rangeBetween(*look_back))
    at_same_instant_city = F.count(F.lit(1)).over(by_city.rangeBetween(0, 0))
    partners = (all_in_range - at_same_instant_all) - (same_in_range - at_same_instant_city)
    return core_rows(rows.select("*", partners.alias("partners")))


def city_hop_pairs(rows: DataFrame, minutes: int = 60, bucketed: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Every (earlier, later) pair of one card in different cities within ``minutes``.

    An interval self-join made an equi-join: time is cut into buckets of the
    window length, the earlier side is sent to its own bucket and the next,
    and the later side meets it on (card, bucket). Each pair meets exactly
    once and only rows at most two buckets apart are ever compared. ``bucketed``
    rows come from :func:`close_rows`, and pairs are sought within their buckets.
    ``carry`` names further columns of the later row to return.
    """
    length = minutes * MICROS_PER_MINUTE
    if not bucketed:
        rows = rows.withColumns({"_bucket": F.lit(0), "_core": F.lit(True)})
    base = (rows.where(F.col("card_num").isNotNull() & F.col("terminal_city").isNotNull()
                       & F.col("transaction_date").isNotNull())
            .select("transaction_id", "transaction_date", "card_num", "terminal_city", "_bucket", "_core", *carry)
            .withColumn("_b", F.floor(epoch_micros("transaction_date") / F.lit(length))))
    earlier = base.select(
        F.col("transaction_id").alias("earlier_id"), F.col("transaction_date").alias("_ets"),
        F.col("card_num").alias("_ecard"), F.col("terminal_city").alias("earlier_city"),
        F.col("_bucket").alias("_ebucket"),
        F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_eb"))
    later = base.where("_core").select(
        F.col("transaction_id").alias("later_id"), F.col("transaction_date").alias("_lts"),
        "card_num", "_bucket", *carry, F.col("terminal_city").alias("later_city"), F.col("_b").alias("_lb"))
    cond = ((F.col("card_num") == F.col("_ecard")) & (F.col("_lb") == F.col("_eb"))
            & (F.col("_bucket") == F.col("_ebucket"))
            & (F.col("_ets") < F.col("_lts"))
            & (F.col("_lts") <= F.col("_ets") + F.make_dt_interval(F.lit(0), F.lit(0),
                                                                   F.lit(minutes)))
            & (F.col("earlier_city") != F.col("later_city")))
    return (later.join(earlier, cond)
            .select("earlier_id", "later_id", "card_num", "earlier_city", "later_city",
                    F.col("_ets").alias("earlier_dt"), F.col("_lts").alias("later_dt"), *carry))


def card_sessions(fact: DataFrame, gap_minutes: int = 20,
                  bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Split each card's operations into sessions broken by more than ``gap_minutes`` of silence.

    Done in two steps so no task holds a card's whole history: within each
    (card, time bucket) consecutive rows form fragments, then fragments of a
    card merge when the next starts at most ``gap_minutes`` after the
    previous ends. A card has at most a few fragments per bucket, so the
    second step is bounded by elapsed time, not by how busy the card is.
    """
    return merge_session_fragments(session_fragments(fact, gap_minutes, bucket_minutes),
                                   gap_minutes)


def session_fragments(fact: DataFrame, gap_minutes: int = 20,
                      bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Maximal runs of a card's rows within one time bucket, gaps at most ``gap_minutes``."""
    from vigil.config import FAILURE

    length = bucket_minutes * MICROS_PER_MINUTE
    rows = (fact.where(F.col("card_num").isNotNull() & F.col("transaction_date").isNotNull())
            .select("card_num", "transaction_date", "oper_result")
            .withColumn("_bucket", F.floor(epoch_micros("transaction_date") / F.lit(length))))
    w = Window.partitionBy("card_num", "_bucket").orderBy("transaction_date")
    prev = F.lag("transaction_date").over(w)
    starts = F.when(prev.isNull() | (F.col("transaction_date") > prev + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(gap_minutes))), F.lit(1)).otherwise(F.lit(0))
    rows = rows.withColumn("_start", starts)
    # Rows of one instant always share a fragment, whatever their order.
    rows = rows.withColumn("_frag", F.sum("_start").over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return (rows.groupBy("card_num", "_bucket", "_frag")
            .agg(F.min("transaction_date").alias("session_start"),
                 F.max("transaction_date").alias("session_end"),
                 F.count(F.lit(1)).alias("operations"),
                 F.count(F.when(F.col("oper_result") == F.lit(FAILURE), F.lit(1))).alias("failures"))
            .drop("_bucket", "_frag"))


def merge_session_fragments(fragments: DataFrame, gap_minutes: int = 20) -> DataFrame:
    """Merge a card's time-ordered fragments whose gap is at most ``gap_minutes``."""
    w = Window.partitionBy("card_num").orderBy("session_start")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col("session_start") > prev_end + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(gap_minutes))), F.lit(1)).otherwise(F.lit(0))
    marked = fragments.withColumn("_new", new)
    marked = marked.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (marked.groupBy("card_num", "_session")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"),
                 F.sum("operations").cast("bigint").alias("operations"),
                 F.sum("failures").cast("bigint").alias("failures"))
            .drop("_session"))

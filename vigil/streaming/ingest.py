"""Continuous, exactly-once load of arriving transaction files into the fact.

The stream reads delivered transaction rows (one file per delivery, tagged
with its file name) and hands each micro-batch to :class:`TransactionFactSink`.
Batch ``n`` writes its new fact rows to its own folder ``batch=n``, keeping
only ids absent from batches before ``n``; replaying a batch after a restart
rewrites the same folder with the same rows, so the fact is exactly once.
Each batch then refreshes the alert tables for the days it can change.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from vigil import schemas
from vigil.operators import facts, staging
from vigil.plans.storage import Store
from vigil.session import stored
from vigil.streaming import alerts


_BATCHED_FACT = StructType(schemas.FACT_TRANSACTIONS.fields + [
    StructField("batch", IntegerType()), StructField("day", DateType())])


@dataclass
class StreamLayout:
    """Folders of the stream-maintained fact, quarantine and alert tables."""

    root: str

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    @property
    def fact(self) -> str:
        return self.path("fact")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def blacklist(self) -> str:
        return self.path("blacklist")

    def alert(self, name: str) -> str:
        return self.path(posixpath.join("alerts", name))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_fact(spark: SparkSession, layout: StreamLayout, before_batch: int | None = None,
              days: DataFrame | None = None, look_back_days: int = 1,
              since: _dt.date | None = None) -> DataFrame:
    """The stream-maintained fact.

    With ``before_batch`` only earlier batches' rows; with ``days`` only rows
    dated on those days or up to ``look_back_days`` before them, and with
    ``since`` only rows dated on that day or later, read by partition pruning on
    the operation day.
    """
    if not _exists(spark, layout.fact):
        return spark.createDataFrame([], schemas.FACT_TRANSACTIONS)
    df = spark.read.schema(_BATCHED_FACT).parquet(layout.fact)
    if before_batch is not None:
        df = df.where(F.col("batch") < F.lit(before_batch))
    if days is not None:
        wanted = sorted({d for r in days.collect() for d in
                         (r["day"] - _dt.timedelta(days=k) for k in range(look_back_days + 1))})
        df = df.where(F.col("day").isin(wanted))
    if since is not None:
        df = df.where(F.col("day") >= F.lit(since))
    return df.select(*schemas.FACT_TRANSACTIONS.fieldNames())


def _read_alert(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def _overwrite_days(df: DataFrame, path: str, days: DataFrame) -> None:
    """Replace the alerts of ``days``; a day whose last alert is gone becomes empty."""
    due = {str(r["day"]) for r in days.collect()}
    Store(df.sparkSession, path).overwrite_folders(path, df, "day", due.__contains__)


def store_transactions(batch: DataFrame, layout: StreamLayout, batch_id: int) -> DataFrame:
    """Set aside a batch's bad rows and store its new fact rows, which are returned.

    Storing a batch again replaces what it stored before.
    """
    spark = batch.sparkSession
    rows = batch.select(*schemas.CARD_TRANSACTIONS.fieldNames())
    (staging.quarantine_bad_transactions(rows).write.mode("overwrite")
     .parquet(posixpath.join(layout.quarantine, f"batch={batch_id}")))
    earlier = read_fact(spark, layout, before_batch=batch_id)
    new = facts.load_fact_transactions(staging.ingest_transaction_files(rows), earlier)
    target = posixpath.join(layout.fact, f"batch={batch_id}")
    # Within its batch folder the rows are laid out by operation day, so
    # refreshes read only the days they recompute. The option empties days that a
    # stopped attempt wrote.
    (new.withColumn("day", F.to_date("transaction_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").option("compression", "zstd")
     .partitionBy("day").parquet(target))
    return spark.read.schema(schemas.FACT_TRANSACTIONS).parquet(target)


def store_listings(batch: DataFrame, layout: StreamLayout, batch_id: int) -> DataFrame:
    """Store a batch's new listings, which are returned; every file repeats earlier ones."""
    spark = batch.sparkSession
    staged = staging.ingest_blacklist_files(batch.select(*schemas.PASSPORT_BLACKLIST.fieldNames()))
    known = read_blacklist(spark, layout, before_batch=batch_id)
    listings = facts.load_fact_blacklist(staged).join(
        known.select("passport", "date"), ["passport", "date"], "left_anti").select(
        *schemas.FACT_BLACKLIST.fieldNames())
    target = posixpath.join(layout.blacklist, f"batch={batch_id}")
    listings.write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.FACT_BLACKLIST).parquet(target)


def days_listings_reach(layout: StreamLayout, owners: DataFrame, listings: DataFrame) -> DataFrame:
    """Days with an operation of a listed passport's cards on or after the listing."""
    # Only operations since the earliest of the listings can matter.
    since = listings.agg(F.min("date")).first()[0]
    if since is None:
        return listings.sparkSession.createDataFrame([], "day date")
    fact = read_fact(listings.sparkSession, layout, since=since)
    first = listings.groupBy("passport").agg(F.min("date").alias("_from"))
    # Few cards are newly listed. Once stored their size is known, and Spark sends them to
    # the operations instead of shuffling those.
    cards = stored(owners.select("card_num", "passport_num")
                   .join(first, F.col("passport_num") == F.col("passport"))
                   .select("card_num", "_from"), "listed-cards")
    return (fact.join(cards, "card_num")
            .where(F.to_date("transaction_date") >= F.col("_from"))
            .select(F.to_date("transaction_date").alias("day")).distinct())


@dataclass
class TransactionFactSink:
    """``foreachBatch`` handler: load a micro-batch into the fact, refresh alerts.

    ``history``, ``owners`` and ``blacklist_fact`` are static inputs for the
    alerts that need them (terminal cities, card owners, listings); alerts
    whose input is missing are skipped.
    """

    layout: StreamLayout
    history: DataFrame | None = None
    owners: DataFrame | None = None
    alert_names: tuple[str, ...] = ("amount_guess", "card_velocity", "city_hop",
                                    "terminal_hourly", "card_sessions", "blacklist_hits")
    bucket_minutes: int = field(default=240)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = store_transactions(batch, self.layout, batch_id)
        self.refresh_alerts(batch.sparkSession, new)

    def refresh_alerts(self, spark: SparkSession, new_rows: DataFrame,
                       days: DataFrame | None = None) -> None:
        """Recompute every alert table on the days ``new_rows`` can change.

        One set of days (for the longest look-back) serves all alerts; the
        alert tables are independent, so their jobs are submitted together
        and share the cluster.
        """
        if not self.alert_names:
            return
        if days is None:
            longest = max(alerts.LOOK_BACK[n] for n in self.alert_names)
            days = affected_days_local(new_rows, longest)
        if days is None or not days.take(1):
            return
        fact = read_fact(spark, self.layout, days=days)
        outputs = [(name, self._alert(spark, name, fact, days)) for name in self.alert_names]
        outputs = [(n, o) for n, o in outputs if o is not None]
        with ThreadPoolExecutor(max_workers=len(outputs) or 1) as pool:
            list(pool.map(lambda item: _overwrite_days(item[1], self.layout.alert(item[0]), days),
                          outputs))

    def _alert(self, spark, name, fact, days):
        if name == "amount_guess":
            return alerts.amount_guess_alerts(fact, days)
        if name == "card_velocity":
            return alerts.card_velocity_alerts(fact, days)
        if name == "city_hop" and self.history is not None:
            return alerts.city_hop_alerts(fact, self.history, days)
        if name == "terminal_hourly":
            return alerts.terminal_hourly_counts(fact, days)
        if name == "card_sessions":
            return alerts.card_session_fragments(fact, days)
        if name == "blacklist_hits" and self.owners is not None:
            listings = read_blacklist(spark, self.layout)
            return alerts.blacklist_hits(fact, self.owners, listings, days)
        return None


def affected_days_local(new_rows: DataFrame, minutes: int) -> DataFrame | None:
    """Days touched by a batch, pinned as a small local table (one row per day)."""
    days = alerts.affected_days(new_rows, minutes)
    found = days.collect()
    if not found:
        return None
    return new_rows.sparkSession.createDataFrame(found, days.schema)


def read_blacklist(spark: SparkSession, layout: StreamLayout,
                   before_batch: int | None = None) -> DataFrame:
    """Listings received so far by the blacklist stream, or only those of earlier batches."""
    if not _exists(spark, layout.blacklist):
        return spark.createDataFrame([], schemas.FACT_BLACKLIST)
    schema = StructType(schemas.FACT_BLACKLIST.fields + [StructField("batch", IntegerType())])
    df = spark.read.schema(schema).parquet(layout.blacklist)
    if before_batch is not None:
        df = df.where(F.col("batch") < F.lit(before_batch))
    return df.select(*schemas.FACT_BLACKLIST.fieldNames())


@dataclass
class BlacklistSink:
    """``foreachBatch`` handler for arriving blacklist rows.

    Stores the batch's listings (one folder per batch, replay-safe) and
    refreshes blacklist hits on every day holding an operation of a newly
    listed passport's cards on or after the listing, since a listing that
    arrives after the operation still counts.
    """

    layout: StreamLayout
    fact_sink: TransactionFactSink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = store_listings(batch, self.layout, batch_id)
        owners = self.fact_sink.owners
        if owners is None:
            return
        days = days_listings_reach(self.layout, owners, new)
        found = days.collect()
        if not found:
            return
        days = spark.createDataFrame(found, days.schema)
        fact = read_fact(spark, self.layout, days=days, look_back_days=0)
        listings_all = read_blacklist(spark, self.layout)
        out = alerts.blacklist_hits(fact, owners, listings_all, days)
        _overwrite_days(out, self.layout.alert("blacklist_hits"), days)


def start_stream(source: DataFrame, sink, checkpoint: str, available_now: bool = True):
    """Start a ``foreachBatch`` stream into ``sink`` with its progress in ``checkpoint``."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivered_files(spark: SparkSession, schema: StructType, folder: str,
                    files_per_batch: int | None) -> DataFrame:
    """Rows arriving as Parquet files in ``folder``, oldest first.

    A batch takes ``files_per_batch`` files, or with None all that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def transaction_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1
                            ) -> DataFrame:
    """Delivered transaction rows; see :func:`delivered_files`."""
    return delivered_files(spark, schemas.CARD_TRANSACTIONS, folder, files_per_batch)


def blacklist_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1
                          ) -> DataFrame:
    """Delivered blacklist rows; see :func:`delivered_files`."""
    return delivered_files(spark, schemas.PASSPORT_BLACKLIST, folder, files_per_batch)


# Final results read from the stream-maintained tables

def stream_fact(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_fact(spark, layout)


def alert_table(spark: SparkSession, layout: StreamLayout, name: str, schema_ddl: str,
                columns: list[str]) -> DataFrame:
    return _read_alert(spark, layout.alert(name), schema_ddl).select(*columns)


def final_sessions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Sessions merged from the stored per-bucket fragments."""
    from vigil.operators.temporal import merge_session_fragments

    frags = _read_alert(spark, layout.alert("card_sessions"),
                        "card_num string, session_start timestamp_ntz, "
                        "session_end timestamp_ntz, operations bigint, failures bigint, "
                        "day date")
    return merge_session_fragments(frags.drop("day"))

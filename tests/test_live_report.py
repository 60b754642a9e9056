"""The stream-maintained report equals the daily one, however its files arrive."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import as_bag
from vigil import jobs, schemas
from vigil.functions import file_date_from_name
from vigil.plans.warehouse import Warehouse
from vigil.sources.tables import read_raw_tables
from vigil.streaming import ingest, live_report

TABLES = {"transactions": "card_transactions", "terminals": "terminal_snapshots",
          "passport_blacklist": "passport_blacklist"}


@pytest.fixture(scope="module")
def report_rows(spark, small_dir):
    return as_bag(jobs.fraud_report_rows(spark, small_dir).collect())


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return Warehouse(read_raw_tables(spark, small_dir))


class Deliveries:
    """Folders into which the files of the small tables are delivered part by part."""

    def __init__(self, spark, raw, root):
        self.root, self.spark, self.count = root, spark, 0
        self.rows = {feed: getattr(raw, table) for feed, table in TABLES.items()}
        self.names = {feed: [r[0] for r in rows.select("file_name").distinct().orderBy(
            file_date_from_name("file_name")).collect()] for feed, rows in self.rows.items()}
        for feed in TABLES:
            os.makedirs(self.folder(feed))

    def folder(self, feed):
        return str(self.root / "drop" / feed)

    def deliver(self, feed, start=0.0, end=1.0):
        """Deliver a share of the feed's files in date order, as two Parquet files."""
        names = self.names[feed]
        names = names[int(start * len(names)):int(end * len(names))]
        for part in (names[:len(names) // 2], names[len(names) // 2:]):
            self.count += 1
            made = str(self.root / f"made-{self.count}")
            self.rows[feed].where(self.rows[feed].file_name.isin(part)).coalesce(1).write.parquet(made)
            (source,) = [f for f in os.listdir(made) if f.endswith(".parquet")]
            target = os.path.join(self.folder(feed), f"{self.count}.parquet")
            os.utime(os.path.join(made, source), (10 ** 9 + self.count,) * 2)
            os.rename(os.path.join(made, source), target)

    def load(self, sink, files_per_batch=1):
        source = live_report.delivery_stream(
            self.spark, {feed: self.folder(feed) for feed in TABLES}, files_per_batch)
        ingest.start_stream(source, sink, str(self.root / "progress")).awaitTermination()


def live(wh, root):
    return live_report.LiveReport(ingest.StreamLayout(str(root / "out")), wh.owners, wh.dim_accounts)


def test_listings_and_snapshots_after_the_transactions(spark, warehouse, report_rows, tmp_path):
    files, sink = Deliveries(spark, warehouse.raw, tmp_path), live(warehouse, tmp_path)
    files.deliver("terminals", 0, 0.3)
    files.deliver("transactions")
    files.load(sink, files_per_batch=5)
    early = as_bag(live_report.current_report(spark, sink.layout).collect())
    assert early - report_rows or report_rows - early
    files.deliver("terminals", 0.3, 1)
    files.deliver("passport_blacklist")
    files.load(sink)
    assert as_bag(live_report.current_report(spark, sink.layout).collect()) == report_rows


def test_stopped_and_repeated_batches(spark, warehouse, report_rows, tmp_path):
    """A batch that fails after its loads is repeated; a file delivered again adds nothing."""
    files, sink = Deliveries(spark, warehouse.raw, tmp_path), live(warehouse, tmp_path)

    class Stopping(live_report.LiveReport):
        def refresh(self, spark, days):
            raise RuntimeError("stopped before the report was refreshed")

    for feed in TABLES:
        files.deliver(feed, 0, 0.6)
    with pytest.raises(Exception, match="stopped before"):
        files.load(Stopping(sink.layout, sink.owners, sink.accounts))
    files.load(sink)
    for feed in TABLES:
        files.deliver(feed, 0.5, 1)
    files.load(sink, files_per_batch=5)
    assert as_bag(live_report.current_report(spark, sink.layout).collect()) == report_rows
    assert spark.read.parquet(sink.layout.quarantine).columns[-2:] == ["reason", "batch"]


def test_rules_that_look_back_read_only_close_operations(spark, warehouse, tmp_path):
    # Made-up operations: a pair across midnight, one alone, and a pair on another day.
    times = {"a": "01 23:50", "b": "02 00:10", "alone": "02 12:00", "c": "05 10:00", "d": "05 10:05"}
    sink = live(warehouse, tmp_path)
    rows = spark.createDataFrame(
        [("transactions_05092024.txt", i, dt.datetime.fromisoformat(f"2024-09-{t}"), "10,00", "card", "PAYMENT",
          "SUCCESS", "T1") for i, t in times.items()], schemas.CARD_TRANSACTIONS)
    ingest.store_transactions(rows, sink.layout, 0)
    near = sink._close_operations(spark, {dt.date(2024, 9, 2)})
    assert {r["transaction_id"] for r in near.collect()} == {"a", "b"}

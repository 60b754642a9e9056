"""The complete fraud report, kept current while files of all three feeds arrive.

One stream reads transactions, terminal snapshots and passport listings together,
so no two loads ever race. The report is stored per rule and operation day.
Each batch finds the days on which its rows can add or withdraw hits, and
replaces just those:

* a transaction, however late, reaches its own day and the hour after it;
* a new listing reaches every day on which the passport's owner paid since;
* a terminal snapshot reaches every day since it on which a terminal that
  changed was used.

Everything a batch writes depends only on the batches before it, so a batch that
stopped half-way can be repeated.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from vigil import config, schemas
from vigil.operators import report, rules, staging
from vigil.operators.temporal import close_rows, mark_close
from vigil.plans.storage import Store
from vigil.plans.versions import TerminalVersions
from vigil.session import stored
from vigil.streaming import alerts, ingest

FEEDS = {"transactions": schemas.CARD_TRANSACTIONS, "terminals": schemas.TERMINAL_SNAPSHOTS,
         "passport_blacklist": schemas.PASSPORT_BLACKLIST}
HOUR = 60
_HITS = StructType([f for f in schemas.REPORT.fields if f.name != "report_dt"]
                   + [StructField("day", DateType())])


def delivery_stream(spark: SparkSession, folders: dict[str, str], files_per_batch: int | None = 1
                    ) -> DataFrame:
    """Rows of all feeds as one stream, tagged with their ``feed``.

    ``folders`` names the folder of each feed, where delivered files arrive as
    Parquet, oldest first; with None for ``files_per_batch`` a batch takes all that
    have arrived. Columns a feed does not have are NULL.
    """
    feeds = [ingest.delivered_files(spark, FEEDS[feed], folder, files_per_batch)
             .withColumn("feed", F.lit(feed)) for feed, folder in folders.items()]
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed, allowMissingColumns=True)
    return out


@dataclass
class LiveReport:
    """``foreachBatch`` handler that loads a batch of files and refreshes the report.

    ``owners`` and ``accounts`` are the card owners and contracts, which do not
    arrive as files.
    """

    layout: ingest.StreamLayout
    owners: DataFrame
    accounts: DataFrame

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._load(batch, batch_id)
        finally:
            batch.unpersist()

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        of = lambda feed: batch.where(F.col("feed") == F.lit(feed))
        new = ingest.store_transactions(of("transactions"), self.layout, batch_id)
        listed = ingest.store_listings(of("passport_blacklist"), self.layout, batch_id)
        versions = TerminalVersions(spark, self.layout.path("terminals"))
        applied = versions.apply(staging.ingest_terminal_snapshots(
            of("terminals").select(*schemas.TERMINAL_SNAPSHOTS.fieldNames())))

        own_days = _days(alerts.affected_days(new, HOUR))
        listing_days = _days(ingest.days_listings_reach(self.layout, self.owners, listed))
        moved_days = self._moved(spark, versions, applied[0]) if applied else set()
        self.refresh(spark, {
            config.BLACKLISTED_PASSPORT: own_days | listing_days, config.INVALID_CONTRACT: own_days,
            config.CITY_HOP: own_days | moved_days, config.AMOUNT_GUESS: own_days})

    def _moved(self, spark: SparkSession, versions: TerminalVersions, since: _dt.date) -> set[_dt.date]:
        changed = versions.read().where(F.col("effective_from") >= F.lit(since)).select(
            F.col("terminal_id").alias("terminal")).distinct()
        used = ingest.read_fact(spark, self.layout, since=since).join(changed, "terminal", "left_semi")
        return _days(alerts.affected_days(used, HOUR))

    def refresh(self, spark: SparkSession, days: dict[str, set[_dt.date]]) -> None:
        """Replace each rule's hits on its ``days``; the rules run side by side."""
        due = [(rule, wanted) for rule, wanted in days.items() if wanted]
        look_back = days.get(config.CITY_HOP, set()) | days.get(config.AMOUNT_GUESS, set())
        near = self._close_operations(spark, look_back) if look_back else None
        with ThreadPoolExecutor(max_workers=len(due) or 1) as pool:
            list(pool.map(lambda item: self._refresh_rule(spark, near, *item), due))

    def _close_operations(self, spark: SparkSession, days: set[_dt.date]) -> DataFrame:
        """The operations that the rules which look back can pair on ``days``, found once for both."""
        calendar = _calendar(spark, days)
        fact = alerts.context_rows(ingest.read_fact(spark, self.layout, days=calendar), calendar, HOUR)
        return close_rows(stored(mark_close(fact.select(*rules.LOOK_BACK_COLUMNS), HOUR).where("_close"), "close"))

    def _listed_owners(self, spark: SparkSession) -> DataFrame:
        """Owners with a listed passport: few, and once stored Spark knows that."""
        listed = ingest.read_blacklist(spark, self.layout).select(F.col("passport").alias("passport_num"))
        return stored(self.owners.select("card_num", "passport_num", "fio", "phone").join(
            listed.distinct(), "passport_num", "left_semi"), "listed-owners")

    def _refresh_rule(self, spark: SparkSession, near: DataFrame | None, rule: str, days: set[_dt.date]) -> None:
        if rule == config.CITY_HOP:
            versions = TerminalVersions(spark, self.layout.path("terminals")).read()
            hits = rules.fraud_city_hop(near, self.owners, versions, bucketed=True)
        elif rule == config.AMOUNT_GUESS:
            hits = rules.fraud_amount_guess(near, self.owners, bucketed=True)
        else:
            fact = ingest.read_fact(spark, self.layout, days=_calendar(spark, days), look_back_days=0)
            if rule == config.BLACKLISTED_PASSPORT:
                listed = self._listed_owners(spark)
                hits = rules.fraud_blacklisted_passport(
                    fact.join(listed.select("card_num"), "card_num", "left_semi"), listed,
                    ingest.read_blacklist(spark, self.layout))
            else:
                hits = rules.fraud_invalid_contract(fact, self.owners, self.accounts)
        path = _hits_path(self.layout, rule)
        hits = hits.drop("report_dt").withColumn("day", F.to_date("event_dt")).where(
            F.col("day").isin(sorted(days)))
        due = {d.isoformat() for d in days}
        Store(spark, path).overwrite_folders(path, hits, "day", due.__contains__)


def _calendar(spark: SparkSession, days: set[_dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(days)], "day date")


def _days(found: DataFrame) -> set[_dt.date]:
    """The days as a local set: one entry per calendar day, however many rows there are."""
    return {r["day"] for r in found.collect() if r["day"] is not None}


def _hits_path(layout: ingest.StreamLayout, rule: str) -> str:
    return layout.path(posixpath.join("report", rule))


def current_report(spark: SparkSession, layout: ingest.StreamLayout,
                   report_dt: _dt.date = config.DEFAULT_REPORT_DT) -> DataFrame:
    """The report over everything that has arrived, in the columns of the daily report."""
    stored = [_hits_path(layout, rule) for rule in config.REPORT_RULES]
    hits = [spark.read.schema(_HITS).parquet(path) for path in stored if Store(spark, path).exists(path)]
    if not hits:
        return spark.createDataFrame([], schemas.REPORT)
    return report.fraud_report(hits).drop("day").withColumn("report_dt", F.lit(report_dt)).select(
        *rules.REPORT_COLUMNS)

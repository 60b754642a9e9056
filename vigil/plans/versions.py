"""The terminal history stored so that a new snapshot leaves closed versions alone.

Open and closed versions lie apart. ``closed/day=D`` holds the versions that the
snapshot of day D closed and never changes once later days follow;
``open/day=D`` holds all versions open after day D. A new day reads the last open
versions and its own snapshot, and writes its own two folders.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from vigil import schemas
from vigil.config import SENTINEL_DATE
from vigil.operators import history
from vigil.plans.storage import Store
from vigil.session import stored

_BY_DAY = StructType(schemas.DIM_TERMINALS_HIST.fields + [StructField("day", DateType())])


class TerminalVersions:
    """The terminal history stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.store.root, *parts)

    def last_day(self) -> _dt.date | None:
        """The last snapshot day whose open versions are stored whole."""
        days = [name[4:] for name in self.store.children(self._path("open"))
                if name.startswith("day=") and self.store.exists(self._path("open", name, "_SUCCESS"))]
        return _dt.date.fromisoformat(max(days)) if days else None

    def _open(self, last: _dt.date) -> DataFrame:
        return self.spark.read.schema(schemas.DIM_TERMINALS_HIST).parquet(
            self._path("open", f"day={last.isoformat()}"))

    def read(self) -> DataFrame:
        """The whole history as it stands."""
        last = self.last_day()
        if last is None:
            return self.spark.createDataFrame([], schemas.DIM_TERMINALS_HIST)
        closed = self.spark.read.schema(_BY_DAY).parquet(self._path("closed")).where(
            F.col("day") <= F.lit(last)).drop("day")
        return closed.unionByName(self._open(last))

    def apply(self, snapshots: DataFrame) -> list[_dt.date]:
        """Bring the history up to staged registry rows of one or more days; return the days.

        Days after the last one are applied to the open versions only. A late or
        repeated day replaces its stored snapshot, and the history is rebuilt from
        all snapshots. Rows without a file date are left out.
        """
        rows = snapshots.where(F.col("file_date").isNotNull()).select(
            "file_date", "terminal_id", *history.ATTRS)
        days = sorted(r["file_date"] for r in rows.select("file_date").distinct().collect())
        if not days:
            return []
        self.store.overwrite_folders(self._path("snapshots"), rows, "file_date", lambda day: False)
        everything = self.spark.read.schema(rows.schema).parquet(self._path("snapshots"))
        last = self.last_day()
        if last is not None and last < days[0]:
            after = history.apply_snapshots(self._open(last), everything, last)
            newest, replaced = days[-1], lambda day: day > last.isoformat()
        else:
            after = history.terminal_history_scd2(everything)
            newest, replaced = max(days[-1], last or days[-1]), lambda day: True
        after = stored(after, "terminal-versions")
        still_open = F.col("effective_to") == F.lit(SENTINEL_DATE)
        closed = after.where(~still_open).withColumn("day", F.date_add("effective_to", 1))
        self.store.overwrite_folders(self._path("closed"), closed, "day", replaced)
        (after.where(still_open).write.mode("overwrite")
         .parquet(self._path("open", f"day={newest.isoformat()}")))
        return days

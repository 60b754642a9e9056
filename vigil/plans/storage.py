"""Warehouse tables stored as Parquet folders under one root.

Tables replaced whole (staging copies, dimensions, terminal history) are
written as numbered versions; readers take the newest version whose write
committed, so a failed load leaves the previous version readable. Appended
tables (facts, ledger) and the report (one partition per report date) are
plain partitioned Parquet folders. Folders are reached through the Hadoop
file system API, so the same code runs on local disks and cluster storage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from vigil import schemas

# The fourteen warehouse tables: schema and partition columns.
TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "stg_transactions": (schemas.STG_TRANSACTIONS, ("file_date",)),
    "stg_terminals": (schemas.STG_TERMINALS, ("file_date",)),
    "stg_passport_blacklist": (schemas.STG_BLACKLIST, ("file_date",)),
    "stg_clients": (schemas.ACCOUNT_HOLDERS, ()),
    "stg_cards": (schemas.BANK_CARDS, ()),
    "stg_accounts": (schemas.BANK_ACCOUNTS, ()),
    "dwh_fact_transactions": (schemas.FACT_TRANSACTIONS, ("create_dt",)),
    "dwh_fact_passport_blacklist": (schemas.FACT_BLACKLIST, ()),
    "dwh_dim_clients": (schemas.DIM_CLIENTS, ()),
    "dwh_dim_cards": (schemas.DIM_CARDS, ()),
    "dwh_dim_accounts": (schemas.DIM_ACCOUNTS, ()),
    "dwh_dim_terminals_hist": (schemas.DIM_TERMINALS_HIST, ()),
    "rep_fraud": (schemas.REPORT_WITH_ID, ("report_dt",)),
    "meta_load_files": (schemas.LEDGER, ()),
}
# Tables replaced whole on every load, kept as numbered versions.
VERSIONED = ("stg_clients", "stg_cards", "stg_accounts", "dwh_dim_clients", "dwh_dim_cards",
             "dwh_dim_accounts", "dwh_dim_terminals_hist", "dwh_fact_passport_blacklist")
# Quarantined rows and per-batch check counts, kept beside the fourteen tables.
EXTRA = {
    "quarantine_transactions": (
        StructType(schemas.QUARANTINE_TRANSACTIONS.fields + [StructField("file_date", DateType())]),
        ("file_date",)),
    "load_checks": (
        StructType([StructField("file_name", StringType()), StructField("table_name", StringType()),
                    StructField("rule", StringType()),
                    StructField("column_name", StringType()),
                    StructField("violations", LongType()), StructField("batch_date", DateType())]),
        ("batch_date",)),
}


class Store:
    """The warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # File system helpers
    def qualified(self, path: str | None) -> str | None:
        """``path`` with its file system scheme, for comparing locations."""
        if path is None:
            return None
        fs, p = self._fs(path)
        return str(fs.makeQualified(p).toString()).rstrip("/")

    def path(self, table: str) -> str:
        return posixpath.join(self.root, table)

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def has_data(self, table: str) -> bool:
        """True when a table has any committed rows' folder or version."""
        if table in VERSIONED:
            return self.current_path(table) is not None
        return any(not n.startswith(("_", ".")) for n in self.children(self.path(table)))

    # Versioned tables
    def _versions(self, table: str) -> list[int]:
        out = []
        for name in self.children(self.path(table)):
            if name.startswith("v=") and name[2:].isdigit():
                if self.exists(posixpath.join(self.path(table), name, "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        if not versions:
            return None
        return posixpath.join(self.path(table), f"v={versions[-1]:06d}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the next version of a table replaced whole."""
        taken = [int(n[2:]) for n in self.children(self.path(table))
                 if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(taken) + 1) if taken else 1
        df.write.mode("errorifexists").parquet(posixpath.join(self.path(table), f"v={nxt:06d}"))

    # Reading and writing
    def schema(self, table: str) -> StructType:
        return (TABLES.get(table) or EXTRA[table])[0]

    def read(self, table: str) -> DataFrame:
        """The table's committed rows (empty with its schema when there are none)."""
        schema = self.schema(table)
        path = self.current_path(table) if table in VERSIONED else self.path(table)
        if path is None or not self.has_data(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, table: str, df: DataFrame) -> None:
        parts = (TABLES.get(table) or EXTRA[table])[1]
        w = df.select(*self.schema(table).fieldNames()).write.mode("append")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(self.path(table))

    def overwrite_partitions(self, table: str, df: DataFrame,
                             replaces: Callable[[str], bool] = lambda value: False) -> None:
        """Replace a table's partitions; see :meth:`overwrite_folders`."""
        (part,) = (TABLES.get(table) or EXTRA[table])[1]
        self.overwrite_folders(self.path(table), df.select(*self.schema(table).fieldNames()),
                               part, replaces)

    def replace_partition(self, table: str, value: str, df: DataFrame) -> None:
        """Replace one partition by ``df``, which lacks the partition column.

        Rows are written as they come; a write to many partitions has to sort them.
        Sorted rows and running numbers take less room with zstd.
        """
        (part,) = (TABLES.get(table) or EXTRA[table])[1]
        df.write.mode("overwrite").option("compression", "zstd").parquet(posixpath.join(self.path(table), f"{part}={value}"))

    def overwrite_folders(self, path: str, df: DataFrame, part: str,
                          replaces: Callable[[str], bool]) -> None:
        """Replace the partitions that ``df`` has rows for and those that ``replaces`` names.

        ``replaces`` takes a partition value as text (dates as YYYY-MM-DD). A
        partition it names that ``df`` has no rows for becomes empty; all
        others stay as they are.
        """
        due = {name: self.children(posixpath.join(path, name)) for name in self.children(path)
               if name.startswith(f"{part}=") and replaces(name.partition("=")[2])}
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(path))
        nothing = self.spark.createDataFrame([], df.drop(part).schema)
        for name, files in due.items():
            folder = posixpath.join(path, name)
            # Every write names its files anew, so unchanged names mean no new rows.
            if sorted(self.children(folder)) == sorted(files):
                nothing.write.mode("overwrite").parquet(folder)


def _database_location(spark: SparkSession, database: str) -> str | None:
    for row in spark.sql(f"DESCRIBE DATABASE {database}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def create_warehouse_tables(spark: SparkSession, root: str, database: str = "dwh") -> list[str]:
    """Create the warehouse namespace and its empty tables, leaving existing ones untouched.

    Tables are registered in the session catalog over folders under
    ``root`` with fixed schemas; a table that already exists keeps its data.
    Returns the table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    store = Store(spark, root)
    # A session may hold several warehouses; the catalog names only the one the
    # namespace was created for, the others are reached by path.
    register = store.qualified(_database_location(spark, database)) == store.qualified(root)
    for name, (schema, parts) in {**TABLES, **EXTRA}.items():
        if name in VERSIONED:
            if store.current_path(name) is None:
                store.replace(name, spark.createDataFrame([], schema))
            continue
        if not register:
            continue
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet"
                  f"{part} LOCATION '{store.path(name)}'")
    return list(TABLES)

"""Export of the report and warehouse tables to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                  mode: str = "overwrite", batch_size: int = 10_000,
                  partitions: int | None = None) -> None:
    """Write each DataFrame to the table of its name through Spark's JDBC writer.

    Every task opens its own connection and inserts its rows in batches, so
    the export is parallel; ``partitions`` caps the concurrent connections
    the database sees. ``properties`` carries ``user``, ``password`` and
    ``driver``.
    """
    for name, df in tables.items():
        out = df.coalesce(partitions) if partitions else df
        (out.write.mode(mode).option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))

"""Exact deduplication with keyed state that never expires.

A stream keeps one entry per distinct digest in a disk-backed state store:
how many rows had it, which row is to stay and where that row lies. Rows whose
digest was seen more than once are then compared byte for byte.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vigil.session import scratch_dir, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Many small stores: no disk space reserved ahead for each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def with_locator(docs: DataFrame) -> DataFrame:
    """``docs`` as files, so each row has a lasting place: its file and its row there.

    A table read straight from files is used as it is. Any other is stored first:
    after a join or an explode, for one, several rows share a row of a file.
    """
    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            docs.select("_metadata.row_index")
            return docs
        except AnalysisException:
            pass
    return stored(docs, "documents")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def keep_state(feed: DataFrame, feed_path: str, state_path: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows stored at ``feed_path`` through keyed state.

    Returns digest, best (the row that stays) and group_size. Each micro-batch
    writes the entries it changed; the last version of an entry counts. Started
    again with the same ``state_path``, the stream reads only files that are
    new and compares them with everything seen before.
    """
    spark = feed.sparkSession
    reader = spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(feed_path).groupBy("digest").agg(
        F.max("entry").alias("best"), F.count(F.lit(1)).alias("group_size"))
    changes = f"{state_path}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    with _settings(spark, STATE_SETTINGS):
        (state.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{state_path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    schema = state.schema.add("batch", "long")
    latest = spark.read.schema(schema).parquet(changes).groupBy("digest").agg(
        F.max(F.struct("batch", "best", "group_size")).alias("last"))
    return latest.select("digest", "last.best", "last.group_size")


def _split_collisions(docs: DataFrame, rows: DataFrame, state: DataFrame) -> DataFrame:
    """Compare the full bytes behind every repeated digest.

    Returns ``state`` with a column ``content``: null where all rows of a digest
    hold the same bytes. A digest shared by different texts gets one entry per
    text instead, told apart by ``content``.
    """
    repeated = state.where("group_size > 1").select("digest")
    hits = rows.join(repeated, "digest", "left_semi").select("digest", "place")
    texts = docs.select(_place().alias("place"), normalised(F.col("text")).alias("content"))
    compared = texts.join(hits, "place").select("digest", "content")
    return compared.groupBy("digest").agg(
        F.min("content").alias("low"), F.max("content").alias("high")).where(
        "low != high").select("digest")


def _place() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def mark_duplicates(docs: DataFrame, digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Every row's place with doc_id, text_sha256, keep_id, group_size and kept.

    Texts are equal when they are identical after white space is deleted. Of
    equal texts the row with the most code points stays, then the one with the
    smallest doc_id (null last), then the later place. ``digest`` hashes the
    normalised text; texts that collide under it are told apart by their bytes.
    """
    spark = docs.sparkSession
    docs = with_locator(docs)
    text = docs.select(_place().alias("place"), "doc_id",
                       F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       normalised(F.col("text")).alias("content"))
    # ~doc_id turns the order of ids round without overflow.
    entry = F.struct("n_chars", F.bitwise_not("doc_id").alias("reversed_id"), "place")
    feed = text.select(digest(F.col("content")).alias("digest"), entry.alias("entry"),
                       F.sha2("content", 256).alias("text_sha256"))
    feed_path = scratch_dir(spark, "dedup-feed")
    feed.write.parquet(feed_path)
    rows = spark.read.schema(feed.schema).parquet(feed_path)
    state = stored(keep_state(feed, feed_path, scratch_dir(spark, "dedup-state")), "dedup-groups")

    located = rows.select("digest", F.col("entry.place").alias("place"))
    collided = stored(_split_collisions(docs, located, state), "dedup-collisions")
    if not collided.isEmpty():
        state, rows = _regroup(docs, rows, state, collided)
    best = F.bitwise_not("best.reversed_id")
    return rows.join(state, "digest").select(
        F.col("entry.place").alias("place"), F.bitwise_not("entry.reversed_id").alias("doc_id"),
        best.alias("keep_id"), "group_size", (F.col("entry") == F.col("best")).alias("kept"),
        "text_sha256")


def _regroup(docs: DataFrame, rows: DataFrame, state: DataFrame,
             collided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the rows of collided digests by their bytes instead."""
    apart = rows.join(collided, "digest", "left_semi")
    texts = docs.select(_place().alias("place"), normalised(F.col("text")).alias("content"))
    apart = apart.withColumn("place", F.col("entry.place")).join(texts, "place").select(
        F.concat_ws(":", "digest", "content").alias("digest"), "entry", "text_sha256")
    groups = apart.groupBy("digest").agg(F.max("entry").alias("best"),
                                         F.count(F.lit(1)).alias("group_size"))
    rest = rows.join(collided, "digest", "left_anti")
    return (state.join(collided, "digest", "left_anti").unionByName(groups),
            rest.unionByName(apart))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Null, empty and all-white texts are equal to each other. Rows repeated with
    the same doc_id count as separate rows, of which one stays. An empty table
    gives no rows; columns besides doc_id and text are not read.
    """
    return mark_duplicates(docs).drop("place")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they were."""
    docs = with_locator(docs)
    kept = mark_duplicates(docs).where("kept").select("place")
    columns = docs.columns
    row = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), _place().alias("place"))
    return row.join(kept, "place").select("row.*")

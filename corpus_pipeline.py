"""Turns a table of documents into encoded training text, stage by stage.

Each stage works on all that the one before it kept and is written as Parquet,
so a stopped run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vigil.llm import byte_network, exact_dedup, jobs, simhash
from vigil.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = byte_network.train(docs, labels.where(~byte_network.held_out()))
    return byte_network.score(docs, model).where("predicted = 1").select(*docs.columns)


def exactly_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents that are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def nearly_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates.

    The first has the smallest doc_id. Different texts that share one, or have
    none, are told apart by their hashes.
    """
    row = F.struct(F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"),
                                     shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, row == first["first"], "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Brings domains, languages and sources to their target weights."""
    return jobs.mix_by_source(docs).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document with their places in the text, and the text they decode to."""
    return jobs.encoded_pieces(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exactly_once),
    ("near dedup", nearly_once),
    ("source mixing", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

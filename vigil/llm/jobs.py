"""Ready-to-run jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vigil.llm import (
    byte_network, exact_dedup, mixing, pieces, quality_rules, secret_ledger, sentence_spans, simhash,
    suffixes)
from vigil.session import scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in two bits at most."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"),
                                   shingle_words=3, max_distance=2)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the equal one that stays, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it passes the rules."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def encoded_pieces(docs: DataFrame, model_dir: str | None = None) -> DataFrame:
    """``docs`` encoded with the model in ``model_dir``, by default the folder TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, os.path.join(
        model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    encoded = encoded_pieces(_table(spark, tables_dir, "documents"))
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from the labelled ones.

    A quarter of the ids, chosen by checksum, is held out of the training.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = byte_network.train(docs, labels.where(~byte_network.held_out()))
    return byte_network.score(docs, model).select(
        "doc_id", byte_network.held_out().alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the sentences of passages that an earlier document holds."""
    return sentence_spans.remove_repeated_passages(_table(spark, tables_dir, "documents"))


# The one large source is a domain of its own; relative weights among siblings.
CRAWL_SOURCES = ["src0"]
MIXTURE = {("crawl",): 0.4, ("curated",): 0.6,
           **{(domain, lang): share for domain in ("crawl", "curated")
              for lang, share in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mixed to the target weights of domains, languages and sources."""
    mixed = mix_by_source(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "lang", "source", "epoch")


def mix_by_source(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to ``MIXTURE``, counting words as tokens."""
    domain = F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("curated")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return mixing.mix(docs, domain, MIXTURE, words)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What documents lose when 50-byte strings of earlier documents are removed."""
    cut = suffixes.remove_repeated_bytes(_table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


NAMED_SECRETS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, from a ledger begun anew.

    Spans are written kind:start:end; ``base_sha256`` covers those of the counted kinds.
    """
    found = secret_ledger.scan(_table(spark, tables_dir, "documents"),
                               scratch_dir(spark, "secret-ledger"), ["doc_id"])

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(of((kind,))).cast("long").alias(f"n_{kind}") for kind in NAMED_SECRETS]
    return found.select("doc_id", *counts, F.sha2(written(of(NAMED_SECRETS)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))

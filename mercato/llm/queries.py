"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    language_id,
    language_model,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    sharding,
    site_quality,
    vector_search,
)
from mercato.session import ensure_checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's JSON text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_divergence",
        "word_divergence",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the one with the least id stands for its class."""
    classes = near_duplicates.duplicate_classes(_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [
        F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    digest = F.sha2(personal_data.described(F.col("base_spans")), 256)
    return found.select(
        "doc_id", *counts, digest.alias("base_sha256"), personal_data.described(F.col("spans")).alias("spans")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_definition())


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix of sources by the square root of their sizes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.with_positions(mixing.scheduled(docs, mixing.target_weights(docs)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every 50th one."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good and not toxic, from its text, source and language section."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    tables = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    return site_quality.judge_documents(*tables, good, F.col("source"), F.col("lang"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-likelihood of every document; one in seven is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = language_model.score_documents(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in four is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4 == 2
    found = language_id.predict_language(_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

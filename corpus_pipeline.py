"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and the folder of
the source tables. All but the last return documents with their columns as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.mixing import in_mix_order, mix_documents
from mercato.llm.near_duplicates import drop_near_duplicates
from mercato.llm.packing import pack_documents
from mercato.llm.personal_data import mask_personal_data
from mercato.llm.quality_rules import keep_passing
from mercato.llm.queries import tokenizer_definition
from mercato.session import ensure_checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return keep_passing(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that keeps the sources at their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces and their token ids, in training sequences of 2048 tokens that follow the source mix.

    Stored rows have no order, so the mix is worked out again from the documents.
    """
    return pack_documents(in_mix_order(docs.select("doc_id", "source", "text")), tokenizer_definition(), keep_ids=True, order="place")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the checkpoint folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

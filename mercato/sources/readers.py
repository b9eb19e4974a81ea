"""Scans of replicated feeds and small lookup files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of feed ``name`` under ``base``: a Parquet file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan a replicated Parquet table with its declared schema.

    Only declared columns are read, so column pruning and filter pushdown
    reach the Parquet scan.
    """
    return spark.read.schema(schema).parquet(location)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one of the known raw feeds under ``base`` by its name."""
    return read_source(spark, table_path(base, name), RAW_SCHEMAS[name])


class Feeds:
    """Lazy accessor for the raw feeds under one folder: ``Feeds(spark, base).web_pages``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


LOOKUPS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "plans", "lookups")
#: Lookups of more rows are joined by a shuffle.
BROADCAST_ROWS = 100_000


def sized(lookup: DataFrame) -> DataFrame:
    """The lookup, marked for a broadcast if it is small enough; only as many rows are counted."""
    small = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(lookup) if small else lookup


def load_lookup(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV lookup with a header and declared column types; values of another type are an error."""
    return sized(spark.read.csv(path, header=True, schema=schema, mode="FAILFAST"))


def packaged_lookup(spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
    """A lookup that the library brings along; executors need not have its file."""
    with open(os.path.join(LOOKUPS, f"{name}.csv"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    return sized(spark.read.csv(spark.sparkContext.parallelize(lines, 1), header=True, schema=schema, mode="FAILFAST"))

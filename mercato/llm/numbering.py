"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_of(rows: DataFrame, ids: list[str]) -> Column:
    """A chunk number from the ids alone, so a rerun task deals its rows the same way.

    There are as many chunks as shuffle partitions, a setting that follows the data's size.
    """
    chunks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*ids), F.lit(chunks)).cast("int")


def stretch_of(rows: DataFrame, share: Column) -> Column:
    """A chunk number that grows with ``share``, which runs from 0 to 1 over the rows.

    There are several chunks for each shuffle partition, so denser stretches spread out.
    """
    chunks = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.floor(share * chunks).cast("int")


def number_within(rows: DataFrame, group: str, ids: list[str], name: str, chunk_by: Column | None = None) -> DataFrame:
    """Add ``name``: a number from 0 without gaps within each ``group`` (no nulls), ordered by chunk and ids.

    A group may hold most of all rows. Its rows are numbered in chunks, each
    starting where the chunks before it end, so no task holds a whole group. With a
    ``chunk_by`` that never falls along the ids, the numbers follow the ids alone.
    """
    chunk, first, count = f"{name}__chunk", f"{name}__first", f"{name}__count"
    dealt = rows.withColumn(chunk, chunk_of(rows, ids) if chunk_by is None else chunk_by)
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, chunk)
        .agg(F.count(F.lit(1)).alias(count))
        .select(group, chunk, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(first))
    )
    within = Window.partitionBy(group, chunk).orderBy(*ids)
    return (
        dealt.withColumn(name, F.row_number().over(within).cast("long") - 1)
        .join(starts, [group, chunk])
        .withColumn(name, F.col(name) + F.col(first))
        .drop(chunk, first)
    )

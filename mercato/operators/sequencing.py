"""Ordered sequence numbers and neighbours per key, safe against hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; a crawler visitor holding a third of all events would then be one
task over a third of the data. These helpers partition the window by
``(key, time bucket)`` instead and repair the bucket edges with a per-bucket
summary, which has at most one row per key and bucket. The summary's own
window is per key, but its size is bounded by the number of buckets in the
key's time range, not by the key's row count.

The bucket is ``floor(unix_seconds(ts) / bucket_seconds)``; it never decreases
along the ordering because the ordering starts with ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(bucket_seconds))


def _placed(df: DataFrame, keys: Sequence[str], ts: str, bucket_seconds: int) -> DataFrame:
    """The rows that have a key and a time, with their bucket.

    Each of them finds its bucket's summary, so that can be a left join. Spark leaves such a join
    out, with all that leads to it, where a caller doesn't use the numbers.
    """
    complete = [F.col(c).isNotNull() for c in (*keys, ts)]
    return df.where(reduce(and_, complete)).withColumn(BUCKET, time_bucket(ts, bucket_seconds))


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    bucket_seconds: int = 3600,
    seq: str = "seq",
    prev: str | None = "prev_ts",
    next_: str | None = None,
) -> DataFrame:
    """Add the row number and the previous and next ``ts`` of each row within its key.

    Rows are ordered by ``(ts, *tiebreak)``; the tiebreak must make the order
    total. Keys must be non-NULL. Equivalent to ``row_number``, ``lag(ts)`` and
    ``lead(ts)`` over ``Window.partitionBy(keys).orderBy(ts, *tiebreak)``.
    """
    keys = list(keys)
    bucketed = _placed(df, keys, ts, bucket_seconds)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    local = (
        bucketed.withColumn("__rn", F.row_number().over(w))
        .withColumn("__prev_local", F.lag(ts).over(w))
        .withColumn("__next_local", F.lead(ts).over(w))
    )
    summary = bucketed.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("__n"), F.min(ts).alias("__first"), F.max(ts).alias("__last")
    )
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(
        *keys,
        BUCKET,
        F.coalesce(F.sum("__n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last").over(wk).alias("__prev_bucket"),
        F.lead("__first").over(wk).alias("__next_bucket"),
    )
    out = local.join(summary, [*keys, BUCKET], "left").withColumn(seq, (F.col("__offset") + F.col("__rn")).cast("bigint"))
    if prev:
        out = out.withColumn(prev, F.coalesce("__prev_local", "__prev_bucket"))
    if next_:
        out = out.withColumn(next_, F.coalesce("__next_local", "__next_bucket"))
    return out.drop(BUCKET, "__rn", "__prev_local", "__next_local", "__offset", "__prev_bucket", "__next_bucket")


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
    number: str = "session_number",
    next_gap: str = "next_gap_s",
) -> DataFrame:
    """Number gap-based sessions per key.

    A session starts at a key's first row or when the whole-second gap to the
    previous row (both truncated to the second) exceeds ``gap_seconds``.
    ``number`` counts sessions from 1; ``next_gap`` is the whole-second gap to
    the next row when that row is in the same session, else NULL.
    Keys must be non-NULL.

    Buckets are no longer than the gap, so all rows of one are in the same session. Sessions thus
    follow from the first and last time of each bucket, which are found before any row is moved.
    """
    keys = list(keys)
    bucket_seconds = min(bucket_seconds, gap_seconds + 1)
    secs = F.unix_seconds(F.col(ts))
    bucketed = _placed(df, keys, ts, bucket_seconds).withColumn("__s", secs)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    local = bucketed.withColumn("__next_s", F.lead("__s").over(w))
    summary = bucketed.groupBy(*keys, BUCKET).agg(F.min("__s").alias("__first"), F.max("__s").alias("__last"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    prev_last = F.lag("__last").over(wk)
    summary = summary.withColumn("__prev_bucket", prev_last).withColumn("__next_bucket", F.lead("__first").over(wk))
    starts = F.col("__prev_bucket").isNull() | ((F.col("__first") - F.col("__prev_bucket")) > gap_seconds)
    summary = summary.withColumn("__starts", F.when(starts, 1).otherwise(0)).select(
        *keys,
        BUCKET,
        "__next_bucket",
        F.sum("__starts").over(wk.rowsBetween(Window.unboundedPreceding, 0)).alias("__session"),
    )
    out = local.join(summary, [*keys, BUCKET], "left")
    nxt = F.coalesce("__next_s", "__next_bucket")
    gap = nxt - F.col("__s")
    out = out.withColumn(number, F.col("__session").cast("bigint")).withColumn(
        next_gap, F.when(nxt.isNotNull() & (gap <= gap_seconds), gap.cast("bigint"))
    )
    return out.drop(BUCKET, "__s", "__next_s", "__next_bucket", "__session")


def rank_within(df: DataFrame, key: str, order: Sequence[str], rank: str = "rank", size: str = "group_size") -> DataFrame:
    """Add each row's place from 0 in its ``key`` by ``order``, and the number of the key's rows.

    The order must be total. Rows are dealt to ranges of it, so a key with most of all rows is
    ranked by many tasks. The ranges come from a sample and are written to the checkpoint folder,
    so that a rerun task doesn't draw others.
    """
    dealt = df.repartitionByRange(key, *order).withColumn("__range", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy(key, "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        key,
        "__range",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
        F.sum("__n").over(Window.partitionBy(key)).alias(size),
    )
    place = F.row_number().over(Window.partitionBy(key, "__range").orderBy(*order)) - 1
    ranked = dealt.withColumn("__place", place).join(starts, [key, "__range"])
    return ranked.withColumn(rank, F.col("__start") + F.col("__place")).drop("__range", "__place", "__start")

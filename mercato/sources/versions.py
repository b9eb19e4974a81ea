"""Version filters for replicated feeds that hold several loads of one id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` equals the greatest non-NULL version of their key.

    Ties all survive and exact copies collapse to one row; rows with a NULL
    version never qualify. NULL key parts group together (window semantics).
    One shuffle by key; the greatest version is a windowed ``max``.
    """
    w = Window.partitionBy(*keys)
    top = F.max(version).over(w)
    return df.withColumn("__top", top).filter(F.col(version) == F.col("__top")).drop("__top").dropDuplicates()


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the greatest by ``order``, then by the remaining columns.

    NULLs sort lowest. Implemented as a grouped ``max`` of a struct, so copies
    of one key are combined map-side before the shuffle and a key with many
    loads never reaches one task whole.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


#: Bits that mark repeated ids, as one table of 8 MB at most. Ids that share a bit with a repeated one are compared too.
MARKS = 1 << 26


def latest_load(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The same rows as ``latest_row``, for large feeds in which most ids are loaded once.

    Only rows whose id may occur again are sent to be compared. The others stay where they are, so what
    is shuffled and sorted is in proportion to the repeated loads. ``df`` is read twice.
    """
    hashed = F.xxhash64(*keys)
    mark = F.pmod(hashed, F.lit(MARKS)) + 1
    again = df.groupBy(hashed.alias("__hash")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    again_mark = F.pmod("__hash", F.lit(MARKS)) + 1
    marks = (
        again.select(F.bitmap_bucket_number(again_mark).alias("__marks"), F.bitmap_bit_position(again_mark).alias("__bit"))
        .repartition("__marks")
        .groupBy("__marks")
        .agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    )
    byte = F.expr("cast(conv(hex(substring(__bits, cast(__bit div 8 as int) + 1, 1)), 16, 10) as int)")
    marked = (
        df.withColumns({"__marks": F.bitmap_bucket_number(mark), "__bit": F.bitmap_bit_position(mark)})
        .join(F.broadcast(marks), "__marks", "left")
        .withColumn("__again", F.coalesce(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1, F.lit(False)))
        .select(*df.columns, "__again")
    )
    once, repeated = marked.where("NOT __again").drop("__again"), marked.where("__again").drop("__again")
    return once.unionByName(latest_row(repeated, keys, order))


def earliest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the least by ``order``, then by the remaining columns.

    NULLs sort lowest. The mirror of ``latest_row``, combined map-side the same way.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def union_sources(frames: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Stack feeds by column name, tagging each row with its feed name.

    Columns missing from a feed become NULL; duplicates are kept.
    """
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(column, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one feed")
    return out

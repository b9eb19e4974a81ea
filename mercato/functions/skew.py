"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable(df: DataFrame, key: str) -> DataFrame:
    """An aggregate by ``key`` (text or a whole number) in a form whose join can split a hot key's rows.

    Spark divides the other side's rows of one key over several tasks only where both
    sides are shuffled for the join. An aggregate by the same key is not shuffled again,
    unless its key is computed anew, as here. The aggregate is the smaller side, so the
    added shuffle costs little.
    """
    text = df.schema[key].dataType.simpleString() == "string"
    return df.withColumn(key, F.concat(F.col(key), F.lit("")) if text else F.col(key).bitwiseOR(F.lit(0)))

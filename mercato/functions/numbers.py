"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n / d)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def round_half_up(c: str | Column, scale: int, precision: int = 18) -> Column:
    """Round a decimal half up to ``scale`` places, typed ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")

"""Date differences that count unit boundaries, as warehouse ``datediff`` does.

Spark's ``timestampdiff`` counts whole elapsed units (31 January to 1 February
is 0 months); these helpers count boundaries crossed instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between two instants truncated to the second."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``."""
    return F.floor(F.unix_seconds(_col(end)) / 60) - F.floor(F.unix_seconds(_col(start)) / 60)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference (UTC)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def weeks_between(start: str | Column, end: str | Column) -> Column:
    """Days between the Monday week starts of both instants, divided by 7."""
    return (F.datediff(F.date_trunc("week", _col(end)), F.date_trunc("week", _col(start))) / 7).cast("bigint")


def months_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed: difference of ``12 * year + month``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("bigint")


def month_start(c: str | Column) -> Column:
    """First day of the instant's calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")

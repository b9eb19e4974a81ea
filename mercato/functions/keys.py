"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: str | Column) -> Column:
    """Lower-hex MD5 of the parts as text joined by '-', a NULL part taken as ''.

    Deterministic across runs and engines, so facts can be re-keyed without a
    lookup of previously issued keys.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def key_of(part: str | Column) -> Column:
    """Lower-hex MD5 of one value as text; NULL stays NULL."""
    return F.md5(_col(part).cast("string"))

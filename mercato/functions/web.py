"""URL and user-agent parsing with built-in regular expressions.

``parse_url`` rejects URLs with spaces, so hosts and query values are taken
with ``regexp_extract``; an empty match becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" optional userinfo "@", then the host up to the first '/', '?', '#' or ':'.
_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^/?#:]*)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def url_host(url: str | Column) -> Column:
    """Host part of an absolute URL; NULL when absent."""
    return _empty_to_null(F.regexp_extract(_col(url), _HOST_PATTERN, 1))


def strip_www(host: str | Column) -> Column:
    """Remove every 'www.' from a host."""
    return F.replace(_col(host), F.lit("www."), F.lit(""))


def query_param(url: str | Column, name: str) -> Column:
    """Value of query parameter ``name`` in a URL; NULL when absent or empty."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return _empty_to_null(F.regexp_extract(_col(url), pattern, 1))


def device_category(user_agent: str | Column) -> Column:
    """Device class from a user agent.

    'Android' when the agent contains it in any case; otherwise the word after
    the first '(' (up to the next space, ';' removed) decides: iPhone, Tablet
    (iPad, iPod), Desktop (Windows, Macintosh, X11), else Uncategorized.
    """
    ua = _col(user_agent)
    device = F.replace(F.split_part(F.split_part(ua, F.lit("("), F.lit(2)), F.lit(" "), F.lit(1)), F.lit(";"), F.lit(""))
    return (
        F.when(F.lower(ua).contains("android"), F.lit("Android"))
        .when(device == "iPhone", F.lit("iPhone"))
        .when(device.isin("iPad", "iPod"), F.lit("Tablet"))
        .when(device.isin("Windows", "Macintosh", "X11"), F.lit("Desktop"))
        .otherwise(F.lit("Uncategorized"))
    )

"""Reusable column expressions shared by the operators."""

from mercato.functions.dates import (
    days_between,
    minutes_between,
    months_between,
    seconds_between,
    weeks_between,
)
from mercato.functions.keys import hash_key, key_of
from mercato.functions.numbers import ratio, round_half_up, zero_if_null
from mercato.functions.web import device_category, query_param, strip_www, url_host

__all__ = [
    "days_between",
    "device_category",
    "hash_key",
    "key_of",
    "minutes_between",
    "months_between",
    "query_param",
    "ratio",
    "round_half_up",
    "seconds_between",
    "strip_www",
    "url_host",
    "weeks_between",
    "zero_if_null",
]

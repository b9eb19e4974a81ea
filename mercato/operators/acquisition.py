"""Where traffic comes from: sessions by channel and referring site, with names looked up.

Lookups are tables of the user's own. They are broadcast if they turn out to be small, and
joined like any other table if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import month_start
from mercato.functions.skew import splittable
from mercato.operators.web import map_event_types

NO_SITE = "none"


def referring_sites(hosts: DataFrame, listed: DataFrame) -> DataFrame:
    """The site of each distinct ``referrer_host``: ``referrer_medium`` and ``referrer_source``.

    ``listed`` has ``host``, ``medium`` and ``source``. A host belongs to the longest listed one that
    it equals or is a subdomain of, in any case; hosts without one are left out. Where a host is listed
    twice, the first medium and source in order count.
    """
    known = listed.where("host IS NOT NULL").groupBy(F.lower("host").alias("suffix"))
    known = known.agg(F.min(F.struct("medium", "source")).alias("site"))
    hosts = hosts.select("referrer_host").where("referrer_host IS NOT NULL").distinct()
    labels = F.split(F.lower("referrer_host"), r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    matched = hosts.select("referrer_host", F.explode(suffixes).alias("suffix")).join(known, "suffix")
    longest = matched.groupBy("referrer_host").agg(F.max_by("site", F.length("suffix")).alias("site"))
    return longest.select(
        "referrer_host",
        F.coalesce("site.medium", F.lit(NO_SITE)).alias("referrer_medium"),
        F.coalesce("site.source", F.lit(NO_SITE)).alias("referrer_source"),
    )


def acquisition_report(sessions: DataFrame, events: DataFrame, hosts: DataFrame, event_types: DataFrame) -> DataFrame:
    """Sessions, users, baskets and orders by month, channel and referring site.

    ``event_types`` names the events that count under another type (see ``map_event_types``).
    """
    named = map_event_types(events.where("session_id IS NOT NULL").select("session_id", "event_type"), event_types)
    bought = named.where(F.col("event_type").isin("product_added", "order_completed")).groupBy("session_id")
    bought = bought.agg(
        F.count_if(F.col("event_type") == "product_added").alias("adds"),
        F.count_if(F.col("event_type") == "order_completed").alias("orders"),
    )
    sites = splittable(referring_sites(sessions, hosts), "referrer_host")
    placed = sessions.join(sites, "referrer_host", "left").join(bought, "session_id", "left")
    site = [F.coalesce(c, F.lit(NO_SITE)).alias(c) for c in ("referrer_medium", "referrer_source")]
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return placed.groupBy(month_start("session_start_ts").alias("month"), "channel", *site).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("blended_user_id").alias("users"),
        F.count_if(F.col("user_session_number") == 1).alias("new_users"),
        F.count_if("is_bounced_session").alias("bounced_sessions"),
        total("adds").alias("product_adds"),
        total("orders").alias("orders"),
    )

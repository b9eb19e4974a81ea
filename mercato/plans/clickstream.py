"""Clickstream jobs: events, identities, sessions and attribution from raw tracker feeds.

Each function takes a session and the folder holding the raw feeds and
returns the published table as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import acquisition
from mercato.operators import attribution as attr
from mercato.operators.web import Clickstream
from mercato.sources.readers import Feeds, load_lookup, packaged_lookup


def clickstream(spark: SparkSession, data_dir: str, **options) -> Clickstream:
    feeds = Feeds(spark, data_dir)
    return Clickstream(feeds.web_pages, feeds.web_tracks, **options)


def web_events_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, sessionized page and track calls; one row per message."""
    return clickstream(spark, data_dir).events_fact


def user_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's last seen user id, with first and last activity."""
    return clickstream(spark, data_dir).identities


def web_sessions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visitor session with engagement, tags, channel and user cadence."""
    return clickstream(spark, data_dir).sessions


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = clickstream(spark, data_dir)
    conversions = attr.first_conversions(cs.blended_events)
    return attr.conversion_paths(cs.sessions, conversions)


def attribution_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four attribution models' credits for each converting user's sessions up to the first order."""
    return conversion_paths(spark, data_dir).select(*attr.ATTRIBUTION_FACT_COLUMNS)


def attribution_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution credits summed per session day and landing ad."""
    ads = Feeds(spark, data_dir).ad_loads
    return attr.attribution_by_ad(conversion_paths(spark, data_dir), ads)


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of conversions, by how many would be lost without it."""
    cs = clickstream(spark, data_dir)
    return attr.data_driven_attribution(cs.sessions, attr.first_conversions(cs.blended_events))


def acquisition_report(spark: SparkSession, data_dir: str, hosts_csv: str | None = None, event_types_csv: str | None = None) -> DataFrame:
    """Monthly traffic, baskets and orders by channel and referring site.

    The CSV files name referring hosts (``host, medium, source``) and other spellings of event types
    (``event_type_original, event_type_mapped``); the library has its own for both.
    """
    lookups = {
        "referring_hosts": (hosts_csv, "host string, medium string, source string"),
        "event_types": (event_types_csv, "event_type_original string, event_type_mapped string"),
    }
    hosts, types = (
        load_lookup(spark, path, schema) if path else packaged_lookup(spark, name, schema) for name, (path, schema) in lookups.items()
    )
    cs = clickstream(spark, data_dir)
    return acquisition.acquisition_report(cs.sessions, cs.events_fact, hosts, types)

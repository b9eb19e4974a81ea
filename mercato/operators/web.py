"""Clickstream: conform tracker calls, stitch identities and sessionize.

The event table is built once from both feeds and read by identities,
sessions, attribution and the CRM web history. Sessions are numbered per
visitor in time buckets (see ``operators.sequencing``) so a crawler visitor
never lands in one task, and rolled up with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import minutes_between, seconds_between
from mercato.functions.keys import hash_key
from mercato.functions.web import device_category, query_param, strip_www, url_host
from mercato.functions.skew import splittable
from mercato.operators.sequencing import BUCKET, gap_sessions, ordered_neighbours, time_bucket
from mercato.sources.versions import latest_load, union_sources

UTM_FIELDS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]

# Channel by exact utm_medium; any other medium is 'Referral' with a referrer host, else 'Direct'.
DEFAULT_CHANNELS = {"cpc": "Paid Search", "ppc": "Paid Search", "email": "Email", "social": "Social"}

# What a session takes from its first event.
LANDING = [*UTM_FIELDS, "referrer_host", "page_url", "device_category"]

# Order of events within a visitor: time, then message id, then feed.
EVENT_ORDER = ["event_ts", "event_id", "event_source"]

_RAW_EVENT_COLUMNS = [
    "event_source",
    "event_id",
    "event_type",
    "event_ts",
    "visitor_id",
    "user_id",
    "page_url",
    "page_title",
    "event_details",
    "referrer_url",
    "user_agent",
    "raw_utm_source",
    "raw_utm_medium",
    "raw_utm_campaign",
    "raw_utm_content",
    "raw_utm_term",
    "loaded_at",
]


def _utm_raw() -> list[Column]:
    return [
        F.col("context_campaign_source").alias("raw_utm_source"),
        F.col("context_campaign_medium").alias("raw_utm_medium"),
        F.col("context_campaign_name").alias("raw_utm_campaign"),
        F.col("context_campaign_content").alias("raw_utm_content"),
        F.col("context_campaign_term").alias("raw_utm_term"),
    ]


def conform_page_events(pages: DataFrame) -> DataFrame:
    """Page calls as events of type 'Page View' with the page title as details."""
    return pages.select(
        F.col("id").alias("event_id"),
        F.lit("Page View").alias("event_type"),
        F.col("received_at").alias("event_ts"),
        F.col("anonymous_id").alias("visitor_id"),
        F.col("user_id"),
        F.col("url").alias("page_url"),
        F.col("context_page_title").alias("page_title"),
        F.col("context_page_title").alias("event_details"),
        F.col("context_page_referrer").alias("referrer_url"),
        F.col("context_user_agent").alias("user_agent"),
        *_utm_raw(),
        F.col("uuid_ts").alias("loaded_at"),
    )


def conform_track_events(tracks: DataFrame) -> DataFrame:
    """Track calls as events typed by their event name, with the event text as details."""
    return tracks.select(
        F.col("id").alias("event_id"),
        F.col("event").alias("event_type"),
        F.col("received_at").alias("event_ts"),
        F.col("anonymous_id").alias("visitor_id"),
        F.col("user_id"),
        F.col("context_page_url").alias("page_url"),
        F.lit(None).cast("string").alias("page_title"),
        F.col("event_text").alias("event_details"),
        F.col("context_page_referrer").alias("referrer_url"),
        F.col("context_user_agent").alias("user_agent"),
        *_utm_raw(),
        F.col("uuid_ts").alias("loaded_at"),
    )


def conformed_calls(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """Both feeds as events, every load of a message included."""
    return union_sources({"page": conform_page_events(pages), "track": conform_track_events(tracks)}, "event_source")


def latest_messages(events: DataFrame) -> DataFrame:
    """One row per (feed, message id): the load with the greatest ``loaded_at``.

    Exact copies collapse. Messages loaded once are not shuffled.
    """
    return latest_load(events, ["event_source", "event_id"], ["loaded_at"])


def enrich_events(events: DataFrame) -> DataFrame:
    """Add URL parts, lower-cased UTM tags and the device category."""
    return events.select(
        "*",
        url_host("page_url").alias("page_url_host"),
        strip_www(url_host("referrer_url")).alias("referrer_host"),
        query_param("page_url", "gclid").alias("gclid"),
        *[F.lower(F.col(f"raw_{u}")).alias(u) for u in UTM_FIELDS],
        device_category("user_agent").alias("device_category"),
    ).drop(*[f"raw_{u}" for u in UTM_FIELDS])


def map_event_types(events: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Optionally rename event types through a ``(event_type_original, event_type_mapped)`` lookup.

    Matching is exact; unmapped types are kept, and the original stays in
    ``event_type_original``. Where a type is listed twice, the first name in order counts.
    """
    if mapping is None:
        return events
    lk = mapping.groupBy("event_type_original").agg(F.min("event_type_mapped").alias("event_type_mapped"))
    joined = events.withColumn("event_type_original", F.col("event_type")).join(
        lk, on="event_type_original", how="left"
    )
    return joined.withColumn("event_type", F.coalesce("event_type_mapped", "event_type_original")).drop(
        "event_type_mapped"
    )


def web_events(pages: DataFrame, tracks: DataFrame) -> DataFrame:
    """The deduplicated, enriched union of page and track calls (not yet sessionized)."""
    return enrich_events(latest_messages(conformed_calls(pages, tracks)))


def sessionize_events(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_number``, ``session_id`` and ``time_on_page_s`` per visitor.

    Events of NULL visitors bypass the window and get NULL session columns.
    """
    known = events.filter(F.col("visitor_id").isNotNull())
    numbered = gap_sessions(
        known,
        ["visitor_id"],
        "event_ts",
        ["event_id", "event_source"],
        gap_seconds=gap_seconds,
        bucket_seconds=bucket_seconds,
        number="session_number",
        next_gap="__next_gap",
    )
    numbered = numbered.withColumn("session_id", hash_key("visitor_id", "session_number")).withColumn(
        "time_on_page_s", F.when(F.col("event_type") == "Page View", F.col("__next_gap"))
    ).drop("__next_gap")
    unknown = (
        events.filter(F.col("visitor_id").isNull())
        .withColumn("session_number", F.lit(None).cast("bigint"))
        .withColumn("session_id", F.lit(None).cast("string"))
        .withColumn("time_on_page_s", F.lit(None).cast("bigint"))
    )
    return numbered.unionByName(unknown)


WEB_EVENTS_FACT_COLUMNS = [
    "event_source",
    "event_id",
    "event_type",
    "event_ts",
    "visitor_id",
    "user_id",
    "page_url",
    "page_url_host",
    "referrer_host",
    "gclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "device_category",
    "session_id",
    "session_number",
    "time_on_page_s",
]


def stitch_identities(events: DataFrame) -> DataFrame:
    """Per visitor: the user id of its latest event that has one, and first and last activity.

    One hop only: visitors sharing a user are not linked to each other.
    Grouped aggregation with map-side combine, so a hot visitor is reduced in
    every task before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return (
        events.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.max_by("user_id", F.when(F.col("user_id").isNotNull(), order)).alias("user_id"),
            F.min("event_ts").alias("first_seen_at"),
            F.max("event_ts").alias("last_seen_at"),
        )
    )


def duration_tier(seconds: Column) -> Column:
    return (
        F.when(seconds < 10, F.lit("0s to 9s"))
        .when(seconds < 30, F.lit("10s to 29s"))
        .when(seconds < 60, F.lit("30s to 59s"))
        .otherwise(F.lit("60s or more"))
    )


def classify_channel(medium: Column, referrer_host: Column, channels: dict[str, str] | None = None) -> Column:
    """Channel from the exact UTM medium, else 'Referral' with a referrer host, else 'Direct'."""
    channels = DEFAULT_CHANNELS if channels is None else channels
    expr = None
    for value, channel in channels.items():
        cond = medium == value
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    fallback = F.when(referrer_host.isNotNull(), F.lit("Referral")).otherwise(F.lit("Direct"))
    return fallback if expr is None else expr.otherwise(fallback)


def _span() -> list[Column]:
    """Aggregates of a run of a visitor's events: their number, and the first and the last one, each led by its place in order."""
    order = [F.col(c) for c in EVENT_ORDER]
    return [
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct(*order, *LANDING)).alias("__first"),
        F.max(F.struct(*order, "page_url")).alias("__last"),
    ]


def _session_columns(spans: DataFrame, channels: dict[str, str] | None, *more: Column) -> DataFrame:
    """The sessions table from one span of events for each ``visitor_id`` and ``session_number``."""
    duration = seconds_between("session_start_ts", "session_end_ts")
    return spans.select(
        hash_key("visitor_id", "session_number").alias("session_id"),
        "visitor_id",
        "session_number",
        "session_start_ts",
        "session_end_ts",
        "events",
        *[F.col(f"__first.{u}").alias(u) for u in UTM_FIELDS],
        F.col("__first.referrer_host").alias("referrer_host"),
        F.col("__first.page_url").alias("first_page_url"),
        "last_page_url",
        F.col("__first.device_category").alias("device_category"),
        duration.cast("bigint").alias("duration_in_s"),
        duration_tier(duration).alias("duration_in_s_tier"),
        (F.col("events") == 1).alias("is_bounced_session"),
        classify_channel(F.col("__first.utm_medium"), F.col("__first.referrer_host"), channels).alias("channel"),
        *more,
    )


def rollup_sessions(sessionized: DataFrame, channels: dict[str, str] | None = None) -> DataFrame:
    """One row per visitor session: bounds, event count, first-event tags and last page.

    First-event attributes keep their NULLs (no skipping). The grouping key
    keeps ``visitor_id`` so the shuffle is by visitor and session number.
    """
    known = sessionized.filter(F.col("visitor_id").isNotNull())
    bounds = F.min("event_ts").alias("session_start_ts"), F.max("event_ts").alias("session_end_ts")
    spans = known.groupBy("visitor_id", "session_number").agg(*_span(), *bounds)
    return _session_columns(spans.withColumn("last_page_url", F.col("__last.page_url")), channels)


def blended_sessions(
    events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600, channels: dict[str, str] | None = None
) -> DataFrame:
    """The sessions of events that aren't sessionized yet, with ``blended_user_id``.

    Equal to ``rollup_sessions`` over ``sessionize_events``, blended with ``stitch_identities``. All events
    of a time bucket no longer than the gap are in the same session, so they become one row before any
    session is numbered. A visitor's rows are then as many as buckets in its time range, at most.
    """
    bucket = time_bucket("event_ts", min(bucket_seconds, gap_seconds + 1))
    login = F.max(F.when(F.col("user_id").isNotNull(), F.struct(*EVENT_ORDER, "user_id")))
    # Few events share a bucket, so they are sent as they are: smaller than half-made spans.
    placed = events.filter(F.col("visitor_id").isNotNull()).withColumn(BUCKET, bucket).repartition("visitor_id", BUCKET)
    spans = placed.groupBy("visitor_id", BUCKET).agg(*_span(), login.alias("__login")).select(
        "visitor_id",
        BUCKET,
        "events",
        # Taken from the whole events, so that both readings of the spans need the same columns and Spark sends these once.
        F.col("__first.event_ts").alias("session_start_ts"),
        F.col("__last.event_ts").alias("session_end_ts"),
        F.struct(*[F.col(f"__first.{c}").alias(c) for c in LANDING]).alias("__first"),
        F.col("__last.page_url").alias("last_page_url"),
        F.col("__login.user_id").alias("__user"),
    )
    in_time = Window.partitionBy("visitor_id").orderBy(BUCKET)
    gap = F.unix_seconds("session_start_ts") - F.lag(F.unix_seconds("session_end_ts")).over(in_time)
    last_login = F.when(F.col("__user").isNotNull(), F.coalesce(BUCKET, F.lit(-(1 << 62))))
    numbered = (
        spans.withColumn("__starts", F.when(F.col(BUCKET).isNotNull(), F.when(gap <= gap_seconds, 0).otherwise(1)))
        .withColumn("session_number", F.sum("__starts").over(in_time))
        .withColumn("__user", F.max_by("__user", last_login).over(Window.partitionBy("visitor_id")))
        .where(F.col(BUCKET).isNotNull())
        .groupBy("visitor_id", "session_number")
        .agg(
            F.min("session_start_ts").alias("session_start_ts"),
            F.max("session_end_ts").alias("session_end_ts"),
            F.sum("events").alias("events"),
            F.min_by("__first", BUCKET).alias("__first"),
            F.max_by("last_page_url", BUCKET).alias("last_page_url"),
            F.first("__user").alias("__user"),
        )
    )
    return _session_columns(numbered, channels, F.coalesce("__user", "visitor_id").alias("blended_user_id"))


def blend_users(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Add ``blended_user_id``: the visitor's stitched user id, else the visitor id.

    A crawler's events may be a large part of all, so the join can split them.
    """
    ids = splittable(identities.select("visitor_id", F.col("user_id").alias("__stitched")), "visitor_id")
    return df.join(ids, on="visitor_id", how="left").withColumn(
        "blended_user_id", F.coalesce("__stitched", "visitor_id")
    ).drop("__stitched")


def session_cadence(sessions: DataFrame, identities: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Blend users and add ``user_session_number`` and ``mins_between_sessions`` (start to start)."""
    return user_cadence(blend_users(sessions, identities), bucket_seconds)


def user_cadence(blended: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Add ``user_session_number`` and ``mins_between_sessions`` to sessions with their ``blended_user_id``."""
    seq = ordered_neighbours(
        blended,
        ["blended_user_id"],
        "session_start_ts",
        ["session_id"],
        bucket_seconds=bucket_seconds,
        seq="user_session_number",
        prev="__prev_start",
    )
    return seq.withColumn(
        "mins_between_sessions", minutes_between("__prev_start", "session_start_ts").cast("bigint")
    ).drop("__prev_start")


WEB_SESSIONS_FACT_COLUMNS = [
    "session_id",
    "visitor_id",
    "session_number",
    "blended_user_id",
    "session_start_ts",
    "session_end_ts",
    "events",
    *UTM_FIELDS,
    "referrer_host",
    "first_page_url",
    "last_page_url",
    "device_category",
    "duration_in_s",
    "duration_in_s_tier",
    "is_bounced_session",
    "channel",
    "user_session_number",
    "mins_between_sessions",
]


class Clickstream:
    """The clickstream chain over one pair of feeds, each step built once.

    ``events``, ``identities`` and ``sessions`` are lazy DataFrames; callers
    that write several of them should persist or publish ``events`` first.
    """

    def __init__(
        self,
        pages: DataFrame,
        tracks: DataFrame,
        gap_seconds: int = 1800,
        bucket_seconds: int = 3600,
        channels: dict[str, str] | None = None,
    ):
        self.base_events = web_events(pages, tracks)
        self.gap_seconds = gap_seconds
        self.bucket_seconds = bucket_seconds
        self.channels = channels

    @property
    def sessionized(self) -> DataFrame:
        return sessionize_events(self.base_events, self.gap_seconds, self.bucket_seconds)

    @property
    def events_fact(self) -> DataFrame:
        return self.sessionized.select(*WEB_EVENTS_FACT_COLUMNS)

    @property
    def identities(self) -> DataFrame:
        return stitch_identities(self.base_events)

    @property
    def sessions(self) -> DataFrame:
        blended = blended_sessions(self.base_events, self.gap_seconds, self.bucket_seconds, self.channels)
        return user_cadence(blended).select(*WEB_SESSIONS_FACT_COLUMNS)

    @property
    def blended_events(self) -> DataFrame:
        """Events of known visitors with their blended user id."""
        known = self.base_events.filter(F.col("visitor_id").isNotNull())
        return blend_users(known, self.identities)

"""Incremental maintenance of the stored events and sessions tables with a late-data lookback.

Both refreshes read the stored table and the current feeds and return the
new table as a pure function of the two, so a rerun after a failure gives
the same table; callers publish it to a new location rather than in place.
The cutoff is a one-row aggregate of the stored table, joined as a scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.keys import hash_key
from mercato.functions.skew import splittable
from mercato.operators.sequencing import ordered_neighbours
from mercato.operators.web import blended_sessions, sessionize_events


# What the refreshed tables hold, and all that a refresh reads of the stored ones.
REFRESHED_EVENTS = ["event_source", "event_id", "visitor_id", "event_ts", "session_id", "session_number", "time_on_page_s"]
REFRESHED_SESSIONS = [
    "session_id",
    "visitor_id",
    "blended_user_id",
    "session_start_ts",
    "session_end_ts",
    "events",
    "user_session_number",
]


def _cutoff(stored: DataFrame, column: str, lookback_hours: float) -> DataFrame:
    """One row: the newest stored time less the lookback. With nothing stored, every event is new."""
    seconds = int(round(lookback_hours * 3600))
    newest = F.max(column) - F.expr(f"INTERVAL {seconds} SECONDS")
    return stored.agg(F.coalesce(newest, F.lit("0001-01-01").cast("timestamp")).alias("__cutoff"))


def active_visitors(events: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Visitors with an event at or after the cutoff, and the cutoff."""
    return (
        events.filter(F.col("visitor_id").isNotNull())
        .crossJoin(F.broadcast(cutoff))
        .filter(F.col("event_ts") >= F.col("__cutoff"))
        .groupBy("visitor_id")
        .agg(F.first("__cutoff").alias("__cutoff"))
    )


def resessionize_active_visitors(stored_events: DataFrame, base_events: DataFrame, lookback_hours: float = 3) -> DataFrame:
    """Recompute the whole history of visitors active within the lookback and splice it into the stored events.

    ``base_events`` are the current deduplicated events (not yet
    sessionized). Active visitors are filtered before sessionizing, so only
    their histories are recomputed; other visitors keep their stored rows.
    """
    cutoff = _cutoff(stored_events, "event_ts", lookback_hours)
    active = splittable(active_visitors(base_events, cutoff).select("visitor_id"), "visitor_id")
    recomputed = sessionize_events(base_events.join(active, on="visitor_id", how="left_semi"))
    kept = stored_events.join(active, on="visitor_id", how="left_anti")
    return kept.select(*REFRESHED_EVENTS).unionByName(recomputed.select(*REFRESHED_EVENTS))


def refresh_recent_sessions(
    stored_sessions: DataFrame,
    base_events: DataFrame,
    lookback_hours: float = 3,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Rebuild the sessions of recently active visitors and continue session numbering.

    A visitor is active with an event at or after the cutoff. Of the sessions that all its
    events give, those that end at or after the cutoff are new; each is whole, with its events
    before the cutoff. They replace the visitor's stored sessions from the first new one's
    start on. All other stored sessions stay, so late events outside new sessions are ignored.
    Session numbers continue from the visitor's kept sessions, user session numbers from the
    user's kept sessions.
    """
    cutoff = _cutoff(stored_sessions, "session_start_ts", lookback_hours)
    active = active_visitors(base_events, cutoff)
    histories = base_events.join(splittable(active, "visitor_id"), on="visitor_id", how="left_semi")
    current = blended_sessions(histories, gap_seconds, bucket_seconds)
    recent = current.join(splittable(active, "visitor_id"), on="visitor_id").filter(F.col("session_end_ts") >= F.col("__cutoff"))
    since = recent.groupBy("visitor_id").agg(F.min("session_start_ts").alias("__since"), F.min("session_number").alias("__first"))
    stored = stored_sessions.join(splittable(since, "visitor_id"), on="visitor_id", how="left")
    kept = stored.filter(F.col("__since").isNull() | (F.col("session_end_ts") < F.col("__since")))
    before = since.join(kept.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("__kept_n")), on="visitor_id", how="left")
    number = F.coalesce("__kept_n", F.lit(0)) + F.col("session_number") - F.col("__first") + 1
    recent = recent.join(splittable(before, "visitor_id"), on="visitor_id").withColumn("session_number", number)
    recent = recent.withColumn("session_id", hash_key("visitor_id", "session_number"))
    kept_per_user = kept.groupBy("blended_user_id").agg(F.count(F.lit(1)).alias("__kept_u"))
    ranked = ordered_neighbours(
        recent,
        ["blended_user_id"],
        "session_start_ts",
        ["session_id"],
        bucket_seconds=86400,
        seq="__rank",
        prev=None,
    )
    ranked = ranked.join(splittable(kept_per_user, "blended_user_id"), on="blended_user_id", how="left").withColumn(
        "user_session_number", (F.coalesce("__kept_u", F.lit(0)) + F.col("__rank")).cast("bigint")
    )
    return kept.select(*REFRESHED_SESSIONS).unionByName(ranked.select(*REFRESHED_SESSIONS))

"""Refreshed sessions on small built histories. The newest stored session starts at 14:00, so the cutoff is 11:00."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.operators.incremental import refresh_recent_sessions
from mercato.operators.web import Clickstream
from mercato.sources.schemas import WEB_PAGES, WEB_TRACKS

#: Per visitor: times stored before the refresh, new times, and the sessions (start, end, events, number of the user's) after it.
CASES = {
    "newest": (["14:00"], [], [("14:00", "14:00", 1, 1)]),
    "continued by a new event": (["10:50"], ["11:10"], [("10:50", "11:10", 2, 1)]),
    "new before stored": (["12:30"], ["11:40"], [("11:40", "11:40", 1, 1), ("12:30", "12:30", 1, 2)]),
    "unknown until now": ([], ["08:00", "10:55", "11:05"], [("10:55", "11:05", 2, 1)]),
    "late and not active": (["09:00"], ["09:10"], [("09:00", "09:00", 1, 1)]),
    "across the cutoff": (["08:00", "10:45", "11:05"], ["11:20"], [("08:00", "08:00", 1, 1), ("10:45", "11:20", 3, 2)]),
    "ann's phone": (["08:00"], ["12:00"], [("08:00", "08:00", 1, 1), ("12:00", "12:00", 1, 3)]),
    "ann's laptop": (["09:00"], ["13:00"], [("09:00", "09:00", 1, 2), ("13:00", "13:00", 1, 4)]),
}


def clickstream(spark, with_new: bool) -> Clickstream:
    """Page calls made up for the test."""
    rows = []
    for visitor, (stored, new, _) in CASES.items():
        for time in stored + new * with_new:
            at = dt.datetime.fromisoformat(f"2025-03-01T{time}:00+00:00")
            known = {"id": f"{visitor} {time}", "anonymous_id": visitor, "received_at": at, "uuid_ts": at}
            known["user_id"] = "ann" if visitor.startswith("ann") else None
            rows.append(tuple(known.get(f.name) for f in WEB_PAGES.fields))
    return Clickstream(spark.createDataFrame(rows, WEB_PAGES), spark.createDataFrame([], WEB_TRACKS))


@pytest.fixture(scope="module")
def events(spark):
    return clickstream(spark, with_new=True).base_events.checkpoint()


@pytest.fixture(scope="module")
def refreshed(spark, events):
    return refresh_recent_sessions(clickstream(spark, with_new=False).sessions.checkpoint(), events).checkpoint()


def test_sessions_around_the_cutoff(refreshed):
    time = lambda c: F.date_format(c, "HH:mm")
    rows = refreshed.select(
        "visitor_id", time("session_start_ts"), time("session_end_ts"), "events", "user_session_number"
    ).collect()
    found = {v: sorted(tuple(r[1:]) for r in rows if r[0] == v) for v in CASES}
    assert found == {v: expected for v, (_, _, expected) in CASES.items()}


def test_a_second_refresh_changes_nothing(refreshed, events):
    again = refresh_recent_sessions(refreshed, events)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, refreshed.collect()))

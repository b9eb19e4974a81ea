"""The latest load of each message: equal to a comparison of all rows, but messages loaded once stay where they are."""

from __future__ import annotations

import random

from mercato.operators.web import latest_messages
from mercato.sources import versions

SCHEMA = "event_source string, event_id string, loaded_at long, value string"


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    rng = random.Random(4)
    ids = [None, *[f"m{k}" for k in range(300)]]
    rows = [(rng.choice(["page", "track", None]), rng.choice(ids), rng.choice([None, 1, 2]), rng.choice(["a", "b", None])) for _ in range(500)]
    loads = spark.createDataFrame(rows, SCHEMA)
    want = sorted(map(repr, versions.latest_row(loads, ["event_source", "event_id"], ["loaded_at"]).collect()))
    assert sorted(map(repr, latest_messages(loads).collect())) == want
    # So few marks that most ids share one.
    monkeypatch.setattr(versions, "MARKS", 64)
    assert sorted(map(repr, latest_messages(loads).collect())) == want


def test_messages_loaded_once_are_not_shuffled(spark):
    once = [("page", f"m{k}", 1, "a") for k in range(200)]
    loads = spark.createDataFrame([*once, ("page", "twice", 1, "a"), ("page", "twice", 2, "b")], SCHEMA)
    got = [tuple(r) for r in latest_messages(loads).collect()]
    # Their order is kept, which no shuffle does.
    assert got == [*once, ("page", "twice", 2, "b")]

"""Bucketed per-key windows equal a brute-force walk over each key's rows.

Small buckets force keys across many buckets, including a hot key holding
most rows, ties on time and gaps exactly at the session limit.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from mercato.operators.sequencing import gap_sessions, ordered_neighbours

SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("eid", T.StringType()),
    ]
)


def rows(seed: int = 7) -> list[tuple]:
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    out = []
    for key, n in (("hot", 600), ("a", 25), ("b", 3), ("c", 1)):
        t = base
        for i in range(n):
            step = rnd.choice([0, 0.4, 1, 59, 1799, 1800, 1800.5, 1801, 3600, 7200, 40000])
            t = t + dt.timedelta(seconds=step)
            out.append((key, t, f"{key}-{i:04d}"))
            if rnd.random() < 0.05:
                out.append((key, t, f"{key}-{i:04d}-same-time"))
    rnd.shuffle(out)
    return out


def brute_sessions(data: list[tuple], gap: int) -> dict[str, tuple[int, int | None]]:
    out = {}
    by_key: dict[str, list[tuple]] = {}
    for r in data:
        by_key.setdefault(r[0], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[1], r[2]))
        secs = [int(r[1].replace(tzinfo=dt.timezone.utc).timestamp() // 1) for r in items]
        number = 0
        for i, r in enumerate(items):
            if i == 0 or secs[i] - secs[i - 1] > gap:
                number += 1
            nxt = None
            if i + 1 < len(items) and secs[i + 1] - secs[i] <= gap:
                nxt = secs[i + 1] - secs[i]
            out[r[2]] = (number, nxt)
    return out


def test_gap_sessions_match_brute_force(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    got = gap_sessions(df, ["key"], "ts", ["eid"], gap_seconds=1800, bucket_seconds=600).collect()
    want = brute_sessions(data, 1800)
    assert len(got) == len(data)
    assert {r.eid: (r.session_number, r.next_gap_s) for r in got} == want


def test_ordered_neighbours_match_brute_force(spark):
    data = rows(11)
    df = spark.createDataFrame(data, SCHEMA)
    got = ordered_neighbours(df, ["key"], "ts", ["eid"], bucket_seconds=900, next_="next_ts").collect()
    want = {}
    by_key: dict[str, list[tuple]] = {}
    for r in data:
        by_key.setdefault(r[0], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(items):
            prev = items[i - 1][1] if i else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            want[r[2]] = (i + 1, prev, nxt)
    assert {r.eid: (r.seq, r.prev_ts, r.next_ts) for r in got} == want


def test_session_numbers_alone_need_no_order_of_rows(spark):
    """Without the gap to the next row, rows are neither sorted nor moved with their tiebreak."""
    rows = [("a", dt.datetime(2024, 1, 1, 0, m), m) for m in (0, 29, 59)] + [("a", dt.datetime(2024, 1, 1, 1, 30), 90)]
    numbered = gap_sessions(spark.createDataFrame(rows, "key string, ts timestamp, eid long"), ["key"], "ts", ["eid"])
    sizes = numbered.groupBy("key", "session_number").count()
    assert sorted(tuple(r) for r in sizes.collect()) == [("a", 1, 3), ("a", 2, 1)]
    plan = sizes._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "eid" in line and "LogicalRDD" not in line]


def test_unused_numbers_cost_no_join(spark):
    """Rows without a key or a time drop; if the numbers aren't asked for, nothing else happens."""
    rows = [("a", dt.datetime(2024, 1, 1), 1), ("a", dt.datetime(2024, 1, 2), 2), (None, dt.datetime(2024, 1, 1), 3), ("a", None, 4)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, eid long")
    numbered = ordered_neighbours(df, ["key"], "ts", ["eid"])
    assert {r.eid: r.seq for r in numbered.collect()} == {1: 1, 2: 2}
    unused = numbered.select("eid")
    assert "Join" not in unused._jdf.queryExecution().optimizedPlan().toString()
    assert {r.eid for r in unused.collect()} == {1, 2}


def test_sessions_are_built_from_short_stretches_of_events(spark):
    """They equal sessions rolled up from numbered events, but each event is moved only twice: to its message, then to its visitor."""
    from mercato.operators import web
    from mercato.sources.schemas import WEB_PAGES, WEB_TRACKS

    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    calls = [
        (f"m{k}", rng.choice(["a", "b", "c", "d", None]), rng.choice([None, None, None, "u1", "u2"]), f"/p{k}",
         start + dt.timedelta(seconds=600 * rng.randrange(400)), start)
        for k in range(300)
    ]  # invented page calls
    made = spark.createDataFrame(calls, "id string, anonymous_id string, user_id string, url string, received_at timestamp, uuid_ts timestamp")
    pages = spark.createDataFrame([], WEB_PAGES).unionByName(made, allowMissingColumns=True)
    stream = web.Clickstream(pages, spark.createDataFrame([], WEB_TRACKS))
    rolled = web.session_cadence(web.rollup_sessions(stream.sessionized), stream.identities).select(*web.WEB_SESSIONS_FACT_COLUMNS)
    got = stream.sessions
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rolled.collect()))
    count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert count(got) <= count(rolled) / 2

"""Contiguous shards: the capacity found equals that of a search over single groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mercato.llm.sharding import Plan, plan_shards, shard_documents


def least_capacity(sizes: list[int], shards: int) -> int:
    """Smallest capacity by dynamic programming over single groups."""
    ends = [0]
    for s in sizes:
        ends.append(ends[-1] + s)
    best = ends[:]
    for _ in range(shards - 1):
        best = [
            0 if j == 0 else min(max(best[i], ends[j] - ends[i]) for i in range(j + 1)) for j in range(len(ends))
        ]
    return best[-1]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("spread", [1 << 62, 1 << 20])
def test_capacity_is_minimal(spark, monkeypatch, seed, spread):
    monkeypatch.setattr("mercato.llm.sharding.LEVEL_BITS", 4)  # forces several levels
    rng = random.Random(seed)
    groups = {rng.randrange(-spread, spread): rng.choice([1, 5, 9, 60]) for _ in range(150)}
    rows = [(k, s) for k, s in groups.items()]
    frame = spark.createDataFrame(rows, "key long, size long")
    plan = plan_shards(frame, 7)
    assert not plan.alone
    load = {r["shard"]: r["n"] for r in frame.groupBy(plan.shard_of(F.col("key")).alias("shard")).agg(
        F.sum("size").alias("n")).collect()}
    assert set(load) <= set(range(7))
    assert max(load.values()) == least_capacity([groups[k] for k in sorted(groups)], 7)


def test_large_group_gets_its_own_shard(spark):
    rows = [(i, "copy" * 50) for i in range(400)] + [(1000 + i, f"text {i} " * 5) for i in range(600)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    hot = {r["shard"] for r in got if r["doc_id"] < 1000}
    assert len(hot) == 1 and {r["shard"] for r in got if r["doc_id"] >= 1000}.isdisjoint(hot)
    loads = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6) if s not in hot]
    assert max(loads) - min(loads) < 0.05 * max(loads)


def test_slots_nulls_and_repeats(spark):
    rows = [(1, None), (2, ""), (3, "é"), (4, "é"), (4, "é"), (5, "b" * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))
    got = shard_documents(frame, 3).collect()
    assert len(got) == 6
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["size"] == 8 and by_id[3]["size"] == 10
    assert by_id[1]["shard"] == by_id[2]["shard"] and by_id[3]["shard"] == by_id[4]["shard"]
    for shard in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert plan_shards(spark.createDataFrame([], "key long, size long"), 4) == Plan({}, [], 0)

"""Mixing: every stretch keeps the target shares, and all rows stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.llm.mixing import mix_documents, schedule, scheduled, target_weights, with_positions

SCHEMA = "doc_id long, source string"


@pytest.mark.parametrize("weights", [{"a": 500, "b": 333, "c": 167}, {"a": 1, "b": 1, "c": 998}, {"a": 7}])
def test_schedule_deviates_by_less_than_a_block(weights):
    period = sum(weights.values())
    done = dict.fromkeys(weights, 0)
    for source, turn, release, deadline, slot in schedule(weights):
        assert release <= slot < deadline and turn == done[source]
        done[source] += 1
        assert all(abs(done[s] - w * (slot + 1) / period) < 1 for s, w in weights.items())
    assert done == weights


def test_positions_and_order(spark):
    rows = [(i, "hot") for i in range(3000)] + [(10_000 + i, s) for i, s in enumerate(["b", None, "", "c"] * 100)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot_name", F.lit("x"))
    weights = target_weights(docs)
    assert sum(weights.values()) == 1000 and set(weights) == {"hot", "b", "", "c"}
    placed = with_positions(scheduled(docs, weights, block_documents=10)).collect()
    assert sorted(r["position"] for r in placed) == list(range(len(rows)))
    order = sorted(placed, key=lambda r: r["position"])
    # Until a source runs out, any stretch has its share to within a block.
    for source in ("b", "c", "hot"):
        for n in (100, 200, 300):
            share = weights[source] / 1000
            assert abs(sum(r["source"] == source for r in order[:n]) - share * n) <= 20
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(i for i, _ in rows)


def test_pooled_sources_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, f"s{i % 7}") for i in range(70)], SCHEMA)
    weights = target_weights(docs, named=3)
    assert len(weights) == 4 and None in weights
    assert with_positions(scheduled(docs, weights, 5)).select("position").distinct().count() == 70
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_documents(empty).count() == 0 and with_positions(scheduled(empty, target_weights(empty))).count() == 0


def test_many_small_sources_keep_their_shares(spark):
    """Weights are 30 for each of 10 large sources and 5 for each of 400 small ones, which should get 2000 of 2300."""
    rows = [(f"big{i}", 900) for i in range(10)] + [(f"small{i}", 25) for i in range(400)]
    sized = spark.createDataFrame(rows, "source string, n int")
    docs = sized.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("k")).select(F.xxhash64("source", "k").alias("doc_id"), "source")
    weights = target_weights(docs, named=200)
    assert sum(weights.values()) == 1000 and abs(weights[None] - 1000 * 2000 / 2300) < 5
    placed = with_positions(scheduled(docs, weights, block_documents=10)).orderBy("position").collect()
    assert [r["position"] for r in placed] == list(range(10 * 900 + 400 * 25))
    # All sources last for 11,500 documents of the mix: 25 of each small one and 150 of each large one.
    for at in range(0, 10_000, 2_000):
        part = [r["source"] for r in placed[at : at + 2_000]]
        assert abs(sum(s.startswith("small") for s in part) / 2_000 - 2000 / 2300) < 0.04
    half = [r["source"] for r in placed[:5_750]]
    assert all(9 <= half.count(f"small{i}") <= 16 for i in range(400))


def test_pool_of_unequal_sources(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(900)] + [(i, f"b{i % 9}") for i in range(900)], SCHEMA)
    placed = with_positions(scheduled(docs, {None: 1000}, 10)).orderBy("position").collect()
    # Weights 30 and nine times 10: the first source has a quarter until the others run out.
    assert len(placed) == 1800
    for at in range(0, 1200, 200):
        assert abs(sum(r["source"] == "a" for r in placed[at : at + 200]) - 50) <= 8

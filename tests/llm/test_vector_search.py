"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import vector_search
from mercato.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, q in good:
        if i % 5 == 0:
            scores = [(-(q @ v) / np.sqrt((q @ q) * (v @ v)), j) for j, v in good if j != i]
            out[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in scores)[:k]]
    return out


@pytest.mark.parametrize("n", [1, 4, 400])
def test_all_neighbours_of_small_tables(spark, monkeypatch, n):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in rng.normal(size=20).astype(np.float32)]) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(60 if n > 4 else 0)]  # many copies of one vector
    rows += [(2000, None), (2005, []), (2010, [0.0] * 20), (2015, [float("nan")] * 20), (2020, [None, *[1.0] * 19])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("list", F.lit(1)).withColumn("key", F.lit("x"))
    got: dict[int, list] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 5 == 0, doubt=50.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    expected = {q: near for q, near in brute_force(rows, 5).items() if near}
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in expected.items()}
    for q, near in got.items():
        assert np.allclose([s for _, s in near], [s for _, s in expected[q]], atol=1e-12)


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 50)
    rng = np.random.default_rng(0)
    middles = rng.normal(size=(20, 32))
    rows = [(i, [float(x) for x in middles[i % 20] + 0.6 * rng.normal(size=32)]) for i in range(3000)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    expected = {(q, i) for q, near in brute_force(rows, 5).items() for i, _ in near}
    assert len(found) == len(expected)
    assert len(expected & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(expected)


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0

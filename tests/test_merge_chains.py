"""Merge-chain resolution by pointer jumping equals following each chain step by step."""

from __future__ import annotations

from pyspark.sql import types as T

from mercato.operators.crm import resolve_merge_chains

EDGE_SCHEMA = T.StructType([T.StructField("company_id", T.StringType()), T.StructField("successor_id", T.StringType())])
ID_SCHEMA = T.StructType([T.StructField("company_id", T.StringType())])


def walk(ids: list[str], edges: dict[str, str]) -> dict[str, tuple[str, int]]:
    out = {}
    for start in ids:
        seen = {start}
        cur, hops = start, 0
        while cur in edges:
            cur = edges[cur]
            hops += 1
            if cur in seen:
                cur, hops = start, 0
                break
            seen.add(cur)
        out[start] = (cur, hops)
    return out


def test_chains_cycles_and_long_chains(spark):
    edges = {}
    # one long chain of 45 links ending at c45
    for i in range(45):
        edges[f"c{i}"] = f"c{i + 1}"
    # a cycle x1 -> x2 -> x3 -> x1, and a tail entering it
    edges.update({"x1": "x2", "x2": "x3", "x3": "x1", "t1": "t2", "t2": "x1"})
    # many companies merged into one survivor
    edges.update({f"m{i}": "hub" for i in range(30)})
    ids = sorted(set(edges) | set(edges.values()) | {"alone"})
    got = resolve_merge_chains(
        spark.createDataFrame([(i,) for i in ids], ID_SCHEMA),
        spark.createDataFrame(sorted(edges.items()), EDGE_SCHEMA),
    ).collect()
    assert {r.company_id: (r.survivor_id, r.hops) for r in got} == walk(ids, edges)


def test_no_edges(spark):
    got = resolve_merge_chains(
        spark.createDataFrame([("a",), ("b",)], ID_SCHEMA), spark.createDataFrame([], EDGE_SCHEMA)
    ).collect()
    assert sorted((r.company_id, r.survivor_id, r.hops) for r in got) == [("a", "a", 0), ("b", "b", 0)]

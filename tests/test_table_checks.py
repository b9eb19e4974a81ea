"""Declared checks and column profiles on small built tables with known faults."""

from __future__ import annotations

import pytest

from mercato.operators import quality as q


@pytest.fixture(scope="module")
def rows(spark):
    """Key 1 twice, a missing key, a missing name, a constant and a parent that does not exist."""
    values = [(1, "b", 7, 10), (1, "a", 7, 10), (2, None, 7, 99), (None, "a", 7, None), (3, "b", 7, 11)]
    return spark.createDataFrame(values, "key int, name string, same int, parent int").checkpoint()


def test_checks_count_and_return_the_offending_rows(spark, rows):
    parents = spark.createDataFrame([(10,), (10,), (11,)], "id int")
    checks = [
        q.check_unique("repeated", rows, ["key"]),
        q.check_unique("pairs", rows, ["key", "name"]),
        q.check_not_null("missing", rows, "name"),
        q.check_not_constant("constant", rows, "same"),
        q.check_not_constant("varied", rows, "key"),
        q.check_relationship("orphans", rows, "parent", parents, "id"),
    ]
    assert {r["check_name"]: (r["failing_rows"], r["status"]) for r in q.run_checks(checks).collect()} == {
        "repeated": (2, "fail"),
        "pairs": (0, "pass"),
        "missing": (1, "fail"),
        "constant": (1, "fail"),
        "varied": (0, "pass"),
        "orphans": (1, "warn"),
    }
    offending = q.offending_rows(checks).collect()
    assert sorted({r["check_name"] for r in offending}) == ["constant", "missing", "orphans", "repeated"]
    assert [r["offending_row"] for r in offending if r["check_name"] == "repeated"] == ['{"key":1,"occurrences":2}']


def test_profile(rows):
    found = {r["column_name"]: r for r in q.profile_table("t", rows).collect()}
    key, name = found["key"], found["name"]
    assert (key["row_count"], key["null_count"], key["distinct_count"], key["top_value"], key["top_count"]) == (5, 1, 3, "1", 2)
    assert (key["min_value"], key["max_value"], key["mean_value"], key["min_length"]) == ("1", "3", 1.75, None)
    # Two of each: the smaller value wins the tie.
    assert (name["top_value"], name["top_count"], name["mean_length"], name["mean_value"]) == ("a", 2, 1.0, None)
    assert (found["same"]["recommend_not_null"], name["recommend_not_null"], key["recommend_unique"]) == (True, False, False)


def test_checks_of_one_table_share_a_pass(rows):
    checks = [q.check_not_null("missing", rows, "name"), q.check_not_null("keys", rows, "key"), q.check_not_constant("same", rows, "same")]
    plan = q.run_checks(checks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Union" not in plan

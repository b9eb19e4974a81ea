"""Lookups from CSV files: referring sites by subdomain, other names of event types, and large lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.operators.acquisition import referring_sites
from mercato.operators.web import map_event_types
from mercato.plans import clickstream
from mercato.sources import readers


def test_a_host_takes_the_longest_listed_one(spark):
    listed = [("portal.example", "search", "Portal"), ("News.Portal.example", "news", "Portal News"), ("example", None, "Any"), (None, "x", "x")]
    hosts = ["portal.example", "a.b.NEWS.portal.example", "myportal.example", "portal.example.org", "www.portal.example", None, ""]
    found = referring_sites(
        spark.createDataFrame([(h,) for h in hosts], "referrer_host string"), spark.createDataFrame(listed, "host string, medium string, source string")
    )
    assert {tuple(r) for r in found.collect()} == {
        ("portal.example", "search", "Portal"),
        ("a.b.NEWS.portal.example", "news", "Portal News"),
        ("myportal.example", "none", "Any"),
        ("www.portal.example", "search", "Portal"),
    }


def test_lookups_of_the_callers_own(spark, smallest, tmp_path):
    hosts, types = tmp_path / "hosts.csv", tmp_path / "types.csv"
    hosts.write_text("host,medium,source\nexample,all,Everything\n")
    types.write_text("event_type_original,event_type_mapped\nPage View,order_completed\n")
    usual = clickstream.acquisition_report(spark, smallest).agg(F.sum("sessions"), F.sum("orders")).first()
    own = clickstream.acquisition_report(spark, smallest, str(hosts), str(types))
    assert {r[0] for r in own.select("referrer_medium").distinct().collect()} <= {"all", "none"}
    sessions, orders = own.agg(F.sum("sessions"), F.sum("orders")).first()
    assert sessions == usual[0] and orders > usual[1]


def test_large_lookups_are_not_broadcast(spark, tmp_path, monkeypatch):
    path = tmp_path / "types.csv"
    path.write_text("event_type_original,event_type_mapped\na,x\na,w\nb,y\n")
    schema = "event_type_original string, event_type_mapped string"
    plan = lambda lookup: lookup._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in plan(readers.load_lookup(spark, str(path), schema))
    monkeypatch.setattr(readers, "BROADCAST_ROWS", 2)
    large = readers.load_lookup(spark, str(path), schema)
    assert "ResolvedHint" not in plan(large)
    events = spark.createDataFrame([("a",), ("b",), ("c",)], "event_type string")
    assert sorted(r["event_type"] for r in map_event_types(events, large).collect()) == ["c", "w", "y"]


def test_values_of_another_type_are_an_error(spark, tmp_path):
    path = tmp_path / "ages.csv"
    path.write_text("name,age\nann,old\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|parse"):
        readers.load_lookup(spark, str(path), "name string, age int").collect()

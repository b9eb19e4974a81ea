"""Forecasts of repeat orders: held-out quality, and no knowledge of what comes later."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from mercato.operators.retention import repeat_order_forecast
from mercato.plans import commerce
from mercato.sources.readers import Feeds

AS_OF = "2025-10-03 00:00:00"


def as_dict(forecast):
    return {r.customer_id: (r.orders_before, r.repeat_probability) for r in forecast.collect()}


def test_forecast_beats_the_overall_share(spark):
    folder = os.path.join(data_root(), "sf0.1")
    chances = as_dict(commerce.repeat_order_forecast(spark, folder))
    window = f"created_timestamp >= '{AS_OF}' AND created_timestamp < timestamp'{AS_OF}' + INTERVAL 90 DAYS"
    came = {r.customer_id for r in Feeds(spark, folder).shop_orders.where(window).select("customer_id").distinct().collect()}
    share = sum(c in came for c in chances) / len(chances)
    loss = lambda chance: -sum(math.log(chance(c) if c in came else 1 - chance(c)) for c in chances) / len(chances)
    assert len(chances) >= 1000
    assert loss(lambda c: chances[c][1]) <= 0.95 * loss(lambda c: share)


def test_later_orders_and_changes_do_not_matter(spark, smallest):
    orders = Feeds(spark, smallest).shop_orders
    before = orders.where(F.col("created_timestamp") < AS_OF)
    changed = before.withColumn("financial_status", F.lit("voided")).withColumn("total_price", F.lit(None).cast("decimal(18,2)"))
    want = as_dict(repeat_order_forecast(orders, AS_OF))
    assert want
    assert as_dict(repeat_order_forecast(changed, AS_OF)) == want


def test_forecast_by_hand(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    rows = [
        (1, day("2025-05-01")), (1, day("2025-08-01")),  # known 90 days earlier, and came back
        (2, day("2025-05-01")),  # known, and stayed away
        (3, day("2025-09-01")),  # not known then
        (3, day("2025-10-03")), (None, day("2025-05-01")),  # too late, and nobody's
    ]
    got = as_dict(repeat_order_forecast(spark.createDataFrame(rows, "customer_id long, created_timestamp timestamp"), AS_OF))
    assert {c: n for c, (n, _) in got.items()} == {1: 2, 2: 1, 3: 1}
    # One of the two known customers returned; both had one order then. Two orders were never seen.
    assert [got[c][1] for c in (1, 2, 3)] == pytest.approx([0.5, 0.5, 0.5])


def test_forecast_without_a_past(spark):
    schema = "customer_id long, created_timestamp timestamp"
    assert as_dict(repeat_order_forecast(spark.createDataFrame([], schema), AS_OF)) == {}
    recent = spark.createDataFrame([(7, dt.datetime(2025, 10, 2))], schema)
    assert as_dict(repeat_order_forecast(recent, AS_OF)) == {7: (1, 0.5)}

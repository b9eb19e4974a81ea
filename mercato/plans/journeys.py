"""User journey jobs: event numbers, the shopping funnel and the value that channels bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import commerce as cm
from mercato.operators import journeys as jn
from mercato.operators.web import blend_users
from mercato.plans.clickstream import clickstream, conversion_paths
from mercato.plans.commerce import Storefront


def user_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web event's number within its user's history and within its session."""
    cs = clickstream(spark, data_dir)
    return jn.user_event_sequence(blend_users(cs.events_fact, cs.identities))


def channel_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution credits per channel and month, plain and weighted by the customer's lifetime net spend."""
    shop = Storefront(spark, data_dir)
    return jn.channel_customer_value(
        conversion_paths(spark, data_dir), shop.customers, cm.customer_lifetime_value(shop.orders)
    )


def shopping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each customer type get from a product view to an order."""
    shop = Storefront(spark, data_dir)
    return jn.shopping_funnel(clickstream(spark, data_dir).blended_events, shop.customers, shop.customers_dim)

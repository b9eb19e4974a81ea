"""Quality jobs: column profiles, declared tests over published tables, and source freshness."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import commerce as cm
from mercato.operators import marketing as mk
from mercato.operators import quality as q
from mercato.plans.commerce import Storefront
from mercato.plans.warehouse import publish_ads, publish_clickstream, publish_sales
from mercato.session import ensure_checkpoint_dir
from mercato.sources.readers import Feeds
from mercato.sources.sinks import PublishingRun, read_published

STOREFRONT_TABLES = ("shop_orders", "shop_order_lines", "shop_customers", "shop_products")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scalar column of the four storefront tables: counts, shares, range, mode, lengths and test advice."""
    feeds = Feeds(spark, data_dir)
    return q.profile_tables({name: getattr(feeds, name) for name in STOREFRONT_TABLES})


def warehouse_checks(table: Callable[[str], DataFrame]) -> list[q.Check]:
    """The declared uniqueness, not-null, non-constant and relationship tests; ``table`` gives a published table by name."""
    lines, ads, reports = table("order_lines_fact"), table("ads_dim"), table("ad_report_latest")
    return [
        q.check_unique("unique_session_id", table("web_sessions_fact"), ["session_id"]),
        q.check_unique("unique_order_id", table("orders_fact"), ["order_id"]),
        q.check_unique("unique_order_line_id", lines, ["order_line_id"]),
        q.check_unique("unique_attribution_key", table("attribution_fact"), ["blended_user_id", "session_id"]),
        q.check_not_null("not_null_ad_id", ads, "ad_id"),
        q.check_not_null("not_null_report_date", reports, "date_start"),
        q.check_not_constant("not_constant_report_clicks", reports, "clicks"),
        q.check_relationship("rel_line_product", lines, "product_id", table("products_dim"), "product_id"),
        q.check_relationship("rel_ad_group", ads, "ad_group_id", table("ad_groups_dim"), "ad_group_id"),
    ]


def check_published(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the declared tests over the newest tables published under ``folder``."""
    return q.run_checks(warehouse_checks(lambda name: read_published(spark, folder, name)))


def _publish_checked(spark: SparkSession, data_dir: str) -> PublishingRun:
    """Publish the tables that have tests, below the session's checkpoint folder."""
    run, feeds = PublishingRun(spark, f"{ensure_checkpoint_dir(spark)}/tested"), Feeds(spark, data_dir)
    publish_clickstream(run, data_dir)
    publish_sales(run, Storefront(spark, data_dir))
    publish_ads(run, feeds)
    run.publish("ad_report_latest", lambda: mk.ad_report_latest(feeds.ad_report_loads))
    return run


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tested tables and summarise the declared tests: failing rows and pass/warn/fail per check."""
    return q.run_checks(warehouse_checks(_publish_checked(spark, data_dir).table))


def failed_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that fail the declared tests, for whoever mends them."""
    return q.offending_rows(warehouse_checks(_publish_checked(spark, data_dir).table))


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Age of each replicated source's newest load, warning after one day."""
    feeds = Feeds(spark, data_dir)
    tables = {
        "web_pages": (feeds.web_pages, "uuid_ts"),
        "web_tracks": (feeds.web_tracks, "uuid_ts"),
        "ad_campaign_loads": (feeds.ad_campaign_loads, "loaded_at"),
        "ad_loads": (feeds.ad_loads, "loaded_at"),
        "ad_report_loads": (feeds.ad_report_loads, "loaded_at"),
        "crm_contacts": (feeds.crm_contacts, "loaded_at"),
    }
    return q.check_freshness(tables, as_of)


def actual_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed customer types and first-order times, the side compared with an expected table."""
    return Storefront(spark, data_dir).customers_dim.filter("customer_type IS NOT NULL").select(
        "customer_id", "customer_type", "first_order_ts"
    )


def actual_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed line quantities per month, customer, order and line class."""
    return q.order_class_quantities(Storefront(spark, data_dir).enriched_lines)


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first qualifying order id and time."""
    s = Storefront(spark, data_dir)
    return cm.first_qualifying_orders(s.orders, s.flags).select("customer_id", "first_order_id", "first_order_ts")

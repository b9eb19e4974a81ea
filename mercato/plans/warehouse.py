"""Audited builds that publish the warehouse's tables, later ones from the earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import attribution as attr
from mercato.operators import clients as cl
from mercato.operators import commerce as cm
from mercato.operators import crm, web
from mercato.operators import marketing as mk
from mercato.plans.clickstream import clickstream
from mercato.plans.commerce import Storefront, customer_cohorts, product_cross_sell
from mercato.session import ensure_checkpoint_dir
from mercato.sources.readers import Feeds
from mercato.sources.sinks import PublishingRun


def publish_clickstream(run: PublishingRun, data_dir: str) -> None:
    """Events first: identities, sessions and attribution read them back, so messages are deduplicated once."""
    events = lambda: run.table("web_events_fact")
    identities = lambda: run.table("user_stitching")

    def sessions() -> DataFrame:
        return web.session_cadence(web.rollup_sessions(events()), identities()).select(*web.WEB_SESSIONS_FACT_COLUMNS)

    def attribution() -> DataFrame:
        known = events().where(F.col("visitor_id").isNotNull())
        conversions = attr.first_conversions(web.blend_users(known, identities()))
        return attr.conversion_paths(run.table("web_sessions_fact"), conversions).select(*attr.ATTRIBUTION_FACT_COLUMNS)

    run.publish("web_events_fact", lambda: clickstream(run.spark, data_dir).events_fact)
    run.publish("user_stitching", lambda: web.stitch_identities(events()))
    run.publish("web_sessions_fact", sessions)
    run.publish("attribution_fact", attribution)


def publish_ads(run: PublishingRun, feeds: Feeds) -> None:
    run.publish("ad_groups_dim", lambda: mk.ad_groups_dim(feeds.ad_loads))
    run.publish("ads_dim", lambda: mk.ads_dim(feeds.ad_loads, feeds.ad_campaign_loads))


def publish_marketing(run: PublishingRun, feeds: Feeds) -> None:
    """Ad dimensions and performance, after the clickstream."""
    reports = lambda: mk.ad_report_latest(feeds.ad_report_loads)

    def credited_ads() -> DataFrame:
        tags = run.table("web_sessions_fact").select("session_id", "utm_content")
        return attr.attribution_by_ad(run.table("attribution_fact").join(tags, "session_id"), feeds.ad_loads)

    run.publish("attribution_by_ad", credited_ads)
    run.publish("ad_campaigns_dim", lambda: mk.ad_campaigns_dim(feeds.ad_campaign_loads))
    publish_ads(run, feeds)
    run.publish(
        "ad_performance_fact",
        lambda: mk.ad_performance_fact(reports(), run.table("ads_dim"), run.table("web_events_fact")),
    )
    run.publish(
        "campaign_performance_fact",
        lambda: mk.campaign_performance_fact(reports(), run.table("ad_campaigns_dim"), run.table("web_sessions_fact")),
    )


def publish_sales(run: PublishingRun, store: Storefront) -> None:
    run.publish("products_dim", lambda: cm.products_dim(store.products, store.enriched_lines))
    run.publish("orders_fact", lambda: cm.orders_fact(store.orders, store.customers))
    run.publish("order_lines_fact", lambda: cm.order_lines_fact(store.enriched_lines))


def publish_storefront(run: PublishingRun, data_dir: str) -> None:
    store = Storefront(run.spark, data_dir)
    publish_sales(run, store)
    run.publish("customers_dim", lambda: store.customers_dim)
    run.publish("transactions_fact", lambda: cm.transactions_fact(store.orders))
    run.publish("customer_cohorts", lambda: customer_cohorts(run.spark, data_dir))
    run.publish("product_cross_sell", lambda: product_cross_sell(run.spark, data_dir))


def publish_clients(run: PublishingRun, feeds: Feeds) -> None:
    """Companies and contacts first: deals, messages and usage refer to them."""
    companies = lambda: run.table("companies_dim")
    contacts = lambda: run.table("contacts_dim")
    run.publish("companies_dim", lambda: crm.companies_dim(feeds.crm_companies))
    run.publish("contacts_dim", lambda: crm.contacts_dim(feeds.crm_contacts))
    run.publish("deals_fact", lambda: crm.deals_fact(feeds.crm_deals, companies()))
    run.publish("conversations_fact", lambda: cl.conversations_fact(feeds.helpdesk_conversations, contacts()))
    run.publish(
        "email_events_fact",
        lambda: cl.email_events_fact(feeds.contact_activity, contacts(), run.table("ad_campaigns_dim")),
    )
    run.publish("usage_fact", lambda: cl.usage_fact(feeds.contact_activity, companies(), contacts()))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clickstream tables below the session's checkpoint folder; one audit row for each."""
    run = PublishingRun(spark, f"{ensure_checkpoint_dir(spark)}/clickstream")
    publish_clickstream(run, data_dir)
    return run.audit()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored tables below the session's checkpoint folder: each table's status and number of rows."""
    run, feeds = PublishingRun(spark, f"{ensure_checkpoint_dir(spark)}/warehouse"), Feeds(spark, data_dir)
    publish_clickstream(run, data_dir)
    publish_marketing(run, feeds)
    publish_storefront(run, data_dir)
    publish_clients(run, feeds)
    return run.audit().select("object", "status", "row_count")

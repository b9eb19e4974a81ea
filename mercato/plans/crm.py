"""CRM jobs: merged contacts and companies, merge chains, deal bridges and contacts' web activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import checkout as co
from mercato.operators import crm, people
from mercato.plans.clickstream import clickstream
from mercato.sources.readers import Feeds


def contacts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed contact per exact name, merged across the CRM and helpdesk feeds."""
    return crm.contacts_dim(Feeds(spark, data_dir).crm_contacts)


def company_merge_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company id's final surviving company after following merge chains."""
    return crm.company_merge_closure(Feeds(spark, data_dir).crm_companies)


def companies_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies merged by name with merged-away companies folded into their survivors."""
    return crm.companies_dim(Feeds(spark, data_dir).crm_companies)


def contact_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge of merged contacts and merged companies sharing a company id."""
    feeds = Feeds(spark, data_dir)
    return crm.contact_companies(crm.contacts_dim(feeds.crm_contacts), crm.companies_dim(feeds.crm_companies))


def deals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed latest deals resolved to their merged company."""
    feeds = Feeds(spark, data_dir)
    return crm.deals_fact(feeds.crm_deals, crm.companies_dim(feeds.crm_companies))


def contact_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge of merged contacts and the deals that list them."""
    feeds = Feeds(spark, data_dir)
    return crm.contact_deals(feeds.crm_deals, crm.contacts_dim(feeds.crm_contacts))


def deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created, closed-won and lost events of each contact's deals."""
    feeds = Feeds(spark, data_dir)
    pairs = crm.contact_deals(feeds.crm_deals, crm.contacts_dim(feeds.crm_contacts))
    return crm.deal_history(pairs, feeds.crm_deals)


def shop_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storefront customers shaped as contacts, with checkout counts from the tracker."""
    feeds = Feeds(spark, data_dir)
    return crm.shop_contacts(feeds.shop_customers, co.order_events(feeds.web_tracks))


def customers_from_tracked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked users as customer records with first and last activity."""
    return crm.customers_from_tracked_users(clickstream(spark, data_dir).base_events)


def web_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web events of all merged contacts."""
    feeds = Feeds(spark, data_dir)
    events = clickstream(spark, data_dir).blended_events
    return crm.contact_web_history(events, crm.contacts_dim(feeds.crm_contacts))


def contact_web_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web events of users identified by a merged contact's email."""
    return web_history(spark, data_dir)


def contact_interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact: weighted topic scores and page-section view counts from web history."""
    return crm.interest_scores(web_history(spark, data_dir))


def contact_visit_recency(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Per contact: latest page view and page views in the 90 days before ``as_of``."""
    return crm.visit_recency(web_history(spark, data_dir), as_of)


def person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer, contact, visitor and email address with the person it belongs to."""
    feeds = Feeds(spark, data_dir)
    return people.person_identities(
        people.record_links(feeds.web_pages, feeds.web_tracks, feeds.shop_customers, feeds.shop_orders, feeds.crm_contacts)
    )


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per real person, across the shop, the site, the CRM, the helpdesk and mailings."""
    feeds = Feeds(spark, data_dir)
    return people.person_profile(
        person_identities(spark, data_dir),
        clickstream(spark, data_dir).sessions,
        feeds.shop_orders,
        feeds.shop_order_lines,
        feeds.shop_products,
        feeds.helpdesk_conversations,
        feeds.contact_activity,
    )

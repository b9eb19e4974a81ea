"""Client jobs: messages, product usage, invoices, delivery cost and the timeline that joins them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import clients as cl
from mercato.operators import crm
from mercato.operators import marketing as mk
from mercato.plans.crm import web_history
from mercato.sources.readers import Feeds

#: The day that 90-day measures look back from.
AS_OF = "2026-01-01 00:00:00"


class Clients:
    """The client tables under one folder, each built from the raw feeds once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir, self.feeds = spark, data_dir, Feeds(spark, data_dir)

    @cached_property
    def contacts(self) -> DataFrame:
        return crm.contacts_dim(self.feeds.crm_contacts)

    @cached_property
    def companies(self) -> DataFrame:
        return crm.companies_dim(self.feeds.crm_companies)

    @cached_property
    def bridge(self) -> DataFrame:
        return crm.contact_companies(self.contacts, self.companies)

    @cached_property
    def conversations(self) -> DataFrame:
        return cl.conversations_fact(self.feeds.helpdesk_conversations, self.contacts)

    @cached_property
    def emails(self) -> DataFrame:
        return cl.email_events_fact(
            self.feeds.contact_activity, self.contacts, mk.ad_campaigns_dim(self.feeds.ad_campaign_loads)
        )

    @cached_property
    def usage(self) -> DataFrame:
        return cl.usage_fact(self.feeds.contact_activity, self.companies, self.contacts)

    @cached_property
    def influencers(self) -> DataFrame:
        deals = self.feeds.crm_deals
        return cl.influencer_scores(self.usage, crm.contact_deals(deals, self.contacts), deals)

    @cached_property
    def invoices(self) -> DataFrame:
        return cl.merge_invoices(self.feeds.invoice_loads)

    @cached_property
    def timeline(self) -> DataFrame:
        deals, projects = self.feeds.crm_deals, self.feeds.projects
        return cl.customer_timeline(
            self.companies,
            self.contacts,
            self.bridge,
            crm.deal_history(crm.contact_deals(deals, self.contacts), deals),
            cl.message_history(self.conversations, self.emails),
            cl.invoice_history(self.invoices, projects, self.companies),
            cl.delivery_cost(projects, self.companies),
        )


def conversations_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest helpdesk conversations with the contact who wrote them."""
    return Clients(spark, data_dir).conversations


def email_events_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing email events with their contact, campaign and list."""
    return Clients(spark, data_dir).emails


def usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-portal usage with its company and contact."""
    return Clients(spark, data_dir).usage


def message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conversations and marketing email actions per contact."""
    c = Clients(spark, data_dir)
    return cl.message_history(c.conversations, c.emails)


def influencer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influencer status of contacts by portal usage and deal value."""
    return Clients(spark, data_dir).influencers


def contact_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email and name: last page and visit, influencer status and interests."""
    c = Clients(spark, data_dir)
    return cl.contact_audiences(c.contacts, c.bridge, web_history(spark, data_dir), c.influencers, AS_OF)


def contact_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact with a company: 90-day engagement, buying stage and segment."""
    c, history = Clients(spark, data_dir), web_history(spark, data_dir)
    return crm.contact_segments(
        c.contacts, c.bridge, crm.interest_scores(history), crm.visit_recency(history, AS_OF), c.influencers
    )


def merge_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice records of both accounting feeds, one row per number."""
    return Clients(spark, data_dir).invoices


def invoice_payment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to pay, variance from 30-day terms and days overdue of paid invoices."""
    return cl.invoice_payment_timing(Clients(spark, data_dir).invoices)


def invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created and paid events of billable client invoices per company."""
    c = Clients(spark, data_dir)
    return cl.invoice_history(c.invoices, c.feeds.projects, c.companies)


def delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days worked and their cost per company and day."""
    c = Clients(spark, data_dir)
    return cl.delivery_cost(c.feeds.projects, c.companies)


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of all companies in one table."""
    return Clients(spark, data_dir).timeline


def timeline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline with event numbers, cohort month and signed values."""
    return cl.timeline_value(Clients(spark, data_dir).timeline)


def client_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and value of client cohorts by month since their first event."""
    return cl.client_cohort_value(timeline_value(spark, data_dir))

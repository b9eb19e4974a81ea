"""Clients over time: messages, product usage, invoices, delivery and their common timeline.

Source records carry the ids of contacts and companies as each feed knows them. They are
resolved to merged contacts and companies by exploding those tables' id lists, so every
join is by a single id and can split where a few contacts or companies dominate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import month_start, months_between
from mercato.functions.keys import key_of
from mercato.functions.skew import splittable
from mercato.operators.crm import interest_scores, latest_deals, visit_recency
from mercato.operators.sequencing import ordered_neighbours
from mercato.sources.versions import latest_row

AMOUNT = "decimal(28,4)"

#: Actions that mail systems log without anything a person did or received.
SYSTEM_ACTIONS = ("deferred", "delivered", "processed", "statuschange", "stg_enrichment_clearbit_schema")

MESSAGE_NAMES = {"INCOMING_EMAIL": "Email Sent", "EMAIL": "Email Received"}


def _ids(merged: DataFrame, pk: str, ids: str, name: str) -> DataFrame:
    return merged.select(pk, F.explode(ids).alias(name))


# ---------------------------------------------------------------- messages and usage


def conversations_fact(conversations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Latest conversations with the contact who wrote them; those by others drop, as do all raw person ids."""
    latest = latest_row(conversations, ["conversation_id"], ["loaded_at"])
    authors = _ids(contacts, "contact_pk", "contact_ids", "author_id")
    return latest.join(authors, "author_id").select(
        key_of("conversation_id").alias("conversation_pk"),
        "conversation_id",
        "contact_pk",
        "message_type",
        "subject",
        "body",
        "created_ts",
    )


def email_events_fact(activity: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Marketing email events with their contact (required) and, where known, their campaign and mailing list."""
    events = activity.where(F.col("source") == "mailer")
    people = _ids(contacts, "contact_pk", "contact_ids", "contact_id")
    named = campaigns.groupBy("ad_campaign_id").agg(
        F.min("ad_campaign_pk").alias("ad_campaign_pk"), F.min("ad_campaign_name").alias("ad_campaign_name")
    )
    return (
        events.join(people, "contact_id")
        .join(splittable(named, "ad_campaign_id"), "ad_campaign_id", "left")
        .select(
            key_of("event_id").alias("email_event_pk"),
            "event_id",
            "contact_pk",
            "ad_campaign_pk",
            "ad_campaign_name",
            "list_id",
            "event_ts",
            "action",
            "type",
            "url",
        )
    )


def usage_fact(activity: DataFrame, companies: DataFrame, contacts: DataFrame) -> DataFrame:
    """Entries of portal usage with both their merged company and their merged contact."""
    entries = activity.where(F.col("source") == "portal")
    return (
        entries.join(_ids(contacts, "contact_pk", "contact_ids", "contact_id"), "contact_id")
        .join(_ids(companies, "company_pk", "company_ids", "company_id"), "company_id")
        .select(key_of("event_id").alias("usage_pk"), "event_id", "company_pk", "contact_pk", "event_ts", "usage_minutes")
    )


def message_history(conversations: DataFrame, emails: DataFrame) -> DataFrame:
    """Distinct messages of each contact, one row each: conversations, then marketing emails without system actions.

    Rows stay flat, since a few contacts hold a third of all messages.
    """
    kind = F.col("message_type")
    for raw, name in MESSAGE_NAMES.items():
        kind = F.when(F.col("message_type") == raw, F.lit(name)).otherwise(kind)
    written = conversations.select(
        "contact_pk", F.lit("conversation").alias("family"), F.col("created_ts").alias("event_ts"),
        F.initcap(kind).alias("event_type"), F.col("subject").alias("title"), F.col("body").alias("details"),
    )
    people_did = emails.where(~F.coalesce(F.lower("action").isin(*SYSTEM_ACTIONS), F.lit(False)))
    mailed = people_did.select(
        "contact_pk", F.lit("email").alias("family"), "event_ts", F.initcap("action").alias("event_type"),
        F.col("ad_campaign_name").alias("title"), F.coalesce("url", "type", "ad_campaign_name").alias("details"),
    )
    return written.unionByName(mailed).distinct()


def influencer_scores(usage: DataFrame, contact_deals: DataFrame, deals: DataFrame) -> DataFrame:
    """Status of each contact with portal usage: ``None``, ``Influencer`` or ``Champion``.

    The score adds the quartile of usage minutes to the quartile of deal value, 1 to 4 each;
    up to 4 is ``None``, 5 and 6 ``Influencer``, 7 and 8 ``Champion``. Quartile limits come from
    mergeable sketches, so equal values always share a quartile and no task sorts all contacts.
    """
    minutes = usage.groupBy("contact_pk").agg(F.coalesce(F.sum("usage_minutes"), F.lit(0)).alias("usage_minutes"))
    amounts = contact_deals.select("contact_pk", "deal_id").join(latest_deals(deals).select("deal_id", "deal_amount"), "deal_id")
    value = amounts.groupBy("contact_pk").agg(F.sum("deal_amount").alias("deal_value"))
    measured = minutes.join(value, "contact_pk", "left").withColumn("deal_value", F.coalesce("deal_value", F.lit(0)))
    shares = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    limits = measured.agg(*[F.percentile_approx(c, shares, 10_000).alias(f"__{c}") for c in ("usage_minutes", "deal_value")])

    def quartile(c: str) -> Column:
        return 1 + F.size(F.filter(f"__{c}", lambda q: F.col(c) > q))

    score = quartile("usage_minutes") + quartile("deal_value")
    return measured.crossJoin(F.broadcast(limits)).select(
        "contact_pk", "usage_minutes", F.col("deal_value").cast(AMOUNT).alias("deal_value"), score.cast("bigint").alias("score"),
        F.when(score <= 4, "None").when(score <= 6, "Influencer").otherwise("Champion").alias("influencer_status"),
    )


def activity_counts(history: DataFrame) -> DataFrame:
    """Per contact: page views, clicks on links and buttons, and products put into a basket, at any time."""
    kind = F.col("event_type")
    return history.groupBy("contact_pk").agg(
        F.count_if(kind == "Page View").alias("page_views"),
        F.count_if(F.lower(kind).contains("clicked")).alias("clicks"),
        F.count_if(kind == "product_added").alias("product_adds"),
    )


def contact_audiences(contacts: DataFrame, bridge: DataFrame, history: DataFrame, influencers: DataFrame, as_of: str) -> DataFrame:
    """Per email and name of contacts with a company: last page and visit, influencer status and twelve summed interests.

    These are four topic scores, views of four kinds of pages, the last 90 days' views and ``activity_counts``.
    """
    interests = interest_scores(history).join(activity_counts(history), "contact_pk")
    measures = [c for c in interests.columns if c != "contact_pk"] + ["views_90d"]
    people = contacts.join(bridge.select("contact_pk"), "contact_pk", "left_semi").select(
        "contact_pk", F.explode_outer("emails").alias("email"), F.col("contact_name").alias("name")
    )
    joined = (
        people.join(interests, "contact_pk", "left")
        .join(visit_recency(history, as_of), "contact_pk", "left")
        .join(influencers.select("contact_pk", "influencer_status"), "contact_pk", "left")
    )
    keys = ["email", "name", "last_page_title", F.to_date("last_visit_ts").alias("last_visit_date"), "influencer_status"]
    return joined.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in measures])


# ---------------------------------------------------------------- invoices and delivery


def merge_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice number: all ids, the earliest created, issue, due and sent times, the greatest of the rest.

    Records without a number cannot be matched and are left out.
    """
    earliest = ["created_ts", "issue_ts", "due_ts", "sent_ts"]
    rest = [c for c in invoices.columns if c not in ("invoice_number", "invoice_id", "source", *earliest)]
    return (
        invoices.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number")
        .agg(
            F.sort_array(F.collect_set("invoice_id")).alias("invoice_ids"),
            *[F.min(c).alias(c) for c in earliest],
            *[F.max(c).alias(c) for c in rest],
        )
        .select(key_of("invoice_number").alias("invoice_pk"), "invoice_number", "invoice_ids", *earliest, *rest)
    )


def invoice_payment_timing(merged: DataFrame, terms_days: int = 30) -> DataFrame:
    """Whole days from issue to payment, how far below the terms that is, and days overdue; NULL when unpaid."""
    days = lambda a, b: F.timestamp_diff("DAY", F.col(a), F.col(b))
    return merged.where(F.col("paid_ts").isNotNull()).select(
        "invoice_pk", "invoice_number", "company_id", "issue_ts", "due_ts", "paid_ts",
        days("issue_ts", "paid_ts").alias("days_to_pay"),
        (F.lit(terms_days) - days("issue_ts", "paid_ts")).cast("bigint").alias("days_variance"),
        days("due_ts", "paid_ts").alias("days_overdue"),
    )


def invoice_history(merged: DataFrame, projects: DataFrame, companies: DataFrame) -> DataFrame:
    """Created and paid events of client invoices for a project that are not voided and bill positive services."""
    billed = merged.where(
        (F.col("invoice_type") == "Client Billing")
        & (F.lower(F.coalesce("invoice_status", F.lit(""))) != "voided")
        & (F.col("services_amount") > 0)
    )
    events = F.array(
        F.struct(F.lit("Invoice Created").alias("event_type"), F.col("created_ts").alias("event_ts")),
        F.struct(F.lit("Invoice Paid").alias("event_type"), F.col("paid_ts").alias("event_ts")),
    )
    return (
        billed.join(_ids(companies, "company_pk", "company_ids", "company_id"), "company_id")
        .join(projects.select("project_id", "project_name"), "project_id")
        .withColumn("e", F.explode(events))
        .where("e.event_ts IS NOT NULL")
        .select("company_pk", "invoice_number", "e.event_type", "e.event_ts", "project_name", "currency", "services_amount")
    )


def delivery_cost(
    projects: DataFrame, companies: DataFrame, rate_limit: float = 60, rate_above: float = 32, usual_rate: float = 25
) -> DataFrame:
    """Per company and day: days worked (of eight hours) and their cost.

    A rate above ``rate_limit`` is a client's rate and counts as ``rate_above``; a missing one as ``usual_rate``.
    """
    sheets = projects.select("company_id", F.explode("timesheets").alias("t")).select("company_id", "t.*")
    money = lambda x: F.lit(x).cast("decimal(18,2)")
    rate = F.when(F.col("hourly_cost") > rate_limit, money(rate_above)).otherwise(F.coalesce("hourly_cost", money(usual_rate)))
    return (
        sheets.join(_ids(companies, "company_pk", "company_ids", "company_id"), "company_id")
        .where("billing_date IS NOT NULL")
        .groupBy("company_pk", F.to_date("billing_date").alias("delivery_date"))
        .agg(
            F.coalesce(F.sum(F.col("hours_billed") / 8), F.lit(0)).cast(AMOUNT).alias("delivery_days"),
            F.coalesce(F.sum(F.col("hours_billed") * rate), F.lit(0)).cast(AMOUNT).alias("delivery_cost"),
        )
    )


# ---------------------------------------------------------------- timeline


def customer_timeline(
    companies: DataFrame, contacts: DataFrame, bridge: DataFrame, deal_events: DataFrame, messages: DataFrame,
    invoices: DataFrame, delivery: DataFrame,
) -> DataFrame:
    """All events of all companies in one table, one row per event.

    Built from the flat histories: a company with many events never becomes one row. A
    contact's events count for each company that it belongs to.
    """
    nothing = F.lit(None).cast("string")

    def event(rows: DataFrame, family: str, ts: str, kind: Column, details: Column, value: Column | None = None) -> DataFrame:
        contact = F.col("contact_pk") if "contact_pk" in rows.columns else nothing
        return rows.select(
            "company_pk", F.col(ts).cast("timestamp").alias("event_ts"), F.lit(family).alias("family"), kind.alias("event_type"),
            details.cast("string").alias("event_details"),
            F.coalesce((F.lit(0) if value is None else value).cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias("event_value"),
            contact.alias("contact_pk"),
        )

    owners = bridge.select("contact_pk", "company_pk").distinct()
    of_company = lambda rows: rows.join(splittable(owners, "contact_pk"), "contact_pk")
    plain = F.substring(F.trim(F.regexp_replace("details", r"[^\p{L}\p{N}]+", " ")), 1, 200)
    families = [
        event(companies, "company", "created_date", F.lit("Client Created"), F.col("company_name")),
        event(invoices, "invoice", "event_ts", F.col("event_type"), F.col("project_name"), F.col("services_amount")),
        event(of_company(contacts), "contact", "created_date", F.lit("Contact Created"), F.col("contact_name")),
        event(of_company(deal_events), "deal", "event_ts", F.col("event_type"), F.col("deal_id"), F.col("deal_amount")),
        event(of_company(messages.where("family = 'conversation'")), "conversation", "event_ts", F.col("event_type"), plain),
        event(of_company(messages.where("family = 'email'")), "email", "event_ts", F.col("event_type"), F.col("details")),
        event(delivery, "delivery", "delivery_date", F.lit("Delivery Cost"), F.col("delivery_days"), F.col("delivery_cost")),
    ]
    out = families[0]
    for rows in families[1:]:
        out = out.unionByName(rows)
    return out


def timeline_value(timeline: DataFrame) -> DataFrame:
    """The timeline with each event's number, the company's first month, months since then and signed value.

    ``total_ltv`` is a paid invoice's amount, a delivery's cost with a minus, else 0. Events
    without a time have no number.
    """
    timed = timeline.where("event_ts IS NOT NULL")
    ties = ["family", "event_type", "event_details", "contact_pk", "event_value"]
    numbered = ordered_neighbours(timed, ["company_pk"], "event_ts", ties, bucket_seconds=7 * 86400, seq="client_event_seq", prev=None)
    untimed = timeline.where("event_ts IS NULL").withColumn("client_event_seq", F.lit(None).cast("bigint"))
    first = timed.groupBy("company_pk").agg(month_start(F.min("event_ts")).alias("client_cohort_month"))
    value = F.when(F.col("event_type") == "Invoice Paid", F.col("event_value")).when(
        F.col("family") == "delivery", -F.col("event_value")
    )
    return (
        numbered.unionByName(untimed)
        .join(splittable(first, "company_pk"), "company_pk", "left")
        .withColumn("months_since_first_event", months_between("client_cohort_month", "event_ts"))
        .withColumn("total_ltv", F.coalesce(value, F.lit(0)).cast(AMOUNT))
    )


def client_cohort_value(valued: DataFrame) -> DataFrame:
    """Per cohort of clients and month since their first event: activity, income, cost and their balance so far."""
    events = valued.where("event_ts IS NOT NULL")
    sum_of = lambda family, c: F.coalesce(F.sum(F.when(F.col("family") == family, F.col(c))), F.lit(0)).cast(AMOUNT)
    monthly = events.groupBy("client_cohort_month", F.col("months_since_first_event").alias("month_number")).agg(
        F.count_distinct("company_pk").alias("active_clients"),
        sum_of("invoice", "total_ltv").alias("paid_value"),
        sum_of("delivery", "event_value").alias("delivery_cost"),
    )
    cohorts = events.groupBy("client_cohort_month").agg(
        F.count_distinct("company_pk").alias("cohort_clients"), F.max("months_since_first_event").alias("last")
    )
    every_month = cohorts.withColumn("month_number", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last")
    so_far = Window.partitionBy("client_cohort_month").orderBy("month_number")
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return (
        every_month.join(monthly, ["client_cohort_month", "month_number"], "left")
        .select(
            "client_cohort_month", "month_number", "cohort_clients", zero("active_clients", "bigint"),
            zero("paid_value", AMOUNT), zero("delivery_cost", AMOUNT),
        )
        .withColumn("net_value", (F.col("paid_value") - F.col("delivery_cost")).cast(AMOUNT))
        .withColumn("cumulative_net_value", F.sum("net_value").over(so_far).cast(AMOUNT))
    )

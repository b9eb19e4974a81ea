"""Client operators on small tables made up for the test, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import clients as cl

CONTACT = "contact_pk string, contact_ids array<string>, contact_name string, emails array<string>, created_date timestamp"


def at(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(f"2025-{text}+00:00") if text else None


def table(spark, schema: str, *rows: tuple):
    return spark.createDataFrame(list(rows), schema)


def found(frame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in frame.select(*columns or frame.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def contacts(spark):
    return table(
        spark,
        CONTACT,
        ("ann", ["ct-1", "hd-1"], "Ann", ["a@x.test", "ann@x.test"], at("01-05T00:00")),
        ("bob", ["ct-2"], "Bob", [], at("02-05T00:00")),
        ("cid", ["ct-3"], "Cid", ["c@x.test"], None),
    )


@pytest.fixture(scope="module")
def companies(spark):
    schema = "company_pk string, company_ids array<string>, company_name string, created_date timestamp"
    return table(spark, schema, ("paint", ["co-1", "co-2"], "Paint Ltd", at("01-01T00:00")), ("wall", ["co-3"], "Wall plc", at("03-01T00:00")))


@pytest.fixture(scope="module")
def bridge(spark):
    return table(spark, "contact_pk string, company_pk string", ("ann", "paint"), ("ann", "wall"), ("ann", "wall"), ("bob", "paint"))


def test_conversations_keep_the_latest_load_and_a_known_author(spark, contacts):
    schema = "conversation_id long, author_id string, assignee_id string, message_type string, subject string, body string, created_ts timestamp, loaded_at timestamp"
    row = lambda i, author, body, load: (i, author, "agent", "chat", None, body, at("03-01T00:00"), at(load))
    rows = [row(1, "hd-1", "old", "03-01T00:00"), row(1, "ct-2", "new", "03-02T00:00"), row(2, "agent-7", "x", "03-01T00:00"), row(3, None, "y", "03-01T00:00"), row(4, "ct-1", None, "03-01T00:00")]
    got = cl.conversations_fact(table(spark, schema, *rows), contacts)
    assert found(got, "conversation_id", "contact_pk", "body") == [(1, "bob", "new"), (4, "ann", None)]
    assert not {"author_id", "assignee_id"} & set(got.columns)


ACTIVITY = (
    "event_id long, source string, contact_id string, event_ts timestamp, ad_campaign_id string, list_id long, action string, type string, url string, "
    "company_id string, usage_minutes long"
)


def test_email_events_need_a_contact_but_no_campaign(spark, contacts):
    mail = lambda i, source, contact, campaign: (i, source, contact, at("03-01T00:00"), campaign, None, "open", None, None, None, None)
    rows = [mail(1, "mailer", "ct-1", "m1"), mail(2, "mailer", "hd-1", "gone"), mail(3, "mailer", "ct-2", None), mail(4, "mailer", None, "m1"), mail(5, "mailer", "ct-9", "m1"), mail(6, "portal", "ct-1", "m1")]
    campaigns = table(spark, "ad_campaign_id string, ad_campaign_pk string, ad_campaign_name string", ("m1", "pk1", "Spring"), ("m1", "pk2", "Summer"))
    got = cl.email_events_fact(table(spark, ACTIVITY, *rows), contacts, campaigns)
    assert found(got, "event_id", "contact_pk", "ad_campaign_name") == [(1, "ann", "Spring"), (2, "ann", None), (3, "bob", None)]


def test_usage_needs_a_contact_and_a_company(spark, contacts, companies):
    use = lambda i, contact, company: (i, "portal", contact, at("03-01T00:00"), None, None, None, None, None, company, 5)
    rows = [use(1, "ct-1", "co-2"), use(2, "ct-1", "co-3"), use(3, "ct-1", None), use(4, "ct-9", "co-1")]
    assert found(cl.usage_fact(table(spark, ACTIVITY, *rows), companies, contacts), "event_id", "company_pk", "contact_pk") == [(1, "paint", "ann"), (2, "wall", "ann")]


def test_message_history_names_messages_and_skips_system_actions(spark):
    talks = table(
        spark, "contact_pk string, created_ts timestamp, message_type string, subject string, body string",
        ("ann", at("03-01T00:00"), "INCOMING_EMAIL", "Hi", "text"), ("ann", at("03-01T00:00"), "INCOMING_EMAIL", "Hi", "text"), ("ann", None, "chat", None, None),
    )
    mails = table(
        spark, "contact_pk string, event_ts timestamp, action string, type string, url string, ad_campaign_name string",
        ("ann", at("03-02T00:00"), "Delivered", None, None, "Spring"), ("ann", at("03-02T00:00"), "CLICK", "t", "u", "Spring"), ("bob", None, None, "t", None, None),
    )
    got = cl.message_history(talks, mails)
    assert found(got, "contact_pk", "family", "event_type", "title", "details") == [
        ("ann", "conversation", "Chat", None, None),
        ("ann", "conversation", "Email Sent", "Hi", "text"),
        ("ann", "email", "Click", "Spring", "u"),
        ("bob", "email", None, None, "t"),
    ]


def test_influencers_by_quartiles_of_usage_and_deals(spark):
    usage = table(spark, "contact_pk string, usage_minutes long", ("a", 10), ("b", 15), ("b", 5), ("c", 30), ("d", 40), ("d", None))
    links = table(spark, "contact_pk string, deal_id string", ("b", "1"), ("c", "1"), ("c", "2"), ("d", "3"), ("x", "3"))
    deals = table(
        spark, "deal_id string, deal_amount decimal(18,2), loaded_at timestamp",
        ("1", Decimal(100), at("01-01T00:00")), ("2", Decimal(100), at("01-01T00:00")), ("3", Decimal(1), at("01-01T00:00")), ("3", Decimal(400), at("01-02T00:00")),
    ).selectExpr("*", "loaded_at AS deal_last_modified_ts", "'won' AS deal_pipeline_stage_id")
    got = cl.influencer_scores(usage, links, deals)
    assert found(got, "contact_pk", "usage_minutes", "score", "influencer_status") == [("a", 10, 2, "None"), ("b", 20, 4, "None"), ("c", 30, 6, "Influencer"), ("d", 40, 8, "Champion")]


def test_audiences_sum_twelve_interests(spark, contacts, bridge):
    schema = "contact_pk string, event_source string, event_id string, event_type string, event_details string, page_url string, event_ts timestamp"
    visit = lambda i, kind, details, url, ts: ("ann", "page", i, kind, details, url, at(ts))
    history = table(
        spark, schema, visit("1", "Page View", "Paint", "/pricing", "12-01T00:00"), visit("2", "Page View", "Blog", "/blog/a", "02-01T00:00"),
        visit("3", "button_clicked", "paint", None, "02-02T00:00"), visit("4", "product_added", None, None, "02-02T00:00"),
    )
    influencers = table(spark, "contact_pk string, influencer_status string", ("ann", "Champion"))
    got = cl.contact_audiences(contacts, bridge, history, influencers, "2026-01-01 00:00:00")
    keys = ["email", "name", "last_page_title", "last_visit_date", "influencer_status"]
    assert len(got.columns) == len(keys) + 12
    # Ann has two companies, one of them linked twice, and still counts once for each address. Cid has no company.
    assert found(got, "email", "name", "last_page_title", "influencer_status", "paint_score", "pricing_views", "blog_views", "views_90d", "page_views", "clicks", "product_adds") == [
        ("a@x.test", "Ann", "Paint", "Champion", 5, 1, 1, 1, 2, 1, 1), ("ann@x.test", "Ann", "Paint", "Champion", 5, 1, 1, 1, 2, 1, 1), (None, "Bob", None, None, 0, 0, 0, 0, 0, 0, 0),
    ]


INVOICE = (
    "invoice_id long, source string, project_id long, invoice_number string, company_id string, invoice_status string, invoice_type string, currency string, "
    "created_ts timestamp, issue_ts timestamp, due_ts timestamp, sent_ts timestamp, paid_ts timestamp, services_amount decimal(18,2)"
)


def invoice(i, number, status="Open", kind="Client Billing", services=100, project=1, issue="03-01T12:00", paid=None, source="billing"):
    return (i, source, project, number, "co-1", status, kind, "GBP", at("03-01T00:00"), at(issue), at("03-31T12:00"), None, at(paid), Decimal(services))


def test_invoices_of_both_feeds_become_one(spark):
    rows = [invoice(2, "A", services=90, issue="03-02T00:00"), invoice(1, "A", issue="03-01T12:00", paid="04-01T00:00", source="ledger"), invoice(3, None), invoice(4, "B"), invoice(4, "B")]
    got = cl.merge_invoices(table(spark, INVOICE, *rows))
    day = lambda c: F.date_format(c, "MM-dd").alias(c)
    assert found(got.select("invoice_number", "invoice_ids", day("issue_ts"), day("paid_ts"), F.col("services_amount").cast("int"))) == [
        ("A", [1, 2], "03-01", "04-01", 100), ("B", [4], "03-01", None, 100)
    ]


def test_payment_timing_counts_whole_days(spark):
    rows = [invoice(1, "late", paid="04-05T11:00"), invoice(2, "early", paid="03-01T11:00"), invoice(3, "unpaid")]
    got = cl.invoice_payment_timing(cl.merge_invoices(table(spark, INVOICE, *rows)))
    assert found(got, "invoice_number", "days_to_pay", "days_variance", "days_overdue") == [("early", 0, 30, -30), ("late", 34, -4, 4)]


def test_invoice_history_leaves_out_what_no_client_pays(spark, companies):
    rows = [
        invoice(1, "paid", paid="04-01T00:00"), invoice(2, "open"), invoice(3, "void", status="VOIDED"), invoice(4, "credit", services=-5), invoice(5, "free", services=0),
        invoice(6, "licence", kind="Licence Referral"), invoice(7, "no project", project=9), invoice(8, "no status", status=None),
    ]
    projects = table(spark, "project_id long, project_name string", (1, "Hall"))
    got = cl.invoice_history(cl.merge_invoices(table(spark, INVOICE, *rows)), projects, companies)
    assert found(got, "company_pk", "invoice_number", "event_type") == [
        ("paint", "no status", "Invoice Created"), ("paint", "open", "Invoice Created"), ("paint", "paid", "Invoice Created"), ("paint", "paid", "Invoice Paid")
    ]


def test_delivery_cost_caps_rates(spark, companies):
    sheet = lambda day, hours, rate: (1, at(day), None if hours is None else Decimal(hours), None if rate is None else Decimal(rate))
    schema = "company_id string, timesheets array<struct<timesheet_id:long,billing_date:timestamp,hours_billed:decimal(9,2),hourly_cost:decimal(18,2)>>"
    sheets = [sheet("03-01T00:00", 8, 60), sheet("03-01T09:00", 4, 61), sheet("03-01T00:00", -4, None), sheet("03-02T00:00", None, 10), sheet(None, 8, 10)]
    got = cl.delivery_cost(table(spark, schema, ("co-1", sheets), (None, sheets), ("co-2", [sheet("03-01T00:00", 8, 10)])), companies)
    # 8 * 60 + 4 * 32 - 4 * 25 + 8 * 10 over two days' hours
    assert found(got.select("company_pk", F.date_format("delivery_date", "MM-dd"), F.col("delivery_days").cast("double"), F.col("delivery_cost").cast("double"))) == [
        ("paint", "03-01", 2.0, 588.0), ("paint", "03-02", 0.0, 0.0)
    ]


def test_timeline_value_and_cohorts(spark, contacts, companies, bridge):
    nothing = "contact_pk string, event_ts timestamp, event_type string"
    deals = table(spark, nothing + ", deal_id string, deal_amount decimal(18,2)", ("ann", at("02-01T00:00"), "Deal Created", "d1", Decimal(7)))
    messages = table(spark, nothing + ", family string, details string", ("bob", at("03-05T00:00"), "Chat", "conversation", "<p>Hello,  you</p>"), ("bob", None, "Open", "email", "Spring"))
    money = "decimal(18,2)"
    invoices = table(
        spark, f"company_pk string, event_ts timestamp, event_type string, project_name string, services_amount {money}",
        ("paint", at("01-10T00:00"), "Invoice Created", "Hall", Decimal(100)), ("paint", at("03-10T00:00"), "Invoice Paid", "Hall", Decimal(100)),
    )
    delivery = table(spark, f"company_pk string, delivery_date date, delivery_days {money}, delivery_cost {money}", ("paint", dt.date(2025, 1, 8), Decimal(1), Decimal(30)))
    timeline = cl.customer_timeline(companies, contacts, bridge, deals, messages, invoices, delivery).checkpoint()
    got = cl.timeline_value(timeline).checkpoint()
    number = F.col("total_ltv").cast("int")
    paint = found(got.where("company_pk = 'paint'").select("client_event_seq", "event_type", "event_details", "months_since_first_event", number))
    assert paint == [
        (1, "Client Created", "Paint Ltd", 0, 0), (2, "Contact Created", "Ann", 0, 0), (3, "Delivery Cost", "1.00", 0, -30), (4, "Invoice Created", "Hall", 0, 0),
        (5, "Deal Created", "d1", 1, 0), (6, "Contact Created", "Bob", 1, 0), (7, "Chat", "p Hello you p", 2, 0), (8, "Invoice Paid", "Hall", 2, 100), (None, "Open", "Spring", None, 0),
    ]
    # Ann's events count for her other company too, once each.
    assert found(got.where("company_pk = 'wall'"), "client_event_seq", "event_type") == [(1, "Contact Created"), (2, "Deal Created"), (3, "Client Created")]
    whole = [F.col(c).cast("int") for c in ("paid_value", "delivery_cost", "net_value", "cumulative_net_value")]
    assert found(cl.client_cohort_value(got).select("month_number", "cohort_clients", "active_clients", *whole)) == [(0, 2, 2, 0, 30, -30, -30), (1, 2, 2, 0, 0, 0, -30), (2, 2, 2, 100, 0, 100, 70)]

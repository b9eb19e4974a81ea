"""Segment rules of contacts on small built rows, and the job's shape on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators.crm import SEGMENT_INTERESTS, contact_segments
from mercato.plans import clients, crm as crm_jobs

MEASURES = [*SEGMENT_INTERESTS, "pricing_views", "case_study_views"]


def expected(views, pricing, case, interest, status):
    engagement = "Highly Engaged" if views > 30 else "Engaged" if views >= 1 else "Historic"
    stage = "Buying" if pricing > 0 else "Researching"
    researched = pricing > 0 or case > 0
    if status is None:
        segment = "Prospect" if researched else "Visitor"
    elif status == "Influencer" and (interest or case > 0):
        segment = "Engaged Influencer"
    elif status == "Champion" and researched:
        segment = "Champion Prospect"
    else:
        segment = "Contact"
    return engagement, stage, segment


def test_rules_on_built_rows(spark):
    cases = {
        # contact: (views_90d, pricing, case studies, blog views, influencer status)
        "c1": (31, 1, 0, 0, None),
        "c2": (30, 0, 2, 0, "Champion"),
        "c3": (1, 0, 0, 5, "None"),  # the string 'None' is a status, not a missing one
        "c4": (0, 0, 0, 0, "Influencer"),
        "c5": (None, 0, 0, 0, None),  # no recent views at all
        "c8": (2, 0, 0, 3, "Influencer"),
        "c9": (2, 0, 0, 3, "Champion"),
        "c10": (2, 1, 1, 3, "None"),
        "c11": (2, 1, 0, 0, "Influencer"),
        "c12": (2, 0, 1, 0, "Influencer"),
    }
    contacts = spark.createDataFrame([(k, f"name {k}") for k in [*cases, "c6", "c7"]], "contact_pk string, contact_name string")
    bridge = spark.createDataFrame([(k, "co") for k in [*cases, "c6"]], "contact_pk string, company_pk string")
    interests = spark.createDataFrame(
        [(k, *[0] * 4, v[3], 0, v[1], v[2]) for k, v in cases.items()],
        "contact_pk string, " + ", ".join(f"{c} bigint" for c in MEASURES),
    )
    recency = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "contact_pk string, views_90d bigint")
    influencers = spark.createDataFrame(
        [(k, v[4]) for k, v in cases.items() if v[4] is not None], "contact_pk string, influencer_status string"
    )
    got = {r["contact_pk"]: r for r in contact_segments(contacts, bridge, interests, recency, influencers).collect()}
    assert set(got) == {*cases, "c6"}  # c7 has no company; c6 has no web history
    for k, (views, pricing, case, blog, status) in cases.items():
        r = got[k]
        assert (r["engagement"], r["buying_stage"], r["segment"]) == expected(views or 0, pricing, case, blog > 0, status)
        assert r["influencer_status"] == status
    assert (got["c6"]["engagement"], got["c6"]["buying_stage"], got["c6"]["segment"]) == ("Historic", "Researching", "Visitor")


def test_job_has_one_row_per_contact_with_a_company(spark, smallest):
    result = clients.contact_segments(spark, smallest)
    bridge = crm_jobs.contact_companies(spark, smallest).select("contact_pk").distinct()
    assert result.count() == result.select("contact_pk").distinct().count() == bridge.count()
    # Contacts with product usage have a status, so they are neither prospects nor visitors.
    with_status = F.col("influencer_status").isNotNull()
    assert result.filter(with_status == F.col("segment").isin("Prospect", "Visitor")).count() == 0

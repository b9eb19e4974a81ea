"""CRM: merge contact and company records, resolve merge chains, bridge deals and web history.

Records from the CRM and the helpdesk describe the same people and firms;
they are merged by exact name into one keyed row carrying every source id.
Company merge chains are resolved by pointer jumping: each round doubles the
distance every pointer covers, so a chain of any length resolves in
``ceil(log2(edges))`` rounds, each a self-join with a reliable checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.sources.versions import latest_row


def _latest_ties(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows with their key's greatest version; ties survive (copies do not change the merges)."""
    top = F.max(version).over(Window.partitionBy(key))
    return df.withColumn("__top", top).filter(F.col(version) == F.col("__top")).drop("__top")


def _sorted_set(c: Column) -> Column:
    return F.array_sort(F.collect_set(c))


# ---------------------------------------------------------------- contacts


def contacts_dim(contacts: DataFrame) -> DataFrame:
    """One keyed contact per exact name, with all source ids, companies, emails, flags and category."""
    latest = _latest_ties(contacts, "contact_id", "loaded_at").filter(F.col("contact_name").isNotNull())
    agg = latest.groupBy("contact_name").agg(
        _sorted_set("contact_id").alias("contact_ids"),
        _sorted_set("contact_company_id").alias("company_ids"),
        _sorted_set(F.lower("contact_email")).alias("emails"),
        F.min("contact_created_date").alias("created_date"),
        F.max("contact_is_pro").alias("is_pro"),
        F.max("contact_is_active").alias("is_active"),
        F.max("contact_accepts_marketing").alias("accepts_marketing"),
        F.max("contact_lifetime_value").alias("lifetime_value"),
        F.max("contact_purchase_count").alias("purchase_count"),
        F.coalesce(F.max("contact_sample_orders"), F.lit(0)).cast("bigint").alias("sample_orders"),
        F.coalesce(F.max("contact_non_sample_orders"), F.lit(0)).cast("bigint").alias("non_sample_orders"),
    )
    category = (
        F.when(F.col("non_sample_orders") > 0, F.lit("Decorator"))
        .when(F.col("sample_orders") > 0, F.lit("Customer"))
        .otherwise(F.lit("Visitor"))
    )
    return agg.select(
        F.md5("contact_name").alias("contact_pk"),
        "contact_name",
        "contact_ids",
        "company_ids",
        "emails",
        "created_date",
        "is_pro",
        "is_active",
        "accepts_marketing",
        "lifetime_value",
        "purchase_count",
        "sample_orders",
        "non_sample_orders",
        category.alias("category"),
        F.when(F.col("is_pro").eqNullSafe(True), F.concat(F.lit("Pro "), category)).otherwise(category).alias("segment"),
    )


# ---------------------------------------------------------------- company merges


def merge_edges(latest_companies: DataFrame) -> DataFrame:
    """Valid merge edges ``(company_id -> successor_id)``.

    Ignores NULL successors, successors that are not a known company and
    self-edges; an id with two or more distinct successors keeps no edge.
    """
    ids = latest_companies.select(F.col("company_id").alias("successor_company_id")).distinct()
    raw = (
        latest_companies.filter(
            F.col("successor_company_id").isNotNull() & (F.col("successor_company_id") != F.col("company_id"))
        )
        .select("company_id", "successor_company_id")
        .join(ids, on="successor_company_id", how="left_semi")
        .distinct()
    )
    return (
        raw.groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.max("successor_company_id").alias("successor_id"))
        .filter(F.col("__n") == 1)
        .select("company_id", "successor_id")
    )


def resolve_merge_chains(company_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every company id to the end of its merge chain, with the number of hops.

    Pointer jumping over the functional graph of edges: a pointer that has not
    reached a chain end after ``hops >= number of edges`` must be in or
    entering a cycle, so such ids map to themselves with 0 hops. The loop
    stops as soon as no pointer can still advance, so chains of any length
    resolve exactly. Each round is checkpointed to cut lineage.
    """
    n_edges = edges.count()
    state = edges.select(
        F.col("company_id").alias("id"),
        F.col("successor_id").alias("ptr"),
        F.lit(1).cast("bigint").alias("dist"),
    )
    sources = edges.select(F.col("company_id").alias("ptr")).withColumn("__has", F.lit(True))
    state = state.join(sources, on="ptr", how="left").select(
        "id", "ptr", "dist", F.col("__has").isNull().alias("done")
    )
    state = state.checkpoint()
    while n_edges > 0:
        pending = state.filter(~F.col("done") & (F.col("dist") < n_edges)).limit(1).count()
        if pending == 0:
            break
        nxt = state.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("__ptr2"), F.col("dist").alias("__d2"), F.col("done").alias("__done2")
        )
        state = (
            state.join(nxt, on="ptr", how="left")
            .select(
                "id",
                F.when(F.col("done") | F.col("__ptr2").isNull(), F.col("ptr")).otherwise(F.col("__ptr2")).alias("ptr"),
                F.when(F.col("done") | F.col("__ptr2").isNull(), F.col("dist"))
                .otherwise(F.col("dist") + F.col("__d2"))
                .alias("dist"),
                (F.col("done") | F.col("__ptr2").isNull() | F.coalesce(F.col("__done2"), F.lit(True))).alias("done"),
            )
            .checkpoint()
        )
    resolved = state.select(
        F.col("id").alias("company_id"),
        F.when(F.col("done"), F.col("ptr")).alias("__survivor"),
        F.when(F.col("done"), F.col("dist")).alias("__hops"),
    )
    ids = company_ids.select("company_id").distinct()
    out = ids.join(resolved, on="company_id", how="left")
    return out.select(
        "company_id",
        F.coalesce("__survivor", "company_id").alias("survivor_id"),
        F.coalesce("__hops", F.lit(0)).cast("bigint").alias("hops"),
    )


def latest_companies(companies: DataFrame) -> DataFrame:
    return _latest_ties(companies, "company_id", "company_last_modified_date")


def company_merge_closure(companies: DataFrame) -> DataFrame:
    """Every company id with its final surviving company and the hops to reach it."""
    latest = latest_companies(companies)
    return resolve_merge_chains(latest, merge_edges(latest))


COMPANY_ATTRIBUTES = {
    "industry": "company_industry",
    "website": "company_website",
    "phone": "company_phone",
    "city": "company_city",
    "country": "company_country",
    "finance_status": "company_finance_status",
    "currency_code": "company_currency_code",
}


def companies_dim(companies: DataFrame) -> DataFrame:
    """Companies merged by exact name after folding merged-away companies into their survivors.

    Moved rows contribute their ids only; attributes and dates come from the
    unmoved rows, so a survivor keeps its own attributes.
    """
    latest = latest_companies(companies)
    closure = resolve_merge_chains(latest, merge_edges(latest))
    survivor_names = latest.groupBy(F.col("company_id").alias("survivor_id")).agg(
        F.min("company_name").alias("__survivor_name")
    )
    rows = latest.join(closure, on="company_id", how="left").join(survivor_names, on="survivor_id", how="left")
    moved = (F.col("survivor_id") != F.col("company_id")) & F.col("__survivor_name").isNotNull()
    rows = rows.withColumn("__moved", moved).withColumn(
        "__name", F.when(moved, F.col("__survivor_name")).otherwise(F.col("company_name"))
    )

    def kept(c: str) -> Column:
        return F.when(~F.col("__moved"), F.col(c))

    agg = (
        rows.filter(F.col("__name").isNotNull())
        .groupBy(F.col("__name").alias("company_name"))
        .agg(
            _sorted_set("company_id").alias("company_ids"),
            F.max((~F.col("__moved")).cast("int")).alias("__has_unmoved"),
            *[F.max(kept(src)).alias(dst) for dst, src in COMPANY_ATTRIBUTES.items()],
            F.min(kept("company_created_date")).alias("created_date"),
            F.max(kept("company_last_modified_date")).alias("last_modified_date"),
        )
        .filter(F.col("__has_unmoved") == 1)
    )
    return agg.select(
        F.md5("company_name").alias("company_pk"),
        "company_name",
        "company_ids",
        *COMPANY_ATTRIBUTES.keys(),
        "created_date",
        "last_modified_date",
    )


def contact_companies(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Bridge of merged contacts and merged companies sharing at least one company id."""
    c = contacts.select("contact_pk", F.explode("company_ids").alias("company_id"))
    k = companies.select("company_pk", F.explode("company_ids").alias("company_id"))
    return (
        c.join(k, on="company_id", how="inner")
        .groupBy("contact_pk", "company_pk")
        .agg(F.count_distinct("company_id").cast("bigint").alias("shared_ids"))
    )


# ---------------------------------------------------------------- deals


def latest_deals(deals: DataFrame) -> DataFrame:
    """One version per deal: the greatest ``(loaded_at, deal_last_modified_ts, deal_pipeline_stage_id)``."""
    return latest_row(
        deals.filter(F.col("loaded_at").isNotNull()),
        ["deal_id"],
        ["loaded_at", "deal_last_modified_ts", "deal_pipeline_stage_id"],
    )


DEAL_COLUMNS = [
    "deal_name",
    "deal_pipeline_stage_id",
    "deal_created_ts",
    "deal_closed_ts",
    "deal_last_modified_ts",
    "deal_amount",
    "deal_closed_amount_value",
]


def deals_fact(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Keyed latest deals resolved to the merged company holding their company id; unmatched deals drop."""
    d = latest_deals(deals).filter(F.col("company_id").isNotNull())
    k = companies.select("company_pk", F.explode("company_ids").alias("company_id"))
    x = d.join(k, on="company_id", how="inner")
    return x.select(F.md5("deal_id").alias("deal_pk"), "deal_id", "company_pk", *DEAL_COLUMNS).distinct()


def contact_deals(deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Bridge of merged contacts and the latest deals that list one of their ids."""
    links = latest_deals(deals).select("deal_id", F.explode(F.array_distinct("contact_ids")).alias("contact_id"))
    ids = contacts.select("contact_pk", F.explode("contact_ids").alias("contact_id"))
    return (
        links.join(ids, on="contact_id", how="inner")
        .select("contact_pk", "deal_id")
        .distinct()
        .withColumn("deal_pk", F.md5("deal_id"))
    )


def deal_history(pairs: DataFrame, deals: DataFrame) -> DataFrame:
    """Created, closed-won and lost events of each contact's deals, flattened."""
    d = latest_deals(deals)
    stage = F.col("deal_pipeline_stage_id")
    closed_at = F.coalesce("deal_closed_ts", "deal_last_modified_ts")
    events = F.array(
        F.struct(F.lit("Deal Created").alias("event_type"), F.col("deal_created_ts").alias("event_ts")),
        F.when(stage.startswith("Closed Won"), F.struct(F.lit("Deal Closed").alias("event_type"), closed_at.alias("event_ts"))),
        F.when(stage == "Closed Lost", F.struct(F.lit("Deal Lost").alias("event_type"), closed_at.alias("event_ts"))),
    )
    per_deal = d.select("deal_id", "deal_amount", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    x = pairs.select("contact_pk", "deal_id").join(per_deal, on="deal_id", how="inner")
    return x.select("contact_pk", "deal_id", F.col("e.event_type").alias("event_type"), F.col("e.event_ts").alias("event_ts"), "deal_amount")


# ---------------------------------------------------------------- storefront and tracker as contacts

PRO_TAGS = ("PRO", "PRO_25", "PRO_20", "PRO_15", "PRO_FACEBOOK")


def shop_contacts(customers: DataFrame, order_events: DataFrame, pro_tags: tuple[str, ...] = PRO_TAGS) -> DataFrame:
    """Storefront customers as CRM-shaped contacts with pro status and sample/non-sample checkout counts.

    ``order_events`` are the deduplicated checkout messages; a completion's
    customer is the first external id when that field is a JSON array.
    """
    done = order_events.filter(
        (F.col("event") == "order_completed") & F.json_array_length("context_external_ids").isNotNull()
    ).select(
        F.get_json_object("context_external_ids", "$[0].id").alias("contact_id"),
        F.coalesce(F.col("products").contains("Sample"), F.lit(False)).alias("__sample"),
    )
    counts = done.groupBy("contact_id").agg(
        F.count(F.when(F.col("__sample"), 1)).cast("bigint").alias("sample_orders"),
        F.count(F.when(~F.col("__sample"), 1)).cast("bigint").alias("non_sample_orders"),
    )
    tags = F.filter("tags", lambda t: t.isNotNull())
    pro = F.coalesce(F.exists(tags, lambda t: t.isin(*pro_tags)), F.lit(False))
    c = customers.select(
        F.col("customer_id").cast("string").alias("contact_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("contact_name"),
        F.col("email").alias("contact_email"),
        F.coalesce(F.col("account_state") == "enabled", F.lit(False)).alias("is_active"),
        pro.alias("is_pro"),
        F.col("created_timestamp").alias("created_date"),
    )
    x = c.join(counts, on="contact_id", how="left")
    return x.select(
        "contact_id", "contact_name", "contact_email", "is_active", "is_pro", "sample_orders", "non_sample_orders", "created_date"
    )


def customers_from_tracked_users(events: DataFrame) -> DataFrame:
    """Users seen by the tracker as customer records with first and last activity."""
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.min("event_ts").alias("created_at"),
            F.max("event_ts").alias("last_modified_at"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
    )


# ---------------------------------------------------------------- web history and interests


def contact_web_history(blended_events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Web events whose blended user is one of a merged contact's lower-cased emails."""
    emails = contacts.select("contact_pk", F.explode("emails").alias("blended_user_id"))
    ev = blended_events.filter(F.col("blended_user_id").contains("@")).select(
        "blended_user_id", "event_source", "event_id", "event_type", "event_ts", "event_details", "page_url"
    )
    x = ev.join(emails, on="blended_user_id", how="inner")
    return x.select("contact_pk", "event_source", "event_id", "event_type", "event_ts", "event_details", "page_url")


@dataclass(frozen=True)
class InterestRules:
    """Case-sensitive substring topics over event details or URL, event weights and counted page sections."""

    topics: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "paint_score": ("paint", "Paint"),
            "wallpaper_score": ("allpaper",),
            "sample_score": ("ample",),
            "trade_score": ("trade", "Trade"),
        }
    )
    weights: dict[str, int] = field(
        default_factory=lambda: {"Page View": 1, "clicked_link": 2, "pricing_view": 2, "email_link_clicked": 3}
    )
    button_weight: int = 4
    sections: dict[str, str] = field(
        default_factory=lambda: {
            "pricing_views": "/pricing",
            "blog_views": "/blog",
            "podcast_views": "/podcast",
            "case_study_views": "/case-studies",
        }
    )


def event_weight(event_type: Column, rules: InterestRules) -> Column:
    expr = None
    for value, weight in rules.weights.items():
        cond = event_type == value
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    button = F.when(F.lower(event_type).contains("button"), F.lit(rules.button_weight)).otherwise(F.lit(0))
    return button if expr is None else expr.otherwise(button)


def interest_scores(history: DataFrame, rules: InterestRules | None = None) -> DataFrame:
    """Per contact: weighted topic scores and page-section view counts; one grouped aggregate."""
    rules = rules or InterestRules()
    w = event_weight(F.col("event_type"), rules)
    def text_hit(patterns: tuple[str, ...]) -> Column:
        cond = F.lit(False)
        for p in patterns:
            for c in ("event_details", "page_url"):
                cond = cond | F.coalesce(F.col(c).contains(p), F.lit(False))
        return cond

    page = F.col("event_type") == "Page View"
    aggs = [F.sum(F.when(text_hit(p), w).otherwise(0)).cast("bigint").alias(name) for name, p in rules.topics.items()]
    aggs += [
        F.count(F.when(page & F.coalesce(F.col("page_url").contains(s), F.lit(False)), 1)).cast("bigint").alias(name)
        for name, s in rules.sections.items()
    ]
    return history.groupBy("contact_pk").agg(*aggs)


def visit_recency(history: DataFrame, as_of: str = "2026-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Per contact: the latest page view and its title, and page views in the ``days`` before ``as_of``."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    views = history.filter(F.col("event_type") == "Page View")
    return views.groupBy("contact_pk").agg(
        F.max("event_ts").alias("last_visit_ts"),
        F.max_by("event_details", F.struct("event_ts", "event_source", "event_id")).alias("last_page_title"),
        F.count(F.when((F.col("event_ts") >= start) & (F.col("event_ts") < end), 1)).alias("__n"),
    ).select(
        "contact_pk",
        "last_visit_ts",
        "last_page_title",
        F.when(F.col("__n") > 0, F.col("__n")).cast("bigint").alias("views_90d"),
    )


# ---------------------------------------------------------------- segments

SEGMENT_INTERESTS = ("paint_score", "wallpaper_score", "sample_score", "trade_score", "blog_views", "podcast_views")


def contact_segments(
    contacts: DataFrame,
    bridge: DataFrame,
    interests: DataFrame,
    recency: DataFrame,
    influencers: DataFrame | None = None,
) -> DataFrame:
    """Engagement, buying stage and segment per contact that belongs to a company.

    Engagement from page views in the last 90 days: over 30 'Highly Engaged',
    1 to 30 'Engaged', else 'Historic'. Stage: 'Buying' with any pricing
    view, else 'Researching'. Segment: without an influencer status,
    'Prospect' with pricing or case-study views, else 'Visitor'. An
    'Influencer' with any topic score or blog, podcast or case-study view is an
    'Engaged Influencer', a 'Champion' with pricing or case-study views a
    'Champion Prospect'; all others with a status, the string 'None'
    included, are a 'Contact'. ``influencers`` holds
    ``(contact_pk, influencer_status)`` from product usage; without it every
    status is unknown. Measures a contact lacks count as 0. All inputs are
    one row per contact and join by shuffle on ``contact_pk``.
    """
    base = contacts.select("contact_pk", "contact_name").join(
        bridge.select("contact_pk"), on="contact_pk", how="left_semi"
    )
    measures = interests.select("contact_pk", *SEGMENT_INTERESTS, "pricing_views", "case_study_views")
    out = base.join(measures, on="contact_pk", how="left").join(
        recency.select("contact_pk", "views_90d"), on="contact_pk", how="left"
    )
    if influencers is None:
        out = out.withColumn("influencer_status", F.lit(None).cast("string"))
    else:
        out = out.join(influencers.select("contact_pk", "influencer_status"), on="contact_pk", how="left")
    counts = [*SEGMENT_INTERESTS, "pricing_views", "case_study_views", "views_90d"]
    out = out.select(
        "contact_pk", "contact_name", "influencer_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    views = F.col("views_90d")
    pricing = F.col("pricing_views") > 0
    researched = pricing | (F.col("case_study_views") > 0)
    interested = F.col("case_study_views") > 0
    for c in SEGMENT_INTERESTS:
        interested = interested | (F.col(c) > 0)
    return out.select(
        "contact_pk",
        "contact_name",
        "views_90d",
        "pricing_views",
        "case_study_views",
        "influencer_status",
        F.when(views > 30, "Highly Engaged").when(views >= 1, "Engaged").otherwise("Historic").alias("engagement"),
        F.when(pricing, "Buying").otherwise("Researching").alias("buying_stage"),
        F.when(F.col("influencer_status").isNull(), F.when(researched, "Prospect").otherwise("Visitor"))
        .when((F.col("influencer_status") == "Influencer") & interested, "Engaged Influencer")
        .when((F.col("influencer_status") == "Champion") & researched, "Champion Prospect")
        .otherwise("Contact")
        .alias("segment"),
    )

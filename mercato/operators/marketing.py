"""Advertising: campaign, ad group and ad dimensions, report conformance and performance facts.

Dimensions come from versioned loads; reports are restated after the day,
so only each report day's latest load counts. Observed traffic is counted
from web events (per ad) and web sessions (per campaign), always aggregated
to the report grain before it is joined to the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.keys import hash_key
from mercato.functions.numbers import ratio
from mercato.operators.attribution import campaign_of_ad
from mercato.sources.versions import latest_row, latest_versions

# UTM source and medium implied by each ad network.
NETWORK_TAGS = {
    "adwords": ("adwords", "ppc"),
    "facebook": ("facebook", "paid_social"),
    "newsletter": ("newsletter", "email"),
    "hs_email": ("hs_email", "email"),
}

# UTM source filled in for ads that carry none, by network.
AD_NETWORK_SOURCES = {"facebook": "facebook", "adwords": "adwords"}

# Web traffic sources counted as observed ad clicks.
CLICK_SOURCES = ("adwords", "facebook", "instagram")

DEC = "decimal(24,6)"


def _by_network(network: Column, values: dict[str, str]) -> Column:
    expr = None
    for key, value in values.items():
        expr = F.when(network == key, F.lit(value)) if expr is None else expr.when(network == key, F.lit(value))
    return F.lit(None).cast("string") if expr is None else expr


def _name_rule_campaign(name: Column, rules: Sequence[tuple[str, str]] | None) -> Column:
    """UTM campaign from the first rule whose pattern occurs in the name, else the lower-cased name."""
    expr = None
    for pattern, campaign in rules or []:
        cond = name.contains(pattern)
        expr = F.when(cond, F.lit(campaign)) if expr is None else expr.when(cond, F.lit(campaign))
    fallback = F.lower(name)
    return fallback if expr is None else expr.otherwise(fallback)


def ad_campaigns_dim(
    campaign_loads: DataFrame,
    network_tags: dict[str, tuple[str, str]] | None = None,
    name_rules: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Latest version of each campaign with UTM source, medium and campaign derived from network and name."""
    tags = NETWORK_TAGS if network_tags is None else network_tags
    latest = latest_versions(campaign_loads, ["ad_campaign_id"], "loaded_at")
    net = F.col("ad_network")
    return latest.select(
        hash_key("ad_campaign_id", "ad_network").alias("ad_campaign_pk"),
        "ad_campaign_id",
        "ad_campaign_name",
        "ad_campaign_status",
        "campaign_buying_type",
        "ad_campaign_start_date",
        "ad_campaign_end_date",
        "ad_network",
        _by_network(net, {k: v[0] for k, v in tags.items()}).alias("utm_source"),
        _by_network(net, {k: v[1] for k, v in tags.items()}).alias("utm_medium"),
        _name_rule_campaign(F.col("ad_campaign_name"), name_rules).alias("utm_campaign"),
    )


def ad_groups_dim(ad_loads: DataFrame) -> DataFrame:
    """One current row per ad group, from the ad load with the greatest version and tie-breakers."""
    rows = ad_loads.filter(F.col("ad_group_id").isNotNull() & F.col("loaded_at").isNotNull()).select(
        "ad_group_id", "loaded_at", "ad_id", "ad_group_status", "ad_group_name", "ad_campaign_id", "ad_network"
    )
    best = latest_row(rows, ["ad_group_id"], ["loaded_at", "ad_id", "ad_group_status", "ad_group_name", "ad_campaign_id"])
    return best.select(
        hash_key("ad_group_id", "ad_network").alias("ad_group_pk"),
        "ad_group_id",
        "ad_group_name",
        "ad_group_status",
        "ad_campaign_id",
        "ad_network",
    )


def ads_dim(ad_loads: DataFrame, campaign_loads: DataFrame) -> DataFrame:
    """Latest version of each ad with missing UTM tags filled from its campaign and network."""
    ads = latest_versions(ad_loads, ["ad_id"], "loaded_at")
    parents = (
        latest_versions(campaign_loads, ["ad_campaign_id"], "loaded_at")
        .groupBy("ad_campaign_id")
        .agg(F.max("ad_campaign_name").alias("__parent_name"))
    )
    joined = ads.join(parents, on="ad_campaign_id", how="left")
    return joined.select(
        hash_key("ad_id", "ad_network").alias("ad_pk"),
        "ad_id",
        "ad_status",
        "ad_type",
        "ad_group_id",
        "ad_campaign_id",
        "ad_network",
        F.coalesce(F.lower("ad_utm_campaign"), F.lower("__parent_name")).alias("utm_campaign"),
        F.coalesce(F.col("ad_utm_medium"), F.lit("paid")).alias("utm_medium"),
        F.coalesce(F.col("ad_utm_source"), _by_network(F.col("ad_network"), AD_NETWORK_SOURCES)).alias("utm_source"),
        F.lower("ad_utm_content").alias("utm_content"),
    ).distinct()


def _micros(c: str) -> Column:
    return (F.col(c).cast("decimal(24,0)") / F.lit(1000000)).cast(DEC)


def ad_report_latest(report_loads: DataFrame) -> DataFrame:
    """Both networks' daily reports in one schema, keeping each report day's latest load.

    Social spend is already money; search costs are in millionths. Search
    ad-level rows carry no impressions or reach. Feeds are combined by name.
    """
    latest = latest_versions(report_loads, ["report_level", "ad_id", "campaign_id", "date_start"], "loaded_at")
    net = F.col("ad_network")
    fb, aw = net == "facebook", net == "adwords"
    fb_cost = F.col("spend").cast(DEC)
    fb_avg = F.when(F.col("clicks").isNull() | (F.col("clicks") == 0), F.lit(None)).otherwise(
        F.col("spend") / F.col("clicks")
    )
    search_ad_row = aw & (F.col("report_level") == "ad")
    return latest.select(
        "report_level",
        "ad_id",
        "campaign_id",
        "ad_network",
        "date_start",
        F.when(fb, fb_cost).when(aw, _micros("cost_micros")).cast(DEC).alias("cost"),
        F.when(fb, fb_avg.cast(DEC)).when(aw, _micros("average_cost_micros")).cast(DEC).alias("average_cost"),
        _micros("budget_amount_micros").alias("budget"),
        "clicks",
        F.when(search_ad_row, F.lit(None).cast("bigint")).otherwise(F.col("impressions")).alias("impressions"),
        F.when(search_ad_row, F.lit(None).cast("bigint")).otherwise(F.col("reach")).alias("reach"),
        "conversions",
        "invalid_clicks",
        "average_time_on_site",
        "bounce_rate",
        "conversion_value",
        "loaded_at",
    )


def _ratios(cost: Column, clicks: Column, impressions: Column, observed: Column, with_actual_cpc: bool) -> list[Column]:
    cols = [
        ratio(observed, clicks).alias("actual_vs_reported_clicks_pct"),
        ratio(cost, clicks).alias("reported_cpc"),
    ]
    if with_actual_cpc:
        cols.append(ratio(cost, observed).alias("actual_cpc"))
    cols += [
        ratio(clicks, impressions).alias("reported_ctr"),
        ratio(observed, impressions).alias("actual_ctr"),
        ratio(cost * F.lit(1000), impressions).alias("reported_cpm"),
    ]
    return cols


def _one_tag_row(dim: DataFrame, key: str) -> DataFrame:
    """One row per id: the greatest (utm_source, utm_campaign)."""
    return dim.groupBy(key).agg(F.max(F.struct("utm_source", "utm_campaign")).alias("__t")).select(
        key, F.col("__t.utm_source").alias("utm_source"), F.col("__t.utm_campaign").alias("utm_campaign")
    )


def ad_performance_fact(reports: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Per ad and day: reported spend, clicks and impressions beside clicks observed on the site.

    ``reports`` is ``ad_report_latest``, ``ads`` is ``ads_dim`` and ``events``
    the web events fact. Observed clicks are events from ad sources that carry
    the ad's source and campaign that day, so all ads of one campaign share them.
    """
    ad_tags = _one_tag_row(
        ads.filter(F.col("ad_group_id").isNotNull() & F.col("utm_campaign").isNotNull()), "ad_id"
    )
    daily = (
        reports.filter(F.col("report_level") == "ad")
        .groupBy("ad_id", "ad_network", F.to_date("date_start").alias("day"))
        .agg(
            F.sum("cost").cast(DEC).alias("cost"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            F.avg("average_time_on_site").alias("avg_time_on_site"),
            F.avg("bounce_rate").alias("avg_bounce_rate"),
        )
    )
    observed = (
        events.filter(F.col("utm_source").isin(*CLICK_SOURCES) & F.col("utm_campaign").isNotNull())
        .groupBy("utm_source", "utm_campaign", F.to_date("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("total_clicks"))
    )
    joined = daily.join(ad_tags, on="ad_id", how="inner").join(
        observed, on=["utm_source", "utm_campaign", "day"], how="left"
    )
    total = F.coalesce(F.col("total_clicks"), F.lit(0)).cast("bigint")
    return joined.select(
        "ad_id",
        "ad_network",
        "day",
        "cost",
        "clicks",
        "impressions",
        "avg_time_on_site",
        "avg_bounce_rate",
        total.alias("total_clicks"),
        *_ratios(F.col("cost"), F.col("clicks"), F.col("impressions"), total, with_actual_cpc=True),
    )


def campaign_performance_fact(
    reports: DataFrame,
    campaigns: DataFrame,
    sessions: DataFrame,
    cost_factors: dict[str, float] | None = None,
) -> DataFrame:
    """Per campaign and day: reported cost and clicks beside sessions that arrived with the campaign's tags.

    ``cost_factors`` scales reported cost per network (default 1 for all).
    """
    tags = _one_tag_row(campaigns.filter(F.col("utm_campaign").isNotNull()), "ad_campaign_id").withColumnRenamed(
        "ad_campaign_id", "campaign_id"
    )
    factor = F.lit(1).cast("decimal(12,6)")
    if cost_factors:
        expr = None
        for network, value in cost_factors.items():
            lit = F.lit(str(value)).cast("decimal(12,6)")
            expr = F.when(F.col("ad_network") == network, lit) if expr is None else expr.when(F.col("ad_network") == network, lit)
        factor = expr.otherwise(factor)
    daily = (
        reports.filter(F.col("report_level") == "campaign")
        .withColumn("cost", (F.col("cost") * factor).cast(DEC))
        .groupBy("campaign_id", "ad_network", F.to_date("date_start").alias("day"))
        .agg(F.sum("cost").cast(DEC).alias("cost"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    )
    observed = (
        sessions.filter(F.col("utm_campaign").isNotNull() & F.col("utm_source").isNotNull())
        .groupBy("utm_source", "utm_campaign", F.to_date("session_start_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("total_sessions"))
    )
    joined = daily.join(tags, on="campaign_id", how="inner").join(
        observed, on=["utm_source", "utm_campaign", "day"], how="left"
    )
    total = F.coalesce(F.col("total_sessions"), F.lit(0)).cast("bigint")
    return joined.select(
        "campaign_id",
        "ad_network",
        "day",
        "cost",
        "clicks",
        "impressions",
        total.alias("total_sessions"),
        *_ratios(F.col("cost"), F.col("clicks"), F.col("impressions"), total, with_actual_cpc=False),
    )


def monthly_campaign_cost(reports: DataFrame, ads: DataFrame) -> DataFrame:
    """Reported cost of each campaign's ads per month; an ad's campaign is the greatest id among its latest loads."""
    return (
        reports.filter(F.col("report_level") == "ad")
        .join(campaign_of_ad(ads), on="ad_id", how="inner")
        .groupBy("ad_campaign_id", F.trunc(F.to_date("date_start"), "month").alias("month"))
        .agg(F.sum("cost").cast(DEC).alias("cost"))
    )


def campaign_acquisition_cost(reports: DataFrame, ads: DataFrame, by_ad: DataFrame) -> DataFrame:
    """Monthly cost per attributed first order for each campaign; ``by_ad`` is the attribution-by-ad table."""
    cost = monthly_campaign_cost(reports, ads)
    credits = by_ad.groupBy("ad_campaign_id", F.trunc("session_date", "month").alias("month")).agg(
        F.sum("last_click_attrib").cast("decimal(18,2)").alias("last_click_conversions"),
        F.sum("even_click_attrib").cast("decimal(18,2)").alias("even_click_conversions"),
    )
    joined = cost.join(credits, on=["ad_campaign_id", "month"], how="full_outer")
    c = F.coalesce(F.col("cost"), F.lit(0).cast(DEC)).cast(DEC)
    last = F.coalesce(F.col("last_click_conversions"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    even = F.coalesce(F.col("even_click_conversions"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    return joined.select(
        "ad_campaign_id",
        "month",
        c.alias("cost"),
        last.alias("last_click_conversions"),
        even.alias("even_click_conversions"),
        ratio(c, last).alias("cac_last_click"),
        ratio(c, even).alias("cac_even_click"),
    )


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Mergeable distinct-count estimate (HLL sketch).

    Small sets are held exactly (coupon lists), so counts up to several
    hundred come out exact; larger ones carry about 1% relative error at the
    default ``lg_k``. The sketch size per group is bounded (2^lg_k registers).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_campaign_reach(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per UTM campaign and UTC day."""
    return (
        events.filter(F.col("utm_campaign").isNotNull() & F.col("visitor_id").isNotNull())
        .groupBy("utm_campaign", F.to_date("event_ts").alias("day"))
        .agg(approx_distinct("visitor_id", lg_k).alias("approx_visitors"))
    )


def approx_daily_customers(orders: DataFrame, events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ordering customers and distinct web visitors per UTC day."""
    cust = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy(F.to_date("created_timestamp").alias("day"))
        .agg(approx_distinct("customer_id", lg_k).alias("approx_customers"))
    )
    vis = (
        events.filter(F.col("visitor_id").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"))
        .agg(approx_distinct("visitor_id", lg_k).alias("approx_visitors"))
    )
    days = orders.select(F.to_date("created_timestamp").alias("day")).unionByName(
        events.select(F.to_date("event_ts").alias("day"))
    ).distinct()
    x = days.join(cust, on="day", how="left").join(vis, on="day", how="left")
    return x.select(
        "day",
        F.coalesce("approx_customers", F.lit(0.0)).alias("approx_customers"),
        F.coalesce("approx_visitors", F.lit(0.0)).alias("approx_visitors"),
    )

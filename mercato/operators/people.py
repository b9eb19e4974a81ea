"""Real persons behind customers, contacts, visitors and email addresses.

Records that name two identities link them, and everything that links connect, over any
number of steps, is one person. Identities are texts: their type, a colon and their value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.skew import splittable
from mercato.operators.commerce import net_payments
from mercato.operators.components import connected_components


def identity(kind: str, value: Column) -> Column:
    """The identity of a value; NULL for a missing or blank one. Emails are compared without case and outer spaces."""
    text = value.cast("string")
    named = F.lower(F.trim(text)) if kind == "email" else text
    return F.when(F.trim(text) != "", F.concat(F.lit(f"{kind}:"), named))


def user_identity(user_id: Column) -> Column:
    """The site tracker's user id: an email address, or a customer's number."""
    return F.when(F.contains(user_id, F.lit("@")), identity("email", user_id)).otherwise(identity("customer", user_id))


def record_links(
    pages: DataFrame, tracks: DataFrame, customers: DataFrame, orders: DataFrame, contacts: DataFrame
) -> DataFrame:
    """The distinct pairs of identities that stand in one record; ``b`` is NULL where a record has one only."""
    pair = lambda rows, a, b: rows.select(a.alias("a"), b.alias("b"))
    visit = [identity("visitor", F.col("anonymous_id")), user_identity(F.col("user_id"))]
    bought = [identity("customer", F.col("customer_id")), identity("email", F.col("email"))]
    known = [identity("contact", F.col("contact_id")), identity("email", F.col("contact_email"))]
    pairs = pair(pages, *visit).union(pair(tracks, *visit)).union(pair(customers, *bought)).union(pair(orders, *bought))
    return pairs.union(pair(contacts, *known)).distinct()


def person_identities(links: DataFrame) -> DataFrame:
    """One row for each identity of ``record_links``, with its person: the person's lowest identity by bytes."""
    links = links.checkpoint()
    roots = connected_components(links.where("a IS NOT NULL AND b IS NOT NULL"))
    persons = roots.groupBy("root").agg(F.min("id").alias("person_id"))
    connected = roots.join(splittable(persons, "root"), "root").select(F.col("id").alias("identity"), "person_id")
    every = links.select(F.explode(F.array("a", "b")).alias("identity")).where("identity IS NOT NULL").distinct()
    return every.join(connected, "identity", "left").select(
        "identity",
        F.substring_index("identity", ":", 1).alias("identity_type"),
        F.coalesce("person_id", "identity").alias("person_id"),
    )


def person_profile(
    identities: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    conversations: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """One row per person: visits, orders, favourite kind of product, conversations and clicks in mailings.

    ``identities`` come from ``person_identities``. An order belongs to its customer, and without one to
    its email address. Every measure is summed by identity or person before it joins the others.
    """
    identities = identities.select("identity", "person_id").checkpoint()

    def of_person(rows: DataFrame, who: Column) -> DataFrame:
        return rows.withColumn("identity", who).where("identity IS NOT NULL").join(splittable(identities, "identity"), "identity")

    visits = sessions.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("session_start_ts").alias("first"), F.max("session_end_ts").alias("last")
    )
    visited = of_person(visits, identity("visitor", F.col("visitor_id"))).groupBy("person_id").agg(
        F.sum("n").alias("sessions"), F.min("first").alias("first_visit_ts"), F.max("last").alias("last_visit_ts")
    )
    buyer = F.when(F.col("customer_id").isNotNull(), identity("customer", F.col("customer_id"))).otherwise(
        identity("email", F.col("email"))
    )
    owned = of_person(
        orders.select("order_id", "customer_id", "email", "created_timestamp", net_payments().alias("net")), buyer
    ).select("person_id", "order_id", "created_timestamp", "net")
    bought = owned.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("created_timestamp").alias("last_order_ts"), F.sum("net").alias("lifetime_net")
    )
    kinds = products.where("product_type IS NOT NULL").select("product_id", "product_type")
    favourite = (
        lines.select("order_id", "product_id", "quantity")
        .join(kinds, "product_id")
        .join(owned.select("order_id", "person_id"), "order_id")
        .groupBy("person_id", "product_type")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("person_id")
        .agg(F.min(F.struct(-F.col("quantity"), "product_type"))["product_type"].alias("favourite_product_type"))
    )
    wrote = (
        of_person(conversations.select("conversation_id", "author_id").distinct(), identity("contact", F.col("author_id")))
        .select("person_id", "conversation_id").distinct()
        .groupBy("person_id").agg(F.count("conversation_id").alias("conversations"))
    )
    clicks = activity.where((F.col("source") == "mailer") & (F.lower("action") == "click")).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    clicked = of_person(clicks, identity("contact", F.col("contact_id"))).groupBy("person_id").agg(F.sum("n").alias("email_clicks"))
    profile = identities.groupBy("person_id").agg(F.count(F.lit(1)).alias("identities"))
    for measures in (visited, bought, favourite, wrote, clicked):
        profile = profile.join(measures, "person_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return profile.select(
        "person_id", "identities", number("sessions"), "first_visit_ts", "last_visit_ts", number("orders"), "last_order_ts",
        F.coalesce("lifetime_net", F.lit(0)).cast("decimal(28,2)").alias("lifetime_net"),
        "favourite_product_type", number("conversations"), number("email_clicks"),
    )

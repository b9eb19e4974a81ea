"""Users' journeys across their visitors: event numbers, the shopping funnel and the value that channels bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import month_start
from mercato.functions.skew import splittable
from mercato.operators.attribution import CREDITS
from mercato.operators.sequencing import ordered_neighbours

FUNNEL = ("product_viewed", "product_added", "checkout_started", "order_completed")


def user_event_sequence(events: DataFrame) -> DataFrame:
    """Number each event within its user's history and within its session; ``events`` carry ``blended_user_id``."""
    known = events.where("visitor_id IS NOT NULL").select(
        "event_source", "event_id", "blended_user_id", "session_id", "event_ts"
    )
    ties = ["event_source", "event_id"]
    numbered = ordered_neighbours(known, ["blended_user_id"], "event_ts", ties, bucket_seconds=86400, seq="event_seq", prev=None)
    both = ordered_neighbours(
        numbered, ["session_id"], "event_ts", ties, bucket_seconds=86400, seq="event_in_session_seq", prev=None
    )
    return both.select(*known.columns, "event_seq", "event_in_session_seq")


def customers_of_users(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Each ``blended_user_id`` with its storefront customer: by id, else the lowest id with that email, else NULL."""
    email = lambda c: F.lower(F.trim(c))
    by_id = customers.select(
        F.col("customer_id").cast("string").alias("blended_user_id"), F.col("customer_id").alias("__id")
    ).distinct()
    by_email = (
        customers.where("email IS NOT NULL").groupBy(email("email").alias("__email")).agg(F.min("customer_id").alias("__by_email"))
    )
    return (
        users.select("blended_user_id", email("blended_user_id").alias("__email"))
        .join(by_id, "blended_user_id", "left")
        .join(by_email, "__email", "left")
        .select("blended_user_id", F.coalesce("__id", "__by_email").alias("customer_id"))
    )


def channel_customer_value(paths: DataFrame, customers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Per channel and month of conversion: converters, credits of each model, and credits times customer value.

    ``paths`` are the attributed sessions with their channel.
    """
    users = customers_of_users(paths.select("blended_user_id").distinct(), customers)
    value = users.join(lifetime.select("customer_id", "lifetime_net"), "customer_id", "left").select(
        "blended_user_id", F.coalesce("lifetime_net", F.lit(0)).alias("__value")
    )
    names = [c.replace("_attrib", "") for c in CREDITS]
    credit = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        paths.join(splittable(value, "blended_user_id"), "blended_user_id")
        .groupBy("channel", month_start("conversion_ts").alias("cohort_month"))
        .agg(
            F.count_distinct("blended_user_id").alias("converters"),
            *[F.sum(credit(c)).cast("decimal(18,2)").alias(f"{n}_conversions") for c, n in zip(CREDITS, names, strict=True)],
            *[F.sum(credit(c) * F.col("__value")).cast("decimal(32,4)").alias(f"{n}_value") for c, n in zip(CREDITS, names, strict=True)],
        )
    )


def shopping_funnel(events: DataFrame, customers: DataFrame, customer_types: DataFrame) -> DataFrame:
    """Per cohort of users and step: how many reach it, each step at or after the one before.

    ``events`` carry ``blended_user_id``. A user's cohort is its customer's type.
    """
    steps = events.where("visitor_id IS NOT NULL").select(
        "blended_user_id", "event_ts", F.replace(F.lower("event_type"), F.lit(" "), F.lit("_")).alias("__step")
    )
    reached = steps.groupBy("blended_user_id").agg(F.min(F.when(F.col("__step") == FUNNEL[0], F.col("event_ts"))).alias("__t1"))
    users = reached
    for k, name in enumerate(FUNNEL[1:], start=2):
        before = splittable(reached.where(f"__t{k - 1} IS NOT NULL").select("blended_user_id", f"__t{k - 1}"), "blended_user_id")
        later = steps.where(F.col("__step") == name).join(before, "blended_user_id").where(F.col("event_ts") >= F.col(f"__t{k - 1}"))
        reached = later.groupBy("blended_user_id").agg(F.min("event_ts").alias(f"__t{k}"))
        users = users.join(reached, "blended_user_id", "left")
    types = customers_of_users(users, customers).join(customer_types.select("customer_id", "customer_type").distinct(), "customer_id", "left")
    cohorts = users.join(types, "blended_user_id").groupBy(F.coalesce("customer_type", F.lit("Unknown")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_users"), *[F.count(f"__t{k}").alias(f"__n{k}") for k in range(1, 5)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).cast("bigint").alias("step"), F.lit(name).alias("event_type"), F.col(f"__n{k}").alias("users"),
                F.col(f"__n{k - 1}" if k > 1 else "cohort_users").alias("before"),
            )
            for k, name in enumerate(FUNNEL, start=1)
        ]
    )
    return cohorts.select("cohort", "cohort_users", F.explode(rows).alias("s")).select(
        "cohort", "s.step", "s.event_type", "cohort_users", "s.users",
        F.when(F.col("s.before") > 0, F.col("s.users") / F.col("s.before")).alias("conversion"),
    )

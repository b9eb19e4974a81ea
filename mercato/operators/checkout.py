"""Orders and products rebuilt from tracked checkout events.

The tracker's checkout feed is an independent record of orders: completion
events carry the basket as JSON text, refunds and deletions follow as their
own events. Events are first reduced to the latest load of each message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.versions import latest_load

COMPLETED, REFUNDED, DELETED = "order_completed", "order_refunded", "order_deleted"

BASKET_ITEM = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("shopify_product_id", T.LongType()),
        T.StructField("shopify_variant_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("variant", T.StringType()),
    ]
)

ORDER_EVENT_COLUMNS = [
    "id",
    "uuid_ts",
    "event",
    "original_timestamp",
    "order_id",
    "checkout_id",
    "user_id",
    "currency",
    "total",
    "products",
    "presentment_amount",
    "context_external_ids",
]


def order_events(tracks: DataFrame) -> DataFrame:
    """Checkout-related track messages (completion, refund, deletion), latest load of each.

    Messages are reduced to their latest load before filtering by event, so a
    reload that changes a message's event name is honoured.
    """
    latest = latest_load(tracks.select(*ORDER_EVENT_COLUMNS), ["id"], ["uuid_ts"])
    return checkout_messages(latest)


def checkout_messages(messages: DataFrame) -> DataFrame:
    """The completions, refunds and deletions among messages that occur once each."""
    return messages.filter(F.col("event").isin(COMPLETED, REFUNDED, DELETED))


def valid_basket(products: Column) -> Column:
    """True when the basket text is a JSON array with at least one element."""
    return F.coalesce(F.json_array_length(products) > 0, F.lit(False))


def product_uid(product_id: Column, variant_id: Column, category: Column, variant: Column) -> Column:
    """MD5 of the four fields as text joined without separator, NULL taken as ''."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in (product_id, variant_id, category, variant)]
    return F.md5(F.concat(*parts))


def invalid_completions(events: DataFrame) -> DataFrame:
    """Completion events whose basket is not a non-empty JSON array (set aside, not used)."""
    return events.filter((F.col("event") == COMPLETED) & ~valid_basket(F.col("products")))


def orders_from_events(events: DataFrame) -> DataFrame:
    """One row per completed order with a valid basket, plus its refunds, deletion and paid flag.

    ``events`` is ``order_events``. The kept completion is the earliest by
    ``(original_timestamp, id)`` with an unknown time after every known one;
    refunds are summed and the latest refund time kept. A completion without an order id
    is an order of its own, which no refund or deletion can refer to.
    """
    completed = events.filter((F.col("event") == COMPLETED) & valid_basket(F.col("products")))
    alone = F.when(F.col("order_id").isNull(), F.col("id")).alias("__alone")
    first = completed.groupBy("order_id", alone).agg(
        F.min(
            F.struct(
                F.col("original_timestamp").isNull().alias("__unknown_time"),
                "original_timestamp",
                "id",
                "checkout_id",
                "user_id",
                "currency",
                "total",
                "products",
            )
        ).alias("c")
    )
    after = events.filter(F.col("event").isin(REFUNDED, DELETED)).groupBy("order_id").agg(
        F.sum(F.when(F.col("event") == REFUNDED, F.col("presentment_amount"))).cast("decimal(28,2)").alias("refund_amount"),
        F.max(F.when(F.col("event") == REFUNDED, F.col("original_timestamp"))).alias("refunded_at"),
        F.max((F.col("event") == REFUNDED).cast("int")).alias("__refunded"),
        F.max((F.col("event") == DELETED).cast("int")).alias("__deleted"),
    )
    x = first.join(after, on="order_id", how="left")
    basket = F.col("c.products")
    deleted = F.coalesce(F.col("__deleted") == 1, F.lit(False))
    refunded = F.coalesce(F.col("__refunded") == 1, F.lit(False))
    return x.select(
        "order_id",
        F.col("c.checkout_id").alias("checkout_id"),
        F.col("c.user_id").alias("user_id"),
        F.col("c.original_timestamp").alias("ordered_at"),
        F.col("c.currency").alias("currency"),
        F.col("c.total").alias("total"),
        product_uid(
            F.get_json_object(basket, "$[0].product_id"),
            F.get_json_object(basket, "$[0].shopify_variant_id"),
            F.get_json_object(basket, "$[0].category"),
            F.get_json_object(basket, "$[0].variant"),
        ).alias("product_uid"),
        F.json_array_length(basket).cast("bigint").alias("item_count"),
        "refund_amount",
        "refunded_at",
        deleted.alias("is_deleted"),
        (~refunded & ~deleted).alias("is_paid_order"),
    )


def products_from_events(events: DataFrame) -> DataFrame:
    """Distinct catalogue of every item seen in valid completed baskets, with a uid and a sample flag."""
    completed = events.filter((F.col("event") == COMPLETED) & valid_basket(F.col("products")))
    items = completed.select(F.inline(F.from_json("products", T.ArrayType(BASKET_ITEM)))).distinct()
    sample = F.coalesce(F.lower("variant").contains("sample"), F.lit(False)) | F.coalesce(
        F.lower("category").contains("sample box"), F.lit(False)
    )
    return items.select(
        product_uid(F.col("product_id"), F.col("shopify_variant_id"), F.col("category"), F.col("variant")).alias("product_uid"),
        "sku",
        "product_id",
        "shopify_product_id",
        "shopify_variant_id",
        "brand",
        "category",
        "name",
        "price",
        "variant",
        sample.alias("is_sample"),
    )


def reconcile_checkout_orders(event_orders: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Orders on one side only, or on both with totals that differ (NULL-safe)."""
    ev = event_orders.select("order_id", F.col("total").alias("event_total"), F.lit(True).alias("__e"))
    shop = shop_orders.filter(F.col("customer_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"), F.col("total_price").alias("shop_total"), F.lit(True).alias("__s")
    )
    x = ev.join(shop, on="order_id", how="full_outer")
    status = (
        F.when(F.col("__e").isNull(), F.lit("missing_in_events"))
        .when(F.col("__s").isNull(), F.lit("missing_in_shop"))
        .when(~F.col("event_total").eqNullSafe(F.col("shop_total")), F.lit("total_mismatch"))
    )
    return x.select(
        "order_id",
        status.alias("status"),
        "event_total",
        "shop_total",
        (F.col("event_total") - F.col("shop_total")).cast("decimal(19,2)").alias("difference"),
    ).filter(F.col("status").isNotNull())


def valued_order_events(events: DataFrame, tracks: DataFrame, values: DataFrame) -> DataFrame:
    """Per order: the earliest completion event whose message names it, its session, and the order's value.

    ``events`` is the web events fact; orders without such an event drop.
    """
    named = latest_load(tracks.select("id", "uuid_ts", "order_id"), ["id"], ["uuid_ts"])
    messages = named.where("order_id IS NOT NULL").select(F.col("id").alias("event_id"), "order_id")
    completed = events.where(
        (F.col("event_source") == "track") & (F.col("event_type") == COMPLETED) & F.col("visitor_id").isNotNull()
    ).select("event_id", "event_ts", "session_id")
    earliest = (
        completed.join(messages, "event_id")
        .groupBy("order_id")
        .agg(F.min(F.struct("event_ts", "event_id", "session_id")).alias("e"))
        .select("order_id", "e.*")
    )
    return earliest.join(values.withColumn("order_id", F.col("order_id").cast("string")), "order_id")

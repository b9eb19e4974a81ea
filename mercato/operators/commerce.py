"""Storefront: orders, lines, products and customers into facts, dimensions and marts.

Lines are enriched once (order time and customer, product type, chosen tax
line, sample/product class, revenue) and every mart aggregates from there.
Nested lists (tags, tax lines, refunds, adjustments, transactions) are
reduced in place with higher-order functions, so no row is exploded unless
the output is one row per element.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import days_between, month_start, months_between, weeks_between
from mercato.functions.keys import key_of
from mercato.functions.skew import splittable
from mercato.functions.numbers import ratio
from mercato.operators.sequencing import ordered_neighbours

MONEY = "decimal(18,2)"
BIG_MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class LineRules:
    """Substring rules (lower-case) that class an order line as 'Sample', 'Product' or neither."""

    sample_variant: tuple[str, ...] = ("sample",)
    sample_type: tuple[str, ...] = ("sample box",)
    exclude_title: tuple[str, ...] = ("paint brochure",)
    exclude_variant: tuple[str, ...] = ("default title",)
    exclude_type: tuple[str, ...] = ("supplies", "service")


DEFAULT_RULES = LineRules()


def _any_contains(c: Column, needles: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def line_class(title: Column, variant_title: Column, product_type: Column, rules: LineRules = DEFAULT_RULES) -> Column:
    """'Sample', 'Product' or NULL for one line, comparing lower-cased text."""
    t, v, p = F.lower(title), F.lower(variant_title), F.lower(product_type)
    sample = _any_contains(v, rules.sample_variant) | _any_contains(p, rules.sample_type)
    excluded = (
        _any_contains(t, rules.exclude_title)
        | _any_contains(v, rules.exclude_variant)
        | _any_contains(p, rules.exclude_type)
        | t.isNull()
        | v.isNull()
        | p.isNull()
    )
    return F.when(sample, F.lit("Sample")).when(excluded, F.lit(None).cast("string")).otherwise(F.lit("Product"))


def tag_list(tags: Column) -> Column:
    """Distinct non-NULL tags in binary order."""
    return F.array_sort(F.array_distinct(F.filter(tags, lambda x: x.isNotNull())))


def joined_tags(tags: Column) -> Column:
    """Tags as one sorted, comma-joined string; NULL when there are none."""
    clean = tag_list(tags)
    return F.when(F.size(clean) > 0, F.array_join(clean, ","))


def _sum_field(arr: Column, *fields: str, dtype: str = BIG_MONEY) -> Column:
    """Sum of the given struct fields over an array, NULL parts and NULL arrays as 0."""
    zero = F.lit(0).cast(dtype)

    def add(acc, x):
        total = acc
        for f in fields:
            total = total + F.coalesce(x[f], F.lit(0)).cast(dtype)
        return total.cast(dtype)

    return F.coalesce(F.aggregate(arr, zero, add), zero)


def enrich_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Lines of existing orders with order time and customer, product type, tax, class and revenue."""
    top_tax = F.array_max(
        F.transform("tax_lines", lambda t: F.struct(t["index"].alias("i"), t["price"].alias("p"), t["title"].alias("t"), t["rate"].alias("r")))
    )
    ords = orders.select("order_id", "customer_id", F.col("created_timestamp").alias("order_created_ts"))
    prods = products.select("product_id", "product_type")
    x = lines.join(ords, on="order_id", how="inner").join(prods, on="product_id", how="left")
    x = x.withColumn("__tax", top_tax)
    cls = line_class(F.col("title"), F.col("variant_title"), F.col("product_type"), rules)
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    gross = (F.coalesce(F.col("price"), F.lit(0)) * qty).cast(MONEY)
    tax = F.coalesce(F.col("__tax.p"), F.lit(0))
    net = (gross - F.coalesce(F.col("total_discount"), F.lit(0))).cast(MONEY)
    return x.select(
        *[c for c in x.columns if c != "__tax"],
        F.col("__tax.t").alias("tax_title"),
        F.col("__tax.p").alias("tax_amount"),
        F.col("__tax.r").alias("tax_rate"),
        cls.alias("line_class"),
        F.when(cls == "Sample", qty).otherwise(F.lit(0)).cast("bigint").alias("sample_quantity"),
        F.when(cls == "Product", qty).otherwise(F.lit(0)).cast("bigint").alias("product_quantity"),
        gross.alias("gross_revenue"),
        (gross - tax).cast(MONEY).alias("gross_revenue_excl_tax"),
        net.alias("net_revenue"),
        (net - tax).cast(MONEY).alias("net_revenue_excl_tax"),
    )


def order_lines_fact(enriched: DataFrame) -> DataFrame:
    """Keyed lines with class, tax, revenue and the product's age at order.

    The product's first order time is a per-product ``min`` joined back in a form
    that lets Spark split a popular product's lines.
    """
    first = (
        enriched.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("order_created_ts").alias("__first"))
    )
    x = enriched.join(splittable(first, "product_id"), on="product_id", how="left")
    return x.select(
        key_of("order_line_id").alias("order_line_pk"),
        "order_line_id",
        "order_id",
        "product_id",
        "product_type",
        "tax_title",
        "tax_amount",
        "tax_rate",
        "line_class",
        "sample_quantity",
        "product_quantity",
        "gross_revenue",
        "gross_revenue_excl_tax",
        "net_revenue",
        "net_revenue_excl_tax",
        months_between("__first", "order_created_ts").alias("months_since_product_first_order"),
        weeks_between("__first", "order_created_ts").alias("weeks_since_product_first_order"),
    )


def orders_fact(orders: DataFrame, customers: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Keyed orders with customer key, per-customer sequence, new/repeat flag and cadence.

    Guest orders (NULL customer) bypass the per-customer window and get NULLs.
    """
    known_ids = splittable(customers.select("customer_id").distinct().withColumn("__known", F.lit(True)), "customer_id")
    base = orders.select("order_id", "customer_id", "created_timestamp", "total_price", "financial_status")
    with_cust = base.filter(F.col("customer_id").isNotNull())
    seq = ordered_neighbours(
        with_cust, ["customer_id"], "created_timestamp", ["order_id"], bucket_seconds=bucket_seconds,
        seq="customer_order_seq_number", prev="__prev",
    )
    first = with_cust.groupBy("customer_id").agg(F.min("created_timestamp").alias("__first"))
    seq = seq.join(splittable(first, "customer_id"), on="customer_id").select(
        *base.columns,
        "customer_order_seq_number",
        F.when(F.col("customer_order_seq_number") == 1, F.lit("new")).otherwise(F.lit("repeat")).alias("new_vs_repeat"),
        days_between("__prev", "created_timestamp").alias("days_since_last_order"),
        months_between("__first", "created_timestamp").alias("months_since_first_order"),
    )
    guests = base.filter(F.col("customer_id").isNull()).select(
        *base.columns,
        F.lit(None).cast("bigint").alias("customer_order_seq_number"),
        F.lit(None).cast("string").alias("new_vs_repeat"),
        F.lit(None).cast("bigint").alias("days_since_last_order"),
        F.lit(None).cast("bigint").alias("months_since_first_order"),
    )
    # Guests would all meet in one task of a join by customer, so they are added after it.
    out = seq.join(known_ids, on="customer_id", how="left").unionByName(guests.withColumn("__known", F.lit(False)))
    return out.select(
        key_of("order_id").alias("order_pk"),
        "order_id",
        "customer_id",
        F.when(F.col("__known"), key_of("customer_id")).alias("customer_pk"),
        "created_timestamp",
        "total_price",
        "financial_status",
        "customer_order_seq_number",
        "new_vs_repeat",
        "days_since_last_order",
        "months_since_first_order",
    )


def order_flags(enriched: DataFrame) -> DataFrame:
    """Per order: whether it holds Sample and Product lines, line counts and revenue."""
    return enriched.groupBy("order_id").agg(
        F.max((F.col("line_class") == "Sample").cast("int")).alias("has_sample"),
        F.max((F.col("line_class") == "Product").cast("int")).alias("has_product"),
        F.count(F.when(F.col("line_class") == "Product", 1)).alias("product_lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("net_revenue_excl_tax").cast(BIG_MONEY).alias("net_revenue_excl_tax"),
        F.max(F.col("is_gift_card").cast("int")).alias("has_gift_card"),
        F.sum("sample_quantity").alias("sample_quantity"),
        F.sum("product_quantity").alias("product_quantity"),
    )


def first_qualifying_orders(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Per customer: first sample order, first qualifying order and its type, and lifetime line totals."""
    o = orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "created_timestamp").join(
        flags, on="order_id", how="left"
    )
    qualifying = (F.col("has_sample") == 1) | (F.col("has_product") == 1)
    agg = o.groupBy("customer_id").agg(
        F.min(F.when(F.col("has_sample") == 1, F.col("created_timestamp"))).alias("first_sample_order_ts"),
        F.min(F.when(qualifying, F.struct("created_timestamp", "order_id", "has_sample"))).alias("__first"),
        F.max("has_product").alias("__any_product"),
        F.coalesce(F.sum("product_lines"), F.lit(0)).alias("product_line_count"),
        F.sum("net_revenue_excl_tax").cast(BIG_MONEY).alias("net_revenue_excl_tax"),
        F.sum("line_count").alias("__lines"),
    )
    first_sample = F.col("__first.has_sample") == 1
    return agg.select(
        "customer_id",
        "first_sample_order_ts",
        F.col("__first.created_timestamp").alias("first_order_ts"),
        F.col("__first.order_id").alias("first_order_id"),
        F.when(F.col("__first").isNull(), F.lit(None).cast("string"))
        .when(first_sample & (F.col("__any_product") == 1), F.lit("Converted Sample"))
        .when(first_sample, F.lit("Sample Only"))
        .otherwise(F.lit("Direct"))
        .alias("customer_type"),
        F.when(F.col("__first").isNull(), F.lit(None).cast("string"))
        .when(first_sample, F.lit("Sample"))
        .otherwise(F.lit("Product"))
        .alias("first_order_type"),
        F.col("product_line_count").cast("bigint").alias("product_line_count"),
        "net_revenue_excl_tax",
        (F.col("net_revenue_excl_tax") / F.col("__lines")).cast("decimal(28,6)").alias("avg_line_net_revenue_excl_tax"),
    )


def customers_dim(customers: DataFrame, orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Keyed customers with tags, pro flag, first qualifying orders, type and revenue; customers without orders stay."""
    firsts = first_qualifying_orders(orders, flags)
    clean = tag_list(F.col("tags"))
    x = customers.join(firsts, on="customer_id", how="left")
    return x.select(
        key_of("customer_id").alias("customer_pk"),
        "customer_id",
        "email",
        "account_state",
        "created_timestamp",
        joined_tags(F.col("tags")).alias("tags"),
        F.coalesce(F.array_contains(clean, "PRO") & ~F.array_contains(clean, "REQUEST_PRO"), F.lit(False)).alias("is_pro"),
        "first_sample_order_ts",
        "first_order_ts",
        "customer_type",
        "first_order_type",
        F.coalesce(F.col("product_line_count"), F.lit(0)).cast("bigint").alias("product_line_count"),
        "net_revenue_excl_tax",
        "avg_line_net_revenue_excl_tax",
    )


def add_unknown_member(dim: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Append one placeholder row; columns absent from ``defaults`` are NULL."""
    spark = dim.sparkSession
    row = spark.range(1).select(
        *[
            (F.lit(defaults[f.name]) if f.name in defaults else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return dim.unionByName(row)


def products_dim(products: DataFrame, enriched: DataFrame, include_unsold: bool = False) -> DataFrame:
    """Keyed catalogue products with the first time each sold as a titled Product line."""
    sold = (
        enriched.filter((F.col("line_class") == "Product") & F.col("title").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("order_created_ts").alias("first_sold_ts"))
    )
    x = products.join(sold, on="product_id", how="left" if include_unsold else "inner")
    return x.select(
        key_of("product_id").alias("product_pk"), "product_id", "title", "product_type", "vendor", "first_sold_ts"
    )


def transactions_fact(orders: DataFrame) -> DataFrame:
    """One keyed row per payment transaction, amount converted by its exchange rate (missing rate = 1)."""
    t = orders.select("order_id", F.explode("transactions").alias("t"))
    rate = F.coalesce(F.col("t.exchange_rate"), F.lit(1).cast("decimal(18,6)"))
    return t.select(
        key_of("t.transaction_id").alias("transaction_pk"),
        F.col("t.transaction_id").alias("transaction_id"),
        "order_id",
        F.col("t.refund_id").alias("refund_id"),
        F.col("t.kind").alias("kind"),
        F.col("t.status").alias("status"),
        F.col("t.currency").alias("currency"),
        F.col("t.created_timestamp").alias("created_timestamp"),
        F.col("t.amount").alias("amount"),
        F.col("t.exchange_rate").alias("exchange_rate"),
        F.round(F.col("t.amount") * rate, 2).cast(MONEY).alias("amount_converted"),
    )


def order_values(orders: DataFrame) -> DataFrame:
    """Every order's ``value``: its successful payments less its successful refunds, converted by their rates."""
    paid = F.when(F.col("kind").isin("sale", "capture"), F.col("amount_converted"))
    signed = F.when(F.col("status") == "success", paid.when(F.col("kind") == "refund", -F.col("amount_converted")))
    value = transactions_fact(orders).groupBy("order_id").agg(F.sum(signed).alias("value"))
    return orders.select("order_id").join(value, "order_id", "left").select(
        "order_id", F.coalesce("value", F.lit(0)).cast(BIG_MONEY).alias("value")
    )


def daily_breakdown(orders: DataFrame, flags: DataFrame, customers_dimension: DataFrame) -> DataFrame:
    """Per order day: orders and customers with sample, product and any lines, and new customers by type.

    Distinct customers are counted after a ``(day, customer)`` pre-aggregation,
    so no multi-distinct expansion of the order rows is needed.
    """
    o = orders.select("order_id", "customer_id", F.to_date("created_timestamp").alias("day")).join(
        flags.select("order_id", "has_sample", "has_product"), on="order_id", how="left"
    )
    s, p = F.col("has_sample") == 1, F.col("has_product") == 1
    by_day = o.groupBy("day").agg(
        F.count(F.when(s, 1)).alias("sample_orders"),
        F.count(F.when(p, 1)).alias("product_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    cust = (
        o.filter(F.col("customer_id").isNotNull())
        .groupBy("day", "customer_id")
        .agg(F.max("has_sample").alias("s"), F.max("has_product").alias("p"))
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("s") == 1, 1)).alias("sample_customers"),
            F.count(F.when(F.col("p") == 1, 1)).alias("product_customers"),
            F.count(F.lit(1)).alias("total_customers"),
        )
    )
    t = F.col("customer_type")
    new = (
        customers_dimension.filter(F.col("first_order_ts").isNotNull())
        .groupBy(F.to_date("first_order_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count(F.when(t == "Sample Only", 1)).alias("new_sample_only"),
            F.count(F.when(t == "Converted Sample", 1)).alias("new_converted_sample"),
            F.count(F.when(t == "Direct", 1)).alias("new_direct"),
        )
    )
    x = by_day.join(cust, on="day", how="left").join(new, on="day", how="left")
    counts = [
        "sample_orders", "product_orders", "total_orders", "sample_customers", "product_customers",
        "total_customers", "new_customers", "new_sample_only", "new_converted_sample", "new_direct",
    ]
    x = x.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return x.select(
        "*",
        ratio("new_converted_sample", "new_customers").alias("sample_conversion"),
        ratio("new_direct", "new_customers").alias("pct_direct_of_total"),
    )


def cross_sell(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and product pair bought in one order: orders, customers, shares, revenue and quantity.

    Lines are first summed per (order, product), so an order contributes at
    most one row per catalogue product; pairs per order are therefore bounded
    by the catalogue size, not by how many lines an order has.
    """
    catalogue = products.select("product_id", "title")
    per = (
        lines.select("order_id", "product_id", "quantity", "price", "total_discount")
        .join(catalogue, on="product_id", how="inner")
        .groupBy("order_id", "product_id", "title")
        .agg(
            F.sum(F.coalesce("quantity", F.lit(0))).alias("qty"),
            F.sum(
                (F.coalesce("price", F.lit(0)) * F.coalesce("quantity", F.lit(0)) - F.coalesce("total_discount", F.lit(0))).cast(
                    BIG_MONEY
                )
            )
            .cast(BIG_MONEY)
            .alias("rev"),
        )
    )
    ords = orders.select("order_id", "customer_id", F.to_date("created_timestamp").alias("day"))
    per = per.join(ords, on="order_id", how="inner")
    a, b = per.alias("a"), per.alias("b")
    pairs = a.join(
        b,
        (F.col("a.order_id") == F.col("b.order_id"))
        & ((F.col("a.title") < F.col("b.title")) | ((F.col("a.title") == F.col("b.title")) & (F.col("a.product_id") < F.col("b.product_id")))),
        "inner",
    ).select(
        F.col("a.day").alias("day"),
        F.col("a.order_id").alias("order_id"),
        F.col("a.customer_id").alias("customer_id"),
        F.col("a.product_id").alias("product_id_1"),
        F.col("a.title").alias("title_1"),
        F.col("b.product_id").alias("product_id_2"),
        F.col("b.title").alias("title_2"),
        F.col("a.rev").alias("rev_1"),
        F.col("b.rev").alias("rev_2"),
        (F.col("a.qty") + F.col("b.qty")).alias("qty"),
    )
    agg = pairs.groupBy("day", "product_id_1", "title_1", "product_id_2", "title_2").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("rev_1").cast(BIG_MONEY).alias("revenue_1"),
        F.sum("rev_2").cast(BIG_MONEY).alias("revenue_2"),
        F.sum("qty").cast("bigint").alias("quantity"),
    )
    day_orders = per.select("day", "order_id", "customer_id").distinct()
    totals = day_orders.groupBy("day").agg(
        F.count(F.lit(1)).alias("__day_orders"), F.count_distinct("customer_id").alias("__day_customers")
    )
    x = agg.join(totals, on="day", how="inner")
    return x.select(
        "day",
        "product_id_1",
        "title_1",
        "product_id_2",
        "title_2",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        ratio("orders", "__day_orders").alias("order_share"),
        ratio("customers", "__day_customers").alias("customer_share"),
        "revenue_1",
        "revenue_2",
        (F.col("revenue_1") + F.col("revenue_2")).cast(BIG_MONEY).alias("revenue"),
        "quantity",
    )


def customer_cohorts(orders: DataFrame, lines: DataFrame, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Per customer and calendar month from the first order through ``as_of``'s month.

    Idle months carry zeros; running totals are per customer over at most
    one row per month, so the window is bounded by the calendar, not by
    order volume.
    """
    as_of_month = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    line_counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("__lines"))
    o = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", month_start("created_timestamp").alias("month"), "total_price")
        .join(line_counts, on="order_id", how="left")
    )
    monthly = o.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("total_price", F.lit(0))).cast(BIG_MONEY).alias("spend"),
        F.sum(F.coalesce("__lines", F.lit(0))).alias("line_items"),
    )
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    spine = cohorts.filter(F.col("cohort_month") <= as_of_month).select(
        "customer_id",
        "cohort_month",
        F.explode(F.sequence("cohort_month", as_of_month, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    x = spine.join(monthly, on=["customer_id", "month"], how="left")
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    x = x.select(
        "customer_id",
        "month",
        "cohort_month",
        (months_between("cohort_month", "month") + 1).cast("bigint").alias("month_number"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast(BIG_MONEY).alias("spend"),
        F.coalesce("line_items", F.lit(0)).cast("bigint").alias("line_items"),
    )
    return x.select(
        "*",
        F.sum("orders").over(w).cast("bigint").alias("cumulative_orders"),
        F.sum("spend").over(w).cast(BIG_MONEY).alias("cumulative_spend"),
        F.sum("line_items").over(w).cast("bigint").alias("cumulative_line_items"),
    )


def _successful(*kinds: str) -> Column:
    """The summed amounts of an order's successful transactions of some kinds."""
    return _sum_field(F.filter("transactions", lambda t: (t["status"] == "success") & t["kind"].isin(*kinds)), "amount")


def net_payments() -> Column:
    """What an order's successful payments brought after its refunds, as recorded."""
    return _successful("sale", "capture") - _successful("refund")


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer: first and latest order, order count, mean order value and lifetime payments.

    Transactions are summed inside each order row (no explode), then per customer.
    """
    spent, refunded = _successful("sale", "capture"), _successful("refund")
    o = orders.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "created_timestamp", "total_price", spent.alias("__spent"), refunded.alias("__refunded")
    )
    agg = o.groupBy("customer_id").agg(
        F.min("created_timestamp").alias("first_order_ts"),
        F.max("created_timestamp").alias("latest_order_ts"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("total_price").cast("decimal(22,6)").alias("avg_order_value"),
        F.sum("__spent").cast(BIG_MONEY).alias("lifetime_spent"),
        F.sum("__refunded").cast(BIG_MONEY).alias("lifetime_refunded"),
    )
    return agg.select("*", (F.col("lifetime_spent") - F.col("lifetime_refunded")).cast(BIG_MONEY).alias("lifetime_net"))


def order_adjusted_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: total price plus adjustments (with tax) minus line refunds (with tax)."""
    refunds = lines.groupBy("order_id").agg(
        F.sum(_sum_field(F.col("refunds"), "subtotal", "total_tax")).cast(BIG_MONEY).alias("__refunds")
    )
    x = orders.select("order_id", "total_price", _sum_field(F.col("adjustments"), "amount", "tax_amount").alias("adjustments")).join(
        refunds, on="order_id", how="left"
    )
    r = F.coalesce("__refunds", F.lit(0).cast(BIG_MONEY)).cast(BIG_MONEY)
    return x.select(
        "order_id",
        "total_price",
        F.col("adjustments").cast(BIG_MONEY).alias("adjustments"),
        r.alias("refunds"),
        (F.col("total_price") + F.col("adjustments") - r).cast(BIG_MONEY).alias("order_adjusted_total"),
    )


def order_tags(orders: DataFrame) -> DataFrame:
    """Each order's distinct tags as one sorted, comma-joined string, with their count."""
    return orders.select(
        "order_id",
        joined_tags(F.col("tags")).alias("tags"),
        F.coalesce(F.size(tag_list(F.col("tags"))), F.lit(0)).cast("bigint").alias("tag_count"),
    )


def first_last_order_profile(orders: DataFrame, enriched: DataFrame, flags: DataFrame) -> DataFrame:
    """Per customer: attributes of the first and last order and of the smallest first and largest last line."""
    o = orders.filter(F.col("customer_id").isNotNull()).join(
        flags.select("order_id", "has_gift_card"), on="order_id", how="left"
    )
    attrs = F.struct(
        "created_timestamp",
        "order_id",
        F.col("billing_address_city").alias("city"),
        F.col("billing_address_country_code").alias("country"),
        F.col("landing_site_base_url").alias("landing"),
        F.col("referring_site").alias("referring"),
        F.coalesce(F.col("has_gift_card") == 1, F.lit(False)).alias("gift"),
    )
    by_order = o.groupBy("customer_id").agg(F.min(attrs).alias("f"), F.max(attrs).alias("l"))
    line_key = F.struct(
        "order_created_ts", "order_id", "quantity", "order_line_id", "title", "product_type", "line_class"
    )
    by_line = (
        enriched.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(line_key).alias("fl"), F.max(line_key).alias("ll"))
    )
    x = by_order.join(by_line, on="customer_id", how="left")
    return x.select(
        "customer_id",
        F.col("f.city").alias("first_city"),
        F.col("f.country").alias("first_country_code"),
        F.col("f.landing").alias("first_landing_url"),
        F.col("f.referring").alias("first_referring_site"),
        F.col("f.gift").alias("first_has_gift_card"),
        F.col("l.city").alias("last_city"),
        F.col("l.country").alias("last_country_code"),
        F.col("l.landing").alias("last_landing_url"),
        F.col("l.referring").alias("last_referring_site"),
        F.col("l.gift").alias("last_has_gift_card"),
        F.col("fl.title").alias("first_title"),
        F.col("fl.product_type").alias("first_product_type"),
        F.col("ll.title").alias("last_title"),
        F.col("ll.product_type").alias("last_product_type"),
        F.col("ll.line_class").alias("last_line_class"),
    )


def net_line_refunds(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per line: refunded quantity and subtotal, net quantity and subtotal, and the catalogue variant."""
    variants = products.select(F.explode("variants").alias("v")).select(
        F.col("v.variant_id").alias("variant_id"),
        F.col("v.title").alias("variant_title"),
        F.col("v.sku").alias("variant_sku"),
        F.col("v.price").alias("variant_price"),
    )
    rq = _sum_field(F.col("refunds"), "quantity", dtype="bigint")
    rs = _sum_field(F.col("refunds"), "subtotal")
    x = lines.select(
        "order_line_id", "variant_id", "quantity", "price", rq.alias("refunded_quantity"), rs.alias("refunded_subtotal")
    ).join(variants, on="variant_id", how="left")
    return x.select(
        "order_line_id",
        "variant_id",
        "variant_title",
        "variant_sku",
        "variant_price",
        "refunded_quantity",
        (F.coalesce("quantity", F.lit(0)) - F.col("refunded_quantity")).cast("bigint").alias("quantity_net"),
        F.col("refunded_subtotal").cast(BIG_MONEY).alias("refunded_subtotal"),
        (F.coalesce("price", F.lit(0)) * F.coalesce("quantity", F.lit(0)) - F.col("refunded_subtotal")).cast(BIG_MONEY).alias(
            "subtotal_net"
        ),
    )


def product_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: quantity and subtotal sold, refunded and net, with first and latest order time."""
    ords = orders.select("order_id", "created_timestamp")
    x = lines.filter(F.col("product_id").isNotNull()).join(ords, on="order_id", how="inner").select(
        "product_id",
        "created_timestamp",
        F.coalesce("quantity", F.lit(0)).alias("q"),
        (F.coalesce("price", F.lit(0)) * F.coalesce("quantity", F.lit(0))).cast(BIG_MONEY).alias("s"),
        _sum_field(F.col("refunds"), "quantity", dtype="bigint").alias("rq"),
        _sum_field(F.col("refunds"), "subtotal").alias("rs"),
    )
    agg = x.groupBy("product_id").agg(
        F.sum("q").cast("bigint").alias("quantity_sold"),
        F.sum("s").cast(BIG_MONEY).alias("subtotal_sold"),
        F.sum("rq").cast("bigint").alias("quantity_refunded"),
        F.sum("rs").cast(BIG_MONEY).alias("subtotal_refunded"),
        F.min("created_timestamp").alias("first_order_ts"),
        F.max("created_timestamp").alias("latest_order_ts"),
    )
    return agg.select(
        "product_id",
        "quantity_sold",
        "subtotal_sold",
        "quantity_refunded",
        "subtotal_refunded",
        (F.col("quantity_sold") - F.col("quantity_refunded")).cast("bigint").alias("quantity_net"),
        (F.col("subtotal_sold") - F.col("subtotal_refunded")).cast(BIG_MONEY).alias("subtotal_net"),
        "first_order_ts",
        "latest_order_ts",
    )

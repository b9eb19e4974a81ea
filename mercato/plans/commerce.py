"""Storefront jobs: order, line, product and customer facts and dimensions, and commerce marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.functions.keys import key_of
from mercato.operators import commerce as cm
from mercato.operators import retention
from mercato.sources.readers import Feeds


class Storefront:
    """The storefront tables under one folder, with enriched lines and per-order flags built once."""

    def __init__(self, spark: SparkSession, data_dir: str, rules: cm.LineRules = cm.DEFAULT_RULES):
        feeds = Feeds(spark, data_dir)
        self.orders = feeds.shop_orders
        self.lines = feeds.shop_order_lines
        self.products = feeds.shop_products
        self.customers = feeds.shop_customers
        self.rules = rules

    @property
    def enriched_lines(self) -> DataFrame:
        return cm.enrich_lines(self.lines, self.orders, self.products, self.rules)

    @property
    def flags(self) -> DataFrame:
        return cm.order_flags(self.enriched_lines)

    @property
    def customers_dim(self) -> DataFrame:
        return cm.customers_dim(self.customers, self.orders, self.flags)


def order_lines_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed order lines with product type, tax line, class, revenue and product age."""
    return cm.order_lines_fact(Storefront(spark, data_dir).enriched_lines)


def orders_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed orders with customer key, order sequence, new/repeat flag and cadence."""
    s = Storefront(spark, data_dir)
    return cm.orders_fact(s.orders, s.customers)


def customers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed customers with tags, pro flag, first qualifying orders, type and revenue."""
    return Storefront(spark, data_dir).customers_dim


def customers_dim_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension plus one placeholder member for facts without a customer."""
    dim = Storefront(spark, data_dir).customers_dim.select("customer_pk", "customer_id", "email", "customer_type", "is_pro")
    placeholder = {"customer_id": -999, "email": "Unassigned", "is_pro": False}
    out = cm.add_unknown_member(dim, placeholder)
    return out.withColumn("customer_pk", key_of("customer_id"))


def products_dim(spark: SparkSession, data_dir: str, include_unsold: bool = False) -> DataFrame:
    """Keyed products with the first time each sold as a titled Product line."""
    s = Storefront(spark, data_dir)
    return cm.products_dim(s.products, s.enriched_lines, include_unsold)


def transactions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed payment transactions with converted amounts."""
    return cm.transactions_fact(Storefront(spark, data_dir).orders)


def daily_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: sample/product/total orders and customers, and new customers by type."""
    s = Storefront(spark, data_dir)
    return cm.daily_breakdown(s.orders, s.flags, s.customers_dim)


def product_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product pair bought together: orders, customers, shares, revenue and quantity."""
    s = Storefront(spark, data_dir)
    return cm.cross_sell(s.orders, s.lines, s.products)


def customer_cohorts(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Per customer and month from first order to ``as_of``: monthly and cumulative activity."""
    s = Storefront(spark, data_dir)
    return cm.customer_cohorts(s.orders, s.lines, as_of)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order span and count, mean order value, lifetime paid, refunded and net."""
    return cm.customer_lifetime_value(Storefront(spark, data_dir).orders)


def order_adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total price adjusted by adjustments and line refunds."""
    s = Storefront(spark, data_dir)
    return cm.order_adjusted_totals(s.orders, s.lines)


def order_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: sorted distinct tags as one string, and their count."""
    return cm.order_tags(Storefront(spark, data_dir).orders)


def first_last_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order attributes and first and last line attributes."""
    s = Storefront(spark, data_dir)
    return cm.first_last_order_profile(s.orders, s.enriched_lines, s.flags)


def net_line_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: refunds, net quantity and subtotal, and catalogue variant attributes."""
    s = Storefront(spark, data_dir)
    return cm.net_line_refunds(s.lines, s.products)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sold, refunded and net quantity and subtotal, first and latest order."""
    s = Storefront(spark, data_dir)
    return cm.product_sales(s.lines, s.orders)


def value_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: customers' moves between spending segments, with repeat buyers and spend."""
    return retention.value_segment_moves(Storefront(spark, data_dir).orders)


def repeat_order_forecast(spark: SparkSession, data_dir: str, as_of: str = "2025-10-03 00:00:00") -> DataFrame:
    """Per customer: the chance of another order within 90 days of ``as_of``."""
    return retention.repeat_order_forecast(Storefront(spark, data_dir).orders, as_of)

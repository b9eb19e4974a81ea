"""Customers who stay: moves between spending segments, and the chance of another order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.sequencing import rank_within

SEGMENTS = ("Low", "Medium", "High", "Top")
BIG_MONEY = "decimal(28,2)"

#: A forecast rests on the orders of this many days, counted up to the greatest count told apart.
HISTORY_DAYS = 180
MOST_ORDERS = 9
#: Customers with the overall share of repeat orders that are added to each order count's own ones.
PRIOR_CUSTOMERS = 10


def value_segment_moves(orders: DataFrame) -> DataFrame:
    """Per calendar quarter: how many customers moved from one spending segment to another, and their orders.

    A quarter's buyers form four groups of equal size by what they spent (NULL prices as 0, ties by
    customer id). Customers without an order in a quarter are ``Inactive`` in it, and come from ``New``
    in the quarter of their first order.
    """
    spent = (
        orders.where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc(F.to_date("created_timestamp"), "quarter").alias("quarter"))
        .agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast(BIG_MONEY).alias("spend"), F.count(F.lit(1)).alias("orders"))
    )
    ranked = rank_within(spent, "quarter", ["spend", "customer_id"])
    # The first (size mod 4) groups have one customer more than the others.
    small, more = F.expr("group_size div 4"), F.expr("group_size % 4")
    in_larger = more * (small + 1)
    group = F.when(F.col("rank") < in_larger, F.floor(F.col("rank") / (small + 1))).otherwise(
        more + F.floor((F.col("rank") - in_larger) / F.greatest(small, F.lit(1)))
    )
    history = Window.partitionBy("customer_id").orderBy("quarter")
    last = ranked.agg(F.max("quarter").alias("last_quarter"))
    buyers = (
        ranked.withColumn("segment", F.element_at(F.array(*map(F.lit, SEGMENTS)), group.cast("int") + 1))
        .withColumn("previous", F.lag("quarter").over(history))
        .withColumn("previous_segment", F.lag("segment").over(history))
        .withColumn("next", F.lead("quarter").over(history))
        .withColumn("repeat", F.sum("orders").over(history.rowsBetween(Window.unboundedPreceding, 0)) >= 2)
        .crossJoin(F.broadcast(last))
    )
    came_from = (
        F.when(F.col("previous").isNull(), F.lit("New"))
        .when(F.add_months("previous", 3) == F.col("quarter"), F.col("previous_segment"))
        .otherwise(F.lit("Inactive"))
    )
    bought = buyers.select("quarter", came_from.alias("from_segment"), F.col("segment").alias("to_segment"), "repeat", "spend")
    # Quarters without an order, from the one after this to the one before the customer's next.
    idle_end = "coalesce(add_months(next, -3), last_quarter)"
    idle = buyers.where(f"add_months(quarter, 3) <= {idle_end}").select(
        F.explode(F.expr(f"sequence(add_months(quarter, 3), {idle_end}, interval 3 months)")).alias("idle_quarter"),
        "quarter", "segment", "repeat",
    )
    rested = idle.select(
        F.col("idle_quarter").alias("quarter"),
        F.when(F.add_months("quarter", 3) == F.col("idle_quarter"), F.col("segment")).otherwise(F.lit("Inactive")).alias("from_segment"),
        F.lit("Inactive").alias("to_segment"),
        "repeat",
        F.lit(0).cast(BIG_MONEY).alias("spend"),
    )
    return bought.union(rested).groupBy("quarter", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("repeat").alias("repeat_customers"),
        F.sum("spend").cast(BIG_MONEY).alias("spend"),
    )


def repeat_order_forecast(orders: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Each customer's chance of an order in the ``days`` from ``as_of`` on, from orders created before it.

    The same question is put to the past: of the customers known ``days`` earlier, what share ordered
    within the ``days`` that followed, by how often they had ordered lately? Few cases lean on the
    overall share. Only creation times count, so later changes of an order leave the forecast as it is,
    and whole-number counts make it the same on every run. Without any past the chance is one half.
    """
    moment = F.lit(as_of).cast("timestamp")
    ago = lambda n: moment - F.make_dt_interval(F.lit(n))
    created = F.col("created_timestamp")
    lately = lambda end: F.least(F.count_if((created >= ago(end + HISTORY_DAYS)) & (created < ago(end))), F.lit(MOST_ORDERS))
    customers = (
        orders.where(F.col("customer_id").isNotNull() & (created < moment))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders_before"),
            lately(0).alias("lately"),
            lately(days).alias("lately_then"),
            F.min(created).alias("first_order"),
            F.max(created).alias("last_order"),
        )
    )
    returned = F.count_if(F.col("last_order") >= ago(days))
    past = customers.where(F.col("first_order") < ago(days)).groupBy(F.col("lately_then").alias("lately"))
    counted = past.agg(F.count(F.lit(1)).alias("known"), returned.alias("returned"))
    every = Window.partitionBy()  # at most ten rows
    overall = (F.sum("returned").over(every) + 1) / (F.sum("known").over(every) + 2)
    chances = counted.withColumn("overall", overall).select(
        "lately",
        "overall",
        ((F.col("returned") + PRIOR_CUSTOMERS * F.col("overall")) / (F.col("known") + PRIOR_CUSTOMERS)).alias("chance"),
    )
    usual = chances.agg(F.max("overall").alias("overall"))
    return (
        customers.join(F.broadcast(chances.drop("overall")), "lately", "left")
        .crossJoin(F.broadcast(usual))
        .select("customer_id", "orders_before", F.coalesce("chance", "overall", F.lit(0.5)).alias("repeat_probability"))
    )

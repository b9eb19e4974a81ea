"""Data quality: column profiles, declared table tests, source freshness and comparisons with expected tables.

Every check returns DataFrames: a summary and, where useful, the offending
rows, so failures can be inspected or stored like any other table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import month_start, seconds_between
from mercato.functions.numbers import ratio

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _scalar_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]


# ---------------------------------------------------------------- profiling


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Profile every scalar column of one table on its typed values.

    Plain statistics come from one aggregate over the table; distinct counts
    and the most frequent value come from one grouped count of
    ``(column, value)`` pairs (combined map-side), so each table is scanned twice.
    """
    fields = _scalar_fields(df)
    stats = []
    for f in fields:
        c = F.col(f.name)
        is_num = isinstance(f.dataType, _NUMERIC)
        is_str = isinstance(f.dataType, T.StringType)
        stats.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(c).alias("non_null_count"),
                F.min(c).cast("string").alias("min_value"),
                F.max(c).cast("string").alias("max_value"),
                (F.avg(c.cast("double")) if is_num else F.lit(None).cast("double")).alias("mean_value"),
                (F.min(F.length(c)) if is_str else F.lit(None).cast("int")).cast("bigint").alias("min_length"),
                (F.max(F.length(c)) if is_str else F.lit(None).cast("int")).cast("bigint").alias("max_length"),
                (F.avg(F.length(c)) if is_str else F.lit(None).cast("double")).alias("mean_length"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.nullable).alias("is_nullable"),
            )
        )
    plain = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*stats).alias("cols")).select(
        "row_count", F.inline("cols")
    )
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f.name).cast("string").alias("value"),
                        (F.col(f.name).cast("double") if isinstance(f.dataType, _NUMERIC) else F.lit(None).cast("double")).alias(
                            "num_key"
                        ),
                    )
                    for f in fields
                ]
            )
        )
    ).filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value", "num_key").agg(F.count(F.lit(1)).alias("n"))
    values = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), "num_key", "value")).alias("__top"),
    )
    x = plain.join(values, on="column_name", how="left")
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
    not_null_share = ratio("non_null_count", "row_count")
    distinct_share = ratio(distinct, F.col("row_count"))
    return x.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") - F.col("non_null_count")).cast("bigint").alias("null_count"),
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        distinct.alias("distinct_count"),
        not_null_share.alias("not_null_share"),
        distinct_share.alias("distinct_share"),
        "min_value",
        "max_value",
        "mean_value",
        F.col("__top.value").alias("top_value"),
        (-F.col("__top.neg")).cast("bigint").alias("top_count"),
        "min_length",
        "max_length",
        "mean_length",
        "data_type",
        "is_nullable",
        F.coalesce(not_null_share > 0.9, F.lit(False)).alias("recommend_not_null"),
        F.coalesce(distinct_share >= 0.9, F.lit(False)).alias("recommend_unique"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    out = None
    for name, df in tables.items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    if out is None:
        raise ValueError("profile_tables needs at least one table")
    return out


# ---------------------------------------------------------------- declared tests


@dataclass(frozen=True)
class Check:
    """A declared test: its name, severity, offending rows, and how to count its failures.

    ``failures`` is an aggregate over ``rows``; checks with the same ``rows`` are counted in one pass.
    """

    name: str
    severity: str
    offending: DataFrame
    rows: DataFrame
    failures: Column


def check_unique(name: str, df: DataFrame, columns: Sequence[str], severity: str = "error") -> Check:
    """Rows whose key occurs more than once; keys with a NULL part are ignored."""
    keyed = df.dropna(subset=list(columns))
    dupes = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return Check(name, severity, dupes, dupes, F.coalesce(F.sum("occurrences"), F.lit(0)))


def check_not_null(name: str, df: DataFrame, column: str, severity: str = "error") -> Check:
    """Rows with a NULL in a required column."""
    missing = F.col(column).isNull()
    return Check(name, severity, df.filter(missing), df, F.count_if(missing))


def check_not_constant(name: str, df: DataFrame, column: str, severity: str = "error") -> Check:
    """Fails (1) when the column holds at most one distinct non-NULL value."""
    agg = df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))
    constant = F.col("min_value").isNull() | (F.col("min_value") == F.col("max_value"))
    varied = F.coalesce(F.min(column) != F.max(column), F.lit(False))
    return Check(name, severity, agg.filter(constant), df, F.when(varied, 0).otherwise(1))


def check_relationship(
    name: str, child: DataFrame, column: str, parent: DataFrame, key: str, severity: str = "warn"
) -> Check:
    """Child rows whose non-NULL foreign key has no parent."""
    parents = parent.select(F.col(key).alias(column)).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(parents, on=column, how="left_anti")
    return Check(name, severity, orphans, orphans, F.count(F.lit(1)))


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """One summary row per check: severity, failing rows and pass/warn/fail status."""
    by_rows: dict[int, list[Check]] = {}
    for c in checks:
        by_rows.setdefault(id(c.rows), []).append(c)
    out = None
    for same in by_rows.values():
        counted = same[0].rows.agg(*[c.failures.cast("bigint").alias(f"n{i}") for i, c in enumerate(same)])
        one = lambda i, c: F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"), F.col(f"n{i}").alias("failing_rows"))
        row = counted.select(F.inline(F.array(*[one(i, c) for i, c in enumerate(same)])))
        out = row if out is None else out.unionByName(row)
    if out is None:
        raise ValueError("run_checks needs at least one check")
    status = (
        F.when(F.col("failing_rows") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return out.withColumn("status", status)


def offending_rows(checks: Iterable[Check]) -> DataFrame:
    """The rows behind every failing check, as JSON text beside the check's name."""
    out = None
    for c in checks:
        rows = c.offending.select(
            F.lit(c.name).alias("check_name"), F.to_json(F.struct(*c.offending.columns)).alias("offending_row")
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("offending_rows needs at least one check")
    return out


# ---------------------------------------------------------------- freshness


def check_freshness(
    tables: dict[str, tuple[DataFrame, str]], as_of: str = "2026-01-01 00:00:00", warn_after_s: int = 86400
) -> DataFrame:
    """Age of each table's newest load at ``as_of``; 'warn' after ``warn_after_s``, 'error' without loads."""
    out = None
    for name, (df, column) in tables.items():
        row = df.agg(F.max(column).alias("newest_load")).select(F.lit(name).alias("table_name"), "newest_load")
        out = row if out is None else out.unionByName(row)
    if out is None:
        raise ValueError("check_freshness needs at least one table")
    age = seconds_between(F.col("newest_load"), F.lit(as_of).cast("timestamp")).cast("bigint")
    return out.select(
        "table_name",
        "newest_load",
        age.alias("age_s"),
        F.when(F.col("newest_load").isNull(), F.lit("error"))
        .when(age > warn_after_s, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


# ---------------------------------------------------------------- comparisons with expected tables


def _issue(actual_flag: Column, expected_flag: Column) -> Column:
    return (
        F.when(actual_flag.isNull(), F.lit("missing_actual"))
        .when(expected_flag.isNull(), F.lit("missing_expected"))
        .otherwise(F.lit("mismatch"))
    )


def diff_customer_status(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Customers whose type, converted flag or first-order day, week or month differ, or that one side lacks.

    Both inputs carry ``customer_id, customer_type, first_order_ts``; the
    comparison is NULL-safe and a full outer join reports missing rows.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "customer_id",
            F.col("customer_type").alias(f"{tag}_type"),
            F.to_date("first_order_ts").alias(f"{tag}_first_order_date"),
            F.lit(True).alias(f"__{tag}"),
        )

    x = side(actual, "actual").join(side(expected, "expected"), on="customer_id", how="full_outer")
    same = (
        F.col("actual_type").eqNullSafe(F.col("expected_type"))
        & (F.col("actual_type") == "Converted Sample").eqNullSafe(F.col("expected_type") == "Converted Sample")
        & F.col("actual_first_order_date").eqNullSafe(F.col("expected_first_order_date"))
        & F.date_trunc("week", "actual_first_order_date").eqNullSafe(F.date_trunc("week", "expected_first_order_date"))
        & F.trunc("actual_first_order_date", "month").eqNullSafe(F.trunc("expected_first_order_date", "month"))
    )
    differs = F.col("__actual").isNull() | F.col("__expected").isNull() | ~same
    return x.filter(differs).select(
        "customer_id",
        _issue(F.col("__actual"), F.col("__expected")).alias("issue"),
        "actual_type",
        "expected_type",
        "actual_first_order_date",
        "expected_first_order_date",
    )


QUANTITY_KEYS = ["month", "customer_id", "order_id", "line_class"]


def order_class_quantities(enriched_lines: DataFrame) -> DataFrame:
    """Line quantity per (order month, customer, order, line class) for customers' classed lines."""
    return (
        enriched_lines.filter(F.col("customer_id").isNotNull() & F.col("line_class").isNotNull())
        .groupBy(month_start("order_created_ts").alias("month"), "customer_id", "order_id", "line_class")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def diff_order_quantities(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Groups whose quantities differ NULL-safely or that exist on one side only."""
    a = actual.select(*QUANTITY_KEYS, F.col("quantity").alias("actual_quantity"), F.lit(True).alias("__a"))
    e = expected.select(*QUANTITY_KEYS, F.col("quantity").alias("expected_quantity"), F.lit(True).alias("__e"))
    x = a.join(e, on=QUANTITY_KEYS, how="full_outer")
    differs = F.col("__a").isNull() | F.col("__e").isNull() | ~F.col("actual_quantity").eqNullSafe(F.col("expected_quantity"))
    return x.filter(differs).select(
        *QUANTITY_KEYS,
        "actual_quantity",
        "expected_quantity",
        (F.col("actual_quantity") - F.col("expected_quantity")).cast("bigint").alias("difference"),
        _issue(F.col("__a"), F.col("__e")).alias("issue"),
    )


def _pct(diff: Column, expected: Column) -> Column:
    pct = (diff.cast("decimal(38,10)") * 100) / expected.cast("decimal(38,10)")
    return F.when(expected == 0, F.lit(None)).otherwise(F.round(pct, 2)).cast("decimal(10,2)")


CUSTOMER_TYPES = {"sample_only": "Sample Only", "converted_sample": "Converted Sample", "direct": "Direct"}


def reconcile_customer_numbers(actual: DataFrame, expected: DataFrame, skip_months: Sequence[str] = ()) -> DataFrame:
    """Per cohort month: distinct customers in total and by type on both sides, with difference and percentage."""

    def side(df: DataFrame, tag: str) -> DataFrame:
        d = df.select("customer_id", "customer_type", month_start("first_order_ts").alias("cohort_month"))
        if skip_months:
            d = d.filter(~F.col("cohort_month").isin(*[F.lit(m).cast("date") for m in skip_months]))
        return d.groupBy("cohort_month").agg(
            F.count_distinct("customer_id").alias(f"{tag}_customers"),
            *[
                F.count_distinct(F.when(F.col("customer_type") == t, F.col("customer_id"))).alias(f"{tag}_{k}")
                for k, t in CUSTOMER_TYPES.items()
            ],
        )

    x = side(actual, "actual").join(side(expected, "expected"), on="cohort_month", how="full_outer")
    cols = [f"{t}_{k}" for k in ["customers", *CUSTOMER_TYPES] for t in ("actual", "expected")]
    x = x.select("cohort_month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    diff = (F.col("actual_customers") - F.col("expected_customers")).cast("bigint")
    return x.select("*", diff.alias("diff_customers"), _pct(diff, F.col("expected_customers")).alias("pct_diff"))


def _per_order(class_quantities: DataFrame) -> DataFrame:
    return class_quantities.groupBy("order_id").agg(
        F.sum(F.when(F.col("line_class") == "Sample", F.col("quantity")).otherwise(0)).cast("bigint").alias("sample"),
        F.sum(F.when(F.col("line_class") == "Product", F.col("quantity")).otherwise(0)).cast("bigint").alias("product"),
    )


def reconcile_product_quantities(first_orders: DataFrame, actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Per first-order month: sample and product quantities of first orders present on both sides.

    ``first_orders`` has ``first_order_id, first_order_ts`` per customer;
    ``actual`` and ``expected`` hold quantities per order and line class.
    """
    a = _per_order(actual).select("order_id", F.col("sample").alias("a_s"), F.col("product").alias("a_p"))
    e = _per_order(expected).select("order_id", F.col("sample").alias("e_s"), F.col("product").alias("e_p"))
    firsts = first_orders.filter(F.col("first_order_id").isNotNull()).select(
        F.col("first_order_id").alias("order_id"), month_start("first_order_ts").alias("first_order_month")
    )
    x = firsts.join(a, on="order_id", how="inner").join(e, on="order_id", how="inner")
    g = x.groupBy("first_order_month").agg(
        F.sum("a_s").cast("bigint").alias("actual_sample"),
        F.sum("e_s").cast("bigint").alias("expected_sample"),
        F.sum("a_p").cast("bigint").alias("actual_product"),
        F.sum("e_p").cast("bigint").alias("expected_product"),
    )
    ds = (F.col("actual_sample") - F.col("expected_sample")).cast("bigint")
    dp = (F.col("actual_product") - F.col("expected_product")).cast("bigint")
    return g.select(
        "first_order_month",
        "actual_sample",
        "expected_sample",
        "actual_product",
        "expected_product",
        ds.alias("diff_sample"),
        dp.alias("diff_product"),
        _pct(ds, F.col("expected_sample")).alias("pct_sample"),
        _pct(dp, F.col("expected_product")).alias("pct_product"),
    )

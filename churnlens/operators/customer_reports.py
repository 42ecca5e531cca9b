"""Customer reports: spend ranking, segments, cohorts, recency.

The reports take the per-customer order totals of
:func:`churnlens.operators.features.customer_order_totals` (or a customer
profile) rather than raw orders, so orders are aggregated once, partially on
the map side, before any join. Rankings over all buyers never use a window
without a partition: cut-offs come from distributed order statistics and
top-k lists from Spark's per-partition top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.current import unique_customers
from churnlens.functions.labels import age_group, cadence_band, frequency_segment, month_label, month_start
from churnlens.functions.numeric import (
    MONEY_TOTAL,
    count_ratio,
    exact_quotient,
    money_ratio,
    percent,
    round_money,
)
from churnlens.functions.order_stats import nth_largest, strictly_below
from churnlens.operators.snapshots import customer_snapshots, month_ends


def buyers(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Customers (once per id) with at least one order, with their order totals."""
    return unique_customers(customers).join(totals, "customer_id", "inner")


def top_percent_customers(customers: DataFrame, totals: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Buyers whose percent rank by descending spend is at most ``fraction``.

    Percent rank is (rank - 1) / (N - 1) with tied buyers sharing the lowest
    rank and NULL spend ranking highest. A buyer qualifies exactly when its
    spend is at least the spend at descending position m + 1, where m is the
    largest count of strictly higher spenders the fraction allows, so the
    cut-off is one exact order statistic instead of a global window.
    """
    rows = buyers(customers, totals).select(
        "customer_id",
        "name",
        "total_spent",
        "total_orders",
        money_ratio(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
    ).persist()
    n = rows.count()
    if n == 0:
        return rows
    m = _allowed_higher(n, fraction)
    _, cutoff = nth_largest(rows, F.col("total_spent"), m + 1)
    if cutoff is None:
        keep = F.col("total_spent").isNull()
    else:
        keep = F.col("total_spent").isNull() | (F.col("total_spent") >= F.lit(cutoff).cast(MONEY_TOTAL))
    return rows.where(keep).orderBy(F.col("total_spent").desc_nulls_first(), "customer_id")


def _allowed_higher(n: int, fraction: float) -> int:
    """Largest m with m / (n - 1) <= fraction, in the floating arithmetic of a percent rank."""
    if n <= 1:
        return 0
    m = max(0, min(n - 1, int(fraction * (n - 1))))
    while m + 1 <= n - 1 and (m + 1) / (n - 1) <= fraction:
        m += 1
    while m > 0 and m / (n - 1) > fraction:
        m -= 1
    return m


def revenue_by_city(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Revenue, buyers, orders and per-buyer ratios per city as stored (NULL is a group)."""
    grouped = buyers(customers, totals).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spent").cast(MONEY_TOTAL).alias("revenue"),
        F.sum("valued_orders").alias("valued_orders"),
    )
    return grouped.select(
        "city",
        "total_customers",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_money(F.col("revenue")).alias("total_revenue"),
        money_ratio(F.col("revenue"), F.col("valued_orders")).alias("avg_order_value"),
        money_ratio(F.col("revenue"), F.col("total_customers")).alias("revenue_per_customer"),
        count_ratio(F.col("total_orders"), F.col("total_customers")).alias("orders_per_customer"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("city").asc_nulls_last())


def inactive_customers(profile: DataFrame, days: int = 90) -> DataFrame:
    """Customers idle for more than ``days`` at the profile's as-of date, non-buyers included."""
    idle = F.col("days_since_last_order")
    return (
        profile.where(F.col("last_order_date").isNotNull() & (idle > days))
        .select(
            "customer_id",
            "name",
            "city",
            "gender",
            "age",
            "last_order_date",
            idle.alias("days_inactive"),
            "total_orders",
            F.col("total_spent").alias("lifetime_value"),
        )
        .orderBy(F.col("days_inactive").desc(), "customer_id")
    )


def purchase_frequency_segments(orders: DataFrame) -> DataFrame:
    """Buyers by number of orders: One-time, Occasional (2-5), Regular (6-10), Loyal (10+).

    ``orders`` are current orders; ids are taken as stored and a NULL
    customer_id is one group.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    segments = per_customer.groupBy(frequency_segment(F.col("n")).alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").alias("orders"),
        F.min("n").alias("smallest"),
    )
    everyone = Window.partitionBy()
    return segments.select(
        "customer_segment",
        "customers",
        percent(F.col("customers"), F.sum("customers").over(everyone)).alias("percentage"),
        count_ratio(F.col("orders"), F.col("customers")).alias("avg_orders"),
        "smallest",
    ).orderBy("smallest").drop("smallest")


def customer_lifetime_value(profile: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-spending buyers with recency and an estimated monthly value.

    Monthly value is lifetime value / (days from first to last order) * 30,
    NULL for a zero span.
    """
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    monthly = exact_quotient(F.col("total_spent") * F.lit(30), span.cast("decimal(20,0)"))
    spend = F.when(F.col("valued_orders") > 0, F.col("total_spent"))
    return (
        profile.where(F.col("total_orders") > 0)
        .select(
            "customer_id",
            "name",
            "city",
            "gender",
            "age",
            "total_orders",
            round_money(spend).alias("lifetime_value"),
            round_money(F.col("avg_order_value_exact")).alias("avg_order_value"),
            "last_order_date",
            F.col("days_since_last_order"),
            round_money(F.when(F.col("valued_orders") > 0, monthly)).alias("estimated_monthly_value"),
        )
        .orderBy(F.col("lifetime_value").desc_nulls_first(), "customer_id")
        .limit(k)
    )


def customer_revenue_ranking(customers: DataFrame, totals: DataFrame, k: int = 25, tiles: int = 10) -> DataFrame:
    """Dense revenue rank and spend tile over all buyers; the first ``k`` of that order.

    The first k rows of the full order are taken with a per-partition top-k,
    and a dense rank over them equals the dense rank over everyone. The tile
    of position i follows from the buyer count N alone: with q, r = divmod(N,
    tiles) the first r tiles hold q + 1 buyers and the rest q.
    """
    rows = buyers(customers, totals).select(
        "customer_id", "name", "city", round_money(F.col("total_spent")).alias("total_spent"), "total_orders"
    ).persist()
    n = rows.count()
    top = rows.orderBy(F.col("total_spent").desc_nulls_first(), "customer_id").limit(k)
    order = Window.orderBy(F.col("total_spent").desc_nulls_first(), "customer_id")
    q, r = divmod(n, tiles)
    i = F.row_number().over(order)
    big = r * (q + 1)
    tile = F.when(i <= F.lit(big), F.floor((i - 1) / F.lit(q + 1)) + 1).otherwise(
        F.floor((i - 1 - F.lit(big)) / F.lit(max(q, 1))) + F.lit(r + 1)
    )
    return top.select(
        "customer_id",
        "name",
        "city",
        "total_spent",
        "total_orders",
        F.dense_rank().over(Window.orderBy(F.col("total_spent").desc_nulls_first())).cast("int").alias("revenue_rank"),
        tile.cast("int").alias("decile_group"),
    ).orderBy("revenue_rank", "customer_id")


def signup_cohort_activation(profile: DataFrame) -> DataFrame:
    """Per signup month: customers registered and the share who ever ordered."""
    cohort = month_start(F.col("signup_date"))
    grouped = profile.groupBy(cohort.alias("month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.col("total_orders") > 0).alias("active_customers"),
    )
    return grouped.select(
        month_label(F.col("month")).alias("cohort"),
        "cohort_size",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("activation_rate_pct"),
        "month",
    ).orderBy(F.col("month").desc_nulls_last()).drop("month")


def demographic_segments(profile: DataFrame) -> DataFrame:
    """Customers, revenue and order rates by gender and age band, non-buyers included."""
    valued = F.col("valued_orders") > 0
    grouped = profile.groupBy("gender", age_group(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(F.when(valued, F.col("total_spent"))).cast(MONEY_TOTAL).alias("revenue"),
        F.sum("valued_orders").alias("valued"),
        F.sum("total_orders").alias("orders"),
    )
    return grouped.select(
        "gender",
        "age_group",
        "customer_count",
        money_ratio(F.col("revenue"), F.col("valued")).alias("avg_order_value"),
        round_money(F.col("revenue")).alias("total_revenue"),
        count_ratio(F.col("orders"), F.col("customer_count")).alias("avg_orders_per_customer"),
    ).orderBy(F.col("gender").asc_nulls_last(), "age_group")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders in each later month.

    Orders are reduced to distinct (customer, month) pairs first, so the
    per-customer window that finds the cohort sees at most one row per month.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    ).withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    grid = with_cohort.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "active_customers",
    ).withColumn("retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))).orderBy(
        "cohort_month", "month_offset"
    )


def churn_rate_backtest(
    customers: DataFrame,
    shop_orders: DataFrame,
    start: dt.date = dt.date(2024, 1, 31),
    end: dt.date = dt.date(2025, 6, 30),
    horizon_days: int = 90,
) -> DataFrame:
    """Churn as it stood at each month end, from the orders known by then."""
    days = month_ends(start, end)
    per_day = customer_snapshots(customers, shop_orders, days).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).alias("buyers"),
        F.count_if(F.col("days_since_last_order") > horizon_days).alias("churned"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("customers", "buyers", "churned")]
    every = shop_orders.sparkSession.createDataFrame([(d,) for d in days], "as_of date").join(per_day, "as_of", "left")
    return every.select("as_of", *counts).withColumn("churn_rate_pct", percent(F.col("churned"), F.col("customers"))).orderBy("as_of")


def rfm_scores(totals: DataFrame, as_of: dt.date, groups: int = 5) -> DataFrame:
    """Every buyer's recency, frequency and spend, each scored from 1 to ``groups`` by the share of buyers that do worse.

    ``totals`` has a row per buyer and should be a written table.
    """
    rows = totals.select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.coalesce("total_spent", F.lit(0)).cast(MONEY_TOTAL).alias("monetary"),
    )
    worse = strictly_below(rows, {"recency": -F.col("recency_days"), "often": F.col("frequency"), "spend": F.col("monetary")})
    buyers = totals.count()
    scores = [F.expr(f"int({groups} * {c} div {max(1, buyers)} + 1)").alias(name) for c, name in (("recency", "recency_score"), ("often", "frequency_score"), ("spend", "monetary_score"))]
    return worse.select(*rows.columns, *scores)


def purchase_cadence(totals: DataFrame) -> DataFrame:
    """How often buyers reorder: buyers per band of mean days between orders.

    A buyer's mean gap is (last - first order date) / (orders - 1), which
    needs only the per-customer totals, not a per-customer window over all
    orders. Shows how the churn horizon compares with usual reorder gaps.
    """
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    gap = F.when(F.col("total_orders") > 1, span / (F.col("total_orders") - F.lit(1)))
    grouped = totals.groupBy(cadence_band(F.col("total_orders"), span).alias("cadence_band")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.avg(gap.cast("double")).alias("avg_gap_days"),
        F.min(F.coalesce(gap, F.lit(-1.0))).alias("_first"),
    )
    return grouped.orderBy("_first").drop("_first")


def town_key(city):
    """City folded for grouping: runs of white space collapsed, trimmed, compared
    without case or accents (composed and decomposed accents alike)."""
    return F.collate(F.trim(F.regexp_replace(city, r"\s+", " ")), "UNICODE_CI_AI")


def revenue_by_town(profile: DataFrame) -> DataFrame:
    """Customers, buyers, orders and revenue per town, folding city spellings.

    'Zürich', ' zurich ' and a decomposed 'Zu\u0308rich' are one town. The
    town is named by its most common stored spelling (the smallest on a
    tie) with white space tidied, and ``spellings`` counts the stored
    variants folded into it. Customers without a city form one NULL town.
    """
    per_spelling = profile.groupBy(town_key(F.col("city")).alias("k"), F.col("city")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_orders") > 0).alias("buyers"),
        F.sum("total_orders").alias("orders"),
        F.sum(F.when(F.col("valued_orders") > 0, F.col("total_spent"))).cast(MONEY_TOTAL).alias("revenue"),
    )
    grouped = per_spelling.groupBy("k").agg(
        F.count("city").alias("spellings"),
        F.sum("customers").alias("customers"),
        F.sum("buyers").alias("buyers"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.min(F.struct((F.lit(0) - F.col("customers")).alias("rank"), F.col("city").alias("city"))).alias("_name"),
    )
    return grouped.select(
        F.trim(F.regexp_replace(F.col("_name.city"), r"\s+", " ")).alias("town"),
        "spellings",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("buyers").cast("bigint").alias("buyers"),
        "total_orders",
        "total_revenue",
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("town").asc_nulls_last())

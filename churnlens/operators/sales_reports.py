"""Sales reports: months, products, categories, payment methods and the feed itself.

Order lines join the product catalog, which grows only with the catalog and
is broadcast after a row-count check; the best-selling product, which can
hold a large share of all lines, then never concentrates in one shuffle
partition. Aggregations are partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.labels import canonical_payment_method, delay_band, month_label, month_start
from churnlens.functions.numeric import (
    LINE_TOTAL,
    MONEY_TOTAL,
    count_ratio,
    exact_quotient,
    money_percent,
    money_ratio,
    percent,
    round_money,
)
from churnlens.functions.order_stats import broadcast_if_small


def line_value(quantity="quantity", price="price"):
    """quantity * price of an order line; NULL if either is NULL."""
    return F.col(quantity) * F.col(price)


def lines_with_products(lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Order lines joined to the catalog on product_id; the catalog is broadcast when small."""
    catalog = products.select("product_id", "product_name", "category", "price")
    return lines.join(broadcast_if_small(catalog), "product_id", how)


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Monthly revenue, orders, average order value and growth over the previous month with orders.

    The lag runs over one row per month, so the global window is small.
    """
    monthly = orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.sum("order_value").cast(MONEY_TOTAL).alias("monthly_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    previous = F.lag("monthly_revenue").over(Window.orderBy("month"))
    growth = exact_quotient(
        (F.col("monthly_revenue") - previous).cast("decimal(22,2)") * F.lit(100),
        previous.cast("decimal(22,2)"),
    )
    return monthly.select(
        month_label(F.col("month")).alias("month_label"),
        "monthly_revenue",
        "total_orders",
        money_ratio(F.col("monthly_revenue"), F.col("total_orders")).alias("avg_order_value"),
        round_money(growth).alias("mom_growth_pct"),
        "month",
    ).orderBy("month").drop("month")


def top_products(lines: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best sellers by line revenue, grouped by (name, category, price) as stored."""
    grouped = lines_with_products(lines, products).groupBy("product_name", "category", "price").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(line_value()).cast(LINE_TOTAL).alias("product_revenue"),
        F.countDistinct("order_id").alias("number_of_orders"),
        F.count("quantity").alias("quantity_lines"),
    )
    return (
        grouped.select(
            "product_name",
            "category",
            F.col("price").alias("unit_price"),
            F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
            "product_revenue",
            "number_of_orders",
            count_ratio(F.col("total_units_sold"), F.col("quantity_lines")).alias("avg_quantity_per_order"),
        )
        .orderBy(
            F.col("product_revenue").desc_nulls_first(),
            F.col("product_name").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
            F.col("unit_price").asc_nulls_last(),
        )
        .limit(k)
    )


def category_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, sold-product count and average prices per category as stored."""
    grouped = lines_with_products(lines, products).groupBy("category").agg(
        F.countDistinct("product_id").alias("products_in_category"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).cast(LINE_TOTAL).alias("revenue"),
        F.sum("price").cast("decimal(22,2)").alias("price_total"),
        F.count("price").alias("priced_lines"),
    )
    return grouped.select(
        "category",
        "products_in_category",
        F.col("units").cast("bigint").alias("total_units_sold"),
        round_money(F.col("revenue"), LINE_TOTAL).alias("category_revenue"),
        round_money(exact_quotient(F.col("price_total"), F.col("priced_lines").cast("decimal(20,0)"))).alias(
            "avg_product_price"
        ),
        round_money(exact_quotient(F.col("revenue"), F.col("units").cast("decimal(20,0)"))).alias(
            "avg_revenue_per_unit"
        ),
    ).orderBy(F.col("category_revenue").desc_nulls_first(), F.col("category").asc_nulls_last())


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per payment method as stored, with shares of all orders and revenue.

    Shares use a window over the few per-method rows, not over orders.
    """
    grouped = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_value").cast(MONEY_TOTAL).alias("revenue"),
        F.count("order_value").alias("valued_orders"),
    )
    everyone = Window.partitionBy()
    all_revenue = F.sum("revenue").over(everyone)
    return grouped.select(
        "payment_method",
        "total_orders",
        round_money(F.col("revenue")).alias("total_revenue"),
        money_ratio(F.col("revenue"), F.col("valued_orders")).alias("avg_order_value"),
        percent(F.col("total_orders"), F.sum("total_orders").over(everyone)).alias("pct_of_orders"),
        money_percent(F.col("revenue"), all_revenue).alias("pct_of_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("payment_method").asc_nulls_last())


def category_revenue_by_month(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units and orders per (order month, category as stored)."""
    dated = lines.join(orders.select("order_id", "order_date"), "order_id", "inner")
    grouped = lines_with_products(dated, products).groupBy(
        month_start(F.col("order_date")).alias("month"), "category"
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_value()).cast(LINE_TOTAL).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )
    return grouped.orderBy("month", F.col("category").asc_nulls_last())


def order_revenue_reconciliation(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each current order's recorded value beside the list-price value of its lines.

    Lines are aggregated per order before the join, so the join is one row
    per order on both sides.
    """
    per_order = lines_with_products(lines, products, "left").groupBy("order_id").agg(
        F.sum(line_value()).cast(LINE_TOTAL).alias("line_value"),
        F.countDistinct("order_item_id").alias("line_count"),
    )
    return orders.select("order_id", "order_value").join(per_order, "order_id", "left").select(
        "order_id",
        "order_value",
        "line_value",
        F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count"),
        (F.col("order_value").cast(LINE_TOTAL) - F.col("line_value")).cast("decimal(23,2)").alias("difference"),
    )


def late_arrival_report(shop_orders: DataFrame) -> DataFrame:
    """How late the feed delivers rows, per delay band, over every delivered row.

    The delay is the whole days from the start of the order day to the
    arrival, rounded down, which equals the day difference of the two dates.
    """
    delay = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    grouped = shop_orders.select("order_id", delay.alias("delay_days")).groupBy(
        delay_band(F.col("delay_days")).alias("delay_band")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.min("delay_days").alias("smallest"),
    )
    return grouped.select(
        "delay_band",
        "rows",
        "orders",
        percent(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("pct_of_rows"),
        "max_delay_days",
        "smallest",
    ).orderBy("smallest").drop("smallest")


def canonical_payment_mix(orders: DataFrame) -> DataFrame:
    """Orders and revenue per canonical payment method, folding stored spellings.

    'upi', ' Card' and 'Net Banking' count as UPI, Card and NetBanking;
    NULL or blank is 'Unknown' and any other value 'Other'. ``spellings``
    counts the distinct stored values folded into each method.
    """
    grouped = orders.groupBy(canonical_payment_method(F.col("payment_method")).alias("payment_method")).agg(
        F.countDistinct(F.col("payment_method")).alias("spellings"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_value").cast(MONEY_TOTAL).alias("revenue"),
    )
    everyone = Window.partitionBy()
    return grouped.select(
        "payment_method",
        "spellings",
        "total_orders",
        round_money(F.col("revenue")).alias("total_revenue"),
        percent(F.col("total_orders"), F.sum("total_orders").over(everyone)).alias("pct_of_orders"),
        money_percent(F.col("revenue"), F.sum("revenue").over(everyone)).alias("pct_of_revenue"),
    ).orderBy(F.col("total_orders").desc(), "payment_method")

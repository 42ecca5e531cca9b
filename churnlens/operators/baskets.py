"""What customers buy: their preferences, and products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.current import unique_customers, unique_lines
from churnlens.functions.order_stats import broadcast_if_small


def preference_features(customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Season and product preferences of every customer, from current orders and their lines.

    The favourite category is the one in most of the customer's orders; of
    equals, the one ordered last, then the first by name. All counts are
    aggregated in steps, so that a customer with very many orders is summed
    in many tasks first.
    """
    placed = orders.where("customer_id is not null").select("order_id", "customer_id", "order_date")
    quarters = [F.avg((F.quarter("order_date") == q).cast("double")).alias(f"q{q}_share") for q in range(1, 5)]
    seasons = placed.groupBy("customer_id").agg(*quarters)

    catalog = products.select("product_id", F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")).alias("category"))
    bought = unique_lines(order_lines).select("order_id", "product_id").join(broadcast_if_small(catalog), "product_id").join(placed, "order_id")
    # One row per product of an order; everything below counts these.
    bought = bought.groupBy("customer_id", "order_id", "order_date", "category", "product_id").agg(F.lit(1).alias("one")).drop("one")
    per_category = bought.groupBy("customer_id", "order_id", "order_date", "category").agg(F.lit(1).alias("one")).groupBy("customer_id", "category")
    per_category = per_category.agg(F.count("*").alias("orders"), F.max("order_date").alias("latest"))
    rank = F.struct((-F.col("orders")).alias("fewer"), F.datediff(F.lit("1970-01-01"), "latest").alias("earlier"), "category")
    favourite = per_category.groupBy("customer_id").agg(F.count("*").alias("distinct_categories"), F.min(rank).alias("top"))
    products_of = bought.groupBy("customer_id", "product_id").agg(F.lit(1).alias("one")).groupBy("customer_id").agg(F.count("*").alias("distinct_products"))
    orders_of = bought.groupBy("customer_id", "order_id").agg(F.lit(1).alias("one")).groupBy("customer_id").agg(F.count("*").alias("known_orders"))

    rows = unique_customers(customers).select("customer_id").distinct()
    for part in (seasons, products_of, favourite, orders_of):
        rows = rows.join(part, "customer_id", "left")
    return rows.select(
        "customer_id",
        *(f"q{q}_share" for q in range(1, 5)),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
        F.coalesce("distinct_categories", F.lit(0)).alias("distinct_categories"),
        F.col("top.category").alias("top_category"),
        (-F.col("top.fewer") / F.col("known_orders")).alias("top_category_share"),
    )


def bought_together(order_lines: DataFrame, products: DataFrame, share_size: int = 1000) -> DataFrame:
    """Every pair of known products that occur in one order, with confidence and lift.

    The pairs of a very large order are made by several tasks: each takes
    ``share_size`` of its products and meets them with all others.
    """
    known = broadcast_if_small(products.select("product_id").distinct())
    items = order_lines.select("order_id", "product_id").distinct().join(known, "product_id")
    sizes = items.groupBy("order_id").agg(F.count("*").alias("products"))
    baskets = sizes.count()
    several = sizes.where("products > 1").select("order_id", F.ceil(F.col("products") / share_size).alias("shares"))
    shared = items.join(several, "order_id")
    a = shared.select("order_id", F.col("product_id").alias("product_a"), F.expr("pmod(xxhash64(product_id), shares)").alias("share"))
    b = shared.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"))
    pairs = a.join(b, ["order_id", "share"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    alone = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = pairs.join(broadcast_if_small(alone.toDF("product_a", "orders_a")), "product_a").join(broadcast_if_small(alone.toDF("product_b", "orders_b")), "product_b")
    together = F.col("orders_together")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        (together / F.col("orders_a")).alias("confidence_a_to_b"),
        (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together * F.lit(baskets) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )

"""Seeded synthetic shop data, generated in parallel.

Every random draw is a hash of (seed, purpose, row key) mapped to [0, 1),
so a row's values depend only on its key: the data is the same whatever the
number of partitions or executors, and any slice can be regenerated alone.
Tables are generated with ``spark.range`` and column expressions; no row
passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Demo value lists (invented for this generator).
FIRST_NAMES_MALE = ["Arun", "Bilal", "Caleb", "Dev", "Emil", "Farid", "Goran", "Hugo", "Ivan", "Jonas", "Kiran", "Lev", "Milo"]
FIRST_NAMES_FEMALE = ["Asha", "Bea", "Chloe", "Dina", "Elif", "Freya", "Greta", "Hana", "Ines", "Jana", "Kaya", "Lina", "Mira"]
FIRST_NAMES_OTHER = ["Sam"]
SURNAMES = ["Adler", "Brandt", "Costa", "Dahl", "Eriksen", "Fischer", "Gomez", "Haas", "Ito", "Jensen"]
CITIES = ["Northbay", "Eastfield", "Southport", "Westmoor", "Lakeside", "Hillcrest", "Riverton", "Oakridge"]
CATEGORIES = ["Electronics", "Accessories", "Stationery", "Home"]
PAYMENT_METHODS = ["UPI", "Card", "NetBanking", "COD"]
# Probability of each gender: Male, Female, Other.
GENDER_WEIGHTS = (0.48, 0.4992, 0.0208)


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A uniform value in [0, 1) from a hash of (seed, purpose, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return (F.abs(h % F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def pick(values: list[str], u: Column) -> Column:
    """The element of ``values`` at position floor(u * len)."""
    idx = F.least(F.floor(u * F.lit(len(values))), F.lit(len(values) - 1)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def between(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high] from a uniform value."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date) -> DataFrame:
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    k = F.col("customer_id")
    g = uniform(seed, "gender", k)
    gender = (
        F.when(g < GENDER_WEIGHTS[0], "Male").when(g < GENDER_WEIGHTS[0] + GENDER_WEIGHTS[1], "Female").otherwise("Other")
    )
    first = uniform(seed, "first", k)
    return ids.withColumn("gender", gender).select(
        k.alias("customer_id"),
        F.concat(
            F.when(F.col("gender") == "Male", pick(FIRST_NAMES_MALE, first))
            .when(F.col("gender") == "Female", pick(FIRST_NAMES_FEMALE, first))
            .otherwise(pick(FIRST_NAMES_OTHER, first)),
            F.lit(" "),
            pick(SURNAMES, uniform(seed, "surname", k)),
        ).alias("name"),
        "gender",
        between(uniform(seed, "age", k), 18, 65).alias("age"),
        pick(CITIES, uniform(seed, "city", k)).alias("city"),
        F.date_sub(F.lit(as_of), between(uniform(seed, "signup", k), 0, 729)).alias("signup_date"),
    )


def generate_products(spark: SparkSession, n: int, seed: int) -> DataFrame:
    k = F.col("product_id")
    base = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    category = pick(CATEGORIES, (k - 1) % F.lit(len(CATEGORIES)) / F.lit(float(len(CATEGORIES))))
    price = F.round(F.lit(99.0) + uniform(seed, "price", k) * F.lit(79_900.0), 2).cast("decimal(10,2)")
    return base.select(
        k.alias("product_id"),
        F.concat(category, F.lit(" item "), k.cast("string")).alias("product_name"),
        category.alias("category"),
        price.alias("price"),
    )


def generate_orders(spark: SparkSession, n: int, n_customers: int, seed: int, as_of: dt.date) -> DataFrame:
    k = F.col("order_id")
    base = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    arrival = F.make_dt_interval(F.lit(0), between(uniform(seed, "arrival", k), 0, 23), F.lit(0), F.lit(0))
    orders = base.select(
        k.alias("order_id"),
        (F.floor(uniform(seed, "buyer", k) * F.lit(n_customers)) + 1).cast("bigint").alias("customer_id"),
        F.date_sub(F.lit(as_of), between(uniform(seed, "day", k), 0, 364)).alias("order_date"),
        pick(PAYMENT_METHODS, uniform(seed, "pay", k)).alias("payment_method"),
        F.round(F.lit(500.0) + uniform(seed, "value", k) * F.lit(20_000.0), 2).cast("decimal(10,2)").alias("order_value"),
        arrival.alias("_arrival"),
    )
    return orders.withColumn("ingested_at", F.col("order_date").cast("timestamp_ntz") + F.col("_arrival")).drop("_arrival")


def generate_order_items(orders: DataFrame, n_products: int, seed: int) -> DataFrame:
    """One or two lines per order with distinct products and quantities 1-3."""
    o = F.col("order_id")
    lines = orders.select(
        "order_id",
        F.explode(F.sequence(F.lit(1), between(uniform(seed, "lines", o), 1, 2))).alias("line"),
        (F.floor(uniform(seed, "product", o) * F.lit(n_products))).cast("bigint").alias("first"),
        (F.floor(uniform(seed, "offset", o) * F.lit(max(n_products - 1, 1))) + 1).cast("bigint").alias("offset"),
    )
    product = F.when(F.col("line") == 1, F.col("first")).otherwise((F.col("first") + F.col("offset")) % F.lit(n_products)) + 1
    item = F.col("order_id") * F.lit(10) + F.col("line")
    return lines.select(
        item.alias("order_item_id"),
        "order_id",
        product.alias("product_id"),
        between(uniform(seed, "qty", item), 1, 3).alias("quantity"),
    )


def generate_activity(customers: DataFrame, seed: int, as_of: dt.date) -> DataFrame:
    k = F.col("customer_id")
    return customers.select(
        k.alias("activity_id"),
        k.alias("customer_id"),
        F.date_sub(F.lit(as_of), between(uniform(seed, "login", k), 0, 119)).alias("last_login"),
        between(uniform(seed, "tickets", k), 0, 5).alias("support_tickets"),
    )


def generate_dataset(
    spark: SparkSession,
    n_customers: int,
    seed: int = 42,
    as_of: dt.date | None = None,
    n_products: int = 40,
    orders_per_customer: int = 8,
) -> dict[str, DataFrame]:
    """customers, products, orders, order items and activity at the given size."""
    as_of = as_of or dt.date.today()
    customers = generate_customers(spark, n_customers, seed, as_of)
    orders = generate_orders(spark, n_customers * orders_per_customer, n_customers, seed, as_of)
    return {
        "customers": customers,
        "products": generate_products(spark, n_products, seed),
        "shop_orders": orders,
        "order_lines": generate_order_items(orders, n_products, seed),
        "customer_activity": generate_activity(customers, seed, as_of),
    }

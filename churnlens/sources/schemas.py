"""Declared schemas, keys and relationships of the shop tables.

Keys are 64-bit, money is decimal(10,2), probabilities and metrics are
decimal(5,4) and audit timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
PROBABILITY = DecimalType(5, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("city", StringType()),
    ("signup_date", DateType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("payment_method", StringType()),
    ("order_value", MONEY),
    ("ingested_at", TimestampNTZType()),
)

ORDER_LINES = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)

CUSTOMER_ACTIVITY = _schema(
    ("activity_id", LongType()),
    ("customer_id", LongType()),
    ("last_login", DateType()),
    ("support_tickets", IntegerType()),
)

CHURN_PREDICTIONS = _schema(
    ("customer_id", LongType()),
    ("churn_prediction", IntegerType()),
    ("churn_probability", PROBABILITY),
    ("prediction_date", TimestampNTZType()),
)

MODEL_RUNS = _schema(
    ("model_id", LongType()),
    ("model_name", StringType()),
    ("accuracy", PROBABILITY),
    ("precision_score", PROBABILITY),
    ("recall_score", PROBABILITY),
    ("f1_score", PROBABILITY),
    ("training_samples", IntegerType()),
    ("test_samples", IntegerType()),
    ("training_date", TimestampNTZType()),
    ("notes", StringType()),
)

CUSTOMER_FEATURES = _schema(
    ("customer_id", LongType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("city", StringType()),
    ("total_orders", LongType()),
    ("total_spent", DecimalType(20, 2)),
    ("avg_order_value", DoubleType()),
    ("last_order_date", DateType()),
    ("days_since_last_order", IntegerType()),
    ("churn", IntegerType()),
)

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "customer_activity": CUSTOMER_ACTIVITY,
    "churn_predictions": CHURN_PREDICTIONS,
    "model_runs": MODEL_RUNS,
    "customer_ml_features": CUSTOMER_FEATURES,
}

# The five base tables of the shop, parents first.
BASE_TABLES = ("customers", "products", "shop_orders", "order_lines", "customer_activity")

# Primary and unique keys: (table, key column).
KEYS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("order_lines", "order_item_id"),
    ("customer_activity", "activity_id"),
    ("customer_activity", "customer_id"),
    ("churn_predictions", "customer_id"),
)

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("customer_activity", "customer_id", "customers", "customer_id"),
    ("churn_predictions", "customer_id", "customers", "customer_id"),
)

"""Loading shop tables under their declared schemas.

A table location is a folder that holds one Parquet file or folder per
table, named ``<table>.parquet``. Curated tables written by this package use
the same layout, so every job can read either raw extracts or curated output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.commits import current_path
from churnlens.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared column names and types.

    The declared schema is given to the reader, so no schema inference runs
    and column pruning and filter pushdown reach the Parquet scan.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(current_path(spark, table_path(location, name)))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class ShopTables:
    """Lazy accessor for the shop tables under one location.

    Each attribute is a DataFrame over the table as stored; nothing is read
    until an action runs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.location, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def customer_activity(self) -> DataFrame:
        return self.table("customer_activity")

    @cached_property
    def churn_predictions(self) -> DataFrame:
        return self.table("churn_predictions")

    @cached_property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

"""Keeping the current-orders table and the feature table up to date.

Both build on :mod:`churnlens.streaming.orders`, which stores only what each
batch of new and corrected rows changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.features import customer_features, customer_profile
from churnlens.session import fresh_work_path, materialize, remove_own_path
from churnlens.sources.tables import table_path
from churnlens.streaming.orders import OrderFeedState

MARKS_SCHEMA = "run_id string, high_water_mark timestamp_ntz, rows_applied bigint, finished_at timestamp_ntz"


def merge_order_batch(state: OrderFeedState, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the current-orders table; report each order's change.

    Returns every current order with ``change``: 'inserted' when its id was
    not stored before, 'updated' when the batch holds a row for it (even one
    that repeats the stored row), else 'unchanged'.
    """
    batch_ids = batch.select("order_id").distinct().withColumn("_in_batch", F.lit(True))
    changes = state.apply(batch)
    inserted = changes.where(F.col("old_order_id").isNull()).select("order_id").withColumn("_new", F.lit(True))
    change = (
        F.when(F.col("_new").isNotNull(), "inserted").when(F.col("_in_batch").isNotNull(), "updated").otherwise("unchanged")
    )
    return (
        state.current_orders()
        .join(inserted, "order_id", "left")
        .join(batch_ids, "order_id", "left")
        .withColumn("change", change)
        .drop("_new", "_in_batch")
    )


class FeatureRefresher:
    """Incremental maintenance of the churn feature table from the order feed.

    Each run takes the feed rows that arrived after the recorded high-water
    mark, applies them to the per-customer order state, records the new mark
    and rewrites the feature table. The result equals a full rebuild over all
    rows up to the mark: corrections replace earlier versions and repeated
    deliveries count once. The feed must deliver rows in ``ingested_at``
    order, as the order feed does.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = OrderFeedState(spark, f"{self.root}/state")
        self.marks_path = f"{self.root}/marks"
        self.features_path = table_path(self.root, "customer_ml_features")

    def high_water_mark(self) -> dt.datetime | None:
        if not self.state.exists():
            return None
        try:
            marks = self.spark.read.schema(MARKS_SCHEMA).parquet(self.marks_path)
        except Exception:
            return None
        return marks.agg(F.max("high_water_mark")).first()[0]

    def run(self, customers: DataFrame, feed: DataFrame, as_of: dt.date) -> DataFrame:
        mark = self.high_water_mark()
        new = feed if mark is None else feed.where(F.col("ingested_at") > F.lit(mark))
        arrived = fresh_work_path(self.spark, "arrived")
        new = materialize(new, arrived)
        stats = new.agg(F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("mark")).first()
        if stats["n"]:
            self.state.apply(new)
            row = [(f"{stats['mark']}", stats["mark"], int(stats["n"]), dt.datetime.now())]
            self.spark.createDataFrame(row, MARKS_SCHEMA).write.mode("append").parquet(self.marks_path)
        remove_own_path(self.spark, arrived)
        totals = self.state.customer_totals().select(
            "customer_id",
            F.col("order_count").alias("total_orders"),
            F.col("total_value").alias("total_spent"),
            "valued_orders",
            "first_order_date",
            "last_order_date",
        )
        features = customer_features(customer_profile(customers, totals, as_of))
        return materialize(features, self.features_path)

"""Streaming jobs over the order feed landing folder.

Each job processes the feed files that arrived since its last run (the
available-now trigger), keeps its progress in a checkpoint under ``root``
and returns the table it maintains. Run on a schedule, or in a loop, they
keep the tables current between batch runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.current import unique_customers
from churnlens.operators import modeling
from churnlens.operators.logistic import LogisticModel
from churnlens.functions.numeric import exact_mean_double
from churnlens.plans.context import DEFAULT_AS_OF
from churnlens.streaming.orders import OrderFeedState, Rescore, run_order_stream


def stream_ingest_orders(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain the current orders from the feed; returns them."""
    state = OrderFeedState(spark, f"{root}/state")
    run_order_stream(spark, landing, f"{root}/checkpoint", state, files_per_batch)
    return state.current_orders()


def streaming_daily_revenue(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain daily orders, revenue and distinct buyers from the feed; returns the daily table."""
    state = OrderFeedState(spark, f"{root}/state")
    run_order_stream(spark, landing, f"{root}/checkpoint", state, files_per_batch)
    return state.daily_revenue()


def stream_customer_order_state(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain per-customer order totals and dates from the feed; returns the state table."""
    state = OrderFeedState(spark, f"{root}/state")
    run_order_stream(spark, landing, f"{root}/checkpoint", state, files_per_batch)
    return state.customer_totals().drop("valued_orders")


def score_customers_from_state(
    model: LogisticModel, customers: DataFrame, totals: DataFrame, as_of: dt.date
) -> DataFrame:
    """Churn scores of the customers in ``totals`` from their current order state."""
    as_of_col = F.lit(as_of).cast("date")
    profile = (
        unique_customers(customers)
        .join(totals, "customer_id", "inner")
        .select(
            "customer_id",
            "age",
            "gender",
            "city",
            F.col("order_count").alias("total_orders"),
            F.coalesce(F.col("total_value"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
            F.coalesce(exact_mean_double(F.col("total_value"), F.col("valued_orders")), F.lit(0.0)).alias("avg_order_value"),
            "last_order_date",
            F.datediff(as_of_col, F.col("last_order_date")).alias("days_since_last_order"),
        )
    )
    scored = modeling.score(model, profile, keep=("customer_id", "last_order_date"))
    return scored.select(
        "customer_id",
        F.col("prediction").cast("int").alias("churn_prediction"),
        F.col("score").alias("churn_probability"),
        "last_order_date",
    )


def realtime_churn_scoring(
    spark: SparkSession,
    landing: str,
    root: str,
    customers: DataFrame,
    model_path: str,
    as_of: dt.date = DEFAULT_AS_OF,
    files_per_batch: int = 1,
) -> DataFrame:
    """Re-score customers as their orders arrive, with a stored churn model.

    With each micro-batch the customers whose orders changed are scored from
    their new order totals and demographics. Scores are stored in one step
    with the orders, so a stop never leaves a customer with an old score.
    Customers without any order keep no streaming score; the batch scores
    cover them. Returns the score table.
    """
    model = LogisticModel.load(spark, model_path)
    state = OrderFeedState(spark, f"{root}/state")

    def rescore(batch_id: int) -> Rescore:
        def scored(touched: DataFrame, totals: DataFrame) -> DataFrame:
            # A customer who lost all orders gets a row without a score, which ends the earlier one.
            fresh = touched.join(score_customers_from_state(model, customers, totals, as_of), "customer_id", "left")
            return fresh.withColumn("scored_batch", F.lit(batch_id).cast("bigint"))

        return scored

    run_order_stream(spark, landing, f"{root}/checkpoint", state, files_per_batch, rescore)
    return state.scores()

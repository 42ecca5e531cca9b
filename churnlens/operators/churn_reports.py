"""Reports over churn scores: summaries, risk tiers, revenue at risk, priorities.

All take the current scores (one row per customer, see
:func:`churnlens.functions.current.current_predictions`) and the customer
profile, so every join is one row per customer on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.current import unique_customers
from churnlens.functions.labels import campaign_priority, prediction_label, risk_level, ticket_band
from churnlens.functions.numeric import (
    LINE_TOTAL,
    MONEY_TOTAL,
    money_percent,
    money_ratio,
    percent,
    round_money,
)

PREDICTION_COLUMNS = ("customer_id", "churn_prediction", "churn_probability", "prediction_date")


def scored_profile(profile: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Customer profile joined to current scores on customer_id."""
    return profile.join(scores.select(*PREDICTION_COLUMNS), "customer_id", how)


def prediction_summary(scores: DataFrame) -> DataFrame:
    """Count and share of customers per predicted class."""
    grouped = scores.groupBy("churn_prediction").agg(F.count(F.lit(1)).alias("customer_count"))
    return grouped.select(
        "churn_prediction",
        prediction_label(F.col("churn_prediction")).alias("prediction_label"),
        "customer_count",
        percent(F.col("customer_count"), F.sum("customer_count").over(Window.partitionBy())).alias("percentage"),
    ).orderBy("churn_prediction")


def high_risk_customers(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Predicted churners with spend, recency and probability, tiered by risk."""
    return (
        scored_profile(profile, scores)
        .where(F.col("churn_prediction") == 1)
        .select(
            "customer_id",
            "name",
            "city",
            "gender",
            "age",
            "total_orders",
            round_money(F.col("total_spent")).alias("total_spent"),
            F.coalesce(round_money(F.col("avg_order_value_exact")), F.lit(0).cast("decimal(3,2)")).alias("avg_order_value"),
            "days_since_last_order",
            "churn_probability",
            "prediction_date",
            risk_level(F.col("churn_probability")).alias("risk_level"),
        )
        .orderBy(F.col("churn_probability").desc_nulls_first(), F.col("total_spent").desc(), "customer_id")
    )


def churn_risk_by_city(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Predicted churn rate per city and the mean spend of its predicted churners."""
    churner = F.col("churn_prediction") == 1
    grouped = scored_profile(profile, scores).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(churner).alias("churned_customers"),
        F.sum(F.when(churner, F.col("total_spent"))).cast(MONEY_TOTAL).alias("at_risk"),
    )
    return grouped.select(
        "city",
        "total_customers",
        "churned_customers",
        percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
        money_ratio(F.col("at_risk"), F.col("churned_customers")).alias("avg_value_at_risk"),
    ).orderBy(F.col("churn_rate_pct").desc_nulls_first(), F.col("city").asc_nulls_last())


def prediction_vs_actual(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Cross-count of the churn label and the predicted class over scored customers."""
    grouped = scored_profile(profile, scores).groupBy(
        F.col("churn").alias("actual_churn"), F.col("churn_prediction").alias("predicted_churn")
    ).agg(F.count(F.lit(1)).alias("customer_count"))
    return grouped.withColumn(
        "percentage", percent(F.col("customer_count"), F.sum("customer_count").over(Window.partitionBy()))
    ).orderBy("actual_churn", "predicted_churn")


def revenue_at_risk(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Total revenue, revenue of predicted churners and the share of scored revenue at risk.

    One aggregation over the profile left-joined to scores gives all three
    figures; ``stack`` turns them into rows.
    """
    scored = F.col("churn_prediction").isNotNull()
    churner = F.col("churn_prediction") == 1
    totals = scored_profile(profile, scores, "left").agg(
        F.sum("total_spent").cast(LINE_TOTAL).alias("total"),
        F.sum(F.when(churner, F.col("total_spent"))).cast(LINE_TOTAL).alias("churning"),
        F.sum(F.when(scored, F.col("total_spent"))).cast(LINE_TOTAL).alias("scored"),
    )
    share = money_percent(F.coalesce(F.col("churning"), F.lit(0)), F.col("scored"), LINE_TOTAL)
    figures = totals.select(
        round_money(F.col("total"), LINE_TOTAL).alias("a"),
        round_money(F.col("churning"), LINE_TOTAL).alias("b"),
        share.alias("c"),
    )
    return figures.selectExpr(
        "stack(3, 'Total Revenue', a, 'Revenue from Churning Customers', b, 'Percentage at Risk', c)"
        " as (metric, amount)"
    )


def retention_priority_list(profile: DataFrame, scores: DataFrame, k: int = 50, tiers=None) -> DataFrame:
    """The ``k`` highest-spending predicted churners with a campaign priority."""
    spend, probability = F.col("total_spent"), F.col("churn_probability")
    priority = campaign_priority(spend, probability) if tiers is None else campaign_priority(spend, probability, tiers)
    return (
        scored_profile(profile, scores)
        .where(F.col("churn_prediction") == 1)
        .select(
            "customer_id",
            "name",
            "city",
            "gender",
            round_money(spend).alias("lifetime_value"),
            "total_orders",
            "days_since_last_order",
            round_money(probability * F.lit(100), "decimal(6,2)").alias("churn_risk_pct"),
            priority.alias("campaign_priority"),
            spend.alias("_spend"),
            probability.alias("_p"),
        )
        .orderBy(F.col("_spend").desc_nulls_first(), F.col("_p").desc_nulls_first(), "customer_id")
        .limit(k)
        .drop("_spend", "_p")
    )


def predicted_churners(scores: DataFrame) -> DataFrame:
    """Current score rows of class 1, values as stored."""
    return scores.where(F.col("churn_prediction") == 1).select(*PREDICTION_COLUMNS)


def churner_total_spend(profile: DataFrame, scores: DataFrame) -> DataFrame:
    """Unrounded total spend of customers currently predicted to churn; NULL if none."""
    churners = scores.where(F.col("churn_prediction") == 1).select("customer_id")
    return profile.join(churners, "customer_id", "left_semi").agg(
        F.sum("total_spent").cast(LINE_TOTAL).alias("total_spent")
    )


def city_churn_rate(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Per city: scored customers and the unrounded mean predicted class."""
    joined = unique_customers(customers).join(scores.select("customer_id", "churn_prediction"), "customer_id")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("churn_prediction").cast("double")).alias("churn_rate"),
    )


def top_risk_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest current churn probabilities; NULL probabilities are left out."""
    return (
        scores.where(F.col("churn_probability").isNotNull())
        .select(*PREDICTION_COLUMNS)
        .orderBy(F.col("churn_probability").desc(), "customer_id")
        .limit(k)
    )


def verify_predictions(scores: DataFrame) -> DataFrame:
    """Totals of a score table: records, predicted churners, churn rate in percent."""
    totals = scores.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("churn_prediction") == 1).alias("churned_customers"),
    )
    return totals.withColumn("churn_rate_pct", percent(F.col("churned_customers"), F.col("total_records")))


def customer_360(profile: DataFrame, activity: DataFrame, scores: DataFrame, as_of) -> DataFrame:
    """One profile row per customer with latest activity, current score and risk tier."""
    act = activity.select("customer_id", "last_login", "support_tickets")
    joined = profile.join(act, "customer_id", "left").join(
        scores.select("customer_id", "churn_prediction", "churn_probability"), "customer_id", "left"
    )
    tier = F.when(F.col("churn_prediction") == 1, risk_level(F.col("churn_probability")))
    return joined.select(
        "customer_id",
        "city",
        "age",
        "total_orders",
        "total_spent",
        "days_since_last_order",
        "churn",
        "last_login",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_login")).alias("days_since_login"),
        "support_tickets",
        "churn_prediction",
        "churn_probability",
        tier.alias("risk_level"),
    )


def support_tickets_vs_churn(profile: DataFrame, activity: DataFrame) -> DataFrame:
    """Churn label rate per support-ticket band of the latest activity snapshot."""
    joined = profile.select("customer_id", "churn").join(
        activity.select("customer_id", "support_tickets"), "customer_id", "left"
    )
    grouped = joined.groupBy(ticket_band(F.col("support_tickets")).alias("ticket_band")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churned")
    )
    return grouped.withColumn("churn_rate_pct", percent(F.col("churned"), F.col("customers"))).orderBy("ticket_band")

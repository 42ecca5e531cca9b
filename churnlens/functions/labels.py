"""Business labels: month names, bands, tiers and segments.

Thresholds are arguments whose defaults are the shop's business rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the month of ``day`` as a date."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """English three-letter month and year, as 'Nov 2024'."""
    return F.date_format(day, "MMM yyyy")


def age_group(age: Column) -> Column:
    """Age band; null, under-age and out-of-range ages fall into '56+'."""
    return (
        F.when(age.between(18, 25), "18-25")
        .when(age.between(26, 35), "26-35")
        .when(age.between(36, 45), "36-45")
        .when(age.between(46, 55), "46-55")
        .otherwise("56+")
    )


def frequency_segment(order_count: Column) -> Column:
    """Purchase-frequency segment of a buyer by number of orders."""
    return (
        F.when(order_count == 1, "One-time")
        .when(order_count.between(2, 5), "Occasional (2-5)")
        .when(order_count.between(6, 10), "Regular (6-10)")
        .otherwise("Loyal (10+)")
    )


def risk_level(probability: Column, critical: float = 0.80, high: float = 0.60) -> Column:
    """Risk tier of a predicted churner; a null probability is Medium."""
    return (
        F.when(probability >= F.lit(critical), "Critical Risk")
        .when(probability >= F.lit(high), "High Risk")
        .otherwise("Medium Risk")
    )


# Retention campaign tiers: (spend above, probability above, label); first match wins.
CAMPAIGN_TIERS = (
    (50000, 0.7, "Priority 1 - Immediate Action"),
    (30000, 0.6, "Priority 2 - High Attention"),
    (10000, 0.5, "Priority 3 - Standard Follow-up"),
)
CAMPAIGN_FALLBACK = "Priority 4 - Monitor"


def campaign_priority(spend: Column, probability: Column, tiers=CAMPAIGN_TIERS) -> Column:
    """Retention campaign priority from spend and churn probability (strict comparisons)."""
    expr = None
    for min_spend, min_probability, label in tiers:
        cond = (spend > F.lit(min_spend)) & (probability > F.lit(min_probability))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(CAMPAIGN_FALLBACK) if expr is not None else F.lit(CAMPAIGN_FALLBACK)


def prediction_label(prediction: Column) -> Column:
    """Readable name of a predicted churn class."""
    return F.when(prediction == 1, "Likely to Churn").otherwise("Active/Retained")


def delay_band(delay_days: Column) -> Column:
    """Arrival-delay band of an order-feed row, in whole days."""
    return (
        F.when(delay_days < 0, "before order")
        .when(delay_days == 0, "same day")
        .when(delay_days <= 3, "1-3 days")
        .when(delay_days <= 7, "4-7 days")
        .when(delay_days <= 30, "8-30 days")
        .otherwise("over 30 days")
    )


def ticket_band(tickets: Column) -> Column:
    """Support-ticket band; null or negative counts are 'unknown'."""
    return (
        F.when(tickets.isNull() | (tickets < 0), "unknown")
        .when(tickets == 0, "0")
        .when(tickets == 1, "1")
        .when(tickets == 2, "2")
        .when(tickets <= 5, "3-5")
        .otherwise("6+")
    )


# Canonical payment methods by their stored spelling with case and white space removed.
PAYMENT_SPELLINGS = {"upi": "UPI", "card": "Card", "netbanking": "NetBanking", "cod": "COD"}


def canonical_payment_method(method: Column) -> Column:
    """One of UPI, Card, NetBanking, COD; 'Unknown' for NULL or blank, 'Other' otherwise."""
    folded = F.lower(F.regexp_replace(method, r"\s+", ""))
    expr = F.when(method.isNull() | (folded == ""), "Unknown")
    for spelling, canonical in PAYMENT_SPELLINGS.items():
        expr = expr.when(folded == spelling, canonical)
    return expr.otherwise("Other")


def cadence_band(orders: Column, span_days: Column) -> Column:
    """Band of a buyer's mean days between orders, span / (orders - 1), compared exactly."""
    gaps = orders - F.lit(1)
    return (
        F.when(orders <= 1, "single order")
        .when(span_days <= gaps * 7, "0-7 days")
        .when(span_days <= gaps * 30, "8-30 days")
        .when(span_days <= gaps * 90, "31-90 days")
        .when(span_days <= gaps * 180, "91-180 days")
        .otherwise("over 180 days")
    )

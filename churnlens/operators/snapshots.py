"""Customers as they were known at past days, without copying orders for each day.

A delivered version of an order counts from the first snapshot day by which it
had arrived and its order date had come, until a newer version arrived. Each
order is therefore one difference to its customer's totals at one snapshot
(replaced versions take theirs back later), and running sums over the few
snapshots of a customer carry the totals forward.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.current import current_orders, unique_customers
from churnlens.functions.numeric import MONEY_TOTAL, exact_mean_double
from churnlens.functions.order_stats import order_statistics

DRIFT_NUMBERS = ("age", "total_orders", "total_spent", "avg_order_value", "days_since_last_order")
DRIFT_TEXTS = ("gender", "city")
#: Smaller shares count as this one in the stability index, which has no value for a share of zero.
LEAST_SHARE = 0.0001


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """The last days of months from ``start`` to ``end``."""
    days = (start + dt.timedelta(days=i) for i in range((end - start).days + 1))
    return [d for d in days if (d + dt.timedelta(days=1)).day == 1]


def _first_from(days: Sequence[dt.date], moment: Column) -> Column:
    """The place of the first of ``days`` on or after ``moment``; their number if there is none."""
    return F.size(F.filter(F.array(*map(F.lit, days)), lambda day: day < moment))


def _step(snapshot: Column, sign: int, lasting: Column, passing: Column) -> Column:
    return F.struct(snapshot.alias("snapshot"), F.lit(sign).alias("sign"), lasting.alias("lasting"), passing.alias("passing"))


def _differences(shop_orders: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """What changes in each customer's totals at each snapshot, as far as orders were known then."""
    known = shop_orders.withColumn("known", _first_from(days, F.to_date("ingested_at"))).where(F.col("known") < len(days))
    # Of the versions that arrived between two snapshots, only the last is ever seen.
    latest = known.groupBy("order_id", "known").agg(F.max(F.struct("ingested_at", "customer_id", "order_date", "order_value")).alias("v"))
    until = F.lead("known").over(Window.partitionBy("order_id").orderBy("known"))
    counted = latest.select("known", until.alias("until"), "v.*").withColumn("since", F.greatest("known", _first_from(days, F.col("order_date"))))
    counted = counted.where(f"customer_id is not null and since < coalesce(until, {len(days)})")
    # The date of an order that is never replaced holds from then on; that of a replaced one, only at the snapshots between.
    no_date, date, since, until = F.lit(None).cast("date"), F.col("order_date"), F.col("since"), F.col("until")
    lasting = F.array(_step(since, 1, date, no_date))
    between = F.transform(F.sequence(since, until - 1), lambda snapshot: _step(snapshot, 0, no_date, date))
    replaced = F.concat(F.array(_step(since, 1, no_date, no_date), _step(until, -1, no_date, no_date)), between)
    steps = F.inline(F.when(until.isNull(), lasting).otherwise(replaced))
    return counted.select("customer_id", "order_value", steps).groupBy("customer_id", "snapshot").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("order_value").isNotNull(), F.col("sign"))).alias("valued"),
        F.sum(F.col("order_value") * F.col("sign")).cast(MONEY_TOTAL).alias("value"),
        F.max("lasting").alias("lasting"),
        F.max("passing").alias("passing"),
    )


def customer_snapshots(customers: DataFrame, shop_orders: DataFrame, days: Sequence[dt.date], horizon_days: int | None = None) -> DataFrame:
    """Features of every customer registered by each of ``days``, from the orders known then.

    Rows that arrived after a day change nothing there, except
    ``churned_next``, which is added if ``horizon_days`` is given: 0 if the
    customer has an order in so many days after the snapshot, by all that is
    known today, else 1. Customers without a signup date are left out.
    """
    days = sorted(set(days))
    people = unique_customers(customers).where("signup_date is not null").select("customer_id", "age", "gender", "city", "signup_date")
    rows = people.select("*", F.posexplode(F.array(*map(F.lit, days))).alias("snapshot", "as_of"))
    rows = rows.join(_differences(shop_orders, days), ["customer_id", "snapshot"], "left")
    upto = Window.partitionBy("customer_id").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("customer_id").orderBy("snapshot").rowsBetween(0, Window.unboundedFollowing)
    label = []
    if horizon_days is not None:
        later = current_orders(shop_orders).where("customer_id is not null").withColumn("snapshot", _first_from(days, F.col("order_date")) - 1)
        rows = rows.join(later.where("snapshot >= 0").groupBy("customer_id", "snapshot").agg(F.min("order_date").alias("later")), ["customer_id", "snapshot"], "left")
        rows = rows.withColumn("next_order", F.min("later").over(onward))
        label = [F.when(F.datediff("next_order", "as_of") <= horizon_days, 0).otherwise(1).alias("churned_next")]
    totals = {f"total_{c}": F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in ("orders", "valued", "value")}
    rows = rows.withColumns(totals | {"last_order": F.greatest(F.max("lasting").over(upto), "passing")}).where("signup_date <= as_of")
    return rows.select(
        "as_of",
        "customer_id",
        "age",
        "gender",
        "city",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_value").cast(MONEY_TOTAL).alias("total_spent"),
        F.coalesce(exact_mean_double(F.col("total_value"), F.col("total_valued")), F.lit(0.0)).alias("avg_order_value"),
        F.datediff("as_of", F.coalesce("last_order", "signup_date")).alias("days_since_last_order"),
        *label,
    )


def feature_drift(baseline: DataFrame, current: DataFrame, numbers: Sequence[str] = DRIFT_NUMBERS, texts: Sequence[str] = DRIFT_TEXTS) -> DataFrame:
    """Population stability index of each feature between two sets of customer rows.

    Numbers are put into bins at the exact tenths of the baseline's values,
    texts into one bin per value; nulls are a bin of their own. The index is 0
    if all bins hold the same shares and grows with the difference.
    """
    counts = baseline.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in numbers)).first()
    asked = [(c, math.ceil(k * counts[c] / 10) - 1) for c in numbers for k in range(1, 10) if counts[c]]
    cuts: dict[str, set] = {c: set() for c in numbers}
    for (name, _), value in zip(asked, order_statistics(baseline, [(F.col(c), rank) for c, rank in asked])):
        cuts[name].add(value)

    def bins(name: str) -> Column:
        above = sum(((F.col(name) > F.lit(cut)).cast("int") for cut in cuts[name]), F.lit(0))
        return F.struct(F.lit(name).alias("feature"), F.when(F.col(name).isNotNull(), above).cast("string").alias("bin"))

    every = F.array(*map(bins, numbers), *(F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in texts))
    placed = baseline.select(F.inline(every), F.lit(1).alias("before")).unionByName(current.select(F.inline(every), F.lit(0).alias("before")))
    sizes = placed.groupBy("feature", "bin").agg(F.sum("before").alias("b"), F.sum(1 - F.col("before")).alias("c"))
    b, c = (F.greatest(F.col(n) / F.lit(max(1, rows)), F.lit(LEAST_SHARE)) for n, rows in (("b", counts["rows"]), ("c", current.count())))
    return sizes.groupBy("feature").agg(F.sum((c - b) * F.log(c / b)).alias("psi"))

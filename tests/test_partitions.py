"""Tasks stay bounded when tables grow: more rows give more partitions, not larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.functions import current, partitions
from churnlens.plans import churn, reports
from churnlens.plans.context import DEFAULT_AS_OF


def largest_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_model_inputs_are_cached_in_small_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(churn, "CUSTOMERS_PER_TASK", 100)
    features = churn._features(spark, sf001, DEFAULT_AS_OF)
    assert features.count() > 2000
    assert largest_partition(features) <= 200
    assert largest_partition(churn.make_split(features).train) <= 200
    features.unpersist()


def test_order_lines_are_dealt_over_more_partitions_as_they_grow(spark):
    lines = spark.range(20_000).selectExpr("id as order_item_id", "id div 2 as order_id", "id % 7 as product_id", "1 as quantity")
    dealt = partitions.partitions_by_key(lines, "order_id", rows_per_task=1000)
    assert largest_partition(dealt) <= 1500
    assert dealt.select("order_id", F.spark_partition_id()).distinct().count() == 10_000  # an order is in one partition
    assert partitions.partitions_by_key(lines.limit(10), "order_id", rows_per_task=1000, beside=lines).rdd.getNumPartitions() == 20
    assert current.lines_by_order(lines.union(lines)).count() == 20_000


@pytest.mark.parametrize("report", ["top_products", "category_revenue_by_month", "order_revenue_reconciliation"])
def test_order_lines_are_shuffled_once(spark, sf001, report):
    plan = getattr(reports, report)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "order_id" in x and "REPARTITION" not in x]

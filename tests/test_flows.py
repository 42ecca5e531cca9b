"""Whole-flow jobs and the data generator."""

from __future__ import annotations

import datetime as dt

from churnlens.operators import generate, quality
from churnlens.plans import churn, flows


def test_business_reports_are_all_written(spark, sf001):
    out = {r["report"]: r for r in flows.run_business_reports(spark, sf001).collect()}
    assert len(out) == 18
    for name, row in out.items():
        assert spark.read.parquet(row["path"]).count() == row["rows"]
    assert out["revenue_at_risk"]["rows"] == 3 and out["top_products"]["rows"] == 15


def test_churn_flow_writes_every_product(spark, sf001):
    out = {r["step"]: r for r in churn.churn_end_to_end(spark, sf001).collect()}
    assert {"customer_ml_features", "churn_predictions", "model_runs", "prediction_summary"} <= set(out)
    assert out["churn_predictions"]["rows"] == out["customer_ml_features"]["rows"]


def test_generated_data_is_repeatable_and_valid(spark):
    as_of = dt.date(2025, 7, 1)
    a = generate.generate_dataset(spark, 300, seed=7, as_of=as_of, n_products=20)
    b = generate.generate_dataset(spark, 300, seed=7, as_of=as_of, n_products=20)
    for name in a:
        left = sorted(map(tuple, a[name].collect()))
        right = sorted(map(tuple, b[name].repartition(5).collect()))
        assert left == right, name
    rules = quality.check_row_rules(a).where("violations > 0").count()
    keys = quality.check_foreign_keys({**a, "churn_predictions": a["customers"].limit(0)}).where("orphan_rows > 0").count()
    assert rules == 0 and keys == 0
    lines = a["order_lines"]
    assert lines.groupBy("order_id", "product_id").count().where("count > 1").count() == 0

"""Training jobs on the sf0.01 tables: quality floors, probability ranges, write-back checks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlens.operators import modeling
from churnlens.plans import churn
from churnlens.session import fresh_work_path


def test_churn_model_logs_and_scores(spark, sf001):
    log = fresh_work_path(spark, "runs") + "/model_runs.parquet"
    row = churn.train_churn_model(spark, sf001, model_path=fresh_work_path(spark, "model"), log_path=log).first()
    assert row["accuracy"] >= Decimal("0.95") and row["training_samples"] + row["test_samples"] > 0
    runs = spark.read.parquet(log)
    assert runs.where(F.col("notes").startswith("ROC-AUC: ")).count() >= 1
    seeded = spark.read.parquet(f"{sf001}/model_runs.parquet").count()
    assert runs.count() == seeded + 1
    scores = churn.score_and_save_predictions(spark, sf001, output=fresh_work_path(spark, "preds"))
    bad = scores.where(
        (F.col("churn_probability") < 0) | (F.col("churn_probability") > 1) | F.col("churn_probability").isNull()
    ).count()
    assert bad == 0
    assert scores.select("customer_id").distinct().count() == scores.count()


def test_model_without_recency_is_reported(spark, sf001):
    row = churn.train_without_recency(spark, sf001).first()
    assert row["model_name"] == "Logistic Regression (no recency)"
    assert Decimal("0") <= row["accuracy"] <= Decimal("1")


def test_most_important_features_come_first(spark, sf001):
    every = churn.feature_importance(spark, sf001).collect()
    sizes = [r.abs_coefficient for r in every]
    assert sizes == sorted((abs(r.coefficient) for r in every), reverse=True)
    assert [tuple(r) for r in churn.feature_importance(spark, sf001, k=3).collect()] == [tuple(r) for r in every[:3]]


def test_forest_keeps_the_places_of_rows_and_grows_the_same_trees(spark):
    rows = spark.range(3000).selectExpr("(id * 37) % 101 as a", "(id * 53) % 89 as b", "id % 7 as c", "1.0 as weight")
    rows = rows.withColumn("churn", F.expr("cast((a * b + c) % 5 > 2 as int)"))
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).cache()
    forest = modeling.random_forest(trees=4, max_depth=12)
    assert forest.getCacheNodeIds()
    assert forest.fit(rows).toDebugString.split("\n", 1)[1] == forest.copy({forest.cacheNodeIds: False}).fit(rows).toDebugString.split("\n", 1)[1]

"""Order statistics, evaluation, model fitting, writers and state tables.

Distributed results are compared with brute-force versions on small rows the
tests build; all rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions.order_stats import nth_largest, order_statistics, running_totals
from churnlens.operators import logistic, modeling
from churnlens.operators.logistic import LogisticModel, newton_l2_logistic
from churnlens.session import fresh_work_path
from churnlens.sources.writers import ModelRun, log_model_run, save_predictions


def test_order_statistics_match_sorting(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(40))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    present = sorted(v for v in values if v is not None)
    ranks = [0, 1, len(present) // 3, len(present) - 1, len(present)]
    got = order_statistics(df, [(F.col("v"), r) for r in ranks], accuracy=50, max_band=100, max_collect=200)
    assert got == [present[r] if r < len(present) else None for r in ranks]


def test_ranks_of_one_column_share_a_quantile_sketch(spark, monkeypatch):
    sketches, sketch = [], F.percentile_approx
    monkeypatch.setattr(F, "percentile_approx", lambda *args: sketches.append(1) or sketch(*args))
    df = spark.range(5000).select((F.col("id") * 7 % 5000).alias("v"))
    ranks = [0, 1249, 1250, 2500, 4999]
    assert order_statistics(df, [(F.col("v"), r) for r in ranks], accuracy=100, max_band=100, max_collect=200, max_rounds=1) == ranks
    assert len(sketches) == 1


def test_nth_largest_counts_nulls_first(spark):
    df = spark.createDataFrame([(None,), (None,), (5,), (9,), (7,)], "v int")
    assert nth_largest(df, F.col("v"), 2) == (True, None)
    assert nth_largest(df, F.col("v"), 3) == (True, 9)
    assert nth_largest(df, F.col("v"), 5) == (True, 5)
    assert nth_largest(df, F.col("v"), 6) == (False, None)


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(3)
    rows = [(float(i) + rng.random() / 2, rng.randint(0, 5), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, a long, b long")
    out = sorted(running_totals(df, "s", ["a", "b"], rows_per_bucket=37).collect(), key=lambda r: r["s"])
    cum_a = np.cumsum([r[1] for r in sorted(rows)])
    assert [r["position"] for r in out] == list(range(1, 501))
    assert [r["cum_a"] for r in out] == list(cum_a)


def scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0)
    )


def brute_roc(rows):
    pos = sum(1 for label, _ in rows if label == 1)
    neg = len(rows) - pos
    scores = sorted({s for _, s in rows}, reverse=True)
    fps, tps = [], []
    for t in scores:
        tps.append(sum(1 for label, s in rows if s >= t and label == 1))
        fps.append(sum(1 for label, s in rows if s >= t and label == 0))
    keep = [0] + [i for i in range(1, len(scores) - 1) if (fps[i + 1] - 2 * fps[i] + fps[i - 1], tps[i + 1] - 2 * tps[i] + tps[i - 1]) != (0, 0)] + [len(scores) - 1]
    pts = [(float("inf"), 0.0, 0.0)] + [(scores[i], fps[i] / neg, tps[i] / pos) for i in sorted(set(keep))]
    auc = sum(
        (1.0 if sp > sn else 0.5 if sp == sn else 0.0) for lp, sp in rows if lp == 1 for ln, sn in rows if ln == 0
    ) / (pos * neg)
    return pts, auc


def test_test_quotas_largest_remainder():
    assert modeling.test_quotas({0: 90, 1: 10}, 0.3) == {0: 27, 1: 3}
    assert modeling.test_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert sum(modeling.test_quotas({0: 7, 1: 3}, 0.3).values()) == 3


def test_split_sizes_weights_and_repeatability(spark):
    df = spark.createDataFrame([(i, 1 if i % 10 == 0 else 0) for i in range(1, 101)], "customer_id bigint, churn int")
    split = modeling.stratified_split(df)
    counts = {(r["split"], r["churn"]): r["n"] for r in split.groupBy("split", "churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {("test", 0): 27, ("test", 1): 3, ("train", 0): 63, ("train", 1): 7}
    weights = modeling.class_weights(split.where("split = 'train'"))
    assert weights[1][1] == pytest.approx(5.0) and weights[0][1] == pytest.approx(5 / 9)
    again = modeling.stratified_split(df.repartition(7))
    assert sorted(split.where("split = 'test'").select("customer_id").collect()) == sorted(
        again.where("split = 'test'").select("customer_id").collect()
    )


def feature_rows(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        days = int(rng.integers(0, 200))
        rows.append(
            (
                i,
                int(rng.integers(18, 66)) if i % 13 else None,
                ["Male", "Female", "", None][i % 4],
                ["North", "South", "East"][i % 3],
                int(rng.integers(0, 20)),
                float(rng.integers(0, 100000)) / 10,
                float(rng.integers(0, 3000)),
                days,
                1 if days > 90 else 0,
            )
        )
    schema = (
        "customer_id bigint, age int, gender string, city string, total_orders bigint, total_spent double, "
        "avg_order_value double, days_since_last_order int, churn int"
    )
    return spark.createDataFrame(rows, schema)


def numpy_newton(x, y, w, c=1.0):
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    for _ in range(200):
        p = 0.5 * (1 + np.tanh(0.5 * (xa @ beta)))
        g = c * xa.T @ (w * (p - y))
        g[:d] += beta[:d]
        h = c * (xa * (w * p * (1 - p))[:, None]).T @ xa
        h[np.arange(d), np.arange(d)] += 1
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_newton_fit_matches_numpy_and_survives_save(spark):
    from pyspark.ml.functions import vector_to_array

    df = feature_rows(spark)
    weights = modeling.class_weights(df)
    rows = modeling.with_weights(df, {k: v for k, (_, v) in weights.items()}).cache()
    model = modeling.fit_logistic(rows)
    assert model.converged and model.iterations < 1000
    assert model.names[:5] == list(modeling.NUMERIC_INPUTS)
    assert model.names[5:8] == ["gender_", "gender_Female", "gender_Male"]
    local = model.encoding.transform(rows).select(vector_to_array("features").alias("x"), "churn", "weight").toPandas()
    beta = numpy_newton(np.array(local.x.tolist()), local.churn.to_numpy(float), local.weight.to_numpy(float))
    assert np.allclose(np.r_[model.coefficients, model.intercept], beta, atol=1e-7, rtol=1e-7)
    cold = newton_l2_logistic(model.encoding.transform(rows), warm_start_rows=0)
    assert cold.converged and cold.iterations > 1
    assert np.allclose(np.r_[cold.coefficients, cold.intercept], beta, atol=1e-7, rtol=1e-7)
    path = fresh_work_path(spark, "model-test")
    model.save(path)
    loaded = LogisticModel.load(spark, path)
    before = {r["customer_id"]: r["score"] for r in modeling.score(model, df).collect()}
    after = {r["customer_id"]: r["score"] for r in modeling.score(loaded, df).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) <= 1e-9 * max(1.0, abs(before[k])) for k in before)
    unseen = spark.createDataFrame(
        [(9999, 30, "Zz", "Nowhere", 1, 1.0, 1.0, 5, 0)], df.schema
    )
    encoded = loaded.encoding.transform(unseen).select(vector_to_array("features").alias("x")).first()["x"]
    assert encoded[5:] == [0.0] * (len(encoded) - 5)


def test_fits_that_leave_out_parts_share_their_passes(spark, monkeypatch):
    from pyspark.ml.functions import vector_to_array

    df = feature_rows(spark).withColumn("part", (F.col("customer_id") % 3).cast("int"))
    rows = modeling.with_weights(df, {k: v for k, (_, v) in modeling.class_weights(df).items()}).cache()
    passes = []
    one_pass = logistic._pass
    monkeypatch.setattr(logistic, "_pass", lambda *args: passes.append(len(args[1])) or one_pass(*args))
    fits = [logistic.Objective(c, part) for c in (0.1, 1.0) for part in range(3)]
    together = modeling.fit_logistics(rows, fits, "part")
    assert passes[0] == len(fits) and len(passes) < len(fits) * 3
    columns = vector_to_array("features").alias("x"), "churn", "weight", "part"
    local = together[0].encoding.transform(rows).select(*columns).toPandas()
    for fit, model in zip(fits, together):
        kept = local[local.part != fit.left_out]
        beta = numpy_newton(np.array(kept.x.tolist()), kept.churn.to_numpy(float), kept.weight.to_numpy(float), fit.c)
        assert model.converged and np.allclose(np.r_[model.coefficients, model.intercept], beta, atol=1e-7, rtol=1e-7)


def test_predictions_replace_and_log_appends(spark):
    scores = spark.createDataFrame([(1, 1, Decimal("0.9000")), (2, 0, Decimal("0.1000"))], "customer_id bigint, churn_prediction int, churn_probability decimal(5,4)")
    path = fresh_work_path(spark, "preds")
    save_predictions(scores, path, dt.datetime(2025, 7, 1))
    again = save_predictions(scores, path, dt.datetime(2025, 7, 1))
    assert again.count() == 2
    log = fresh_work_path(spark, "log") + "/model_runs.parquet"
    run = ModelRun("Logistic Regression", 0.91234, 0.8, 0.75, 0.77419, 0.95555, 700, 300, 16, dt.datetime(2025, 7, 1))
    log_model_run(spark, log, run)
    rows = sorted(log_model_run(spark, log, run).collect(), key=lambda r: r["model_id"])
    assert [r["model_id"] for r in rows] == [1, 2]
    assert rows[0]["notes"] == "ROC-AUC: 0.9556, Features: 16"
    assert (rows[0]["accuracy"], rows[0]["f1_score"]) == (Decimal("0.9123"), Decimal("0.7742"))


def test_label_fill_and_one_hot(spark):
    from churnlens.operators.features import churn_label

    df = spark.createDataFrame(
        [(1, None, "Male", "B", None, 91), (2, 40, None, "A", 3, 90), (3, 30, "", "A", 2, None)],
        "customer_id bigint, age int, gender string, city string, total_orders bigint, days_since_last_order int",
    )
    labelled = {r["customer_id"]: r["churn"] for r in churn_label(df).collect()}
    assert labelled == {1: 1, 2: 0, 3: 0}
    filled = {r["customer_id"]: (r["age"], r["total_orders"]) for r in modeling.fill_missing(df, ["total_orders"]).collect()}
    assert filled[1] == (None, 0)
    encoded = modeling.one_hot_encode(df, ["gender", "city"])
    assert encoded.columns == [
        "customer_id", "age", "total_orders", "days_since_last_order", "gender_", "gender_Male", "city_A", "city_B"
    ]
    row = {r["customer_id"]: r for r in encoded.collect()}
    assert (row[2]["gender_"], row[2]["gender_Male"], row[2]["city_A"]) == (0.0, 0.0, 1.0)


def test_newton_sums_agree_with_tree_reduction(spark):
    from pyspark.ml.functions import vector_to_array

    from churnlens.operators.logistic import _sums

    df = feature_rows(spark, n=300)
    weights = modeling.class_weights(df)
    rows = modeling.with_weights(df, {k: v for k, (_, v) in weights.items()})
    encoded = modeling.fit_inputs(rows).transform(rows).select(
        vector_to_array("features").alias("x"), F.col("churn").cast("double").alias("y"), F.col("weight").alias("w")
    ).repartition(12)
    d = len(encoded.first()["x"]) + 1
    beta = np.linspace(-0.01, 0.01, d)
    flat = _sums(encoded.coalesce(1), beta, 1.0)
    tree = _sums(encoded, beta, 1.0)
    assert abs(flat[0] - tree[0]) <= 1e-9 * abs(flat[0])
    assert np.allclose(flat[1], tree[1], rtol=1e-9, atol=1e-9) and np.allclose(flat[2], tree[2], rtol=1e-9, atol=1e-6)


def test_newton_passes_read_only_inputs_that_are_not_zero(spark, monkeypatch):
    from pyspark.ml.functions import vector_to_array

    passes, sums = [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda rows, beta, c: passes.append(rows.agg(F.max(F.size("x"))).first()[0]) or sums(rows, beta, c))
    values = ", ".join(f"'city {i}'" for i in range(40))
    df = spark.range(800).selectExpr(
        "id as customer_id", "int(20 + id % 50) as age", "if(id % 2 = 0, 'Male', 'Female') as gender", f"element_at(array({values}), int(1 + id % 40)) as city",
        "id % 7 as total_orders", "double(id % 11) as total_spent", "double(id % 3) as avg_order_value", "int(id % 13) as days_since_last_order", "int(id % 5 = 0) as churn", "1.0D as weight",
    )
    model = modeling.fit_logistic(df)
    local = model.encoding.transform(df).select(vector_to_array("features").alias("x"), "churn").toPandas()
    beta = numpy_newton(np.array(local.x.tolist()), local.churn.to_numpy(float), np.ones(len(local)))
    assert np.allclose(np.r_[model.coefficients, model.intercept], beta, atol=1e-7, rtol=1e-7)
    assert len(model.names) == 47 and max(passes) == 7


def test_order_statistics_collect_only_answers(spark, monkeypatch):
    table = spark.range(4000).selectExpr("int(id % 2) as label", "id / 2 as half")
    sizes, collect = [], type(table).collect

    def counted(df):
        rows = collect(df)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(table), "collect", counted)
    asked = [(F.col("label"), 1999), (F.col("label"), 2000), (F.col("half"), 3), (F.col("half"), 4000)]
    assert order_statistics(table, asked) == [0, 1, 1.5, None]
    assert max(sizes) <= len(asked)

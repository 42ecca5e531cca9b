"""Churn model jobs: inputs, split, training, evaluation, scoring and the run log.

Training rows are materialised once under the shared work folder and cached,
because model fitting passes over them many times; every fit reads that
copy, so a lost executor recomputes from a written table rather than from
the raw extracts.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import percent
from churnlens.functions.partitions import split_large_partitions
from churnlens.operators import churn_reports, evaluation, modeling
from churnlens.operators.logistic import LogisticModel, Objective
from churnlens.plans.context import DEFAULT_AS_OF, ShopContext
from churnlens.session import fresh_work_path, materialize, work_path
from churnlens.sources.tables import table_path
from churnlens.sources.writers import ModelRun, log_model_run, save_predictions

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
TREE = "Decision Tree"
NO_RECENCY = "Logistic Regression (no recency)"
TRAINING_SUMMARY_SCHEMA = (
    "model_name string, accuracy decimal(5,4), precision_score decimal(5,4), recall_score decimal(5,4), "
    "f1_score decimal(5,4), roc_auc double, training_samples int, test_samples int"
)
HELD_OUT_SCHEMA = "model_name string, accuracy double, roc_auc double, training_samples bigint, test_samples bigint"
#: Customers whose encoded inputs, about 100 numbers each, one task reads.
CUSTOMERS_PER_TASK = 100_000


def _features(spark: SparkSession, location: str, as_of: dt.date) -> DataFrame:
    """The feature table at ``as_of``, written once to the work folder and cached."""
    features = ShopContext(spark, location, as_of).features
    return _cached(materialize(features, fresh_work_path(spark, "features")))


def _cached(features: DataFrame) -> DataFrame:
    """A written feature table, cached in parts small enough to stay so when encoded."""
    return split_large_partitions(features, "customer_id", CUSTOMERS_PER_TASK).cache()


@dataclass
class Split:
    """Weighted train rows and test rows of one stratified split."""

    train: DataFrame
    test: DataFrame
    weights: dict[int, tuple[int, float]]

    @property
    def training_samples(self) -> int:
        return sum(n for n, _ in self.weights.values())


def make_split(features: DataFrame, test_size: float = 0.3, seed: int = 42) -> Split:
    split = modeling.stratified_split(features, test_size=test_size, seed=seed).cache()
    train = split.where(F.col("split") == "train")
    weights = modeling.class_weights(train)
    train = modeling.with_weights(train, {c: w for c, (_, w) in weights.items()}).cache()
    return Split(train=train, test=split.where(F.col("split") == "test").cache(), weights=weights)


def held_out_scores(model, test: DataFrame) -> DataFrame:
    """Test rows scored by ``model``, as (customer_id, label, score, prediction)."""
    return modeling.score(model, test, keep=("customer_id", F.col("churn").alias("label"))).cache()


def _auc(scored: DataFrame) -> float | None:
    return evaluation.roc_auc(scored).first()["auc"]


def _fit_logistic(split: Split, numeric=modeling.NUMERIC_INPUTS, c: float = 1.0) -> LogisticModel:
    return modeling.fit_logistic(split.train, c=c, numeric=numeric)


def _summary_row(spark: SparkSession, name: str, scored: DataFrame, split: Split, test_samples: int) -> tuple[DataFrame, float]:
    auc = _auc(scored)
    metrics = evaluation.rounded_metrics(scored).select(
        F.lit(name).alias("model_name"),
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        F.lit(auc).cast("double").alias("roc_auc"),
        F.lit(split.training_samples).cast("int").alias("training_samples"),
        F.lit(test_samples).cast("int").alias("test_samples"),
    )
    return metrics, auc


# Inputs, split and weights.


def prepare_model_inputs(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Numeric input vector per customer with one indicator per gender and city value."""
    return modeling.prepare_model_inputs(ShopContext(spark, location, as_of).features)


def feature_vocabulary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ordered names of the model inputs."""
    return modeling.feature_vocabulary(ShopContext(spark, location, as_of).features)


def stratified_split(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Repeatable 70/30 split of customers keeping churn class proportions."""
    features = ShopContext(spark, location, as_of).features.persist()
    return modeling.stratified_split(features, seed=seed).select("customer_id", "churn", "split")


def split_summary(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Size and class mix of the train and test splits."""
    split = stratified_split(spark, location, as_of)
    grouped = split.groupBy("split", "churn").agg(F.count(F.lit(1)).alias("rows"))
    split_rows = F.sum("rows").over(Window.partitionBy("split"))
    all_rows = F.sum("rows").over(Window.partitionBy())
    return grouped.select(
        "split",
        "churn",
        "rows",
        percent(F.col("rows"), split_rows).alias("pct_of_split"),
        split_rows.alias("split_rows"),
        percent(split_rows, all_rows).alias("pct_of_all"),
    ).orderBy("split", "churn")


def balanced_class_weights(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per churn class: training rows and the balancing weight."""
    train = stratified_split(spark, location, as_of).where(F.col("split") == "train")
    weights = modeling.class_weights(train)
    return spark.createDataFrame(
        [(int(c), int(n), float(w)) for c, (n, w) in sorted(weights.items())], "churn int, train_rows bigint, weight double"
    )


# Training.


def train_logistic_regression(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, c: float = 1.0, max_iter: int = 1000
) -> DataFrame:
    """Class-weighted L2 logistic regression on all customers: coefficients and convergence."""
    features = _features(spark, location, as_of)
    weights = modeling.class_weights(features)
    rows = modeling.with_weights(features, {k: w for k, (_, w) in weights.items()})
    model = modeling.fit_logistic(rows, c=c, max_iter=max_iter)
    iterations, converged = model.iterations, model.converged
    out = [(n, float(v), iterations, converged) for n, v in zip(model.names, model.coefficients)]
    out.append(("intercept", float(model.intercept), iterations, converged))
    return spark.createDataFrame(out, "feature_name string, coefficient double, iterations int, converged boolean")


def default_model_path(spark: SparkSession) -> str:
    return work_path(spark, "models", "churn_logistic_regression")


def default_log_path(spark: SparkSession) -> str:
    return table_path(work_path(spark, "tables"), "model_runs")


def train_churn_model(
    spark: SparkSession,
    location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    model_path: str | None = None,
    log_path: str | None = None,
    trained_at: dt.datetime | None = None,
) -> DataFrame:
    """Train the churn classifier on a stratified 70/30 split, evaluate on test rows, save, log.

    The fitted pipeline (input encoding and classifier) is saved at
    ``model_path``; the run is appended to the model-run log at ``log_path``,
    which starts as a copy of the location's ``model_runs`` table.
    """
    features = _features(spark, location, as_of)
    split = make_split(features)
    model = _fit_logistic(split)
    model.save(model_path or default_model_path(spark))
    scored = held_out_scores(model, split.test)
    test_samples = scored.count()
    summary, auc = _summary_row(spark, LOGISTIC, scored, split, test_samples)
    m = summary.first()
    run = ModelRun(
        model_name=LOGISTIC,
        accuracy=float(m["accuracy"]),
        precision=float(m["precision_score"]),
        recall=float(m["recall_score"]),
        f1=float(m["f1_score"]),
        roc_auc=float(auc) if auc is not None else 0.0,
        training_samples=split.training_samples,
        test_samples=test_samples,
        feature_count=len(model.names),
        trained_at=trained_at or dt.datetime.now(),
    )
    log_model_run(spark, log_path or default_log_path(spark), run, seed=ShopContext(spark, location).tables.model_runs)
    return spark.createDataFrame([tuple(m)], TRAINING_SUMMARY_SCHEMA)


def train_without_recency(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The churn classifier without the recency input that defines the label."""
    features = _features(spark, location, as_of)
    split = make_split(features)
    numeric = tuple(c for c in modeling.NUMERIC_INPUTS if c != "days_since_last_order")
    model = _fit_logistic(split, numeric)
    scored = held_out_scores(model, split.test)
    summary, _ = _summary_row(spark, NO_RECENCY, scored, split, scored.count())
    return summary


def _held_out(spark: SparkSession, name: str, model, split: Split) -> tuple:
    scored = held_out_scores(model, split.test)
    accuracy = evaluation.binary_metrics(scored).first()["accuracy"]
    return (name, float(accuracy), _auc(scored), split.training_samples, scored.count())


def train_random_forest(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, trees: int = 100) -> DataFrame:
    """Class-weighted random forest of ``trees`` trees, evaluated on held-out rows."""
    split = make_split(_features(spark, location, as_of))
    model = modeling.fit_classifier(split.train, modeling.random_forest(trees=trees))
    return spark.createDataFrame([_held_out(spark, FOREST, model, split)], HELD_OUT_SCHEMA)


def train_decision_tree(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Class-weighted Gini decision tree, evaluated on held-out rows."""
    split = make_split(_features(spark, location, as_of))
    model = modeling.fit_classifier(split.train, modeling.decision_tree())
    return spark.createDataFrame([_held_out(spark, TREE, model, split)], HELD_OUT_SCHEMA)


def compare_models(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Logistic regression, random forest and decision tree on one split, ranked by held-out accuracy.

    The three fits read the same cached training rows and run as concurrent jobs.
    """
    split = make_split(_features(spark, location, as_of))
    fits = {
        LOGISTIC: lambda: _fit_logistic(split),
        FOREST: lambda: modeling.fit_classifier(split.train, modeling.random_forest()),
        TREE: lambda: modeling.fit_classifier(split.train, modeling.decision_tree()),
    }
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        rows = list(pool.map(lambda item: _held_out(spark, item[0], item[1](), split), fits.items()))
    table = spark.createDataFrame(rows, HELD_OUT_SCHEMA)
    order = Window.orderBy(F.col("accuracy").desc(), F.col("roc_auc").desc_nulls_last(), "model_name")
    return table.select("model_name", "accuracy", "roc_auc", F.row_number().over(order).cast("int").alias("rank"))


def feature_importance(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, k: int | None = None) -> DataFrame:
    """Signed and absolute coefficient per input of the trained churn model, largest first; only the first ``k`` if given."""
    split = make_split(_features(spark, location, as_of))
    model = _fit_logistic(split)
    rows = sorted(((n, float(v), abs(float(v))) for n, v in zip(model.names, model.coefficients)), key=lambda r: -r[2])[:k]
    return spark.createDataFrame(rows, "feature_name string, coefficient double, abs_coefficient double").orderBy(
        F.col("abs_coefficient").desc()
    )


def cross_validated_tuning(
    spark: SparkSession,
    location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    strengths: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0),
    folds: int = 3,
    seed: int = 42,
    concurrent_ranks: int = 4,
) -> DataFrame:
    """Choose the inverse regularisation strength C by k-fold cross-validation on training rows.

    Folds are assigned by a seeded hash of the customer id, so they are
    repeatable. Each candidate C is fitted k times (penalty scaled to the
    fold's weight total) and scored by mean held-fold AUC; the best C (the
    smaller on a tie) is refitted on all training rows and evaluated on the
    test rows. All fold fits share each pass over the training rows; their
    scores are ranked ``concurrent_ranks`` at a time. Returns one row per candidate: c, mean_cv_auc, chosen, and the
    test accuracy and AUC of the chosen one.
    """
    split = make_split(_features(spark, location, as_of))
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("customer_id")), F.lit(folds))
    train = split.train.withColumn("_fold", fold).cache()

    fits = [Objective(c, k) for c in strengths for k in range(folds)]
    models = modeling.fit_logistics(train, fits, "_fold")

    def fold_auc(fit: Objective, model: LogisticModel) -> tuple[float, float]:
        scored = held_out_scores(model, train.where(F.col("_fold") == fit.left_out))
        auc = _auc(scored) or 0.0
        scored.unpersist()
        return fit.c, auc

    with ThreadPoolExecutor(max_workers=concurrent_ranks) as pool:
        scores = list(pool.map(fold_auc, fits, models))
    results = [(c, sum(a for cc, a in scores if cc == c) / folds) for c in strengths]
    best = max(results, key=lambda r: (r[1], -r[0]))[0]
    model = _fit_logistic(split, c=best)
    scored = held_out_scores(model, split.test)
    accuracy = evaluation.binary_metrics(scored).first()["accuracy"]
    auc = _auc(scored)
    rows = [
        (float(c), float(m), c == best, float(accuracy) if c == best else None, auc if c == best else None)
        for c, m in results
    ]
    return spark.createDataFrame(
        rows, "c double, mean_cv_auc double, chosen boolean, test_accuracy double, test_roc_auc double"
    )


# Scoring.


def verify_counts(predictions: DataFrame) -> tuple:
    row = churn_reports.verify_predictions(predictions).first()
    return (row["total_records"], row["churned_customers"], row["churn_rate_pct"])


def score_and_save_predictions(
    spark: SparkSession,
    location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    scored_at: dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every customer with the trained churn model and replace the predictions table.

    The class is decided on the unrounded probability (> 0.5) before it is
    rounded to 4 places; ``prediction_date`` is ``scored_at`` (default: the
    start of the ``as_of`` day). The written table is read back and its
    totals must equal those of the scores that were written.
    """
    scored_at = scored_at or dt.datetime.combine(as_of, dt.time())
    features = _features(spark, location, as_of)
    model = _fit_logistic(make_split(features))
    scores = modeling.score_customers(model, features).cache()
    before = verify_counts(scores.withColumn("prediction_date", F.lit(scored_at)))
    output = output or table_path(work_path(spark, "tables"), "churn_predictions")
    written = save_predictions(scores, output, scored_at)
    after = verify_counts(written)
    if before != after:
        raise RuntimeError(f"prediction write-back changed the totals: {before} -> {after}")
    return written


def score_with_saved_model(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, model_path: str | None = None, output: str | None = None
) -> DataFrame:
    """Score customer features in batch with a stored churn model and its encoding, and write the scores.

    Without ``model_path`` the churn model is trained and stored first.
    Returns the score table as read back from ``output``, by default a new
    folder under the shared work folder.
    """
    if model_path is None:
        model_path = fresh_work_path(spark, "model")
        train_churn_model(spark, location, as_of, model_path=model_path, log_path=fresh_work_path(spark, "model-runs"))
    model = LogisticModel.load(spark, model_path)
    features = ShopContext(spark, location, as_of).features
    scored = modeling.score(model, features)
    scores = scored.select(
        "customer_id", F.col("score").alias("churn_probability"), F.col("prediction").cast("int").alias("churn_prediction")
    )
    return materialize(scores, output or fresh_work_path(spark, "saved-model-scores"))


# The model-run log.


def model_run_history(spark: SparkSession, location: str) -> DataFrame:
    """Per model type: runs, best accuracy, and the latest run's id, accuracy and AUC from its notes."""
    runs = ShopContext(spark, location).tables.model_runs
    latest = F.max(F.struct("training_date", "model_id", "accuracy", "notes"))
    grouped = runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.max("accuracy").alias("best_accuracy"), latest.alias("latest")
    )
    auc_text = F.trim(F.regexp_extract(F.col("latest.notes"), r"ROC-AUC: ([^,]*)", 1))
    return grouped.select(
        "model_name",
        "runs",
        "best_accuracy",
        F.col("latest.model_id").alias("latest_model_id"),
        F.col("latest.accuracy").alias("latest_accuracy"),
        F.when(auc_text != "", auc_text.try_cast("decimal(5,4)")).alias("latest_auc"),
    )


# Whole flows.


def churn_end_to_end(
    spark: SparkSession,
    location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    output: str | None = None,
    trained_at: dt.datetime | None = None,
) -> DataFrame:
    """The whole churn flow, writing every product under ``output``.

    Builds features, splits, trains and evaluates the classifier on held-out
    rows, saves it, scores every customer, replaces the predictions table,
    logs the run, and writes the churn reports computed over the new scores.
    Returns one row per written product: (step, path, rows).
    """
    output = output or fresh_work_path(spark, "churn-flow")
    ctx = ShopContext(spark, location, as_of)
    profile = materialize(ctx.profile, f"{output}/customer_profile")
    features = _cached(materialize(ctx.features, table_path(output, "customer_ml_features")))
    split = make_split(features)
    model = _fit_logistic(split)
    model.save(f"{output}/model")
    scored = held_out_scores(model, split.test)
    test_samples = scored.count()
    summary, auc = _summary_row(spark, LOGISTIC, scored, split, test_samples)
    m = summary.first()
    scored_at = trained_at or dt.datetime.combine(as_of, dt.time())
    predictions = save_predictions(modeling.score_customers(model, features), table_path(output, "churn_predictions"), scored_at)
    log = log_model_run(
        spark,
        table_path(output, "model_runs"),
        ModelRun(
            LOGISTIC,
            float(m["accuracy"]),
            float(m["precision_score"]),
            float(m["recall_score"]),
            float(m["f1_score"]),
            float(auc or 0.0),
            split.training_samples,
            test_samples,
            len(model.names),
            scored_at,
        ),
        seed=ctx.tables.model_runs,
    )
    products = [
        ("customer_ml_features", table_path(output, "customer_ml_features"), features),
        ("churn_predictions", table_path(output, "churn_predictions"), predictions),
        ("model_runs", table_path(output, "model_runs"), log),
    ]
    reports = {
        "prediction_summary": churn_reports.prediction_summary(predictions),
        "high_risk_customers": churn_reports.high_risk_customers(profile, predictions),
        "churn_risk_by_city": churn_reports.churn_risk_by_city(profile, predictions),
        "prediction_vs_actual": churn_reports.prediction_vs_actual(profile, predictions),
        "revenue_at_risk": churn_reports.revenue_at_risk(profile, predictions),
        "retention_priority_list": churn_reports.retention_priority_list(profile, predictions),
    }
    for name, report in reports.items():
        path = f"{output}/reports/{name}"
        products.append((name, path, materialize(report, path)))
    return spark.createDataFrame(
        [(name, path, df.count()) for name, path, df in products], "step string, path string, rows bigint"
    )

"""Churn model inputs, the stratified split, class weights and the classifiers.

Inputs are encoded by Spark ML stages fitted on training rows and saved with
the classifier in one ``PipelineModel``, so a stored model scores new rows
with exactly the encoding it was trained with. Numeric inputs keep their
scale (NULL becomes 0); each gender and city value seen in training gets an
indicator, ordered by Unicode code point, and a NULL or unseen value gives
zeros in all of its column's indicators.

Fitting runs as distributed aggregations over the training rows; only
class counts, vocabularies and model parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.order_stats import order_statistics
from churnlens.operators.logistic import LogisticModel, Objective, newton_l2_logistics

NUMERIC_INPUTS = ("age", "total_orders", "total_spent", "avg_order_value", "days_since_last_order")
CATEGORICAL_INPUTS = ("gender", "city")
LABEL = "churn"
FEATURES = "features"
WEIGHT = "weight"


# Input encoding.


# Category values are indexed with this prefix: Spark ML cannot name an
# indicator after an empty string, and a common prefix keeps the code-point order.
_VALUE_MARK = "="


def input_stages(numeric: Sequence[str] = NUMERIC_INPUTS, categorical: Sequence[str] = CATEGORICAL_INPUTS) -> list:
    """Stages that turn feature-table rows into the ``features`` vector."""
    fills = [f"CAST(coalesce(CAST({c} AS DOUBLE), 0.0) AS DOUBLE) AS _in_{c}" for c in numeric]
    marks = [f"concat('{_VALUE_MARK}', {c}) AS _cat_{c}" for c in categorical]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(fills + marks)} FROM __THIS__")]
    vectors = []
    if categorical:
        indexed = [f"_idx_{c}" for c in categorical]
        vectors = [f"_vec_{c}" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=[f"_cat_{c}" for c in categorical],
                outputCols=indexed,
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=vectors, dropLast=True, handleInvalid="error"))
    stages.append(
        VectorAssembler(inputCols=[f"_in_{c}" for c in numeric] + vectors, outputCol=FEATURES, handleInvalid="keep")
    )
    return stages


def input_names(model: PipelineModel, numeric: Sequence[str] = NUMERIC_INPUTS, categorical: Sequence[str] = CATEGORICAL_INPUTS) -> list[str]:
    """Names of the vector positions of a fitted encoding, in order."""
    names = list(numeric)
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            for column, labels in zip(categorical, stage.labelsArray):
                names += [f"{column}_{label[len(_VALUE_MARK):]}" for label in labels]
    return names


def fit_inputs(df: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> PipelineModel:
    """Fit the input encoding on ``df``."""
    return Pipeline(stages=input_stages(numeric, categorical)).fit(df)


def prepare_model_inputs(features: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> DataFrame:
    """customer_id, churn and the input vector as ``array<double>``, vocabulary from all rows."""
    encoding = fit_inputs(features, numeric, categorical)
    return encoding.transform(features).select(
        "customer_id", LABEL, vector_to_array(F.col(FEATURES)).alias("features")
    )


def feature_vocabulary(features: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> DataFrame:
    """(position, feature_name) of the input vector fitted on all rows."""
    names = input_names(fit_inputs(features, numeric, categorical), numeric, categorical)
    return features.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature_name string")


ORDER_MEASURES = ("total_orders", "total_spent", "avg_order_value", "days_since_last_order")


def fill_missing(df: DataFrame, columns: Sequence[str] = ORDER_MEASURES) -> DataFrame:
    """``df`` with NULLs in ``columns`` replaced by 0; other columns (age included) untouched."""
    return df.fillna(0, subset=list(columns))


def one_hot_encode(df: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Replace each column by ``<column>_<value>`` indicators (doubles), one per distinct value.

    Values are taken as stored and ordered by code point; none is dropped,
    and a NULL gives zeros in every indicator of its column. The value lists
    are the distinct values of each column, gathered with one aggregation.
    """
    vocab = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns]).first()
    out = df
    for c in columns:
        values = sorted(vocab[c] or [])
        out = out.select(
            *[x for x in out.columns if x != c],
            *[F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0).alias(f"{c}_{v}") for v in values],
        )
    return out


# Split and weights.


def test_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) shared by largest remainder, lower class first on ties."""
    n = sum(class_counts.values())
    total = math.ceil(Fraction(str(test_size)) * n)
    quotas = {c: (total * k) // n for c, k in class_counts.items()}
    remainders = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), c))
    for c in remainders[: total - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def split_key(key: str, seed: int) -> Column:
    """Seeded 64-bit hash of the row key; the split order within a class."""
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_split(
    df: DataFrame, label: str = LABEL, key: str = "customer_id", test_size: float = 0.3, seed: int = 42
) -> DataFrame:
    """``df`` with ``split`` = 'test' for the class quotas of smallest key hashes, else 'train'.

    Exact sizes per class, repeatable for the same input and seed whatever
    the partitioning. The cut-off hash of each class is an exact order
    statistic, so no class is ever gathered into one task.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_size)
    h = split_key(key, seed)
    classes = sorted(c for c in quotas if quotas[c] > 0)
    cutoffs = order_statistics(df, [(F.when(F.col(label) == c, h), quotas[c] - 1) for c in classes])
    cut = dict(zip(classes, cutoffs))
    stats = df.agg(
        *[F.count_if((F.col(label) == c) & (h < F.lit(cut[c]))).alias(f"b{i}") for i, c in enumerate(classes)],
        *[F.count_if((F.col(label) == c) & (h == F.lit(cut[c]))).alias(f"t{i}") for i, c in enumerate(classes)],
    ).first() if classes else None
    is_test = F.lit(False)
    for i, c in enumerate(classes):
        need = quotas[c] - int(stats[f"b{i}"])
        at_cut = (F.col(label) == c) & (h == F.lit(cut[c]))
        if int(stats[f"t{i}"]) > need:
            # Distinct keys sharing the cut-off hash: take the smallest keys.
            tied = [r[key] for r in df.where(at_cut).select(key).orderBy(key).limit(need).collect()]
            at_cut = at_cut & F.col(key).isin(tied)
        is_test = is_test | ((F.col(label) == c) & (h < F.lit(cut[c]))) | at_cut
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def class_weights(train: DataFrame, label: str = LABEL) -> dict[int, tuple[int, float]]:
    """Per class present: (rows, weight) with weight = rows / (classes * class rows)."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    return {c: (m, n / (k * m)) for c, m in counts.items()}


def with_weights(df: DataFrame, weights: dict[int, float], label: str = LABEL) -> DataFrame:
    expr = None
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(float(w))) if expr is None else expr.when(F.col(label) == c, F.lit(float(w)))
    return df.withColumn(WEIGHT, expr if expr is not None else F.lit(1.0))


# Classifiers.


def fit_logistic(
    train: DataFrame,
    c: float = 1.0,
    numeric: Sequence[str] = NUMERIC_INPUTS,
    categorical: Sequence[str] = CATEGORICAL_INPUTS,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> LogisticModel:
    """Fit the encoding and class-weighted L2 logistic regression on weighted training rows.

    Minimises 0.5 |w|^2 + C * sum(weight * log-loss) exactly, with unscaled
    inputs and an unpenalised intercept (see :mod:`churnlens.operators.logistic`).
    """
    return fit_logistics(train, [Objective(c)], None, numeric, categorical, max_iter, tol)[0]


def fit_logistics(
    train: DataFrame,
    fits: Sequence[Objective],
    part: str | None = None,
    numeric: Sequence[str] = NUMERIC_INPUTS,
    categorical: Sequence[str] = CATEGORICAL_INPUTS,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> list[LogisticModel]:
    """Several fits as by :func:`fit_logistic` that share the encoding and every pass over the rows.

    Each may leave out the rows of one value of ``part``. An indicator of a
    value that only those rows have gets the coefficient 0, as if it were unseen.
    """
    encoding = fit_inputs(train, numeric, categorical)
    encoded = encoding.transform(train).select(FEATURES, LABEL, WEIGHT, *([part] if part else []))
    names = input_names(encoding, numeric, categorical)
    found = newton_l2_logistics(encoded, list(fits), part, max_iter=max_iter, tol=tol)
    return [LogisticModel(encoding, names, f.coefficients, f.intercept, f.iterations, f.converged) for f in found]


def random_forest(trees: int = 100, seed: int = 42, max_depth: int = 30, max_bins: int = 128) -> RandomForestClassifier:
    """Class-weighted forest; each split considers sqrt(inputs) candidates.

    Each row keeps its place in every tree between passes: finding it again
    from the roots costs most of the time once trees are deep.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        cacheNodeIds=True,
        seed=seed,
    )


def decision_tree(seed: int = 42, max_depth: int = 30, max_bins: int = 128) -> DecisionTreeClassifier:
    """Class-weighted Gini tree, grown as deep as Spark allows."""
    return DecisionTreeClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )


def fit_classifier(train: DataFrame, classifier, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS) -> PipelineModel:
    """Fit encoding and classifier on weighted training rows as one pipeline."""
    return Pipeline(stages=input_stages(numeric, categorical) + [classifier]).fit(train)


def score(model, df: DataFrame, keep: Sequence = ("customer_id",)) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of class 1) and ``prediction`` (score > 0.5).

    ``model`` is a :class:`LogisticModel` or a fitted Spark ML pipeline whose
    last stage is a probabilistic classifier.
    """
    if isinstance(model, LogisticModel):
        out, p = model.transform(df), F.col("probability_1")
    else:
        out, p = model.transform(df), vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("score"), F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def score_customers(model, features: DataFrame) -> DataFrame:
    """Predicted class and churn probability per customer, as stored in the predictions table.

    The class is decided on the unrounded probability (> 0.5) before the
    probability is rounded half away from zero to 4 places.
    """
    scored = score(model, features)
    return scored.select(
        "customer_id",
        F.col("prediction").cast("int").alias("churn_prediction"),
        F.round(F.col("score"), 4).cast("decimal(5,4)").alias("churn_probability"),
    )


def classifier_of(model: PipelineModel):
    return model.stages[-1]

"""Writing tables: predictions, the model-run log and generic table writes.

Written tables keep their declared schemas, so a rewrite never changes the
types that reports downstream rely on.
"""

from __future__ import annotations

import datetime as dt
import time
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.commits import replace_table
from churnlens.sources.schemas import CHURN_PREDICTIONS, MODEL_RUNS


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing (``overwrite``) or adding to (``append``) the table."""
    df.write.mode(mode).parquet(path)


def save_predictions(scores: DataFrame, path: str, scored_at: dt.datetime) -> DataFrame:
    """Replace the predictions table at ``path`` with ``scores`` stamped ``scored_at``.

    ``scores`` has customer_id, churn_prediction and churn_probability. The
    declared schema is kept. The table changes in one step: a run that stops
    on the way leaves the old scores. Returns the table as read back.
    """
    stamped = scores.withColumn("prediction_date", F.lit(scored_at).cast("timestamp_ntz"))
    return replace_table(conform(stamped, CHURN_PREDICTIONS), path)


@dataclass(frozen=True)
class ModelRun:
    """Metrics of one training run, as logged."""

    model_name: str
    accuracy: float
    precision: float
    recall: float
    f1: float
    roc_auc: float
    training_samples: int
    test_samples: int
    feature_count: int
    trained_at: dt.datetime


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@contextmanager
def exclusive_lock(spark: SparkSession, path: str, timeout_s: float = 600.0):
    """Hold an exclusive lock file at ``path`` on the table's file system.

    Creating a file that must not exist is atomic on HDFS-like file systems,
    so only one writer at a time appends to the log. The lock file is this
    call's own and is removed on exit.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            fs.create(hpath, False).close()
            break
        except Exception:
            if time.monotonic() > deadline:
                raise TimeoutError(f"could not take the lock {path}")
            time.sleep(0.5)
    try:
        yield
    finally:
        fs.delete(hpath, False)


def _metric(value: float):
    """A metric rounded half away from zero to 4 places, from its shortest decimal form."""
    return F.round(F.lit(float(value)).cast("decimal(20,10)"), 4).cast("decimal(5,4)")


def log_model_run(spark: SparkSession, log_path: str, run: ModelRun, seed: DataFrame | None = None) -> DataFrame:
    """Append ``run`` to the model-run log at ``log_path`` and return the whole log.

    The new row gets the next model_id (1 for an empty log), the four metrics
    rounded half away from zero to 4 places, ``training_date`` = trained_at and
    the note 'ROC-AUC: <auc to 4 places>, Features: <count>'. Existing rows are
    never rewritten. When the log does not exist yet it starts as a copy of
    ``seed`` (an earlier log), if given.
    """
    lock = log_path.rstrip("/") + ".lock"
    with exclusive_lock(spark, lock):
        if not _path_exists(spark, log_path) and seed is not None:
            write_table(conform(seed, MODEL_RUNS), log_path, "overwrite")
        if _path_exists(spark, log_path):
            last = spark.read.schema(MODEL_RUNS).parquet(log_path).agg(F.max("model_id")).first()[0]
        else:
            last = None
        next_id = (last or 0) + 1
        row = spark.range(1).select(
            F.lit(next_id).cast("bigint").alias("model_id"),
            F.lit(run.model_name).alias("model_name"),
            _metric(run.accuracy).alias("accuracy"),
            _metric(run.precision).alias("precision_score"),
            _metric(run.recall).alias("recall_score"),
            _metric(run.f1).alias("f1_score"),
            F.lit(int(run.training_samples)).cast("int").alias("training_samples"),
            F.lit(int(run.test_samples)).cast("int").alias("test_samples"),
            F.lit(run.trained_at).cast("timestamp_ntz").alias("training_date"),
            F.format_string(
                "ROC-AUC: %s, Features: %d",
                _metric(run.roc_auc).cast("string"),
                F.lit(int(run.feature_count)),
            ).alias("notes"),
        )
        write_table(conform(row, MODEL_RUNS), log_path, "append")
    return spark.read.schema(MODEL_RUNS).parquet(log_path)

"""Session settings and the shared work folder.

Jobs that materialise intermediate or output tables write them under the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is a
shared file system, so the tables survive the loss of any executor. Only on a
local master with no such setting is a fresh temporary folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "churnlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time and splits skewed join partitions; the session time zone is UTC
    so dates and timestamps without zone behave the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local, a new temporary folder is created and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not survive executor loss.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="churnlens-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder, for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Cuts the lineage at a reliable, shared copy: later stages and any
    recomputation after an executor loss start from the written table.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete ``path``, which the caller created earlier in the same run.

    Only for scratch copies a job made itself (never for paths that came
    from arguments, settings or the data).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

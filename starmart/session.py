"""Session helpers: where shared intermediate data lives."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or what the session was given as such.

    Checkpoints and intermediate tables go there so that a lost executor never
    loses data another stage needs.  A local session without the setting gets a
    private temporary folder; a cluster session without it is a configuration
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() or "").removeprefix("file:")
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="starmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "starmart", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are planned for (AQE, skew joins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The result has no lineage: losing an executor later repeats none of the
    work, and every reader sees the same rows.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: where jobs may keep the tables they write between steps.

Jobs that cut lineage (``DataFrame.checkpoint``) or land intermediate tables
need a folder every executor can reach.  That folder is the one the cluster
names in ``spark.checkpoint.dir``; nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable folder for the tables a named job writes; reruns replace them.

    With ``source`` (the input folder) each input gets its own folder, so
    runs over different inputs never overwrite each other's tables.
    """
    base = f"{shared_dir(spark)}/tripstar/{job}"
    if source is None:
        return base
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (staging, stream checkpoints)."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes ``df`` only once
    (a reliable checkpoint computes it a second time to write it) and keeps
    the data on storage every executor can reach.
    """
    path = run_dir(df.sparkSession, f"materialized/{label}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

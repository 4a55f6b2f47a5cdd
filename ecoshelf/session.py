"""Session helpers: where jobs write their outputs and checkpoints.

Every job that writes (stage tables, sinks, streaming checkpoints) writes below the shared folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder lives on shared storage, so written tables survive the loss of
any executor and can be read back to cut lineage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set by ``SparkContext.setCheckpointDir``)."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir")
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or object storage)"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder.

    Passing the same ``run_id`` again returns the same folder, which is how a stopped streaming job finds its
    checkpoint and sinks when it restarts.
    """
    return f"{shared_dir(spark)}/ecoshelf/{job}/{run_id or uuid.uuid4().hex}"


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was written there yet; any other fault is raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without rows
            return None
        raise

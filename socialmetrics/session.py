"""Session helpers: where jobs keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to a shared file system; an error says so
    otherwise. In a local session without it, a fresh private folder is made and
    registered as the session's checkpoint directory.
    """
    master = spark.sparkContext.master
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder (eager).

    Cuts the lineage of a small intermediate that is read several times, so
    a lost executor or a repeated read never recomputes it from the case
    records. Makes sure a checkpoint folder is set first."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

"""Where jobs keep checkpoints, stream state and intermediate tables.

Everything durable goes under the shared folder named by the session's
``spark.checkpoint.dir``, so it survives the loss of any executor.  Only a local
session may leave that setting out, and gets a fresh folder; on a cluster each
executor would write to a disk of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up once if it is unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="pregao-shared-")
        _log.info("%s is unset; using %s", CHECKPOINT_CONF, current)
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


class Stages:
    """Writes a job's intermediate tables under one run folder and reads them back.

    Each written stage starts a fresh, short plan: later steps neither
    recompute nor re-optimize the whole upstream lineage, and a lost executor
    costs at most the current stage.  Written Parquet also carries the sizes
    that adaptive execution uses to choose broadcast joins.
    """

    def __init__(self, spark: SparkSession, job: str, enabled: bool = True):
        self.spark = spark
        self.job = job
        self.enabled = enabled
        self._root: str | None = None

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = new_job_dir(self.spark, self.job)
        return self._root

    def keep(self, df, name: str):
        if not self.enabled:
            return df
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

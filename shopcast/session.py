"""Session settings and shared-folder helpers.

Every job that cuts lineage (``checkpoint()``) or writes an intermediate table does
so under the folder named by ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage (HDFS, S3, ABFS...) and must be configured by the operator; only a
``local[...]`` session without one gets a fresh private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC calendar, adaptive execution (runtime
# coalescing, skew-join splitting, size-checked broadcast), Arrow for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopcast",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode
    session without one gets a new private temporary folder; a cluster session
    without one is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopcast-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/shopcast/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used before steps whose result must not change if a lost task is recomputed
    (numbering rows by their physical position, for example).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

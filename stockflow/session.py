"""Session helpers: sensible defaults and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library benefits from.  Adaptive execution
# coalesces small shuffles, switches joins to broadcast when a side turns out
# small at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written to cut lineage are removed once no plan uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FREEING = threading.Lock()  # held while that setting is changed, as jobs may run in several threads


def build_session(master: str | None = None, app_name: str = "stockflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Read from ``spark.checkpoint.dir``; jobs that need a place for lineage
    cuts, streaming checkpoints or staged tables put them below it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir or None


def require_shared_dir(spark: SparkSession) -> str:
    folder = shared_dir(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and table swaps "
            "need a folder every executor can reach")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when it is set."""
    folder = shared_dir(spark)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later iterations do not replay its whole plan.

    Uses a reliable checkpoint in the shared folder when one is configured, so
    the data survives the loss of the executors that computed it.  Without a
    shared folder the rows are persisted in memory and on disk, and a lost
    block is recomputed from lineage.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark):
        with _FREEING:
            kept = spark.conf.get(FREE_SHUFFLES)
            spark.conf.set(FREE_SHUFFLES, "true")
            try:  # nothing reads the shuffles behind a checkpoint again, so they need not wait on disk
                return df.select("*").checkpoint(eager=True)
            finally:
                spark.conf.set(FREE_SHUFFLES, kept)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job stages itself."""
    return os.path.join(require_shared_dir(spark), *parts)

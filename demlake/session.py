"""Session helpers: a tuned SparkSession, the shared checkpoint folder and jobs that run at the same time."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "demlake", **conf: str) -> SparkSession:
    """Create or fetch a SparkSession with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at runtime, skew joins
    split hot partitions, and dynamic partition overwrite lets incremental writers replace
    only the partitions they produce.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh local folder; on a cluster, where
    machines do not share their disks, its absence is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and (current := spark.sparkContext.getCheckpointDir()):
        return current
    if not current:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="demlake-ckpt-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Iterative jobs call this so that a lost executor recomputes from the checkpoint
    instead of replaying the whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_parallel(fns: Sequence[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent Spark work concurrently from driver threads."""
    if parallelism <= 1 or len(fns) <= 1:
        return [f() for f in fns]
    with ThreadPool(min(parallelism, len(fns))) as pool:
        return pool.map(inheritable_thread_target(lambda f: f()), fns)

"""Writers that make reruns cheap and safe.

A partition counts as finished only when a manifest row written *after* its data says
so. A rerun after a stop skips finished partitions and rewrites, by dynamic partition
overwrite, only those whose data may be partial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.session import cut_lineage


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finished(spark: SparkSession, out_dir: str, key: str) -> DataFrame | None:
    """The manifest of finished partition values, or None before the first run."""
    manifest = _read_or_none(spark, f"{out_dir.rstrip('/')}/_manifest")
    return manifest.select(key).distinct() if manifest is not None else None


def computed_once(df: DataFrame, key: str, out_dir: str) -> DataFrame:
    """What is left to write of ``df``, as a checkpoint from which all batches can be written."""
    done = finished(df.sparkSession, out_dir, key)
    return cut_lineage(df.join(done, key, "left_anti") if done is not None else df)


def batch_of(key: str, batches: int) -> Column:
    """The batch, from 0, in which a value of ``key`` is written."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(batches))


def write_partitions_once(df: DataFrame, key: str, out_dir: str, within: Sequence[str] = (), batches: int = 8) -> int:
    """Write ``df`` partitioned by ``key`` under ``out_dir/data``, without the key values that the
    manifest ``out_dir/_manifest`` lists. Returns how many partitions were written.

    Key values go in ``batches``, each recorded when its data is complete, so a stopped run loses
    one batch at most. ``within`` names finer columns by which several tasks share a large partition.
    Each batch computes its part of ``df``; where that is no less work than the whole, pass ``computed_once``.
    """
    base = out_dir.rstrip("/")
    return sum(_write_batch(df.where(batch_of(key, batches) == i), key, base, within, batch_of(key, batches) == i)
               for i in range(batches))


def _write_batch(batch: DataFrame, key: str, base: str, within: Sequence[str], of_batch: Column) -> int:
    spark = batch.sparkSession
    done = finished(spark, base, key)
    pending = batch.join(done, key, "left_anti") if done is not None else batch
    (pending.repartitionByRange(key, *within).sortWithinPartitions(key, *within)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{base}/data"))
    written = spark.read.schema(batch.schema).parquet(f"{base}/data").where(of_batch).select(key).distinct()
    new = (written.join(done, key, "left_anti") if done is not None else written).cache()
    n = new.count()
    if n:
        new.write.mode("append").parquet(f"{base}/_manifest")
    new.unpersist()
    return n

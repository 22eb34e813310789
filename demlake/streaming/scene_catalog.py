"""Incremental scene catalog: merge metadata batches keeping one current version per scene.

Storage under ``catalog_dir``:

* ``versions/`` every distinct (scene_id, ingested_at) version ever seen, partitioned by a
  hash bucket of scene_id. Appending only versions not already stored makes a replayed
  batch a no-op and makes the result independent of batch order.
* ``current/`` the latest version of each scene with its version count, partitioned by the
  same bucket. A merge recomputes only the buckets its new versions touch and replaces
  them by dynamic partition overwrite, before the new versions are appended.

``stream_scene_upserts`` drives the same merge from a Structured Streaming source with
``foreachBatch``; the stream's checkpoint makes each micro-batch run once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demlake.operators.scenes import SCENE_COLUMNS, latest_versions
from demlake.session import checkpoint_dir

BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("scene_id"), F.lit(BUCKETS)).cast("int")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_scenes(batch: DataFrame, catalog_dir: str) -> int:
    """Merge one batch of scene rows into the catalog; returns the number of new versions.

    The history of the touched buckets is the stored versions of those buckets plus the
    new ones, taken from the batch itself rather than re-read after the append, so the
    merge never depends on a fresh listing of files it has just written.
    """
    spark = batch.sparkSession
    base = catalog_dir.rstrip("/")
    rows = batch.select(*SCENE_COLUMNS).dropDuplicates(["scene_id", "ingested_at"]).withColumn("bucket", _bucket())
    spark.catalog.refreshByPath(f"{base}/versions")
    stored = _read(spark, f"{base}/versions")
    new = rows.join(stored.select("scene_id", "ingested_at"), ["scene_id", "ingested_at"], "left_anti") if stored is not None else rows
    new = new.cache()
    n_new = new.count()
    if n_new == 0:
        new.unpersist()
        return 0
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    history = new if stored is None else stored.where(F.col("bucket").isin(touched)).unionByName(new)
    current = latest_versions(history.drop("bucket")).withColumn("bucket", _bucket())
    # current first: a run stopped before the append leaves the new versions unstored, so
    # its rerun repeats the same merge
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
        f"{base}/current")
    new.write.mode("append").partitionBy("bucket").parquet(f"{base}/versions")
    new.unpersist()
    return n_new


def current_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The merged catalog: one row per scene_id with its latest version and version count."""
    return spark.read.parquet(f"{catalog_dir.rstrip('/')}/current").drop("bucket")


def stream_scene_upserts(spark: SparkSession, source_dir: str, catalog_dir: str, schema,
                         checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge every new Parquet file landing in ``source_dir`` into the catalog.

    The stream's own checkpoint lives in the cluster's shared checkpoint folder unless a
    location is given.
    """
    where = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/scene-upserts"
    stream = spark.readStream.schema(schema).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, _epoch: upsert_scenes(df, catalog_dir)).option(
        "checkpointLocation", where)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

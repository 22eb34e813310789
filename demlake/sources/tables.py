"""Readers for the workload's Parquet tables.

Every job takes a folder holding one Parquet dataset per table (``<folder>/<name>.parquet``)
and reads only what it selects, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "layer_registry",
    "raster_catalog",
    "raster_blocks",
    "tile_rasters",
    "tile_blocks",
    "scenes",
    "scene_pixels",
    "patch_regions",
    "patch_features",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))

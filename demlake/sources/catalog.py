"""Raster catalog: listing files, parsing archive paths, extents and layer lookup.

Archive paths look like ``/archive/<region>/<token>/<tile>/<file>``. The layer of a file
is decided by its ``<token>`` component matched exactly against the layer registry, never
by a substring of the whole path (``S1`` must not match tile ``S10_E105``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.functions import grid


def list_files(spark: SparkSession, folder: str, ext: str = ".tif", recursive: bool = True) -> DataFrame:
    """List files of a real folder with Spark's binary-file source, content left unread.

    Returns (path, size_bytes, modified_at), the same shape as the catalog table.
    """
    reader = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ext}")
        .option("recursiveFileLookup", "true" if recursive else "false")
    )
    return reader.load(folder).select(
        F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def path_parts(path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.split(p, "/")


def has_archive_shape(path="path") -> Column:
    """True for ``/<a>/<b>/<c>/<d>/<e>``: five components after the leading slash."""
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith("/") & (F.size(path_parts(p)) == 6)


def component(i: int, path="path") -> Column:
    """1-based component after the leading slash: 1 archive, 2 region, 3 token, 4 tile, 5 file."""
    return F.element_at(path_parts(path), i + 1)


def file_name(path="path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def with_parts(catalog: DataFrame) -> DataFrame:
    """Add token, tile and base name; null where the path lacks the archive shape."""
    shaped = has_archive_shape()
    return catalog.select(
        "*",
        F.when(shaped, component(3)).alias("token"),
        F.when(shaped, component(4)).alias("tile_dir"),
        F.when(shaped, component(5)).alias("base"),
    )


def raster_extent(catalog: DataFrame) -> DataFrame:
    """Rows with a CRS, with grid density and extent: x0 is west, y0 north, yres negative."""
    return catalog.where(F.col("crs").isNotNull()).select(
        "*",
        grid.grid_cpd("xres").alias("cpd"),
        F.col("x0").alias("xmin"),
        (F.col("y0") + F.col("yres") * F.col("height")).alias("ymin"),
        (F.col("x0") + F.col("xres") * F.col("width")).alias("xmax"),
        F.col("y0").alias("ymax"),
    )


def layer_files(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Catalog rows that are rasters of a registry layer: '.tif' suffix (case matters) and a
    token component equal to a registry path token. The registry is a fixed, small table."""
    parts = with_parts(catalog).where(F.col("path").endswith(".tif") & F.col("token").isNotNull())
    reg = registry.select(
        F.col("path_token").alias("token"), "layer", "kind", "storage_type", "resampling", "datum", "feature",
        F.col("nodata").alias("layer_nodata"), F.col("bands").alias("layer_bands"), "band_names",
    )
    return parts.join(F.broadcast(reg), "token")


def cleaned_name(base="base") -> Column:
    """Collapse runs of dots into one and write a trailing '.TIF' as '.tif'."""
    b = F.col(base) if isinstance(base, str) else base
    return F.regexp_replace(F.regexp_replace(b, r"\.{2,}", "."), r"\.TIF$", ".tif")


def stem(name) -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(n, r"\.[^./]*$", "")

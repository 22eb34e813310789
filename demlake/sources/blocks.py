"""Raster blocks: validation, de-duplication and expansion into file cells.

Blocks hold at most 64x64 cells of one band, row-major. They are the largest table by
bytes, so every job shuffles them at most once, as compact arrays and never as exploded
cells: the de-duplication exchange is keyed by the full block key, which spreads a hot
file over many tasks. Cells are produced after that, by a narrow ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.functions.values import apply_nodata

BLOCK_SIZE = 64
BLOCK_KEY = ("raster_id", "band", "block_x", "block_y")


def block_problem() -> F.Column:
    """Why a block cannot be read, or null for a good one."""
    n = F.col("width") * F.col("height")
    return (
        F.when(F.col("cells").isNull(), F.lit("null cells"))
        .when(F.size("cells") != n, F.concat(F.lit("length "), F.size("cells").cast("string"), F.lit(" != "), n.cast("string")))
    )


def good_blocks(blocks: DataFrame) -> DataFrame:
    """Readable blocks, each key once."""
    ok = blocks.where(F.col("cells").isNotNull() & (F.size("cells") == F.col("width") * F.col("height")))
    return ok.dropDuplicates(list(BLOCK_KEY))


def quarantine(blocks: DataFrame) -> DataFrame:
    """Unreadable or truncated blocks with their key and a reason; their cells are skipped."""
    return blocks.select(*BLOCK_KEY, "width", "height", block_problem().alias("reason")).where(
        F.col("reason").isNotNull()
    ).dropDuplicates(list(BLOCK_KEY))


def explode_cells(blocks: DataFrame, keep=()) -> DataFrame:
    """One row per cell: file column and row, and the stored value as a float."""
    exploded = blocks.select(*BLOCK_KEY, "width", *keep, F.posexplode("cells").alias("_k", "raw"))
    return exploded.select(
        *BLOCK_KEY,
        *keep,
        (F.lit(BLOCK_SIZE) * F.col("block_x") + F.pmod("_k", "width")).cast("int").alias("col"),
        (F.lit(BLOCK_SIZE) * F.col("block_y") + F.floor(F.col("_k") / F.col("width"))).cast("int").alias("row"),
        "raw",
    )


def pixel_rows(catalog: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pixel rows of every good block of a catalogued raster: cell centre and value, with
    NaN and the file's sentinel (compared as float32) as null."""
    files = catalog.select("raster_id", "x0", "y0", "xres", "yres", "nodata")
    good = good_blocks(blocks).join(files, "raster_id")
    cells = explode_cells(good, keep=("x0", "y0", "xres", "yres", "nodata"))
    return cells.select(
        "raster_id",
        "band",
        "col",
        "row",
        (F.col("x0") + (F.col("col") + 0.5) * F.col("xres")).alias("x"),
        (F.col("y0") + (F.col("row") + 0.5) * F.col("yres")).alias("y"),
        apply_nodata("raw", "nodata").alias("v"),
    )


def write_pixel_rows(pixels: DataFrame, bad: DataFrame, out_dir: str) -> None:
    """Write pixel rows partitioned by raster, and the quarantined blocks beside them.

    Rows are range-partitioned on (raster_id, band, row): each task writes a contiguous run
    of rasters, so few files land per raster folder, and a large raster spans many tasks.
    """
    base = out_dir.rstrip("/")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    (pixels.repartitionByRange("raster_id", "band", "row")
        .sortWithinPartitions("raster_id", "band", "row", "col")
        .write.mode("overwrite").partitionBy("raster_id").parquet(f"{base}/pixels"))

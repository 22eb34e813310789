"""Regional mosaics: merge all files of a layer onto the layer's native grid.

Later paths win and missing values are transparent. Files are placed on a global grid of
the layer's density (``cpd`` cells per degree, origin (-180, 90)), so a cell key
``(layer, band, cx, cy)`` is the same whichever file it came from.

Only cells of files that overlap another file of the same layer need a per-cell decision.
Overlaps are found on the catalog (small), and the finding travels with the blocks: cells of
files that overlap nothing are not shuffled after that, and only the contested files' cells go
through the ``max_by`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.functions import grid
from demlake.functions.values import apply_nodata
from demlake.sources import blocks as blk
from demlake.sources import catalog as cat

OVERLAP_BUCKET = 256
COMPARED_FILES = 8  # of one square; where more meet, all count as overlapping
MOSAIC_KEY = ("layer", "band", "cx", "cy")


def placed_files(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Layer files with their grid density and top-left cell on the layer grid."""
    files = cat.layer_files(catalog, registry)
    cpd = grid.grid_cpd("xres")
    return files.select(
        "raster_id", "path", "layer", "kind", "storage_type", "nodata", "width", "height", "bands",
        cpd.alias("cpd"),
        F.round((F.col("x0") + 180.0) * cpd).cast("bigint").alias("cx0"),
        F.round((90.0 - F.col("y0")) * cpd).cast("bigint").alias("cy0"),
    )


def contested_files(files: DataFrame, bucket: int = OVERLAP_BUCKET) -> DataFrame:
    """raster_id of every file whose cell rectangle overlaps another file of its layer.

    Files are exploded to ``bucket``-cell squares of their layer grid and compared only
    within a square. A square of more than ``COMPARED_FILES`` files is a stack of acquisitions:
    its files all count as overlapping, which costs a needless decision at worst.
    """
    f = files.select(
        "raster_id", "layer", "cpd", "cx0", "cy0",
        (F.col("cx0") + F.col("width")).alias("cx1"), (F.col("cy0") + F.col("height")).alias("cy1"),
    ).where((F.col("width") > 0) & (F.col("height") > 0))
    bx = F.explode(F.sequence(F.floor(F.col("cx0") / bucket), F.floor((F.col("cx1") - 1) / bucket))).alias("bx")
    f1 = f.select("*", bx)
    by = F.explode(F.sequence(F.floor(F.col("cy0") / bucket), F.floor((F.col("cy1") - 1) / bucket))).alias("by")
    b = f1.select("*", by)
    square = ["layer", "cpd", "bx", "by"]
    meeting = b.join(b.groupBy(*square).agg(F.count("*").alias("_n")).where("_n > 1"), square)
    stacked = meeting.where(F.col("_n") > COMPARED_FILES).select("raster_id")
    together = meeting.where(F.col("_n") <= COMPARED_FILES).groupBy(*square).agg(
        F.collect_list(F.struct("raster_id", "cx0", "cy0", "cx1", "cy1")).alias("files"))
    overlapping = F.filter("files", lambda a: F.exists("files", lambda o: (
        (a["raster_id"] != o["raster_id"]) & (a["cx0"] < o["cx1"]) & (o["cx0"] < a["cx1"])
        & (a["cy0"] < o["cy1"]) & (o["cy0"] < a["cy1"]))))
    few = together.select(F.explode(overlapping.raster_id).alias("raster_id"))
    return stacked.unionByName(few).distinct()


def layer_tiles(catalog: DataFrame, registry: DataFrame, layer: str) -> DataFrame:
    """The 1-degree tiles (``tile``) in which a file of ``layer`` has cells."""
    f = placed_files(catalog, registry).where((F.col("layer") == layer) & (F.col("width") > 0) & (F.col("height") > 0))
    degrees = lambda first, n: F.explode(F.sequence(F.floor(first / F.col("cpd")), F.floor((first + n - 1) / F.col("cpd"))))
    f = f.withColumn("_tx", degrees(F.col("cx0"), F.col("width"))).withColumn("_ty", degrees(F.col("cy0"), F.col("height")))
    return f.select(grid.tile_name(F.col("_tx") - 180, F.lit(89) - F.col("_ty")).alias("tile")).distinct()


def layer_cells(catalog: DataFrame, registry: DataFrame, blocks: DataFrame, layers=None,
                present_only: bool = True) -> DataFrame:
    """Cells of layer files on their layer grid: (raster_id, path, layer, band, cpd, contested, cx, cy, v).

    ``contested`` tells whether the file overlaps another one of its layer.

    ``v`` is null where the stored value is NaN or the file's sentinel (compared in float32).
    Blocks are validated and de-duplicated first.
    """
    files = placed_files(catalog, registry)
    if layers is not None:
        files = files.where(F.col("layer").isin(list(layers)))
    good = blk.good_blocks(blocks.join(files.select("raster_id"), "raster_id", "left_semi"))
    files = files.join(contested_files(files).withColumn("contested", F.lit(True)), "raster_id", "left")
    kept = ("path", "layer", "cpd", "cx0", "cy0", "nodata", "contested")
    placed = good.join(files.fillna(False, "contested").select("raster_id", *kept), "raster_id")
    cells = blk.explode_cells(placed, keep=kept)
    out = cells.select(
        "raster_id", "path", "layer", "band", "cpd", "contested",
        (F.col("cx0") + F.col("col")).alias("cx"),
        (F.col("cy0") + F.col("row")).alias("cy"),
        apply_nodata("raw", "nodata").alias("v"),
    )
    return out.where(F.col("v").isNotNull()) if present_only else out


def regional_mosaic(catalog: DataFrame, registry: DataFrame, blocks: DataFrame, layers=None) -> DataFrame:
    """One row per (layer, band, cx, cy) with a present value: the value of the file with the
    greatest path among files with a present value there."""
    cells = layer_cells(catalog, registry, blocks, layers)
    cols = ["layer", "band", "cpd", "cx", "cy", "v"]
    alone = cells.where(~F.col("contested")).select(*cols)
    shared = (
        cells.where("contested")
        .groupBy("layer", "band", "cpd", "cx", "cy")
        .agg(F.max_by("v", F.struct("path", "raster_id")).alias("v"))
        .select(*cols)
    )
    return alone.unionByName(shared)


def overlap_differences(catalog: DataFrame, registry: DataFrame, blocks: DataFrame) -> DataFrame:
    """Where overlapping files of a layer disagree: one row per pair of files and band with a cell that both fill.

    (layer, band, path_a, path_b, n, n_equal, mean_diff, rmse, max_diff), ``path_a`` before ``path_b``, differences as b - a. The last
    three are null for categorical layers, whose class numbers have no order. Only cells of files that overlap
    another one are compared, and sums are reduced before they are shuffled by pair.
    """
    cells = layer_cells(catalog, registry, blocks).where("contested")
    a, b = (cells.select("layer", "band", "cpd", "cx", "cy", F.col("path").alias(f"path_{x}"), F.col("v").alias(f"v_{x}")) for x in "ab")
    pairs = a.join(b, ["layer", "band", "cpd", "cx", "cy"]).where("path_a < path_b")
    smooth = registry.where("kind <> 'categorical'").select("layer", F.lit(True).alias("smooth")).distinct()
    e = F.col("v_b") - F.col("v_a")
    compared = pairs.groupBy("layer", "band", "path_a", "path_b").agg(
        F.count("*").alias("n"), F.count_if(e == 0).alias("n_equal"), F.avg(e).alias("mean_diff"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.max(F.abs(e)).alias("max_diff"))
    ordered = {c: F.when(F.col("smooth"), F.col(c)) for c in ("mean_diff", "rmse", "max_diff")}
    return compared.join(F.broadcast(smooth), "layer", "left").withColumns(ordered).drop("smooth")


def layer_grids(catalog: DataFrame, registry: DataFrame, layers=None) -> dict[str, int]:
    """Grid density of each layer (of ``layers``, if given) that has files; one small aggregate collected."""
    files = placed_files(catalog, registry)
    if layers is not None:
        files = files.where(F.col("layer").isin(list(layers)))
    rows = files.groupBy("layer").agg(F.collect_set("cpd").alias("c")).collect()
    out = {}
    for r in rows:
        if len(r["c"]) != 1:
            raise ValueError(f"layer {r['layer']} mixes grids {sorted(r['c'])}; regrid its files first")
        out[r["layer"]] = int(r["c"][0])
    return out


def mosaic_band(mosaic: DataFrame, layer: str, band: int = 1, name: str = "v") -> DataFrame:
    """(cx, cy, value) of one layer band."""
    return mosaic.where((F.col("layer") == layer) & (F.col("band") == band)).select("cx", "cy", F.col("v").alias(name))


def write_mosaics(mosaic: DataFrame, files_used: DataFrame, out_dir: str) -> None:
    """Write each layer's mosaic partitioned by layer, and the catalog of files used.

    Cells are range-partitioned on (layer, band, cy, cx), so a task writes one stretch of
    rows of few layers and a large layer spreads over many tasks.
    """
    base = out_dir.rstrip("/")
    files_used.write.mode("overwrite").parquet(f"{base}/files")
    (mosaic.repartitionByRange("layer", "band", "cy", "cx")
        .sortWithinPartitions("layer", "band", "cy", "cx")
        .write.mode("overwrite").partitionBy("layer").parquet(f"{base}/mosaic"))

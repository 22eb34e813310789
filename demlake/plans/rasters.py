"""Jobs over raster files: block ingest, nodata handling, regional mosaics, masks, the
vertical-datum shift, resampling onto the fine grid, retiling and water-mask morphology.

Every job reads the catalog, the registry and the blocks of a folder and returns a
DataFrame; ``build_*`` functions also write their outputs. The ``*_SQL`` constants state
the same results over the raw tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.functions import grid
from demlake.functions.values import change_geoid, height_difference, quality_masked, to_byte, to_orthometric
from demlake.operators import align, morphology, resample
from demlake.operators import mosaic as mos
from demlake.sources import blocks as blk
from demlake.sources import catalog as cat
from demlake.sources.tables import read_table

FINE_STACK = (
    ("lidar", 1, "lidar"), ("tdemx", 1, "tdemx"),
    ("s1", 1, "s1vv"), ("s1", 2, "s1vh"), ("s1", 3, "s1a"),
    ("s2", 1, "s2r"), ("s2", 2, "s2g"), ("s2", 3, "s2b"),
    ("ethm", 1, "ethm"), ("eths", 1, "eths"), ("wsf", 1, "wsf"), ("esawc", 1, "esawc"),
    ("tdxcom", 1, "tdxcom"), ("tdxcov", 1, "tdxcov"), ("tdxwam", 1, "tdxwam"), ("tdxfnf", 1, "tdxfnf"),
)
WATER = (1, 2, 3)
MASKS = {"copwbm": "wbm", "tdxcom": "com"}


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "raster_catalog"), read_table(spark, folder, "layer_registry"),
            read_table(spark, folder, "raster_blocks"))


# --- SQL building blocks ----------------------------------------------------------------------

_NAN_RAW = "(lower(CAST(raw AS VARCHAR)) LIKE '%nan%')"
_FILES_CTE = """files AS (
  SELECT c.raster_id, c.path, r.layer, CAST(round(1 / c.xres) AS BIGINT) AS cpd,
    CAST(round((c.x0 + 180) * round(1 / c.xres)) AS BIGINT) AS cx0,
    CAST(round((90 - c.y0) * round(1 / c.xres)) AS BIGINT) AS cy0, c.nodata
  FROM raster_catalog c JOIN layer_registry r
    ON starts_with(c.path, '/') AND len(split(c.path, '/')) = 6 AND split(c.path, '/')[4] = r.path_token
  WHERE ends_with(c.path, '.tif'))"""
_GOOD_CTE = """good AS (SELECT DISTINCT ON (raster_id, band, block_x, block_y) * FROM raster_blocks
  WHERE cells IS NOT NULL AND len(cells) = width * height)"""
_CELLS_CTE = """cells AS (SELECT raster_id, band, block_x, block_y, width, unnest(cells) AS raw,
  unnest(range(len(cells))) AS k FROM good)"""


def _mosaic_ctes(layers: tuple[str, ...] | None = None, present_only: bool = True) -> str:
    where = f"WHERE f.layer IN ({', '.join(repr(x) for x in layers)})" if layers else ""
    keep = "WHERE v IS NOT NULL" if present_only else ""
    return f"""{_FILES_CTE}, {_GOOD_CTE}, {_CELLS_CTE},
vals AS (SELECT f.layer, c.band, f.cpd, f.cx0 + 64 * c.block_x + c.k % c.width AS cx,
    f.cy0 + 64 * c.block_y + c.k // c.width AS cy, f.path,
    CASE WHEN {_NAN_RAW} OR c.raw = CAST(f.nodata AS FLOAT) THEN NULL ELSE CAST(c.raw AS DOUBLE) END AS v
  FROM cells c JOIN files f USING (raster_id) {where}),
mosaic AS (SELECT layer, band, cpd, cx, cy, arg_max(v, path) AS v FROM vals {keep}
  GROUP BY layer, band, cpd, cx, cy)"""


# --- block ingest and nodata ------------------------------------------------------------------

def raster_block_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One pixel row per file cell and band of every good block, sentinels and NaN as null."""
    catalog, _, blocks = _inputs(spark, folder)
    return blk.pixel_rows(catalog, blocks)


def build_raster_block_ingest(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Ingest job: write pixel rows partitioned by raster and quarantine bad blocks."""
    catalog, _, blocks = _inputs(spark, folder)
    bad = blk.quarantine(blocks)
    blk.write_pixel_rows(blk.pixel_rows(catalog, blocks), bad, out_dir)
    return {"quarantined": spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").count()}


RASTER_BLOCK_INGEST_SQL = f"""
WITH {_GOOD_CTE}, {_CELLS_CTE}
SELECT c.raster_id, c.band, CAST(64 * c.block_x + c.k % c.width AS INTEGER) AS col,
  CAST(64 * c.block_y + c.k // c.width AS INTEGER) AS "row",
  r.x0 + (64 * c.block_x + c.k % c.width + 0.5) * r.xres AS x,
  r.y0 + (64 * c.block_y + c.k // c.width + 0.5) * r.yres AS y,
  CASE WHEN {_NAN_RAW} OR c.raw = CAST(r.nodata AS FLOAT) THEN NULL ELSE CAST(c.raw AS DOUBLE) END AS v
FROM cells c JOIN raster_catalog r USING (raster_id)
"""


def _good_float_cells(spark, folder, where) -> DataFrame:
    catalog, _, blocks = _inputs(spark, folder)
    files = catalog.where(where).select("raster_id", "nodata")
    good = blk.good_blocks(blocks.join(files.select("raster_id"), "raster_id", "left_semi")).join(files, "raster_id")
    return blk.explode_cells(good, keep=("nodata",))


def set_nodata(spark: SparkSession, folder: str, ndv: float = -9999.0) -> DataFrame:
    """Declare one sentinel for all Float32 rasters; count what becomes missing and what
    the previous tag marked."""
    cells = _good_float_cells(spark, folder, F.col("dtype") == "Float32")
    raw = F.col("raw")
    missing = F.isnan(raw) | (raw == F.lit(ndv).cast("float"))
    old = F.coalesce(raw == F.col("nodata").cast("float"), F.lit(False))
    return cells.groupBy("raster_id", "band").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias("n_missing"),
        F.sum(F.when(old, 1).otherwise(0)).cast("bigint").alias("n_old_tag"),
    )


SET_NODATA_SQL = f"""
WITH {_GOOD_CTE}, {_CELLS_CTE}
SELECT c.raster_id, c.band, COUNT(*) AS n_cells,
  SUM(CASE WHEN {_NAN_RAW} OR c.raw = CAST(-9999 AS FLOAT) THEN 1 ELSE 0 END) AS n_missing,
  SUM(CASE WHEN c.raw = CAST(r.nodata AS FLOAT) THEN 1 ELSE 0 END) AS n_old_tag
FROM cells c JOIN raster_catalog r USING (raster_id) WHERE r.dtype = 'Float32' GROUP BY c.raster_id, c.band
"""


def unset_nodata(spark: SparkSession, folder: str) -> DataFrame:
    """Drop nodata tags: value range per raster band when only NaN is missing, and how many
    cells the tag used to hide."""
    cells = _good_float_cells(spark, folder, F.col("crs").isNotNull())
    raw = F.col("raw")
    v = F.when(~F.isnan(raw), raw.cast("double"))
    tagged = F.coalesce(raw == F.col("nodata").cast("float"), F.lit(False))
    return cells.groupBy("raster_id", "band").agg(
        F.count(v).alias("n_valid"),
        F.min(v).alias("vmin"),
        F.max(v).alias("vmax"),
        F.sum(F.when(tagged, 1).otherwise(0)).cast("bigint").alias("n_tagged"),
    )


UNSET_NODATA_SQL = f"""
WITH {_GOOD_CTE}, {_CELLS_CTE},
x AS (SELECT c.raster_id, c.band, c.raw, r.nodata, CASE WHEN {_NAN_RAW} THEN NULL ELSE CAST(c.raw AS DOUBLE) END AS v
      FROM cells c JOIN raster_catalog r USING (raster_id) WHERE r.crs IS NOT NULL)
SELECT raster_id, band, COUNT(v) AS n_valid, MIN(v) AS vmin, MAX(v) AS vmax,
  SUM(CASE WHEN raw = CAST(nodata AS FLOAT) THEN 1 ELSE 0 END) AS n_tagged
FROM x GROUP BY raster_id, band
"""


# --- mosaics -------------------------------------------------------------------------------------

def regional_mosaics(spark: SparkSession, folder: str, layers=None) -> DataFrame:
    """Per layer, all files merged on the layer's native grid; later paths win."""
    catalog, registry, blocks = _inputs(spark, folder)
    return mos.regional_mosaic(catalog, registry, blocks, layers)


def build_regional_mosaics(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Mosaic job: quarantine bad blocks, write each layer's mosaic partitioned by layer and
    the catalog of files used per layer."""
    catalog, registry, blocks = _inputs(spark, folder)
    base = out_dir.rstrip("/")
    files = mos.placed_files(catalog, registry)
    bad = blk.quarantine(blocks.join(files.select("raster_id"), "raster_id", "left_semi"))
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    used = files.select("layer", "raster_id", "path", "cpd", "cx0", "cy0", "width", "height")
    mos.write_mosaics(mos.regional_mosaic(catalog, registry, blocks), used, base)


REGIONAL_MOSAICS_SQL = f"""
WITH {_mosaic_ctes()}
SELECT layer, CAST(band AS INTEGER) AS band, CAST(cpd AS INTEGER) AS cpd, cx, cy, v FROM mosaic
"""


def _grids(spark, folder) -> dict[str, int]:
    catalog, registry, _ = _inputs(spark, folder)
    return mos.layer_grids(catalog, registry)


def _layer_band(spark, folder, layers) -> DataFrame:
    catalog, registry, blocks = _inputs(spark, folder)
    return mos.regional_mosaic(catalog, registry, blocks, layers)


# --- quality mask, valid counts, stack, datum shift ----------------------------------------------

def _surface_cells(spark, folder, columns: dict[str, str]) -> DataFrame:
    """Fine cells with a radar surface (``dem``), each with the first band of other layers under its centre (layer: name).

    The blocks of all layers are read and shuffled once."""
    catalog, registry, blocks = _inputs(spark, folder)
    columns = {"tdemx": "dem", **columns}
    mos.layer_grids(catalog, registry, columns)
    wanted = spark.createDataFrame([(layer,) for layer in columns], "layer string")
    tiles = mos.layer_tiles(catalog, registry, "tdemx")
    dealt = align.dealt_blocks(catalog, registry, blocks, wanted, tiles, copy_all=True)
    return align.wide_cells(dealt, [(layer, 1, name) for layer, name in columns.items()]).where(F.col("dem").isNotNull())


def _masked(cells: DataFrame) -> DataFrame:
    """Surface cells with their masks as whole numbers and the masked surface."""
    coded = cells.withColumns({"wbm": F.col("wbm").cast("int"), "com": F.col("com").cast("int")})
    return coded.withColumn("masked", quality_masked("dem", "wbm", "com"))


def quality_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Radar surface cells masked where missing, water or inconsistent."""
    return _masked(_surface_cells(spark, folder, MASKS)).select("gx", "gy", "dem", "wbm", "com", "masked")


_QUALITY_CTE = f"""{_mosaic_ctes(("tdemx", "copwbm", "tdxcom"))},
t AS (SELECT cx AS gx, cy AS gy, v AS dem FROM mosaic WHERE layer = 'tdemx' AND band = 1),
w AS (SELECT cx, cy, cpd, v FROM mosaic WHERE layer = 'copwbm' AND band = 1),
m AS (SELECT cx, cy, cpd, v FROM mosaic WHERE layer = 'tdxcom' AND band = 1),
q AS (SELECT t.gx, t.gy, t.dem, CAST(w.v AS INTEGER) AS wbm, CAST(m.v AS INTEGER) AS com
      FROM t LEFT JOIN w ON w.cx = floor((t.gx + 0.5) * w.cpd / 9000) AND w.cy = floor((t.gy + 0.5) * w.cpd / 9000)
             LEFT JOIN m ON m.cx = floor((t.gx + 0.5) * m.cpd / 9000) AND m.cy = floor((t.gy + 0.5) * m.cpd / 9000)),
qm AS (SELECT *, CASE WHEN dem IS NULL OR COALESCE(wbm IN (1, 2, 3), false) OR com IS NULL OR com IN (0, 1)
                      THEN NULL ELSE dem END AS masked FROM q)"""

QUALITY_MASK_SQL = f"WITH {_QUALITY_CTE} SELECT gx, gy, dem, wbm, com, masked FROM qm"


def valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tile, valid radar surface cells before and after the quality mask."""
    q = _masked(_surface_cells(spark, folder, MASKS))
    lon = F.floor(grid.centre_x("gx")).cast("int")
    lat = F.floor(grid.centre_y("gy")).cast("int")
    agg = q.groupBy(grid.tile_name(lon, lat).alias("tile")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("dem").alias("n_valid"), F.count("masked").alias("n_masked_valid"))
    kept = F.when(F.col("n_valid") > 0, F.col("n_masked_valid") / F.col("n_valid"))
    return agg.withColumn("kept", kept)


VALID_COUNTS_SQL = f"""
WITH {_QUALITY_CTE},
tl AS (SELECT *, CAST(floor(-180 + (gx + 0.5) / 9000) AS INTEGER) AS lon, CAST(floor(90 - (gy + 0.5) / 9000) AS INTEGER) AS lat FROM qm)
SELECT (CASE WHEN lat >= 0 THEN 'N' ELSE 'S' END) || lpad(CAST(abs(lat) AS VARCHAR), 2, '0') || '_' ||
       (CASE WHEN lon >= 0 THEN 'E' ELSE 'W' END) || CAST(abs(lon) AS VARCHAR) AS tile,
  COUNT(*) AS n_cells, COUNT(dem) AS n_valid, COUNT(masked) AS n_masked_valid,
  CASE WHEN COUNT(dem) > 0 THEN COUNT(masked) / COUNT(dem) END AS kept
FROM tl GROUP BY 1
"""


def stack_fine_layers(spark: SparkSession, folder: str) -> DataFrame:
    """All fine-grid layers aligned into one wide row per cell: one union and one
    aggregate on the cell key, instead of a join per layer."""
    layers = sorted({layer for layer, _, _ in FINE_STACK})
    mosaic = _layer_band(spark, folder, layers).where(F.col("cpd") == grid.FINE_CPD)
    aggs = [F.max(F.when((F.col("layer") == layer) & (F.col("band") == band), F.col("v"))).alias(name)
            for layer, band, name in FINE_STACK]
    return mosaic.groupBy(F.col("cx").alias("gx"), F.col("cy").alias("gy")).agg(*aggs)


STACK_FINE_LAYERS_SQL = (
    f"WITH {_mosaic_ctes(tuple(sorted({x for x, _, _ in FINE_STACK})))} SELECT cx AS gx, cy AS gy, "
    + ", ".join(f"MAX(CASE WHEN layer = '{layer}' AND band = {band} THEN v END) AS {name}" for layer, band, name in FINE_STACK)
    + " FROM mosaic WHERE cpd = 9000 GROUP BY cx, cy"
)


def datum_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Radar surface and LiDAR ground on one geoid, and their difference, the label."""
    layers = MASKS | {"lidar": "lidar", "egm08": "egm08", "lgeoid": "lgeoid"}
    cells = _masked(_surface_cells(spark, folder, layers)).where(F.col("lidar").isNotNull())
    tdx = to_orthometric("masked", "egm08")
    lid = change_geoid("lidar", from_geoid="lgeoid", to_geoid="egm08")
    return cells.select("gx", "gy", tdx.alias("tdx"), lid.alias("lidar_egm08"), height_difference(tdx, lid).alias("zdif"))


DATUM_SHIFT_SQL = f"""
WITH {_QUALITY_CTE.replace("('tdemx', 'copwbm', 'tdxcom')", "('tdemx', 'copwbm', 'tdxcom', 'lidar', 'egm08', 'lgeoid')")},
l AS (SELECT cx AS gx, cy AS gy, v AS lidar FROM mosaic WHERE layer = 'lidar' AND band = 1),
e AS (SELECT cx, cy, cpd, v FROM mosaic WHERE layer = 'egm08' AND band = 1),
g AS (SELECT cx, cy, cpd, v FROM mosaic WHERE layer = 'lgeoid' AND band = 1),
j AS (SELECT qm.gx, qm.gy, qm.masked, l.lidar, e.v AS egm08, g.v AS lgeoid FROM qm JOIN l USING (gx, gy)
      LEFT JOIN e ON e.cx = floor((qm.gx + 0.5) * e.cpd / 9000) AND e.cy = floor((qm.gy + 0.5) * e.cpd / 9000)
      LEFT JOIN g ON g.cx = floor((qm.gx + 0.5) * g.cpd / 9000) AND g.cy = floor((qm.gy + 0.5) * g.cpd / 9000))
SELECT gx, gy, masked - egm08 AS tdx, lidar + lgeoid - egm08 AS lidar_egm08,
  (masked - egm08) - (lidar + lgeoid - egm08) AS zdif FROM j
"""


# --- resampling ---------------------------------------------------------------------------------

def _source(spark, folder, layer, band=1):
    grids = _grids(spark, folder)
    mosaic = _layer_band(spark, folder, [layer])
    src = mosaic.where(F.col("band") == band).select("band", "cx", "cy", "v")
    return src, grids.get(layer)


def _empty_fine(spark) -> DataFrame:
    return spark.createDataFrame([], "gx bigint, gy bigint, v double")


def regrid_nearest(spark: SparkSession, folder: str, layer: str = "copwbm") -> DataFrame:
    """A categorical layer on the fine grid: each fine cell copies the source cell under its centre."""
    src, cpd = _source(spark, folder, layer)
    if cpd is None:
        return _empty_fine(spark)
    return resample.regrid_nearest(src, cpd).select("gx", "gy", "v")


def regrid_bilinear(spark: SparkSession, folder: str, layer: str = "cop") -> DataFrame:
    """A continuous layer on the fine grid with a 2x2 linear kernel."""
    src, cpd = _source(spark, folder, layer)
    if cpd is None:
        return _empty_fine(spark)
    return resample.regrid_kernel(src, cpd, "bilinear").select("gx", "gy", "v")


def regrid_cubicspline(spark: SparkSession, folder: str, layer: str = "cop") -> DataFrame:
    """A continuous layer on the fine grid with a cubic B-spline kernel."""
    src, cpd = _source(spark, folder, layer)
    if cpd is None:
        return _empty_fine(spark)
    return resample.regrid_kernel(src, cpd, "cubicspline").select("gx", "gy", "v")


def _nearest_targets_sql(layer: str) -> str:
    return f"""{_mosaic_ctes((layer,))},
src AS (SELECT cx, cy, cpd, v FROM mosaic WHERE layer = '{layer}' AND band = 1),
tg AS (SELECT gx, gy, v, cpd FROM src,
   range(CAST(ceil((18000 * cx - cpd) / (2.0 * cpd)) AS BIGINT), CAST(ceil((18000 * (cx + 1) - cpd) / (2.0 * cpd)) AS BIGINT)) r1(gx),
   range(CAST(ceil((18000 * cy - cpd) / (2.0 * cpd)) AS BIGINT), CAST(ceil((18000 * (cy + 1) - cpd) / (2.0 * cpd)) AS BIGINT)) r2(gy))"""


REGRID_NEAREST_SQL = f"WITH {_nearest_targets_sql('copwbm')} SELECT gx, gy, v FROM tg"


def _kernel_sql(layer: str, kernel: str) -> str:
    if kernel == "bilinear":
        k = "greatest(0, 1 - {t})"
    else:
        k = "(CASE WHEN {t} < 1 THEN (4 - 6 * {t} * {t} + 3 * {t} * {t} * {t}) / 6 WHEN {t} < 2 THEN pow(2 - {t}, 3) / 6 ELSE 0 END)"
    wx, wy = k.format(t="ta"), k.format(t="tb")
    return f"""WITH {_nearest_targets_sql(layer)},
tu AS (SELECT gx, gy, cpd, (gx + 0.5) * cpd / 9000.0 - 0.5 AS u, (gy + 0.5) * cpd / 9000.0 - 0.5 AS w FROM tg),
taps AS (SELECT gx, gy, u, w, CAST(floor(u) AS BIGINT) + ox AS tx, CAST(floor(w) AS BIGINT) + oy AS ty
         FROM tu, range(-1, 3) a(ox), range(-1, 3) b(oy)),
j AS (SELECT gx, gy, s.v, abs(u - tx) AS ta, abs(w - ty) AS tb FROM taps JOIN src s ON s.cx = tx AND s.cy = ty)
SELECT gx, gy, SUM({wx} * {wy} * v) / SUM({wx} * {wy}) AS v FROM j GROUP BY gx, gy"""


REGRID_BILINEAR_SQL = _kernel_sql("cop", "bilinear")
REGRID_CUBICSPLINE_SQL = _kernel_sql("cop", "cubicspline")


def _tile_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "tile_rasters"), read_table(spark, folder, "layer_registry"),
            read_table(spark, folder, "tile_blocks"))


def coarse_layers(spark: SparkSession, folder: str, cpd_out: int = 1200) -> DataFrame:
    """Every layer finer than ``cpd_out`` cells per degree, brought down to that grid: continuous layers are
    averaged with a spline as wide as the new cells, categorical ones copied from under the cell centre."""
    catalog, registry, blocks = _tile_inputs(spark, folder)
    finer = {layer: cpd for layer, cpd in mos.layer_grids(catalog, registry).items() if cpd > cpd_out}
    wanted = spark.createDataFrame([(layer,) for layer in finer], "layer string")
    # a window reads size * cpd / cpd_out source cells per axis
    size = max(1, min(align.WINDOW, 4 * align.WINDOW * cpd_out // max(finer.values(), default=cpd_out)))
    dealt = align.dealt_blocks(catalog, registry, blocks, wanted, cpd=cpd_out, size=size)
    return align.layer_cells(dealt, cpd_out, size)


def build_coarse_layers(spark: SparkSession, folder: str, out_dir: str, cpd_out: int = 1200) -> None:
    """Write the coarse layers partitioned by layer, a large layer by many tasks."""
    (coarse_layers(spark, folder, cpd_out).repartitionByRange("layer", "band", "cy", "cx")
        .sortWithinPartitions("layer", "band", "cy", "cx").write.mode("overwrite").partitionBy("layer").parquet(out_dir))


def _on_tile_tables(sql: str) -> str:
    return sql.replace("raster_catalog", "tile_rasters").replace("raster_blocks", "tile_blocks")


_SPLINE = "(CASE WHEN {t} < 1 THEN (4 - 6 * {t} * {t} + 3 * {t} * {t} * {t}) / 6 WHEN {t} < 2 THEN pow(2 - {t}, 3) / 6 ELSE 0 END)"
COARSE_LAYERS_SQL = f"""WITH {_on_tile_tables(_mosaic_ctes())},
src AS (SELECT m.*, r.kind, cpd / 1200.0 AS s FROM mosaic m JOIN layer_registry r USING (layer) WHERE cpd > 1200),
tg AS (SELECT layer, band, kind, s, v, floor((cx + 0.5) / s) AS gx, floor((cy + 0.5) / s) AS gy FROM src
       WHERE floor((floor((cx + 0.5) / s) + 0.5) * s) = cx AND floor((floor((cy + 0.5) / s) + 0.5) * s) = cy),
near AS (SELECT layer, band, gx, gy, src.v, abs((gx + 0.5) * tg.s - 0.5 - cx) / tg.s AS ta, abs((gy + 0.5) * tg.s - 0.5 - cy) / tg.s AS tb
         FROM tg JOIN src USING (layer, band) WHERE tg.kind <> 'categorical'),
both_axes AS (SELECT layer, band, gx, gy, v, {_SPLINE.format(t="ta")} * {_SPLINE.format(t="tb")} AS w FROM near WHERE ta < 2 AND tb < 2)
SELECT layer, CAST(band AS INTEGER) AS band, CAST(gx AS BIGINT) AS cx, CAST(gy AS BIGINT) AS cy, v FROM tg WHERE kind = 'categorical'
UNION ALL
SELECT layer, CAST(band AS INTEGER), CAST(gx AS BIGINT), CAST(gy AS BIGINT), SUM(w * v) / SUM(w) FROM both_axes GROUP BY 1, 2, 3, 4"""


def overlap_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of files of one layer and per band, how far their values differ where both have one."""
    return mos.overlap_differences(*_tile_inputs(spark, folder))


OVERLAP_DIFFERENCES_SQL = f"""WITH {_on_tile_tables(_mosaic_ctes())},
pairs AS (SELECT a.layer, a.band, a.path AS path_a, b.path AS path_b, a.v AS va, b.v - a.v AS e, r.kind = 'continuous' AS smooth
          FROM (SELECT DISTINCT * FROM vals) a JOIN (SELECT DISTINCT * FROM vals) b USING (layer, band, cpd, cx, cy) JOIN layer_registry r USING (layer)
          WHERE a.path < b.path AND a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT layer, CAST(band AS INTEGER) AS band, path_a, path_b, COUNT(*) AS n, COUNT(*) FILTER (e = 0) AS n_equal,
  AVG(e) FILTER (smooth) AS mean_diff, sqrt(AVG(e * e) FILTER (smooth)) AS rmse, MAX(abs(e)) FILTER (smooth) AS max_diff
FROM pairs GROUP BY layer, band, path_a, path_b"""


# --- retiling and water masks --------------------------------------------------------------------

def retile_blocks(spark: SparkSession, folder: str, layer: str = "esawc", ps: int = 256) -> DataFrame:
    """Cut a categorical mosaic into ps x ps tiles of bytes and index them; nothing is resampled."""
    src, cpd = _source(spark, folder, layer)
    if cpd is None:
        return spark.createDataFrame([], "tx bigint, ty bigint, n_cells bigint, vmin int, vmax int, "
                                         "minx double, miny double, maxx double, maxy double")
    cells = src.select((F.floor(F.col("cx") / ps)).cast("bigint").alias("tx"),
                       (F.floor(F.col("cy") / ps)).cast("bigint").alias("ty"), "cx", "cy", to_byte("v").alias("b"))
    agg = cells.groupBy("tx", "ty").agg(
        F.count(F.lit(1)).alias("n_cells"), F.min("b").alias("vmin"), F.max("b").alias("vmax"),
        F.min("cx").alias("_x0"), F.max("cx").alias("_x1"), F.min("cy").alias("_y0"), F.max("cy").alias("_y1"))
    return agg.select(
        "tx", "ty", "n_cells", "vmin", "vmax",
        (F.col("_x0") / cpd - 180.0).alias("minx"), (90.0 - (F.col("_y1") + 1) / cpd).alias("miny"),
        ((F.col("_x1") + 1) / cpd - 180.0).alias("maxx"), (90.0 - F.col("_y0") / cpd).alias("maxy"))


RETILE_BLOCKS_SQL = f"""
WITH {_mosaic_ctes(('esawc',))},
b AS (SELECT cx, cy, cpd, CASE WHEN v IS NULL THEN NULL ELSE CAST(least(greatest(round(v), 0), 255) AS INTEGER) END AS b
      FROM mosaic WHERE layer = 'esawc' AND band = 1)
SELECT cx // 256 AS tx, cy // 256 AS ty, COUNT(*) AS n_cells, MIN(b) AS vmin, MAX(b) AS vmax,
  MIN(cx) / MAX(cpd) - 180 AS minx, 90 - (MAX(cy) + 1) / MAX(cpd) AS miny,
  (MAX(cx) + 1) / MAX(cpd) - 180 AS maxx, 90 - MIN(cy) / MAX(cpd) AS maxy
FROM b GROUP BY 1, 2
"""


def _water(spark, folder, layer="copwbm") -> DataFrame:
    """All cells of the water mask's files, on where the merged value says water."""
    catalog, registry, blocks = _inputs(spark, folder)
    cells = mos.layer_cells(catalog, registry, blocks, [layer], present_only=False)
    latest = F.max_by("v", F.when(F.col("v").isNotNull(), F.struct("path", "raster_id")))
    merged = cells.groupBy("cx", "cy").agg(latest.alias("v"))
    return merged.select("cx", "cy", F.coalesce(F.col("v").isin(*[float(w) for w in WATER]), F.lit(False)).alias("on"))


def water_mask_dilate(spark: SparkSession, folder: str) -> DataFrame:
    """The water mask grown by one cell in the four axis directions."""
    return morphology.dilate(_water(spark, folder)).where("on").select("cx", "cy")


def water_mask_close(spark: SparkSession, folder: str) -> DataFrame:
    """The water mask closed (dilate then erode) and united with the original water."""
    return morphology.close_keep(_water(spark, folder)).where("on").select("cx", "cy")


_WATER_CTE = f"""{_mosaic_ctes(('copwbm',))},
ext AS (SELECT DISTINCT cx, cy FROM vals),
wat AS (SELECT cx, cy FROM mosaic WHERE v IN (1, 2, 3) AND v IS NOT NULL),
offs AS (SELECT * FROM (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)) o(dx, dy)),
dil AS (SELECT DISTINCT e.cx, e.cy FROM wat w CROSS JOIN offs JOIN ext e ON e.cx = w.cx + dx AND e.cy = w.cy + dy)"""

WATER_MASK_DILATE_SQL = f"WITH {_WATER_CTE} SELECT cx, cy FROM dil"

WATER_MASK_CLOSE_SQL = f"""WITH {_WATER_CTE},
ero AS (SELECT d.cx + dx AS cx, d.cy + dy AS cy FROM dil d, offs GROUP BY 1, 2 HAVING COUNT(*) = 5)
SELECT cx, cy FROM ero UNION SELECT cx, cy FROM wat
"""

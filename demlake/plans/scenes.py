"""Jobs over satellite scenes: catalog versions, filters, cloud mask, clipping, footprint
joins, per-region composites and per-cell mosaics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.functions import grid
from demlake.functions.values import cloud_clear
from demlake.operators import scenes as sc
from demlake.operators.outputs import computed_once, write_partitions_once
from demlake.sources.tables import read_table


def _scenes(spark, folder) -> DataFrame:
    return read_table(spark, folder, "scenes")


def _pixels(spark, folder) -> DataFrame:
    return read_table(spark, folder, "scene_pixels")


def _regions(spark, folder) -> DataFrame:
    return sc.region_bounds(read_table(spark, folder, "patch_regions"))


_LATEST = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY ingested_at DESC) AS rn
  FROM scenes) t WHERE rn = 1)"""
_NAN = "(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"
_REGIONS = """(SELECT location, tile, list_min(list_transform(ring, lambda p: p.x)) AS minx, list_min(list_transform(ring, lambda p: p.y)) AS miny,
  list_max(list_transform(ring, lambda p: p.x)) AS maxx, list_max(list_transform(ring, lambda p: p.y)) AS maxy, ring
  FROM (SELECT DISTINCT ON (location) * FROM patch_regions) d)"""
_PIXELS = "(SELECT DISTINCT ON (scene_id, gx, gy) * FROM scene_pixels)"
RADAR_WHERE = ("collection = 'radar_grd' AND instrument_mode = 'IW' AND ts >= TIMESTAMP '2019-01-01' "
               "AND ts < TIMESTAMP '2022-12-01' AND list_contains(polarisations, 'VV') AND orbit_pass = 'ASCENDING' "
               "AND resolution_m = 10")
OPTICAL_WHERE = ("collection = 'optical_l2a' AND ts >= TIMESTAMP '2021-01-01' AND ts < TIMESTAMP '2022-01-01' "
                 "AND cloud_pct <= 10")


# --- catalog --------------------------------------------------------------------------------

def scene_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per scene with the number of versions seen."""
    return sc.latest_versions(_scenes(spark, folder))


SCENE_CATALOG_UPSERT_SQL = f"""
SELECT l.scene_id, scene_name, collection, instrument_mode, orbit_pass, polarisations, resolution_m, cloud_pct, ts,
  minx, miny, maxx, maxy, ingested_at, v.versions
FROM {_LATEST} l JOIN (SELECT scene_id, COUNT(DISTINCT ingested_at) AS versions FROM scenes GROUP BY scene_id) v USING (scene_id)
"""


def region_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding rectangle and output name of each patch region."""
    return _regions(spark, folder)


REGION_BOUNDS_SQL = f"""
SELECT location, tile, minx, miny, maxx, maxy,
  CAST(len(list_distinct(list_transform(ring, lambda p: {{'x': p.x, 'y': p.y}}))) AS INTEGER) AS n_vertices,
  location || '.tif' AS out_name
FROM {_REGIONS} r
"""


# --- scans and filters -------------------------------------------------------------------

def scene_scan(spark: SparkSession, folder: str, collection: str = "radar_grd") -> DataFrame:
    """Pixels of one collection with its bands as positional value columns b1..b5."""
    bands = list(sc.COLLECTION_BANDS[collection])
    ids = _scenes(spark, folder).where(F.col("collection") == collection).select("scene_id").distinct()
    px = _pixels(spark, folder).select("scene_id", "gx", "gy", *bands).join(ids, "scene_id", "left_semi")
    px = px.dropDuplicates(["scene_id", "gx", "gy"])
    vals = [F.col(b).cast("double").alias(f"b{i + 1}") for i, b in enumerate(bands)]
    vals += [F.lit(None).cast("double").alias(f"b{i + 1}") for i in range(len(bands), 5)]
    return px.select("scene_id", "gx", "gy", *vals)


SCENE_SCAN_SQL = """
SELECT scene_id, gx, gy, CAST(vv AS DOUBLE) AS b1, CAST(vh AS DOUBLE) AS b2, CAST(angle AS DOUBLE) AS b3,
  CAST(NULL AS DOUBLE) AS b4, CAST(NULL AS DOUBLE) AS b5
FROM (SELECT DISTINCT ON (scene_id, gx, gy) * FROM scene_pixels) p
WHERE scene_id IN (SELECT scene_id FROM scenes WHERE collection = 'radar_grd')
"""


def radar_scene_filter(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Radar scenes by mode, date range, polarisation, orbit pass and resolution."""
    return sc.radar_filter(_scenes(spark, folder), **params).select("scene_id", "ts", "polarisations")


RADAR_SCENE_FILTER_SQL = f"SELECT scene_id, ts, polarisations FROM {_LATEST} l WHERE {RADAR_WHERE}"


def optical_scene_filter(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Optical scenes of a date range at most ``cloud`` percent cloudy."""
    return sc.optical_filter(_scenes(spark, folder), **params).select("scene_id", "ts", "cloud_pct")


OPTICAL_SCENE_FILTER_SQL = f"SELECT scene_id, ts, cloud_pct FROM {_LATEST} l WHERE {OPTICAL_WHERE}"


def cloud_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Optical pixels with cloud and cirrus masked and bands as reflectance."""
    px = _pixels(spark, folder).where(F.col("b2").isNotNull()).dropDuplicates(["scene_id", "gx", "gy"])
    return px.select("scene_id", "gx", "gy", cloud_clear("qa60").alias("clear"),
                     sc.reflectance("b2").alias("b2r"), sc.reflectance("b3").alias("b3r"), sc.reflectance("b4").alias("b4r"))


CLOUD_MASK_SQL = f"""
SELECT scene_id, gx, gy, COALESCE(qa60 IS NOT NULL AND (qa60 & 3072) = 0, false) AS clear,
  CASE WHEN qa60 IS NOT NULL AND (qa60 & 3072) = 0 THEN b2 / 10000.0 END AS b2r,
  CASE WHEN qa60 IS NOT NULL AND (qa60 & 3072) = 0 THEN b3 / 10000.0 END AS b3r,
  CASE WHEN qa60 IS NOT NULL AND (qa60 & 3072) = 0 THEN b4 / 10000.0 END AS b4r
FROM {_PIXELS} p WHERE b2 IS NOT NULL
"""


def clip_pixels(spark: SparkSession, folder: str, minx=100.0, miny=20.0, maxx=100.5, maxy=20.5) -> DataFrame:
    """Scene pixels whose cell centre lies in a half-open rectangle.

    The rectangle is first widened to a key range on gx and gy, which Parquet can prune on,
    and then tested exactly on the cell centre.
    """
    gx0 = int(grid.FINE_CPD * (minx + 180.0)) - 2
    gx1 = int(grid.FINE_CPD * (maxx + 180.0)) + 2
    gy0 = int(grid.FINE_CPD * (90.0 - maxy)) - 2
    gy1 = int(grid.FINE_CPD * (90.0 - miny)) + 2
    px = _pixels(spark, folder).select("scene_id", "gx", "gy").where(
        F.col("gx").between(gx0, gx1) & F.col("gy").between(gy0, gy1))
    px = px.withColumn("x", grid.centre_x("gx")).withColumn("y", grid.centre_y("gy"))
    px = px.where((F.col("x") >= minx) & (F.col("x") < maxx) & (F.col("y") >= miny) & (F.col("y") < maxy))
    return px.dropDuplicates(["scene_id", "gx", "gy"])


CLIP_PIXELS_SQL = """
SELECT DISTINCT scene_id, gx, gy, -180 + (gx + 0.5) / 9000 AS x, 90 - (gy + 0.5) / 9000 AS y FROM scene_pixels
WHERE -180 + (gx + 0.5) / 9000 >= 100.0 AND -180 + (gx + 0.5) / 9000 < 100.5
  AND 90 - (gy + 0.5) / 9000 >= 20.0 AND 90 - (gy + 0.5) / 9000 < 20.5
"""


def footprint_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (scene, region) pair whose boxes meet."""
    return sc.footprint_pairs(sc.latest_versions(_scenes(spark, folder)), _regions(spark, folder))


FOOTPRINT_JOIN_SQL = f"""
SELECT s.scene_id, r.location, s.collection FROM {_LATEST} s JOIN {_REGIONS} r
  ON s.minx <= r.maxx AND r.minx <= s.maxx AND s.miny <= r.maxy AND r.miny <= s.maxy
"""


# --- composites -------------------------------------------------------------------------------

def radar_patch_composites(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the latest present VV, VH and angle per cell over qualifying radar scenes."""
    serving = sc.radar_filter(_scenes(spark, folder))
    px = sc.region_pixels(_pixels(spark, folder), serving, _regions(spark, folder), ["vv", "vh", "angle"])
    return px.groupBy("location", "gx", "gy").agg(
        *[sc.latest_present(F.col(b).cast("double"), sc.float_present(b)).alias(b) for b in ("vv", "vh", "angle")])


def optical_patch_composites(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the per-cell median RGB of clear pixels of 2021 optical scenes."""
    serving = sc.optical_filter(_scenes(spark, folder))
    px = sc.region_pixels(_pixels(spark, folder), serving, _regions(spark, folder), ["b2", "b3", "b4", "qa60"])
    # one shuffle: clustering by the cell key serves both the de-duplication and the median
    px = px.repartition("location", "gx", "gy").dropDuplicates(["location", "gx", "gy", "scene_id"])
    return px.groupBy("location", "gx", "gy").agg(
        F.median(sc.reflectance("b4")).alias("s2r"), F.median(sc.reflectance("b3")).alias("s2g"),
        F.median(sc.reflectance("b2")).alias("s2b"))


def elevation_patch_composites(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the latest present value of each of the five elevation bands."""
    serving = sc.elevation_filter(_scenes(spark, folder))
    bands = ["dem", "hem", "edm", "flm", "wbm"]
    px = sc.region_pixels(_pixels(spark, folder), serving, _regions(spark, folder), bands)
    return px.groupBy("location", "gx", "gy").agg(
        sc.latest_present(F.col("dem").cast("double"), sc.float_present("dem")).alias("dem"),
        sc.latest_present(F.col("hem").cast("double"), sc.float_present("hem")).alias("hem"),
        *[sc.latest_present(b, F.col(b).isNotNull()).alias(b) for b in ("edm", "flm", "wbm")])


def _region_join_sql(where: str, bands: str) -> str:
    return f"""s AS (SELECT * FROM {_LATEST} l WHERE {where}),
r AS {_REGIONS},
j AS (SELECT r.location, p.gx, p.gy, s.ts, s.scene_id, {bands}
      FROM {_PIXELS} p JOIN s USING (scene_id) JOIN r
      ON s.minx <= r.maxx AND r.minx <= s.maxx AND s.miny <= r.maxy AND r.miny <= s.maxy
     AND -180 + (p.gx + 0.5) / 9000 >= r.minx AND -180 + (p.gx + 0.5) / 9000 < r.maxx
     AND 90 - (p.gy + 0.5) / 9000 >= r.miny AND 90 - (p.gy + 0.5) / 9000 < r.maxy)"""


def _latest_sql(v: str, present: str) -> str:
    return f"arg_max(CASE WHEN {present} THEN CAST({v} AS DOUBLE) END, CASE WHEN {present} THEN {{'t': ts, 'i': scene_id}} END)"


def _fp(c: str, sentinel: bool = True) -> str:
    s = f"{c} IS NOT NULL AND NOT {_NAN.format(c=c)}"
    return s + (f" AND {c} <> -9999" if sentinel else "")


RADAR_PATCH_COMPOSITES_SQL = f"""WITH {_region_join_sql(RADAR_WHERE, 'p.vv, p.vh, p.angle')}
SELECT location, gx, gy, {_latest_sql('vv', _fp('vv'))} AS vv, {_latest_sql('vh', _fp('vh'))} AS vh,
  {_latest_sql('angle', _fp('angle'))} AS angle FROM j GROUP BY location, gx, gy"""

_CLEAR = "qa60 IS NOT NULL AND (qa60 & 3072) = 0"
OPTICAL_PATCH_COMPOSITES_SQL = f"""WITH {_region_join_sql(OPTICAL_WHERE, 'p.b2, p.b3, p.b4, p.qa60')}
SELECT location, gx, gy, median(CASE WHEN {_CLEAR} THEN b4 / 10000.0 END) AS s2r,
  median(CASE WHEN {_CLEAR} THEN b3 / 10000.0 END) AS s2g, median(CASE WHEN {_CLEAR} THEN b2 / 10000.0 END) AS s2b
FROM j GROUP BY location, gx, gy"""

ELEVATION_PATCH_COMPOSITES_SQL = f"""WITH {_region_join_sql("collection = 'elevation_glo30'", 'p.dem, p.hem, p.edm, p.flm, p.wbm')}
SELECT location, gx, gy, {_latest_sql('dem', _fp('dem'))} AS dem, {_latest_sql('hem', _fp('hem'))} AS hem,
  CAST({_latest_sql('edm', 'edm IS NOT NULL')} AS SMALLINT) AS edm,
  CAST({_latest_sql('flm', 'flm IS NOT NULL')} AS SMALLINT) AS flm,
  CAST({_latest_sql('wbm', 'wbm IS NOT NULL')} AS SMALLINT) AS wbm
FROM j GROUP BY location, gx, gy"""


def write_region_composites(composites: DataFrame, out_dir: str) -> int:
    """Write one output per region, partitioned by location; regions already finished by an
    earlier run are skipped. Returns how many regions were written now."""
    return write_partitions_once(computed_once(composites, "location", out_dir), "location", out_dir, within=("gy", "gx"))


EXPORT_CPD = 3600  # about 30 m
EXPORT_BANDS = ("vv", "vh", "angle", "s2r", "s2g", "s2b", "dem", "hem", "edm", "flm", "wbm")


def composite_exports(spark: SparkSession, folder: str, cpd: int = EXPORT_CPD) -> DataFrame:
    """Per region, its radar, optical and elevation composites side by side at ``cpd`` output cells per degree.

    A cell has a row if any of the three has one there; the bands of the others are null."""
    parts = [job(spark, folder) for job in (radar_patch_composites, optical_patch_composites, elevation_patch_composites)]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    cells = sc.at_density(stacked, cpd)  # before the shuffle, as a coarser grid needs few of the pixels
    return cells.groupBy("location", "cx", "cy").agg(*[F.max(b).alias(b) for b in EXPORT_BANDS])


def build_composite_exports(spark: SparkSession, folder: str, out_dir: str, cpd: int = EXPORT_CPD) -> int:
    """Write one output per region; a rerun leaves finished regions alone. Returns how many were written now."""
    exports = computed_once(composite_exports(spark, folder, cpd), "location", out_dir)
    return write_partitions_once(exports, "location", out_dir, within=("cy", "cx"))


def _centres_sql(source: str, target: str, cpd: int) -> str:
    """Every output cell whose centre lies in a fine cell, from the few around it."""
    about = f"CAST(floor({source} * {cpd} / 9000.0) AS BIGINT)"
    return (f"(SELECT unnest(list_filter(range({about} - 1, {about} + {cpd} // 9000 + 3), "
            f"lambda c: (2 * c + 1) * 9000 // (2 * {cpd}) = {source})) AS {target})")


COMPOSITE_EXPORTS_SQL = f"""
SELECT location, cx, cy, {', '.join(EXPORT_BANDS)}
FROM ({RADAR_PATCH_COMPOSITES_SQL}) a FULL JOIN ({OPTICAL_PATCH_COMPOSITES_SQL}) b USING (location, gx, gy)
FULL JOIN ({ELEVATION_PATCH_COMPOSITES_SQL}) c USING (location, gx, gy),
LATERAL {_centres_sql('gx', 'cx', EXPORT_CPD)} x, LATERAL {_centres_sql('gy', 'cy', EXPORT_CPD)} y
"""


# --- mosaics over all scenes ---------------------------------------------------------------

def scene_mosaic_all(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and cell, the latest present value of the collection's first three bands."""
    s = sc.latest_versions(_scenes(spark, folder)).select("scene_id", "collection", "ts")
    px = _pixels(spark, folder).join(s, "scene_id")
    coll = F.col("collection")

    def pick(radar, optical, elevation):
        return (F.when(coll == "radar_grd", F.col(radar).cast("double"))
                .when(coll == "optical_l2a", sc.reflectance(optical))
                .when(coll == "elevation_glo30", F.col(elevation).cast("double")))

    vals = px.select("collection", "ts", "scene_id", "gx", "gy",
                     pick("vv", "b4", "dem").alias("v1"), pick("vh", "b3", "hem").alias("v2"),
                     pick("angle", "b2", "wbm").alias("v3"))
    return vals.groupBy("collection", "gx", "gy").agg(
        *[sc.latest_present(v, sc.float_present(v)).alias(v) for v in ("v1", "v2", "v3")])


SCENE_MOSAIC_ALL_SQL = f"""
WITH s AS (SELECT scene_id, collection, ts FROM {_LATEST} l),
v AS (SELECT s.collection, s.ts, p.scene_id, p.gx, p.gy,
  CASE s.collection WHEN 'radar_grd' THEN CAST(vv AS DOUBLE) WHEN 'optical_l2a' THEN CASE WHEN {_CLEAR} THEN b4 / 10000.0 END
       WHEN 'elevation_glo30' THEN CAST(dem AS DOUBLE) END AS v1,
  CASE s.collection WHEN 'radar_grd' THEN CAST(vh AS DOUBLE) WHEN 'optical_l2a' THEN CASE WHEN {_CLEAR} THEN b3 / 10000.0 END
       WHEN 'elevation_glo30' THEN CAST(hem AS DOUBLE) END AS v2,
  CASE s.collection WHEN 'radar_grd' THEN CAST(angle AS DOUBLE) WHEN 'optical_l2a' THEN CASE WHEN {_CLEAR} THEN b2 / 10000.0 END
       WHEN 'elevation_glo30' THEN CAST(wbm AS DOUBLE) END AS v3
  FROM scene_pixels p JOIN s USING (scene_id))
SELECT collection, gx, gy, {_latest_sql('v1', _fp('v1'))} AS v1, {_latest_sql('v2', _fp('v2'))} AS v2,
  {_latest_sql('v3', _fp('v3'))} AS v3 FROM v GROUP BY collection, gx, gy
"""

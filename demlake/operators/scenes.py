"""Scene metadata and pixels: current versions, collection filters, regions, footprint
joins, region composites and per-cell mosaics.

Scenes are re-ingested with revised values, so every job first keeps the version with the
greatest ``ingested_at`` (an aggregate with map-side combine, not a window). One scene (a
global elevation image) can hold a large share of all pixels, so pixels meet scene
metadata through a join the optimiser can broadcast, and meet regions through a spatial
bucket equi-join, never a pair per (scene, region).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.functions import grid
from demlake.functions.values import cloud_clear

SCENE_COLUMNS = ("scene_id", "scene_name", "collection", "instrument_mode", "orbit_pass", "polarisations",
                 "resolution_m", "cloud_pct", "ts", "minx", "miny", "maxx", "maxy", "ingested_at")
COLLECTION_BANDS = {
    "radar_grd": ("vv", "vh", "angle"),
    "optical_l2a": ("b2", "b3", "b4", "qa60"),
    "elevation_glo30": ("dem", "hem", "edm", "flm", "wbm"),
}
REGION_BUCKET_DEG = 0.1


def latest_versions(scenes: DataFrame) -> DataFrame:
    """One row per scene_id: the version with the greatest ingested_at, plus the number of
    distinct versions. Exact repeats are the same version."""
    cols = [c for c in SCENE_COLUMNS if c in scenes.columns]
    agg = scenes.groupBy("scene_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c != "scene_id"]), "ingested_at").alias("_s"),
        F.countDistinct("ingested_at").alias("versions"),
    )
    return agg.select("scene_id", *[F.col(f"_s.{c}").alias(c) for c in cols if c != "scene_id"], "versions")


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def radar_filter(scenes: DataFrame, mode="IW", idate="2019-01-01", fdate="2022-12-01", pol="VV",
                 opass="ASCENDING", resolution=10) -> DataFrame:
    """Radar scenes by mode, half-open date range, polarisation, orbit pass and resolution."""
    s = latest_versions(scenes)
    cond = (
        (F.col("collection") == "radar_grd") & (F.col("instrument_mode") == mode)
        & (F.col("ts") >= _ts(idate)) & (F.col("ts") < _ts(fdate))
        & F.array_contains("polarisations", pol) & (F.col("orbit_pass") == opass)
        & (F.col("resolution_m") == resolution)
    )
    return s.where(F.coalesce(cond, F.lit(False)))


def optical_filter(scenes: DataFrame, idate="2021-01-01", fdate="2022-01-01", cloud=10.0) -> DataFrame:
    """Optical scenes of a half-open date range with cloud percentage at most ``cloud``."""
    s = latest_versions(scenes)
    cond = (
        (F.col("collection") == "optical_l2a") & (F.col("ts") >= _ts(idate)) & (F.col("ts") < _ts(fdate))
        & (F.col("cloud_pct") <= F.lit(float(cloud)))
    )
    return s.where(F.coalesce(cond, F.lit(False)))


def elevation_filter(scenes: DataFrame) -> DataFrame:
    s = latest_versions(scenes)
    return s.where(F.col("collection") == "elevation_glo30")


# --- regions ------------------------------------------------------------------------------

def region_bounds(regions: DataFrame, digits: int | None = None) -> DataFrame:
    """Bounding rectangle of each distinct region ring, whatever its winding, start or
    closure. Vertices count as distinct by their exact coordinates, or as rounded to ``digits``."""
    r = regions.dropDuplicates(["location"])
    xs = F.transform("ring", lambda p: p["x"])
    ys = F.transform("ring", lambda p: p["y"])
    def near(v: Column) -> Column:
        return v if digits is None else F.round(v, digits)

    verts = F.array_distinct(F.transform("ring", lambda p: F.struct(near(p["x"]), near(p["y"]))))
    return r.select(
        "location", "tile",
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
        F.size(verts).cast("int").alias("n_vertices"),
        F.concat("location", F.lit(".tif")).alias("out_name"),
    )


def _bucket(v, size: float = REGION_BUCKET_DEG) -> Column:
    c = F.col(v) if isinstance(v, str) else v
    return F.floor(c / F.lit(size)).cast("bigint")


def _explode_buckets(df: DataFrame, size: float = REGION_BUCKET_DEG,
                     names: tuple[str, str, str, str] = ("minx", "miny", "maxx", "maxy")) -> DataFrame:
    """One row per ``size``-degree bucket a rectangle touches (bounded by its area)."""
    x0, y0, x1, y1 = names
    a = df.withColumn("bx", F.explode(F.sequence(_bucket(x0, size), _bucket(x1, size))))
    return a.withColumn("by", F.explode(F.sequence(_bucket(y0, size), _bucket(y1, size))))


# Bucket sizes (degrees) for footprint joins: each scene uses the finest level at which it spans
# at most FOOTPRINT_SPAN buckets per axis, so even a global scene explodes to a few rows.
FOOTPRINT_LEVELS = (0.1, 0.8, 6.4, 51.2)
FOOTPRINT_SPAN = 8


def _span(lo: str, hi: str, size: float) -> Column:
    return _bucket(hi, size) - _bucket(lo, size) + 1


def footprint_level(levels: Sequence[float] = FOOTPRINT_LEVELS, span: int = FOOTPRINT_SPAN) -> Column:
    """Index of the finest bucket level at which a box spans at most ``span`` buckets per
    axis (the coarsest level otherwise)."""
    out = F.lit(len(levels) - 1)
    for i in reversed(range(len(levels) - 1)):
        fits = (_span("minx", "maxx", levels[i]) <= span) & (_span("miny", "maxy", levels[i]) <= span)
        out = F.when(fits, F.lit(i)).otherwise(out)
    return out.cast("int")


def footprint_pairs(scenes: DataFrame, regions: DataFrame, levels: Sequence[float] = FOOTPRINT_LEVELS) -> DataFrame:
    """(scene_id, location, collection) for every scene footprint box that meets a region box
    (closed rectangles).

    A spatial equi-join on buckets: each scene is cut into the buckets of its own level
    (:func:`footprint_level`), each region into its buckets at every level, and the two meet
    on (level, bucket). A pair is kept only in the bucket holding the lower corner of the
    overlap, so no de-duplication is needed. Bucket rows per scene are bounded, so one huge
    footprint cannot flood a task, and no pair is formed beyond one bucket's neighbours.
    """
    s = scenes.select("scene_id", "collection", "minx", "miny", "maxx", "maxy").withColumn("level", footprint_level(levels))
    size = F.element_at(F.array(*[F.lit(float(v)) for v in levels]), F.col("level") + 1)
    s = s.withColumn("bsize", size)
    s = s.withColumn("bx", F.explode(F.sequence(F.floor(F.col("minx") / F.col("bsize")), F.floor(F.col("maxx") / F.col("bsize")))))
    s = s.withColumn("by", F.explode(F.sequence(F.floor(F.col("miny") / F.col("bsize")), F.floor(F.col("maxy") / F.col("bsize")))))
    r = regions.select("location", F.col("minx").alias("rminx"), F.col("miny").alias("rminy"),
                       F.col("maxx").alias("rmaxx"), F.col("maxy").alias("rmaxy"))
    per_level = [
        _explode_buckets(r.withColumn("level", F.lit(i)), v, ("rminx", "rminy", "rmaxx", "rmaxy"))
        for i, v in enumerate(levels)
    ]
    r = per_level[0]
    for part in per_level[1:]:
        r = r.unionByName(part)
    j = s.join(r, ["level", "bx", "by"]).where(
        (F.col("minx") <= F.col("rmaxx")) & (F.col("rminx") <= F.col("maxx"))
        & (F.col("miny") <= F.col("rmaxy")) & (F.col("rminy") <= F.col("maxy"))
    )
    corner = (F.floor(F.greatest("minx", "rminx") / F.col("bsize")) == F.col("bx")) & (
        F.floor(F.greatest("miny", "rminy") / F.col("bsize")) == F.col("by"))
    return j.where(corner).select("scene_id", "location", "collection")


def region_pixels(pixels: DataFrame, serving: DataFrame, regions: DataFrame, bands: Sequence[str],
                  size: float = REGION_BUCKET_DEG) -> DataFrame:
    """Pixels of serving scenes whose cell centre lies in a region (half-open), where the
    scene's footprint box meets the region box (closed). ``serving`` holds the chosen scene
    versions. Returns (location, scene_id, ts, gx, gy, bands...)."""
    s = serving.select("scene_id", "ts", F.col("minx").alias("sminx"), F.col("miny").alias("sminy"),
                       F.col("maxx").alias("smaxx"), F.col("maxy").alias("smaxy"))
    p = pixels.select("scene_id", "gx", "gy", *bands).join(s, "scene_id")
    p = p.withColumn("_x", grid.centre_x("gx")).withColumn("_y", grid.centre_y("gy"))
    p = p.withColumn("bx", _bucket("_x", size)).withColumn("by", _bucket("_y", size))
    r = _explode_buckets(regions.select("location", "minx", "miny", "maxx", "maxy"), size)
    j = p.join(r, ["bx", "by"]).where(
        (F.col("_x") >= F.col("minx")) & (F.col("_x") < F.col("maxx"))
        & (F.col("_y") >= F.col("miny")) & (F.col("_y") < F.col("maxy"))
        & (F.col("sminx") <= F.col("maxx")) & (F.col("minx") <= F.col("smaxx"))
        & (F.col("sminy") <= F.col("maxy")) & (F.col("miny") <= F.col("smaxy"))
    )
    return j.select("location", "scene_id", "ts", "gx", "gy", *bands)


def latest_present(v, present: Column) -> Column:
    """Mosaic aggregate: the value of the latest (ts, scene_id) row whose value is present."""
    val = F.col(v) if isinstance(v, str) else v
    return F.max_by(val, F.when(present, F.struct("ts", "scene_id")))


def float_present(v: str, sentinel: float | None = -9999.0) -> Column:
    c = F.col(v)
    ok = c.isNotNull() & ~F.isnan(c)
    if sentinel is not None:
        ok = ok & (c != F.lit(sentinel))
    return ok


def reflectance(band: str) -> Column:
    """Band scaled to reflectance where the pixel is clear of cloud and cirrus, else null."""
    return F.when(cloud_clear("qa60"), F.col(band) / 10000.0)


# --- output grids -------------------------------------------------------------------------

def at_density(pixels: DataFrame, cpd: int, fine: int = grid.FINE_CPD) -> DataFrame:
    """``pixels`` with ``gx, gy`` replaced by the cells ``cx, cy`` of a grid of ``cpd`` cells per degree.

    An output cell copies the pixel under its centre; nothing is averaged. So a finer grid repeats pixels, a coarser one
    skips some, and the pixels' own density returns them unchanged. Whole numbers decide which centres lie in a pixel.
    """
    def first_centre(edge: Column) -> Column:
        return F.floor((2 * edge * cpd - fine + 2 * fine - 1) / (2 * fine)).cast("bigint")

    out = pixels
    for source, target in (("gx", "cx"), ("gy", "cy")):
        low, high = first_centre(F.col(source)), first_centre(F.col(source) + 1) - 1
        out = out.where(low <= high).withColumn(target, F.explode(F.sequence(low, high))).drop(source)
    return out

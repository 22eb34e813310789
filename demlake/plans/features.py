"""Jobs over the per-pixel feature table: summaries, filters, keys, blocks, profiles,
draws, splits and scalers. Each job takes (spark, folder) and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.operators import features as feat
from demlake.operators import sampling, scaling, stats
from demlake.sources.tables import read_table


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patch_features")


# DuckDB's isnan() misses some stored NaN bit patterns, so NaN is recognised by its text form.
_NAN = "(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"
_PRESENT = "({c} IS NOT NULL AND NOT " + _NAN + ")"
_PX = "(SELECT DISTINCT ON (gx, gy) * FROM patch_features)"


def _complete_sql(cols=("zdif",) + feat.PREDICTORS) -> str:
    return " AND ".join(_PRESENT.format(c=c) for c in cols)


# --- patch label summary -------------------------------------------------------------

def patch_zdif_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patch, how far the radar surface sits above the ground."""
    return feat.patch_zdif_summary(_features(spark, folder))


PATCH_ZDIF_SUMMARY_SQL = f"""
SELECT tile, patch_id, COUNT(*) AS n_rows, COUNT(z) AS n_valid, AVG(z) AS mean_zdif,
       SQRT(AVG(z * z)) AS rms_zdif
FROM (SELECT tile, patch_id, CASE WHEN {_PRESENT.format(c='zdif')} THEN CAST(zdif AS DOUBLE) END AS z
      FROM {_PX} p) t
GROUP BY tile, patch_id
"""


# --- filters --------------------------------------------------------------------------

def threshold_mask(spark: SparkSession, folder: str, uthresh=100.0, lthresh=10.0, nval=-9999.0) -> DataFrame:
    """Label values outside (-lthresh, uthresh) become a sentinel."""
    return feat.threshold_label(_features(spark, folder), uthresh, lthresh, nval)


THRESHOLD_MASK_SQL = f"""
SELECT gx, gy,
  CASE WHEN NOT {_PRESENT.format(c='zdif')} THEN NULL
       WHEN zdif <= -10 OR zdif >= 100 THEN -9999.0
       ELSE CAST(zdif AS DOUBLE) END AS v
FROM {_PX} p
"""


def relative_range_filter(spark: SparkSession, folder: str, k=0.07, bound_col="cop", col="zdif") -> DataFrame:
    """Rows whose label lies within the widened range of an elevation column."""
    out = feat.relative_range_filter(_features(spark, folder), k, bound_col, col)
    return out.select("gx", "gy", col, bound_col)


RELATIVE_RANGE_FILTER_SQL = f"""
WITH px AS {_PX}, b AS (SELECT MIN(cop) AS mn, MAX(cop) AS mx FROM px)
SELECT gx, gy, zdif, cop FROM px, b
WHERE {_PRESENT.format(c='zdif')}
  AND zdif >= b.mn - 0.07 * b.mn AND zdif <= b.mx + 0.07 * b.mx
"""


def margin_range_filter(spark: SparkSession, folder: str, margin=1.0, bound_col="cop", col="zdif") -> DataFrame:
    """Rows within one metre of an elevation column's range, upper bound over survivors."""
    out = feat.margin_range_filter(_features(spark, folder), margin, bound_col, col)
    return out.select("gx", "gy", col, bound_col)


MARGIN_RANGE_FILTER_SQL = f"""
WITH px AS {_PX},
s1 AS (SELECT * FROM px WHERE {_PRESENT.format(c='zdif')} AND zdif >= (SELECT MIN(cop) FROM px) - 1)
SELECT gx, gy, zdif, cop FROM s1 WHERE zdif <= (SELECT MAX(cop) FROM s1) + 1
"""


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the label and all seven predictors present."""
    px = feat.distinct_pixels(_features(spark, folder))
    return feat.drop_incomplete(px).select("gx", "gy", "zdif", *feat.PREDICTORS)


DROP_INCOMPLETE_SQL = f"""
SELECT gx, gy, zdif, cop, merit, nasa, aw3d, s2r, s2g, s2b FROM {_PX} p WHERE {_complete_sql()}
"""


# --- keys, blocks, footprints -----------------------------------------------------------

def patch_keys(spark: SparkSession, folder: str, size: int = 256) -> DataFrame:
    """Tile and per-tile patch indices of every feature pixel."""
    return feat.patch_keys(_features(spark, folder), size)


PATCH_KEYS_SQL = """
SELECT gx, gy,
  (CASE WHEN 89 - gy // 9000 >= 0 THEN 'N' ELSE 'S' END) || lpad(CAST(abs(89 - gy // 9000) AS VARCHAR), 2, '0')
  || '_' || (CASE WHEN gx // 9000 - 180 >= 0 THEN 'E' ELSE 'W' END) || CAST(abs(gx // 9000 - 180) AS VARCHAR) AS tile,
  CAST((gx % 9000) // 256 AS INTEGER) AS px, CAST((gy % 9000) // 256 AS INTEGER) AS py
FROM (SELECT DISTINCT gx, gy FROM patch_features) c
"""


def feature_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table de-duplicated, with float sentinels and NaN as nulls."""
    return feat.clean_features(_features(spark, folder))


def build_feature_table(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load job: write the clean feature table partitioned by tile and sorted by patch, and
    return a report of rows read, repeats dropped and sentinels and NaN turned into nulls."""
    return feat.write_clean_features(_features(spark, folder), out_dir)


FEATURE_TABLE_LOAD_SQL = "SELECT tile, patch_id, gx, gy, " + ", ".join(
    f"CASE WHEN {_NAN.format(c=c)} OR {c} = -9999 THEN NULL ELSE {c} END AS {c}" for c in feat.FLOAT_COLUMNS
) + f" FROM {_PX} p"


def footprint_index(spark: SparkSession, folder: str) -> DataFrame:
    """One footprint rectangle per patch of the feature table."""
    return feat.footprint_index(_features(spark, folder))


FOOTPRINT_INDEX_SQL = f"""
SELECT tile, patch_id, COUNT(*) AS n_cells,
  -180 + MIN(gx) / 9000.0 AS minx, 90 - (MAX(gy) + 1) / 9000.0 AS miny,
  -180 + (MAX(gx) + 1) / 9000.0 AS maxx, 90 - MIN(gy) / 9000.0 AS maxy
FROM {_PX} p GROUP BY tile, patch_id
"""


def pack_patch_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each patch's label packed into a row-major block."""
    return feat.pack_patch_blocks(_features(spark, folder))


def rgb_stretch(spark: SparkSession, folder: str) -> DataFrame:
    """Each patch's RGB stretched to 0..1 with one shared minimum and maximum."""
    return feat.rgb_stretch(_features(spark, folder))


RGB_STRETCH_SQL = f"""
WITH px AS (SELECT tile, patch_id, gx, gy,
    CASE WHEN {_PRESENT.format(c='s2r')} THEN CAST(s2r AS DOUBLE) END AS r,
    CASE WHEN {_PRESENT.format(c='s2g')} THEN CAST(s2g AS DOUBLE) END AS g,
    CASE WHEN {_PRESENT.format(c='s2b')} THEN CAST(s2b AS DOUBLE) END AS b FROM {_PX} p),
e AS (SELECT tile, patch_id, least(MIN(r), MIN(g), MIN(b)) AS lo, greatest(MAX(r), MAX(g), MAX(b)) AS hi
      FROM px GROUP BY tile, patch_id)
SELECT gx, gy,
  CASE WHEN r IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (r - lo) / (hi - lo) END AS r,
  CASE WHEN g IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (g - lo) / (hi - lo) END AS g,
  CASE WHEN b IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (b - lo) / (hi - lo) END AS b
FROM px JOIN e USING (tile, patch_id)
"""


# --- profiles and summaries -------------------------------------------------------------

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column before and after dropping incomplete rows."""
    raw = _features(spark, folder)
    px = feat.distinct_pixels(raw)
    return stats.null_profile(raw, feat.drop_incomplete(px), px)


NULL_PROFILE_SQL = (
    "WITH px AS " + _PX + ", d AS (SELECT COUNT(*) AS nd FROM px), k AS (SELECT COUNT(*) AS nk FROM px WHERE "
    + _complete_sql() + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT COUNT(*) FROM patch_features) AS n_rows, "
        + (
            f"(SELECT COUNT(*) FROM patch_features WHERE {c} IS NULL OR {_NAN.format(c=c)})"
            if c in feat.FLOAT_COLUMNS
            else f"(SELECT COUNT(*) FROM patch_features WHERE {c} IS NULL)"
        )
        + " AS n_missing, nd AS n_distinct_rows, nk / nd AS kept_share FROM d, k"
        for c in feat.FEATURE_COLUMNS
    )
)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each numeric feature column, quantiles exact."""
    px = feat.distinct_pixels(_features(spark, folder))
    return stats.describe(px, feat.NUMERIC)


DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS std, "
    f"MIN(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {_PX} p WHERE {_PRESENT.format(c=c)}) t"
    for c in feat.NUMERIC
)


def approx_describe(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """As describe_features, with sketch quantiles for tables too large for exact ones."""
    px = feat.distinct_pixels(_features(spark, folder))
    return stats.describe(px, feat.NUMERIC, approx_accuracy=accuracy)


def zdif_histogram(spark: SparkSession, folder: str, nbin: int = 10) -> DataFrame:
    """Equal-width histogram of the label."""
    px = feat.distinct_pixels(_features(spark, folder).select("gx", "gy", "zdif"))
    return stats.histogram(px, "zdif", nbin)


ZDIF_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(zdif AS DOUBLE) AS v FROM {_PX} p WHERE {_PRESENT.format(c='zdif')}),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 10 AS w FROM v),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 10) END AS bin, COUNT(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + (s.bin - 1) * w AS lo_edge, lo + s.bin * w AS hi_edge, COALESCE(c.n, 0) AS n
FROM range(1, 11) s(bin) CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tile, quantiles, whiskers and outlier count of the label."""
    px = feat.distinct_pixels(_features(spark, folder).select("tile", "gx", "gy", "zdif"))
    return stats.box_stats(px, ["tile"], "zdif")


BOX_STATS_SQL = f"""
WITH v AS (SELECT tile, CAST(zdif AS DOUBLE) AS v FROM {_PX} p WHERE {_PRESENT.format(c='zdif')}),
q AS (SELECT tile, COUNT(*) AS n, quantile_cont(v, 0.2) AS q20, quantile_cont(v, 0.25) AS q25,
             quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.8) AS q80 FROM v GROUP BY tile),
f AS (SELECT *, q25 - 1.5 * (q75 - q25) AS lf, q75 + 1.5 * (q75 - q25) AS uf FROM q)
SELECT f.tile, n, q20, q25, q75, q80,
  MIN(CASE WHEN v >= lf THEN v END) AS lower_whisker, MAX(CASE WHEN v <= uf THEN v END) AS upper_whisker,
  SUM(CASE WHEN v < lf OR v > uf THEN 1 ELSE 0 END) AS n_outliers
FROM f JOIN v USING (tile) GROUP BY f.tile, n, q20, q25, q75, q80
"""


def dem_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each global elevation model scored against the LiDAR ground."""
    px = feat.distinct_pixels(_features(spark, folder))
    models = ("cop", "merit", "nasa", "aw3d")
    long = px.select(
        F.col("lidar").cast("double").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("p")) for m in models])).alias("_s"),
    ).select("y", "_s.model", "_s.p")
    ok = long.where(
        F.col("y").isNotNull() & ~F.isnan("y") & F.col("p").isNotNull() & ~F.isnan("p") & (F.col("p") != -9999.0)
    )
    m = stats.regression_metrics(ok, "y", "p", ["model"])
    return m.select("model", "n", "bias", "r2", "mae", "mse", "rmse", "evs", "meae")


DEM_ACCURACY_SQL = " UNION ALL ".join(
    f"""SELECT model, n, bias,
  CASE WHEN vy = 0 THEN (CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - mse / vy END AS r2,
  mae, mse, sqrt(mse) AS rmse,
  CASE WHEN vy = 0 THEN (CASE WHEN ve = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - ve / vy END AS evs, meae
FROM (SELECT '{m}' AS model, COUNT(*) AS n, AVG(p - y) AS bias, AVG((y - p) * (y - p)) AS mse, AVG(abs(y - p)) AS mae,
             VAR_POP(y) AS vy, VAR_POP(y - p) AS ve, quantile_cont(abs(y - p), 0.5) AS meae
      FROM (SELECT CAST(lidar AS DOUBLE) AS y, CAST({m} AS DOUBLE) AS p FROM {_PX} px
            WHERE {_PRESENT.format(c='lidar')} AND {_PRESENT.format(c=m)} AND {m} <> -9999) t) s"""
    for m in ("cop", "merit", "nasa", "aw3d")
)


# --- draws and splits -------------------------------------------------------------------

def patch_draws(spark: SparkSession, folder: str, n_draws: int | None = 180, seed: int = 42) -> DataFrame:
    """Patch indices drawn with replacement and labelled train, valid or test."""
    return sampling.patch_draws(spark, _features(spark, folder), n_draws, seed)


def sample_patch_pixels(spark: SparkSession, folder: str, n_draws: int | None = 180, seed: int = 42) -> DataFrame:
    """Pixels of every drawn patch, once per draw."""
    raw = _features(spark, folder)
    draws = sampling.patch_draws(spark, raw, n_draws, seed)
    m = None if n_draws is None else int(n_draws + 0.2 * n_draws)
    return sampling.sample_patch_pixels(draws, feat.distinct_pixels(raw), n_draws=m)


def write_patch_draws(spark: SparkSession, folder: str, out_dir: str, n_draws: int | None = 180,
                      seed: int = 42) -> DataFrame:
    """Draw job: save each split's index list as text in draw order; returns the draws."""
    draws = patch_draws(spark, folder, n_draws, seed).cache()
    sampling.write_draw_lists(draws, out_dir)
    return draws


def holdout_split(spark: SparkSession, folder: str, tsize: float = 0.15, seed: int = 42) -> DataFrame:
    """Shuffled train/valid split with exactly ceil(tsize*n) valid rows."""
    px = _features(spark, folder).select("gx", "gy").distinct()
    return sampling.holdout_split(px, tsize, seed).select("gx", "gy", "split")


def three_way_split(spark: SparkSession, folder: str, frac: float = 0.25, seed: int = 42) -> DataFrame:
    """Train, valid and test split 75 / 22.5 / 2.5."""
    px = _features(spark, folder).select("gx", "gy").distinct()
    return sampling.three_way_split(px, frac, seed).select("gx", "gy", "split")


# --- scalers ----------------------------------------------------------------------------

def _scaled(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    px = feat.drop_incomplete(feat.distinct_pixels(_features(spark, folder)))
    return scaling.scale(px, feat.PREDICTORS, kind)


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Predictors standardised by mean and population deviation."""
    return _scaled(spark, folder, "standard")


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Predictors scaled to 0..1."""
    return _scaled(spark, folder, "minmax")


def scale_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Predictors centred on the median and scaled by the interquartile range."""
    return _scaled(spark, folder, "robust")


def scale_unit_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's predictors divided by the row's Euclidean norm."""
    return _scaled(spark, folder, "normalizer")


def _scaler_sql(centre: str, scale_: str) -> str:
    cols = feat.PREDICTORS
    stats_sel = ", ".join(f"{centre.format(c=c)} AS m_{c}, {scale_.format(c=c)} AS s_{c}" for c in cols)
    outs = ", ".join(
        f"(CAST({c} AS DOUBLE) - m_{c}) / (CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END) AS {c}" for c in cols
    )
    return f"WITH r AS (SELECT * FROM {_PX} p WHERE {_complete_sql()}), s AS (SELECT {stats_sel} FROM r) SELECT gx, gy, {outs} FROM r, s"


SCALE_STANDARD_SQL = _scaler_sql("AVG(CAST({c} AS DOUBLE))", "STDDEV_POP(CAST({c} AS DOUBLE))")
SCALE_MINMAX_SQL = _scaler_sql("MIN(CAST({c} AS DOUBLE))", "MAX(CAST({c} AS DOUBLE)) - MIN(CAST({c} AS DOUBLE))")
SCALE_ROBUST_SQL = _scaler_sql(
    "quantile_cont(CAST({c} AS DOUBLE), 0.5)",
    "quantile_cont(CAST({c} AS DOUBLE), 0.75) - quantile_cont(CAST({c} AS DOUBLE), 0.25)",
)
_NORM = "sqrt(" + " + ".join(f"CAST({c} AS DOUBLE) * CAST({c} AS DOUBLE)" for c in feat.PREDICTORS) + ")"
SCALE_UNIT_NORM_SQL = (
    "SELECT gx, gy, "
    + ", ".join(
        f"CAST({c} AS DOUBLE) / (CASE WHEN {_NORM} = 0 THEN 1 ELSE {_NORM} END) AS {c}" for c in feat.PREDICTORS
    )
    + f" FROM {_PX} p WHERE {_complete_sql()}"
)

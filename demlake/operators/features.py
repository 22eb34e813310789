"""Operators over the per-pixel feature table (one row per fine cell of a patch).

Identity of a pixel is its grid key ``(gx, gy)``; ``patch_id`` names a patch only together
with ``tile``. Repeated rows are exact copies, so de-duplication on the key is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.functions import grid
from demlake.functions.values import is_missing, present, threshold_mask

LABEL = "zdif"
PREDICTORS = ("cop", "merit", "nasa", "aw3d", "s2r", "s2g", "s2b")
HEIGHTS = ("zdif", "lidar", "tdx", "cop", "merit", "nasa", "aw3d")
NUMERIC = ("zdif", "lidar", "tdx", "cop", "merit", "nasa", "aw3d", "s2r", "s2g", "s2b")
FEATURE_COLUMNS = ("tile", "patch_id", "gx", "gy", "x", "y") + NUMERIC
FLOAT_COLUMNS = ("x", "y") + NUMERIC
PATCH = ("tile", "patch_id")


def distinct_pixels(features: DataFrame) -> DataFrame:
    """One row per grid cell."""
    return features.dropDuplicates(["gx", "gy"])


def drop_incomplete(features: DataFrame, cols: Sequence[str] = (LABEL, *PREDICTORS)) -> DataFrame:
    """Rows whose ``cols`` are all present (not null, not NaN); sentinels are values here."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c)
    return features.where(cond)


def clean_features(features: DataFrame, sentinel: float = -9999.0) -> DataFrame:
    """De-duplicated feature rows with float sentinels and NaN turned into nulls."""
    out = distinct_pixels(features)
    cols = []
    for c in FEATURE_COLUMNS:
        if c in FLOAT_COLUMNS:
            v = F.col(c)
            cols.append(F.when(~F.isnan(v) & (v != F.lit(sentinel).cast(out.schema[c].dataType)), v).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def write_clean_features(features: DataFrame, out_dir: str, sentinel: float = -9999.0) -> DataFrame:
    """Write ``clean_features`` partitioned by tile, sorted by patch and cell, and report
    what cleaning changed.

    Rows are range-partitioned on (tile, patch number), so a task holds a run of whole
    patches: a hot tile spreads over many tasks and each task writes few tile folders.
    The report is a small DataFrame of (measure, n).
    """
    spark = features.sparkSession
    clean = clean_features(features, sentinel)
    patch_no = F.col("patch_id").cast("bigint")
    (clean.repartitionByRange("tile", patch_no, "patch_id")
        .sortWithinPartitions("tile", patch_no, "patch_id", "gy", "gx")
        .write.mode("overwrite").partitionBy("tile").parquet(out_dir))
    dedup = distinct_pixels(features)
    sums = []
    for c in FLOAT_COLUMNS:
        v = F.col(c)
        sums.append(F.count_if(v == F.lit(sentinel).cast(dedup.schema[c].dataType)).alias(f"s_{c}"))
        sums.append(F.count_if(F.isnan(v)).alias(f"n_{c}"))
    a = dedup.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    read = features.count()
    rows = [("rows_read", read), ("repeats_dropped", read - a["n"]), ("rows_written", a["n"]),
            ("sentinels_nulled", sum(a[f"s_{c}"] for c in FLOAT_COLUMNS)),
            ("nan_nulled", sum(a[f"n_{c}"] for c in FLOAT_COLUMNS))]
    return spark.createDataFrame(rows, "measure string, n bigint")


def patch_zdif_summary(features: DataFrame) -> DataFrame:
    """Per patch: distinct pixels, valid labels, mean and root mean square of the label."""
    px = distinct_pixels(features.select(*PATCH, "gx", "gy", LABEL))
    z = F.when(present(LABEL), F.col(LABEL).cast("double"))
    return px.groupBy(*PATCH).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(z).alias("n_valid"),
        F.avg(z).alias("mean_zdif"),
        F.sqrt(F.avg(z * z)).alias("rms_zdif"),
    )


def threshold_label(features: DataFrame, uthresh=100.0, lthresh=10.0, nval=-9999.0) -> DataFrame:
    px = distinct_pixels(features.select("gx", "gy", LABEL))
    return px.select("gx", "gy", threshold_mask(LABEL, uthresh, lthresh, nval).alias("v"))


def _scalar_aggs(df: DataFrame, *aggs):
    row = df.agg(*aggs).first()
    return tuple(row)


def relative_range_filter(
    features: DataFrame, k: float = 0.07, bound_col: str = "cop", col: str = LABEL
) -> DataFrame:
    """Keep ``min(b) - k*min(b) <= col <= max(b) + k*max(b)``, bounds over all distinct rows.

    The two bounds are one-row statistics, so they travel to the driver and return to the
    plan as literals that the scan can push down.
    """
    px = distinct_pixels(features)
    bmin, bmax = _scalar_aggs(px, F.min(bound_col), F.max(bound_col))
    if bmin is None:
        return px.where(F.lit(False))
    lo = float(bmin) - k * float(bmin)
    hi = float(bmax) + k * float(bmax)
    v = F.col(col).cast("double")
    return px.where(present(col) & (v >= F.lit(lo)) & (v <= F.lit(hi)))


def margin_range_filter(
    features: DataFrame, margin: float = 1.0, bound_col: str = "cop", col: str = LABEL
) -> DataFrame:
    """Keep ``col >= min(b) - margin``, then ``col <= max(b) + margin`` with the maximum taken
    over the survivors of the first step."""
    px = distinct_pixels(features)
    (bmin,) = _scalar_aggs(px, F.min(bound_col))
    if bmin is None:
        return px.where(F.lit(False))
    v = F.col(col).cast("double")
    step1 = px.where(present(col) & (v >= F.lit(float(bmin) - margin)))
    (bmax,) = _scalar_aggs(step1, F.max(bound_col))
    if bmax is None:
        return step1
    return step1.where(v <= F.lit(float(bmax) + margin))


def patch_keys(features: DataFrame, size: int = 256, cpd: int = grid.FINE_CPD) -> DataFrame:
    """Tile and per-tile patch indices of every distinct cell. No shuffle beyond the de-dup."""
    cells = features.select("gx", "gy").distinct()
    return cells.select(
        "gx",
        "gy",
        grid.tile_of_cell("gx", "gy", cpd).alias("tile"),
        grid.patch_index("gx", size, cpd).alias("px"),
        grid.patch_index("gy", size, cpd).alias("py"),
    )


def footprint_index(features: DataFrame, cpd: int = grid.FINE_CPD) -> DataFrame:
    """One rectangle per patch, by cell edges."""
    px = distinct_pixels(features.select(*PATCH, "gx", "gy"))
    agg = px.groupBy(*PATCH).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min("gx").alias("_gx0"),
        F.max("gx").alias("_gx1"),
        F.min("gy").alias("_gy0"),
        F.max("gy").alias("_gy1"),
    )
    return agg.select(
        *PATCH,
        "n_cells",
        (F.lit(-180.0) + F.col("_gx0") / cpd).alias("minx"),
        (F.lit(90.0) - (F.col("_gy1") + 1) / cpd).alias("miny"),
        (F.lit(-180.0) + (F.col("_gx1") + 1) / cpd).alias("maxx"),
        (F.lit(90.0) - F.col("_gy0") / cpd).alias("maxy"),
    )


def pack_patch_blocks(features: DataFrame, col: str = LABEL) -> DataFrame:
    """Pack each patch's values into a row-major block; absent cells and nulls are null.

    A patch is bounded (at most size x size cells), so gathering one patch into a row is
    safe. Its cells are sorted, and each is put behind as many nulls as cells are absent
    between it and the one before, which takes time in proportion to the block.
    """
    px = distinct_pixels(features.select(*PATCH, "gx", "gy", col))
    agg = px.groupBy(*PATCH).agg(
        F.min("gx").alias("gx0"),
        F.min("gy").alias("gy0"),
        F.max("gx").alias("_gx1"),
        F.max("gy").alias("_gy1"),
        F.sort_array(F.collect_list(F.struct("gy", "gx", F.col(col).cast("float").alias("v")))).alias("_cells"),
    )
    agg = agg.withColumn("width", (F.col("_gx1") - F.col("gx0") + 1).cast("int")).withColumn(
        "height", (F.col("_gy1") - F.col("gy0") + 1).cast("int")
    )

    def place(cell):
        return ((cell["gy"] - F.col("gy0")) * F.col("width") + cell["gx"] - F.col("gx0")).cast("int")

    def nulls(n):
        return F.array_repeat(F.lit(None).cast("float"), n)

    cells = F.col("_cells")
    filled = F.flatten(F.transform(cells, lambda c, i: F.concat(
        nulls(place(c) - F.when(i == 0, -1).otherwise(place(F.get(cells, i - 1))) - 1), F.array(c["v"]))))
    rest = nulls(F.col("width") * F.col("height") - 1 - place(F.element_at(cells, -1)))
    return agg.select(*PATCH, "gx0", "gy0", "width", "height", F.concat(filled, rest).alias("vals"))


def unpack_patch_blocks(blocks: DataFrame, col: str = LABEL) -> DataFrame:
    """Inverse of :func:`pack_patch_blocks`: one row per present cell of each block."""
    exploded = blocks.select(*PATCH, "gx0", "gy0", "width", F.posexplode("vals").alias("_k", col))
    return exploded.where(F.col(col).isNotNull()).select(
        *PATCH,
        (F.col("gx0") + F.pmod("_k", "width")).alias("gx"),
        (F.col("gy0") + F.floor(F.col("_k") / F.col("width"))).cast("bigint").alias("gy"),
        col,
    )


def rgb_stretch(features: DataFrame, bands: Sequence[str] = ("s2r", "s2g", "s2b")) -> DataFrame:
    """Stretch the three bands of each patch to 0..1 with one shared minimum and maximum.

    The per-patch extremes are a small aggregate joined back on the patch key; a patch is
    bounded in size, and no window spans a tile.
    """
    px = distinct_pixels(features.select(*PATCH, "gx", "gy", *bands))
    clean = [F.when(present(b), F.col(b).cast("double")) for b in bands]
    lows = [F.min(c) for c in clean]
    highs = [F.max(c) for c in clean]
    ext = px.groupBy(*PATCH).agg(
        F.least(*lows).alias("_lo"), F.greatest(*highs).alias("_hi")
    )
    joined = px.join(ext, list(PATCH))
    span = F.col("_hi") - F.col("_lo")
    outs = []
    for name, b in zip(("r", "g", "b"), bands):
        v = F.when(present(b), F.col(b).cast("double"))
        outs.append(F.when(v.isNotNull(), F.when(span == 0, F.lit(0.0)).otherwise((v - F.col("_lo")) / span)).alias(name))
    return joined.select("gx", "gy", *outs)


def missing_flag(col: str, dtype) -> object:
    if dtype.typeName() in ("float", "double"):
        return is_missing(col)
    return F.col(col).isNull()

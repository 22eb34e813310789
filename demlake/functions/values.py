"""Column functions for missing values, sentinels, masks and height arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOREIGN_SENTINEL = -9999.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(v) -> Column:
    """True for null or NaN."""
    v = _c(v)
    return v.isNull() | F.isnan(v)


def present(v) -> Column:
    return ~is_missing(v)


def nan_to_null(v) -> Column:
    v = _c(v)
    return F.when(~F.isnan(v), v)


def apply_nodata(v, nodata, storage: str = "float") -> Column:
    """Declare a sentinel missing: null where ``v`` is NaN or equals ``nodata`` compared in
    the storage type. A null ``nodata`` leaves values unchanged (no sentinel)."""
    v = _c(v)
    nd = (_c(nodata) if not isinstance(nodata, (int, float)) else F.lit(float(nodata))).cast(storage)
    tagged = F.coalesce(v == nd, F.lit(False))
    return F.when(~F.isnan(v) & ~tagged, v.cast("double"))


def unset_nodata(v, nodata) -> Column:
    """Drop a nodata tag: missing cells read back as the sentinel value."""
    return F.coalesce(_c(v).cast("double"), _c(nodata) if not isinstance(nodata, (int, float)) else F.lit(float(nodata)))


def sentinel_to_null(v, sentinel: float = FOREIGN_SENTINEL) -> Column:
    """Null where NaN or equal to a fixed sentinel."""
    v = _c(v)
    return F.when(~F.isnan(v) & (v.cast("double") != F.lit(float(sentinel))), v)


def threshold_mask(v, uthresh: float, lthresh: float, nval: float) -> Column:
    """Replace ``v <= -lthresh`` or ``v >= uthresh`` with ``nval``; both boundaries are replaced.
    Null and NaN give null."""
    v = _c(v).cast("double")
    return F.when(F.isnan(v), None).when((v <= -lthresh) | (v >= uthresh), F.lit(float(nval))).otherwise(v)


WATER_CODES = (1, 2, 3)
INCONSISTENT_CODES = (0, 1)


def quality_masked(dem, wbm, com) -> Column:
    """Radar-surface quality mask: null when the height is missing, the water-body mask says
    water (1, 2 or 3) or the consistency mask is missing or inconsistent (0 or 1). A missing
    water mask passes."""
    dem, wbm, com = _c(dem), _c(wbm), _c(com)
    bad = (
        dem.isNull()
        | F.coalesce(wbm.isin(*WATER_CODES), F.lit(False))
        | com.isNull()
        | com.isin(*INCONSISTENT_CODES)
    )
    return F.when(~bad, dem)


def cloud_clear(qa) -> Column:
    """Optical quality bits: clear unless bit 10 (opaque cloud) or 11 (cirrus) is set."""
    qa = _c(qa)
    return F.coalesce(qa.isNotNull() & (qa.bitwiseAND(3072) == 0), F.lit(False))


def to_orthometric(h, n) -> Column:
    """H = h - N: ellipsoidal height to height above a geoid."""
    return _c(h) - _c(n)


def change_geoid(height, *, from_geoid, to_geoid) -> Column:
    """Hy = Hx + Nx - Ny: move a height from one geoid to another."""
    return _c(height) + _c(from_geoid) - _c(to_geoid)


def height_difference(dsm, dtm) -> Column:
    """Surface minus terrain."""
    return _c(dsm) - _c(dtm)


def to_byte(v) -> Column:
    """Cast to an unsigned byte: round half away from zero, clamp to 0..255, keep nulls."""
    v = _c(v)
    r = F.round(v.cast("double"), 0)
    return F.when(v.isNotNull(), F.least(F.greatest(r, F.lit(0.0)), F.lit(255.0)).cast("int"))

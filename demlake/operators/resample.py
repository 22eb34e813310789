"""Resampling a coarse layer onto the fine grid.

Fine cell ``g`` sits at ``u = (g + 0.5) * cpd / 9000 - 0.5`` source cells. Nearest takes the
source cell under the centre, ``floor(u + 0.5)``. Bilinear weighs taps ``floor(u)`` and
``floor(u) + 1`` by ``max(0, 1 - t)``; the cubic B-spline weighs taps ``floor(u) - 1`` to
``floor(u) + 2`` by ``(4 - 6t^2 + 3t^3)/6`` for ``t < 1`` and ``(2 - t)^3/6`` for
``t < 2``. Weights multiply across axes; absent taps are skipped and the rest
renormalised. A fine cell exists only where the source cell under its centre has a value.

Plan: the source is coarse, so each source cell first gathers its 4x4 neighbourhood into
one "stencil" row (one shuffle of coarse cells). Every stencil then expands into the fine
cells whose ``floor(u)`` it anchors, and the weighted sum is a plain projection. The fine
grid, the large side, is produced by a narrow explode and never shuffled.

``cpd``, the source's cells per degree, is a number, or a column when layers of several grids are
resampled at once; the column is then one of the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.functions import grid

OFFSETS = (-1, 0, 1, 2)
KERNELS = ("nearest", "bilinear", "cubicspline")


def _ceil_div(num: Column, den: int | Column) -> Column:
    return F.ceil(num / F.lit(den).cast("double")).cast("bigint")


def fine_range_nearest(c: Column, cpd: int | Column, fine: int = grid.FINE_CPD) -> tuple[Column, Column]:
    """First and last fine index whose centre falls in source cell ``c``."""
    lo = _ceil_div(F.lit(2 * fine) * c - cpd, 2 * cpd)
    hi = _ceil_div(F.lit(2 * fine) * (c + 1) - cpd, 2 * cpd) - 1
    return lo, hi


def fine_range_anchor(b: Column, cpd: int | Column, fine: int = grid.FINE_CPD) -> tuple[Column, Column]:
    """First and last fine index with ``floor(u) == b``."""
    lo = _ceil_div((F.lit(2) * b + 1) * fine - cpd, 2 * cpd)
    hi = _ceil_div((F.lit(2) * b + 3) * fine - cpd, 2 * cpd) - 1
    return lo, hi


def _explode_range(lo: Column, hi: Column, name: str) -> Column:
    return F.explode(F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))).alias(name)


def regrid_nearest(source: DataFrame, cpd: int | Column, fine: int = grid.FINE_CPD, keys=("band",)) -> DataFrame:
    """Every fine cell takes the value of the source cell under its centre; values are
    copied, never blended. ``source`` holds (keys..., cx, cy, v) with present values."""
    keys = list(keys)
    lo, hi = fine_range_nearest(F.col("cx"), cpd, fine)
    a = source.select(*keys, "cy", "v", _explode_range(lo, hi, "gx"))
    lo, hi = fine_range_nearest(F.col("cy"), cpd, fine)
    return a.select(*keys, "gx", _explode_range(lo, hi, "gy"), "v")


def _tap(ox: int, oy: int) -> str:
    return f"t_{ox + 1}{oy + 1}"


def stencils(source: DataFrame, keys=("band",)) -> DataFrame:
    """One row per anchor source cell (bx, by) with the 16 values around it: tap (ox, oy)
    holds the value of cell (bx + ox, by + oy), or null where absent."""
    keys = list(keys)
    offs = F.array(*[F.struct(F.lit(ox).alias("ox"), F.lit(oy).alias("oy")) for ox in OFFSETS for oy in OFFSETS])
    spread = source.select(*keys, "cx", "cy", "v", F.explode(offs).alias("_o")).select(
        *keys,
        (F.col("cx") - F.col("_o.ox")).alias("bx"),
        (F.col("cy") - F.col("_o.oy")).alias("by"),
        F.col("_o.ox").alias("ox"),
        F.col("_o.oy").alias("oy"),
        "v",
    )
    aggs = [
        F.max(F.when((F.col("ox") == ox) & (F.col("oy") == oy), F.col("v"))).alias(_tap(ox, oy))
        for ox in OFFSETS
        for oy in OFFSETS
    ]
    st = spread.groupBy(*keys, "bx", "by").agg(*aggs)
    inner = [F.col(_tap(ox, oy)).isNotNull() for ox in (0, 1) for oy in (0, 1)]
    return st.where(inner[0] | inner[1] | inner[2] | inner[3])


def _weight(kernel: str, t: Column) -> Column:
    if kernel == "bilinear":
        return F.greatest(F.lit(0.0), F.lit(1.0) - t)
    return (
        F.when(t < 1, (F.lit(4.0) - 6 * t * t + 3 * t * t * t) / 6)
        .when(t < 2, F.pow(F.lit(2.0) - t, 3) / 6)
        .otherwise(F.lit(0.0))
    )


def regrid_kernel(source: DataFrame, cpd: int | Column, kernel: str = "cubicspline", fine: int = grid.FINE_CPD,
                  keys=("band",)) -> DataFrame:
    """Bilinear or cubic B-spline resampling of (keys..., cx, cy, v) onto the fine grid."""
    if kernel not in ("bilinear", "cubicspline"):
        raise ValueError(f"unknown kernel {kernel!r}")
    if isinstance(cpd, int) and cpd > fine:
        raise ValueError("source is finer than the target grid; aggregate it instead of interpolating")
    keys = list(keys)
    st = stencils(source, keys)
    taps = [_tap(ox, oy) for ox in OFFSETS for oy in OFFSETS]
    lo, hi = fine_range_anchor(F.col("bx"), cpd, fine)
    a = st.select(*keys, "bx", "by", *taps, _explode_range(lo, hi, "gx"))
    lo, hi = fine_range_anchor(F.col("by"), cpd, fine)
    b = a.select(*keys, "bx", "by", "gx", *taps, _explode_range(lo, hi, "gy"))
    # fractional position of the fine centre past the anchor cell, from exact integers
    fu = ((F.lit(2) * F.col("gx") + 1) * cpd - (F.lit(2) * F.col("bx") + 1) * fine) / F.lit(2.0 * fine)
    fw = ((F.lit(2) * F.col("gy") + 1) * cpd - (F.lit(2) * F.col("by") + 1) * fine) / F.lit(2.0 * fine)
    b = b.withColumn("_fu", fu).withColumn("_fw", fw)
    nx = grid.source_cell("gx", cpd, fine) - F.col("bx")
    ny = grid.source_cell("gy", cpd, fine) - F.col("by")
    nearest_present = F.lit(False)
    for ox in (0, 1):
        for oy in (0, 1):
            nearest_present = nearest_present | ((nx == ox) & (ny == oy) & F.col(_tap(ox, oy)).isNotNull())
    b = b.where(nearest_present)
    for o in OFFSETS:
        b = b.withColumn(f"_wx{o + 1}", _weight(kernel, F.abs(F.col("_fu") - o)))
        b = b.withColumn(f"_wy{o + 1}", _weight(kernel, F.abs(F.col("_fw") - o)))
    num = F.lit(0.0)
    den = F.lit(0.0)
    for ox in OFFSETS:
        for oy in OFFSETS:
            w = F.col(f"_wx{ox + 1}") * F.col(f"_wy{oy + 1}")
            t = F.col(_tap(ox, oy))
            num = num + F.when(t.isNotNull(), w * t).otherwise(0.0)
            den = den + F.when(t.isNotNull(), w).otherwise(0.0)
    return b.select(*keys, "gx", "gy", (num / den).alias("v"))

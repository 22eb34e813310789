"""Draws, splits, blocks and sketch quantiles: laws that hold on any partitioning."""

import math

import numpy as np
from pyspark.sql import functions as F

from demlake.operators import features as feat
from demlake.plans import features as P
from demlake.sources.tables import read_table


def _raw(spark, folder):
    return read_table(spark, folder, "patch_features")


def test_patch_draws_with_all_patches(spark, sf001):
    raw = _raw(spark, sf001)
    n = raw.select("tile", "patch_id").distinct().count()
    assert P.patch_draws(spark, sf001, n_draws=None).count() == math.floor(n + 0.2 * n)


def test_three_way_split_sizes_cover_all(spark, odd):
    s = P.three_way_split(spark, odd).toPandas()
    n = len(s)
    assert s[["gx", "gy"]].drop_duplicates().shape[0] == n
    hold = round(0.25 * n)
    counts = s["split"].value_counts().to_dict()
    assert counts["test"] == round(0.1 * hold)
    assert counts["valid"] == hold - counts["test"]
    assert counts["train"] == n - hold


def test_pack_then_unpack_restores_pixels(spark, odd):
    packed = P.pack_patch_blocks(spark, odd)
    for r in packed.collect():
        assert len(r["vals"]) == r["width"] * r["height"]
    # a null label and an absent cell both pack as null, so unpacking yields the labelled cells
    got = feat.unpack_patch_blocks(packed).select("tile", "patch_id", "gx", "gy", "zdif")
    want = feat.distinct_pixels(_raw(spark, odd)).where(F.col("zdif").isNotNull()).select(
        "tile", "patch_id", "gx", "gy", "zdif")
    assert got.count() == want.count()
    diff = got.join(want, ["tile", "patch_id", "gx", "gy"], "full_outer").where(
        ~got["zdif"].eqNullSafe(want["zdif"]) & ~(F.isnan(got["zdif"]) & F.isnan(want["zdif"])))
    assert diff.count() == 0


def test_approx_describe_within_rank_error(spark, sf001):
    approx = {r["column_name"]: r for r in P.approx_describe(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in P.describe_features(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    px = feat.distinct_pixels(_raw(spark, sf001)).toPandas()
    for c, a in approx.items():
        e = exact[c]
        for k in ("count", "mean", "std", "min", "max"):
            assert (a[k] is None and e[k] is None) or math.isclose(a[k], e[k], rel_tol=1e-9, abs_tol=1e-9)
        v = px[c].astype("float64")
        v = np.sort(v[~np.isnan(v)].to_numpy())
        n = len(v)
        for p, k in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert v[lo - 1] <= a[k] <= v[hi - 1], (c, k)

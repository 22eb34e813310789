"""Footprint pairs across bucket levels against a brute-force overlap test."""

import numpy as np

from demlake.operators import scenes as sc


def test_footprint_pairs_match_brute_force(spark):
    # made-up footprints: tiny to global scenes, small regions, and boxes touching on bucket edges
    rng = np.random.default_rng(7)
    scenes = []
    for i in range(150):
        w = float(10 ** rng.uniform(-3, 2.5))
        h = float(10 ** rng.uniform(-3, 2.2))
        x0 = float(rng.uniform(-180, 180 - min(w, 359)))
        y0 = float(rng.uniform(-90, 90 - min(h, 179)))
        scenes.append((i, "c", x0, y0, min(x0 + w, 180.0), min(y0 + h, 90.0)))
    scenes.append((900, "c", -180.0, -90.0, 180.0, 90.0))
    scenes.append((901, "c", 0.1, 0.1, 0.2, 0.2))
    regions = []
    for j in range(200):
        x0 = float(rng.uniform(-180, 179.9))
        y0 = float(rng.uniform(-90, 89.9))
        regions.append((f"r{j}", x0, y0, x0 + 0.003, y0 + 0.003))
    regions.append(("edge", 0.2, 0.2, 0.3, 0.3))
    regions.append(("corner", -0.1, -0.1, 0.1, 0.1))
    s = spark.createDataFrame(scenes, "scene_id long, collection string, minx double, miny double, maxx double, maxy double")
    r = spark.createDataFrame(regions, "location string, minx double, miny double, maxx double, maxy double")
    got = sorted((row["scene_id"], row["location"]) for row in sc.footprint_pairs(s, r).collect())
    want = sorted((a[0], b[0]) for a in scenes for b in regions
                  if a[2] <= b[3] and b[1] <= a[4] and a[3] <= b[4] and b[2] <= a[5])
    assert got == want
    assert (900, "edge") in got and (901, "edge") in got and (901, "corner") in got


def test_footprint_levels_bound_bucket_rows(spark):
    s = spark.createDataFrame([(1, -180.0, -90.0, 180.0, 90.0), (2, 100.0, 20.0, 100.05, 20.05)],
                              "scene_id long, minx double, miny double, maxx double, maxy double")
    levels = {row["scene_id"]: row["level"] for row in s.select("scene_id", sc.footprint_level().alias("level")).collect()}
    assert levels == {1: 3, 2: 0}

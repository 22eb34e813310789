"""Scene jobs against their SQL statements, on three data folders."""

import pytest

from demlake.operators.scenes import at_density
from demlake.plans import scenes as P
from tests.conftest import duck_for
from tests.frames import assert_same

CASES = [
    ("scene_catalog_upsert", P.scene_catalog_upsert, P.SCENE_CATALOG_UPSERT_SQL, ["scene_id"]),
    ("region_bounds", P.region_bounds, P.REGION_BOUNDS_SQL, ["location"]),
    ("scene_scan", P.scene_scan, P.SCENE_SCAN_SQL, ["scene_id", "gx", "gy"]),
    ("radar_scene_filter", P.radar_scene_filter, P.RADAR_SCENE_FILTER_SQL, ["scene_id"]),
    ("optical_scene_filter", P.optical_scene_filter, P.OPTICAL_SCENE_FILTER_SQL, ["scene_id"]),
    ("cloud_mask", P.cloud_mask, P.CLOUD_MASK_SQL, ["scene_id", "gx", "gy"]),
    ("clip_pixels", P.clip_pixels, P.CLIP_PIXELS_SQL, ["scene_id", "gx", "gy"]),
    ("footprint_join", P.footprint_join, P.FOOTPRINT_JOIN_SQL, ["scene_id", "location"]),
    ("radar_patch_composites", P.radar_patch_composites, P.RADAR_PATCH_COMPOSITES_SQL, ["location", "gx", "gy"]),
    ("optical_patch_composites", P.optical_patch_composites, P.OPTICAL_PATCH_COMPOSITES_SQL, ["location", "gx", "gy"]),
    ("elevation_patch_composites", P.elevation_patch_composites, P.ELEVATION_PATCH_COMPOSITES_SQL, ["location", "gx", "gy"]),
    ("composite_exports", P.composite_exports, P.COMPOSITE_EXPORTS_SQL, ["location", "cx", "cy"]),
    ("scene_mosaic_all", P.scene_mosaic_all, P.SCENE_MOSAIC_ALL_SQL, ["collection", "gx", "gy"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd", "sf01"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_name, name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    expected = duck_for(folder).sql(sql).df()
    assert_same(job(spark, folder), expected, key)


@pytest.mark.parametrize("cpd", [9000, 3600, 12_345, 27_000, 100])
def test_output_cells_copy_the_pixel_under_their_centre(spark, cpd):
    pixels = {(gx, gy): float(gx * 7 + gy) for gx in range(2_520_000, 2_520_030) for gy in range(711_000, 711_004)}
    rows = spark.createDataFrame([(*k, v) for k, v in pixels.items()], "gx long, gy long, v double")
    found = {(r.cx, r.cy): r.v for r in at_density(rows, cpd).collect()}
    columns, lines = (range(low * cpd // 9000 - 2, high * cpd // 9000 + 3) for low, high in ((2_520_000, 2_520_030), (711_000, 711_004)))
    centre = lambda c: (2 * c + 1) * 9000 // (2 * cpd)
    assert found == {(x, y): pixels[centre(x), centre(y)] for x in columns for y in lines if (centre(x), centre(y)) in pixels}
    assert cpd != 9000 or found == pixels

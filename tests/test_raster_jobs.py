"""Raster jobs against their SQL statements, on three data folders."""

import pytest

from demlake.plans import rasters as P
from tests.conftest import duck_for
from tests.frames import assert_same

CASES = [
    ("raster_block_ingest", P.raster_block_ingest, P.RASTER_BLOCK_INGEST_SQL, ["raster_id", "band", "col", "row"]),
    ("set_nodata", P.set_nodata, P.SET_NODATA_SQL, ["raster_id", "band"]),
    ("unset_nodata", P.unset_nodata, P.UNSET_NODATA_SQL, ["raster_id", "band"]),
    ("regional_mosaics", P.regional_mosaics, P.REGIONAL_MOSAICS_SQL, ["layer", "band", "cx", "cy"]),
    ("quality_mask", P.quality_mask, P.QUALITY_MASK_SQL, ["gx", "gy"]),
    ("valid_counts", P.valid_counts, P.VALID_COUNTS_SQL, ["tile"]),
    ("stack_fine_layers", P.stack_fine_layers, P.STACK_FINE_LAYERS_SQL, ["gx", "gy"]),
    ("datum_shift", P.datum_shift, P.DATUM_SHIFT_SQL, ["gx", "gy"]),
    ("regrid_nearest", P.regrid_nearest, P.REGRID_NEAREST_SQL, ["gx", "gy"]),
    ("regrid_bilinear", P.regrid_bilinear, P.REGRID_BILINEAR_SQL, ["gx", "gy"]),
    ("regrid_cubicspline", P.regrid_cubicspline, P.REGRID_CUBICSPLINE_SQL, ["gx", "gy"]),
    ("coarse_layers", P.coarse_layers, P.COARSE_LAYERS_SQL, ["layer", "band", "cx", "cy"]),
    ("overlap_differences", P.overlap_differences, P.OVERLAP_DIFFERENCES_SQL, ["path_a", "path_b", "band"]),
    ("retile_blocks", P.retile_blocks, P.RETILE_BLOCKS_SQL, ["tx", "ty"]),
    ("water_mask_dilate", P.water_mask_dilate, P.WATER_MASK_DILATE_SQL, ["cx", "cy"]),
    ("water_mask_close", P.water_mask_close, P.WATER_MASK_CLOSE_SQL, ["cx", "cy"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd", "sf01"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_name, name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    expected = duck_for(folder).sql(sql).df()
    assert_same(job(spark, folder), expected, key, rel=1e-6, abs_=1e-6)

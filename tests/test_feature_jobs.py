"""Feature-table jobs against their SQL statements, on two data folders."""

import pytest

from demlake.plans import features as P
from tests.conftest import duck_for
from tests.frames import assert_same

CASES = [
    ("patch_zdif_summary", P.patch_zdif_summary, P.PATCH_ZDIF_SUMMARY_SQL, ["tile", "patch_id"]),
    ("threshold_mask", P.threshold_mask, P.THRESHOLD_MASK_SQL, ["gx", "gy"]),
    ("relative_range_filter", P.relative_range_filter, P.RELATIVE_RANGE_FILTER_SQL, ["gx", "gy"]),
    ("margin_range_filter", P.margin_range_filter, P.MARGIN_RANGE_FILTER_SQL, ["gx", "gy"]),
    ("drop_incomplete", P.drop_incomplete, P.DROP_INCOMPLETE_SQL, ["gx", "gy"]),
    ("patch_keys", P.patch_keys, P.PATCH_KEYS_SQL, ["gx", "gy"]),
    ("feature_table_load", P.feature_table_load, P.FEATURE_TABLE_LOAD_SQL, ["gx", "gy"]),
    ("footprint_index", P.footprint_index, P.FOOTPRINT_INDEX_SQL, ["tile", "patch_id"]),
    ("rgb_stretch", P.rgb_stretch, P.RGB_STRETCH_SQL, ["gx", "gy"]),
    ("null_profile", P.null_profile, P.NULL_PROFILE_SQL, ["column_name"]),
    ("describe_features", P.describe_features, P.DESCRIBE_FEATURES_SQL, ["column_name"]),
    ("zdif_histogram", P.zdif_histogram, P.ZDIF_HISTOGRAM_SQL, ["bin"]),
    ("box_stats", P.box_stats, P.BOX_STATS_SQL, ["tile"]),
    ("dem_accuracy", P.dem_accuracy, P.DEM_ACCURACY_SQL, ["model"]),
    ("scale_standard", P.scale_standard, P.SCALE_STANDARD_SQL, ["gx", "gy"]),
    ("scale_minmax", P.scale_minmax, P.SCALE_MINMAX_SQL, ["gx", "gy"]),
    ("scale_robust", P.scale_robust, P.SCALE_ROBUST_SQL, ["gx", "gy"]),
    ("scale_unit_norm", P.scale_unit_norm, P.SCALE_UNIT_NORM_SQL, ["gx", "gy"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder_name, name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    expected = duck_for(folder).sql(sql).df()
    assert_same(job(spark, folder), expected, key, rel=1e-5, abs_=1e-5)

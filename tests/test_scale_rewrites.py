"""Operators that must stay exact and quick on large patches, common values and stacked files."""

import time

import numpy as np
from pyspark.sql import functions as F

from demlake.operators import features as feat
from demlake.operators.mosaic import COMPARED_FILES, contested_files
from demlake.operators.ranking import exact_quantiles


def test_full_patch_packs_and_unpacks(spark):
    cells = spark.range(256 * 256).select(
        F.lit("N00E000").alias("tile"), F.lit("7").alias("patch_id"), (F.col("id") % 256 + 1000).alias("gx"),
        F.floor(F.col("id") / 256).alias("gy"), F.when(F.col("id") % 7 != 3, F.col("id").cast("float")).alias("zdif"))
    cells = cells.where("(gx + gy) % 5 != 0")
    start = time.time()
    block = feat.pack_patch_blocks(cells).collect()
    assert time.time() - start < 30
    assert len(block) == 1 and (block[0]["width"], block[0]["height"]) == (256, 256)
    want = [None if (x + 1000 + y) % 5 == 0 or (256 * y + x) % 7 == 3 else float(256 * y + x)
            for y in range(256) for x in range(256)]
    assert block[0]["vals"] == want
    back = feat.unpack_patch_blocks(feat.pack_patch_blocks(cells)).select("gx", "gy", "zdif")
    assert back.exceptAll(cells.where("zdif is not null").select("gx", "gy", "zdif")).count() == 0
    assert back.count() == sum(v is not None for v in want)


def test_quantiles_are_exact_when_one_value_is_common(spark):
    values = np.where(np.arange(5000) % 10 < 9, -9999.0, np.arange(5000) / 7)
    rows = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0), ("b", 2.0)], "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.93, 1.0]
    got = {r["g"]: r for r in exact_quantiles(rows, ["g"], "v", probs).collect()}
    assert got["a"]["n"] == 5000 and got["b"]["n"] == 2
    assert np.allclose(list(got["a"])[2:], np.quantile(values, probs))
    assert np.allclose(list(got["b"])[2:], np.quantile([1.0, 2.0], probs))
    whole = exact_quantiles(rows.where("g = 'a'"), [], "v", probs).first()
    assert np.allclose(list(whole)[1:], np.quantile(values, probs))
    assert exact_quantiles(rows.where("false"), [], "v", probs).count() == 0


def test_files_that_overlap_are_contested(spark):
    stack = [(f"s{i}", "a", 10, 5000, 5000, 20, 20) for i in range(COMPARED_FILES + 1)]
    rows = [("left", "a", 10, 0, 0, 100, 100), ("right", "a", 10, 100, 0, 100, 100), ("over", "a", 10, 150, 50, 10, 10),
            ("other", "b", 10, 0, 0, 100, 100), *stack]
    files = spark.createDataFrame(rows, "raster_id string, layer string, cpd int, cx0 long, cy0 long, width int, height int")
    assert {r[0] for r in contested_files(files).collect()} == {"right", "over", *(s[0] for s in stack)}

"""Jobs that write results: round trips, partition layout, reruns and replays."""

import os

import pytest
from pyspark.sql import functions as F
from demlake.operators.outputs import batch_of, write_partitions_once
from demlake.plans import features, scenes
from demlake.sources.tables import read_table
from demlake.streaming.scene_catalog import current_catalog, stream_scene_upserts, upsert_scenes
from tests.frames import assert_same


def _subdirs(path):
    return sorted(d for d in os.listdir(path) if "=" in d)


def test_patch_draw_lists_keep_order_and_repeats(spark, sf001, tmp_path):
    out = str(tmp_path / "draws")
    draws = features.write_patch_draws(spark, sf001, out).toPandas().sort_values("draw")
    sizes = {}
    for split in ("train", "valid", "test"):
        folder = f"{out}/{split}"
        lines = []
        for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
            with open(os.path.join(folder, name)) as fh:
                lines += [int(x) for x in fh.read().split()]
        assert lines == draws[draws["split"] == split]["idx"].tolist()
        sizes[split] = len(lines)
    assert sizes == {"train": 151, "valid": 43, "test": 22}


def test_region_composites_rerun_after_stop_rewrites_nothing_finished(spark, sf01, tmp_path):
    out = str(tmp_path / "radar")
    comp = scenes.radar_patch_composites(spark, sf01)
    locations = sorted(r["location"] for r in comp.select("location").distinct().collect())
    assert len(locations) >= 2
    first = locations[: len(locations) // 2]
    # a stopped run: only some regions finished
    assert write_partitions_once(comp.where(F.col("location").isin(first)), "location", out) == len(first)
    stamps = {loc: os.path.getmtime(f"{out}/data/location={loc}") for loc in first}
    files = {loc: sorted(os.listdir(f"{out}/data/location={loc}")) for loc in first}
    assert scenes.write_region_composites(comp, out) == len(locations) - len(first)
    for loc in first:
        assert os.path.getmtime(f"{out}/data/location={loc}") == stamps[loc]
        assert sorted(os.listdir(f"{out}/data/location={loc}")) == files[loc]
    assert scenes.write_region_composites(comp, out) == 0
    back = spark.read.parquet(f"{out}/data").select(*comp.columns)
    assert_same(back, comp.toPandas(), ["location", "gx", "gy"])


def test_a_run_stopped_between_batches_keeps_its_finished_regions(spark, tmp_path):
    # made-up regions; computing one of the last batch fails in the first run
    out = str(tmp_path / "regions")
    rows = spark.range(200).select(F.format_string("%03d", F.col("id") % 20).alias("location"), "id")
    batches = {r["location"]: r["b"] for r in rows.select("location", batch_of("location", 4).alias("b")).distinct().collect()}
    last = max(batches.values())
    failing = next(loc for loc, b in batches.items() if b == last)
    broken = rows.withColumn("id", F.when(F.col("location") == failing, F.raise_error(F.lit("stopped")).cast("long"))
                             .otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        write_partitions_once(broken, "location", out, within=("id",), batches=4)
    early = [loc for loc, b in batches.items() if b < last]
    files = {loc: sorted(os.listdir(f"{out}/data/location={loc}")) for loc in early}
    assert early and write_partitions_once(rows, "location", out, within=("id",), batches=4) == 20 - len(early)
    assert files == {loc: sorted(os.listdir(f"{out}/data/location={loc}")) for loc in early}
    back = spark.read.schema(rows.schema).parquet(f"{out}/data")
    assert back.count() == 200 and back.select("location", "id").exceptAll(rows).isEmpty()


def test_composite_exports_write_each_region_once(spark, sf001, tmp_path):
    out = str(tmp_path / "exports")
    wanted = scenes.composite_exports(spark, sf001, 1800)
    n = wanted.select("location").distinct().count()
    assert scenes.build_composite_exports(spark, sf001, out, 1800) == n > 0
    assert scenes.build_composite_exports(spark, sf001, out, 1800) == 0
    assert_same(spark.read.parquet(f"{out}/data").select(*wanted.columns), wanted.toPandas(), ["location", "cx", "cy"])


def test_scene_catalog_upsert_in_batches_and_replays(spark, odd, tmp_path):
    out = str(tmp_path / "catalog")
    raw = read_table(spark, odd, "scenes")
    cut = raw.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    late, early = raw.where(F.col("ingested_at") > cut), raw.where(F.col("ingested_at") <= cut)
    assert upsert_scenes(late, out) > 0
    assert upsert_scenes(early, out) > 0
    assert upsert_scenes(raw, out) == 0
    want = scenes.scene_catalog_upsert(spark, odd)
    assert_same(current_catalog(spark, out).select(*want.columns), want.toPandas(), ["scene_id"])


def test_scene_catalog_stream_merges_each_file_once(spark, odd, tmp_path):
    src, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "catalog"), str(tmp_path / "ckpt")
    raw = read_table(spark, odd, "scenes")
    cut = raw.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    raw.where(F.col("ingested_at") > cut).write.parquet(f"{src}/batch=1")
    stream_scene_upserts(spark, f"{src}/batch=1", out, raw.schema, checkpoint=ckpt).awaitTermination()
    raw.write.parquet(f"{src}/batch=2")
    stream_scene_upserts(spark, f"{src}/batch=2", out, raw.schema, checkpoint=ckpt + "2").awaitTermination()
    want = scenes.scene_catalog_upsert(spark, odd)
    assert_same(current_catalog(spark, out).select(*want.columns), want.toPandas(), ["scene_id"])

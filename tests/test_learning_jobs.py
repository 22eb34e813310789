"""Learning jobs: the laws their results must satisfy, and saved models that reload."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demlake.operators import features as feat
from demlake.plans import learning as L
from demlake.sources.tables import read_table


@pytest.fixture(scope="module")
def boosted(spark, sf001):
    return L.fit_boosted_model(spark, sf001)


def test_fit_boosted_rows(spark, sf001, tmp_path):
    out = L.fit_boosted(spark, sf001, model_path=str(tmp_path / "m")).toPandas().set_index("split")
    assert sorted(out.index) == ["train", "valid"]
    assert out.loc["valid", "r2"] > 0.5
    assert out.loc["train", "rounds"] == out.loc["valid", "rounds"]
    assert os.path.isdir(str(tmp_path / "m" / "stages"))


def test_corrected_terrain_is_closer_to_ground_than_surface(spark, sf001):
    t = L.corrected_terrain(spark, sf001)
    px = feat.distinct_pixels(read_table(spark, sf001, "patch_features")).select("gx", "gy", "lidar", "tdx")
    j = t.join(px, ["gx", "gy"]).where(F.col("lidar").isNotNull() & ~F.isnan("lidar"))
    r = j.agg(F.sqrt(F.avg((F.col("terrain") - F.col("lidar")) ** 2)).alias("corr"),
              F.sqrt(F.avg((F.col("tdx") - F.col("lidar")) ** 2)).alias("raw")).first()
    assert r["corr"] < r["raw"]


def test_spatial_clusters_are_a_local_optimum(spark, sf001):
    got = L.spatial_clusters(spark, sf001).toPandas()
    px = feat.distinct_pixels(read_table(spark, sf001, "patch_features")).select("gx", "gy", "x", "y").toPandas()
    d = px.merge(got, on=["gx", "gy"])
    assert len(d) == len(px) == len(got)
    assert sorted(d["cluster"].unique()) == list(range(12))
    z = np.column_stack([(d["x"] - d["x"].mean()) / d["x"].std(ddof=0), (d["y"] - d["y"].mean()) / d["y"].std(ddof=0)])
    centres = np.array([z[d["cluster"].to_numpy() == c].mean(axis=0) for c in range(12)])
    dist = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(z)), d["cluster"].to_numpy()]
    assert np.all(own <= dist.min(axis=1) + 1e-6)


def test_kfold_cv_saves_models_and_sorted_table(spark, sf001, tmp_path):
    models = str(tmp_path / "models")
    folds = L.kfold_cv(spark, sf001, model_dir=models).cache()
    n = feat.drop_incomplete(feat.distinct_pixels(read_table(spark, sf001, "patch_features"))).count()
    rows = folds.toPandas()
    assert sorted(rows["kfold"]) == [0, 1, 2, 3, 4]
    assert rows["nsample"].sum() == 4 * n
    assert np.allclose(rows["perc"], 100.0 * rows["nsample"] / n)
    assert sorted(os.listdir(models)) == [f"fold={k}" for k in range(5)]
    PipelineModel.load(f"{models}/fold=0")
    L.write_fold_table(folds, str(tmp_path / "folds"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "folds")).toPandas()
    assert back["rmse"].astype(float).tolist() == sorted(rows["rmse"])
    ranks = L.rank_folds(folds).toPandas().sort_values("rank")
    assert ranks["rank"].tolist() == [1, 2, 3, 4, 5]
    assert ranks["rmse"].tolist() == sorted(rows["rmse"])


def test_group_kfold_cv_covers_rows(spark, sf001):
    rows = L.group_kfold_cv(spark, sf001).toPandas()
    n = feat.drop_incomplete(feat.distinct_pixels(read_table(spark, sf001, "patch_features"))).count()
    assert sorted(rows["kfold"]) == [0, 1, 2, 3, 4]
    assert rows["nsample"].sum() == 4 * n


def test_scaler_experiment_rows_and_models(spark, sf001, tmp_path):
    models = str(tmp_path / "models")
    out = L.scaler_experiment(spark, sf001, model_dir=models).toPandas()
    assert len(out) == 8
    assert sorted(set(out["scaler"])) == ["minmax", "normalizer", "robust", "standard"]
    assert (out[out["split"] == "valid"]["r2"] > 0.5).all()
    assert (out["mae"] <= out["rmse"] + 1e-12).all()
    assert np.allclose(out["rmse"] ** 2, out["mse"])
    assert sorted(os.listdir(models)) == ["minmax", "normalizer", "robust", "standard"]
    rows = L.training_rows(read_table(spark, sf001, "patch_features"))
    assert PipelineModel.load(f"{models}/robust").transform(rows).where(F.col("prediction").isNull()).count() == 0


def test_cleaning_counts_shrink(spark, odd):
    c = {r["stage"]: r["rows"] for r in L.cleaning_counts(read_table(spark, odd, "patch_features")).collect()}
    assert c["read"] > c["distinct"] >= c["label_in_range"] >= c["complete"] > 0

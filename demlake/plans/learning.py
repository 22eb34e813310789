"""Learning jobs: predict the surface-to-ground gap ``zdif`` from seven predictors.

Rows are cleaned as in the training scripts of the workload: exact repeats removed, the
label bounded by the widened range of ``cop``, incomplete rows dropped, then split by a
seeded hash so results do not depend on partitioning.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demlake.functions.values import present
from demlake.operators import features as feat
from demlake.operators import learn, sampling
from demlake.operators.scaling import SCALERS, fit_scaler
from demlake.operators.stats import regression_metrics
from demlake.sources.tables import read_table


def _features(spark, folder) -> DataFrame:
    return read_table(spark, folder, "patch_features")


def training_rows(features: DataFrame, k: float = 0.07) -> DataFrame:
    """Relative range filter on the label, then rows with every predictor present."""
    return feat.drop_incomplete(feat.relative_range_filter(features, k))


def cleaning_counts(features: DataFrame, k: float = 0.07) -> DataFrame:
    """Rows kept after each cleaning stage, for the run report."""
    spark = features.sparkSession
    px = feat.distinct_pixels(features)
    ranged = feat.relative_range_filter(features, k)
    counts = [("read", features.count()), ("distinct", px.count()), ("label_in_range", ranged.count()),
              ("complete", feat.drop_incomplete(ranged).count())]
    return spark.createDataFrame(counts, "stage string, rows bigint")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(feat.PREDICTORS), outputCol="features")


def _split(rows: DataFrame, tsize: float, seed: int):
    split = sampling.holdout_split(rows, tsize, seed)
    vec = learn.vectorise(split, keep=("gx", "gy", "split"))
    return vec.where(F.col("split") == "train").cache(), vec.where(F.col("split") == "valid").cache()


# --- boosted trees ------------------------------------------------------------------------------

def fit_boosted_model(spark: SparkSession, folder: str, tsize: float = 0.15, seed: int = 42,
                      max_rounds: int = learn.MAX_ROUNDS, patience: int = learn.PATIENCE):
    """Early-stopped boosted trees on the cleaned rows of ``folder``; returns (pipeline, rounds, train, valid)."""
    return fit_gap_model(training_rows(_features(spark, folder)), tsize, seed, max_rounds, patience)


def fit_gap_model(rows: DataFrame, tsize: float = 0.15, seed: int = 42, max_rounds: int = learn.MAX_ROUNDS,
                  patience: int = learn.PATIENCE):
    """Boosted trees that predict the label from the predictors of clean ``rows``, a random share of which tells
    when to stop; returns (pipeline, rounds, train, valid)."""
    train, valid = _split(rows, tsize, seed)
    fit = learn.fit_early_stopping(train, valid, max_rounds, patience)
    pipeline = PipelineModel(stages=[assembler(), fit.model])
    return pipeline, fit.rounds, train, valid


def fit_boosted(spark: SparkSession, folder: str, tsize: float = 0.15, seed: int = 42,
                max_rounds: int = learn.MAX_ROUNDS, patience: int = learn.PATIENCE,
                model_path: str | None = None) -> DataFrame:
    """Train and validation scores of early-stopped boosted trees, with rounds used."""
    pipeline, rounds, train, valid = fit_boosted_model(spark, folder, tsize, seed, max_rounds, patience)
    if model_path:
        learn.save_model(pipeline, model_path)
    gbt = pipeline.stages[-1]
    parts = [learn.scored_split(gbt, d, s) for d, s in ((train, "train"), (valid, "valid"))]
    out = parts[0].unionByName(parts[1])
    return out.select("split", F.col("n").cast("bigint"), "rmse", "r2", F.lit(rounds).cast("int").alias("rounds"))


def corrected_terrain(spark: SparkSession, folder: str, tsize: float = 0.15, seed: int = 42) -> DataFrame:
    """Bare ground estimated as the radar surface minus the predicted surface-to-ground gap."""
    pipeline, _, train, valid = fit_boosted_model(spark, folder, tsize, seed)
    px = feat.distinct_pixels(_features(spark, folder))
    ok = feat.drop_incomplete(px, feat.PREDICTORS).where(present("tdx"))
    pred = pipeline.transform(ok.select("gx", "gy", "tdx", *feat.PREDICTORS))
    return pred.select("gx", "gy", F.col("prediction").alias("pred_zdif"),
                       (F.col("tdx").cast("double") - F.col("prediction")).alias("terrain"))


def scaler_experiment(spark: SparkSession, folder: str, tsize: float = 0.15, seed: int = 42,
                      max_rounds: int = learn.MAX_ROUNDS, patience: int = learn.PATIENCE,
                      model_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """One early-stopped boosted-tree model per scaler (fitted on train only), scored on
    the train and valid rows: eight rows of six metrics."""
    rows = training_rows(_features(spark, folder))
    split = sampling.holdout_split(rows, tsize, seed).cache()
    train_raw = split.where(F.col("split") == "train")

    def scaled(kind: str):
        scaler = fit_scaler(train_raw, feat.PREDICTORS, kind)
        vec = learn.vectorise(scaler.transform(split), keep=("split",))
        return scaler, tuple(vec.where(F.col("split") == s).cache() for s in ("train", "valid"))

    def scored(kind: str, scaler, tables, fit: learn.EarlyStopped):
        if model_dir:
            stage = scaler.to_sql_transformer(["gx", "gy", "zdif"])
            learn.save_model(PipelineModel(stages=[stage, assembler(), fit.model]), f"{model_dir.rstrip('/')}/{kind}")
        res = [learn.scored_split(fit.model, d, s).withColumn("scaler", F.lit(kind)).first()
               for d, s in zip(tables, ("train", "valid"))]
        for table in tables:
            table.unpersist()
        return res

    ready = learn.run_parallel([partial(scaled, k) for k in SCALERS], parallelism)
    fits = learn.fit_each_early_stopping([tables for _, tables in ready], max_rounds, patience)
    results = learn.run_parallel([partial(scored, k, *r, fit) for k, r, fit in zip(SCALERS, ready, fits)], parallelism)
    split.unpersist()
    cols = ["scaler", "split", "r2", "mae", "mse", "rmse", "evs", "meae"]
    data = [tuple(r[c] for c in cols) for pair in results for r in pair]
    return spark.createDataFrame(data, "scaler string, split string, r2 double, mae double, mse double, "
                                       "rmse double, evs double, meae double")


# --- baselines and clusters ---------------------------------------------------------------------

def linear_baseline(spark: SparkSession, folder: str, feature: str = "cop") -> DataFrame:
    """Least-squares line from one elevation column to the label, with training metrics."""
    rows = feat.drop_incomplete(feat.distinct_pixels(_features(spark, folder)))
    slope, intercept, n = learn.least_squares(rows, feature)
    scored = rows.select(F.col("zdif").cast("double").alias("y"),
                         (F.lit(intercept) + F.lit(slope) * F.col(feature).cast("double")).alias("p"))
    m = regression_metrics(scored, "y", "p")
    return m.select(F.col("n").cast("bigint"), F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
                    "r2", "mae", "mse", "rmse", "evs", "meae")


_P = "({c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan%'))"
LINEAR_BASELINE_SQL = (
    "WITH r AS (SELECT CAST(zdif AS DOUBLE) AS y, CAST(cop AS DOUBLE) AS f FROM (SELECT DISTINCT ON (gx, gy) * FROM patch_features) p WHERE "
    + " AND ".join(_P.format(c=c) for c in ("zdif",) + feat.PREDICTORS)
    + """),
c AS (SELECT CASE WHEN VAR_POP(f) = 0 THEN 0 ELSE COVAR_POP(f, y) / VAR_POP(f) END AS slope, AVG(y) AS my, AVG(f) AS mf FROM r),
s AS (SELECT slope, my - slope * mf AS intercept FROM c),
e AS (SELECT y, y - (intercept + slope * f) AS e FROM r, s)
SELECT (SELECT COUNT(*) FROM r) AS n, slope, intercept,
  CASE WHEN VAR_POP(y) = 0 THEN (CASE WHEN AVG(e * e) = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - AVG(e * e) / VAR_POP(y) END AS r2,
  AVG(abs(e)) AS mae, AVG(e * e) AS mse, sqrt(AVG(e * e)) AS rmse,
  CASE WHEN VAR_POP(y) = 0 THEN (CASE WHEN VAR_POP(e) = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - VAR_POP(e) / VAR_POP(y) END AS evs,
  quantile_cont(abs(e), 0.5) AS meae
FROM e, s GROUP BY slope, intercept"""
)


def spatial_clusters(spark: SparkSession, folder: str, k: int = 12, max_iter: int = 300, seed: int = 42) -> DataFrame:
    """Feature pixels grouped into k spatial clusters by k-means on standardised x, y."""
    px = feat.distinct_pixels(_features(spark, folder).select("gx", "gy", "x", "y"))
    return learn.spatial_clusters(px, k, max_iter, seed)


TILE_SCHEMA = "tile string, n bigint, rmse double, r2 double, mae double, bias double, rounds int"

# --- cross-validation ----------------------------------------------------------------------------

def _cv_rows(spark, folder) -> DataFrame:
    return feat.drop_incomplete(feat.distinct_pixels(_features(spark, folder)))


def kfold_cv(spark: SparkSession, folder: str, k: int = 5, seed: int = 42, shuffled: bool = False,
             estimator_factory=None, model_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """K-fold cross-validation; unshuffled folds are contiguous runs in (gx, gy) order."""
    rows = _cv_rows(spark, folder)
    folds = sampling.shuffled_folds(rows, k, seed) if shuffled else sampling.contiguous_folds(rows, k)
    vec = learn.vectorise(folds, keep=("kfold", "gx", "gy"))
    return learn.cross_validate(vec, k, estimator_factory, model_dir=model_dir, parallelism=parallelism)


def group_kfold_cv(spark: SparkSession, folder: str, k: int = 5, clusters: int = 12, seed: int = 42,
                   estimator_factory=None, model_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Cross-validation with every spatial cluster inside one fold; clusters are handed,
    largest first, to the fold with the fewest rows so far."""
    rows = _cv_rows(spark, folder)
    groups = spatial_clusters(spark, folder, clusters, seed=seed)
    grouped = rows.join(groups, ["gx", "gy"])
    sizes = {r["cluster"]: r["n"] for r in grouped.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    assign = learn.greedy_group_folds(sizes, k)
    mapping = spark.createDataFrame(sorted(assign.items()), "cluster int, kfold int")
    folds = grouped.join(F.broadcast(mapping), "cluster")
    vec = learn.vectorise(folds, keep=("kfold", "gx", "gy"))
    return learn.cross_validate(vec, k, estimator_factory, model_dir=model_dir, parallelism=parallelism)


def tile_holdout(spark: SparkSession, folder: str, share: float = 0.25, seed: int = 42,
                 max_rounds: int = learn.MAX_ROUNDS) -> DataFrame:
    """How well a model carries over to places it has not seen: boosted trees are trained without a
    random ``share`` of the tiles, and scored on each of those. With fewer than two tiles there are no rows."""
    rows = training_rows(_features(spark, folder))
    held = sampling.held_out_tiles(rows, share, seed).cache()
    if held.isEmpty():
        return spark.createDataFrame([], TILE_SCHEMA)
    test = rows.join(held, "tile", "left_semi")
    train = sampling.exclude_rows(rows.where("tile is not null"), held, key=("tile",))
    fit = learn.fit_on_training_rows(learn.vectorise(train, keep=("gx", "gy")), max_rounds)
    scored = fit.model.transform(learn.vectorise(test, keep=("tile",)))
    metrics = regression_metrics(scored, "label", "prediction", ["tile"])
    return metrics.select("tile", F.col("n").cast("bigint"), "rmse", "r2", "mae", "bias", F.lit(fit.rounds).alias("rounds"))


def fold_leaderboard(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Folds of the k-fold run ranked by error, with training size and share."""
    return rank_folds(kfold_cv(spark, folder, k))


def rank_folds(folds: DataFrame) -> DataFrame:
    """1-based rank of each fold by rmse, then fold. The fold table has k rows, so the
    global window runs on one small partition."""
    w = Window.orderBy("rmse", "kfold")
    return folds.select(F.row_number().over(w).cast("int").alias("rank"), "kfold", "rmse", "nsample", "perc")


def write_fold_table(folds: DataFrame, path: str) -> None:
    """Write the fold table sorted by rmse (then fold) as one CSV with a header."""
    folds.orderBy("rmse", "kfold").coalesce(1).write.mode("overwrite").option("header", "true").csv(path)

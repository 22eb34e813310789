"""Profiles, summaries, histograms, box statistics and regression metrics.

Counts, sums and moments are single mergeable aggregates. Exact quantiles go through
:mod:`demlake.operators.ranking`, which never buffers a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from demlake.functions.values import present
from demlake.operators.ranking import exact_quantiles


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), name: str = "column_name") -> DataFrame:
    """Unpivot ``cols`` to (keys..., column_name, v) with v as double, dropping null and NaN."""
    stacked = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("_s"),
    ).select(*keys, F.col(f"_s.{name}").alias(name), F.col("_s.v").alias("v"))
    return stacked.where(present("v"))


def null_profile(raw: DataFrame, complete: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    """Missing values per column over all stored rows, with the share of distinct rows kept
    by the completeness filter."""
    cols = raw.columns
    aggs = []
    for c in cols:
        dt = raw.schema[c].dataType
        miss = F.col(c).isNull() | F.isnan(c) if isinstance(dt, (FloatType, DoubleType)) else F.col(c).isNull()
        aggs.append(F.sum(F.when(miss, 1).otherwise(0)).alias(c))
    stats = raw.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    n_distinct = distinct_rows.agg(F.count(F.lit(1)).alias("_d"))
    n_kept = complete.agg(F.count(F.lit(1)).alias("_k"))
    rows = stats.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_missing")) for c in cols])).alias("_s"),
    )
    d = n_distinct.first()["_d"]
    k = n_kept.first()["_k"]
    share = F.lit(float(k) / d if d else None).cast("double")
    return rows.select(
        F.col("_s.column_name").alias("column_name"),
        F.col("_n").alias("n_rows"),
        F.col("_s.n_missing").alias("n_missing"),
        F.lit(int(d)).cast("bigint").alias("n_distinct_rows"),
        share.alias("kept_share"),
    )


def describe(df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column's present values.

    With ``approx_accuracy`` the quartiles come from ``percentile_approx`` (a mergeable
    sketch; rank error about 1/accuracy of n) instead of the exact distributed ranking.
    """
    long = long_values(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    if approx_accuracy:
        q = long.groupBy("column_name").agg(
            F.percentile_approx("v", [0.25, 0.5, 0.75], approx_accuracy).alias("_q")
        ).select("column_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    else:
        q = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    out = moments.join(q, "column_name")
    return out.select(
        "column_name",
        F.col("count").cast("bigint"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def histogram(values: DataFrame, col: str, nbin: int = 10) -> DataFrame:
    """Equal-width histogram of present values; the last bin is closed and empty bins appear.

    Bin edges come from a one-row min/max aggregate; counting is a map-side combined
    aggregate over at most ``nbin`` keys.
    """
    v = values.where(present(col)).select(F.col(col).cast("double").alias("v"))
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    spark = values.sparkSession
    bins = spark.range(1, nbin + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return bins.select("bin", F.lit(None).cast("double").alias("lo_edge"), F.lit(None).cast("double").alias("hi_edge"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / nbin
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(nbin)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    out = bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo_edge"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi_edge"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def box_stats(df: DataFrame, group_cols: Sequence[str], col: str) -> DataFrame:
    """Per group: q20, q25, q75, q80, 1.5-IQR whiskers and outlier count."""
    group_cols = list(group_cols)
    v = df.where(present(col)).select(*group_cols, F.col(col).cast("double").alias("v"))
    q = exact_quantiles(v, group_cols, "v", [0.2, 0.25, 0.75, 0.8], ["q20", "q25", "q75", "q80"])
    fences = q.withColumn("iqr", F.col("q75") - F.col("q25")).withColumn(
        "_lf", F.col("q25") - 1.5 * F.col("iqr")
    ).withColumn("_uf", F.col("q75") + 1.5 * F.col("iqr"))
    joined = v.join(fences.select(*group_cols, "_lf", "_uf"), group_cols)
    w = joined.groupBy(*group_cols).agg(
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")), 1).otherwise(0)).cast("bigint").alias("n_outliers"),
    )
    return fences.join(w, group_cols).select(
        *group_cols, F.col("n").cast("bigint"), "q20", "q25", "q75", "q80", "lower_whisker", "upper_whisker", "n_outliers"
    )


def regression_metrics(scored: DataFrame, y: str, p: str, group_cols: Sequence[str] = (), extra=()) -> DataFrame:
    """R2, MAE, MSE, RMSE, explained variance and median absolute error per group.

    For a constant truth, R2 and explained variance are 1 when their numerator is 0 and
    otherwise 0. The median absolute error is exact and distributed.
    """
    group_cols = list(group_cols)
    base = scored.select(*group_cols, F.col(y).cast("double").alias("_y"), F.col(p).cast("double").alias("_p"))
    base = base.withColumn("_e", F.col("_y") - F.col("_p"))
    m = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("_p") - F.col("_y")).alias("bias"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.avg(F.abs("_e")).alias("mae"),
        F.var_pop("_y").alias("_vy"),
        F.var_pop("_e").alias("_ve"),
        *extra,
    )
    med = exact_quantiles(base.select(*group_cols, F.abs("_e").alias("_ae")), group_cols, "_ae", [0.5], ["meae"]).drop("n")
    m = m.join(med, group_cols, "left") if group_cols else _attach_scalar(m, med)
    vy, ve, mse = F.col("_vy"), F.col("_ve"), F.col("mse")
    r2 = F.when(vy == 0, F.when(mse == 0, 1.0).otherwise(0.0)).otherwise(1 - mse / vy)
    evs = F.when(vy == 0, F.when(ve == 0, 1.0).otherwise(0.0)).otherwise(1 - ve / vy)
    return m.withColumn("rmse", F.sqrt(mse)).withColumn("r2", r2).withColumn("evs", evs).drop("_vy", "_ve")


def _attach_scalar(m: DataFrame, med: DataFrame) -> DataFrame:
    """Attach a one-row statistic to a one-row aggregate (no grouping columns)."""
    row = med.first()
    return m.withColumn("meae", F.lit(row["meae"] if row else None).cast("double"))

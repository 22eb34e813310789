"""Exact ranks and quantiles without pulling a group into one task.

A group (a tile, a column, the whole table) can hold a third of all rows, so neither a
window over the group nor an exact ``percentile`` buffer is safe. Instead rows are
range-partitioned on (group, order keys): a hot group spreads over many partitions. Each
partition numbers its rows in sorted order, and a small table of per-(group, partition)
counts turns local numbers into positions within the group. That table has at most
``groups + partitions`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demlake.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "pos",
    with_count: str | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order_cols`` order.

    Order columns should make rows unique where positions must be reproducible; ties of
    equal values are harmless for quantiles. ``with_count`` also adds the group size.
    """
    group_cols = list(group_cols)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order_exprs
    ranged = (
        df.repartitionByRange(_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Range bounds are sampled per execution; the counts and the rows must see the same
    # partitioning, so the numbered rows are materialised once in the shared checkpoint folder.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(*group_cols, "_pid").agg(
        F.min("_idx").alias("_i0"), F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    counts = counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
    if with_count:
        wg = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
        counts = counts.withColumn(with_count, F.sum("_c").over(wg))
    joined = ranged.join(F.broadcast(counts), [*group_cols, "_pid"])
    result = joined.withColumn(out, F.col("_idx") - F.col("_i0") + F.col("_off"))
    return result.drop("_mid", "_pid", "_idx", "_i0", "_c", "_off")


def _pname(p: float) -> str:
    return f"q{round(p * 100):02d}" if abs(p * 100 - round(p * 100)) < 1e-9 else f"q{p}".replace(".", "_")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position p*(n-1).

    Null and NaN values must be removed by the caller. Returns one row per non-empty group
    with one column per probability (``q25`` for 0.25 unless ``names`` are given) and ``n``.
    """
    group_cols = list(group_cols)
    names = list(names) if names else [_pname(p) for p in probs]
    # Equal values become one row with their count before anything is dealt out by value
    values = df.groupBy(*group_cols, F.col(value_col).cast("double").alias("_v")).agg(F.count("*").alias("_c"))
    ranged = cut_lineage(values.repartitionByRange(_partitions(df), *group_cols, "_v")
                         .withColumn("_pid", F.spark_partition_id()))
    parts = ranged.groupBy(*group_cols, "_pid").agg(F.sum("_c").alias("_in"))
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    parts = parts.withColumn("_n", F.sum("_in").over(whole)).withColumn(
        "_before", F.sum("_in").over(whole.orderBy("_pid")) - F.col("_in"))
    within = Window.partitionBy(*group_cols, "_pid").orderBy("_v")
    placed = ranged.withColumn("_upto", F.sum("_c").over(within)).join(parts, [*group_cols, "_pid"])
    last = F.col("_before") + F.col("_upto") - 1

    def value_at(position: Column) -> Column:
        return F.max(F.when((position > last - F.col("_c")) & (position <= last), F.col("_v")))

    size, quantiles = F.max("_n"), []
    for p, name in zip(probs, names):
        at = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        share = F.lit(float(p)) * (size - 1) - F.floor(F.lit(float(p)) * (size - 1))
        quantiles.append((low + share * (high - low)).alias(name))
    out = placed.groupBy(*group_cols).agg(size.alias("n"), *quantiles)
    return out if group_cols else out.where("n is not null")

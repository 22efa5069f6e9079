"""Descriptive statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import quantile_columns

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of a column.

    NULL and NaN values are ignored; a group whose values are all missing keeps
    its row with n = 0 and NULL statistics.
    """
    by = list(by)
    v = F.col(value).cast("double")
    clean = df.withColumn("_dv", F.when(~F.isnan(v), v))
    aggs = [
        F.count("_dv").alias("n"),
        F.avg("_dv").alias("mean"),
        F.stddev_samp("_dv").alias("std"),
        F.min("_dv").alias("min"),
        F.max("_dv").alias("max"),
    ]
    stats = clean.groupBy(*by).agg(*aggs) if by else clean.agg(*aggs)
    qs = quantile_columns(clean, "_dv", QUARTILES, by)
    out = join_null_safe(stats, qs, by, "left")
    return out.select(*by, "n", "mean", "std", "min", "q1", "median", "q3", "max")


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Box-plot numbers: quartiles, fences, whiskers and outlier count.

    Whiskers are the most extreme values inside the fences. Rows are first
    reduced to (group, value, count), so a hot group shrinks to its distinct
    values before it meets the per-group fences.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    qs = quantile_columns(vals, "_v", QUARTILES, by)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumn("lower_fence", F.col("q1") - F.lit(whis) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(whis) * iqr
    )
    weighted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    joined = join_null_safe(weighted, fences, by)
    inside = (F.col("_v") >= F.col("lower_fence")) & (F.col("_v") <= F.col("upper_fence"))
    agg = [
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_w"))), F.lit(0)).cast("long").alias("outliers"),
    ]
    whiskers = joined.groupBy(*by).agg(*agg) if by else joined.agg(*agg)
    out = join_null_safe(fences, whiskers, by, "left")
    return out.select(*by, "q1", "median", "q3", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "outliers")


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count", dropna: bool = False) -> DataFrame:
    """Rows per distinct value (tuple) of ``cols``; NULL is a value unless ``dropna``."""
    cols = list(cols)
    src = df.dropna(subset=cols) if dropna else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def share_within(df: DataFrame, count_col: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """Each count divided by the total of its ``within`` group.

    Totals come from an aggregate joined back, not a window, so a large group
    is summed in parallel.
    """
    within = list(within)
    total = F.sum(count_col).alias("_total")
    totals = df.groupBy(*within).agg(total) if within else df.agg(total)
    out = join_null_safe(df, totals, within)
    return out.withColumn(name, F.col(count_col) / F.col("_total")).drop("_total")


def first_by_order(value: str, order: Column | str) -> Column:
    """Aggregate: the value of the row that comes first in ``order``."""
    return F.min_by(F.col(value), F.col(order) if isinstance(order, str) else order)

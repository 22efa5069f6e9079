"""Outlier fences and tail trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import quantile_columns


def iqr_fences(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Q1 - k IQR and Q3 + k IQR (quartiles interpolated), per group."""
    q = quantile_columns(df, value, {"q1": 0.25, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower", F.col("q1") - F.lit(k) * iqr).withColumn("upper", F.col("q3") + F.lit(k) * iqr)


def tail_fences(df: DataFrame, value: str, by: Sequence[str] = (), upper_p: float = 0.99, floor: float = 0.0, k: float = 1.5) -> DataFrame:
    """Lower bound ``floor``; upper bound p_upper + k (p_upper - Q1)."""
    q = quantile_columns(df, value, {"q1": 0.25, "p_upper": upper_p}, by)
    return q.withColumn("lower", F.lit(floor)).withColumn(
        "upper", F.col("p_upper") + F.lit(k) * (F.col("p_upper") - F.col("q1"))
    )


def flag_outside(df: DataFrame, value: str, fences: DataFrame, by: Sequence[str] = (), name: str = "outlier") -> DataFrame:
    """Rows with a flag: strictly below ``lower`` or above ``upper`` of their group."""
    joined = join_null_safe(df, fences.select(*by, "lower", "upper"), list(by), "left")
    flag = (F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper"))
    return joined.withColumn(name, F.coalesce(flag, F.lit(False))).drop("lower", "upper")


def trim_below_quantiles(
    df: DataFrame,
    upper: Mapping[str, float],
    lower: Mapping[str, float] | None = None,
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Keep rows strictly inside discrete whole-table quantile bounds.

    ``upper`` maps columns to the quantile they must stay below, ``lower`` to
    the one they must stay above; columns in ``keep_null`` pass when NULL, all
    others drop NULLs. Ties at a bound are dropped.
    """
    lower = dict(lower or {})
    bounds = None
    for side, spec in (("hi", upper), ("lo", lower)):
        for c, p in spec.items():
            q = quantile_columns(df, c, {f"_{side}_{c}": p}, method="discrete")
            bounds = q if bounds is None else join_null_safe(bounds, q, [])
    if bounds is None:
        return df
    joined = join_null_safe(df, F.broadcast(bounds), [])
    cond: Column | None = None
    for side, spec in (("hi", upper), ("lo", lower)):
        for c in spec:
            ok = F.col(c) < F.col(f"_{side}_{c}") if side == "hi" else F.col(c) > F.col(f"_{side}_{c}")
            if c in keep_null:
                ok = F.col(c).isNull() | ok
            cond = ok if cond is None else cond & ok
    return joined.where(F.coalesce(cond, F.lit(False))).select(*df.columns)

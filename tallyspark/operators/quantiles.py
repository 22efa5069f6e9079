"""Exact quantiles, per group, without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so
one large group becomes one huge task. Here values are counted per (group,
value) - a hot value collapses to one weighted row - and sorted by (group,
value) over all tasks. Ranks come from running totals inside each sorted
partition. Only a group that crosses from one partition to the next needs more
than that, and there are fewer such groups than partitions, so their totals
are a small broadcast table at any number of groups and rows.

Two definitions are offered:

* ``linear``   - interpolation between the values at ranks floor(h) and ceil(h),
  h = (n - 1) p, as SQL ``percentile_cont`` and NumPy's default.
* ``discrete`` - the smallest observed value whose cumulative share reaches p,
  as SQL ``percentile_disc``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.ranking import PART_ID, PART_ROW, sorted_partitions


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Long form ``(by..., q_index, p, value)``; NULL and NaN values are ignored.

    Groups without any value produce no rows. The input is read once.
    """
    if method not in ("linear", "discrete"):
        raise ValueError("method is 'linear' or 'discrete'")
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    weighted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranked = _ranked_in_group(sorted_partitions(weighted, [*[F.col(b).asc_nulls_first() for b in by], F.col("_v").asc()]), by)

    targets = F.array(*[_target(i, float(p), F.col("_n"), method) for i, p in enumerate(probs)])

    def covers(rank: Column) -> Column:
        return (rank > F.col("_top") - F.col("_w")) & (rank <= F.col("_top"))

    hits = (
        ranked.withColumn("_targets", F.filter(targets, lambda t: covers(t["lo"]) | covers(t["hi"])))
        .where(F.size("_targets") > 0)
        .withColumn("_t", F.explode("_targets"))
    )
    picked = hits.groupBy(*by, F.col("_t.i").alias("q_index"), F.col("_t.p").alias("p")).agg(
        F.max(F.when(covers(F.col("_t.lo")), F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers(F.col("_t.hi")), F.col("_v"))).alias("_vhi"),
        F.max("_t.frac").alias("_frac"),
    )
    out = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    )
    return picked.select(*by, F.col("q_index").cast("int").alias("q_index"), "p", out.alias("value"))


def _ranked_in_group(tagged: DataFrame, by: list[str]) -> DataFrame:
    """Adds ``_n``, the values in the row's group, and ``_top``, those up to and including the row."""
    part = Window.partitionBy(PART_ID, *by)
    local = tagged.withColumn("_top", F.sum("_w").over(part.orderBy(PART_ROW))).withColumn("_n", F.sum("_w").over(part))
    group = Window.partitionBy(*by)
    # at most two rows per sorted partition: the groups at its beginning and its end
    crossing = (
        tagged.groupBy(PART_ID, *by)
        .agg(F.sum("_w").alias("_here"))
        .withColumn("_parts", F.count(F.lit(1)).over(group))
        .withColumn("_total", F.sum("_here").over(group))
        .withColumn("_before", F.sum("_here").over(group.orderBy(PART_ID)) - F.col("_here"))
        .where("_parts > 1")
        .select(PART_ID, *by, "_total", "_before")
    )
    return (
        join_null_safe(local, F.broadcast(crossing), [PART_ID, *by], "left")
        .withColumn("_top", F.col("_top") + F.coalesce("_before", F.lit(0)))
        .withColumn("_n", F.coalesce("_total", "_n"))
        .select(*by, "_v", "_w", "_top", "_n")
    )


def _target(index: int, p: float, n: Column, method: str) -> Column:
    """The ranks between which quantile ``p`` of ``n`` values lies, and how far along."""
    if method == "linear":
        h = (n - F.lit(1)).cast("double") * F.lit(p)
        lo = F.floor(h).cast("long") + F.lit(1)
        hi = F.ceil(h).cast("long") + F.lit(1)
        frac = h - F.floor(h)
    else:
        r0 = F.greatest(F.ceil(F.lit(p) * n).cast("long"), F.lit(1))
        lo = hi = F.when((r0 > 1) & (((r0 - F.lit(1)) / n) >= F.lit(p)), r0 - F.lit(1)).otherwise(r0)
        frac = F.lit(0.0)
    return F.struct(F.lit(index).alias("i"), F.lit(p).alias("p"), lo.alias("lo"), hi.alias("hi"), frac.alias("frac"))


def quantile_columns(
    df: DataFrame,
    value: str,
    named_probs: Mapping[str, float],
    by: Sequence[str] = (),
    method: str = "linear",
) -> DataFrame:
    """Wide form: one row per group with one column per named quantile."""
    names = list(named_probs)
    long = exact_quantiles(df, value, [named_probs[k] for k in names], by, method)
    aggs = [F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(name) for i, name in enumerate(names)]
    if by:
        return long.groupBy(*by).agg(*aggs)
    return long.agg(*aggs)


def median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median", method: str = "linear") -> DataFrame:
    return quantile_columns(df, value, {name: 0.5}, by, method)

"""Relational building blocks: group sizes, top-k restriction, theta joins, lags, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.ranking import PART_ID, PART_ROW, sorted_partitions, top_k

#: Rows that one task gets on average when rows are dealt by key.
ROWS_PER_TASK = 500_000


def deal_by_key(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Rows with equal keys in one task, over as many tasks as ``rows``, their number, asks for.

    An aggregation by these keys then starts after the shuffle. Its hash table
    holds the keys of one such task, not those of a whole input split, which
    matters where nearly every row has a key of its own.
    """
    return df.repartition(1 + rows // ROWS_PER_TASK, *[F.col(k) for k in keys])


def attach_group_size(df: DataFrame, key: str, name: str = "group_size") -> DataFrame:
    """Each row with the number of rows sharing its key; a NULL key gets a NULL size.

    Sizes are aggregated (combined map-side) and joined back.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, key, "left")


def group_size_distribution(df: DataFrame, key: str) -> DataFrame:
    """How many keys have 1, 2, 3 ... rows (NULL keys left out)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows_per_key"))
    return per_key.groupBy("rows_per_key").agg(F.count(F.lit(1)).alias("keys"))


def restrict_to_top(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """Detail rows of the k groups with the largest aggregate ``measure`` (ties by key)."""
    totals = df.groupBy(key).agg(measure.alias("_total"))
    leaders = top_k(totals, [F.col("_total").desc_nulls_last(), F.col(key).asc()], k).select(key)
    # k keys: a bounded broadcast
    return df.join(F.broadcast(leaders), key, "left_semi")


def join_on_or_after(left: DataFrame, right: DataFrame, key: str, start: str, ts: str) -> DataFrame:
    """Equi-join on ``key`` keeping right rows at or after the left row's ``start``.

    The key equality keeps it a hash or sort-merge join; the inequality is a
    residual filter. It is meant for a left side with one row per key (a
    cohort table: each user's first day), so the output is at most the size
    of the right side; reduce a left side with repeated keys to one row per
    key first, or every pair of rows sharing a key is formed.
    """
    return left.join(right, (left[key] == right[key]) & (right[ts] >= left[start])).drop(right[key])


def join_left_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str = "_right") -> DataFrame:
    """Left join; right columns whose names clash with left ones get ``suffix``."""
    clash = {c for c in right.columns if c in left.columns and c not in on}
    renamed = right.withColumnsRenamed({c: f"{c}{suffix}" for c in clash}) if clash else right
    return left.join(renamed, list(on), "left")


def intersect_keys(a: DataFrame, a_key: str, b: DataFrame, b_key: str, name: str = "key") -> DataFrame:
    """Distinct non-NULL keys present on both sides."""
    left = a.select(F.col(a_key).alias(name)).where(F.col(name).isNotNull())
    right = b.select(F.col(b_key).alias(name)).where(F.col(name).isNotNull())
    return left.intersect(right)


def previous_value(
    df: DataFrame, entity: str, order: str | Sequence[str], value: str, name: str = "previous"
) -> DataFrame:
    """Each row with ``value`` of the entity's previous row in ``order`` (NULL for the first).

    All rows go through one distributed range sort by (entity, order), which
    splits a hot entity over many partitions. The lag is taken inside each
    sorted partition, and each partition's first row takes the last row of the
    partition before it (one row per partition, broadcast).
    Give a unique last order column when ties must resolve the same way every run.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    sort = [F.col(c).asc_nulls_first() for c in order_cols]
    tagged = sorted_partitions(df, [F.col(entity).asc_nulls_first(), *sort])
    inside = Window.partitionBy(PART_ID).orderBy(PART_ROW)
    local = (
        tagged.withColumn("_pe", F.lag(entity).over(inside))
        .withColumn("_pv", F.lag(value).over(inside))
        .withColumn("_first", F.row_number().over(inside) == 1)
    )
    last_row = F.struct(F.col(entity).alias("e"), F.col(value).alias("v"))
    # one row per non-empty sorted partition: bounded by the partition count
    boundaries = (
        tagged.groupBy(PART_ID)
        .agg(F.max_by(last_row, F.col(PART_ROW)).alias("_last"))
        .select(PART_ID, F.lag("_last").over(Window.orderBy(PART_ID)).alias("_before"))
    )
    joined = local.join(F.broadcast(boundaries), PART_ID, "left")
    has_prev = F.when(F.col("_first"), F.col("_before").isNotNull()).otherwise(F.lit(True))
    prev_entity = F.when(F.col("_first"), F.col("_before.e")).otherwise(F.col("_pe"))
    prev_value = F.when(F.col("_first"), F.col("_before.v")).otherwise(F.col("_pv"))
    same = has_prev & prev_entity.eqNullSafe(F.col(entity))
    return joined.withColumn(name, F.when(same, prev_value)).drop(PART_ID, PART_ROW, "_pe", "_pv", "_first", "_before")


def gap_days(df: DataFrame, entity: str, date: str, name: str = "gap_days", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Days since the entity's previous event: NULL for the first, 0 on the same day."""
    with_prev = previous_value(df, entity, [date, *tiebreak], date, "_prev_date")
    return with_prev.withColumn(name, F.datediff(F.col(date), F.col("_prev_date"))).drop("_prev_date")


def pivot_distinct(df: DataFrame, row: str, col: str, ident: str, values: Sequence[str]) -> DataFrame:
    """Distinct ``ident`` counts in wide form, one column per listed value; empty cells are NULL."""
    counts = df.groupBy(row).pivot(col, list(values)).agg(F.count_distinct(ident))
    return counts.select(
        row, *[F.when(F.col(v) > 0, F.col(v)).alias(v) for v in values]
    )


def crosstab_shares(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Within-row shares of ``col`` values in wide form (rows sum to 1 over present values)."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(row).agg(F.sum("_c").alias("_t"))
    shares = join_null_safe(counts, totals, [row]).withColumn("_s", F.col("_c") / F.col("_t"))
    return shares.groupBy(row).pivot(col, list(values)).agg(F.first("_s"))


def aggregate_all_levels(df: DataFrame, levels: DataFrame, key: str | Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Aggregates per key, with every level of ``levels`` present; the measures of empty ones are NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    return join_null_safe(levels.select(*keys).distinct(), df.groupBy(*keys).agg(*measures), keys, "left")


def first_non_null(df: DataFrame, value: str, by: Sequence[str], order: Column | str) -> DataFrame:
    """The first non-NULL ``value`` per group in ``order``."""
    o = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*by).agg(F.min_by(F.col(value), F.when(F.col(value).isNotNull(), o)).alias(value))

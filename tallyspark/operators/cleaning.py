"""Cleaning: header names, repeats, keep-first deduplication, imputation, narrowing."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.joins import join_null_safe


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def snake_case(name: str) -> str:
    """'Year of Release' -> 'year_of_release', 'company  ID' -> 'company_id'."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_")
    return s.lower()


def normalize_columns(df: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """snake_case every header (explicit renames win); fail when two names collide."""
    rename = dict(rename or {})
    new = [rename.get(c, snake_case(c)) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after normalising: {new}")
    return df.toDF(*new)




def repeat_count(df: DataFrame, keys: Sequence[Column] | None = None) -> DataFrame:
    """One row ``repeats``: rows beyond the first per key tuple, NULLs equal.

    ``groupBy`` puts NULL keys in one group (unlike a distinct count), and its
    partial aggregation shrinks a hot key before the shuffle.
    """
    cols = list(keys) if keys is not None else [F.col(_q(c)) for c in df.columns]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum(F.col("_c") - F.lit(1)), F.lit(0)).cast("long").alias("repeats"))


def dedupe_keep_first(df: DataFrame, keys: Sequence[Column | str], order: str) -> DataFrame:
    """The first row per key in ``order`` (for example the stored order).

    Done as a ``min_by`` aggregate, which combines map-side, instead of a
    ``row_number`` window that would sort a whole key group in one task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"_k{i}" for i in range(len(key_cols))]
    payload = F.struct(*[F.col(_q(c)) for c in df.columns])
    firsts = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, names)]).agg(
        F.min_by(payload, F.col(order)).alias("_row")
    )
    return firsts.select("_row.*")


def impute_group_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """A NULL value takes the mean of its column over rows with the same ``by`` keys.

    A group with no value stays NULL; a NULL key is a group of its own. Means
    are aggregated (map-side combined) and joined back rather than computed
    with a window, so a large group never sits in one task. Only rows with a
    missing value take part in the join; complete rows pass through without
    a shuffle.
    """
    by = list(by)
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    filled = join_null_safe(df.where(missing), means, by, "left")
    for c in cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_mean_{c}")))
    return df.where(~missing).unionByName(filled.select(*df.columns))


_INT_TYPES = (("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1))


def narrow_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: min, max, whether all values are whole, and the smallest type.

    Integral columns take the smallest of tinyint, smallint, int and bigint that
    holds their range; others are float when every value survives a round
    trip through 32-bit float, else double. An all-NULL column is tinyint.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(_q(c)).cast("double")
        aggs += [
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
            F.coalesce(F.bool_and(v == F.floor(v)), F.lit(True)).alias(f"_int{i}"),
            F.coalesce(F.bool_and(v.cast("float").cast("double") == v), F.lit(True)).alias(f"_flt{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
        int_type = None
        for name, tlo, thi in _INT_TYPES:
            cond = lo.isNull() | ((lo >= F.lit(tlo)) & (hi <= F.lit(thi)))
            int_type = F.when(cond, F.lit(name)) if int_type is None else int_type.when(cond, F.lit(name))
        int_type = int_type.otherwise(F.lit("bigint"))
        narrow = F.when(F.col(f"_int{i}"), int_type).when(F.col(f"_flt{i}"), F.lit("float")).otherwise(F.lit("double"))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                lo.alias("min"),
                hi.alias("max"),
                F.col(f"_int{i}").alias("integral"),
                narrow.alias("narrow_type"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def split_entity(df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """One entity's columns of a wide export: all-NULL rows dropped, repeats once."""
    renames = dict(renames or {})
    part = df.select(*[F.col(_q(c)).alias(renames.get(c, c)) for c in cols])
    return part.dropna(how="all").dropDuplicates()


def cleaning_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a cleaning step, removed, and share removed."""
    n_before = before.select(F.count(F.lit(1))).scalar()
    n_after = after.select(F.count(F.lit(1))).scalar()
    return before.sparkSession.range(1).select(
        n_before.alias("rows_before"),
        n_after.alias("rows_after"),
        (n_before - n_after).alias("removed"),
        F.try_divide((n_before - n_after).cast("double"), n_before).alias("removed_share"),
    )


def apply_narrowing(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by ``narrow_numeric`` (a tiny report, collected)."""
    types = {r["column_name"]: r["narrow_type"] for r in report.collect()}
    return df.select(*[F.col(_q(c)).cast(types[c]).alias(c) if c in types else F.col(_q(c)) for c in df.columns])

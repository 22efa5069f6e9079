"""Data profiling: table sizes, column types, nulls, keys and value frequencies.

Each profile is one aggregate per table (a single scan), unpivoted to long form
at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import relational


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count), one row per table."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return _union(rows)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, nulls, null_share); columns without nulls give 0."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(_q(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
        )
        frames.append(
            wide.select(F.col("_rows"), pairs.alias("_p")).select(
                F.lit(name).alias("table_name"),
                F.col("_p.column_name").alias("column_name"),
                F.col("_p.nulls").alias("nulls"),
                F.try_divide(F.col("_p.nulls").cast("double"), F.col("_rows")).alias("null_share"),
            )
        )
    return _union(frames)


def _value_rows(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """For each column, its distinct values ``v`` (NULL is one) with their number of rows ``n``.

    A column with few values is counted where it is read. The values of one
    with many, such as a key, are dealt over more tasks first, so that no task
    holds those of a whole input split. They are dealt by value and reading
    task, so a frequent value is not sent to one task row by row.
    """
    sizes = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.col(_q(c))) for c in columns]).first()
    found = []
    for name, distinct in zip(columns, sizes[1:]):
        values = df.select(F.col(_q(name)).alias("v"))
        if distinct <= relational.ROWS_PER_TASK:
            found.append(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
            continue
        parts = relational.deal_by_key(values.withColumn("part", F.spark_partition_id()), ["v", "part"], sizes[0])
        counts = parts.groupBy("v", "part").agg(F.count(F.lit(1)).alias("n"))
        found.append(relational.deal_by_key(counts, ["v"], sizes[0]).groupBy("v").agg(F.sum("n").alias("n")))
    return found


def _rows_and_nulls() -> tuple[Column, Column]:
    """Of distinct values with their number of rows: all rows, and those without a value."""
    return F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type, rows, non-null, nulls, null share, distinct non-null values.

    Each column has its own narrow aggregate, and no row is copied for each
    distinct count.
    """
    n, nulls = _rows_and_nulls()
    return _union(
        [
            values.agg(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                n.alias("rows"),
                (n - nulls).alias("non_null"),
                nulls.alias("nulls"),
                F.try_divide(nulls.cast("double"), n).alias("null_share"),
                F.count("v").alias("distinct_values"),
            )
            for f, values in zip(df.schema.fields, _value_rows(df, df.columns))
        ]
    )


def key_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Whether a column is a usable key: rows, nulls, distinct and repeated values."""
    (values,) = _value_rows(df, [key])
    n, nulls = _rows_and_nulls()
    return values.agg(n.alias("rows"), nulls.alias("nulls"), F.count("v").alias("distinct")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "nulls",
        "distinct",
        (F.col("rows") - F.col("nulls") - F.col("distinct")).alias("repeated"),
        ((F.col("nulls") == 0) & (F.col("rows") - F.col("nulls") - F.col("distinct") == 0)).alias("is_key"),
    )


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with any NULL, and how many values each column still fills in them."""
    any_null = reduce(lambda a, b: a | b, [F.col(_q(c)).isNull() for c in df.columns])
    return df.where(any_null).agg(
        F.count(F.lit(1)).alias("incomplete_rows"), *[F.count(F.col(_q(c))).alias(c) for c in df.columns]
    )


def value_frequencies(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """(column_name, value, count) for the listed columns; NULL is a value."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")) for c in cols])).alias("_p")
    ).select("_p.column_name", "_p.value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))

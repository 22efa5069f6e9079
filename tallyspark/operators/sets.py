"""Key overlap between tables, for join checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlap_counts(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """One row: distinct non-NULL keys only on the left, on both sides, only on the right.

    Both sides are tagged and unioned, then grouped once by key.
    """
    a = left.select(F.col(left_key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    b = right.select(F.col(right_key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    keys = a.unionByName(b).where(F.col("_k").isNotNull()).groupBy("_k").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return keys.agg(
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 0)).alias("left_only"),
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).alias("both"),
        F.count_if((F.col("_l") == 0) & (F.col("_r") == 1)).alias("right_only"),
    )


def join_key_fitness(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Per side ('left', 'right'): rows, nulls, null share, distinct and repeated keys,
    plus the overlap of distinct keys and its share of the right side's distinct keys.
    """
    a = left.select(F.col(left_key).alias("_k"), F.lit("left").alias("side"))
    b = right.select(F.col(right_key).alias("_k"), F.lit("right").alias("side"))
    both = a.unionByName(b)
    # rows per (side, key): one shuffle, combined map-side
    per_key = both.groupBy("side", "_k").agg(F.count(F.lit(1)).alias("_c"))
    sides = per_key.groupBy("side").agg(
        F.sum("_c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_c"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("_k").isNotNull()).alias("distinct"),
    )
    ov = overlap_counts(left, left_key, right, right_key)
    right_distinct = ov.select((F.col("both") + F.col("right_only")).alias("_rd"), F.col("both").alias("overlap"))
    joined = sides.withColumn("_one", F.lit(1)).join(right_distinct.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return joined.select(
        "side",
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("rows")).alias("null_share"),
        F.col("distinct").cast("long").alias("distinct"),
        (F.col("rows") - F.col("nulls") - F.col("distinct")).cast("long").alias("repeated"),
        F.col("overlap").cast("long").alias("overlap"),
        F.try_divide(F.col("overlap").cast("double"), F.col("_rd")).alias("overlap_share"),
    )


def link_check(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row on how well child rows find their parent.

    ``rows`` and ``nulls`` count child rows, ``orphan_rows`` those whose value the
    parent lacks and ``orphan_keys`` their distinct values; ``unused_keys`` are
    distinct parent values that no child names. Both sides are counted per value
    before they meet, so a value that fills a third of the rows costs one row per task.
    """
    a = child.select(F.col(child_key).alias("_k"), F.lit(1).alias("_c"), F.lit(0).alias("_p"))
    b = parent.select(F.col(parent_key).alias("_k"), F.lit(0).alias("_c"), F.lit(1).alias("_p"))
    keys = a.unionAll(b).groupBy("_k").agg(F.sum("_c").alias("_c"), F.max("_p").alias("_p"))
    known = F.col("_k").isNotNull()
    orphan = known & (F.col("_p") == 0)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_c"))), F.lit(0))
    return keys.agg(
        total(F.lit(True)).alias("rows"),
        total(~known).alias("nulls"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(known & (F.col("_c") == 0)).alias("unused_keys"),
    )

"""Global ordering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the rows are range-partitioned and sorted by Spark's distributed sort, each row
is numbered inside its partition, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is added. The sorted,
numbered rows are checkpointed to the shared checkpoint folder first, so the
offsets and the rows always come from the same materialised partitions, even
after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir

PART_ID = "_part_id"
PART_ROW = "_part_row"


def ensure_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(spark))


def sorted_partitions(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Rows in a distributed range sort, tagged with their partition and position in it.

    ``_part_id`` numbers the sorted partitions in order and ``_part_row``
    increases along each partition. The tagged rows are checkpointed to the
    shared folder, so every later read sees the same partitions and positions,
    even after a lost executor.
    """
    ensure_checkpoint_dir(df)
    return (
        df.orderBy(*order_by)
        .withColumn(PART_ID, F.spark_partition_id())
        .withColumn(PART_ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1..N in the given order, with the work spread over all tasks.

    Rows that tie on ``order_by`` get distinct numbers in an arbitrary order;
    pass a unique tie-break column when the numbering must be reproducible.
    """
    tagged = sorted_partitions(df, order_by)
    offsets = (
        tagged.groupBy(PART_ID)
        .agg(F.count(F.lit(1)).alias("_part_rows"))
        .withColumn(
            "_part_offset",
            F.coalesce(
                F.sum("_part_rows").over(Window.orderBy(PART_ID).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(PART_ID, "_part_offset")
    )
    # one row per partition of the sort: bounded by the shuffle partition count
    return (
        tagged.join(F.broadcast(offsets), PART_ID)
        .withColumn(name, F.col("_part_offset") + F.col(PART_ROW) + F.lit(1))
        .drop(PART_ID, PART_ROW, "_part_offset")
    )


def equal_count_tiers(df: DataFrame, order_by: Sequence[Column], n: int, name: str = "tier") -> DataFrame:
    """Split rows into ``n`` tiers of equal size in the given order (SQL NTILE).

    With N rows the first ``N mod n`` tiers hold one row more than the others.
    Rows are numbered by the distributed sort, which evaluates the input once
    and checkpoints it; the row total is then counted from the checkpointed
    rows, so neither a size check nor the tiering reads the input again, and
    no single task ever orders all rows.
    """
    if n < 1:
        raise ValueError("n must be positive")
    ranked = global_row_number(df, order_by, name="_tier_pos")
    total = ranked.select(F.count(F.lit(1))).scalar()
    q = F.floor(total / F.lit(n)).cast("long")
    rem = (total - q * F.lit(n)).cast("long")
    pos = F.col("_tier_pos")
    big = rem * (q + F.lit(1))
    tier = F.when(pos <= big, F.ceil(pos / (q + F.lit(1)))).otherwise(rem + F.ceil((pos - big) / q))
    return ranked.withColumn(name, tier.cast("int")).drop("_tier_pos")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered 1..k.

    Spark plans ``orderBy().limit(k)`` as a distributed top-k; numbering the k
    survivors needs only a window over at most k rows.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))

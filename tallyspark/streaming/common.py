"""Shared streaming pieces: sources, batch-keyed sinks and keyed merges.

A target is kept in runs. At first a run is one micro-batch; when ``RUNS`` of
them are finished they are merged into one run of the next level, and so on. Readers
take the merged runs and the few that came since, so the folders they list
and the filters they apply grow with the logarithm of the number of batches,
and a row is rewritten once per level. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark.session import checkpoint_dir

BATCH = "batch"
#: Runs of one level that are merged into one of the next.
RUNS = 20


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet folder (or of one Parquet file, by name filter).

    The schema is taken from the data once, as streaming sources need a fixed
    schema.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A job's folder under the shared checkpoint folder, one per source path."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/streams/{job}-{tag}"


def with_batch_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType(), True)])


ATTEMPT = "attempt"
COMMITTED = "_committed"


def committed_attempts(spark: SparkSession, target: str) -> dict[int, str]:
    """Batch id -> the attempt folder to read, from the markers of finished attempts.

    Every attempt of one batch holds the same rows (it reads the same source
    offsets and only earlier batches), so any finished attempt will do; the
    smallest name is taken. Markers live in a hidden folder, one per attempt.
    """
    root = f"{target}/{COMMITTED}"
    if not path_exists(spark, root):
        return {}
    p, fs = _fs_path(spark, root)
    chosen: dict[int, str] = {}
    for batch_dir in fs.listStatus(p):
        batch = int(batch_dir.getPath().getName().split("=", 1)[1])
        names = sorted(a.getPath().getName().split("=", 1)[1] for a in fs.listStatus(batch_dir.getPath()))
        if names:
            chosen[batch] = names[0]
    return chosen


def _folder(target: str, level: int, group: int) -> str:
    """The folder of ``RUNS`` consecutive runs of a level."""
    return target if level == group == 0 else f"{target}-{level}-{group}"


def _read_runs(spark: SparkSession, folder: str, schema: StructType, before: int) -> DataFrame:
    full = StructType([*with_batch_schema(schema).fields, StructField(ATTEMPT, StringType(), True)])
    keys = [f"{b}/{a}" for b, a in committed_attempts(spark, folder).items() if b < before]
    rows = spark.read.schema(full).parquet(folder)
    # at most one entry per run of the folder
    return rows.where(F.concat_ws("/", F.col(BATCH).cast("string"), F.col(ATTEMPT)).isin(keys)).drop(BATCH, ATTEMPT)


def _batches(spark: SparkSession, target: str) -> int:
    """How many micro-batches are finished, found by doubling and halving steps over the folders."""
    there = lambda group: path_exists(spark, f"{_folder(target, 0, group)}/{COMMITTED}")
    if not there(0):
        return 0
    last, step = 0, 1
    while there(last + step):
        last, step = last + step, 2 * step
    while step > 1:
        step //= 2
        if there(last + step):
            last += step
    return max(committed_attempts(spark, _folder(target, 0, last)), default=-1) + 1


def read_batches(spark: SparkSession, target: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """All rows of a target's finished batches, or of those before a batch (``None`` if there are none)."""
    level, left, rows = 0, _batches(spark, target) if before is None else before, None
    while left:
        group = (left - 1) // RUNS
        own = _read_runs(spark, _folder(target, level, group), schema, left)
        rows = own if rows is None else rows.unionByName(own)
        level, left = level + 1, group
    return rows


def _merge_finished(spark: SparkSession, target: str, schema: StructType, batch_id: int, partition_by: Sequence[str]) -> None:
    """Before the first batch of a new group, merge the group before it; likewise on higher levels."""
    level, run = 0, batch_id
    while run and run % RUNS == 0:
        group = run // RUNS - 1
        above = _folder(target, level + 1, group // RUNS)
        if group not in committed_attempts(spark, above):
            merged = _read_runs(spark, _folder(target, level, group), schema, run)
            _write_run(merged.hint("rebalance", *partition_by), above, group, partition_by)
        level, run = level + 1, run // RUNS


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append one micro-batch's rows to ``target`` as a new attempt of that batch.

    A batch replayed after a crash writes a second attempt, and readers take one
    finished attempt per batch (an attempt counts as finished once its marker exists).
    """
    _merge_finished(df.sparkSession, target, df.schema, batch_id, partition_by)
    _write_run(df, _folder(target, 0, batch_id // RUNS), batch_id, partition_by)


def _write_run(df: DataFrame, folder: str, run: int, partition_by: Sequence[str]) -> None:
    attempt = uuid.uuid4().hex
    (
        df.withColumn(BATCH, F.lit(run).cast("long"))
        .withColumn(ATTEMPT, F.lit(attempt))
        .write.mode("append")
        .partitionBy(*partition_by, BATCH, ATTEMPT)
        .parquet(folder)
    )
    p, fs = _fs_path(df.sparkSession, f"{folder}/{COMMITTED}/{BATCH}={run}/{ATTEMPT}={attempt}")
    fs.create(p, False).close()


def merge_new_rows(
    batch: DataFrame, batch_id: int, target: str, keys: Sequence[str], partition_col: str | None = None
) -> None:
    """Insert rows whose key is not yet in the target; known keys change nothing.

    Only target partitions touched by this batch are read for the anti-join
    (the partition values of one micro-batch are a handful of dates), and only
    batches before this one, so replaying a batch is harmless.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(keys))
    prior = read_batches(spark, target, batch.schema, before=batch_id)
    if prior is not None:
        if partition_col is not None:
            touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
            values = [v for v in touched if v is not None]
            cond = F.col(partition_col).isin(values) if values else F.lit(False)
            if len(values) != len(touched):
                cond = cond | F.col(partition_col).isNull()
            prior = prior.where(cond)
        rows = rows.join(prior.select(*keys), list(keys), "left_anti")
    write_batch(rows, target, batch_id, [partition_col] if partition_col else [])


def run_to_end(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now, then stop (progress kept in ``checkpoint``)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()

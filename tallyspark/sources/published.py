"""Tables that a job builds again and again, each time as a new version.

A version is a folder ``version=<time>-<id>`` below the table's own. Readers take the
newest finished one, so a failed run is never seen and a rerun needs no clean-up.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import checkpoint_dir


def tables_folder(spark: SparkSession) -> str:
    """Where jobs keep the tables that they build, in the shared folder of the session."""
    return f"{checkpoint_dir(spark)}/tables"


def new_version(target: str) -> str:
    return f"{target.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(table: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``table`` as a new version and read that version back.

    With partition columns, each partition is first gathered into few files;
    adaptive execution splits the large ones over several tasks.
    """
    version = new_version(target)
    if partition_by:
        table = table.hint("rebalance", *partition_by)
    table.write.partitionBy(*partition_by).parquet(version)
    return table.sparkSession.read.schema(table.schema).parquet(version).select(*table.columns)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [
        s.getPath().toString()
        for s in (fs.listStatus(root) if fs.exists(root) else [])
        if s.getPath().getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not finished:
        raise FileNotFoundError(f"no finished version in {target}")
    return spark.read.parquet(max(finished))

"""Session helpers: a sensible local builder and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tallyspark",
    advisory_partition_size: str = "128m",
) -> SparkSession:
    """A session tuned for analytics jobs: AQE on, UTC clock, no web UI.

    On a cluster pass ``shuffle_partitions`` near total input size / 128 MB;
    adaptive execution then coalesces small partitions and splits skewed join
    partitions around ``advisory_partition_size``.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_size)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so every
    executor and a restarted driver see the same files.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        # a single-machine session: its own fresh folder is shared by all its tasks
        value = tempfile.mkdtemp(prefix="tallyspark-state-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")

"""The incremental jobs: purchase merge, session ingest, DAU and the arm monitor.

Each job has a ``run_*`` function that processes what the source holds now
and returns the target as a batch DataFrame; calling it again after more files
arrive (or after a crash) continues from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.game_shop import clean_purchase_columns, flag_known_players
from tallyspark.sources.tables import read_table, table_path
from tallyspark.streaming.common import (
    merge_new_rows,
    read_batches,
    run_to_end,
    state_folder,
    stream_source,
    write_batch,
)

SESSION_COLUMNS = (
    "user_id", "session_id", "session_date", "session_start_ts", "install_date", "session_number",
    "registration_flag", "page_counter", "region", "device", "test_group",
)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- purchases


def run_purchases_merge(
    spark: SparkSession, source: str, players: DataFrame, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert streamed purchase rows by transaction_id into a clean purchase table.

    Late rows are accepted whatever their delay: each batch is merged against
    the months it touches. ``known_player`` is judged against ``players`` when
    the table is read, so it reflects the players table as it stands.
    """
    target = f"{state}/target"
    stream = clean_purchase_columns(stream_source(spark, source, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(batch, batch_id, target, ["transaction_id"], "purchase_month")

    run_to_end(stream, handle, f"{state}/checkpoint")
    schema = clean_purchase_columns(spark.read.parquet(source)).schema
    rows = read_batches(spark, target, schema)
    rows = _empty(spark, schema) if rows is None else rows
    return flag_known_players(rows, players)


def purchases_incremental_merge_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "purchases")
    state = state_folder(spark, "purchases_merge", source)
    return run_purchases_merge(spark, source, read_table(spark, base, "players"), state)


# ---------------------------------------------------------------- sessions


def run_sessions_ingest(spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load streamed sessions into a clean table, each session_id exactly once.

    Rows without a session id or date go to ``<state>/quarantine``; the table is
    partitioned by session_date.
    """
    target, quarantine = f"{state}/target", f"{state}/quarantine"
    stream = stream_source(spark, source, max_files_per_trigger).select(*SESSION_COLUMNS)
    bad = F.col("session_id").isNull() | F.col("session_date").isNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(bad), quarantine, batch_id)
        merge_new_rows(batch.where(~bad), batch_id, target, ["session_id"], "session_date")

    run_to_end(stream, handle, f"{state}/checkpoint")
    schema = spark.read.parquet(source).select(*SESSION_COLUMNS).schema
    rows = read_batches(spark, target, schema)
    return _empty(spark, schema) if rows is None else rows.select(*SESSION_COLUMNS)


def sessions_stream_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "app_sessions")
    return run_sessions_ingest(spark, source, state_folder(spark, "sessions_ingest", source))


# ---------------------------------------------------------------- monitors


def _bound_lateness(stream: DataFrame, keys: list[str], date_col: str, max_lateness: str | None) -> DataFrame:
    """Optionally drop in-stream repeats with a watermark on the event day.

    With ``max_lateness`` (for example ``"10 days"``) repeats are removed
    inside the stream with bounded state and rows later than the bound are
    dropped; without it every row reaches the keyed merge, however late.
    """
    if max_lateness is None:
        return stream
    return (
        stream.withColumn("_event_ts", F.col(date_col).cast("timestamp"))
        .withWatermark("_event_ts", max_lateness)
        .dropDuplicatesWithinWatermark(keys)
        .drop("_event_ts")
    )


def run_delivery_dau(
    spark: SparkSession,
    source: str,
    state: str,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Daily ordering users per city, kept current as events stream in.

    The stream keeps one row per (city, day, user) that ordered. A late event
    updates its own day however late it is: each batch is merged only against
    the days it touches, so no streaming state has to be held for late data.
    The DAU table is the count per (city, day).
    """
    target = f"{state}/target"
    keys = ["city_id", "log_date", "user_id"]
    orders = stream_source(spark, source, max_files_per_trigger).where(
        (F.col("event") == "order") & F.col("log_date").isNotNull()
    ).select(*keys)
    stream = _bound_lateness(orders, keys, "log_date", max_lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(batch, batch_id, target, keys, "log_date")

    run_to_end(stream, handle, f"{state}/checkpoint")
    schema = spark.read.parquet(source).select(*keys).schema
    rows = read_batches(spark, target, schema)
    rows = _empty(spark, schema) if rows is None else rows
    return rows.groupBy("city_id", "log_date").agg(F.count_distinct("user_id").alias("dau"))


def delivery_dau_stream_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "delivery_log")
    return run_delivery_dau(spark, source, state_folder(spark, "delivery_dau", source))


def run_arm_monitor(
    spark: SparkSession,
    source: str,
    state: str,
    min_pages: int = 4,
    max_files_per_trigger: int | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Per (day, arm): users, sessions and good sessions while the test streams in.

    Sessions are kept once each; a day's row is revised whenever late sessions
    of that day arrive.
    """
    target = f"{state}/target"
    cols = ["session_id", "session_date", "test_group", "user_id", "page_counter"]
    test = stream_source(spark, source, max_files_per_trigger).where(
        F.col("test_group").isNotNull() & F.col("session_id").isNotNull() & F.col("session_date").isNotNull()
    ).select(*cols)
    stream = _bound_lateness(test, ["session_id"], "session_date", max_lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(batch, batch_id, target, ["session_id"], "session_date")

    run_to_end(stream, handle, f"{state}/checkpoint")
    schema = spark.read.parquet(source).select(*cols).schema
    rows = read_batches(spark, target, schema)
    rows = _empty(spark, schema) if rows is None else rows
    return rows.groupBy("session_date", "test_group").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("page_counter") >= min_pages, F.col("session_id"))).alias("good_sessions"),
    )


def live_arm_monitor_stream_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "app_sessions")
    return run_arm_monitor(spark, source, state_folder(spark, "arm_monitor", source))


# ---------------------------------------------------------------- reference SQL
# What each incremental job must hold once the whole source has been read.

SESSIONS_STREAM_INGEST_SQL = """
SELECT * FROM app_sessions WHERE session_id IS NOT NULL AND session_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id) = 1
"""

DELIVERY_DAU_STREAM_SQL = """
SELECT city_id, log_date, count(DISTINCT user_id) AS dau FROM delivery_log
WHERE event = 'order' AND log_date IS NOT NULL GROUP BY city_id, log_date
"""

LIVE_ARM_MONITOR_STREAM_SQL = """
WITH s AS (SELECT * FROM app_sessions
           WHERE test_group IS NOT NULL AND session_id IS NOT NULL AND session_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
SELECT session_date, test_group, count(DISTINCT user_id) AS users, count(*) AS sessions,
       count(*) FILTER (WHERE page_counter >= 4) AS good_sessions
FROM s GROUP BY session_date, test_group
"""

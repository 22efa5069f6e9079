import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import delivery, game_shop
from tallyspark.streaming import common, jobs
from tallyspark.sources.published import read_published
from tests.oracle import assert_same, duck


def _split_into_files(src, folder, parts):
    """Copy a table into ``parts`` Parquet files in file order, as if they arrived one by one."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_purchases_merge_survives_restarts(spark, data_root, scratch):
    base = f"{data_root}/odd"
    players = spark.read.parquet(f"{base}/players.parquet")
    src = f"{scratch}/incoming"
    chunks = _split_into_files(f"{base}/purchases.parquet", src, 4)
    state = f"{scratch}/state"
    for i, (path, chunk) in enumerate(chunks):
        pq.write_table(chunk, path)
        # a run per arrival, each one a restart from the saved progress
        out = jobs.run_purchases_merge(spark, src, players, state, max_files_per_trigger=1)
        if i == 1:
            out = jobs.run_purchases_merge(spark, src, players, state, max_files_per_trigger=1)
    expected = game_shop.purchases_ingest(spark.read.parquet(f"{base}/purchases.parquet"), players)
    assert out.count() == out.select("transaction_id").distinct().count()
    assert _rows(out, ["transaction_id"]) == _rows(expected.select(*out.columns), ["transaction_id"])


def test_sessions_ingest_and_monitor(spark, data_root, scratch):
    base = f"{data_root}/odd"
    src = f"{scratch}/sessions"
    for path, chunk in _split_into_files(f"{base}/app_sessions.parquet", src, 3):
        pq.write_table(chunk, path)
    out = jobs.run_sessions_ingest(spark, src, f"{scratch}/ingest", max_files_per_trigger=1)
    raw = spark.read.parquet(f"{base}/app_sessions.parquet")
    expected = raw.where(F.col("session_id").isNotNull() & F.col("session_date").isNotNull()).dropDuplicates(["session_id"])
    assert out.count() == expected.count() == out.select("session_id").distinct().count()
    again = jobs.run_sessions_ingest(spark, src, f"{scratch}/ingest", max_files_per_trigger=1)
    assert again.count() == out.count()
    mon = jobs.run_arm_monitor(spark, src, f"{scratch}/monitor", max_files_per_trigger=1)
    test = expected.where(F.col("test_group").isNotNull())
    ref = test.groupBy("session_date", "test_group").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_counter") >= 4).alias("good_sessions"),
    )
    assert _rows(mon, ["session_date", "test_group"]) == _rows(ref.select(*mon.columns), ["session_date", "test_group"])


def test_delivery_dau_matches_batch(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    src = f"{scratch}/log"
    for path, chunk in _split_into_files(f"{base}/delivery_log.parquet", src, 3):
        pq.write_table(chunk, path)
    out = jobs.run_delivery_dau(spark, src, f"{scratch}/dau", max_files_per_trigger=1)
    log = spark.read.parquet(f"{base}/delivery_log.parquet")
    ref = log.where(F.col("event") == "order").groupBy("city_id", "log_date").agg(F.count_distinct("user_id").alias("dau"))
    assert _rows(out, ["city_id", "log_date"]) == _rows(ref, ["city_id", "log_date"])
    one_city = delivery.daily_ordering_users(log, 1, ("2025-04-01", "2025-07-31"))
    assert _rows(out.where("city_id = 1").select("log_date", "dau"), ["log_date"]) == _rows(one_city, ["log_date"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchases_ingest_matches_reference(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(game_shop.purchases_ingest_job(spark, base), duck(base), game_shop.PURCHASES_INGEST_SQL)


def test_publish_is_versioned(spark, data_root, scratch):
    base = f"{data_root}/odd"
    p, pl = spark.read.parquet(f"{base}/purchases.parquet"), spark.read.parquet(f"{base}/players.parquet")
    first = game_shop.build_purchases(p, pl, scratch).inputFiles()
    second = game_shop.build_purchases(p, pl, scratch).inputFiles()
    assert not set(first) & set(second)
    current = read_published(spark, f"{scratch}/purchases")
    assert current.count() == p.select("transaction_id").distinct().count()
    assert set(current.inputFiles()) == set(second)
    rep = read_published(spark, f"{scratch}/purchases_report").first()
    assert rep.rows_read == p.count() and rep.rows_written + rep.repeats_dropped == rep.rows_read


def test_replayed_batch_does_not_double(spark, data_root, scratch):
    base = f"{data_root}/odd"
    src = f"{scratch}/sessions"
    chunks = _split_into_files(f"{base}/app_sessions.parquet", src, 2)
    for path, chunk in chunks:
        pq.write_table(chunk, path)
    state = f"{scratch}/ingest"
    first = jobs.run_sessions_ingest(spark, src, state, max_files_per_trigger=1).count()
    # forget that the last batch was committed, as after a crash between the write and the commit
    os.remove(f"{state}/checkpoint/commits/1")
    if os.path.exists(f"{state}/checkpoint/commits/.1.crc"):
        os.remove(f"{state}/checkpoint/commits/.1.crc")
    again = jobs.run_sessions_ingest(spark, src, state, max_files_per_trigger=1)
    assert again.count() == first
    assert again.select("session_id").distinct().count() == first
    assert "session_date=" in " ".join(os.listdir(f"{state}/target"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql_on_whole_tables(spark, data_root, folder, scratch):
    base = f"{data_root}/{folder}"
    con = duck(base)
    assert_same(jobs.run_sessions_ingest(spark, f"{base}/app_sessions.parquet", f"{scratch}/s"), con,
                jobs.SESSIONS_STREAM_INGEST_SQL)
    assert_same(jobs.run_delivery_dau(spark, f"{base}/delivery_log.parquet", f"{scratch}/d"), con,
                jobs.DELIVERY_DAU_STREAM_SQL)
    assert_same(jobs.run_arm_monitor(spark, f"{base}/app_sessions.parquet", f"{scratch}/m"), con,
                jobs.LIVE_ARM_MONITOR_STREAM_SQL)


def test_watermarked_monitors_match_when_bound_is_wide(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    src = f"{scratch}/log"
    for path, chunk in _split_into_files(f"{base}/delivery_log.parquet", src, 3):
        pq.write_table(chunk, path)
    exact = jobs.run_delivery_dau(spark, src, f"{scratch}/dau", max_files_per_trigger=1)
    bounded = jobs.run_delivery_dau(spark, src, f"{scratch}/dau_wm", max_files_per_trigger=1, max_lateness="400 days")
    assert _rows(bounded, ["city_id", "log_date"]) == _rows(exact, ["city_id", "log_date"])
    sess = f"{scratch}/sessions"
    for path, chunk in _split_into_files(f"{base}/app_sessions.parquet", sess, 2):
        pq.write_table(chunk, path)
    a = jobs.run_arm_monitor(spark, sess, f"{scratch}/m1", max_files_per_trigger=1)
    b = jobs.run_arm_monitor(spark, sess, f"{scratch}/m2", max_files_per_trigger=1, max_lateness="400 days")
    assert _rows(a, ["session_date", "test_group"]) == _rows(b, ["session_date", "test_group"])


def test_many_small_batches_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "RUNS", 3)
    target, listed = f"{scratch}/target", []
    whole = common._read_runs
    monkeypatch.setattr(common, "_read_runs", lambda *args: listed.append(args[1]) or whole(*args))
    schema = "day int, id long"
    for n in range(31):
        # every batch repeats a row of the one before, and two batches are replayed
        batch = spark.createDataFrame([(n % 4, n), (n % 4, n + 100), ((n - 1) % 4, n - 1)], schema)
        for _ in range(2 if n in (9, 27) else 1):
            common.merge_new_rows(batch, n, target, ["id"], "day")
        if n in (0, 2, 3, 8, 9, 26, 27, 30):
            listed.clear()
            rows = common.read_batches(spark, target, batch.schema).collect()
            assert sorted(r.id for r in rows) == [-1, *range(n + 1), *range(100, 101 + n)]
            assert len(listed) <= 4
    assert common.read_batches(spark, f"{scratch}/none", batch.schema) is None

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import relational
from tallyspark.plans import game_shop as g
from tests.oracle import assert_same, duck

CASES = [
    (g.payer_share_job, g.PAYER_SHARE_SQL),
    (g.payer_share_by_race_job, g.PAYER_SHARE_BY_RACE_SQL),
    (g.purchase_amount_summary_job, g.PURCHASE_AMOUNT_SUMMARY_SQL),
    (g.zero_purchase_share_job, g.ZERO_PURCHASE_SHARE_SQL),
    (g.payer_activity_job, g.PAYER_ACTIVITY_SQL),
    (g.item_popularity_job, g.ITEM_POPULARITY_SQL),
    (g.race_activity_job, g.RACE_ACTIVITY_SQL),
    (g.purchase_frequency_tiers_job, g.PURCHASE_FREQUENCY_TIERS_SQL),
    (g.player_lifetime_summary_job, g.PLAYER_LIFETIME_SUMMARY_SQL),
    (g.monthly_revenue_by_race_job, g.MONTHLY_REVENUE_BY_RACE_SQL),
    (g.spend_tiers_job, g.SPEND_TIERS_SQL),
    (g.hourly_purchase_profile_job, g.HOURLY_PURCHASE_PROFILE_SQL),
    (g.location_monetisation_job, g.LOCATION_MONETISATION_SQL),
    (g.seller_activity_job, g.SELLER_ACTIVITY_SQL),
    (g.player_code_values_job, g.PLAYER_CODE_VALUES_SQL),
    (g.incomplete_purchase_rows_job, g.INCOMPLETE_PURCHASE_ROWS_SQL),
    (g.purchase_preview_job, g.PURCHASE_PREVIEW_SQL),
    (g.purchase_gap_days_job, g.PURCHASE_GAP_DAYS_SQL),
    (g.payer_conversion_by_class_job, g.PAYER_CONVERSION_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_daily_buyers_estimate_is_close(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = g.daily_buyers_approx_job(spark, base)
    p = spark.read.parquet(f"{base}/purchases.parquet").where(F.col("amount") > 0)
    exact = p.groupBy(F.to_date("date").alias("purchase_date")).agg(F.count_distinct("id").alias("n"))
    rows = est.join(exact, "purchase_date", "full").collect()
    errs = [abs(r.buyers_estimate - r.n) / r.n for r in rows]
    assert all(e <= 0.05 for e in errs)
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


def test_profile_and_key(spark, data_root):
    base = f"{data_root}/odd"
    prof = g.player_data_profile_job(spark, base).toPandas()
    players = spark.read.parquet(f"{base}/players.parquet").toPandas()
    row = prof[(prof.table_name == "players") & (prof.column_name == "pers_gender")].iloc[0]
    assert row.rows == len(players)
    assert row.nulls == players.pers_gender.isna().sum()
    assert row.distinct_values == players.pers_gender.nunique()
    assert row.data_type == "string"
    key = g.player_key_report(spark.read.parquet(f"{base}/players.parquet")).first()
    assert key.is_key == (players.id.is_unique and players.id.notna().all())


def test_gap_days_hot_player_split(spark, data_root, many_partitions):
    base = f"{data_root}/odd"
    assert_same(g.purchase_gap_days_job(spark, base), duck(base), g.PURCHASE_GAP_DAYS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(g.player_data_profile_job(spark, base), duck(base), g.PLAYER_DATA_PROFILE_SQL)


def test_hourly_purchase_profile_on_built_rows(spark):
    cols = "transaction_id string, id string, date string, time string, item_code int, amount double, seller_id string"
    rows = [
        ("t1", "p1", "2024-01-02", "09:15:00", 1, 10.0, None),
        ("t1", "p1", "2024-01-02", "09:15:00", 1, 10.0, None),  # repeated row
        ("t2", "p2", "2024-01-03", "09:59:59", 2, 30.0, "s1"),
        ("t3", "p1", "2024-01-03", "23:00:01", 2, 5.0, None),
        ("t4", "p3", "2024-01-04", "24:10:00", 3, 1.0, None),  # impossible hour
        ("t5", "p3", "2024-01-04", None, 3, 4.0, None),
        ("t6", "p2", "2024-01-05", "10:00:00", 3, 0.0, None),  # zero amount, left out
    ]
    got = {r.hour: r for r in g.hourly_purchase_profile(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {9, 23, None}
    assert (got[9].purchases, got[9].buyers, got[9].revenue, got[9].mean_amount) == (2, 2, 40.0, 20.0)
    assert (got[None].purchases, got[None].buyers, got[None].revenue) == (2, 1, 5.0)
    assert got[9].purchase_share == 0.4 and got[23].purchase_share == 0.2


def test_profile_of_many_values(spark, monkeypatch):
    players = spark.range(0, 900, numPartitions=3).selectExpr("cast(id as string) id", "id % 2 payer", "nullif(id % 450, 0) code")
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    shuffled = []
    deal = relational.deal_by_key
    monkeypatch.setattr(relational, "deal_by_key", lambda df, keys, rows: shuffled.append(df.columns) or deal(df, keys, rows))
    found = {r.column_name: (r.rows, r.non_null, r.nulls, r.distinct_values) for r in g.player_data_profile(players, players.limit(0)).where("table_name = 'players'").collect()}
    assert found == {"id": (900, 900, 0, 900), "payer": (900, 900, 0, 2), "code": (900, 898, 2, 449)}
    # id and code, each by value and reading task and then by value; payer has few values and stays
    assert shuffled == [["v", "part"], ["v", "part", "n"]] * 2


def test_transactions_are_compared_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 500)
    purchases = spark.range(0, 4000, numPartitions=2).selectExpr("cast(id % 3900 as string) transaction_id", "cast(id % 3900 % 3 as double) amount")
    once = g.transactions(purchases)
    sizes = [r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3900 and max(sizes) < 1000
    assert g.zero_purchase_share(purchases).first().zero_purchases == 1300

"""Buyer segments and movements on the tables and on small made-up purchases."""

import datetime as dt

import pytest

from tallyspark.plans import buyers
from tests.oracle import assert_same, duck

CASES = [(buyers.player_rfm_scores_job, buyers.PLAYER_RFM_SCORES_SQL), (buyers.monthly_buyer_lifecycle_job, buyers.MONTHLY_BUYER_LIFECYCLE_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def purchases(spark, rows):
    return spark.createDataFrame([(str(k), *r) for k, r in enumerate(rows)], "transaction_id string, id string, date string, amount double")


@pytest.mark.parametrize("n", [1, 3, 5, 7, 15, 100])
def test_equal_players_share_scores(spark, n):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k * k // 9 % 40) for k in range(n)]
    rows = [(f"p{k}", str(days[k]), float(1 + k // 3)) for k in range(n)] + [("p0", "2024-13-01", 5.0), ("zero", "2024-01-01", 0.0)]
    found = {r.player_id: r for r in buyers.player_rfm_scores(purchases(spark, rows)).collect()}
    assert len(found) == n
    for k in range(n):
        recency, monetary = (1 + 5 * sum(v < own for v in values) // n for values, own in ((days, days[k]), ([j // 3 for j in range(n)], k // 3)))
        assert found[f"p{k}"].segment == f"{recency}1{monetary}" and found[f"p{k}"].recency == recency


def test_buyers_balance_from_month_to_month(spark):
    rows = [("a", "2024-01-05", 1.0), ("a", "2024-01-09", 2.0), ("a", "2024-02-01", 4.0), ("b", "2024-01-31", 8.0), ("b", "2024-05-01", 16.0), ("c", "2024-05-02", 32.0)]
    found = [tuple(r) for r in buyers.monthly_buyer_lifecycle(purchases(spark, rows)).orderBy("month").collect()]
    month = lambda m: dt.date(2024, m, 1)
    assert found == [
        (month(1), 2, 2, 0, 0, 0, 11.0, 0.0, 0.0),
        (month(2), 1, 0, 1, 0, 1, 0.0, 4.0, 0.0),
        (month(3), 0, 0, 0, 0, 1, 0.0, 0.0, 0.0),
        (month(4), 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        (month(5), 2, 1, 0, 1, 0, 32.0, 0.0, 16.0),
    ]
    assert all(now[1] - before[1] == now[2] + now[4] - now[5] for before, now in zip(found, found[1:]))
    assert buyers.monthly_buyer_lifecycle(purchases(spark, [("a", "2024-01-01", 0.0)])).collect() == []


def auc(rows, value):
    """Chance that a buyer has a greater value than somebody who did not buy; ties count half."""
    yes, no = ([value(r) for r in rows if r.bought is b] for b in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_of_repeat_purchases(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/purchases.parquet")
    rows = buyers.repeat_purchase_forecast(table).collect()
    last = max(r.date for r in table.where("amount > 0").select("date").collect())[:7]
    history = {r.id: r.n for r in table.where("amount > 0").where(~table.date.startswith(last)).dropDuplicates(["transaction_id"]).groupBy("id").count().withColumnRenamed("count", "n").collect()}
    assert {r.player_id: r.purchases for r in rows} == history
    bought = sum(r.bought for r in rows) / len(rows)
    assert abs(sum(r.score for r in rows) / len(rows) - bought) <= 0.05
    assert auc(rows, lambda r: r.score) >= auc(rows, lambda r: r.purchases) - 0.02
    # what happens in the latest month changes no score
    other = table.where(~table.date.startswith(last) | table.id.startswith("00"))
    scores = {r.player_id: r.score for r in buyers.repeat_purchase_forecast(other).collect()}
    assert scores == {r.player_id: r.score for r in rows}


def test_forecast_without_enough_history(spark):
    few = buyers.repeat_purchase_forecast(purchases(spark, [("a", "2024-01-05", 1.0), ("a", "2024-02-09", 2.0), ("b", "2024-01-01", 4.0), ("c", "2024-02-01", 4.0)]))
    assert sorted(map(tuple, few.collect())) == [("a", 1, True, None), ("b", 1, False, None)]
    assert buyers.repeat_purchase_forecast(purchases(spark, [("a", "2024-01-05", 0.0)])).collect() == []

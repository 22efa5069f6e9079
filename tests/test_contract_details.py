"""Hand-built rows for rules that the comparison with SQL alone would not show."""

import datetime as dt

import pytest

from tallyspark.plans import delivery, game_shop

LOG = "user_id string, log_date date, first_date date, event string, city_id int, order_id string, rest_id string, object_id string, revenue double, commission double"


def test_priced_lines_without_order_id_earn_commission(spark):
    day = dt.date(2025, 5, 3)
    log = spark.createDataFrame(
        [
            ("u1", day, day, "order", 1, "o1", "r1", "d1", 100.0, 0.2),
            ("u2", day, day, "order", 1, None, "r1", "d1", 50.0, 0.2),
            ("u2", day, day, "login", 1, None, None, None, None, None),
        ],
        LOG,
    )
    partners = spark.createDataFrame([("r1", 1, "chain", "cafe")], "rest_id string, city_id int, chain string, type string")
    check = delivery.monthly_average_check(log).first()
    assert (check.orders, check.average_check) == (1, 30.0)
    assert delivery.top_partner_ltv(log, partners).first().ltv == 30.0
    assert delivery.top_dish_ltv(log, partners).first().ltv == 30.0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_purchase_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [("t1", "p1", "2024-03-10", "02:30:00", 1, 5.0, None), ("t2", "p1", "2024-13-10", "02:30:00", 1, 5.0, None)],
            "transaction_id string, id string, date string, time string, item_code int, amount double, seller_id string",
        )
        times = {r.transaction_id: r.text for r in game_shop.clean_purchase_columns(rows).selectExpr("transaction_id", "string(purchase_ts) text").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert times == {"t1": "2024-03-10 02:30:00", "t2": None}

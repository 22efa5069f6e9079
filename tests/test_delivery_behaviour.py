"""Behaviour of delivery users on the tables and on small made-up logs."""

import datetime as dt

import pytest

from tallyspark.plans import delivery_behaviour as db
from tests.oracle import assert_same, duck

CASES = [
    (db.activation_funnel_job, db.ACTIVATION_FUNNEL_SQL),
    (db.cohort_ltv_curve_job, db.COHORT_LTV_CURVE_SQL),
    (db.dish_pair_affinity_job, db.DISH_PAIR_AFFINITY_SQL),
    (db.menu_performance_job, db.MENU_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def day(n):
    return dt.date(2025, 5, 1) + dt.timedelta(n)


def test_steps_count_only_in_order(spark):
    seen = {
        "all": [("app_install", 0), ("reg_page", 0), ("confirm_phone", 2), ("order", 40)],
        "order before phone": [("app_install", 0), ("reg_page", 1), ("order", 1), ("confirm_phone", 2)],
        "page before install": [("reg_page", 0), ("app_install", 1), ("confirm_phone", 2), ("order", 3)],
        "again": [("app_install", 5), ("reg_page", 3), ("reg_page", 6), ("confirm_phone", 4), ("confirm_phone", 6), ("order", 6), ("app_install", 35)],
        "no install": [("reg_page", 0), ("order", 1)],
        "later": [("app_install", 31), ("login", 32)],
    }
    rows = [(1, u, e, day(n)) for u, events in seen.items() for e, n in events] + [(2, "all", "order", day(1)), (None, "x", "app_install", day(1))]
    found = db.activation_funnel(spark.createDataFrame(rows * 2, "city_id int, user_id string, event string, log_date date")).collect()
    assert {tuple(r) for r in found} == {(1, day(0), 4, 3, 3, 2, 0.5), (1, day(31), 1, 0, 0, 0, 0.0), (None, day(0), 1, 0, 0, 0, 0.0)}


def test_ltv_counts_only_users_who_could_be_observed(spark):
    order = lambda user, first, at, revenue, line="x": (user, day(first), day(at), "order", revenue, 0.5, line)
    rows = [order("a", 0, 0, 10.0), order("a", 0, 2, 20.0), order("a", 0, 2, 20.0), order("a", 0, 2, 20.0, "y"), order("a", 1, -1, 99.0), order("a", 0, 3, None)]
    rows += [("b", day(2), day(2), "login", None, None, None), order("b", 2, 3, 8.0)]
    log = spark.createDataFrame(rows, "user_id string, first_date date, log_date date, event string, revenue double, commission double, object_id string")
    found = sorted((r.age, r.users, r.commission, r.ltv) for r in db.cohort_ltv_curve(log).collect())
    assert found == [(0, 2, 5.0, 2.5), (1, 2, 9.0, 4.5), (2, 1, 25.0, 25.0), (3, 1, 25.0, 25.0)]


def test_pairs_of_dishes(spark):
    baskets = {("r", "1"): "abca", ("r", "2"): "ab", ("r", "3"): "c", ("r", "4"): "B", ("s", "1"): "ab", ("r", None): "ab"}
    rows = [("order", o, r, d) for (r, o), items in baskets.items() for d in items] + [("login", "9", "r", "a"), ("order", "2", "r", None)]
    log = spark.createDataFrame(rows, "event string, order_id string, rest_id string, object_id string")
    dishes = spark.createDataFrame([("r", "a", "soup"), ("s", "b", "tea"), ("x", "a", "other")], "rest_id string, object_id string, name string")
    found = {tuple(r) for r in db.dish_pair_affinity(log, dishes).collect()}
    assert found == {
        ("r", "a", "b", "soup", None, 2, 2, 2, 4, 2.0), ("r", "a", "c", "soup", None, 1, 2, 2, 4, 1.0), ("r", "b", "c", None, None, 1, 2, 2, 4, 1.0),
        ("s", "a", "b", None, "tea", 1, 1, 1, 1, 1.0),
    }


def test_menu_keeps_unsold_and_unlisted_dishes(spark):
    lines = [("r", "a", "1", 10.0), ("r", "a", "1", 10.0), ("r", "a", "2", 30.0), ("r", "x", None, 10.0), ("s", "c", "3", None), (None, "a", "4", 9.0)]
    log = spark.createDataFrame([("order", *r, 0.5) for r in lines], "event string, rest_id string, object_id string, order_id string, revenue double, commission double")
    dishes = spark.createDataFrame([("r", "a", "soup", 1, 0, 0), ("r", "b", "soup", 0, 0, 0)], "rest_id string, object_id string, name string, spicy int, fish int, meat int")
    assert {tuple(r) for r in db.menu_performance(log, dishes).collect()} == {
        ("r", "a", "soup", 1, 0, 0, 2, 20.0, 0.8, 1), ("r", "x", None, None, None, None, 0, 5.0, 0.2, 2), ("r", "b", "soup", 0, 0, 0, 0, 0.0, 0.0, 3),
        ("s", "c", None, None, None, None, 1, 0.0, None, 1),
    }

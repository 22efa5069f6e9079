"""Price gaps, the experiment decision and reports in wide form, on the tables and on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.experiments import ceil_days
from tallyspark.plans import delivery, listings, sessions, venues
from tests.oracle import assert_same, duck

CASES = [
    (listings.price_gap_job, listings.LISTING_PRICE_GAP_SQL),
    (delivery.top_dish_names_job, delivery.TOP_DISH_NAMES_SQL),
    (delivery.top_dish_ltv_job, delivery.TOP_DISH_LTV_SQL),
    (sessions.users_by_device_and_arm_job, sessions.USERS_BY_DEVICE_AND_ARM_SQL),
    (venues.category_chain_shares_job, venues.CATEGORY_CHAIN_SHARES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_a_large_group_of_peers_spans_tasks(spark, many_partitions):
    day = dt.date(2018, 5, 1)
    columns = "id long, city_id string, type_id string, total_area double, rooms int, balcony int, ceiling_height double, floor int, is_apartment int"
    flats = [(k, "main", "t", 50.0, 2 if k % 10 else None, None, None, 1, 0) for k in range(3000)] + [(k, "x", "t", 90.0, 9, 9, 9.0, 1, 0) for k in range(3000, 3040)]
    adverts = [(k, day, None, 50.0 * (k % 997)) for k in range(3000)]
    gaps = listings.price_gap(spark.createDataFrame(flats, columns), spark.createDataFrame(adverts, "id long, first_day_exposition date, days_exposition double, last_price double"))
    found = {r.id: r for r in gaps.collect()}
    assert len(found) == 3000
    for own in ([k for k in range(3000) if k % 10], range(0, 3000, 10)):
        prices = sorted(k % 997 for k in own)
        middle = prices[(len(prices) + 1) // 2 - 1]
        assert all((found[k].peers, found[k].peer_median, found[k].gap_pct) == (len(prices), middle, pytest.approx(100 * (k % 997 - middle) / middle)) for k in own)


SESSIONS = "session_id string, user_id string, test_group string, page_counter int"


def decide(spark, users):
    """``users``: per user the arm and pages of each session."""
    rows = [(f"{u}-{k}", str(u), arm, pages) for u, own in enumerate(users) for k, (arm, pages) in enumerate(own)]
    return sessions.experiment_decision(spark.createDataFrame(rows + rows[:3], SESSIONS)).first()


def test_decision_takes_users_as_units(spark):
    a = [[("A", 5 if (u + k) % 3 == 0 else 1) for k in range(1 + u % 4)] for u in range(60)]
    b = [[("B", 5 if (u + k) % 3 else 1) for k in range(1 + u % 3)] for u in range(66)]
    r = decide(spark, [*a, *b, [("A", 9), ("B", 9)], [(None, 9)]])

    def arm(users):
        counts = [(len(own), sum(p >= 4 for _, p in own)) for own in users]
        n, m = map(sum, zip(*counts))
        return n, m / n, len(users) / (len(users) - 1) * sum((y - m / n * x) ** 2 for x, y in counts) / n**2

    (n_a, rate_a, v_a), (n_b, rate_b, v_b) = arm(a), arm(b)
    error = math.sqrt(v_a + v_b)
    below = lambda z: math.erfc(-z / math.sqrt(2)) / 2
    expected = (1, 60, 66, n_a, n_b, rate_a, rate_b, 100 * (rate_b - rate_a), error, (rate_a - rate_b) / error, below((rate_a - rate_b) / error), 2 * below(-6 / math.sqrt(126)))
    assert tuple(r)[:12] == pytest.approx(expected) and r.adopt


def test_decision_without_enough_users(spark):
    r = decide(spark, [[("A", 5)], [("A", 1)]])
    assert (r.users_a, r.users_b, r.rate_b, r.std_error, r.z_stat, r.p_value, r.adopt) == (2, 0, None, None, None, None, False)
    same = decide(spark, [[(arm, 5), (arm, 1), (arm, 1)] for arm in "AABB"])
    assert (same.std_error, same.z_stat, same.p_value, same.split_p_value, same.adopt) == (0.0, None, None, 1.0, False)
    empty = sessions.experiment_decision(spark.createDataFrame([], SESSIONS)).collect()
    assert [(r.excluded_users, r.users_a, r.split_p_value, r.adopt) for r in empty] == [(0, 0, None, False)]


def test_days_until_both_arms_are_full(spark):
    assert spark.range(1).select(ceil_days(100.5, F.lit(2.0))).first()[0] == 101

import pytest

from tallyspark.plans import delivery as d
from tallyspark.sources.published import read_published
from tests.oracle import assert_same, duck

CASES = [
    (d.delivery_orders_job, d.DELIVERY_ORDERS_SQL),
    (d.daily_ordering_users_job, d.DAILY_ORDERING_USERS_SQL),
    (d.daily_conversion_rate_job, d.DAILY_CONVERSION_RATE_SQL),
    (d.monthly_average_check_job, d.MONTHLY_AVERAGE_CHECK_SQL),
    (d.daily_city_revenue_job, d.DAILY_CITY_REVENUE_SQL),
    (d.monthly_stickiness_job, d.MONTHLY_STICKINESS_SQL),
    (d.monthly_arppu_job, d.MONTHLY_ARPPU_SQL),
    (d.order_size_profile_job, d.ORDER_SIZE_PROFILE_SQL),
    (d.repeat_order_rate_job, d.REPEAT_ORDER_RATE_SQL),
    (d.city_event_mix_job, d.CITY_EVENT_MIX_SQL),
    (d.top_partner_ltv_job, d.TOP_PARTNER_LTV_SQL),
    (d.top_dish_ltv_job, d.TOP_DISH_LTV_SQL),
    (d.chain_city_ltv_job, d.CHAIN_CITY_LTV_SQL),
    (d.cuisine_revenue_job, d.CUISINE_REVENUE_SQL),
    (d.retention_by_day_job, d.RETENTION_BY_DAY_SQL),
    (d.monthly_cohort_retention_job, d.MONTHLY_COHORT_RETENTION_SQL),
    (d.retention_by_city_job, d.RETENTION_BY_CITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_orders_written_with_quarantine(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/odd/delivery_log.parquet")
    for _ in range(2):  # a second run replaces the first
        orders = d.build_delivery_orders(log, scratch)
        assert orders.count() == d.delivery_orders(log).count()
    assert read_published(spark, f"{scratch}/delivery_orders_quarantine").count() == d.order_quarantine(log).count() > 0
    assert orders.dtypes == d.delivery_orders(log).dtypes
    assert any("log_date=" in name for name in orders.inputFiles())


def test_partner_sums_equal_line_level_join(spark):
    import datetime as dt

    day = dt.date(2025, 5, 10)
    cols = "user_id long, log_date date, first_date date, city_id long, event string, order_id long, rest_id string, object_id long, revenue double, commission double"
    lines = []
    # one hot restaurant with most lines, NULL revenue on one line, an order spanning two restaurants
    for i in range(200):
        lines.append((i % 7, day, day, 1, "order", i // 3, "hot", i % 5, float(i % 11), 0.1))
    lines += [
        (1, day, day, 1, "order", 900, "cold", 1, None, 0.2),
        (1, day, day, 1, "order", 900, "cold", 2, 40.0, 0.2),
        (2, day, day, 1, "order", 901, "cold", 2, 10.0, 0.2),
        (2, day, day, 1, "order", 901, "hot", 3, 5.0, 0.1),
        (3, day, day, 1, "login", None, None, None, None, None),
    ]
    log = spark.createDataFrame(lines, cols)
    # the partner row of "cold" appears twice, as repeated keys can
    partners = spark.createDataFrame(
        [("hot", 1, "Chain A", "pizza"), ("cold", 1, "Chain B", "sushi"), ("cold", 1, "Chain B", "sushi")],
        "rest_id string, city_id long, chain string, type string",
    )
    log.createOrReplaceTempView("t_log")
    partners.createOrReplaceTempView("t_partners")
    joined = """
        (SELECT DISTINCT * FROM t_log WHERE event = 'order' AND order_id IS NOT NULL) l
        JOIN t_partners p ON p.rest_id = l.rest_id AND p.city_id = l.city_id"""
    expected = spark.sql(
        f"""SELECT p.chain, l.city_id, count(DISTINCT l.rest_id) AS restaurants,
                   count(DISTINCT l.order_id) AS orders, sum(l.revenue * l.commission) AS ltv
            FROM {joined} GROUP BY p.chain, l.city_id"""
    )
    got = d.chain_city_ltv(log, partners)
    key = lambda r: r.chain
    for e, g in zip(sorted(expected.collect(), key=key), sorted(got.collect(), key=key)):
        assert (e.chain, e.city_id, e.restaurants, e.orders) == (g.chain, g.city_id, g.restaurants, g.orders)
        assert abs(e.ltv - g.ltv) < 1e-9
    assert expected.count() == got.count() == 2

    top = {r.rest_id: r.ltv for r in d.top_partner_ltv(log, partners, 1, ("2025-05-01", "2025-05-31")).collect()}
    direct = {
        r.rest_id: round(r.s + 1e-12, 2)
        for r in spark.sql(f"SELECT l.rest_id, sum(l.revenue * l.commission) AS s FROM {joined} GROUP BY l.rest_id").collect()
    }
    assert top == direct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stickiness_equals_mean_of_daily_counts(spark, data_root, folder):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{data_root}/{folder}/delivery_log.parquet")
    daily = (
        log.where(F.col("event") == "order")
        .groupBy("city_id", "log_date")
        .agg(F.count_distinct("user_id").alias("dau"))
        .where(F.col("dau") > 0)
        .groupBy("city_id", F.trunc("log_date", "month").alias("month"))
        .agg(F.avg("dau").alias("direct_mean_dau"))
    )
    got = d.monthly_stickiness(log).join(daily, ["city_id", "month"], "full").collect()
    assert got
    for r in got:
        assert r.mean_dau is not None and r.direct_mean_dau is not None
        assert abs(r.mean_dau - r.direct_mean_dau) <= 0.005 + 1e-9
        assert 0 < r.stickiness <= 1


def test_monthly_arppu_on_built_rows(spark):
    import datetime as dt

    day = dt.date
    cols = "user_id string, log_date date, first_date date, event string, city_id int, order_id string, rest_id string, object_id string, revenue double, commission double"
    rows = [
        ("u1", day(2025, 5, 2), day(2025, 5, 1), "order", 1, "o1", "r1", "d1", 100.0, 0.2),
        ("u1", day(2025, 5, 2), day(2025, 5, 1), "order", 1, "o1", "r1", "d1", 100.0, 0.2),  # repeated row
        ("u1", day(2025, 5, 2), day(2025, 5, 1), "order", 1, "o1", "r1", "d2", 50.0, 0.2),
        ("u2", day(2025, 5, 9), day(2025, 5, 9), "order", 1, "o2", "r2", "d3", 30.0, 0.1),
        ("u2", day(2025, 5, 9), day(2025, 5, 9), "order", 1, "o3", "r2", "d3", None, 0.1),  # unpriced
        (None, day(2025, 5, 9), day(2025, 5, 9), "order", 1, "o4", "r2", "d3", 10.0, 0.5),
        ("u3", day(2025, 6, 1), day(2025, 6, 1), "order", 2, "o5", "r3", "d4", 40.0, 0.25),
        ("u3", day(2025, 6, 1), day(2025, 6, 1), "login", 2, None, None, None, None, None),
    ]
    got = {(r.city_id, r.month): r for r in d.monthly_arppu(spark.createDataFrame(rows, cols)).collect()}
    may = got[(1, day(2025, 5, 1))]
    assert (may.paying_users, may.orders) == (2, 3)
    assert may.revenue == 190.0
    assert abs(may.commission_revenue - 38.0) < 1e-9
    assert may.arppu == 19.0 and may.orders_per_user == 1.5
    june = got[(2, day(2025, 6, 1))]
    assert (june.paying_users, june.orders, june.arppu) == (1, 1, 10.0)
    assert len(got) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_size_profile_distributed_medians(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(d.order_size_profile_job(spark, base), duck(base), d.ORDER_SIZE_PROFILE_SQL)


def test_repeat_order_rate_on_built_rows(spark):
    import datetime as dt

    day = dt.date(2025, 5, 2)
    cols = "user_id string, log_date date, first_date date, event string, city_id int, order_id string, rest_id string, object_id string, revenue double, commission double"
    rows = [
        ("u1", day, day, "order", 1, "o1", "r1", "d1", 10.0, 0.2),
        ("u1", day, day, "order", 1, "o1", "r1", "d2", 10.0, 0.2),  # second line of the same order
        ("u1", day, day, "order", 1, "o2", "r1", "d1", 10.0, 0.2),
        ("u2", day, day, "order", 1, "o3", "r1", "d1", None, 0.2),  # unpriced line still makes an order
        ("u2", day, day, "order", 1, "o3", "r1", "d1", None, 0.2),  # repeated row
        (None, day, day, "order", 1, "o4", "r1", "d1", 10.0, 0.2),  # no user: left out
        ("u3", day, day, "login", 1, None, None, None, None, None),
    ]
    got = {r.city_id: r for r in d.repeat_order_rate(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {1}
    r = got[1]
    assert (r.ordering_users, r.repeat_users, r.repeat_share, r.orders_per_user) == (2, 1, 0.5, 1.5)

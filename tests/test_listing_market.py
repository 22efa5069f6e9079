"""Time on the market and monthly stock, on the tables and on small made-up adverts."""

import datetime as dt

import pytest

from tallyspark.plans import listing_market as lm
from tests.oracle import assert_same, duck

CASES = [(lm.listing_survival_job, lm.LISTING_SURVIVAL_SQL), (lm.monthly_listing_stock_job, lm.MONTHLY_LISTING_STOCK_SQL)]
ADVERTS = "id long, first_day_exposition date, days_exposition double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_open_adverts_leave_without_being_removed(spark, monkeypatch):
    monkeypatch.setattr(lm, "trim_flats", lambda flats: flats)
    start = dt.date(2018, 1, 1)
    flats = spark.createDataFrame([(k, "U6YB" if k < 6 else "x", "17KL" if k < 9 else "other") for k in range(10)], "id long, city_id string, type_id string")
    # the last day is 10 January; advert 3 was watched for 5 days, advert 4 for 9
    rows = [(0, 2.9), (1, 2.0), (2, 5.0), (3, None, 4), (4, None), (5, 9.0), (6, 1.0), (9, 3.0)]
    adverts = spark.createDataFrame([(r[0], start + dt.timedelta(r[2] if len(r) > 2 else 0), r[1]) for r in rows], ADVERTS)
    found = {(r.region, r.day): (r.at_risk, r.removed, pytest.approx(r.still_listed)) for r in lm.listing_survival(flats, adverts).collect()}
    assert found == {("main", 2): (6, 2, 4 / 6), ("main", 5): (4, 1, 4 / 6 * 3 / 4), ("main", 9): (2, 1, 1 / 4), ("other", 1): (1, 1, 0.0)}


def test_stock_carries_over_months_without_events(spark):
    flats = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, city_id string")
    day = lambda m, d: dt.date(2018, m, d)
    adverts = spark.createDataFrame([(1, day(1, 30), 1.5), (2, day(1, 31), 61.0), (3, day(4, 1), None), (4, day(1, 1), 1.0)], ADVERTS)
    found = sorted(tuple(r) for r in lm.monthly_listing_stock(flats, adverts).collect())
    assert found == [("a", day(1, 1), 0, 2, 1, 1), ("a", day(2, 1), 1, 0, 0, 1), ("a", day(3, 1), 1, 0, 0, 1), ("a", day(4, 1), 1, 0, 1, 0), ("b", day(4, 1), 0, 1, 0, 1)]

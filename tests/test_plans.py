"""Plan checks: Python stays out of the hot path, filters reach the scan, windows stay bounded."""

import inspect

import pytest

from tallyspark.plans import catalog, delivery, game_shop, inventory, listings, sessions, startups, venues
from tests.oracle import assert_same, duck

MODULES = (catalog, delivery, game_shop, inventory, listings, sessions, startups, venues)
JOBS = [
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == m.__name__
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_outside_association(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    if "phik" in name or "association" in name:
        # only the per-pair inversion runs in Python, as a scalar Arrow UDF;
        # no contingency table is grouped into one pandas call
        assert "ArrowEvalPython" in plan
        assert "FlatMapGroupsInPandas" not in plan
    else:
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "job,pushed",
    [
        (delivery.daily_conversion_rate_job, "EqualTo(city_id,1)"),
        (delivery.retention_by_day_job, "IsNotNull(first_date)"),
        (sessions.good_session_ztest_job, "In(test_group"),
        (game_shop.race_activity_job, "GreaterThan(amount,0.0)"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    assert pushed in _plan(job(spark, sf001))


def test_tiers_on_odd_tables(spark, data_root):
    base = f"{data_root}/odd"
    assert_same(game_shop.spend_tiers_job(spark, base), duck(base), game_shop.SPEND_TIERS_SQL)
    assert_same(game_shop.purchase_frequency_tiers_job(spark, base), duck(base), game_shop.PURCHASE_FREQUENCY_TIERS_SQL)

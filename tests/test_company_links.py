"""Company links on the tables and on small made-up ones."""

import datetime as dt

import pytest

from tallyspark.plans import company_links as cl
from tests.oracle import assert_same, duck

CASES = [
    (cl.funding_stage_progression_job, cl.FUNDING_STAGE_PROGRESSION_SQL),
    (cl.ultimate_owners_job, cl.ULTIMATE_OWNERS_SQL),
    (cl.education_completeness_job, cl.EDUCATION_COMPLETENESS_SQL),
    (cl.shared_usernames_job, cl.SHARED_USERNAMES_SQL),
    (cl.startup_outcomes_job, cl.STARTUP_OUTCOMES_SQL),
    (cl.acquisition_returns_job, cl.ACQUISITION_RETURNS_SQL),
    (cl.company_profile_job, cl.COMPANY_PROFILE_SQL),
    (cl.alumni_funding_job, cl.ALUMNI_FUNDING_SQL),
]
ROUNDS = "funded_company_id long, funding_round_type string, funded_at string"
DEALS = "id long, acquired_company_id long, acquiring_company_id long, acquired_at date"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_stage_progression(spark):
    rows = [
        (1, "angel", "2010-01-01"), (1, "seed", "2010-05-01"), (1, "series-b", "2010-01-31"),  # skips a stage
        (2, "seed", "2011-01-01"), (2, "series-a", "2010-12-31"),  # the later stage came first
        (3, "seed", "2011-01-01"), (3, "series-a", "2010-01-01"), (3, "series-a", "2011-01-01"),  # again on the same day
        (4, "series-c+", "2011-01-01"), (5, "seed", "2013-13-45"), (None, "seed", "2011-01-01"), (6, "other", "2011-01-01"), (7, None, None),
    ]
    found = {r.stage: tuple(r)[1:] for r in cl.funding_stage_progression(spark.createDataFrame(rows * 2, ROUNDS)).collect()}
    assert found == {"seed": (3, 2, 2 / 3, 15.0), "series-a": (2, 0, 0.0, None), "series-b": (1, 0, 0.0, None)}
    none = cl.funding_stage_progression(spark.createDataFrame([], ROUNDS)).collect()
    assert sorted(map(tuple, none)) == [(s, 0, 0, None, None) for s in ("seed", "series-a", "series-b")]


def test_long_chains_and_loops_of_owners(spark, monkeypatch):
    day = dt.date(2012, 1, 1)
    rows = [(k, k, k + 1, day) for k in range(1, 1001)]  # 1 is owned by 2, and so on up to 1001
    rows += [(2001, 2001, 2002, day), (2002, 2002, 2003, day), (2003, 2003, 2001, day), (2004, 2004, 2001, day), (2005, 2005, 2005, day)]
    rows += [(3001, 3001, 1, day), (3002, 3001, 3002, None), (3003, 3003, 1000, day), (3004, 3003, 1001, day)]  # earlier deals of unknown date, ties
    rounds = []
    plain = type(spark.range(1)).count
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: rounds.append(1) or plain(df))
    found = {r.company_id: tuple(r)[1:] for r in cl.ultimate_owners(spark.createDataFrame(rows, DEALS)).collect()}
    assert all(found[k] == (k + 1, 1001, 1001 - k, False) for k in range(1, 1001))
    assert found[2001] == (2002, None, None, True) and found[2004] == (2001, None, None, True) and found[2005] == (2005, None, None, True)
    assert found[3001] == (1, 1001, 1001, False) and found[3003] == (1001, 1001, 1, False)
    assert len(found) == 1007 and len(rounds) <= 13
    assert cl.ultimate_owners(spark.createDataFrame([], DEALS)).collect() == []


def test_education_by_company_size(spark):
    people = spark.createDataFrame([(k, 1 if k < 4 else 2 if k == 4 else 3 if k < 34 else None) for k in range(40)], "id long, company_id long")
    # 0 has an unknown institution first, 1 a known one; 99 is nobody
    rows = [(1, 0, None), (2, 0, "x"), (4, 1, None), (3, 1, "y"), (5, 4, "z"), (6, 99, "q"), (7, 35, "r")]
    found = {r[0]: (r[1], r[2]) for r in cl.education_completeness(people, spark.createDataFrame(rows, "id long, person_id long, institution string")).collect()}
    assert found == {"1": (1, 0.0), "2": (0, None), "3": (0, None), "4-7": (4, 0.75), "8-13": (0, None), "14-25": (0, None), "26+": (29, 1.0)}


def test_usernames_of_people_and_companies(spark):
    people = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", 1), (None, 1), ("A", 1), ("c", None)], "network_username string, company_id long")
    export = spark.createDataFrame([("a", 1), ("a", 1), ("a", 3), ("a", None), (None, 1), ("d", 1), ("c", None)], "network_username string, company_id long")
    assert sorted(map(tuple, cl.shared_usernames(people, export).collect())) == [("a", 4, 2, 2), ("c", 1, 0, 0)]


def test_outcomes_by_furthest_stage(spark):
    rows = [(1, "closed", 1, "seed"), (1, "acquired", 1, "series-b"), (None, None, 2, "angel"), (2, None, None, None), (3, "ipo", 3, "grant"), (4, "operating", None, None), (5, "other", 5, None)]
    export = spark.createDataFrame(rows, "company_id long, status string, funded_company_id long, funding_round_type string")
    found = {r[0]: tuple(r)[1:] for r in cl.startup_outcomes(export).collect()}
    assert found == {
        "none": (1, 1.0, 0.0, 0.0, 0.0), "other": (2, 0.0, 0.0, 0.5, 0.0), "seed": (1, 0.0, 0.0, 0.0, 0.0),
        "series-a": (0, None, None, None, None), "series-b": (1, 0.0, 1.0, 0.0, 0.0), "series-c+": (0, None, None, None, None),
    }


def test_returns_count_money_raised_until_the_deal(spark):
    rounds = [(1, 11, "2010-01-01", 5.0), (1, 11, "2010-02-30", 7.0), (1, 12, "2012-01-01", 3.0), (1, 13, "2013-01-01", None), (1, 14, None, 99.0), (9, 15, "2010-01-01", 1.0)]
    export = spark.createDataFrame(rounds, "funded_company_id long, funding_round_id long, funded_at string, raised_amount double")
    deals = [(1, 1, dt.date(2012, 1, 1), 20.0), (2, 1, dt.date(2014, 1, 1), 5.0), (3, 1, None, 5.0), (4, 2, dt.date(2014, 1, 1), 5.0), (5, 1, dt.date(2014, 1, 1), 1.0), (6, 1, dt.date(2009, 1, 1), 2.0)]
    found = cl.acquisition_returns(spark.createDataFrame(deals, "id long, acquired_company_id long, acquired_at date, price_amount double"), export)
    assert {r.deal_id: tuple(r)[4:] for r in found.collect()} == {1: (2, 10.0, 2.0), 2: (3, 10.0, 0.5), 3: (None, None, None), 4: (0, 0.0, None), 6: (0, 0.0, None)}

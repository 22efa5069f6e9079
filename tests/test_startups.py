import pytest
from pyspark.sql import functions as F

from tallyspark.plans import startups as st
from tallyspark.sources.published import read_published
from tests.oracle import assert_same, duck

CASES = [
    (st.startup_entity_split_job, st.STARTUP_ENTITY_SPLIT_SQL),
    (st.funded_company_profile_job, st.FUNDED_COMPANY_PROFILE_SQL),
    (st.funding_by_year_job, st.FUNDING_BY_YEAR_SQL),
    (st.funding_outliers_by_category_job, st.FUNDING_OUTLIERS_BY_CATEGORY_SQL),
    (st.nominal_price_acquisitions_job, st.NOMINAL_PRICE_ACQUISITIONS_SQL),
    (st.top_categories_by_price_job, st.TOP_CATEGORIES_BY_PRICE_SQL),
    (st.top_categories_by_spread_job, st.TOP_CATEGORIES_BY_SPREAD_SQL),
    (st.rounds_by_status_job, st.ROUNDS_BY_STATUS_SQL),
    (st.company_id_overlap_job, st.COMPANY_ID_OVERLAP_SQL),
    (st.acquisition_key_fitness_job, st.ACQUISITION_KEY_FITNESS_SQL),
    (st.rounds_per_company_distribution_job, st.ROUNDS_PER_COMPANY_DISTRIBUTION_SQL),
    (st.acquirer_activity_job, st.ACQUIRER_ACTIVITY_SQL),
    (st.funding_by_round_type_job, st.FUNDING_BY_ROUND_TYPE_SQL),
    (st.acquisitions_by_year_job, st.ACQUISITIONS_BY_YEAR_SQL),
    (st.country_funding_job, st.COUNTRY_FUNDING_SQL),
    (st.time_to_acquisition_job, st.TIME_TO_ACQUISITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_entity_split_writes_and_checks_keys(spark, data_root, scratch):
    export = spark.read.parquet(f"{data_root}/odd/company_rounds.parquet")
    st.build_entity_split(export, scratch)
    names = ("companies", "funding_rounds", "funding_rounds_quarantine", "startup_key_errors", "startup_keys")
    companies, rounds, quarantine, errors, keys = (read_published(spark, f"{scratch}/{name}") for name in names)
    report = {r.table_name: r for r in keys.collect()}
    assert report["companies"].is_key and report["funding_rounds"].is_key
    assert "round_company_id" in rounds.columns and dict(rounds.dtypes)["funded_at"] == "date"
    assert all(r.funded_at is not None for r in quarantine.collect())
    ids = export.where("company_id is not null").select("company_id").distinct().count()
    assert companies.count() == ids
    assert errors.where("table_name = 'companies' and id is not null").count() > 0


def test_differing_rows_of_a_company_are_errors(spark):
    # made-up companies: 1 repeats exactly, 2 has differing rows, one has no id, one row has no company part
    rows = [(1, "a", "web", 5.0), (1, "a", "web", 5.0), (2, "b", None, 7.0), (2, "b", "web", 3.0), (None, "c", "web", 1.0), (None, None, None, None)]
    export = spark.createDataFrame(rows, "company_id long, name string, category_code string, funding_total double")
    kinds = {"company_id": "long", "investment_rounds": "double", "funding_rounds": "double", "milestones": "double", "funding_round_id": "long",
             "funded_company_id": "long", "participants": "double", "is_first_round": "double", "is_last_round": "double"}
    missing = [c for c in (*st.COMPANY_COLUMNS, *st.ROUND_COLUMNS) if c not in export.columns]
    export = export.select("*", *[F.lit(None).cast(kinds.get(c, "string")).alias(c) for c in missing])
    assert {(r.company_id, r.funding_total) for r in st.split_companies(export).collect()} == {(1, 5.0), (2, 3.0)}
    assert {tuple(r) for r in st.entity_errors(export).collect()} == {("companies", 2, 2), ("companies", None, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_type_and_deal_year_medians_on_the_distributed_path(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(st.funding_by_round_type_job(spark, base), duck(base), st.FUNDING_BY_ROUND_TYPE_SQL)
    assert_same(st.acquisitions_by_year_job(spark, base), duck(base), st.ACQUISITIONS_BY_YEAR_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_funding_distributed_medians(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(st.country_funding_job(spark, base), duck(base), st.COUNTRY_FUNDING_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_to_acquisition_distributed_medians(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(st.time_to_acquisition_job(spark, base), duck(base), st.TIME_TO_ACQUISITION_SQL)

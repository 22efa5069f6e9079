import pytest

from tallyspark.plans import venues as v
from tests.oracle import assert_same, duck

CASES = [
    (v.venues_prepare_job, v.VENUES_PREPARE_SQL),
    (v.venue_distribution_job, v.VENUE_DISTRIBUTION_SQL),
    (v.chain_share_job, v.CHAIN_SHARE_SQL),
    (v.category_profile_job, v.CATEGORY_PROFILE_SQL),
    (v.top_chains_job, v.TOP_CHAINS_SQL),
    (v.top_chain_categories_job, v.TOP_CHAIN_CATEGORIES_SQL),
    (v.district_prices_job, v.DISTRICT_PRICES_SQL),
    (v.district_rating_profile_job, v.DISTRICT_RATING_PROFILE_SQL),
    (v.chain_rating_by_category_job, v.CHAIN_RATING_BY_CATEGORY_SQL),
    (v.focus_vs_rest_bill_job, v.FOCUS_VS_REST_BILL_SQL),
    (v.top_schedules_job, v.TOP_SCHEDULES_SQL),
    (v.bill_midpoint_parse_job, v.BILL_MIDPOINT_PARSE_SQL),
    (v.seats_box_stats_job, v.SEATS_BOX_STATS_SQL),
    (v.price_band_by_district_job, v.PRICE_BAND_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_price_text_parsing(spark):
    rows = [  # made-up price texts for the test
        ("a", "Средний счёт:500–1000 ₽", 750.0, None),
        ("b", "Средний счёт:700 ₽", 700.0, None),
        ("c", "Средний счёт:от 500 ₽", None, None),
        ("d", "Цена чашки капучино:150–250 ₽", None, 200.0),
        ("e", None, None, None),
        ("f", "Цена бокала пива:150–250 ₽", None, None),
    ]
    df = spark.createDataFrame(rows, "id string, avg_bill string, middle_avg_bill double, middle_coffee_cup double")
    out = {r.id: r for r in v.bill_midpoint_parse(df).collect()}
    assert out["a"].bill_estimate == 750.0 and out["b"].bill_estimate == 700.0
    assert out["c"].bill_estimate is None and out["d"].coffee_estimate == 200.0
    assert all(r.matches for r in out.values())


def test_narrowing_types(spark):
    df = spark.createDataFrame([(1.0, 300.0, 0.5, 70000.0), (2.0, None, 1.25, 1.0)], "a double, b double, c double, d double")
    from tallyspark.operators.cleaning import narrow_numeric

    got = {r.column_name: r.narrow_type for r in narrow_numeric(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "float", "d": "int"}
    empty = spark.createDataFrame([(None,)], "x double")
    assert narrow_numeric(empty, ["x"]).first().narrow_type == "tinyint"


def test_box_stats_large_group_path(spark, data_root, many_partitions):
    base = f"{data_root}/odd"
    assert_same(v.seats_box_stats_job(spark, base), duck(base), v.SEATS_BOX_STATS_SQL)
    assert_same(v.category_profile_job(spark, base), duck(base), v.CATEGORY_PROFILE_SQL)


def test_prepare_keeps_first_stored_row(spark):
    # made-up venues: the second row repeats the first under another id and case
    rows = [
        ("1", "Кафе Уют", "Улица 1", "d1", "кафе", "ежедневно, круглосуточно", 4.0, 0, None),
        ("2", "КАФЕ УЮТ", "улица 1", "d1", "бар", None, 3.0, 1, 10.0),
        ("3", "Бар", "Улица 2", "d2", "бар", "пн-пт", 4.5, 1, 20.0),
    ]
    schema = ("id string, name string, address string, district string, category string, hours string, "
              "rating double, chain int, seats double")
    venues = spark.createDataFrame(rows, schema).coalesce(1)
    prices = spark.createDataFrame([("3", "средние", None, 500.0, None)],
                                   "id string, price string, avg_bill string, middle_avg_bill double, middle_coffee_cup double")
    out = {r.id: r for r in v.prepare_venues(venues, prices).collect()}
    assert set(out) == {"1", "3"}
    assert out["1"].name == "кафе уют" and out["1"].is_24_7 and not out["3"].is_24_7
    assert out["3"].middle_avg_bill == 500.0 and out["1"].price is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_narrowing_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(v.venue_numeric_narrowing_job(spark, base), duck(base), v.VENUE_NUMERIC_NARROWING_SQL)


def test_chain_rating_by_category_on_built_rows(spark):
    rows = [
        ("cafe", 1, 4.0, 10.0),
        ("cafe", 1, 5.0, None),
        ("cafe", 0, 3.0, 30.0),
        ("cafe", None, 1.0, 5.0),  # unknown chain flag: counted in the total only
        ("bar", 0, 4.5, 20.0),
    ]
    prepared = spark.createDataFrame(rows, "category string, chain int, rating double, seats double")
    got = {r.category: r for r in v.chain_rating_by_category(prepared).collect()}
    cafe = got["cafe"]
    assert (cafe.venues, cafe.chain_venues, cafe.independent_venues) == (4, 2, 1)
    assert (cafe.chain_mean_rating, cafe.independent_mean_rating, cafe.rating_gap) == (4.5, 3.0, 1.5)
    assert (cafe.chain_mean_seats, cafe.independent_mean_seats) == (10.0, 30.0)
    bar = got["bar"]
    assert bar.chain_venues == 0 and bar.chain_mean_rating is None and bar.rating_gap is None

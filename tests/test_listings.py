import math

import pytest

from tallyspark.plans import listings as l
from tests.oracle import assert_same, duck

CASES = [
    (l.listing_trim_bounds_job, l.LISTING_TRIM_BOUNDS_SQL),
    (l.listing_outlier_trim_job, l.LISTING_OUTLIER_TRIM_SQL),
    (l.listing_outlier_trim_strict_job, l.LISTING_OUTLIER_TRIM_STRICT_SQL),
    (l.listing_trim_audit_job, l.LISTING_TRIM_AUDIT_SQL),
    (l.listing_enriched_build_job, l.LISTING_ENRICHED_BUILD_SQL),
    (l.listing_duration_segments_job, l.LISTING_DURATION_SEGMENTS_SQL),
    (l.listing_seasonality_job, l.LISTING_SEASONALITY_SQL),
    (l.locality_ranking_job, l.LOCALITY_RANKING_SQL),
    (l.monthly_price_per_m2_job, l.MONTHLY_PRICE_PER_M2_SQL),
    (l.rooms_price_profile_job, l.ROOMS_PRICE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_price_deciles_are_observed_values_near_exact_rank(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = l.price_per_m2_quantiles_approx_job(spark, base).toPandas()
    flats = spark.read.parquet(f"{base}/flats.parquet").toPandas()
    ads = spark.read.parquet(f"{base}/adverts.parquet").toPandas()
    m = ads.merge(flats, on="id")
    m = m[m.total_area > 0]
    m["ppm"] = m.last_price / m.total_area
    for city, grp in m.groupby("city_id"):
        vals = sorted(grp.ppm)
        n = len(vals)
        tol = max(1, int(0.01 * n))
        rows = got[got.city_id == city]
        assert len(rows) == 9
        for _, r in rows.iterrows():
            exact = math.ceil(r.p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
            assert ranks and min(abs(x - exact) for x in ranks) <= tol


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[5:6], ids=["bounds", "trim", "segments"])
def test_large_group_path_matches(spark, data_root, many_partitions, job, sql):
    base = f"{data_root}/odd"
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_price_per_m2_distributed_medians(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(l.monthly_price_per_m2_job(spark, base), duck(base), l.MONTHLY_PRICE_PER_M2_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rooms_price_profile_distributed_medians(spark, data_root, many_partitions, folder):
    base = f"{data_root}/{folder}"
    assert_same(l.rooms_price_profile_job(spark, base), duck(base), l.ROOMS_PRICE_PROFILE_SQL)

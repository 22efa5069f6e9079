import pytest

from tallyspark.plans import catalog as c
from tests.oracle import assert_same, duck

CASES = [
    (c.catalog_clean_job, c.CATALOG_CLEAN_SQL),
    (c.catalog_cleaning_audit_job, c.CATALOG_CLEANING_AUDIT_SQL),
    (c.catalog_duplicates_job, c.CATALOG_DUPLICATES_SQL),
    (c.catalog_numeric_coercion_job, c.CATALOG_NUMERIC_COERCION_SQL),
    (c.sales_group_mean_impute_job, c.SALES_GROUP_MEAN_IMPUTE_SQL),
    (c.regional_sales_by_genre_job, c.REGIONAL_SALES_BY_GENRE_SQL),
    (c.platform_sales_by_year_job, c.PLATFORM_SALES_BY_YEAR_SQL),
    (c.score_category_counts_job, c.SCORE_CATEGORY_COUNTS_SQL),
    (c.genre_score_summary_job, c.GENRE_SCORE_SUMMARY_SQL),
    (c.rating_sales_by_region_job, c.RATING_SALES_BY_REGION_SQL),
    (c.top_platforms_job, c.TOP_PLATFORMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_coercion_and_imputation_on_built_rows(spark):
    rows = [  # made-up catalogue rows for the test
        ("A", "P1", 2001.0, "Action", 1.0, "0.5", "tbd", 0.1, None, "tbd", None),
        ("A", "P1", 2001.0, "Action", 1.0, "0.5", "tbd", 0.1, None, "tbd", None),
        ("B", "P1", 2001.0, "ACTION", 1.0, "unknown", "1.5", 0.1, 85.0, "10", "E"),
        ("C", "P1", None, "action", 1.0, None, None, 0.1, 20.0, "1d", "T"),
        (None, "P1", 2001.0, "Action", 1.0, "9", "9", 0.1, None, None, None),
    ]
    schema = ("name string, platform string, year_of_release double, genre string, na_sales double, eu_sales string, "
              "jp_sales string, other_sales double, critic_score double, user_score string, rating string")
    out = {r.name: r for r in c.clean_catalog(spark.createDataFrame(rows, schema)).collect()}
    assert len(out) == 3
    assert out["B"].eu_sales == 0.5  # mean of the two repeated 0.5 rows
    assert out["A"].jp_sales == 1.5 and out["B"].genre == "action"
    assert out["C"].year_of_release == 0 and out["C"].eu_sales is None
    assert out["C"].user_score == -1.0 and out["A"].critic_score == -1.0 and out["A"].rating == "unknown"
    bands = {(r.score, r.band): r.titles for r in c.score_category_counts(c.clean_catalog(spark.createDataFrame(rows, schema))).collect()}
    assert bands[("user", "high")] == 1 and bands[("critic", "high")] == 1 and bands[("critic", "low")] == 1


def test_genre_score_summary_leaves_missing_scores_out(spark):
    schema = ("name string, platform string, year_of_release double, genre string, na_sales double, eu_sales string, "
              "jp_sales string, other_sales double, critic_score double, user_score string, rating string")
    rows = [
        ("A", "P1", 2001.0, "Action", 1.0, "0.5", "tbd", 0.5, None, "tbd", None),
        ("B", "P1", 2001.0, "ACTION", 2.0, "1.0", "1.0", None, 80.0, "6", "E"),
        ("B", "P1", 2001.0, "ACTION", 2.0, "1.0", "1.0", None, 80.0, "6", "E"),  # repeated row
        ("C", "P2", None, "Puzzle", 0.0, "unknown", "0", 0.0, 40.0, "8.5", "T"),
    ]
    got = {r.genre: r for r in c.genre_score_summary(c.clean_catalog(spark.createDataFrame(rows, schema))).collect()}
    assert set(got) == {"action", "puzzle"}
    action = got["action"]
    assert (action.titles, action.critic_scored, action.user_scored) == (2, 1, 1)
    assert action.mean_critic_score == 80.0 and action.mean_user_score == 6.0
    # A: 1.0 + 0.5 + jp imputed 1.0 + 0.5; B: 2.0 + 1.0 + 1.0 + 0
    assert abs(action.mean_sales - 3.5) < 1e-9
    puzzle = got["puzzle"]
    assert (puzzle.titles, puzzle.mean_critic_score, puzzle.mean_user_score, puzzle.mean_sales) == (1, 40.0, 8.5, 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_shares_of_each_region_sum_to_one(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/game_catalog.parquet")
    rows = c.rating_sales_by_region(c.clean_catalog(raw)).collect()
    assert rows
    for share in ("na_share", "eu_share", "jp_share", "other_share"):
        assert abs(sum(r[share] or 0.0 for r in rows) - 1.0) < 1e-9

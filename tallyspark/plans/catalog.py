"""Video-game catalogue cleaning and reports.

The raw ``game_catalog`` has text sales and scores ('unknown', 'tbd'), mixed
case genres, missing years and exact repeats. ``clean_catalog`` turns it into
an analysis table in a fixed order of steps; the reports read its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.expressions import coerce_number, is_decimal_text, label_ranges, ratio
from tallyspark.operators.cleaning import impute_group_mean, normalize_columns, repeat_count
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.ranking import top_k
from tallyspark.operators.summaries import share_within
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

CLEAN_COLUMNS = (
    "name", "platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales",
    "other_sales", "critic_score", "user_score", "rating",
)
TEXT_NUMBER_COLUMNS = ("eu_sales", "jp_sales", "user_score")
IMPUTE_COLUMNS = ("eu_sales", "jp_sales")
GROUP_KEYS = ("platform", "year_of_release")
# Critic score bands on a 0-100 scale: [0, 30) low, [30, 80) medium, [80, 100] high.
CRITIC_BANDS = ((0, 30, "low", False), (30, 80, "medium", False), (80, 100, "high", True))
# User score bands on a 0-10 scale, -1 standing for a missing score.
USER_BANDS = ((-1, 0, "no data", False), (0, 3, "low", False), (3, 8, "medium", False), (8, 10, "high", True))
SALES_YEARS = (2000, 2013)
REGIONS = ("na_sales", "eu_sales", "jp_sales", "other_sales")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _typed(raw: DataFrame) -> DataFrame:
    """snake_case headers, year NULL to 0 as an integer, text numbers coerced."""
    df = normalize_columns(raw)
    year = F.when(_missing("year_of_release"), F.lit(0)).otherwise(F.col("year_of_release")).cast("long")
    df = df.withColumn("year_of_release", year)
    for c in TEXT_NUMBER_COLUMNS:
        df = df.withColumn(c, coerce_number(c))
    return df


def _imputed(raw: DataFrame) -> DataFrame:
    """Typed rows with a name and genre, regional sales imputed by group mean."""
    df = _typed(raw).where(F.col("name").isNotNull() & F.col("genre").isNotNull())
    return impute_group_mean(df, IMPUTE_COLUMNS, GROUP_KEYS)


def _filled(df: DataFrame) -> DataFrame:
    for c in ("critic_score", "user_score"):
        df = df.withColumn(c, F.when(_missing(c), F.lit(-1.0)).otherwise(F.col(c).cast("double")))
    return df.withColumn("rating", F.coalesce(F.col("rating"), F.lit("unknown"))).withColumn("genre", F.lower("genre"))


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The cleaned catalogue: one row per distinct cleaned record.

    Repeated raw rows still count in the imputed means, since deduplication is
    the last step.
    """
    return _filled(_imputed(raw)).select(*CLEAN_COLUMNS).dropDuplicates()


def cleaning_audit(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Rows before and after cleaning, with what each step removed.

    One aggregate over the raw rows counts them and the rows with a name and
    genre; one more counts the cleaned rows. The two one-row results are
    joined, so the cleaning runs once rather than once per figure.
    """
    steps = _typed(raw).agg(
        F.count(F.lit(1)).alias("_before"),
        F.count_if(F.col("name").isNotNull() & F.col("genre").isNotNull()).alias("_kept"),
    )
    after_rows = (clean_catalog(raw) if cleaned is None else cleaned).agg(F.count(F.lit(1)).alias("_after"))
    before, kept_n, after = F.col("_before"), F.col("_kept"), F.col("_after")
    return join_null_safe(steps, after_rows, []).select(
        before.alias("rows_before"),
        after.alias("rows_after"),
        (before - after).alias("removed"),
        ratio(before - after, before).alias("removed_share"),
        (before - kept_n).alias("dropped_missing"),
        (kept_n - after).alias("dropped_repeats"),
    )


def build_catalog(raw: DataFrame, folder: str) -> DataFrame:
    """Publish the cleaned catalogue and the cleaning audit; return the catalogue."""
    cleaned = publish(clean_catalog(raw), f"{folder}/game_catalog")
    publish(cleaning_audit(raw, cleaned), f"{folder}/game_catalog_audit")
    return cleaned


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Exact repeats, repeats after folding genre case, and repeats per title key."""
    cols = [F.col(f"`{c}`") for c in raw.columns]
    folded = [F.lower(F.col(c)) if c == "genre" else F.col(f"`{c}`") for c in raw.columns]
    key = [F.lower("name"), F.col("platform"), F.col("year_of_release")]
    exact = repeat_count(raw, cols).select(F.col("repeats").alias("exact_repeats"))
    fold = repeat_count(raw, folded).select(F.col("repeats").alias("folded_repeats"))
    keyed = repeat_count(raw, key).select(F.col("repeats").alias("key_repeats"))
    return exact.select(
        "exact_repeats", fold.select("folded_repeats").scalar().alias("folded_repeats"),
        keyed.select("key_repeats").scalar().alias("key_repeats"),
    )


def numeric_coercion_report(raw: DataFrame, cols=TEXT_NUMBER_COLUMNS) -> DataFrame:
    """Per text column that should be numeric: nulls, unparseable, parsed, most common bad text."""
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_c")
    ).select("_c.column_name", "_c.v")
    per_value = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col("v").isNotNull() & ~is_decimal_text("v")
    return (
        per_value.groupBy("column_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("unparseable"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & ~bad, F.col("_n"))), F.lit(0)).cast("long").alias("parsed"),
            F.min(F.when(bad, F.struct((-F.col("_n")).alias("neg"), F.col("v").alias("v")))).alias("_top"),
        )
        .select("column_name", "nulls", "unparseable", "parsed", F.col("_top.v").alias("top_bad_value"))
    )


def group_mean_fill_report(raw: DataFrame, col: str = "eu_sales") -> DataFrame:
    """Per (platform, year) with missing values: how many, and the mean that fills them."""
    df = _typed(raw)
    return (
        df.groupBy(*GROUP_KEYS)
        .agg(F.count_if(F.col(col).isNull()).alias("missing"), F.avg(col).alias("fill_value"))
        .where(F.col("missing") > 0)
    )


def regional_sales_by_genre(clean: DataFrame, years=SALES_YEARS) -> DataFrame:
    """Titles and sales per region and genre over an inclusive year range."""
    rows = clean.where(F.col("year_of_release").between(years[0], years[1]))
    sums = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"), *[F.sum(c).alias(c) for c in REGIONS])
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in REGIONS[1:]), F.coalesce(F.col(REGIONS[0]), F.lit(0.0)))
    return sums.withColumn("total_sales", total)


def platform_sales_by_year(clean: DataFrame) -> DataFrame:
    """Per (platform, release year): titles, total sales and the year's share of the platform's sales.

    Titles with an unknown year (stored as 0 after cleaning) are left out; a
    title's sales are the sum of its regions, a missing region counting 0.
    """
    title_sales = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in REGIONS[1:]), F.coalesce(F.col(REGIONS[0]), F.lit(0.0)))
    per_year = (
        clean.where(F.col("year_of_release") > 0)
        .groupBy("platform", "year_of_release")
        .agg(F.count(F.lit(1)).alias("titles"), F.sum(title_sales).alias("total_sales"))
    )
    return share_within(per_year, "total_sales", ["platform"], "platform_share")


def genre_score_summary(clean: DataFrame) -> DataFrame:
    """Per genre of the cleaned catalogue: how well titles score and sell.

    Titles, titles with a critic score and with a user score, each score's
    mean over the titles that have it (the cleaned -1 marks a missing score
    and is left out), and the mean sales of a title over all regions, a
    missing region counting 0.
    """
    title_sales = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in REGIONS[1:]), F.coalesce(F.col(REGIONS[0]), F.lit(0.0)))
    critic = F.when(F.col("critic_score") >= 0, F.col("critic_score"))
    user = F.when(F.col("user_score") >= 0, F.col("user_score"))
    return clean.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(critic).alias("critic_scored"),
        F.avg(critic).alias("mean_critic_score"),
        F.count(user).alias("user_scored"),
        F.avg(user).alias("mean_user_score"),
        F.avg(title_sales).alias("mean_sales"),
    )


def rating_sales_by_region(clean: DataFrame) -> DataFrame:
    """Per age rating of the cleaned catalogue: titles, sales per region and the rating's share of each region.

    Shows which ratings sell where (a missing rating is 'unknown' after
    cleaning). Each region's share divides the rating's sales by the region's
    total over all ratings; the totals are one row, attached by a broadcast.
    """
    per_rating = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("titles"), *[F.sum(c).alias(c) for c in REGIONS])
    totals = clean.agg(*[F.sum(c).alias(f"_all_{c}") for c in REGIONS])
    joined = join_null_safe(per_rating, F.broadcast(totals), [])
    shares = [ratio(c, f"_all_{c}").alias(c.replace("_sales", "_share")) for c in REGIONS]
    return joined.select("rating", "titles", *REGIONS, *shares)


def score_category_counts(clean: DataFrame, years=None) -> DataFrame:
    """Titles per critic-score band and per user-score band."""
    rows = clean if years is None else clean.where(F.col("year_of_release").between(years[0], years[1]))
    critic = label_ranges("critic_score", CRITIC_BANDS, default="no data")
    user = label_ranges("user_score", USER_BANDS, default=None)
    stacked = rows.select(
        F.explode(F.array(F.struct(F.lit("critic").alias("score"), critic.alias("band")), F.struct(F.lit("user").alias("score"), user.alias("band")))).alias("_s")
    ).select("_s.score", "_s.band")
    return stacked.groupBy("score", "band").agg(F.count(F.lit(1)).alias("titles"))


def top_platforms(clean: DataFrame, k: int = 7, years=None) -> DataFrame:
    """Platforms with most titles, optionally within an inclusive year range."""
    rows = clean if years is None else clean.where(F.col("year_of_release").between(years[0], years[1]))
    counts = rows.groupBy("platform").agg(F.count(F.lit(1)).alias("titles"))
    return top_k(counts, [F.col("titles").desc(), F.col("platform").asc()], k).select("rank", "platform", "titles")


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_catalog")


def catalog_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return build_catalog(_raw(spark, base), tables_folder(spark))


def catalog_cleaning_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaning_audit(_raw(spark, base))


def catalog_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_report(_raw(spark, base))


def catalog_numeric_coercion_job(spark: SparkSession, base: str) -> DataFrame:
    return numeric_coercion_report(_raw(spark, base))


def sales_group_mean_impute_job(spark: SparkSession, base: str) -> DataFrame:
    return group_mean_fill_report(_raw(spark, base))


def regional_sales_by_genre_job(spark: SparkSession, base: str) -> DataFrame:
    return regional_sales_by_genre(clean_catalog(_raw(spark, base)))


def platform_sales_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return platform_sales_by_year(clean_catalog(_raw(spark, base)))


def genre_score_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return genre_score_summary(clean_catalog(_raw(spark, base)))


def rating_sales_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_sales_by_region(clean_catalog(_raw(spark, base)))


def score_category_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return score_category_counts(clean_catalog(_raw(spark, base)))


def top_platforms_job(spark: SparkSession, base: str) -> DataFrame:
    return top_platforms(clean_catalog(_raw(spark, base)))


# ---------------------------------------------------------------- reference SQL

_NUM = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _coerce_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN CAST({c} AS DOUBLE) END"


_CLEAN_CTES = f"""t AS (SELECT name, platform, CAST(coalesce(year_of_release, 0) AS BIGINT) AS year_of_release, genre,
             na_sales, {_coerce_sql('eu_sales')} AS eu_sales, {_coerce_sql('jp_sales')} AS jp_sales, other_sales,
             critic_score, {_coerce_sql('user_score')} AS user_score, rating
      FROM game_catalog),
k AS (SELECT * FROM t WHERE name IS NOT NULL AND genre IS NOT NULL),
i AS (SELECT name, platform, year_of_release, genre, na_sales,
             coalesce(eu_sales, avg(eu_sales) OVER (PARTITION BY platform, year_of_release)) AS eu_sales,
             coalesce(jp_sales, avg(jp_sales) OVER (PARTITION BY platform, year_of_release)) AS jp_sales,
             other_sales, coalesce(critic_score, -1.0) AS critic_score, coalesce(user_score, -1.0) AS user_score,
             coalesce(rating, 'unknown') AS rating, lower(genre) AS lgenre FROM k),
c AS (SELECT DISTINCT name, platform, year_of_release, lgenre AS genre, na_sales, eu_sales, jp_sales, other_sales,
             critic_score, user_score, rating FROM i)"""

CATALOG_CLEAN_SQL = f"""
WITH {_CLEAN_CTES}
SELECT * FROM c
"""

CATALOG_CLEANING_AUDIT_SQL = f"""
WITH {_CLEAN_CTES}
SELECT (SELECT count(*) FROM game_catalog) AS rows_before, (SELECT count(*) FROM c) AS rows_after,
       (SELECT count(*) FROM game_catalog) - (SELECT count(*) FROM c) AS removed,
       ((SELECT count(*) FROM game_catalog) - (SELECT count(*) FROM c)) / (SELECT count(*) FROM game_catalog) AS removed_share,
       (SELECT count(*) FROM game_catalog) - (SELECT count(*) FROM k) AS dropped_missing,
       (SELECT count(*) FROM k) - (SELECT count(*) FROM c) AS dropped_repeats
"""

_ALL = "name, platform, year_of_release, genre, na_sales, eu_sales, jp_sales, other_sales, critic_score, user_score, rating"
CATALOG_DUPLICATES_SQL = f"""
SELECT (SELECT count(*) FROM game_catalog) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM game_catalog)) AS exact_repeats,
       (SELECT count(*) FROM game_catalog)
         - (SELECT count(*) FROM (SELECT DISTINCT {_ALL.replace('genre', 'lower(genre)')} FROM game_catalog)) AS folded_repeats,
       (SELECT count(*) FROM game_catalog)
         - (SELECT count(*) FROM (SELECT DISTINCT lower(name), platform, year_of_release FROM game_catalog)) AS key_repeats
"""

CATALOG_NUMERIC_COERCION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE NOT regexp_full_match({c}, '{_NUM}')) AS unparseable,
       count(*) FILTER (WHERE regexp_full_match({c}, '{_NUM}')) AS parsed,
       (SELECT {c} FROM game_catalog WHERE NOT regexp_full_match({c}, '{_NUM}')
        GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_bad_value
FROM game_catalog"""
    for c in TEXT_NUMBER_COLUMNS
)

SALES_GROUP_MEAN_IMPUTE_SQL = f"""
WITH t AS (SELECT platform, CAST(coalesce(year_of_release, 0) AS BIGINT) AS year_of_release,
                  {_coerce_sql('eu_sales')} AS eu_sales FROM game_catalog)
SELECT platform, year_of_release, count(*) FILTER (WHERE eu_sales IS NULL) AS missing, avg(eu_sales) AS fill_value
FROM t GROUP BY platform, year_of_release HAVING count(*) FILTER (WHERE eu_sales IS NULL) > 0
"""

PLATFORM_SALES_BY_YEAR_SQL = f"""
WITH {_CLEAN_CTES},
y AS (SELECT platform, year_of_release, count(*) AS titles,
             sum(coalesce(na_sales, 0) + coalesce(eu_sales, 0) + coalesce(jp_sales, 0) + coalesce(other_sales, 0))
               AS total_sales
      FROM c WHERE year_of_release > 0 GROUP BY platform, year_of_release)
SELECT platform, year_of_release, titles, total_sales,
       total_sales / sum(total_sales) OVER (PARTITION BY platform) AS platform_share
FROM y
"""

REGIONAL_SALES_BY_GENRE_SQL = f"""
WITH {_CLEAN_CTES}
SELECT genre, count(*) AS titles, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales,
       sum(other_sales) AS other_sales,
       coalesce(sum(na_sales), 0) + coalesce(sum(eu_sales), 0) + coalesce(sum(jp_sales), 0)
         + coalesce(sum(other_sales), 0) AS total_sales
FROM c WHERE year_of_release BETWEEN 2000 AND 2013 GROUP BY genre
"""

SCORE_CATEGORY_COUNTS_SQL = f"""
WITH {_CLEAN_CTES},
s AS (SELECT 'critic' AS score,
             CASE WHEN critic_score >= 0 AND critic_score < 30 THEN 'low'
                  WHEN critic_score >= 30 AND critic_score < 80 THEN 'medium'
                  WHEN critic_score >= 80 AND critic_score <= 100 THEN 'high' ELSE 'no data' END AS band FROM c
      UNION ALL
      SELECT 'user',
             CASE WHEN user_score >= -1 AND user_score < 0 THEN 'no data'
                  WHEN user_score >= 0 AND user_score < 3 THEN 'low'
                  WHEN user_score >= 3 AND user_score < 8 THEN 'medium'
                  WHEN user_score >= 8 AND user_score <= 10 THEN 'high' END FROM c)
SELECT score, band, count(*) AS titles FROM s GROUP BY score, band
"""

TOP_PLATFORMS_SQL = f"""
WITH {_CLEAN_CTES}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, platform) AS INTEGER) AS rank, platform, count(*) AS titles
FROM c GROUP BY platform ORDER BY count(*) DESC, platform LIMIT 7
"""

GENRE_SCORE_SUMMARY_SQL = f"""
WITH {_CLEAN_CTES}
SELECT genre, count(*) AS titles,
       count(*) FILTER (WHERE critic_score >= 0) AS critic_scored,
       avg(critic_score) FILTER (WHERE critic_score >= 0) AS mean_critic_score,
       count(*) FILTER (WHERE user_score >= 0) AS user_scored,
       avg(user_score) FILTER (WHERE user_score >= 0) AS mean_user_score,
       avg(coalesce(na_sales, 0) + coalesce(eu_sales, 0) + coalesce(jp_sales, 0) + coalesce(other_sales, 0))
         AS mean_sales
FROM c GROUP BY genre
"""

RATING_SALES_BY_REGION_SQL = f"""
WITH {_CLEAN_CTES},
r AS (SELECT rating, count(*) AS titles, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales,
             sum(jp_sales) AS jp_sales, sum(other_sales) AS other_sales FROM c GROUP BY rating),
totals AS (SELECT sum(na_sales) AS na, sum(eu_sales) AS eu, sum(jp_sales) AS jp, sum(other_sales) AS ot FROM c)
SELECT rating, titles, na_sales, eu_sales, jp_sales, other_sales,
       na_sales / nullif(totals.na, 0) AS na_share, eu_sales / nullif(totals.eu, 0) AS eu_share,
       jp_sales / nullif(totals.jp, 0) AS jp_share, other_sales / nullif(totals.ot, 0) AS other_share
FROM r, totals
"""


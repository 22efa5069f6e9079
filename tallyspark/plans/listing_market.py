"""The market of listings over time: how long adverts stay, and how many are open each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.ranking import ensure_checkpoint_dir
from tallyspark.plans.listings import LISTING_OUTLIER_TRIM_SQL, MAIN_CITY, TOWN_TYPE, trim_flats
from tallyspark.sources.tables import read_table


def removal_date() -> Column:
    """The day on which an advert was removed; NULL while it is open."""
    return F.date_add("first_day_exposition", F.floor("days_exposition").cast("int"))


def listing_survival(flats: DataFrame, adverts: DataFrame, main_city: str = MAIN_CITY, town_type: str = TOWN_TYPE) -> DataFrame:
    """Per region and day since publication: adverts still watched, removed, and the share still listed (Kaplan-Meier).

    An open advert counts until the last day of the data and then leaves without being
    removed. Adverts come down to one row per region and length before anything is added up.
    """
    ensure_checkpoint_dir(flats)
    last_day = adverts.select(F.max(F.greatest("first_day_exposition", removal_date()))).scalar()
    town = trim_flats(flats).where(F.col("type_id") == town_type).select("id", F.when(F.col("city_id") == main_city, "main").otherwise("other").alias("region"))
    closed = F.col("days_exposition").isNotNull()
    watched = F.when(closed, F.floor("days_exposition")).otherwise(F.datediff(last_day, "first_day_exposition")).cast("int")
    lengths = (
        town.join(adverts, "id")
        .groupBy("region", watched.alias("day"))
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if(closed).alias("removed"))
        .checkpoint(eager=True)
    )
    later = Window.partitionBy("region").orderBy(F.desc("day"))
    so_far = Window.partitionBy("region").orderBy("day")
    return (
        lengths.withColumn("at_risk", F.sum("_all").over(later))
        .where(F.col("removed") > 0)
        .withColumn("still_listed", F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far))
        .select("region", "day", "at_risk", "removed", "still_listed")
    )


def monthly_listing_stock(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Per locality and month: adverts open at its start and end, published and removed.

    Months without events have rows. Adverts come down to one row per locality and
    month before the stock is added up, so the main city is as cheap as others.
    """
    ensure_checkpoint_dir(flats)
    events = F.inline(
        F.array(
            F.struct(F.trunc("first_day_exposition", "month").alias("month"), F.lit(1).alias("published"), F.lit(0).alias("removed")),
            F.struct(F.trunc(removal_date(), "month").alias("month"), F.lit(0).alias("published"), F.lit(1).alias("removed")),
        )
    )
    counts = (
        adverts.join(flats.select("id", "city_id"), "id")
        .select("city_id", events)
        .where(F.col("month").isNotNull())
        .groupBy("city_id", "month")
        .agg(F.sum("published").alias("published"), F.sum("removed").alias("removed"))
        .checkpoint(eager=True)
    )
    last = counts.select(F.max("month")).scalar()
    months = counts.groupBy("city_id").agg(F.min("month").alias("first")).select("city_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    until = Window.partitionBy("city_id").orderBy("month")
    change = F.col("published") - F.col("removed")
    return (
        months.join(counts, ["city_id", "month"], "left")
        .fillna(0)
        .withColumn("closing", F.sum(change).over(until))
        .select("city_id", "month", (F.col("closing") - change).alias("opening"), "published", "removed", "closing")
    )


# ---------------------------------------------------------------- jobs


def listing_survival_job(spark: SparkSession, base: str) -> DataFrame:
    return listing_survival(read_table(spark, base, "flats"), read_table(spark, base, "adverts"))


def monthly_listing_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_listing_stock(read_table(spark, base, "flats"), read_table(spark, base, "adverts"))


# ---------------------------------------------------------------- reference SQL

LISTING_SURVIVAL_SQL = f"""
WITH kept AS ({LISTING_OUTLIER_TRIM_SQL}), last AS (
  SELECT max(greatest(first_day_exposition, coalesce(first_day_exposition + CAST(floor(days_exposition) AS INT), first_day_exposition))) AS day FROM adverts
), ad AS (
  SELECT CASE WHEN city_id = 'U6YB' THEN 'main' ELSE 'other' END AS region, days_exposition IS NOT NULL AS closed,
    coalesce(CAST(floor(days_exposition) AS INT), date_diff('day', first_day_exposition, (SELECT day FROM last))) AS lasted
  FROM kept JOIN adverts USING (id) WHERE type_id = '17KL'
), step AS (
  SELECT region, lasted AS day, count(*) AS removed, (SELECT count(*) FROM ad b WHERE b.region = a.region AND b.lasted >= a.lasted) AS at_risk FROM ad a WHERE closed GROUP BY ALL
)
SELECT region, CAST(day AS INT) AS day, at_risk, removed, product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY day) AS still_listed FROM step
"""

MONTHLY_LISTING_STOCK_SQL = """
WITH ad AS (
  SELECT city_id, first_day_exposition AS opened, first_day_exposition + CAST(floor(days_exposition) AS INT) AS closed FROM adverts JOIN flats USING (id)
), month AS (
  SELECT city_id, unnest(generate_series(date_trunc('month', min(least(opened, coalesce(closed, opened)))), (SELECT date_trunc('month', max(greatest(opened, coalesce(closed, opened)))) FROM ad), INTERVAL 1 MONTH)) AS month
  FROM ad GROUP BY city_id
)
SELECT m.city_id, CAST(month AS DATE) AS month,
  count(*) FILTER (opened < month) - count(*) FILTER (closed < month) AS opening,
  count(*) FILTER (date_trunc('month', opened) = month) AS published, count(*) FILTER (date_trunc('month', closed) = month) AS removed,
  count(*) FILTER (opened < month + INTERVAL 1 MONTH) - count(*) FILTER (closed < month + INTERVAL 1 MONTH) AS closing
FROM month m JOIN ad ON ad.city_id IS NOT DISTINCT FROM m.city_id GROUP BY ALL
"""

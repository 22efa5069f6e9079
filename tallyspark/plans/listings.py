"""Real-estate listings: tail trimming, time on market, seasonality, localities.

``flats`` holds one row per flat and ``adverts`` one row per advert of a flat
(same ``id``). Tail bounds are exact discrete quantiles over all flats, taken
in one distributed sort of the unpivoted measures, and applied as a one-row
frame joined on a constant (a broadcast of one row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import add_days, ratio, round_half_up
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import exact_quantiles, quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir, top_k
from tallyspark.operators.relational import attach_group_size
from tallyspark.plans.sqlcheck import half_up
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

MAIN_CITY = "U6YB"
TOWN_TYPE = "17KL"
SEASON_YEARS = (2015, 2018)
# Time-on-market segments: (label, first day, last day); the last is open-ended.
DURATION_SEGMENTS = (("1-30", 1, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181+", 181, None))
FLAT_COLUMNS = ("id", "city_id", "type_id", "total_area", "rooms", "balcony", "ceiling_height", "floor", "is_apartment")
PRICE_DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


# ---------------------------------------------------------------- trimming


def trim_bounds(flats: DataFrame) -> DataFrame:
    """One row: discrete p99 of area, rooms, balconies and ceiling, and ceiling p01."""
    measures = ("total_area", "rooms", "balcony", "ceiling_height")
    long = flats.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    q = exact_quantiles(long, "v", [0.01, 0.99], ["measure"], method="discrete")

    def pick(measure: str, p_index: int) -> Column:
        return F.max(F.when((F.col("measure") == measure) & (F.col("q_index") == p_index), F.col("value")))

    return q.agg(
        pick("total_area", 1).alias("area_p99"),
        pick("rooms", 1).cast("int").alias("rooms_p99"),
        pick("balcony", 1).cast("int").alias("balcony_p99"),
        pick("ceiling_height", 1).alias("ceiling_p99"),
        pick("ceiling_height", 0).alias("ceiling_p01"),
    )


def _with_bounds(flats: DataFrame, bounds: DataFrame) -> DataFrame:
    return join_null_safe(flats, F.broadcast(bounds), [])


def kept_condition(keep_null: bool = True) -> Column:
    """Trim rule over a frame that carries the bound columns; ties at a bound drop."""
    area = F.col("total_area") < F.col("area_p99")
    rooms = F.col("rooms") < F.col("rooms_p99")
    balcony = F.col("balcony") < F.col("balcony_p99")
    ceiling = (F.col("ceiling_height") < F.col("ceiling_p99")) & (F.col("ceiling_height") > F.col("ceiling_p01"))
    if keep_null:
        rooms = F.col("rooms").isNull() | rooms
        balcony = F.col("balcony").isNull() | balcony
        ceiling = F.col("ceiling_height").isNull() | ceiling
    return F.coalesce(area & rooms & balcony & ceiling, F.lit(False))


def trim_flats(flats: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Flats inside the tail bounds; missing rooms, balconies or ceilings pass."""
    bounds = trim_bounds(flats) if bounds is None else bounds
    return _with_bounds(flats, bounds).where(kept_condition(True)).select(*flats.columns)


def trim_flats_strict(flats: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Ids of flats strictly inside every bound, all measures present."""
    bounds = trim_bounds(flats) if bounds is None else bounds
    return _with_bounds(flats, bounds).where(kept_condition(False)).select("id")


def trim_audit(flats: DataFrame) -> DataFrame:
    """Per settlement type: flats before and after trimming, removed and share."""
    flagged = _with_bounds(flats, trim_bounds(flats)).withColumn("_kept", kept_condition(True))
    return (
        flagged.groupBy("type_id")
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_kept").alias("rows_after"))
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
        .withColumn("removed_share", ratio("removed", "rows_before"))
    )


def build_trimmed_flats(flats: DataFrame, folder: str) -> DataFrame:
    """Publish the trimmed flats and the bounds used; return the flats."""
    bounds = publish(trim_bounds(flats), f"{folder}/flats_trimmed_bounds")
    return publish(trim_flats(flats, bounds), f"{folder}/flats_trimmed")


# ---------------------------------------------------------------- enriched adverts


def enriched_listings(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Each advert with its flat, price per m2, close date, status and trim flag."""
    flagged = _with_bounds(flats, trim_bounds(flats)).withColumn("kept", kept_condition(True))
    joined = adverts.join(flagged.select(*FLAT_COLUMNS, "kept"), "id")
    return joined.select(
        *FLAT_COLUMNS,
        "first_day_exposition",
        "days_exposition",
        "last_price",
        ratio("last_price", "total_area").alias("price_per_m2"),
        F.col("days_exposition").isNotNull().alias("closed"),
        add_days("first_day_exposition", "days_exposition").alias("close_date"),
        "kept",
    )


def orphan_adverts(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Adverts whose flat is missing (kept aside, not analysed)."""
    return adverts.join(flats.select("id"), "id", "left_anti")


def build_enriched_listings(flats: DataFrame, adverts: DataFrame, folder: str) -> DataFrame:
    """Publish the enriched adverts by year of publication, and those whose flat is missing; return the former."""
    publish(orphan_adverts(flats, adverts), f"{folder}/listings_enriched_quarantine")
    by_year = enriched_listings(flats, adverts).withColumn("publication_year", F.year("first_day_exposition"))
    return publish(by_year, f"{folder}/listings_enriched", ["publication_year"]).drop("publication_year")


def _closed_town_ads(flats: DataFrame, adverts: DataFrame, town_type: str) -> DataFrame:
    kept = trim_flats(flats).where(F.col("type_id") == town_type)
    return kept.join(adverts, "id").where(F.col("days_exposition").isNotNull())


def _discrete_medians(df: DataFrame, by: list[str], cols: tuple[str, ...]) -> DataFrame:
    """Discrete medians of several columns per group, in one distributed sort."""
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_m"),
    ).select(*by, "_m.measure", "_m.v")
    q = exact_quantiles(long, "v", [0.5], [*by, "measure"], method="discrete")
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("value"))).cast("int").alias(f"median_{c}") for c in cols]
    )


def duration_segments(
    flats: DataFrame, adverts: DataFrame, main_city: str = MAIN_CITY, town_type: str = TOWN_TYPE
) -> DataFrame:
    """Closed town ads by region (main city or other) and time-on-market segment."""
    d = F.col("days_exposition")
    seg = None
    for label, lo, hi in DURATION_SEGMENTS:
        cond = (d >= lo) & (d <= hi) if hi is not None else (d >= lo)
        seg = F.when(cond, F.lit(label)) if seg is None else seg.when(cond, F.lit(label))
    ensure_checkpoint_dir(flats)
    # the trimmed ads feed both the statistics and the medians: checkpointed once
    ads = (
        _closed_town_ads(flats, adverts, town_type)
        .select(
            F.when(F.col("city_id") == main_city, F.lit("main")).otherwise(F.lit("other")).alias("region"),
            seg.alias("segment"),
            "last_price", "total_area", "is_apartment", "rooms", "balcony", "floor",
        )
        .checkpoint(eager=True)
    )
    all_ads = adverts.select(F.count(F.lit(1))).scalar()
    stats = ads.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("ads"),
        F.avg(ratio("last_price", "total_area")).alias("_ppm"),
        F.avg("total_area").alias("_area"),
        F.avg("is_apartment").alias("_apt"),
    )
    med = _discrete_medians(ads, ["region", "segment"], ("rooms", "balcony", "floor"))
    out = join_null_safe(stats, med, ["region", "segment"], "left")
    return out.select(
        "region",
        "segment",
        "ads",
        round_half_up(F.col("ads") / all_ads, 4).alias("ad_share"),
        round_half_up("_ppm", 2).alias("mean_price_per_m2"),
        round_half_up("_area", 2).alias("mean_area"),
        "median_rooms",
        "median_balcony",
        "median_floor",
        round_half_up("_apt", 4).alias("apartment_share"),
    )


def seasonality(flats: DataFrame, adverts: DataFrame, town_type: str = TOWN_TYPE, years=SEASON_YEARS) -> DataFrame:
    """Months ranked by closed town ads published and removed (years inclusive)."""
    ensure_checkpoint_dir(flats)
    # read once for the months of publication and of removal
    ads = (
        _closed_town_ads(flats, adverts, town_type)
        .select(
            "first_day_exposition",
            add_days("first_day_exposition", "days_exposition").alias("_removed"),
            ratio("last_price", "total_area").alias("_ppm"),
            "total_area",
        )
        .checkpoint(eager=True)
    )

    def side(date_col: str, suffix: str) -> DataFrame:
        return (
            ads.where(F.year(date_col).between(years[0], years[1]))
            .groupBy(F.month(date_col).alias("month"))
            .agg(
                F.count(F.lit(1)).alias(suffix),
                F.avg("_ppm").alias(f"mean_price_per_m2_{suffix}"),
                F.avg("total_area").alias(f"mean_area_{suffix}"),
            )
        )

    both = side("first_day_exposition", "published").join(side("_removed", "removed"), "month")
    # at most twelve rows
    return both.select(
        F.col("month").cast("int").alias("month"),
        "published",
        "removed",
        F.rank().over(Window.orderBy(F.desc("published"))).cast("int").alias("rank_published"),
        F.rank().over(Window.orderBy(F.desc("removed"))).cast("int").alias("rank_removed"),
        "mean_price_per_m2_published",
        "mean_area_published",
        "mean_price_per_m2_removed",
        "mean_area_removed",
    )


def price_gap(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Each advert's price per square metre against the exact median of its peers.

    Peers are the adverts of trimmed flats with the same locality, rooms and year
    of publication, itself included; unknown rooms form their own groups. Medians come from
    the distributed sort, and each group then is one row that is joined back,
    so the main city's adverts stay spread over all tasks.
    """
    ensure_checkpoint_dir(flats)
    year = F.year("first_day_exposition")
    ads = (
        trim_flats(flats)
        .where(F.col("total_area") > 0)
        .join(adverts, "id")
        .select("id", F.struct("city_id", "rooms", year.alias("year")).alias("group"), ratio("last_price", "total_area").alias("price_per_m2"))
        .checkpoint(eager=True)
    )
    medians = quantile_columns(ads, "price_per_m2", {"peer_median": 0.5}, ["group"], method="discrete")
    gap = 100 * ratio(F.col("price_per_m2") - F.col("peer_median"), "peer_median")
    return join_null_safe(attach_group_size(ads, "group", "peers"), medians, ["group"], "left").select(
        "id", "group.*", "price_per_m2", "peers", "peer_median", gap.alias("gap_pct")
    )


def locality_ranking(flats: DataFrame, adverts: DataFrame, main_city: str = MAIN_CITY, k: int = 15) -> DataFrame:
    """The k localities outside the main city with most ads, with sale rate and medians."""
    ensure_checkpoint_dir(flats)
    # the trimmed ads feed both the statistics and the medians: checkpointed once
    ads = (
        trim_flats(flats)
        .where(F.col("city_id") != main_city)
        .join(adverts, "id")
        .select("city_id", "days_exposition", "last_price", "total_area", "rooms", "balcony", "floor")
        .checkpoint(eager=True)
    )
    closed = F.col("days_exposition").isNotNull()
    stats = ads.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(closed).alias("closed_ads"),
        F.avg(ratio("last_price", "total_area")).alias("_ppm"),
        F.avg("total_area").alias("_area"),
        F.avg("days_exposition").alias("_days"),
    )
    best = top_k(stats, [F.col("ads").desc(), F.col("city_id").asc()], k)
    chosen = ads.join(F.broadcast(best.select("city_id")), "city_id", "left_semi")
    med = _discrete_medians(chosen, ["city_id"], ("rooms", "balcony", "floor"))
    out = best.join(med, "city_id", "left")
    return out.select(
        "city_id",
        "ads",
        "closed_ads",
        round_half_up(ratio("closed_ads", "ads"), 4).alias("closed_share"),
        round_half_up("_ppm", 2).alias("mean_price_per_m2"),
        round_half_up("_area", 2).alias("mean_area"),
        round_half_up("_days", 2).alias("mean_days"),
        "median_rooms",
        "median_balcony",
        "median_floor",
    )


def price_per_m2_deciles_approx(flats: DataFrame, adverts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of price per m2 per locality (observed values).

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not
    grow with a locality's size; its rank error is at most n / accuracy.
    """
    priced = adverts.join(flats.select("id", "city_id", "total_area"), "id").where(F.col("total_area") > 0)
    ppm = ratio("last_price", "total_area")
    per_city = priced.groupBy("city_id").agg(F.percentile_approx(ppm, list(PRICE_DECILES), accuracy).alias("_q"))
    return per_city.select(
        "city_id", F.posexplode("_q").alias("_i", "value")
    ).select("city_id", F.element_at(F.array(*[F.lit(p) for p in PRICE_DECILES]), F.col("_i") + 1).alias("p"), "value")


def monthly_price_per_m2(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Per (locality, month of publication): priced adverts, exact median and mean price per m2.

    Flats are trimmed as for the other listing reports. The median is the
    interpolated one (SQL percentile_cont).
    """
    ensure_checkpoint_dir(flats)
    priced = (
        trim_flats(flats)
        .where(F.col("total_area") > 0)
        .select("id", "city_id", "total_area")
        .join(adverts.select("id", "first_day_exposition", "last_price"), "id")
        .select(
            "city_id",
            F.trunc("first_day_exposition", "month").alias("month"),
            ratio("last_price", "total_area").alias("price_per_m2"),
        )
        .checkpoint(eager=True)
    )
    keys = ["city_id", "month"]
    stats = priced.groupBy(*keys).agg(
        F.count("price_per_m2").alias("adverts"), F.avg("price_per_m2").alias("mean_price_per_m2")
    )
    medians = quantile_columns(priced, "price_per_m2", {"median_price_per_m2": 0.5}, keys)
    return join_null_safe(stats, medians, keys, "left").select(
        *keys, "adverts", "median_price_per_m2", "mean_price_per_m2"
    )


def rooms_price_profile(flats: DataFrame, adverts: DataFrame) -> DataFrame:
    """Per (settlement type, number of rooms): how price and selling differ by flat size.

    Trimmed flats with an advert give the adverts, the share already sold
    (a known exposition length), the exact median and the mean price per m2,
    the mean area and the mean days on the market. A missing room count is
    its own group. Medians come from the distributed sort, which splits a very
    large group (the main city's one-room flats, say) over several tasks.
    """
    ensure_checkpoint_dir(flats)
    ads = (
        trim_flats(flats)
        .where(F.col("total_area") > 0)
        .select("id", "type_id", "rooms", "total_area")
        .join(adverts.select("id", "days_exposition", "last_price"), "id")
        .select("type_id", "rooms", "total_area", "days_exposition", ratio("last_price", "total_area").alias("price_per_m2"))
        .checkpoint(eager=True)
    )
    keys = ["type_id", "rooms"]
    stats = ads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("adverts"),
        F.count("days_exposition").alias("_closed"),
        F.avg("price_per_m2").alias("mean_price_per_m2"),
        F.avg("total_area").alias("mean_area"),
        F.avg("days_exposition").alias("mean_days_exposition"),
    )
    medians = quantile_columns(ads, "price_per_m2", {"median_price_per_m2": 0.5}, keys)
    return join_null_safe(stats, medians, keys, "left").select(
        *keys,
        "adverts",
        round_half_up(ratio("_closed", "adverts"), 4).alias("closed_share"),
        "median_price_per_m2",
        "mean_price_per_m2",
        "mean_area",
        "mean_days_exposition",
    )


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "flats"), read_table(spark, base, "adverts")


def listing_trim_bounds_job(spark: SparkSession, base: str) -> DataFrame:
    return trim_bounds(read_table(spark, base, "flats"))


def listing_outlier_trim_job(spark: SparkSession, base: str) -> DataFrame:
    return build_trimmed_flats(read_table(spark, base, "flats"), tables_folder(spark))


def listing_outlier_trim_strict_job(spark: SparkSession, base: str) -> DataFrame:
    return trim_flats_strict(read_table(spark, base, "flats"))


def listing_trim_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return trim_audit(read_table(spark, base, "flats"))


def listing_enriched_build_job(spark: SparkSession, base: str) -> DataFrame:
    return build_enriched_listings(read_table(spark, base, "flats"), read_table(spark, base, "adverts"), tables_folder(spark))


def listing_duration_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return duration_segments(*_tables(spark, base))


def listing_seasonality_job(spark: SparkSession, base: str) -> DataFrame:
    return seasonality(*_tables(spark, base))


def price_gap_job(spark: SparkSession, base: str) -> DataFrame:
    return price_gap(read_table(spark, base, "flats"), read_table(spark, base, "adverts"))


def locality_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    return locality_ranking(*_tables(spark, base))


def price_per_m2_quantiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return price_per_m2_deciles_approx(*_tables(spark, base))


def rooms_price_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return rooms_price_profile(*_tables(spark, base))


def monthly_price_per_m2_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_price_per_m2(*_tables(spark, base))


def flat_quantiles(flats: DataFrame, column: str, probs: dict[str, float]) -> DataFrame:
    """Interpolated quantiles of one flat measure (for ad-hoc audits)."""
    return quantile_columns(flats, column, probs)


# ---------------------------------------------------------------- reference SQL

_BOUNDS_CTE = """b AS (SELECT quantile_disc(total_area, 0.99) AS area_p99, quantile_disc(rooms, 0.99) AS rooms_p99,
                 quantile_disc(balcony, 0.99) AS balcony_p99, quantile_disc(ceiling_height, 0.99) AS ceiling_p99,
                 quantile_disc(ceiling_height, 0.01) AS ceiling_p01 FROM flats)"""

_KEEP = """coalesce(total_area < area_p99 AND (rooms IS NULL OR rooms < rooms_p99)
              AND (balcony IS NULL OR balcony < balcony_p99)
              AND (ceiling_height IS NULL OR (ceiling_height < ceiling_p99 AND ceiling_height > ceiling_p01)), false)"""

_TRIMMED_CTE = f"""{_BOUNDS_CTE},
t AS (SELECT f.* FROM flats f, b WHERE {_KEEP})"""

MONTHLY_PRICE_PER_M2_SQL = f"""
WITH {_TRIMMED_CTE},
x AS (SELECT t.city_id, CAST(date_trunc('month', a.first_day_exposition) AS DATE) AS month,
             a.last_price / t.total_area AS ppm
      FROM t JOIN adverts a ON a.id = t.id WHERE t.total_area > 0)
SELECT city_id, month, count(ppm) AS adverts, quantile_cont(ppm, 0.5) AS median_price_per_m2,
       avg(ppm) AS mean_price_per_m2
FROM x GROUP BY city_id, month
"""

ROOMS_PRICE_PROFILE_SQL = f"""
WITH {_TRIMMED_CTE},
x AS (SELECT t.type_id, t.rooms, t.total_area, a.days_exposition, a.last_price / t.total_area AS ppm
      FROM t JOIN adverts a ON a.id = t.id WHERE t.total_area > 0)
SELECT type_id, rooms, count(*) AS adverts,
       {half_up("count(days_exposition) / count(*)", 4)} AS closed_share,
       quantile_cont(ppm, 0.5) AS median_price_per_m2, avg(ppm) AS mean_price_per_m2,
       avg(total_area) AS mean_area, avg(days_exposition) AS mean_days_exposition
FROM x GROUP BY type_id, rooms
"""

LISTING_TRIM_BOUNDS_SQL = f"""
WITH {_BOUNDS_CTE}
SELECT CAST(area_p99 AS DOUBLE) AS area_p99, CAST(rooms_p99 AS INTEGER) AS rooms_p99,
       CAST(balcony_p99 AS INTEGER) AS balcony_p99, ceiling_p99, ceiling_p01 FROM b
"""

LISTING_OUTLIER_TRIM_SQL = f"""
WITH {_TRIMMED_CTE}
SELECT * FROM t
"""

LISTING_OUTLIER_TRIM_STRICT_SQL = f"""
WITH {_BOUNDS_CTE}
SELECT id FROM flats, b
WHERE total_area < area_p99 AND rooms < rooms_p99 AND balcony < balcony_p99
  AND ceiling_height < ceiling_p99 AND ceiling_height > ceiling_p01
"""

LISTING_PRICE_GAP_SQL = f"""
WITH {_TRIMMED_CTE}, ad AS (
  SELECT t.id, t.city_id, t.rooms, year(a.first_day_exposition) AS year, a.last_price / t.total_area AS price_per_m2 FROM t JOIN adverts a ON a.id = t.id WHERE t.total_area > 0
), peer AS (
  SELECT city_id, rooms, year, count(*) AS peers, quantile_disc(price_per_m2, 0.5) AS peer_median FROM ad GROUP BY ALL
)
SELECT ad.*, peers, peer_median, 100 * (price_per_m2 - peer_median) / nullif(peer_median, 0) AS gap_pct
FROM ad JOIN peer p ON p.city_id IS NOT DISTINCT FROM ad.city_id AND p.rooms IS NOT DISTINCT FROM ad.rooms AND p.year IS NOT DISTINCT FROM ad.year
"""

LISTING_TRIM_AUDIT_SQL = f"""
WITH {_BOUNDS_CTE},
k AS (SELECT f.type_id, {_KEEP} AS kept FROM flats f, b)
SELECT type_id, count(*) AS rows_before, count(*) FILTER (WHERE kept) AS rows_after,
       count(*) - count(*) FILTER (WHERE kept) AS removed,
       (count(*) - count(*) FILTER (WHERE kept)) / count(*) AS removed_share
FROM k GROUP BY type_id
"""

LISTING_ENRICHED_BUILD_SQL = f"""
WITH {_BOUNDS_CTE}
SELECT f.id, f.city_id, f.type_id, f.total_area, f.rooms, f.balcony, f.ceiling_height, f.floor, f.is_apartment,
       a.first_day_exposition, a.days_exposition, a.last_price,
       CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS price_per_m2,
       a.days_exposition IS NOT NULL AS closed,
       CAST(a.first_day_exposition + to_days(CAST(floor(a.days_exposition) AS INTEGER)) AS DATE) AS close_date,
       {_KEEP} AS kept
FROM adverts a JOIN flats f ON f.id = a.id, b
"""

LISTING_DURATION_SEGMENTS_SQL = f"""
WITH {_TRIMMED_CTE},
c AS (SELECT t.*, a.last_price, a.days_exposition,
             CASE WHEN t.city_id = 'U6YB' THEN 'main' ELSE 'other' END AS region,
             CASE WHEN days_exposition BETWEEN 1 AND 30 THEN '1-30'
                  WHEN days_exposition BETWEEN 31 AND 90 THEN '31-90'
                  WHEN days_exposition BETWEEN 91 AND 180 THEN '91-180'
                  WHEN days_exposition >= 181 THEN '181+' END AS segment
      FROM t JOIN adverts a ON a.id = t.id
      WHERE t.type_id = '17KL' AND a.days_exposition IS NOT NULL)
SELECT region, segment, count(*) AS ads,
       {half_up("count(*) / (SELECT count(*) FROM adverts)", 4)} AS ad_share,
       {half_up("avg(last_price / total_area)", 2)} AS mean_price_per_m2,
       {half_up("avg(total_area)", 2)} AS mean_area,
       CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS median_rooms,
       CAST(quantile_disc(balcony, 0.5) AS INTEGER) AS median_balcony,
       CAST(quantile_disc(floor, 0.5) AS INTEGER) AS median_floor,
       {half_up("avg(is_apartment)", 4)} AS apartment_share
FROM c GROUP BY region, segment
"""

LISTING_SEASONALITY_SQL = f"""
WITH {_TRIMMED_CTE},
c AS (SELECT t.*, a.first_day_exposition, a.last_price,
             CAST(a.first_day_exposition + to_days(CAST(floor(a.days_exposition) AS INTEGER)) AS DATE) AS removed_on
      FROM t JOIN adverts a ON a.id = t.id WHERE t.type_id = '17KL' AND a.days_exposition IS NOT NULL),
p AS (SELECT month(first_day_exposition) AS month, count(*) AS published,
             avg(last_price / total_area) AS mean_price_per_m2_published, avg(total_area) AS mean_area_published
      FROM c WHERE year(first_day_exposition) BETWEEN 2015 AND 2018 GROUP BY 1),
r AS (SELECT month(removed_on) AS month, count(*) AS removed,
             avg(last_price / total_area) AS mean_price_per_m2_removed, avg(total_area) AS mean_area_removed
      FROM c WHERE year(removed_on) BETWEEN 2015 AND 2018 GROUP BY 1)
SELECT CAST(p.month AS INTEGER) AS month, published, removed,
       CAST(rank() OVER (ORDER BY published DESC) AS INTEGER) AS rank_published,
       CAST(rank() OVER (ORDER BY removed DESC) AS INTEGER) AS rank_removed,
       mean_price_per_m2_published, mean_area_published, mean_price_per_m2_removed, mean_area_removed
FROM p JOIN r ON r.month = p.month
"""

LOCALITY_RANKING_SQL = f"""
WITH {_TRIMMED_CTE},
c AS (SELECT t.*, a.last_price, a.days_exposition FROM t JOIN adverts a ON a.id = t.id WHERE t.city_id <> 'U6YB')
SELECT city_id, count(*) AS ads, count(days_exposition) AS closed_ads,
       {half_up("count(days_exposition) / count(*)", 4)} AS closed_share,
       {half_up("avg(last_price / total_area)", 2)} AS mean_price_per_m2,
       {half_up("avg(total_area)", 2)} AS mean_area,
       {half_up("avg(days_exposition)", 2)} AS mean_days,
       CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS median_rooms,
       CAST(quantile_disc(balcony, 0.5) AS INTEGER) AS median_balcony,
       CAST(quantile_disc(floor, 0.5) AS INTEGER) AS median_floor
FROM c GROUP BY city_id ORDER BY ads DESC, city_id LIMIT 15
"""

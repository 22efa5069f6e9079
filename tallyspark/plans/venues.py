"""Catering venues: preparation, distributions, chains, prices and box statistics.

``venues`` has one row per venue (some listed again under a new id with the
name in another case); ``venue_prices`` has prices for about half of them.
``prepare_venues`` builds the analysis table every report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.expressions import contains_all, price_midpoint, ratio
from tallyspark.operators.association import phik_matrix, rank_associations
from tallyspark.operators.cleaning import dedupe_keep_first, narrow_numeric
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir, top_k
from tallyspark.operators.relational import crosstab_shares
from tallyspark.operators.summaries import box_stats, describe, share_within
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import STORED_ORDER, read_table, with_stored_order

FOCUS_DISTRICT = "Соборный округ"
# Both words mark a venue open around the clock: "daily" and "24 hours".
ALL_DAY_WORDS = ("ежедневно", "круглосуточно")
# Prefixes of the price text: the average bill and the price of a cappuccino.
BILL_PREFIX = "Средний счёт:"
COFFEE_PREFIX = "Цена чашки капучино:"
PREPARED_COLUMNS = (
    "id", "name", "address", "district", "category", "hours", "rating", "chain", "seats",
    "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", "is_24_7",
)
PROFILE_MEASURES = ("seats", "rating")


def _prepared_with_order(venues: DataFrame, prices: DataFrame) -> DataFrame:
    ordered = with_stored_order(venues)
    joined = ordered.join(prices, "id", "left")
    lowered = joined.withColumn("name", F.lower("name")).withColumn("address", F.lower("address"))
    firsts = dedupe_keep_first(lowered, ["name", "address"], STORED_ORDER)
    return firsts.withColumn("is_24_7", contains_all("hours", ALL_DAY_WORDS))


def prepare_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Venues with prices attached, names and addresses lower-cased, repeats removed.

    Of venues with equal lower-cased (name, address) only the first in stored
    order stays; ``is_24_7`` flags schedules open daily around the clock.
    """
    return _prepared_with_order(venues, prices).select(*PREPARED_COLUMNS)


def build_venues(venues: DataFrame, prices: DataFrame, folder: str) -> DataFrame:
    """Publish the prepared table and how many repeated venues were removed; return the table."""
    prepared = publish(prepare_venues(venues, prices), f"{folder}/venues_prepared")
    kept = prepared.select(F.count(F.lit(1))).scalar()
    report = venues.agg(F.count(F.lit(1)).alias("venues")).select("venues", (F.col("venues") - kept).alias("repeats_removed"))
    publish(report, f"{folder}/venues_prepared_report")
    return prepared


def venue_distribution(prepared: DataFrame, focus: str = FOCUS_DISTRICT) -> DataFrame:
    """Counts and shares by category, by district, and by category within the focus district.

    Venues are counted once per (category, district); those counts (at most
    categories x districts rows) are checkpointed, and the three breakdowns
    and their totals are summed from them, so the venues are prepared and
    read a single time.
    """
    ensure_checkpoint_dir(prepared)
    cells = prepared.groupBy("category", "district").agg(F.count(F.lit(1)).alias("venues")).checkpoint(eager=True)

    def breakdown(df: DataFrame, label: str, col: str) -> DataFrame:
        counts = df.groupBy(F.col(col).alias("value")).agg(F.sum("venues").alias("venues"))
        return share_within(counts.withColumn("breakdown", F.lit(label)), "venues", ["breakdown"])

    parts = [
        breakdown(cells, "category", "category"),
        breakdown(cells, "district", "district"),
        breakdown(cells.where(F.col("district") == focus), "focus_category", "category"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("breakdown", "value", "venues", "share")


def chain_share(prepared: DataFrame) -> DataFrame:
    """Chain and independent venues per category and overall ('all')."""
    aggs = [
        F.count(F.lit(1)).alias("venues"),
        F.count_if(F.col("chain") == 1).alias("chain_venues"),
        F.count_if(F.col("chain") == 0).alias("independent_venues"),
    ]
    per_cat = prepared.groupBy("category").agg(*aggs)
    overall = prepared.agg(*aggs).select(F.lit("all").alias("category"), "*")
    return per_cat.unionByName(overall).withColumn("chain_share", ratio("chain_venues", "venues"))


def category_chain_shares(prepared: DataFrame) -> DataFrame:
    """Shares of independent and chain venues per category in wide form; NULL where a category has none."""
    shares = crosstab_shares(prepared.where(F.col("chain").isNotNull()), "category", "chain", [0, 1])
    return shares.withColumnsRenamed({"0": "independent_share", "1": "chain_share"})


def category_profile(prepared: DataFrame, measures=PROFILE_MEASURES) -> DataFrame:
    """Distribution of seats and rating per category (n, mean, std, quartiles)."""
    stacked = prepared.select(
        "category",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("_m"),
    ).select("_m.measure", "category", "_m.v")
    return describe(stacked, "v", ["measure", "category"])


def _chains_with_order(venues: DataFrame, prices: DataFrame) -> DataFrame:
    prepared = _prepared_with_order(venues, prices).where(F.col("chain") == 1)
    return prepared.groupBy("name").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.avg("rating").alias("mean_rating"),
        F.min_by("category", STORED_ORDER).alias("category"),
    )


def top_chains(venues: DataFrame, prices: DataFrame, k: int = 15) -> DataFrame:
    """The k chains (by lower-cased name) with most outlets, their rating and first category."""
    best = top_k(_chains_with_order(venues, prices), [F.col("outlets").desc(), F.col("name").asc()], k)
    return best.select("rank", "name", "outlets", "mean_rating", "category")


def top_chain_categories(venues: DataFrame, prices: DataFrame, k: int = 15) -> DataFrame:
    return top_chains(venues, prices, k).groupBy("category").agg(F.count(F.lit(1)).alias("chains"))


def district_prices(prepared: DataFrame) -> DataFrame:
    """Median average bill and mean cappuccino price per district."""
    stats = prepared.groupBy("district").agg(
        F.count("middle_avg_bill").alias("priced"), F.avg("middle_coffee_cup").alias("mean_coffee")
    )
    med = quantile_columns(prepared, "middle_avg_bill", {"median_bill": 0.5}, ["district"])
    return stats.join(med, "district", "left").select("district", "priced", "median_bill", "mean_coffee")


def district_rating_profile(prepared: DataFrame) -> DataFrame:
    """Per district: venues, chain share, mean and exact median rating, share open around the clock."""
    n = F.count(F.lit(1))
    stats = prepared.groupBy("district").agg(
        n.alias("venues"),
        (F.count_if(F.col("chain") == 1) / n).alias("chain_share"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if("is_24_7") / n).alias("share_24_7"),
    )
    med = quantile_columns(prepared, "rating", {"median_rating": 0.5}, ["district"])
    return join_null_safe(stats, med, ["district"], "left").select(
        "district", "venues", "chain_share", "mean_rating", "median_rating", "share_24_7"
    )


def chain_rating_by_category(prepared: DataFrame) -> DataFrame:
    """Per category: chain and independent venues side by side.

    Venues, chain venues, independent venues, the mean rating and mean seats
    of each kind, and the rating gap (chain minus independent). A venue with
    an unknown chain flag counts only in the total. One aggregation with
    conditional means, combined map-side.
    """
    is_chain, is_independent = F.col("chain") == 1, F.col("chain") == 0
    stats = prepared.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.count_if(is_chain).alias("chain_venues"),
        F.count_if(is_independent).alias("independent_venues"),
        F.avg(F.when(is_chain, F.col("rating"))).alias("chain_mean_rating"),
        F.avg(F.when(is_independent, F.col("rating"))).alias("independent_mean_rating"),
        F.avg(F.when(is_chain, F.col("seats"))).alias("chain_mean_seats"),
        F.avg(F.when(is_independent, F.col("seats"))).alias("independent_mean_seats"),
    )
    return stats.withColumn("rating_gap", F.col("chain_mean_rating") - F.col("independent_mean_rating"))


def focus_vs_rest_bill(prepared: DataFrame, focus: str = FOCUS_DISTRICT) -> DataFrame:
    """Median bill in the focus district against all other districts together."""
    flagged = prepared.withColumn("in_focus", F.coalesce(F.col("district") == focus, F.lit(False)))
    stats = flagged.groupBy("in_focus").agg(F.count("middle_avg_bill").alias("priced"))
    med = quantile_columns(flagged, "middle_avg_bill", {"median_bill": 0.5}, ["in_focus"])
    return stats.join(med, "in_focus", "left").select("in_focus", "priced", "median_bill")


def top_schedules(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent opening-hours strings."""
    counts = prepared.where(F.col("hours").isNotNull()).groupBy("hours").agg(F.count(F.lit(1)).alias("venues"))
    return top_k(counts, [F.col("venues").desc(), F.col("hours").asc()], k).select("rank", "hours", "venues")


def bill_midpoint_parse(prices: DataFrame) -> DataFrame:
    """Bill and cappuccino estimates from the price text, checked against the stored ones."""
    bill = price_midpoint("avg_bill", BILL_PREFIX)
    coffee = price_midpoint("avg_bill", COFFEE_PREFIX)
    return prices.select(
        "id",
        bill.alias("bill_estimate"),
        coffee.alias("coffee_estimate"),
        (bill.eqNullSafe(F.col("middle_avg_bill")) & coffee.eqNullSafe(F.col("middle_coffee_cup"))).alias("matches"),
    )


def seats_box_stats(prepared: DataFrame) -> DataFrame:
    return box_stats(prepared, "seats", ["category"])


def numeric_narrowing(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Smallest lossless numeric type of each numeric venue and price column."""
    return narrow_numeric(venues, ["rating", "chain", "seats"]).unionByName(
        narrow_numeric(prices, ["middle_avg_bill", "middle_coffee_cup"])
    )


def price_band_by_district(prepared: DataFrame) -> DataFrame:
    """Price level mix within each district; a missing price is its own level."""
    counts = prepared.groupBy("district", "price").agg(F.count(F.lit(1)).alias("venues"))
    return share_within(counts, "venues", ["district"])


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "venues"), read_table(spark, base, "venue_prices")


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare_venues(*_tables(spark, base))


def venues_prepare_job(spark: SparkSession, base: str) -> DataFrame:
    return build_venues(*_tables(spark, base), tables_folder(spark))


def venue_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return venue_distribution(_prepared(spark, base))


def chain_share_job(spark: SparkSession, base: str) -> DataFrame:
    return chain_share(_prepared(spark, base))


def category_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return category_profile(_prepared(spark, base))


def top_chains_job(spark: SparkSession, base: str) -> DataFrame:
    return top_chains(*_tables(spark, base))


def top_chain_categories_job(spark: SparkSession, base: str) -> DataFrame:
    return top_chain_categories(*_tables(spark, base))


def district_prices_job(spark: SparkSession, base: str) -> DataFrame:
    return district_prices(_prepared(spark, base))


def district_rating_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return district_rating_profile(_prepared(spark, base))


def chain_rating_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return chain_rating_by_category(_prepared(spark, base))


def focus_vs_rest_bill_job(spark: SparkSession, base: str) -> DataFrame:
    return focus_vs_rest_bill(_prepared(spark, base))


def top_schedules_job(spark: SparkSession, base: str) -> DataFrame:
    return top_schedules(_prepared(spark, base))


def bill_midpoint_parse_job(spark: SparkSession, base: str) -> DataFrame:
    return bill_midpoint_parse(read_table(spark, base, "venue_prices"))


def seats_box_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return seats_box_stats(_prepared(spark, base))


def venue_numeric_narrowing_job(spark: SparkSession, base: str) -> DataFrame:
    return numeric_narrowing(*_tables(spark, base))


def category_chain_shares_job(spark: SparkSession, base: str) -> DataFrame:
    return category_chain_shares(_prepared(spark, base))


def price_band_by_district_job(spark: SparkSession, base: str) -> DataFrame:
    return price_band_by_district(_prepared(spark, base))


# ---------------------------------------------------------------- reference SQL

_PREPARED_CTE = """o AS (SELECT *, row_number() OVER () AS stored_pos FROM venues),
j AS (SELECT o.id, lower(o.name) AS name, lower(o.address) AS address, o.district, o.category, o.hours, o.rating,
             o.chain, o.seats, p.price, p.avg_bill, p.middle_avg_bill, p.middle_coffee_cup,
             coalesce(contains(lower(o.hours), 'ежедневно') AND contains(lower(o.hours), 'круглосуточно'), false)
               AS is_24_7, o.stored_pos
      FROM o LEFT JOIN venue_prices p ON p.id = o.id),
v AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY stored_pos) = 1)"""

VENUES_PREPARE_SQL = f"""
WITH {_PREPARED_CTE}
SELECT * EXCLUDE (stored_pos) FROM v
"""

VENUE_DISTRIBUTION_SQL = f"""
WITH {_PREPARED_CTE}
SELECT 'category' AS breakdown, category AS value, count(*) AS venues, count(*) / (SELECT count(*) FROM v) AS share
FROM v GROUP BY category
UNION ALL
SELECT 'district', district, count(*), count(*) / (SELECT count(*) FROM v) FROM v GROUP BY district
UNION ALL
SELECT 'focus_category', category, count(*),
       count(*) / (SELECT count(*) FROM v WHERE district = 'Соборный округ')
FROM v WHERE district = 'Соборный округ' GROUP BY category
"""

CHAIN_SHARE_SQL = f"""
WITH {_PREPARED_CTE},
c AS (SELECT category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chain_venues,
             count(*) FILTER (WHERE chain = 0) AS independent_venues FROM v GROUP BY category
      UNION ALL
      SELECT 'all', count(*), count(*) FILTER (WHERE chain = 1), count(*) FILTER (WHERE chain = 0) FROM v)
SELECT *, chain_venues / venues AS chain_share FROM c
"""

CATEGORY_PROFILE_SQL = f"""
WITH {_PREPARED_CTE},
m AS (SELECT 'seats' AS measure, category, seats AS x FROM v UNION ALL SELECT 'rating', category, rating FROM v)
SELECT measure, category, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM m GROUP BY measure, category
"""

TOP_CHAINS_SQL = f"""
WITH {_PREPARED_CTE},
c AS (SELECT name, count(*) AS outlets, avg(rating) AS mean_rating, arg_min(category, stored_pos) AS category
      FROM v WHERE chain = 1 GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY outlets DESC, name) AS INTEGER) AS rank, name, outlets, mean_rating, category
FROM c ORDER BY outlets DESC, name LIMIT 15
"""

TOP_CHAIN_CATEGORIES_SQL = f"""
WITH {_PREPARED_CTE},
c AS (SELECT name, count(*) AS outlets, arg_min(category, stored_pos) AS category
      FROM v WHERE chain = 1 GROUP BY name ORDER BY outlets DESC, name LIMIT 15)
SELECT category, count(*) AS chains FROM c GROUP BY category
"""

DISTRICT_PRICES_SQL = f"""
WITH {_PREPARED_CTE}
SELECT district, count(middle_avg_bill) AS priced, quantile_cont(middle_avg_bill, 0.5) AS median_bill,
       avg(middle_coffee_cup) AS mean_coffee
FROM v GROUP BY district
"""

DISTRICT_RATING_PROFILE_SQL = f"""
WITH {_PREPARED_CTE}
SELECT district, count(*) AS venues, count(*) FILTER (WHERE chain = 1) / count(*) AS chain_share,
       avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       count(*) FILTER (WHERE is_24_7) / count(*) AS share_24_7
FROM v GROUP BY district
"""

CHAIN_RATING_BY_CATEGORY_SQL = f"""
WITH {_PREPARED_CTE}
SELECT category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) AS chain_venues,
       count(*) FILTER (WHERE chain = 0) AS independent_venues,
       avg(rating) FILTER (WHERE chain = 1) AS chain_mean_rating,
       avg(rating) FILTER (WHERE chain = 0) AS independent_mean_rating,
       avg(seats) FILTER (WHERE chain = 1) AS chain_mean_seats,
       avg(seats) FILTER (WHERE chain = 0) AS independent_mean_seats,
       avg(rating) FILTER (WHERE chain = 1) - avg(rating) FILTER (WHERE chain = 0) AS rating_gap
FROM v GROUP BY category
"""

FOCUS_VS_REST_BILL_SQL = f"""
WITH {_PREPARED_CTE}
SELECT coalesce(district = 'Соборный округ', false) AS in_focus, count(middle_avg_bill) AS priced,
       quantile_cont(middle_avg_bill, 0.5) AS median_bill
FROM v GROUP BY 1
"""

TOP_SCHEDULES_SQL = f"""
WITH {_PREPARED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hours) AS INTEGER) AS rank, hours, count(*) AS venues
FROM v WHERE hours IS NOT NULL GROUP BY hours ORDER BY count(*) DESC, hours LIMIT 10
"""

_MID = """CASE WHEN starts_with(avg_bill, '{prefix}') THEN
  CASE WHEN regexp_matches(substr(avg_bill, {start}), '^\\s*[0-9]+\\s*[–-]\\s*[0-9]+\\s*₽\\s*$')
       THEN (CAST(regexp_extract(substr(avg_bill, {start}), '([0-9]+)\\s*[–-]\\s*([0-9]+)', 1) AS DOUBLE)
             + CAST(regexp_extract(substr(avg_bill, {start}), '([0-9]+)\\s*[–-]\\s*([0-9]+)', 2) AS DOUBLE)) / 2
       WHEN regexp_matches(substr(avg_bill, {start}), '^\\s*[0-9]+\\s*₽\\s*$')
       THEN CAST(regexp_extract(substr(avg_bill, {start}), '([0-9]+)', 1) AS DOUBLE) END END"""

BILL_MIDPOINT_PARSE_SQL = f"""
WITH e AS (SELECT id, middle_avg_bill, middle_coffee_cup,
                  {_MID.format(prefix=BILL_PREFIX, start=len(BILL_PREFIX) + 1)} AS bill_estimate,
                  {_MID.format(prefix=COFFEE_PREFIX, start=len(COFFEE_PREFIX) + 1)} AS coffee_estimate
           FROM venue_prices)
SELECT id, bill_estimate, coffee_estimate,
       (bill_estimate IS NOT DISTINCT FROM middle_avg_bill) AND (coffee_estimate IS NOT DISTINCT FROM middle_coffee_cup)
         AS matches
FROM e
"""

SEATS_BOX_STATS_SQL = f"""
WITH {_PREPARED_CTE},
q AS (SELECT category, quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.5) AS median,
             quantile_cont(seats, 0.75) AS q3 FROM v WHERE seats IS NOT NULL GROUP BY category),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.category, q1, median, q3, lower_fence, upper_fence,
       min(seats) FILTER (WHERE seats BETWEEN lower_fence AND upper_fence) AS whisker_low,
       max(seats) FILTER (WHERE seats BETWEEN lower_fence AND upper_fence) AS whisker_high,
       count(*) FILTER (WHERE seats < lower_fence OR seats > upper_fence) AS outliers
FROM f JOIN v ON v.category = f.category AND v.seats IS NOT NULL
GROUP BY f.category, q1, median, q3, lower_fence, upper_fence
"""

CATEGORY_CHAIN_SHARES_SQL = f"""
WITH {_PREPARED_CTE}
SELECT category, nullif(avg(1 - chain), 0) AS independent_share, nullif(avg(chain), 0) AS chain_share FROM v WHERE chain IS NOT NULL GROUP BY category
"""

PRICE_BAND_BY_DISTRICT_SQL = f"""
WITH {_PREPARED_CTE}
SELECT district, price, count(*) AS venues,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share
FROM v GROUP BY district, price
"""


# ---------------------------------------------------------------- association

# Venue attributes compared by phi-K: categorical ones and numeric ones (binned).
PHIK_CATEGORICAL = ("category", "district", "chain", "price", "is_24_7")
PHIK_INTERVAL = ("seats", "rating")


def venue_phik_matrix(prepared: DataFrame) -> DataFrame:
    return phik_matrix(prepared, PHIK_CATEGORICAL, PHIK_INTERVAL)


def rating_association_rank(prepared: DataFrame) -> DataFrame:
    return rank_associations(prepared, "rating", PHIK_CATEGORICAL, PHIK_INTERVAL)


def venue_phik_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return venue_phik_matrix(_prepared(spark, base))


def rating_association_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_association_rank(_prepared(spark, base))


def _narrow_sql(table: str, col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT '{col}' AS column_name, min({x}) AS min, max({x}) AS max,
       coalesce(bool_and({x} = floor({x})), true) AS integral,
       CASE WHEN coalesce(bool_and({x} = floor({x})), true) THEN
              CASE WHEN min({x}) IS NULL OR (min({x}) >= -128 AND max({x}) <= 127) THEN 'tinyint'
                   WHEN min({x}) >= -32768 AND max({x}) <= 32767 THEN 'smallint'
                   WHEN min({x}) >= -2147483648 AND max({x}) <= 2147483647 THEN 'int' ELSE 'bigint' END
            WHEN coalesce(bool_and(CAST(CAST({x} AS FLOAT) AS DOUBLE) = {x}), true) THEN 'float'
            ELSE 'double' END AS narrow_type
FROM {table}"""


VENUE_NUMERIC_NARROWING_SQL = "\nUNION ALL\n".join(
    _narrow_sql(t, c)
    for t, c in (
        ("venues", "rating"),
        ("venues", "chain"),
        ("venues", "seats"),
        ("venue_prices", "middle_avg_bill"),
        ("venue_prices", "middle_coffee_cup"),
    )
)

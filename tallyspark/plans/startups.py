"""Startup funding: splitting the wide export, key checks, funding and deal statistics.

``company_rounds`` is one wide export joining companies to their funding
rounds (a company with k rounds fills k rows, one with none fills one row with
an empty round part). ``split_companies`` and ``split_rounds`` recover the two
entity tables; the funding reports read the company table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.expressions import coerce_date
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.profiling import key_check
from tallyspark.operators.quantiles import quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir, top_k
from tallyspark.operators.sets import join_key_fitness, overlap_counts
from tallyspark.operators.summaries import describe
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

COMPANY_COLUMNS = (
    "company_id", "name", "category_code", "status", "founded_at", "closed_at", "domain", "network_username",
    "country_code", "investment_rounds", "funding_rounds", "funding_total", "milestones",
)
ROUND_COLUMNS = (
    "funding_round_id", "funded_company_id", "funded_at", "funding_round_type", "raised_amount",
    "pre_money_valuation", "participants", "is_first_round", "is_last_round",
)
COMPANY_DATES = ("founded_at", "closed_at")
COMPANY_COUNTS = ("investment_rounds", "funding_rounds", "milestones")
ROUND_COUNTS = ("participants", "is_first_round", "is_last_round")
MIN_ROUNDS_PER_YEAR = 50
MIN_DEALS = 5


# ---------------------------------------------------------------- entity split


def _company_part(export: DataFrame) -> DataFrame:
    part = export.select(*COMPANY_COLUMNS).dropna(how="all")
    for c in COMPANY_DATES:
        part = part.withColumn(c, coerce_date(c))
    for c in COMPANY_COUNTS:
        part = part.withColumn(c, F.col(c).cast("int"))
    return part


def _round_part(export: DataFrame) -> DataFrame:
    part = export.select(*ROUND_COLUMNS).dropna(how="all")
    part = part.withColumn("funded_at", coerce_date("funded_at"))
    for c in ROUND_COUNTS:
        part = part.withColumn(c, F.col(c).cast("int"))
    return part.withColumnRenamed("funded_company_id", "round_company_id")


def _one_per_key(part: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the one with most values known, the largest by column order among those."""
    others = [c for c in part.columns if c != key]
    known = sum((F.col(c).isNotNull().cast("int") for c in others), F.lit(0))
    best = part.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(known.alias("_known"), *others)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def split_companies(export: DataFrame) -> DataFrame:
    """The company table, one row per ``company_id``, with parsed dates.

    Rows without an id, and the other rows of an id that has differing ones,
    are left out here and named by ``entity_errors``.
    """
    return _one_per_key(_company_part(export), "company_id")


def split_rounds(export: DataFrame) -> DataFrame:
    """The funding-round table by the same rules, ``funded_company_id`` written as ``round_company_id``."""
    return _one_per_key(_round_part(export), "funding_round_id")


def entity_errors(export: DataFrame) -> DataFrame:
    """Ids with several differing rows, and rows without an id, per table.

    Columns ``table_name``, ``id`` (NULL for rows without one) and
    ``differing_rows``.
    """

    def errors(part: DataFrame, key: str, table: str) -> DataFrame:
        counts = part.distinct().groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("differing_rows"))
        return counts.where("id is null or differing_rows > 1").select(F.lit(table).alias("table_name"), "id", "differing_rows")

    return errors(_company_part(export), "company_id", "companies").unionByName(errors(_round_part(export), "funding_round_id", "funding_rounds"))


def round_date_quarantine(export: DataFrame) -> DataFrame:
    """Export rows whose funding date text is present but not a valid date."""
    return export.where(F.col("funded_at").isNotNull() & coerce_date("funded_at").isNull())


def entity_key_report(export: DataFrame) -> DataFrame:
    """Whether company_id and funding_round_id are unique and non-null in their tables."""
    return key_check(split_companies(export), "company_id", "companies").unionByName(
        key_check(split_rounds(export), "funding_round_id", "funding_rounds")
    )


def build_entity_split(export: DataFrame, folder: str) -> DataFrame:
    """Publish both entity tables, the rows with impossible dates, the key errors and the key report; return the companies."""
    companies = publish(split_companies(export), f"{folder}/companies")
    rounds = publish(split_rounds(export), f"{folder}/funding_rounds")
    publish(round_date_quarantine(export), f"{folder}/funding_rounds_quarantine")
    publish(entity_errors(export), f"{folder}/startup_key_errors")
    keys = key_check(companies, "company_id", "companies").unionByName(key_check(rounds, "funding_round_id", "funding_rounds"))
    publish(keys, f"{folder}/startup_keys")
    return companies


# ---------------------------------------------------------------- funding


def funded_companies(companies: DataFrame) -> DataFrame:
    """Companies that raised rounds, invested, or were acquired."""
    return companies.where(
        (F.col("funding_rounds") > 0) | (F.col("investment_rounds") > 0) | (F.col("status") == "acquired")
    )


def _once(reduced: DataFrame) -> DataFrame:
    """Compute one row per company or round a single time, for all figures of a report."""
    ensure_checkpoint_dir(reduced)
    return reduced.checkpoint(eager=True)


def funded_company_profile(export: DataFrame) -> DataFrame:
    """Count of funded companies and the distribution of their total funding."""
    funded = _once(funded_companies(split_companies(export)).select("funding_total"))
    total = funded.select(F.count(F.lit(1))).scalar()
    return describe(funded, "funding_total").select(total.alias("companies"), "*")


def funding_by_year(export: DataFrame, more_than: int = MIN_ROUNDS_PER_YEAR) -> DataFrame:
    """Median raised amount and round count per year, for years with enough rounds."""
    dated = split_rounds(export).select(F.year("funded_at").alias("year"), "raised_amount")
    rounds = _once(dated.where(F.col("year").isNotNull()))
    counts = rounds.groupBy("year").agg(F.count("raised_amount").alias("rounds"))
    med = quantile_columns(rounds, "raised_amount", {"median_raised": 0.5}, ["year"])
    return counts.where(F.col("rounds") > more_than).join(med, "year", "left").select(
        F.col("year").cast("int").alias("year"), "rounds", "median_raised"
    )


def funding_outliers_by_category(export: DataFrame, k: float = 1.5) -> DataFrame:
    """IQR fences of total funding per category, and companies beyond them."""
    known = F.col("funding_total").isNotNull() & F.col("category_code").isNotNull()
    funded = _once(funded_companies(split_companies(export)).where(known).select("category_code", "funding_total"))
    fences = quantile_columns(funded, "funding_total", {"q1": 0.25, "q3": 0.75}, ["category_code"])
    iqr = F.col("q3") - F.col("q1")
    fences = fences.withColumn("lower", F.col("q1") - F.lit(k) * iqr).withColumn("upper", F.col("q3") + F.lit(k) * iqr)
    counted = funded.join(fences, "category_code").groupBy("category_code").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("funding_total") > F.col("upper")).alias("above"),
        F.count_if(F.col("funding_total") < F.col("lower")).alias("below"),
    )
    return counted.join(fences, "category_code").select(
        "category_code", "companies", "q1", "q3", "lower", "upper", "above", "below"
    )


def _funded_deals(export: DataFrame, acquisitions: DataFrame) -> DataFrame:
    funded = funded_companies(split_companies(export))
    return funded.join(acquisitions, funded["company_id"] == acquisitions["acquired_company_id"]).drop(
        acquisitions["id"]
    )


def nominal_price_acquisitions(export: DataFrame, acquisitions: DataFrame, k: float = 1.5) -> DataFrame:
    """Funded companies sold for 0 or 1, with IQR and tail fences on their funding."""
    nominal = F.col("price_amount").isin(0.0, 1.0) & (F.col("funding_total") > 0)
    deals = _once(_funded_deals(export, acquisitions).where(nominal).select("funding_total"))
    q = quantile_columns(deals, "funding_total", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99})
    n = deals.select(F.count(F.lit(1))).scalar()
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        n.alias("deals"),
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("iqr_lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("iqr_upper"),
        F.lit(0.0).alias("tail_lower"),
        (F.col("p99") + F.lit(k) * (F.col("p99") - F.col("q1"))).alias("tail_upper"),
    )


def category_prices(export: DataFrame, acquisitions: DataFrame, min_deals: int = MIN_DEALS) -> DataFrame:
    """Per category with more than ``min_deals`` priced deals: median and std of price."""
    priced = (F.col("price_amount") > 0) & F.col("category_code").isNotNull()
    deals = _once(_funded_deals(export, acquisitions).where(priced).select("category_code", "price_amount"))
    stats = deals.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("deals"), F.stddev_samp("price_amount").alias("std_price")
    )
    med = quantile_columns(deals, "price_amount", {"median_price": 0.5}, ["category_code"])
    # one row per category, of which the reports also take quantiles
    return _once(stats.where(F.col("deals") > min_deals).join(med, "category_code", "left"))


def top_categories_by_price(export: DataFrame, acquisitions: DataFrame, k: int = 5) -> DataFrame:
    cats = category_prices(export, acquisitions)
    best = top_k(cats, [F.col("median_price").desc(), F.col("category_code").asc()], k)
    return best.select("rank", "category_code", "median_price", "std_price", "deals")


def top_categories_by_spread(export: DataFrame, acquisitions: DataFrame, k: int = 5, cut: float = 0.9) -> DataFrame:
    """Categories with the widest price spread, spreads above the p90 spread excluded."""
    cats = category_prices(export, acquisitions)
    limit = quantile_columns(cats, "std_price", {"_cut": cut}).select("_cut").scalar()
    kept = cats.where(F.col("std_price") <= limit)
    best = top_k(kept, [F.col("std_price").desc(), F.col("category_code").asc()], k)
    return best.select("rank", "category_code", "median_price", "std_price", "deals")


def funding_by_round_type(export: DataFrame) -> DataFrame:
    """Per round type: rounds, rounds with a known amount, total and median raised, first rounds.

    The median is exact (interpolated).
    """
    rounds = _once(split_rounds(export).select("funding_round_type", "raised_amount", "is_first_round"))
    keys = ["funding_round_type"]
    stats = rounds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count("raised_amount").alias("priced_rounds"),
        F.sum("raised_amount").alias("total_raised"),
        F.count_if(F.col("is_first_round") == 1).alias("first_rounds"),
    )
    med = quantile_columns(rounds, "raised_amount", {"median_raised": 0.5}, keys)
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "rounds", "priced_rounds", "total_raised", "median_raised", "first_rounds"
    )


def country_funding(export: DataFrame) -> DataFrame:
    """Per country of the funded companies: how much they raised and how they ended.

    Companies, total funding, the exact (interpolated) median funding and the
    shares acquired, closed and listed (ipo). Companies without a country
    form their own (NULL) group.
    """
    funded = _once(funded_companies(split_companies(export)).select("country_code", "status", "funding_total"))
    keys = ["country_code"]
    n = F.count(F.lit(1))
    stats = funded.groupBy(*keys).agg(
        n.alias("companies"),
        F.sum("funding_total").alias("total_funding"),
        *[(F.count_if(F.col("status") == s) / n).alias(f"{s}_share") for s in ("acquired", "closed", "ipo")],
    )
    med = quantile_columns(funded, "funding_total", {"median_funding": 0.5}, keys)
    return join_null_safe(stats, med, keys, "left").select(
        *keys, "companies", "total_funding", "median_funding", "acquired_share", "closed_share", "ipo_share"
    )


def acquisitions_by_year(acquisitions: DataFrame) -> DataFrame:
    """Per year of the deal: deals, deals with a price above zero, their total and exact median price.

    Deals without a date form their own (NULL) year.
    """
    deals = acquisitions.select(F.year("acquired_at").alias("year"), "price_amount")
    priced = F.col("price_amount") > 0
    stats = deals.groupBy("year").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(priced).alias("priced_deals"),
        F.sum(F.when(priced, F.col("price_amount"))).alias("total_price"),
    )
    med = quantile_columns(deals.where(priced), "price_amount", {"median_price": 0.5}, ["year"])
    return join_null_safe(stats, med, ["year"], "left").select(
        F.col("year").cast("int").alias("year"), "deals", "priced_deals", "total_price", "median_price"
    )


def rounds_by_status(export: DataFrame) -> DataFrame:
    """Funded companies and their mean number of funding rounds per status."""
    return (
        funded_companies(split_companies(export))
        .where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("companies"), F.avg("funding_rounds").alias("mean_rounds"))
    )


# ---------------------------------------------------------------- keys


def company_id_overlap(export: DataFrame) -> DataFrame:
    return overlap_counts(export, "company_id", export, "funded_company_id")


def acquisition_key_fitness(export: DataFrame, acquisitions: DataFrame) -> DataFrame:
    return join_key_fitness(acquisitions, "acquired_company_id", export, "company_id")


def rounds_per_company_distribution(export: DataFrame) -> DataFrame:
    """How many companies fill 1, 2, 3 ... rows of the export."""
    per_company = export.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows_per_company")
    )
    return per_company.groupBy("rows_per_company").agg(F.count(F.lit(1)).alias("companies"))


def acquirer_activity(acquisitions: DataFrame) -> DataFrame:
    """Per acquiring company: deals, targets, priced deals, spend and deal dates."""
    return acquisitions.groupBy("acquiring_company_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_distinct("acquired_company_id").alias("targets"),
        F.count_if(F.col("price_amount") > 1).alias("priced_deals"),
        F.sum("price_amount").alias("total_price"),
        F.min("acquired_at").alias("first_deal"),
        F.max("acquired_at").alias("last_deal"),
    )


def time_to_acquisition(export: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Per category of the acquired company: years from founding to the deal.

    Deals whose target has a known founding date and whose own date is known
    are matched to the company table. Deals dated on or after founding give
    the count, the exact (interpolated) median and the mean years; deals dated
    before founding are impossible and only counted. The company table is
    one row per company, so the join is a plain equi-join on the target id and
    a busy acquirer does not concentrate work on one key.
    """
    companies = split_companies(export).where(F.col("founded_at").isNotNull())
    dated = acquisitions.where(F.col("acquired_at").isNotNull()).select(
        F.col("acquired_company_id").alias("company_id"), "acquired_at"
    )
    years = F.datediff("acquired_at", "founded_at") / F.lit(365.25)
    matched = dated.join(companies.select("company_id", "category_code", "founded_at"), "company_id")
    deals = _once(matched.select("category_code", years.alias("years")))
    valid = F.col("years") >= 0
    stats = deals.groupBy("category_code").agg(
        F.count_if(valid).alias("deals"),
        F.avg(F.when(valid, F.col("years"))).alias("mean_years"),
        F.count_if(~valid).alias("dated_before_founding"),
    )
    med = quantile_columns(deals.where(valid), "years", {"median_years": 0.5}, ["category_code"])
    return join_null_safe(stats, med, ["category_code"], "left").select(
        "category_code", "deals", "median_years", "mean_years", "dated_before_founding"
    )


# ---------------------------------------------------------------- jobs


def _x(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "company_rounds")


def _a(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "acquisitions")


def startup_entity_split_job(spark: SparkSession, base: str) -> DataFrame:
    return build_entity_split(read_table(spark, base, "company_rounds"), tables_folder(spark))


def funded_company_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return funded_company_profile(_x(spark, base))


def funding_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return funding_by_year(_x(spark, base))


def funding_outliers_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return funding_outliers_by_category(_x(spark, base))


def nominal_price_acquisitions_job(spark: SparkSession, base: str) -> DataFrame:
    return nominal_price_acquisitions(_x(spark, base), _a(spark, base))


def top_categories_by_price_job(spark: SparkSession, base: str) -> DataFrame:
    return top_categories_by_price(_x(spark, base), _a(spark, base))


def top_categories_by_spread_job(spark: SparkSession, base: str) -> DataFrame:
    return top_categories_by_spread(_x(spark, base), _a(spark, base))


def funding_by_round_type_job(spark: SparkSession, base: str) -> DataFrame:
    return funding_by_round_type(_x(spark, base))


def country_funding_job(spark: SparkSession, base: str) -> DataFrame:
    return country_funding(_x(spark, base))


def acquisitions_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return acquisitions_by_year(_a(spark, base))


def rounds_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    return rounds_by_status(_x(spark, base))


def company_id_overlap_job(spark: SparkSession, base: str) -> DataFrame:
    return company_id_overlap(_x(spark, base))


def acquisition_key_fitness_job(spark: SparkSession, base: str) -> DataFrame:
    return acquisition_key_fitness(_x(spark, base), _a(spark, base))


def rounds_per_company_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return rounds_per_company_distribution(_x(spark, base))


def time_to_acquisition_job(spark: SparkSession, base: str) -> DataFrame:
    return time_to_acquisition(_x(spark, base), _a(spark, base))


def acquirer_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return acquirer_activity(_a(spark, base))


# ---------------------------------------------------------------- reference SQL


def _most_known(columns: tuple[str, ...]) -> str:
    """ORDER BY terms: rows with most known values first, then the largest by column order."""
    known = " + ".join(f"({c} IS NOT NULL)::INTEGER" for c in columns)
    return f"{known} DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in columns)


_COMPANY_CTE = f"""parts AS (SELECT DISTINCT company_id, name, category_code, status,
             try_strptime(founded_at, '%Y-%m-%d')::DATE AS founded_at,
             try_strptime(closed_at, '%Y-%m-%d')::DATE AS closed_at, domain, network_username, country_code,
             CAST(investment_rounds AS INTEGER) AS investment_rounds, CAST(funding_rounds AS INTEGER) AS funding_rounds,
             funding_total, CAST(milestones AS INTEGER) AS milestones
      FROM company_rounds
      WHERE NOT (company_id IS NULL AND name IS NULL AND category_code IS NULL AND status IS NULL
                 AND founded_at IS NULL AND closed_at IS NULL AND domain IS NULL AND network_username IS NULL
                 AND country_code IS NULL AND investment_rounds IS NULL AND funding_rounds IS NULL
                 AND funding_total IS NULL AND milestones IS NULL)),
c AS (SELECT * FROM parts WHERE company_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY {_most_known(COMPANY_COLUMNS[1:])}) = 1),
f AS (SELECT * FROM c WHERE funding_rounds > 0 OR investment_rounds > 0 OR status = 'acquired')"""

STARTUP_ENTITY_SPLIT_SQL = f"""
WITH {_COMPANY_CTE}
SELECT * FROM c
"""

FUNDED_COMPANY_PROFILE_SQL = f"""
WITH {_COMPANY_CTE}
SELECT count(*) AS companies, count(funding_total) AS n, avg(funding_total) AS mean, stddev_samp(funding_total) AS std,
       min(funding_total) AS min, quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.5) AS median,
       quantile_cont(funding_total, 0.75) AS q3, max(funding_total) AS max
FROM f
"""

FUNDING_BY_YEAR_SQL = f"""
WITH r AS (SELECT DISTINCT funding_round_id, funded_company_id, try_strptime(funded_at, '%Y-%m-%d')::DATE AS funded_at,
                  funding_round_type, raised_amount, pre_money_valuation, participants, is_first_round, is_last_round
           FROM company_rounds WHERE funding_round_id IS NOT NULL),
u AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY funding_round_id ORDER BY {_most_known(ROUND_COLUMNS[1:])}) = 1)
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(raised_amount) AS rounds,
       quantile_cont(raised_amount, 0.5) AS median_raised
FROM u WHERE funded_at IS NOT NULL GROUP BY 1 HAVING count(raised_amount) > 50
"""

FUNDING_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH {_COMPANY_CTE},
g AS (SELECT * FROM f WHERE funding_total IS NOT NULL AND category_code IS NOT NULL),
q AS (SELECT category_code, quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.75) AS q3
      FROM g GROUP BY category_code)
SELECT q.category_code, count(*) AS companies, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE funding_total > q3 + 1.5 * (q3 - q1)) AS above,
       count(*) FILTER (WHERE funding_total < q1 - 1.5 * (q3 - q1)) AS below
FROM g JOIN q ON q.category_code = g.category_code GROUP BY q.category_code, q1, q3
"""

NOMINAL_PRICE_ACQUISITIONS_SQL = f"""
WITH {_COMPANY_CTE},
d AS (SELECT f.funding_total FROM f JOIN acquisitions a ON a.acquired_company_id = f.company_id
      WHERE a.price_amount IN (0, 1) AND f.funding_total > 0),
q AS (SELECT count(*) AS deals, quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.5) AS median,
             quantile_cont(funding_total, 0.75) AS q3, quantile_cont(funding_total, 0.99) AS p99 FROM d)
SELECT deals, q1, median, q3, q1 - 1.5 * (q3 - q1) AS iqr_lower, q3 + 1.5 * (q3 - q1) AS iqr_upper,
       CAST(0 AS DOUBLE) AS tail_lower, p99 + 1.5 * (p99 - q1) AS tail_upper
FROM q
"""

_CATEGORY_PRICES_CTE = f"""{_COMPANY_CTE},
d AS (SELECT f.category_code, a.price_amount FROM f JOIN acquisitions a ON a.acquired_company_id = f.company_id
      WHERE a.price_amount > 0 AND f.category_code IS NOT NULL),
s AS (SELECT category_code, quantile_cont(price_amount, 0.5) AS median_price, stddev_samp(price_amount) AS std_price,
             count(*) AS deals FROM d GROUP BY category_code HAVING count(*) > 5)"""

TOP_CATEGORIES_BY_PRICE_SQL = f"""
WITH {_CATEGORY_PRICES_CTE}
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, category_code) AS INTEGER) AS rank, *
FROM s ORDER BY median_price DESC, category_code LIMIT 5
"""

TOP_CATEGORIES_BY_SPREAD_SQL = f"""
WITH {_CATEGORY_PRICES_CTE},
k AS (SELECT * FROM s WHERE std_price <= (SELECT quantile_cont(std_price, 0.9) FROM s))
SELECT CAST(row_number() OVER (ORDER BY std_price DESC, category_code) AS INTEGER) AS rank, *
FROM k ORDER BY std_price DESC, category_code LIMIT 5
"""

FUNDING_BY_ROUND_TYPE_SQL = f"""
WITH r AS (SELECT DISTINCT funding_round_id, funded_company_id, try_strptime(funded_at, '%Y-%m-%d')::DATE AS funded_at,
                  funding_round_type, raised_amount, pre_money_valuation, participants, is_first_round, is_last_round
           FROM company_rounds WHERE funding_round_id IS NOT NULL),
u AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY funding_round_id ORDER BY {_most_known(ROUND_COLUMNS[1:])}) = 1)
SELECT funding_round_type, count(*) AS rounds, count(raised_amount) AS priced_rounds,
       sum(raised_amount) AS total_raised, quantile_cont(raised_amount, 0.5) AS median_raised,
       count(*) FILTER (WHERE is_first_round = 1) AS first_rounds
FROM u GROUP BY funding_round_type
"""

ACQUISITIONS_BY_YEAR_SQL = """
SELECT CAST(year(acquired_at) AS INTEGER) AS year, count(*) AS deals,
       count(*) FILTER (WHERE price_amount > 0) AS priced_deals,
       sum(price_amount) FILTER (WHERE price_amount > 0) AS total_price,
       quantile_cont(price_amount, 0.5) FILTER (WHERE price_amount > 0) AS median_price
FROM acquisitions GROUP BY 1
"""

TIME_TO_ACQUISITION_SQL = f"""
WITH {_COMPANY_CTE},
d AS (SELECT c.category_code, date_diff('day', c.founded_at, a.acquired_at) / 365.25 AS years
      FROM acquisitions a JOIN c ON c.company_id = a.acquired_company_id
      WHERE c.founded_at IS NOT NULL AND a.acquired_at IS NOT NULL)
SELECT category_code, count(*) FILTER (WHERE years >= 0) AS deals,
       quantile_cont(years, 0.5) FILTER (WHERE years >= 0) AS median_years,
       avg(years) FILTER (WHERE years >= 0) AS mean_years,
       count(*) FILTER (WHERE years < 0) AS dated_before_founding
FROM d GROUP BY category_code
"""

COUNTRY_FUNDING_SQL = f"""
WITH {_COMPANY_CTE}
SELECT country_code, count(*) AS companies, sum(funding_total) AS total_funding,
       quantile_cont(funding_total, 0.5) AS median_funding,
       count(*) FILTER (WHERE status = 'acquired') / count(*) AS acquired_share,
       count(*) FILTER (WHERE status = 'closed') / count(*) AS closed_share,
       count(*) FILTER (WHERE status = 'ipo') / count(*) AS ipo_share
FROM f GROUP BY country_code
"""

ROUNDS_BY_STATUS_SQL = f"""
WITH {_COMPANY_CTE}
SELECT status, count(*) AS companies, avg(funding_rounds) AS mean_rounds FROM f WHERE status IS NOT NULL GROUP BY status
"""

COMPANY_ID_OVERLAP_SQL = """
WITH l AS (SELECT DISTINCT company_id AS k FROM company_rounds WHERE company_id IS NOT NULL),
r AS (SELECT DISTINCT funded_company_id AS k FROM company_rounds WHERE funded_company_id IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) AS left_only,
       (SELECT count(*) FROM l WHERE k IN (SELECT k FROM r)) AS both,
       (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) AS right_only
"""

ACQUISITION_KEY_FITNESS_SQL = """
WITH s AS (SELECT 'left' AS side, acquired_company_id AS k FROM acquisitions
           UNION ALL SELECT 'right', company_id FROM company_rounds),
o AS (SELECT count(*) AS overlap FROM (SELECT DISTINCT acquired_company_id AS k FROM acquisitions
                                       WHERE acquired_company_id IS NOT NULL) a
      WHERE k IN (SELECT company_id FROM company_rounds)),
rd AS (SELECT count(DISTINCT company_id) AS n FROM company_rounds)
SELECT side, count(*) AS rows, count(*) - count(k) AS nulls, (count(*) - count(k)) / count(*) AS null_share,
       count(DISTINCT k) AS distinct, count(k) - count(DISTINCT k) AS repeated,
       (SELECT overlap FROM o) AS overlap, (SELECT overlap FROM o) / (SELECT n FROM rd) AS overlap_share
FROM s GROUP BY side
"""

ROUNDS_PER_COMPANY_DISTRIBUTION_SQL = """
WITH c AS (SELECT company_id, count(*) AS rows_per_company FROM company_rounds WHERE company_id IS NOT NULL GROUP BY 1)
SELECT rows_per_company, count(*) AS companies FROM c GROUP BY rows_per_company
"""

ACQUIRER_ACTIVITY_SQL = """
SELECT acquiring_company_id, count(*) AS deals, count(DISTINCT acquired_company_id) AS targets,
       count(*) FILTER (WHERE price_amount > 1) AS priced_deals, sum(price_amount) AS total_price,
       min(acquired_at) AS first_deal, max(acquired_at) AS last_deal
FROM acquisitions GROUP BY acquiring_company_id
"""

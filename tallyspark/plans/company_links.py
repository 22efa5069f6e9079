"""Links between companies, their rounds, deals and people: who owns whom, who raised again, who works where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import coerce_date, cut, indicator, ratio
from tallyspark.operators.quantiles import median
from tallyspark.operators.ranking import ensure_checkpoint_dir
from tallyspark.operators.relational import aggregate_all_levels, intersect_keys, join_on_or_after
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

# Funding stages in order, with the round types that belong to them.
STAGES = {"seed": ("seed", "angel"), "series-a": ("series-a",), "series-b": ("series-b",), "series-c+": ("series-c+",)}
# Statuses of companies whose shares are reported.
OUTCOMES = ("operating", "acquired", "ipo", "closed")
# Upper ends of the company sizes that reports tell apart.
SIZE_GROUPS = {"1": 1, "2": 2, "3": 3, "4-7": 7, "8-13": 13, "14-25": 25, "26+": float("inf")}


def _levels(spark: SparkSession, name: str, values) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*map(F.lit, values))).alias(name))


# ---------------------------------------------------------------- stages


def stage_number() -> Column:
    """The place of a round's type among the stages, from 0; NULL for other types."""
    return F.coalesce(*[F.when(F.col("funding_round_type").isin(list(types)), k) for k, types in enumerate(STAGES.values())])


def stage_rounds(export: DataFrame) -> DataFrame:
    """(company_id, stage, funded_at) of rounds at a known stage on a real date, each once; ``stage`` counts from 0."""
    rounds = export.select(F.col("funded_company_id").alias("company_id"), stage_number().alias("stage"), coerce_date("funded_at").alias("funded_at"))
    return rounds.dropna().distinct()


def funding_stage_progression(export: DataFrame) -> DataFrame:
    """Per stage: companies that raised it, how many raised a later one afterwards, and the median days until then.

    Skipping a stage is allowed. A later round counts from the day of the
    company's first round at the stage, so each round is compared with at most
    one date per stage, never with all rounds of its company. Stages that nobody reached have a row.
    """
    ensure_checkpoint_dir(export)
    rounds = stage_rounds(export).checkpoint(eager=True)
    last = len(STAGES) - 1
    first = rounds.where(F.col("stage") < last).groupBy("company_id", "stage").agg(F.min("funded_at").alias("started"))
    later = rounds.select(F.col("company_id").alias("company_id"), F.col("stage").alias("later_stage"), F.col("funded_at").alias("raised_again"))
    next_round = (
        join_on_or_after(first, later, "company_id", "started", "raised_again")
        .where(F.col("later_stage") > F.col("stage"))
        .groupBy("company_id", "stage")
        .agg(F.min(F.datediff("raised_again", "started")).alias("days"))
    )
    name = F.element_at(F.array(*map(F.lit, STAGES)), F.col("stage") + 1)
    reached = first.join(next_round, ["company_id", "stage"], "left").select(name.alias("stage"), "days").checkpoint(eager=True)
    counts = aggregate_all_levels(
        reached, _levels(export.sparkSession, "stage", list(STAGES)[:last]), "stage", [F.count(F.lit(1)).alias("companies"), F.count("days").alias("progressed")]
    ).fillna(0)
    return counts.join(median(reached, "days", ["stage"], "median_days"), "stage", "left").select(
        "stage", "companies", "progressed", ratio("progressed", "companies").alias("progressed_share"), "median_days"
    )


def startup_outcomes(export: DataFrame) -> DataFrame:
    """Per furthest funding stage: companies, and the shares still operating, acquired, listed and closed.

    Companies with rounds of other types only are 'other', those without rounds
    'none'. Every stage has a row. Of differing statuses the smallest counts.
    """
    names = ["none", "other", *STAGES]
    status = export.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.min("status").alias("status"))
    furthest = export.where(F.col("funded_company_id").isNotNull()).groupBy(F.col("funded_company_id").alias("company_id")).agg(
        (F.max(F.coalesce(stage_number(), F.lit(-1))) + 3).alias("place")
    )
    stage = F.element_at(F.array(*map(F.lit, names)), F.coalesce("place", F.lit(1)))
    counts = aggregate_all_levels(
        status.join(furthest, "company_id", "left").withColumn("stage", stage),
        _levels(export.sparkSession, "stage", names),
        "stage",
        [F.count(F.lit(1)).alias("companies"), *[F.count_if(F.col("status") == s).alias(s) for s in OUTCOMES]],
    ).fillna(0)
    return counts.select("stage", "companies", *[ratio(s, "companies").alias(s) for s in OUTCOMES])


def funding_rounds_once(export: DataFrame) -> DataFrame:
    """(company_id, funding_round_id, funded_at, raised_amount): per round its earliest real date and largest amount."""
    known = export.where(F.col("funded_company_id").isNotNull() & F.col("funding_round_id").isNotNull())
    return known.groupBy(F.col("funded_company_id").alias("company_id"), "funding_round_id").agg(
        F.min(coerce_date("funded_at")).alias("funded_at"), F.max("raised_amount").alias("raised_amount")
    )


def acquisition_returns(acquisitions: DataFrame, export: DataFrame, more_than: float = 1) -> DataFrame:
    """Each deal above a nominal price against the money that the company had raised until that day.

    Rounds and deals of a company stand in one row of dates, along which money
    adds up; no deal is paired with every round. Deals without a date have no figures.
    """
    deals = acquisitions.where(F.col("price_amount") > more_than).select(
        F.col("id").alias("deal_id"), F.col("acquired_company_id").alias("company_id"), "acquired_at", "price_amount"
    )
    rounds = funding_rounds_once(export).where(F.col("funded_at").isNotNull()).join(deals.select("company_id"), "company_id", "left_semi")
    events = deals.withColumn("day", F.col("acquired_at")).unionByName(
        rounds.select("company_id", F.col("funded_at").alias("day"), F.lit(1).alias("round"), "raised_amount"), allowMissingColumns=True
    )
    # rounds of the day of a deal come before it
    until = Window.partitionBy("company_id").orderBy("day", F.col("deal_id").isNotNull(), "deal_id").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.col("acquired_at").isNotNull()
    summed = events.select(
        "*", F.count("round").over(until).alias("_rounds"), F.coalesce(F.sum("raised_amount").over(until), F.lit(0.0)).alias("_raised")
    ).where(F.col("deal_id").isNotNull())
    return summed.select(
        "deal_id", "company_id", "acquired_at", "price_amount",
        F.when(dated, F.col("_rounds")).alias("rounds_before"),
        F.when(dated, F.col("_raised")).alias("raised_before"),
        F.when(dated, ratio("price_amount", "_raised")).alias("return_multiple"),
    )


# ---------------------------------------------------------------- owners


def direct_owners(acquisitions: DataFrame) -> DataFrame:
    """(company_id, owner_id): the buyer in the latest deal; unknown dates count as earliest, ties go to the greatest deal id."""
    return acquisitions.groupBy(F.col("acquired_company_id").alias("company_id")).agg(
        F.max_by("acquiring_company_id", F.struct("acquired_at", "id")).alias("owner_id")
    )


def ultimate_owners(acquisitions: DataFrame) -> DataFrame:
    """Every acquired company with its direct owner, the company at the top, and the number of owners up to it.

    Each round doubles the distance that a company looks up: it takes over
    where its current owner had got to. A chain of 1,000 owners takes ten
    rounds. When a round brings nobody to the top, the rest
    are companies in a loop or below one; they have no ultimate owner.
    """
    ensure_checkpoint_dir(acquisitions)
    owners = direct_owners(acquisitions).checkpoint(eager=True)
    bought = owners.select(F.col("company_id").alias("up"), F.lit(True).alias("owned"))
    found = (
        owners.withColumn("up", F.col("owner_id"))
        .join(bought, "up", "left")
        .select("company_id", "owner_id", "up", F.lit(1).alias("levels"), F.col("owned").isNull().alias("at_top"))
        .checkpoint(eager=True)
    )
    left, before = found.where("not at_top").count(), None
    while left and left != before:
        above = found.select(F.col("company_id").alias("up"), F.col("up").alias("next"), F.col("levels").alias("more"), F.col("at_top").alias("ends"))
        moved = found.where("not at_top").join(above, "up").select(
            "company_id", "owner_id", F.col("next").alias("up"), (F.col("levels") + F.col("more")).alias("levels"), F.col("ends").alias("at_top")
        )
        found = found.where("at_top").unionByName(moved).checkpoint(eager=True)
        left, before = found.where("not at_top").count(), left
    return found.select(
        "company_id",
        "owner_id",
        F.when(F.col("at_top"), F.col("up")).alias("ultimate_owner_id"),
        F.when(F.col("at_top"), F.col("levels")).alias("levels"),
        (~F.col("at_top")).alias("in_loop"),
    )


# ---------------------------------------------------------------- people


def education_completeness(people: DataFrame, education: DataFrame) -> DataFrame:
    """Share of employees without a known education, by the size of their company.

    Of a person's education rows the one with the smallest id counts, and its
    institution must be known. The share is over all employees of the size
    group. Groups without companies have a row with a NULL share.
    """
    unknown = indicator(F.col("institution").isNull())
    employees = people.where(F.col("company_id").isNotNull()).select("id", "company_id").join(first_institutions(education), "id", "left")
    companies = employees.groupBy("company_id").agg(F.count(F.lit(1)).alias("size"), F.sum(unknown).alias("unknown"))
    group = cut("size", [0, *SIZE_GROUPS.values()], list(SIZE_GROUPS))
    totals = aggregate_all_levels(
        companies.withColumn("company_size_group", group),
        _levels(people.sparkSession, "company_size_group", SIZE_GROUPS),
        "company_size_group",
        [F.sum("size").alias("employees"), F.sum("unknown").alias("unknown")],
    ).fillna(0)
    return totals.select("company_size_group", "employees", ratio("unknown", "employees").alias("no_education_share"))


def first_institutions(education: DataFrame) -> DataFrame:
    """(id, institution) per person: that of the education row with the smallest id, known or not."""
    return education.groupBy(F.col("person_id").alias("id")).agg(F.min_by("institution", "id").alias("institution"))


def company_profile(export: DataFrame, acquisitions: DataFrame, people: DataFrame, education: DataFrame) -> DataFrame:
    """One row per company with its funding, deals, buyer and employees.

    Rounds, deals and people come down to one row per company before they are
    joined, so they don't multiply each other. Where rows of a company disagree,
    the smallest text counts.
    """
    text = ("name", "category_code", "status", "country_code")
    companies = export.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(*[F.min(c).alias(c) for c in text])
    rounds = export.where(F.col("funded_company_id").isNotNull() & F.col("funding_round_id").isNotNull()).groupBy(F.col("funded_company_id").alias("company_id"), "funding_round_id").agg(
        F.max("raised_amount").alias("raised_amount"), F.max(coerce_date("funded_at")).alias("funded_at")
    )
    funding = rounds.groupBy("company_id").agg(F.count(F.lit(1)).alias("rounds"), F.sum("raised_amount").alias("raised"), F.max("funded_at").alias("last_funded_at"))
    made = acquisitions.groupBy(F.col("acquiring_company_id").alias("company_id")).agg(F.count(F.lit(1)).alias("deals_made"))
    sold = acquisitions.groupBy(F.col("acquired_company_id").alias("company_id")).agg(
        F.max_by(F.struct("acquiring_company_id", "acquired_at"), F.struct("acquired_at", "id")).alias("sale")
    )
    staff = people.where(F.col("company_id").isNotNull()).select("id", "company_id").join(first_institutions(education), "id", "left")
    employees = staff.groupBy("company_id").agg(F.count(F.lit(1)).alias("employees"), F.count("institution").alias("educated"))
    joined = companies
    for side in (funding, made, sold, employees):
        joined = joined.join(side, "company_id", "left")
    return joined.fillna(0, ["rounds", "raised", "deals_made", "employees", "educated"]).select(
        "company_id", *text, "rounds", "raised", "last_funded_at", "deals_made",
        F.col("sale.acquiring_company_id").alias("sold_to"), F.col("sale.acquired_at").alias("sold_at"), "employees", "educated",
    )


def build_company_profile(export: DataFrame, acquisitions: DataFrame, people: DataFrame, education: DataFrame, folder: str) -> DataFrame:
    """Publish the company table, and how many deals and people name companies that it lacks; return the table."""
    table = publish(company_profile(export, acquisitions, people, education), f"{folder}/company_profile")
    ids = table.select("company_id")

    def unknown(rows: DataFrame, column: str, source: str) -> DataFrame:
        lost = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("company_id")).join(ids, "company_id", "left_anti")
        return lost.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source).alias("source"), "rows")

    report = unknown(acquisitions, "acquired_company_id", "companies sold").unionByName(unknown(acquisitions, "acquiring_company_id", "buyers"))
    publish(report.unionByName(unknown(people, "company_id", "people")), f"{folder}/company_profile_report")
    return table


def alumni_funding(education: DataFrame, people: DataFrame, export: DataFrame) -> DataFrame:
    """Per institution: alumni, the companies where they are, and the money that these raised.

    Institutions are compared without case and outer white space. A company
    counts once per institution, with its largest total where rows disagree.
    """
    institution = F.regexp_replace(F.lower("institution"), r"^\s+|\s+$", "")
    degrees = education.select(F.col("person_id").alias("id"), institution.alias("institution")).where(F.col("institution") != "").distinct()
    alumni = degrees.join(people.select("id", "company_id"), "id")
    money = export.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.max("funding_total").alias("total"))
    places = alumni.where(F.col("company_id").isNotNull()).select("institution", "company_id").distinct().join(money, "company_id")
    companies = places.groupBy("institution").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(F.col("total") > 0).alias("funded_companies"), F.sum("total").alias("funding")
    )
    return alumni.groupBy("institution").agg(F.count_distinct("id").alias("alumni")).join(companies, "institution", "left").fillna(0)


def shared_usernames(people: DataFrame, export: DataFrame) -> DataFrame:
    """Network usernames of both people and companies: how many of each use it, and how many people work at such a company."""
    name = "network_username"
    shared = intersect_keys(people, name, export, name, name)
    companies = export.join(shared, name, "left_semi").select(name, "company_id").distinct()
    users = people.join(shared, name, "left_semi").groupBy(name, "company_id").agg(F.count(F.lit(1)).alias("people"))
    own = users.join(companies.withColumn("own", F.lit(True)), [name, "company_id"], "left")
    return (
        own.groupBy(name)
        .agg(F.sum("people").alias("people"), F.coalesce(F.sum(F.when(F.col("own"), F.col("people"))), F.lit(0)).alias("own_company"))
        .join(companies.groupBy(name).agg(F.count("company_id").alias("companies")), name)
        .select(name, "people", "companies", "own_company")
    )


# ---------------------------------------------------------------- jobs


def funding_stage_progression_job(spark: SparkSession, base: str) -> DataFrame:
    return funding_stage_progression(read_table(spark, base, "company_rounds"))


def ultimate_owners_job(spark: SparkSession, base: str) -> DataFrame:
    return ultimate_owners(read_table(spark, base, "acquisitions"))


def education_completeness_job(spark: SparkSession, base: str) -> DataFrame:
    return education_completeness(read_table(spark, base, "people"), read_table(spark, base, "education"))


def shared_usernames_job(spark: SparkSession, base: str) -> DataFrame:
    return shared_usernames(read_table(spark, base, "people"), read_table(spark, base, "company_rounds"))


def startup_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    return startup_outcomes(read_table(spark, base, "company_rounds"))


def acquisition_returns_job(spark: SparkSession, base: str) -> DataFrame:
    return acquisition_returns(read_table(spark, base, "acquisitions"), read_table(spark, base, "company_rounds"))


def company_profile_job(spark: SparkSession, base: str) -> DataFrame:
    tables = [read_table(spark, base, name) for name in ("company_rounds", "acquisitions", "people", "education")]
    return build_company_profile(*tables, tables_folder(spark))


def alumni_funding_job(spark: SparkSession, base: str) -> DataFrame:
    return alumni_funding(*[read_table(spark, base, name) for name in ("education", "people", "company_rounds")])


# ---------------------------------------------------------------- reference SQL

FUNDING_STAGE_PROGRESSION_SQL = """
WITH stage AS (
  SELECT * FROM (VALUES (0, 'seed', 'seed'), (0, 'seed', 'angel'), (1, 'series-a', 'series-a'), (2, 'series-b', 'series-b'), (3, 'series-c+', 'series-c+')) AS s(k, stage, kind)
), round AS (
  SELECT funded_company_id AS company, k, TRY_CAST(funded_at AS DATE) AS day
  FROM company_rounds JOIN stage ON kind = funding_round_type
  WHERE funded_company_id IS NOT NULL AND TRY_CAST(funded_at AS DATE) IS NOT NULL
), first AS (
  SELECT company, k, min(day) AS day FROM round WHERE k < 3 GROUP BY ALL
), reached AS (
  SELECT company, k, (SELECT min(r.day) FROM round r WHERE r.company = f.company AND r.k > f.k AND r.day >= f.day) - day AS days FROM first f
)
SELECT s.stage, count(company) AS companies, count(days) AS progressed, count(days) / nullif(count(company), 0) AS progressed_share, quantile_cont(days, 0.5) AS median_days
FROM (SELECT DISTINCT k, stage FROM stage WHERE k < 3) s LEFT JOIN reached USING (k) GROUP BY s.stage
"""

ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE owner AS (
  SELECT acquired_company_id AS company_id, acquiring_company_id AS owner_id FROM acquisitions
  QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1
), climb AS (
  SELECT company_id, owner_id, owner_id AS up, 1 AS levels, [company_id] AS seen FROM owner
  UNION ALL
  SELECT c.company_id, c.owner_id, o.owner_id, levels + 1, list_append(seen, up) FROM climb c JOIN owner o ON o.company_id = up WHERE NOT list_contains(seen, up)
), top AS (
  SELECT company_id, up, levels FROM climb WHERE up NOT IN (SELECT company_id FROM owner)
)
SELECT company_id, owner_id, up AS ultimate_owner_id, levels, up IS NULL AS in_loop FROM owner LEFT JOIN top USING (company_id)
"""

EDUCATION_COMPLETENESS_SQL = """
WITH employee AS (
  SELECT count(*) OVER (PARTITION BY company_id) AS size,
    (SELECT e.institution FROM education e WHERE e.person_id = p.id ORDER BY e.id LIMIT 1) AS institution
  FROM people p WHERE company_id IS NOT NULL
), size_group AS (
  SELECT * FROM (VALUES ('1', 1, 1), ('2', 2, 2), ('3', 3, 3), ('4-7', 4, 7), ('8-13', 8, 13), ('14-25', 14, 25), ('26+', 26, 1e18)) AS g(company_size_group, low, high)
)
SELECT company_size_group, count(size) AS employees, count(size) FILTER (institution IS NULL) / nullif(count(size), 0) AS no_education_share
FROM size_group LEFT JOIN employee ON size BETWEEN low AND high GROUP BY company_size_group
"""

SHARED_USERNAMES_SQL = """
WITH company AS (SELECT DISTINCT network_username, company_id FROM company_rounds WHERE network_username IS NOT NULL)
SELECT network_username, count(*) AS people,
  (SELECT count(company_id) FROM company c WHERE c.network_username = p.network_username) AS companies,
  count(*) FILTER ((network_username, company_id) IN (SELECT (network_username, company_id) FROM company WHERE company_id IS NOT NULL)) AS own_company
FROM people p WHERE network_username IN (SELECT network_username FROM company) GROUP BY network_username
"""

STARTUP_OUTCOMES_SQL = """
WITH company AS (SELECT company_id, min(status) AS status FROM company_rounds WHERE company_id IS NOT NULL GROUP BY 1), furthest AS (
  SELECT funded_company_id AS company_id,
    max(CASE funding_round_type WHEN 'seed' THEN 1 WHEN 'angel' THEN 1 WHEN 'series-a' THEN 2 WHEN 'series-b' THEN 3 WHEN 'series-c+' THEN 4 ELSE 0 END) AS k
  FROM company_rounds WHERE funded_company_id IS NOT NULL GROUP BY 1
), stage AS (SELECT * FROM (VALUES (-1, 'none'), (0, 'other'), (1, 'seed'), (2, 'series-a'), (3, 'series-b'), (4, 'series-c+')) AS s(k, stage)), placed AS (
  SELECT company_id, status, coalesce(k, -1) AS k FROM company LEFT JOIN furthest USING (company_id)
)
SELECT stage, count(company_id) AS companies,
  count(*) FILTER (status = 'operating') / nullif(count(company_id), 0) AS operating, count(*) FILTER (status = 'acquired') / nullif(count(company_id), 0) AS acquired,
  count(*) FILTER (status = 'ipo') / nullif(count(company_id), 0) AS ipo, count(*) FILTER (status = 'closed') / nullif(count(company_id), 0) AS closed
FROM stage LEFT JOIN placed USING (k) GROUP BY stage
"""

ACQUISITION_RETURNS_SQL = """
WITH round AS (
  SELECT funded_company_id AS company, funding_round_id, min(TRY_CAST(funded_at AS DATE)) AS day, max(raised_amount) AS amount
  FROM company_rounds WHERE funded_company_id IS NOT NULL AND funding_round_id IS NOT NULL GROUP BY ALL
)
SELECT a.id AS deal_id, acquired_company_id AS company_id, acquired_at, price_amount,
  CASE WHEN acquired_at IS NOT NULL THEN count(day) END AS rounds_before,
  CASE WHEN acquired_at IS NOT NULL THEN coalesce(sum(amount), 0) END AS raised_before,
  CASE WHEN acquired_at IS NOT NULL THEN price_amount / nullif(sum(amount), 0) END AS return_multiple
FROM acquisitions a LEFT JOIN round r ON company = acquired_company_id AND day <= acquired_at WHERE price_amount > 1 GROUP BY a.id, acquired_company_id, acquired_at, price_amount
"""

COMPANY_PROFILE_SQL = """
WITH company AS (
  SELECT company_id, min(name) AS name, min(category_code) AS category_code, min(status) AS status, min(country_code) AS country_code
  FROM company_rounds WHERE company_id IS NOT NULL GROUP BY 1
), round AS (
  SELECT funded_company_id AS c, funding_round_id, max(raised_amount) AS amount, max(TRY_CAST(funded_at AS DATE)) AS day
  FROM company_rounds WHERE funding_round_id IS NOT NULL GROUP BY ALL
), sale AS (
  SELECT * FROM acquisitions QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, id DESC) = 1
), employee AS (
  SELECT company_id AS c, (SELECT e.institution FROM education e WHERE e.person_id = p.id ORDER BY e.id LIMIT 1) AS institution FROM people p
)
SELECT company.*, (SELECT count(*) FROM round WHERE c = company_id) AS rounds, (SELECT coalesce(sum(amount), 0) FROM round WHERE c = company_id) AS raised,
  (SELECT max(day) FROM round WHERE c = company_id) AS last_funded_at, (SELECT count(*) FROM acquisitions WHERE acquiring_company_id = company_id) AS deals_made,
  sale.acquiring_company_id AS sold_to, sale.acquired_at AS sold_at,
  (SELECT count(*) FROM employee WHERE c = company_id) AS employees, (SELECT count(institution) FROM employee WHERE c = company_id) AS educated
FROM company LEFT JOIN sale ON acquired_company_id = company_id
"""

ALUMNI_FUNDING_SQL = """
WITH alumnus AS (
  SELECT DISTINCT lower(trim(institution)) AS institution, p.id, company_id FROM education JOIN people p ON p.id = person_id WHERE trim(institution) <> ''
), company AS (
  SELECT company_id, max(funding_total) AS total FROM company_rounds WHERE company_id IS NOT NULL GROUP BY 1
), place AS (
  SELECT DISTINCT institution, company_id, total FROM alumnus JOIN company USING (company_id)
)
SELECT institution, count(DISTINCT id) AS alumni, (SELECT count(*) FROM place p WHERE p.institution = a.institution) AS companies,
  (SELECT count(*) FROM place p WHERE p.institution = a.institution AND total > 0) AS funded_companies,
  (SELECT coalesce(sum(total), 0) FROM place p WHERE p.institution = a.institution) AS funding
FROM alumnus a GROUP BY institution
"""

"""How delivery users behave over time: activation steps, value by age, dishes ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import ratio, round_half_up
from tallyspark.operators.relational import aggregate_all_levels
from tallyspark.plans.delivery import line_commission, priced_lines
from tallyspark.plans.sqlcheck import half_up
from tallyspark.sources.tables import read_table

# The events of a new user in order, and the columns that count who got there.
ACTIVATION_STEPS = {"app_install": "installed", "reg_page": "saw_registration", "confirm_phone": "confirmed_phone", "order": "ordered"}
LTV_DAYS = 90


def activation_funnel(log: DataFrame, steps: dict[str, str] = ACTIVATION_STEPS) -> DataFrame:
    """Per city and install month, the users who reached each step, one column per step.

    A step is reached on the first day of its event that is no earlier than the day
    of the step before. The log is read once: per user it comes down to the
    distinct days of each step, which are then walked through in order.
    """
    events = log.where(F.col("event").isin(list(steps)) & F.col("log_date").isNotNull())
    days = events.groupBy("city_id", "user_id").agg(*[F.collect_set(F.when(F.col("event") == e, F.col("log_date"))).alias(f"_{c}") for e, c in steps.items()])
    first, *others = steps.values()
    reached, before = days.withColumn(first, F.array_min(f"_{first}")), first
    for column in others:
        in_time = F.filter(f"_{column}", lambda day: day >= F.col(before))
        reached, before = reached.withColumn(column, F.array_min(in_time)), column
    counted = reached.where(F.col(first).isNotNull()).groupBy("city_id", F.trunc(first, "month").alias("cohort_month")).agg(*[F.count(c).alias(c) for c in steps.values()])
    return counted.withColumn("order_share", ratio(before, first))


def cohort_ltv_curve(log: DataFrame, days: int = LTV_DAYS) -> DataFrame:
    """Per monthly cohort and age in days: users observed so far, the commission they have brought, and its mean.

    A user starts on their smallest ``first_date`` and is observed at an age if
    the log reaches that day, so each age only counts users who could have
    ordered. Orders come down to one figure per start day and age;
    running totals are taken over these, with a row for every age.
    """
    users = log.groupBy("user_id").agg(F.min("first_date").alias("start")).where(F.col("start").isNotNull())
    spent = priced_lines(log).groupBy("user_id", "log_date").agg(F.sum(line_commission()).alias("spent"))
    aged = spent.join(users, "user_id").select("start", F.datediff("log_date", "start").alias("age"), "spent").where(F.col("age").between(0, days))
    starts = users.groupBy("start").agg(F.count(F.lit(1)).alias("users"))
    seen = F.least(F.datediff(log.select(F.max("log_date")).scalar(), "start"), F.lit(days))
    ages = starts.where(seen >= 0).select("start", "users", F.explode(F.sequence(F.lit(0), seen)).alias("age"))
    # one row per start day and age, whatever the number of users
    by_age = aggregate_all_levels(aged, ages, ["start", "age"], [F.sum("spent").alias("spent")]).join(starts, "start")
    so_far = Window.partitionBy("start").orderBy("age")
    return (
        by_age.withColumn("commission", F.coalesce(F.sum("spent").over(so_far), F.lit(0.0)))
        .groupBy(F.trunc("start", "month").alias("cohort_month"), "age")
        .agg(F.sum("users").alias("users"), F.sum("commission").alias("commission"))
        .withColumn("ltv", ratio("commission", "users"))
    )


def dish_pair_affinity(log: DataFrame, dishes: DataFrame) -> DataFrame:
    """Pairs of dishes that share an order of a restaurant, and how much more often than chance.

    Pairs are formed inside each order, from its distinct dishes, so a dish that
    is in most orders is spread over as many tasks as the orders are.
    """
    lines = log.where((F.col("event") == "order") & F.col("order_id").isNotNull() & F.col("rest_id").isNotNull() & F.col("object_id").isNotNull())
    baskets = lines.groupBy("rest_id", "order_id").agg(F.sort_array(F.collect_set("object_id")).alias("items"))
    single = baskets.select("rest_id", F.posexplode("items").alias("at", "object_a"), "items")
    pairs = single.select("rest_id", "object_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("object_b"))
    together = pairs.groupBy("rest_id", "object_a", "object_b").agg(F.count(F.lit(1)).alias("together"))

    each = single.groupBy("rest_id", F.col("object_a").alias("object")).agg(F.count(F.lit(1)).alias("baskets_each"))
    total = baskets.groupBy("rest_id").agg(F.count(F.lit(1)).alias("baskets"))
    names = dishes.groupBy("rest_id", F.col("object_id").alias("object")).agg(F.min("name").alias("name"))
    known = each.join(total, "rest_id").join(names, ["rest_id", "object"], "left")

    def side(s: str) -> DataFrame:
        return known.select("rest_id", F.col("object").alias(f"object_{s}"), F.col("name").alias(f"name_{s}"), F.col("baskets_each").alias(f"baskets_{s}"), *["baskets"] * (s == "a"))

    lift = ratio(F.col("together") * F.col("baskets"), F.col("baskets_a") * F.col("baskets_b"))
    return (
        together.join(side("a"), ["rest_id", "object_a"])
        .join(side("b"), ["rest_id", "object_b"])
        .select("rest_id", "object_a", "object_b", "name_a", "name_b", "together", "baskets_a", "baskets_b", "baskets", lift.alias("lift"))
    )


def menu_performance(log: DataFrame, dishes: DataFrame) -> DataFrame:
    """Every dish of every restaurant with its orders, its commission, and its share and rank on the menu.

    Dishes that were never ordered stay, and so do ordered ones that the menu lacks.
    """
    keys = ["rest_id", "object_id"]
    sold = (
        priced_lines(log.where(F.col("rest_id").isNotNull() & F.col("object_id").isNotNull()))
        .groupBy(*keys)
        .agg(F.count_distinct("order_id").alias("orders"), F.sum(line_commission()).alias("_ltv"))
    )
    menu = dishes.where(F.col("rest_id").isNotNull() & F.col("object_id").isNotNull()).groupBy(*keys).agg(F.min(F.struct("name", "spicy", "fish", "meat")).alias("_dish"))
    rows = menu.join(sold, keys, "full").select(*keys, "_dish.*", F.coalesce("orders", F.lit(0)).alias("orders"), round_half_up(F.coalesce("_ltv", F.lit(0.0)), 2).alias("ltv"))
    restaurant = Window.partitionBy("rest_id")
    return rows.withColumns(
        {"ltv_share": ratio("ltv", F.sum("ltv").over(restaurant)), "rank": F.row_number().over(restaurant.orderBy(F.desc("ltv"), "object_id"))}
    )


# ---------------------------------------------------------------- jobs


def activation_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return activation_funnel(read_table(spark, base, "delivery_log"))


def cohort_ltv_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return cohort_ltv_curve(read_table(spark, base, "delivery_log"))


def dish_pair_affinity_job(spark: SparkSession, base: str) -> DataFrame:
    return dish_pair_affinity(read_table(spark, base, "delivery_log"), read_table(spark, base, "dishes"))


def menu_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return menu_performance(read_table(spark, base, "delivery_log"), read_table(spark, base, "dishes"))


# ---------------------------------------------------------------- reference SQL

ACTIVATION_FUNNEL_SQL = """
WITH install AS (
  SELECT city_id, user_id, min(log_date) AS day FROM delivery_log WHERE event = 'app_install' GROUP BY ALL
), page AS (
  SELECT i.*, (SELECT min(log_date) FROM delivery_log l WHERE l.city_id = i.city_id AND l.user_id = i.user_id AND event = 'reg_page' AND log_date >= i.day) AS page FROM install i
), phone AS (
  SELECT i.*, (SELECT min(log_date) FROM delivery_log l WHERE l.city_id = i.city_id AND l.user_id = i.user_id AND event = 'confirm_phone' AND log_date >= i.page) AS phone FROM page i
), ordered AS (
  SELECT i.*, (SELECT min(log_date) FROM delivery_log l WHERE l.city_id = i.city_id AND l.user_id = i.user_id AND event = 'order' AND log_date >= i.phone) AS ordered FROM phone i
)
SELECT city_id, CAST(date_trunc('month', day) AS DATE) AS cohort_month, count(*) AS installed, count(page) AS saw_registration, count(phone) AS confirmed_phone,
  count(ordered) AS ordered, count(ordered) / count(*) AS order_share
FROM ordered GROUP BY ALL
"""

COHORT_LTV_CURVE_SQL = """
WITH buyer AS (
  SELECT user_id, min(first_date) AS start, date_diff('day', min(first_date), (SELECT max(log_date) FROM delivery_log)) AS seen FROM delivery_log GROUP BY user_id
), spent AS (
  SELECT user_id, date_diff('day', start, log_date) AS day, sum(revenue * commission) AS amount
  FROM (SELECT DISTINCT * FROM delivery_log WHERE event = 'order') JOIN buyer USING (user_id) WHERE log_date >= start GROUP BY ALL
), watched AS (
  SELECT user_id, start, age FROM buyer, range(91) AS r(age) WHERE age <= seen
), brought AS (
  SELECT start, age, sum(amount) AS amount FROM watched JOIN spent USING (user_id) WHERE day <= age GROUP BY ALL
), cohort AS (
  SELECT start, age, count(*) AS users FROM watched GROUP BY ALL
)
SELECT CAST(date_trunc('month', start) AS DATE) AS cohort_month, age, CAST(sum(users) AS BIGINT) AS users, coalesce(sum(amount), 0) AS commission, coalesce(sum(amount), 0) / sum(users) AS ltv
FROM cohort LEFT JOIN brought USING (start, age) GROUP BY 1, 2
"""

DISH_PAIR_AFFINITY_SQL = """
WITH item AS (
  SELECT DISTINCT rest_id, order_id, object_id FROM delivery_log WHERE event = 'order' AND order_id IS NOT NULL AND rest_id IS NOT NULL AND object_id IS NOT NULL
), dish AS (
  SELECT rest_id, object_id, count(*) AS n, (SELECT min(name) FROM dishes d WHERE d.object_id = i.object_id AND d.rest_id = i.rest_id) AS name FROM item i GROUP BY ALL
), rest AS (
  SELECT rest_id, count(DISTINCT order_id) AS baskets FROM item GROUP BY ALL
), pair AS (
  SELECT rest_id, a.object_id AS object_a, b.object_id AS object_b, count(*) AS together
  FROM item a JOIN item b USING (rest_id, order_id) WHERE a.object_id < b.object_id GROUP BY ALL
)
SELECT p.rest_id, object_a, object_b, a.name AS name_a, b.name AS name_b, together, a.n AS baskets_a, b.n AS baskets_b, baskets, together * baskets / (a.n * b.n) AS lift
FROM pair p JOIN rest USING (rest_id) JOIN dish a ON a.rest_id = p.rest_id AND a.object_id = object_a JOIN dish b ON b.rest_id = p.rest_id AND b.object_id = object_b
"""

MENU_PERFORMANCE_SQL = f"""
WITH line AS (
  SELECT DISTINCT * FROM delivery_log WHERE event = 'order' AND rest_id IS NOT NULL AND object_id IS NOT NULL
), sold AS (
  SELECT rest_id, object_id, count(DISTINCT order_id) AS orders, sum(revenue * commission) AS amount FROM line GROUP BY ALL
), menu AS (
  SELECT rest_id, object_id, min((name, spicy, fish, meat)) AS dish FROM dishes WHERE rest_id IS NOT NULL AND object_id IS NOT NULL GROUP BY ALL
), both_sides AS (
  SELECT rest_id, object_id, dish[1] AS name, dish[2] AS spicy, dish[3] AS fish, dish[4] AS meat, coalesce(orders, 0) AS orders, {half_up('coalesce(amount, 0)', 2)} AS ltv
  FROM menu FULL JOIN sold USING (rest_id, object_id)
)
SELECT *, ltv / nullif(sum(ltv) OVER (PARTITION BY rest_id), 0) AS ltv_share, row_number() OVER (PARTITION BY rest_id ORDER BY ltv DESC, object_id) AS rank FROM both_sides
"""

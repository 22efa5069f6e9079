"""Food delivery product metrics: orders, DAU, conversion, check, LTV, retention.

Input ``delivery_log`` has one row per app event or per dish line of an order;
identical rows are normal (several logins a day) and a few repeat by accident.
``partners`` maps restaurants (``rest_id``, ``city_id``) to chain and cuisine.
Filters on city and dates are written directly on the scan, so they reach the
Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.expressions import ratio, round_half_up
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.quantiles import quantile_columns
from tallyspark.operators.ranking import ensure_checkpoint_dir, top_k
from tallyspark.operators.relational import restrict_to_top
from tallyspark.plans.sqlcheck import half_up
from tallyspark.sources.published import publish, tables_folder
from tallyspark.sources.tables import read_table

DEFAULT_CITY = 1
DEFAULT_RANGE = ("2025-05-01", "2025-06-30")
RETENTION_COHORTS = ("2025-06-01", "2025-06-24")
RETENTION_ACTIVITY = ("2025-06-01", "2025-06-30")
COHORT_MONTH_COHORTS = ("2025-04-01", "2025-07-24")
COHORT_MONTH_ACTIVITY = ("2025-04-01", "2025-07-31")
HORIZON_DAYS = 8


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _in_range(col: str, rng: tuple[str, str]):
    return F.col(col).between(F.lit(_d(rng[0])), F.lit(_d(rng[1])))


def order_lines(log: DataFrame) -> DataFrame:
    """Dish lines of orders (event 'order', known order id), identical rows once."""
    return log.where((F.col("event") == "order") & F.col("order_id").isNotNull()).dropDuplicates()


def priced_lines(log: DataFrame) -> DataFrame:
    """Rows of event 'order', identical rows once; lines without an order id earn commission too."""
    return log.where(F.col("event") == "order").dropDuplicates()


def line_commission():
    """Commission earned by a line; NULL when revenue or rate is unknown."""
    return F.col("revenue") * F.col("commission")


# ---------------------------------------------------------------- orders


def delivery_orders(log: DataFrame) -> DataFrame:
    """One row per order: user, date, city, restaurant, lines, revenue, commission."""
    return order_lines(log).groupBy("order_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("log_date").alias("log_date"),
        F.min("city_id").alias("city_id"),
        F.min("rest_id").alias("rest_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum(line_commission()).alias("commission_amount"),
    )


def order_size_profile(log: DataFrame) -> DataFrame:
    """Per city over the whole log: how big an order is.

    Orders (one row per order, its city the smallest on its lines), the mean
    dish lines per order, the share of orders with more than one line, and the
    mean and exact (interpolated) median order value; an order with no priced
    line has no value. The orders are put together once, for the means and the medians.
    """
    ensure_checkpoint_dir(log)
    orders = delivery_orders(log).select("city_id", "lines", "revenue").checkpoint(eager=True)
    stats = orders.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lines").alias("mean_lines"),
        F.count_if(F.col("lines") > 1).alias("_multi"),
        F.avg("revenue").alias("mean_order_value"),
    )
    med = quantile_columns(orders, "revenue", {"median_order_value": 0.5}, ["city_id"])
    return join_null_safe(stats, med, ["city_id"], "left").select(
        "city_id",
        "orders",
        "mean_lines",
        round_half_up(ratio("_multi", "orders"), 4).alias("multi_line_share"),
        "mean_order_value",
        "median_order_value",
    )


def repeat_order_rate(log: DataFrame) -> DataFrame:
    """Per city over the whole log: how many ordering users come back.

    Ordering users (a known user with an order line), users with two or more
    distinct orders, their share, and the mean orders per user. Lines are
    reduced to distinct (city, user, order) first and then counted per
    (city, user), so the final per-city step sees one row per user, combined
    map-side.
    """
    per_user = (
        order_lines(log)
        .where(F.col("user_id").isNotNull())
        .select("city_id", "user_id", "order_id")
        .distinct()
        .groupBy("city_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    stats = per_user.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("ordering_users"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_users"),
        F.avg("_orders").alias("_mean_orders"),
    )
    return stats.select(
        "city_id",
        "ordering_users",
        "repeat_users",
        round_half_up(ratio("repeat_users", "ordering_users"), 4).alias("repeat_share"),
        round_half_up("_mean_orders", 2).alias("orders_per_user"),
    )


def order_quarantine(log: DataFrame) -> DataFrame:
    """Order-event rows that cannot form an order: no order id or no restaurant."""
    return log.where((F.col("event") == "order") & (F.col("order_id").isNull() | F.col("rest_id").isNull()))


def build_delivery_orders(log: DataFrame, folder: str) -> DataFrame:
    """Publish the order table by day, and the lines that can't form an order; return the orders."""
    publish(order_quarantine(log), f"{folder}/delivery_orders_quarantine")
    return publish(delivery_orders(log), f"{folder}/delivery_orders", ["log_date"])


# ---------------------------------------------------------------- daily metrics


def daily_ordering_users(log: DataFrame, city_id: int = DEFAULT_CITY, date_range=DEFAULT_RANGE) -> DataFrame:
    """DAU counted as distinct ordering users per day, for one city."""
    return (
        log.where((F.col("city_id") == city_id) & _in_range("log_date", date_range) & (F.col("event") == "order"))
        .groupBy("log_date")
        .agg(F.count_distinct("user_id").alias("dau"))
    )


def daily_conversion_rate(log: DataFrame, city_id: int = DEFAULT_CITY, date_range=DEFAULT_RANGE) -> DataFrame:
    """Share of a day's active users who ordered (2 places).

    Rows are first reduced to one per (day, user), so the two distinct counts
    become plain counts.
    """
    users = (
        log.where((F.col("city_id") == city_id) & _in_range("log_date", date_range))
        .groupBy("log_date", "user_id")
        .agg(F.max(F.col("event") == "order").alias("_ordered"))
    )
    return (
        users.groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("_ordered").alias("ordering_users"))
        .withColumn("conversion_rate", round_half_up(ratio("ordering_users", "active_users"), 2))
    )


def monthly_average_check(log: DataFrame, city_id: int = DEFAULT_CITY, date_range=DEFAULT_RANGE) -> DataFrame:
    """Per month: orders, commission revenue and commission per order (2 places)."""
    lines = priced_lines(
        log.where((F.col("city_id") == city_id) & _in_range("log_date", date_range) & F.col("revenue").isNotNull())
    )
    return (
        lines.groupBy(F.trunc("log_date", "month").alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"), F.sum(line_commission()).alias("commission_revenue"))
        .withColumn("average_check", round_half_up(ratio("commission_revenue", "orders"), 2))
    )


def monthly_arppu(log: DataFrame) -> DataFrame:
    """Per (city, month) over the whole log: revenue per paying user.

    Priced dish lines (identical rows once) give the month's paying users and
    orders; commission revenue over paying users is the ARPPU, orders over
    paying users the order frequency. The distinct counts are planned as one
    expanded aggregation keyed by (city, month, user or order), so a city
    holding most of the rows is still spread over many tasks.
    """
    lines = order_lines(log.where(F.col("revenue").isNotNull()))
    per_month = lines.groupBy("city_id", F.trunc("log_date", "month").alias("month")).agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum(line_commission()).alias("commission_revenue"),
    )
    return per_month.select(
        "city_id",
        "month",
        "paying_users",
        "orders",
        "revenue",
        "commission_revenue",
        round_half_up(ratio("commission_revenue", "paying_users"), 2).alias("arppu"),
        round_half_up(ratio("orders", "paying_users"), 2).alias("orders_per_user"),
    )


def monthly_stickiness(log: DataFrame) -> DataFrame:
    """Per (city, month) over the whole log: mean daily ordering users over monthly ones.

    Ordering users are counted as in the DAU report (distinct users with an
    'order' event). The sum of a month's daily counts is the number of distinct
    (day, user) pairs, so one distinct pass and one aggregation give the mean
    DAU (over days with orders), the MAU and their ratio - no per-day join.
    """
    active = (
        log.where((F.col("event") == "order") & F.col("user_id").isNotNull())
        .select("city_id", "log_date", "user_id")
        .distinct()
    )
    per_month = active.groupBy("city_id", F.trunc("log_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_user_days"),
        F.count_distinct("log_date").alias("order_days"),
        F.count_distinct("user_id").alias("mau"),
    )
    mean_dau = F.col("_user_days") / F.col("order_days")
    return per_month.select(
        "city_id",
        "month",
        "order_days",
        round_half_up(mean_dau, 2).alias("mean_dau"),
        "mau",
        round_half_up(mean_dau / F.col("mau"), 4).alias("stickiness"),
    )


def daily_city_revenue(log: DataFrame) -> DataFrame:
    """Per (city, day): orders, buyers, revenue and commission over the whole log."""
    return order_lines(log).groupBy("city_id", "log_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("revenue").alias("revenue"),
        F.sum(line_commission()).alias("commission_revenue"),
    )


def city_event_mix(log: DataFrame) -> DataFrame:
    """Rows and distinct users per (event, city) pair, NULL included."""
    return log.groupBy("event", "city_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


# ---------------------------------------------------------------- LTV


def _partner_sums(log: DataFrame, partners: DataFrame, city_id: int, date_range, *keys: str) -> DataFrame:
    """Commission per (restaurant, city, keys...) of one city, joined to its partner row.

    Lines are summed per restaurant before the join, so a restaurant with a
    large share of all lines reaches the join as one row (its lines were
    combined map-side), and the join moves aggregates instead of raw lines.
    """
    lines = priced_lines(log.where((F.col("city_id") == city_id) & _in_range("log_date", date_range)))
    sums = lines.groupBy("rest_id", "city_id", *keys).agg(F.sum(line_commission()).alias("_commission"))
    return sums.join(partners, ["rest_id", "city_id"])


def top_partner_ltv(
    log: DataFrame, partners: DataFrame, city_id: int = DEFAULT_CITY, date_range=DEFAULT_RANGE, k: int = 3
) -> DataFrame:
    """The k restaurants with most commission, with chain and cuisine."""
    per_rest = _partner_sums(log, partners, city_id, date_range).groupBy("rest_id", "chain", "type").agg(
        F.sum("_commission").alias("_ltv")
    )
    best = top_k(per_rest, [F.col("_ltv").desc_nulls_last(), F.col("rest_id").asc()], k)
    return best.select("rank", "rest_id", "chain", "type", round_half_up("_ltv", 2).alias("ltv"))


def _dishes_of_leaders(log: DataFrame, partners: DataFrame, city_id: int, date_range, n_partners: int) -> DataFrame:
    """Commission per dish of the top-earning restaurants."""
    per_dish = _partner_sums(log, partners, city_id, date_range, "object_id")
    return restrict_to_top(per_dish, "rest_id", F.sum("_commission"), n_partners)


def top_dish_names(
    log: DataFrame,
    partners: DataFrame,
    dishes: DataFrame,
    city_id: int = DEFAULT_CITY,
    date_range=DEFAULT_RANGE,
    n_partners: int = 2,
    k: int = 5,
) -> DataFrame:
    """As ``top_dish_ltv``, by the dishes' names, and whether they are spicy or have fish or meat.

    Dishes of a restaurant with the same name and flags count together; those
    missing from ``dishes`` are left out.
    """
    flags = ["name", "spicy", "fish", "meat"]
    named = _dishes_of_leaders(log, partners, city_id, date_range, n_partners).join(dishes.select("rest_id", "object_id", *flags), ["rest_id", "object_id"])
    sums = named.groupBy("chain", *flags).agg(F.sum("_commission").alias("_ltv"))
    best = top_k(sums, [F.col("_ltv").desc_nulls_last(), *map(F.asc, ["name", "chain", *flags[1:]])], k)
    return best.select("rank", "chain", *flags, round_half_up("_ltv", 2).alias("ltv"))


def top_dish_ltv(
    log: DataFrame,
    partners: DataFrame,
    city_id: int = DEFAULT_CITY,
    date_range=DEFAULT_RANGE,
    n_partners: int = 2,
    k: int = 5,
) -> DataFrame:
    """Within the top-earning restaurants, the k dishes with most commission."""
    leading = _dishes_of_leaders(log, partners, city_id, date_range, n_partners)
    dishes = leading.groupBy("chain", "object_id").agg(F.sum("_commission").alias("_ltv"))
    best = top_k(dishes, [F.col("_ltv").desc_nulls_last(), F.col("object_id").asc()], k)
    return best.select("rank", "chain", "object_id", round_half_up("_ltv", 2).alias("ltv"))


def chain_city_ltv(log: DataFrame, partners: DataFrame) -> DataFrame:
    """Commission per (chain, city) over the whole log.

    Lines are first summed per (restaurant, city, order), so the partner join
    sees one row per order instead of one per dish line.
    """
    per_order = (
        order_lines(log)
        .groupBy("rest_id", "city_id", "order_id")
        .agg(F.sum(line_commission()).alias("_commission"))
    )
    return (
        per_order.join(partners, ["rest_id", "city_id"])
        .groupBy("chain", "city_id")
        .agg(
            F.count_distinct("rest_id").alias("restaurants"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_commission").alias("ltv"),
        )
    )


def cuisine_revenue(log: DataFrame, partners: DataFrame) -> DataFrame:
    """Per (cuisine type, city) over the whole log: restaurants with orders, orders, revenue and commission.

    Lines are summed per (restaurant, city, order) before the partner join, so
    the join sees one row per order; the partner table is left to the
    planner, which broadcasts it only while it is small.
    """
    per_order = (
        order_lines(log)
        .groupBy("rest_id", "city_id", "order_id")
        .agg(F.sum("revenue").alias("_revenue"), F.sum(line_commission()).alias("_commission"))
    )
    stats = (
        per_order.join(partners.select("rest_id", "city_id", "type"), ["rest_id", "city_id"])
        .groupBy("type", "city_id")
        .agg(
            F.count_distinct("rest_id").alias("restaurants"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_revenue").alias("revenue"),
            F.sum("_commission").alias("commission_revenue"),
        )
    )
    return stats.withColumn("commission_per_order", round_half_up(ratio("commission_revenue", "orders"), 2))


# ---------------------------------------------------------------- retention


def _retention_rows(log: DataFrame, city_id: int, cohorts, activity) -> DataFrame:
    day = F.datediff("log_date", "first_date")
    return (
        log.where((F.col("city_id") == city_id) & _in_range("first_date", cohorts) & _in_range("log_date", activity))
        .withColumn("day_since_install", day.cast("int"))
        .where(F.col("day_since_install").between(0, HORIZON_DAYS - 1))
    )


def retention_by_day(
    log: DataFrame, city_id: int = DEFAULT_CITY, cohorts=RETENTION_COHORTS, activity=RETENTION_ACTIVITY
) -> DataFrame:
    """Distinct users active 0..7 days after their first day, over the running maximum.

    The running maximum equals the cohort size when every new user is active on
    day 0. The window runs over at most eight aggregated rows.
    """
    per_day = _retention_rows(log, city_id, cohorts, activity).groupBy("day_since_install").agg(
        F.count_distinct("user_id").alias("retained_users")
    )
    running = F.max("retained_users").over(
        Window.orderBy("day_since_install").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("retention_rate", round_half_up(F.col("retained_users") / running, 2))


def retention_by_city(log: DataFrame, cohorts=RETENTION_COHORTS, activity=RETENTION_ACTIVITY) -> DataFrame:
    """Day 0..7 retention of new users for every city in one pass, grouped by city."""
    day = F.datediff("log_date", "first_date").cast("int")
    rows = (
        log.where(_in_range("first_date", cohorts) & _in_range("log_date", activity))
        .withColumn("day_since_install", day)
        .where(F.col("day_since_install").between(0, HORIZON_DAYS - 1))
    )
    per_day = rows.groupBy("city_id", "day_since_install").agg(F.count_distinct("user_id").alias("retained_users"))
    running = F.max("retained_users").over(
        Window.partitionBy("city_id").orderBy("day_since_install").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("retention_rate", round_half_up(F.col("retained_users") / running, 2))


def monthly_cohort_retention(
    log: DataFrame, city_id: int = DEFAULT_CITY, cohorts=COHORT_MONTH_COHORTS, activity=COHORT_MONTH_ACTIVITY
) -> DataFrame:
    """Retention by day offset per monthly cohort of new users."""
    per_day = (
        _retention_rows(log, city_id, cohorts, activity)
        .groupBy(F.trunc("first_date", "month").alias("cohort_month"), "day_since_install")
        .agg(F.count_distinct("user_id").alias("retained_users"))
    )
    running = F.max("retained_users").over(
        Window.partitionBy("cohort_month")
        .orderBy("day_since_install")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("retention_rate", round_half_up(F.col("retained_users") / running, 2))


# ---------------------------------------------------------------- jobs


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delivery_log")


def delivery_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return build_delivery_orders(_log(spark, base), tables_folder(spark))


def daily_ordering_users_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_ordering_users(_log(spark, base))


def daily_conversion_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_conversion_rate(_log(spark, base))


def monthly_average_check_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_average_check(_log(spark, base))


def monthly_stickiness_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_stickiness(_log(spark, base))


def monthly_arppu_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_arppu(_log(spark, base))


def order_size_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return order_size_profile(_log(spark, base))


def repeat_order_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_order_rate(_log(spark, base))


def daily_city_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_city_revenue(_log(spark, base))


def city_event_mix_job(spark: SparkSession, base: str) -> DataFrame:
    return city_event_mix(_log(spark, base))


def top_partner_ltv_job(spark: SparkSession, base: str) -> DataFrame:
    return top_partner_ltv(_log(spark, base), read_table(spark, base, "partners"))


def top_dish_ltv_job(spark: SparkSession, base: str) -> DataFrame:
    return top_dish_ltv(_log(spark, base), read_table(spark, base, "partners"))


def top_dish_names_job(spark: SparkSession, base: str) -> DataFrame:
    return top_dish_names(_log(spark, base), read_table(spark, base, "partners"), read_table(spark, base, "dishes"))


def cuisine_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return cuisine_revenue(_log(spark, base), read_table(spark, base, "partners"))


def chain_city_ltv_job(spark: SparkSession, base: str) -> DataFrame:
    return chain_city_ltv(_log(spark, base), read_table(spark, base, "partners"))


def retention_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    return retention_by_day(_log(spark, base))


def retention_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return retention_by_city(_log(spark, base))


def monthly_cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_cohort_retention(_log(spark, base))


# ---------------------------------------------------------------- reference SQL

_LINES = "lines AS (SELECT DISTINCT * FROM delivery_log WHERE event = 'order' AND order_id IS NOT NULL)"
_CITY_RANGE = "city_id = 1 AND log_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-30'"

DELIVERY_ORDERS_SQL = f"""
WITH {_LINES}
SELECT order_id, min(user_id) AS user_id, min(log_date) AS log_date, min(city_id) AS city_id,
       min(rest_id) AS rest_id, count(*) AS lines, sum(revenue) AS revenue,
       sum(revenue * commission) AS commission_amount
FROM lines GROUP BY order_id
"""

DAILY_ORDERING_USERS_SQL = f"""
SELECT log_date, count(DISTINCT user_id) AS dau FROM delivery_log
WHERE {_CITY_RANGE} AND event = 'order' GROUP BY log_date
"""

DAILY_CONVERSION_RATE_SQL = f"""
SELECT log_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event = 'order') AS ordering_users,
       {half_up("count(DISTINCT user_id) FILTER (WHERE event = 'order') / count(DISTINCT user_id)", 2)}
         AS conversion_rate
FROM delivery_log WHERE {_CITY_RANGE} GROUP BY log_date
"""

MONTHLY_AVERAGE_CHECK_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM delivery_log
           WHERE {_CITY_RANGE} AND event = 'order' AND revenue IS NOT NULL)
SELECT CAST(date_trunc('month', log_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       sum(revenue * commission) AS commission_revenue,
       {half_up("sum(revenue * commission) / count(DISTINCT order_id)", 2)} AS average_check
FROM l GROUP BY 1
"""

DAILY_CITY_REVENUE_SQL = f"""
WITH {_LINES}
SELECT city_id, log_date, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       sum(revenue) AS revenue, sum(revenue * commission) AS commission_revenue
FROM lines GROUP BY city_id, log_date
"""

MONTHLY_STICKINESS_SQL = f"""
WITH a AS (SELECT DISTINCT city_id, log_date, user_id FROM delivery_log
           WHERE event = 'order' AND user_id IS NOT NULL)
SELECT city_id, CAST(date_trunc('month', log_date) AS DATE) AS month,
       count(DISTINCT log_date) AS order_days,
       {half_up("count(*) / count(DISTINCT log_date)", 2)} AS mean_dau,
       count(DISTINCT user_id) AS mau,
       {half_up("count(*) / count(DISTINCT log_date) / count(DISTINCT user_id)", 4)} AS stickiness
FROM a GROUP BY 1, 2
"""

MONTHLY_ARPPU_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM delivery_log
           WHERE event = 'order' AND order_id IS NOT NULL AND revenue IS NOT NULL)
SELECT city_id, CAST(date_trunc('month', log_date) AS DATE) AS month,
       count(DISTINCT user_id) AS paying_users, count(DISTINCT order_id) AS orders,
       sum(revenue) AS revenue, sum(revenue * commission) AS commission_revenue,
       {half_up("sum(revenue * commission) / nullif(count(DISTINCT user_id), 0)", 2)} AS arppu,
       {half_up("count(DISTINCT order_id) / nullif(count(DISTINCT user_id), 0)", 2)} AS orders_per_user
FROM l GROUP BY 1, 2
"""

ORDER_SIZE_PROFILE_SQL = f"""
WITH {_LINES},
o AS (SELECT order_id, min(city_id) AS city_id, count(*) AS lines, sum(revenue) AS revenue FROM lines GROUP BY order_id)
SELECT city_id, count(*) AS orders, avg(lines) AS mean_lines,
       {half_up("count(*) FILTER (WHERE lines > 1) / count(*)", 4)} AS multi_line_share,
       avg(revenue) AS mean_order_value, quantile_cont(revenue, 0.5) AS median_order_value
FROM o GROUP BY city_id
"""

REPEAT_ORDER_RATE_SQL = f"""
WITH {_LINES},
u AS (SELECT city_id, user_id, count(DISTINCT order_id) AS n FROM lines WHERE user_id IS NOT NULL GROUP BY city_id, user_id)
SELECT city_id, count(*) AS ordering_users, count(*) FILTER (WHERE n >= 2) AS repeat_users,
       {half_up("count(*) FILTER (WHERE n >= 2) / count(*)", 4)} AS repeat_share,
       {half_up("avg(n)", 2)} AS orders_per_user
FROM u GROUP BY city_id
"""

CITY_EVENT_MIX_SQL = """
SELECT event, city_id, count(*) AS rows, count(DISTINCT user_id) AS users
FROM delivery_log GROUP BY event, city_id
"""

_PARTNER_LINES = f"""l AS (SELECT DISTINCT * FROM delivery_log
           WHERE {_CITY_RANGE} AND event = 'order'),
pl AS (SELECT l.*, p.chain, p.type FROM l JOIN partners p ON p.rest_id = l.rest_id AND p.city_id = l.city_id)"""

TOP_PARTNER_LTV_SQL = f"""
WITH {_PARTNER_LINES},
r AS (SELECT rest_id, chain, type, sum(revenue * commission) AS s FROM pl GROUP BY rest_id, chain, type)
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, rest_id) AS INTEGER) AS rank,
       rest_id, chain, type, {half_up("s", 2)} AS ltv
FROM r ORDER BY s DESC NULLS LAST, rest_id LIMIT 3
"""

TOP_DISH_LTV_SQL = f"""
WITH {_PARTNER_LINES},
r AS (SELECT rest_id, sum(revenue * commission) AS s FROM pl GROUP BY rest_id
      ORDER BY s DESC NULLS LAST, rest_id LIMIT 2),
d AS (SELECT chain, object_id, sum(revenue * commission) AS s FROM pl
      WHERE rest_id IN (SELECT rest_id FROM r) GROUP BY chain, object_id)
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, object_id) AS INTEGER) AS rank,
       chain, object_id, {half_up("s", 2)} AS ltv
FROM d ORDER BY s DESC NULLS LAST, object_id LIMIT 5
"""

TOP_DISH_NAMES_SQL = f"""
WITH {_PARTNER_LINES},
r AS (SELECT rest_id, sum(revenue * commission) AS s FROM pl GROUP BY rest_id
      ORDER BY s DESC NULLS LAST, rest_id LIMIT 2),
d AS (SELECT chain, name, spicy, fish, meat, sum(revenue * commission) AS s FROM pl JOIN dishes USING (rest_id, object_id)
      WHERE rest_id IN (SELECT rest_id FROM r) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, name, chain, spicy, fish, meat) AS INTEGER) AS rank,
       chain, name, spicy, fish, meat, {half_up("s", 2)} AS ltv
FROM d ORDER BY rank LIMIT 5
"""

CUISINE_REVENUE_SQL = f"""
WITH {_LINES}
SELECT p.type, l.city_id, count(DISTINCT l.rest_id) AS restaurants, count(DISTINCT l.order_id) AS orders,
       sum(l.revenue) AS revenue, sum(l.revenue * l.commission) AS commission_revenue,
       {half_up("sum(l.revenue * l.commission) / count(DISTINCT l.order_id)", 2)} AS commission_per_order
FROM lines l JOIN partners p ON p.rest_id = l.rest_id AND p.city_id = l.city_id
GROUP BY p.type, l.city_id
"""

CHAIN_CITY_LTV_SQL = f"""
WITH {_LINES}
SELECT p.chain, l.city_id, count(DISTINCT l.rest_id) AS restaurants, count(DISTINCT l.order_id) AS orders,
       sum(l.revenue * l.commission) AS ltv
FROM lines l JOIN partners p ON p.rest_id = l.rest_id AND p.city_id = l.city_id
GROUP BY p.chain, l.city_id
"""

RETENTION_BY_DAY_SQL = f"""
WITH d AS (SELECT user_id, datediff('day', first_date, log_date) AS day_since_install FROM delivery_log
           WHERE city_id = 1 AND first_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-24'
             AND log_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
c AS (SELECT CAST(day_since_install AS INTEGER) AS day_since_install, count(DISTINCT user_id) AS retained_users
      FROM d WHERE day_since_install BETWEEN 0 AND 7 GROUP BY 1)
SELECT day_since_install, retained_users,
       {half_up("retained_users / max(retained_users) OVER (ORDER BY day_since_install)", 2)} AS retention_rate
FROM c
"""

RETENTION_BY_CITY_SQL = f"""
WITH d AS (SELECT city_id, user_id, datediff('day', first_date, log_date) AS day_since_install FROM delivery_log
           WHERE first_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-24'
             AND log_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'),
c AS (SELECT city_id, CAST(day_since_install AS INTEGER) AS day_since_install, count(DISTINCT user_id) AS retained_users
      FROM d WHERE day_since_install BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT city_id, day_since_install, retained_users,
       {half_up("retained_users / max(retained_users) OVER (PARTITION BY city_id ORDER BY day_since_install)", 2)}
         AS retention_rate
FROM c
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT user_id, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
                  datediff('day', first_date, log_date) AS day_since_install FROM delivery_log
           WHERE city_id = 1 AND first_date BETWEEN DATE '2025-04-01' AND DATE '2025-07-24'
             AND log_date BETWEEN DATE '2025-04-01' AND DATE '2025-07-31'),
c AS (SELECT cohort_month, CAST(day_since_install AS INTEGER) AS day_since_install,
             count(DISTINCT user_id) AS retained_users
      FROM d WHERE day_since_install BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT cohort_month, day_since_install, retained_users,
       {half_up("retained_users / max(retained_users) OVER (PARTITION BY cohort_month ORDER BY day_since_install)", 2)}
         AS retention_rate
FROM c
"""

"""App sessions and the A/B test: engagement baselines, planning, checks and tests.

``app_sessions`` holds one row per session (some repeated exactly); sessions
with a NULL ``test_group`` are the pre-test history, 'A'/'B' the experiment.
Every statistic is reduced to counts per (arm, day) or per arm before any test
arithmetic, so the shuffles carry a handful of rows per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.expressions import ratio, round_half_up
from tallyspark.functions.stats import normal_cdf
from tallyspark.operators.experiments import (
    arm_user_counts,
    ceil_days,
    pooled_ttest,
    sample_size_per_arm,
    two_proportion_ztest,
)
from tallyspark.operators.joins import join_null_safe
from tallyspark.operators.ranking import top_k
from tallyspark.operators.relational import pivot_distinct
from tallyspark.plans.sqlcheck import half_up
from tallyspark.sources.tables import read_table

ARMS = ("A", "B")
FIRST_TEST_DAY = ("2025-10-14", "2025-10-14")
GOOD_SESSION_PAGES = 4
BALANCE_DIMENSIONS = ("device", "region")


def sessions_once(sessions: DataFrame) -> DataFrame:
    """Each session once (repeated rows of a session are identical)."""
    return sessions.dropDuplicates(["session_id"])


def history(sessions: DataFrame) -> DataFrame:
    return sessions_once(sessions.where(F.col("test_group").isNull()))


def test_sessions(sessions: DataFrame) -> DataFrame:
    return sessions_once(sessions.where(F.col("test_group").isin(list(ARMS))))


def _date_range(rng):
    return F.col("session_date").between(F.lit(dt.date.fromisoformat(rng[0])), F.lit(dt.date.fromisoformat(rng[1])))


# ---------------------------------------------------------------- baselines


def daily_registration(sessions: DataFrame) -> DataFrame:
    """Per history day: distinct users, registered sessions and their ratio (may exceed 1)."""
    return (
        history(sessions)
        .groupBy("session_date")
        .agg(F.count_distinct("user_id").alias("users"), F.sum("registration_flag").cast("long").alias("registered_sessions"))
        .withColumn("registration_ratio", ratio("registered_sessions", "users"))
    )


def session_depth(sessions: DataFrame) -> DataFrame:
    """History sessions per number of pages viewed."""
    return history(sessions).groupBy("page_counter").agg(F.count(F.lit(1)).alias("sessions"))


def history_segment_profile(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES) -> DataFrame:
    """Per (device, region) over the history before the test: the baseline of each segment.

    Users, sessions, sessions per user, mean pages per session, the share of
    good sessions (at least ``min_pages`` pages) and of sessions with a
    registration. Shows which segments carry the traffic and where the metric
    starts, before arms are compared. Sessions are counted once each.
    """
    stats = history(sessions).groupBy("device", "region").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg("page_counter").alias("mean_pages"),
        F.count_if(F.col("page_counter") >= min_pages).alias("_good"),
        F.count_if(F.col("registration_flag") == 1).alias("_registered"),
    )
    return stats.select(
        "device",
        "region",
        "users",
        "sessions",
        ratio("sessions", "users").alias("sessions_per_user"),
        "mean_pages",
        ratio("_good", "sessions").alias("good_rate"),
        ratio("_registered", "sessions").alias("registration_share"),
    )


def daily_good_session_rate(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES) -> DataFrame:
    """Daily share of history sessions with at least ``min_pages`` pages."""
    return (
        history(sessions)
        .groupBy("session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("page_counter") >= min_pages).alias("good_sessions"),
        )
        .withColumn("good_rate", ratio("good_sessions", "sessions"))
    )


def user_engagement_summary(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES) -> DataFrame:
    """Per user: sessions, active days, deep sessions, registration, first/last session, arms."""
    arms = F.array_sort(F.collect_set("test_group"))
    return (
        sessions_once(sessions)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("session_date").alias("active_days"),
            F.count_if(F.col("page_counter") >= min_pages).alias("good_sessions"),
            F.coalesce(F.max(F.col("registration_flag") == 1), F.lit(False)).alias("registered"),
            F.min("session_start_ts").alias("first_session"),
            F.max("session_start_ts").alias("last_session"),
            arms.alias("_arms"),
        )
        .withColumn("arms", F.when(F.size("_arms") > 0, F.array_join("_arms", ",")))
        .drop("_arms")
    )


RETENTION_DAYS = 8


def install_retention(sessions: DataFrame, horizon: int = RETENTION_DAYS) -> DataFrame:
    """Per install date: cohort users and the share with a session exactly 0..horizon-1 days later.

    Every session counts once, test sessions included. The offset is taken per
    row (session date minus that row's install date). Cohort sizes and the
    retained users per offset are both distinct counts, which Spark shuffles on
    (key, user) first, so one large cohort or one very active user does not
    land in a single task. Offsets without any returning user have no row.
    """
    rows = sessions_once(sessions).select(
        "user_id", "install_date", F.datediff("session_date", "install_date").cast("int").alias("day_since_install")
    )
    cohorts = rows.groupBy("install_date").agg(F.count_distinct("user_id").alias("cohort_users"))
    retained = (
        rows.where(F.col("day_since_install").between(0, horizon - 1))
        .groupBy("install_date", "day_since_install")
        .agg(F.count_distinct("user_id").alias("retained_users"))
    )
    return join_null_safe(retained, cohorts, ["install_date"]).select(
        "install_date",
        "day_since_install",
        "cohort_users",
        "retained_users",
        round_half_up(ratio("retained_users", "cohort_users"), 4).alias("retention_rate"),
    )


def most_active_user_sessions(sessions: DataFrame) -> DataFrame:
    """All sessions of the user with most distinct sessions (ties by user id)."""
    once = sessions_once(sessions)
    per_user = once.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    leader = top_k(per_user, [F.col("_n").desc(), F.col("user_id").asc()], 1).select("user_id")
    # one row: a broadcast semi-join
    return once.join(F.broadcast(leader), "user_id", "left_semi").select(*sessions.columns)


# ---------------------------------------------------------------- planning


def experiment_plan(
    sessions: DataFrame, effect: float = 0.03, alpha: float = 0.05, power: float = 0.8, ratio_: float = 1.0
) -> DataFrame:
    """Mean daily users of the history, per-arm sample size and days needed."""
    n = sample_size_per_arm(effect, alpha, power, ratio_)
    daily = sessions.where(F.col("test_group").isNull()).groupBy("session_date").agg(
        F.count_distinct("user_id").alias("_u")
    )
    return daily.agg(F.avg("_u").alias("mean_daily_users")).select(
        "mean_daily_users",
        F.lit(n).alias("n_per_arm"),
        F.lit(n).cast("double").alias("_n"),
    ).select(
        "mean_daily_users",
        "n_per_arm",
        F.ceil("_n").cast("long").alias("n_per_arm_ceil"),
        ceil_days(n, F.col("mean_daily_users")).alias("duration_days"),
    )


# ---------------------------------------------------------------- validity checks


def arm_balance(sessions: DataFrame, date_range=FIRST_TEST_DAY) -> DataFrame:
    """Users per arm in a day range and the percent difference between the arms."""
    counts = arm_user_counts(sessions.where(_date_range(date_range)), "test_group", "user_id", ARMS)
    total = F.col("users_a") + F.col("users_b")
    return counts.select(
        "users_a",
        "users_b",
        ratio("users_a", total).alias("share_a"),
        ratio("users_b", total).alias("share_b"),
        ratio(F.lit(100.0) * F.abs(F.col("users_a") - F.col("users_b")), "users_a").alias("diff_pct"),
    )


def arm_contamination(sessions: DataFrame) -> DataFrame:
    """Users with sessions in both arms, with their sessions per arm."""
    per_user = (
        sessions.where(F.col("test_group").isin(list(ARMS)))
        .groupBy("user_id")
        .agg(
            F.count_distinct(F.when(F.col("test_group") == ARMS[0], F.col("session_id"))).alias("sessions_a"),
            F.count_distinct(F.when(F.col("test_group") == ARMS[1], F.col("session_id"))).alias("sessions_b"),
        )
    )
    return per_user.where((F.col("sessions_a") > 0) & (F.col("sessions_b") > 0))


def covariate_balance(sessions: DataFrame, date_range=FIRST_TEST_DAY, dims=BALANCE_DIMENSIONS) -> DataFrame:
    """Distinct users per arm for each device and region value, and their share of the arm."""
    test = sessions.where(F.col("test_group").isin(list(ARMS)) & _date_range(date_range))
    stacked = test.select(
        "user_id",
        "test_group",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("_d"),
    ).select("user_id", "test_group", "_d.dimension", "_d.value")
    pairs = stacked.distinct()
    per_value = pairs.groupBy("dimension", "value").agg(
        F.count_if(F.col("test_group") == ARMS[0]).alias("users_a"),
        F.count_if(F.col("test_group") == ARMS[1]).alias("users_b"),
    )
    arm_totals = arm_user_counts(test, "test_group", "user_id", ARMS).select(
        F.col("users_a").alias("_ta"), F.col("users_b").alias("_tb")
    )
    out = join_null_safe(per_value, F.broadcast(arm_totals), [])
    return out.select(
        "dimension",
        "value",
        "users_a",
        "users_b",
        ratio("users_a", "_ta").alias("share_a"),
        ratio("users_b", "_tb").alias("share_b"),
    )


# ---------------------------------------------------------------- tests


def daily_sessions_ttest(sessions: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled Student test on daily distinct sessions of the arms."""
    daily = (
        sessions.where(F.col("test_group").isin(list(ARMS)))
        .groupBy("test_group", "session_date")
        .agg(F.count_distinct("session_id").alias("_c"))
    )
    per_arm = daily.agg(
        *[
            agg.alias(f"{name}_{arm.lower()}")
            for arm in ARMS
            for name, agg in (
                ("days", F.count_if(F.col("test_group") == arm)),
                ("mean", F.avg(F.when(F.col("test_group") == arm, F.col("_c")))),
                ("var", F.var_samp(F.when(F.col("test_group") == arm, F.col("_c")))),
            )
        ]
    )
    t = pooled_ttest(
        F.col("days_a"), F.col("mean_a"), F.col("var_a"), F.col("days_b"), F.col("mean_b"), F.col("var_b"), alpha
    )
    return per_arm.select(
        "days_a",
        "days_b",
        round_half_up("mean_a", 2).alias("mean_a"),
        round_half_up("mean_b", 2).alias("mean_b"),
        t["t_stat"].alias("t_stat"),
        t["p_value"].alias("p_value"),
        t["reject"].alias("reject"),
    )


def daily_arm_good_rate(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES) -> DataFrame:
    """Per test day and arm: sessions, users, good sessions and the good-session rate.

    The day-by-day view behind the overall z-test: whether arm B's lift holds
    on every day or comes from a few. Sessions are counted once each.
    """
    return (
        test_sessions(sessions)
        .groupBy("session_date", "test_group")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("page_counter") >= min_pages).alias("good_sessions"),
        )
        .withColumn("good_rate", ratio("good_sessions", "sessions"))
    )


def users_by_device_and_arm(sessions: DataFrame, date_range=FIRST_TEST_DAY) -> DataFrame:
    """Distinct test users per device in wide form, one column per arm; NULL where an arm has none."""
    test = test_sessions(sessions.where(_date_range(date_range)))
    return pivot_distinct(test, "device", "test_group", "user_id", ARMS).withColumnsRenamed({arm: f"users_{arm.lower()}" for arm in ARMS})


def experiment_decision(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES, alpha: float = 0.05) -> DataFrame:
    """Whether to adopt arm B: one row with the arms, the lift of good sessions and its test by user.

    A user's sessions are alike, so the standard error is that of a ratio over
    users, not over sessions. Users seen in both arms are left out and counted. The split
    test asks whether the arms could have equally many users. What can't be
    computed, such as with a missing arm, is NULL, and B is then not adopted.
    """
    good = F.col("page_counter") >= min_pages
    of = lambda arm, more=F.lit(True): F.count_if((F.col("test_group") == arm) & more)
    users = test_sessions(sessions).groupBy("user_id").agg(*[c for arm in ARMS for c in (of(arm).alias(f"n_{arm}"), of(arm, good).alias(f"m_{arm}"))])
    both = (F.col("n_A") > 0) & (F.col("n_B") > 0)

    def sums(arm: str) -> list[Column]:
        n, m = (F.when((F.col(f"n_{arm}") > 0) & ~both, F.col(f"{c}_{arm}")).cast("decimal(38,0)") for c in "nm")
        totals = {"users": F.count(n), "sessions": F.sum(n), "good": F.sum(m), "mm": F.sum(m * m), "mn": F.sum(m * n), "nn": F.sum(n * n)}
        return [F.coalesce(v, F.lit(0)).cast("decimal(38,0)").alias(f"{k}_{arm.lower()}") for k, v in totals.items()]

    def variance(arm: str) -> Column:
        n, m, mm, mn, nn = (F.col(f"{k}_{arm}") for k in ("sessions", "good", "mm", "mn", "nn"))
        # whole numbers: exactly zero when all users have the same rate
        squares = (n * n * mm - 2 * m * n * mn + m * m * nn).cast("double")
        u = F.col(f"users_{arm}").cast("double")
        return F.when(u > 1, u / (u - 1) * squares / F.pow(n.cast("double"), 4))

    gap = F.col("users_a") - F.col("users_b")
    split = ratio(gap * gap, F.col("users_a") + F.col("users_b"))
    return (
        users.agg(F.count_if(both).alias("excluded_users"), *sums("A"), *sums("B"))
        .withColumns({"rate_a": ratio("good_a", "sessions_a"), "rate_b": ratio("good_b", "sessions_b"), "std_error": F.sqrt(variance("a") + variance("b"))})
        .withColumn("z_stat", ratio(F.col("rate_a") - F.col("rate_b"), "std_error"))
        .withColumns({"p_value": normal_cdf(F.col("z_stat")), "split_p_value": 2 * normal_cdf(-F.sqrt(split))})
        .select(
            "excluded_users",
            *[F.col(c).cast("long").alias(c) for c in ("users_a", "users_b", "sessions_a", "sessions_b")],
            "rate_a",
            "rate_b",
            (100 * (F.col("rate_b") - F.col("rate_a"))).alias("lift_pct"),
            "std_error",
            "z_stat",
            "p_value",
            "split_p_value",
            F.coalesce((F.col("p_value") <= alpha) & (F.col("split_p_value") > alpha), F.lit(False)).alias("adopt"),
        )
    )


def _arm_counts(test: DataFrame, by: list[str], min_pages: int) -> DataFrame:
    good = F.col("page_counter") >= min_pages
    aggs = [
        F.count_if(F.col("test_group") == ARMS[0]).alias("n_a"),
        F.count_if(F.col("test_group") == ARMS[1]).alias("n_b"),
        F.count_if((F.col("test_group") == ARMS[0]) & good).alias("m_a"),
        F.count_if((F.col("test_group") == ARMS[1]) & good).alias("m_b"),
    ]
    return test.groupBy(*by).agg(*aggs) if by else test.agg(*aggs)


def good_session_ztest(sessions: DataFrame, min_pages: int = GOOD_SESSION_PAGES, alpha: float = 0.05) -> DataFrame:
    """One-sided pooled z-test that arm B has more sessions with ``min_pages``+ pages.

    Sessions are treated as independent trials.
    """
    counts = _arm_counts(test_sessions(sessions), [], min_pages)
    z = two_proportion_ztest(F.col("n_a"), F.col("m_a"), F.col("n_b"), F.col("m_b"), alpha)
    enough = (
        (F.col("m_a") > 10) & (F.col("n_a") - F.col("m_a") > 10) & (F.col("m_b") > 10) & (F.col("n_b") - F.col("m_b") > 10)
    )
    return counts.select(
        "n_a", "n_b", "m_a", "m_b",
        z["rate_a"].alias("rate_a"), z["rate_b"].alias("rate_b"), z["lift_pct"].alias("lift_pct"),
        enough.alias("enough"),
        z["z_stat"].alias("z_stat"), z["p_value"].alias("p_value"), z["reject"].alias("reject"),
    )


def segment_ztest(sessions: DataFrame, segment: str = "device", min_pages: int = GOOD_SESSION_PAGES, alpha: float = 0.05) -> DataFrame:
    """The good-session z-test per segment value; a segment missing an arm gets NULLs."""
    counts = _arm_counts(test_sessions(sessions), [segment], min_pages)
    z = two_proportion_ztest(F.col("n_a"), F.col("m_a"), F.col("n_b"), F.col("m_b"), alpha)
    both = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return counts.select(
        segment, "n_a", "n_b",
        *[F.when(both, z[c]).alias(c) for c in ("rate_a", "rate_b", "lift_pct", "z_stat", "p_value", "reject")],
    )


# ---------------------------------------------------------------- jobs


def _s(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_sessions")


def experiment_decision_job(spark: SparkSession, base: str) -> DataFrame:
    return experiment_decision(_s(spark, base))


def users_by_device_and_arm_job(spark: SparkSession, base: str) -> DataFrame:
    return users_by_device_and_arm(_s(spark, base))


def daily_registration_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_registration(_s(spark, base))


def session_depth_job(spark: SparkSession, base: str) -> DataFrame:
    return session_depth(_s(spark, base))


def history_segment_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return history_segment_profile(_s(spark, base))


def daily_good_session_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_good_session_rate(_s(spark, base))


def user_engagement_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return user_engagement_summary(_s(spark, base))


def install_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return install_retention(_s(spark, base))


def most_active_user_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return most_active_user_sessions(_s(spark, base))


def experiment_plan_job(spark: SparkSession, base: str) -> DataFrame:
    return experiment_plan(_s(spark, base))


def arm_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return arm_balance(_s(spark, base))


def arm_contamination_job(spark: SparkSession, base: str) -> DataFrame:
    return arm_contamination(_s(spark, base))


def covariate_balance_job(spark: SparkSession, base: str) -> DataFrame:
    return covariate_balance(_s(spark, base))


def daily_sessions_ttest_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_sessions_ttest(_s(spark, base))


def daily_arm_good_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_arm_good_rate(_s(spark, base))


def good_session_ztest_job(spark: SparkSession, base: str) -> DataFrame:
    return good_session_ztest(_s(spark, base))


def segment_ztest_by_device_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_ztest(_s(spark, base), "device")


def segment_ztest_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    """The good-session z-test per user region, to see in which regions arm B helps."""
    return segment_ztest(_s(spark, base), "region")


# ---------------------------------------------------------------- reference SQL

_HIST = "h AS (SELECT * FROM app_sessions WHERE test_group IS NULL QUALIFY row_number() OVER (PARTITION BY session_id) = 1)"

DAILY_REGISTRATION_SQL = f"""
WITH {_HIST}
SELECT session_date, count(DISTINCT user_id) AS users, CAST(sum(registration_flag) AS BIGINT) AS registered_sessions,
       sum(registration_flag) / count(DISTINCT user_id) AS registration_ratio
FROM h GROUP BY session_date
"""

SESSION_DEPTH_SQL = f"""
WITH {_HIST}
SELECT page_counter, count(DISTINCT session_id) AS sessions FROM h GROUP BY page_counter
"""

HISTORY_SEGMENT_PROFILE_SQL = f"""
WITH {_HIST}
SELECT device, region, count(DISTINCT user_id) AS users, count(*) AS sessions,
       count(*) / nullif(count(DISTINCT user_id), 0) AS sessions_per_user, avg(page_counter) AS mean_pages,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS good_rate,
       count(*) FILTER (WHERE registration_flag = 1) / count(*) AS registration_share
FROM h GROUP BY device, region
"""

DAILY_GOOD_SESSION_RATE_SQL = f"""
WITH {_HIST}
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS good_rate
FROM h GROUP BY session_date
"""

DAILY_ARM_GOOD_RATE_SQL = """
WITH t AS (SELECT * FROM app_sessions WHERE test_group IN ('A', 'B')
           QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
SELECT session_date, test_group, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS good_rate
FROM t GROUP BY session_date, test_group
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
WITH s AS (SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id) = 1)
SELECT user_id, count(*) AS sessions, count(DISTINCT session_date) AS active_days,
       count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       coalesce(bool_or(registration_flag = 1), false) AS registered,
       min(session_start_ts) AS first_session, max(session_start_ts) AS last_session,
       string_agg(DISTINCT test_group, ',' ORDER BY test_group) AS arms
FROM s GROUP BY user_id
"""

INSTALL_RETENTION_SQL = f"""
WITH s AS (SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id) = 1),
r AS (SELECT user_id, install_date, CAST(datediff('day', install_date, session_date) AS INTEGER) AS d FROM s),
c AS (SELECT install_date, count(DISTINCT user_id) AS cohort_users FROM r GROUP BY install_date),
a AS (SELECT install_date, d, count(DISTINCT user_id) AS retained_users FROM r WHERE d BETWEEN 0 AND 7
      GROUP BY install_date, d)
SELECT a.install_date, a.d AS day_since_install, c.cohort_users, a.retained_users,
       {half_up("a.retained_users / c.cohort_users", 4)} AS retention_rate
FROM a JOIN c ON c.install_date IS NOT DISTINCT FROM a.install_date
"""

MOST_ACTIVE_USER_SESSIONS_SQL = """
WITH s AS (SELECT * FROM app_sessions QUALIFY row_number() OVER (PARTITION BY session_id) = 1),
u AS (SELECT user_id FROM s GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT s.* FROM s WHERE user_id IN (SELECT user_id FROM u)
"""

USERS_BY_DEVICE_AND_ARM_SQL = """
SELECT device, nullif(count(DISTINCT user_id) FILTER (test_group = 'A'), 0) AS users_a, nullif(count(DISTINCT user_id) FILTER (test_group = 'B'), 0) AS users_b
FROM app_sessions WHERE test_group IN ('A', 'B') AND session_date = DATE '2025-10-14' GROUP BY device
"""

ARM_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT test_group, user_id FROM app_sessions
           WHERE test_group IN ('A', 'B') AND session_date BETWEEN DATE '2025-10-14' AND DATE '2025-10-14'),
c AS (SELECT count(*) FILTER (WHERE test_group = 'A') AS users_a, count(*) FILTER (WHERE test_group = 'B') AS users_b FROM t)
SELECT users_a, users_b, users_a / (users_a + users_b) AS share_a, users_b / (users_a + users_b) AS share_b,
       100.0 * abs(users_a - users_b) / users_a AS diff_pct
FROM c
"""

ARM_CONTAMINATION_SQL = """
SELECT user_id, count(DISTINCT session_id) FILTER (WHERE test_group = 'A') AS sessions_a,
       count(DISTINCT session_id) FILTER (WHERE test_group = 'B') AS sessions_b
FROM app_sessions WHERE test_group IN ('A', 'B') GROUP BY user_id
HAVING count(DISTINCT test_group) = 2
"""

COVARIATE_BALANCE_SQL = """
WITH t AS (SELECT * FROM app_sessions
           WHERE test_group IN ('A', 'B') AND session_date BETWEEN DATE '2025-10-14' AND DATE '2025-10-14'),
tot AS (SELECT count(DISTINCT user_id) FILTER (WHERE test_group = 'A') AS ta,
               count(DISTINCT user_id) FILTER (WHERE test_group = 'B') AS tb FROM t),
v AS (SELECT 'device' AS dimension, device AS value, test_group, user_id FROM t
      UNION ALL SELECT 'region', region, test_group, user_id FROM t),
c AS (SELECT dimension, value, count(DISTINCT user_id) FILTER (WHERE test_group = 'A') AS users_a,
             count(DISTINCT user_id) FILTER (WHERE test_group = 'B') AS users_b FROM v GROUP BY dimension, value)
SELECT dimension, value, users_a, users_b, users_a / ta AS share_a, users_b / tb AS share_b FROM c, tot
"""

EXPERIMENT_PLAN_SQL = f"""
WITH d AS (SELECT session_date, count(DISTINCT user_id) AS u FROM app_sessions WHERE test_group IS NULL GROUP BY 1),
m AS (SELECT avg(u) AS mean_daily_users, CAST({sample_size_per_arm(0.03)!r} AS DOUBLE) AS n FROM d)
SELECT mean_daily_users, n AS n_per_arm, CAST(ceil(n) AS BIGINT) AS n_per_arm_ceil,
       CAST(ceil(2 * n / mean_daily_users) AS BIGINT) AS duration_days FROM m
"""

import math

import pytest

from tallyspark.plans import sessions as s
from tests.oracle import assert_same, duck

CASES = [
    (s.daily_registration_job, s.DAILY_REGISTRATION_SQL),
    (s.session_depth_job, s.SESSION_DEPTH_SQL),
    (s.daily_good_session_rate_job, s.DAILY_GOOD_SESSION_RATE_SQL),
    (s.daily_arm_good_rate_job, s.DAILY_ARM_GOOD_RATE_SQL),
    (s.history_segment_profile_job, s.HISTORY_SEGMENT_PROFILE_SQL),
    (s.user_engagement_summary_job, s.USER_ENGAGEMENT_SUMMARY_SQL),
    (s.most_active_user_sessions_job, s.MOST_ACTIVE_USER_SESSIONS_SQL),
    (s.install_retention_job, s.INSTALL_RETENTION_SQL),
    (s.arm_balance_job, s.ARM_BALANCE_SQL),
    (s.arm_contamination_job, s.ARM_CONTAMINATION_SQL),
    (s.covariate_balance_job, s.COVARIATE_BALANCE_SQL),
    (s.experiment_plan_job, s.EXPERIMENT_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_sample_size_matches_known_value():
    from tallyspark.operators.experiments import sample_size_per_arm

    assert abs(sample_size_per_arm(0.03) - 17441.95) < 0.05


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _t_two_sided(t, df, steps=200000):
    # p = 2 * integral of the t density from |t| to infinity, by substitution x = |t| + u/(1-u)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    a = abs(t)
    total = 0.0
    h = 1.0 / steps
    for i in range(steps):
        u = (i + 0.5) * h
        x = a + u / (1 - u)
        total += c * (1 + x * x / df) ** (-(df + 1) / 2) / (1 - u) ** 2 * h
    return 2 * total


def test_ztest_against_direct_formula(spark, data_root):
    base = f"{data_root}/sf0.01"
    r = s.good_session_ztest_job(spark, base).first()
    p = (r.m_a + r.m_b) / (r.n_a + r.n_b)
    z = (r.m_a / r.n_a - r.m_b / r.n_b) / math.sqrt(p * (1 - p) * (1 / r.n_a + 1 / r.n_b))
    assert math.isclose(r.z_stat, z, rel_tol=1e-9)
    assert math.isclose(r.p_value, _phi(z), rel_tol=1e-7, abs_tol=1e-12)
    assert r.reject == (r.p_value <= 0.05)
    assert math.isclose(r.lift_pct, 100 * (r.m_b / r.n_b - r.m_a / r.n_a), rel_tol=1e-9)


def test_segment_ztest_missing_arm_is_null(spark):
    rows = [  # made-up sessions for the test
        ("u1", "s1", "A", "ios", 5), ("u2", "s2", "B", "ios", 2), ("u3", "s3", "A", "web", 4),
        ("u4", "s4", "A", "web", 1), ("u5", "s5", "B", "android", 6), ("u5", "s5", "B", "android", 6),
    ]
    df = spark.createDataFrame(rows, "user_id string, session_id string, test_group string, device string, page_counter int")
    out = {r.device: r for r in s.segment_ztest(df).collect()}
    assert out["web"].z_stat is None and out["web"].n_b == 0
    assert out["android"].n_b == 1 and out["android"].rate_a is None
    assert out["ios"].n_a == 1 and out["ios"].n_b == 1


def test_ttest_against_numeric_integral(spark, data_root):
    base = f"{data_root}/sf0.01"
    r = s.daily_sessions_ttest_job(spark, base).first()
    df = spark.read.parquet(f"{base}/app_sessions.parquet").toPandas()
    t = df[df.test_group.isin(["A", "B"])]
    daily = t.groupby(["test_group", "session_date"]).session_id.nunique()
    a, b = daily["A"].to_numpy(dtype=float), daily["B"].to_numpy(dtype=float)
    na, nb = len(a), len(b)
    sp2 = ((na - 1) * a.var(ddof=1) + (nb - 1) * b.var(ddof=1)) / (na + nb - 2)
    tstat = (b.mean() - a.mean()) / math.sqrt(sp2 * (1 / na + 1 / nb))
    assert (r.days_a, r.days_b) == (na, nb)
    assert math.isclose(r.t_stat, tstat, rel_tol=1e-9)
    assert math.isclose(r.p_value, _t_two_sided(tstat, na + nb - 2), rel_tol=1e-5)
    assert r.mean_a == round(a.mean() + 1e-12, 2) or abs(r.mean_a - a.mean()) < 0.006


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_region_ztest_matches_pandas(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.region: r for r in s.segment_ztest_by_region_job(spark, base).collect()}
    df = spark.read.parquet(f"{base}/app_sessions.parquet").toPandas()
    t = df[df.test_group.isin(["A", "B"])].drop_duplicates("session_id")
    t = t.assign(good=t.page_counter >= 4, region=t.region.where(t.region.notna(), None))
    assert len(got) == t.region.nunique(dropna=False)
    for region, g in t.groupby("region", dropna=False):
        key = None if not isinstance(region, str) else region
        r = got[key]
        a, b = g[g.test_group == "A"], g[g.test_group == "B"]
        assert (r.n_a, r.n_b) == (len(a), len(b))
        if len(a) and len(b):
            pa, pb = a.good.mean(), b.good.mean()
            pooled = (a.good.sum() + b.good.sum()) / (len(a) + len(b))
            se = math.sqrt(pooled * (1 - pooled) * (1 / len(a) + 1 / len(b)))
            if se > 0:
                z = (pa - pb) / se
                assert math.isclose(r.z_stat, z, rel_tol=1e-9, abs_tol=1e-12)
                p = 0.5 * (1 + math.erf(z / math.sqrt(2)))
                assert math.isclose(r.p_value, p, rel_tol=1e-6, abs_tol=1e-9)


def test_install_retention_matches_pandas(spark, data_root):
    base = f"{data_root}/odd"
    got = {(r.install_date, r.day_since_install): r for r in s.install_retention_job(spark, base).collect()}
    df = spark.read.parquet(f"{base}/app_sessions.parquet").toPandas().drop_duplicates("session_id")
    df["d"] = (df.session_date - df.install_date).map(lambda x: x.days)
    cohort = df.groupby("install_date").user_id.nunique()
    kept = df[(df.d >= 0) & (df.d <= 7)]
    retained = kept.groupby(["install_date", "d"]).user_id.nunique()
    assert len(got) == len(retained)
    for (day, offset), users in retained.items():
        r = got[(day, offset)]
        assert (r.cohort_users, r.retained_users) == (cohort[day], users)
        assert abs(r.retention_rate - users / cohort[day]) <= 0.00005 + 1e-12


def test_daily_arm_good_rate_sums_to_the_ztest_counts(spark, data_root):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_root}/odd/app_sessions.parquet")
    daily = s.daily_arm_good_rate(raw).groupBy("test_group").agg(F.sum("sessions").alias("n"), F.sum("good_sessions").alias("m"))
    per_arm = {r.test_group: (r.n, r.m) for r in daily.collect()}
    z = s.good_session_ztest(raw).collect()[0].asDict()
    assert per_arm["A"] == (z["n_a"], z["m_a"]) and per_arm["B"] == (z["n_b"], z["m_b"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_segments_add_up_to_the_history(spark, data_root, folder):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{data_root}/{folder}/app_sessions.parquet")
    seg = s.history_segment_profile(raw).select(
        F.sum("sessions").alias("n"), F.sum(F.round(F.col("good_rate") * F.col("sessions"))).alias("good")
    ).collect()[0]
    hist = raw.where(F.col("test_group").isNull())
    assert seg.n == hist.select(F.count_distinct("session_id")).collect()[0][0]
    daily_good = s.daily_good_session_rate(raw).select(F.sum("good_sessions")).collect()[0][0]
    assert int(seg.good) == daily_good

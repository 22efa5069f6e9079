"""A/B test statistics as column arithmetic over aggregated sufficient statistics.

Only counts, sums and sums of squares cross the shuffle; the test statistics
and p-values are computed on the resulting one-row (or one-row-per-segment)
frames.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.stats import normal_cdf, normal_quantile, student_t_two_sided_p


def sample_size_per_arm(effect: float, alpha: float = 0.05, power: float = 0.8, ratio: float = 1.0) -> float:
    """Per-arm n of a two-sided two-sample test on normal means, standardised effect.

    n = (1 + 1/ratio) * (z(1 - alpha/2) + z(power))^2 / effect^2.
    """
    if effect <= 0:
        raise ValueError("effect must be positive")
    z = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    return (1 + 1 / ratio) * z * z / (effect * effect)


def two_proportion_ztest(n_a: Column, m_a: Column, n_b: Column, m_b: Column, alpha: float = 0.05) -> dict[str, Column]:
    """One-sided pooled z-test of 'rate A smaller than rate B'.

    z = (rate_a - rate_b) / sqrt(p (1 - p) (1/n_a + 1/n_b)), p pooled;
    p-value = P(Z <= z). Arms missing give NULL statistics.
    """
    na, ma, nb, mb = (c.cast("double") for c in (n_a, m_a, n_b, m_b))
    rate_a = F.try_divide(ma, na)
    rate_b = F.try_divide(mb, nb)
    pooled = F.try_divide(ma + mb, na + nb)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb)))
    z = F.when((na > 0) & (nb > 0) & (se > 0), (rate_a - rate_b) / se)
    p = normal_cdf(z)
    return {
        "rate_a": rate_a,
        "rate_b": rate_b,
        "lift_pct": F.lit(100.0) * (rate_b - rate_a),
        "z_stat": z,
        "p_value": p,
        "reject": p <= F.lit(alpha),
    }


def pooled_ttest(
    n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column, alpha: float = 0.05
) -> dict[str, Column]:
    """Two-sided Student test with pooled sample variance, B minus A."""
    na, nb = n_a.cast("double"), n_b.cast("double")
    dof = na + nb - F.lit(2.0)
    sp2 = ((na - 1) * var_a + (nb - 1) * var_b) / dof
    t = F.when((dof > 0) & (sp2 > 0), (mean_b - mean_a) / F.sqrt(sp2 * (F.lit(1.0) / na + F.lit(1.0) / nb)))
    p = student_t_two_sided_p(t, dof)
    return {"t_stat": t, "p_value": p, "reject": p <= F.lit(alpha)}


def ceil_days(n_per_arm: float, mean_daily: Column) -> Column:
    """Days until two arms of ``n_per_arm`` users are full at the historical daily traffic."""
    return F.ceil(F.lit(2 * n_per_arm) / mean_daily).cast("long")


def arm_user_counts(sessions: DataFrame, arm: str, user: str, arms: tuple[str, str] = ("A", "B")) -> DataFrame:
    """One row: distinct users per arm (a user seen in both arms counts in both)."""
    pairs = sessions.where(F.col(arm).isin(list(arms))).select(arm, user).distinct()
    return pairs.agg(
        F.count_if(F.col(arm) == arms[0]).alias("users_a"),
        F.count_if(F.col(arm) == arms[1]).alias("users_b"),
    )



"""Distribution functions as Column expressions.

Spark has no built-in error function, so the normal and Student-t tails call
the special functions of the Apache Commons Math library that ships with Spark,
through the built-in ``reflect`` expression. ``reflect`` fails on NULL input, so
every call is guarded.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _guard(value: Column, *inputs: Column) -> Column:
    ok = None
    for c in inputs:
        part = c.isNotNull() & ~F.isnan(c)
        ok = part if ok is None else ok & part
    return F.when(ok, value)


def normal_cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z."""
    zd = z.cast("double")
    arg = -zd / F.lit(2.0**0.5)
    value = F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double") / F.lit(2.0)
    return _guard(value, zd)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic: I_{df/(df+t^2)}(df/2, 1/2)."""
    td = t.cast("double")
    dfd = df.cast("double")
    x = dfd / (dfd + td * td)
    value = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dfd / F.lit(2.0), F.lit(0.5)).cast("double")
    return _guard(F.when(dfd > 0, value), td, dfd)


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF of a parameter (a driver-side constant)."""
    return NormalDist().inv_cdf(p)

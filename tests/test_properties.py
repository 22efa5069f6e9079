import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.operators.summaries import share_within

values = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _disc(vals, p):
    s = sorted(vals)
    for r in range(1, len(s) + 1):
        if r / len(s) >= p:
            return s[r - 1]
    return s[-1]


@SETTINGS
@given(rows=values)
def test_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    probs = [0.1, 0.5, 0.99]
    lin = {(r.g, r.q_index): r.value for r in exact_quantiles(df, "v", probs, ["g"], "linear").collect()}
    disc = {(r.g, r.q_index): r.value for r in exact_quantiles(df, "v", probs, ["g"], "discrete").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(float(v))
    for g, vals in groups.items():
        for i, p in enumerate(probs):
            assert abs(lin[(g, i)] - float(np.quantile(vals, p))) < 1e-9
            assert disc[(g, i)] == _disc(vals, p)


@SETTINGS
@given(rows=values)
def test_shares_sum_to_one_and_dedupe_is_idempotent(spark, rows):
    df = spark.createDataFrame([(g, v) for g, v in rows], "g string, v long")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    totals = share_within(counts, "n", ["g"]).groupBy("g").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in totals)
    once = df.dropDuplicates()
    assert once.dropDuplicates().count() == once.count() == len(set(rows))

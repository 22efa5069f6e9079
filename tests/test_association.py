import math
import random

import numpy as np

from tallyspark.operators.association import (
    bivariate_normal_table,
    pair_chi2,
    phik_from_chi2,
    phik_matrix,
    rank_associations,
)
from tallyspark.plans import venues


def test_bivariate_table_is_a_distribution():
    t0 = bivariate_normal_table(0.0, 5, 4)
    assert abs(t0.sum() - 1) < 1e-9
    # independence: the table is the outer product of its margins
    assert np.allclose(t0, np.outer(t0.sum(1), t0.sum(0)), atol=1e-9)
    t9 = bivariate_normal_table(0.9, 5, 5)
    assert t9.trace() > t0.trace()


def test_phik_end_points():
    assert phik_from_chi2(0.5, 1000, 3, 3) == 0.0
    assert phik_from_chi2(2000.0, 1000, 3, 3) == 1.0
    assert phik_from_chi2(10.0, 100, 1, 3) is None
    mid = phik_from_chi2(100.0, 1000, 3, 3)
    assert 0 < mid < 1
    assert phik_from_chi2(200.0, 1000, 3, 3) > mid


def test_matrix_is_symmetric_and_detects_dependence(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        g = rng.choice(["a", "b", "c"])
        x = {"a": 1.0, "b": 5.0, "c": 9.0}[g] + rng.random()
        noise = rng.choice(["p", "q"])
        rows.append((g, noise, x if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "g string, noise string, x double")
    m = {(r.var_x, r.var_y): r.phik for r in phik_matrix(df, ["g", "noise"], ["x"]).collect()}
    assert m[("g", "x")] == m[("x", "g")]
    assert m[("g", "g")] == 1.0
    assert m[("g", "x")] > 0.8
    assert m[("noise", "x")] < 0.3
    ranked = rank_associations(df, "x", ["g", "noise"], ["x"]).orderBy("rank").collect()
    assert [r.attribute for r in ranked] == ["g", "noise"]


def test_venue_association_runs(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = venues.rating_association_rank_job(spark, base).collect()
    assert {r.attribute for r in out} == set(venues.PHIK_CATEGORICAL) | {"seats"}
    assert all(r.phik is None or 0 <= r.phik <= 1 for r in out)
    assert not any(math.isnan(r.phik) for r in out if r.phik is not None)


def _brute_chi2(pairs):
    a_levels = sorted({a for a, _ in pairs})
    b_levels = sorted({b for _, b in pairs})
    table = np.zeros((len(a_levels), len(b_levels)))
    for a, b in pairs:
        table[a_levels.index(a), b_levels.index(b)] += 1
    n = table.sum()
    expected = np.outer(table.sum(1), table.sum(0)) / n
    return float(((table - expected) ** 2 / expected).sum()), int(n), len(a_levels), len(b_levels)


def test_pair_chi2_matches_full_table(spark):
    rng = random.Random(11)
    # many levels on one side, a skewed hot level, a constant column and NULLs
    rows = []
    for i in range(3000):
        wide = f"w{rng.randrange(400)}" if rng.random() > 0.3 else "hot"
        small = rng.choice(["x", "y", "z"]) if wide != "hot" else rng.choice(["x", "x", "y"])
        rows.append((wide if i % 97 else None, small, "same"))
    df = spark.createDataFrame(rows, "wide string, small string, const string")
    got = {
        (r.var_x, r.var_y): r
        for r in phik_matrix(df, ["wide", "small", "const"], []).where("chi2 IS NOT NULL").collect()
    }
    for x, y in [("wide", "small"), ("wide", "const"), ("small", "const")]:
        pairs = [(r[["wide", "small", "const"].index(x)], r[["wide", "small", "const"].index(y)]) for r in rows]
        pairs = [p for p in pairs if p[0] is not None and p[1] is not None]
        chi2, n, r_levels, k_levels = _brute_chi2(pairs)
        row = got[(x, y)]
        assert row.n == n
        assert math.isclose(row.chi2, chi2, rel_tol=1e-9, abs_tol=1e-6)
        assert row.phik == phik_from_chi2(row.chi2, n, r_levels, k_levels)
    assert got[("wide", "const")].phik is None
    cells = spark.createDataFrame(
        [("p", "q", "a", "b", 5), ("p", "q", "a", "c", 1), ("p", "q", "d", "b", 2)],
        "var_x string, var_y string, a string, b string, cnt long",
    )
    (one,) = pair_chi2(cells).collect()
    assert (one.n, one.levels_a, one.levels_b) == (8, 2, 2)
    assert math.isclose(one.chi2, _brute_chi2([("a", "b")] * 5 + [("a", "c")] + [("d", "b")] * 2)[0], rel_tol=1e-12)


def test_matrix_with_an_empty_numeric_column_and_no_numeric_columns(spark):
    rows = [("a", "p", None), ("b", "q", None), ("a", "q", None), ("b", "p", None), (None, "p", None)]
    df = spark.createDataFrame(rows, "g string, h string, x double")
    m = {(r.var_x, r.var_y): r for r in phik_matrix(df, ["g", "h"], ["x"]).collect()}
    # a column without values pairs with nothing; only its diagonal remains
    assert ("g", "x") not in m and ("x", "g") not in m
    assert m[("x", "x")].phik == 1.0
    assert m[("g", "h")].n == 4
    only_categorical = {(r.var_x, r.var_y): r.phik for r in phik_matrix(df, ["g", "h"], []).collect()}
    assert only_categorical[("g", "h")] == m[("g", "h")].phik

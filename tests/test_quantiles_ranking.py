import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.quantiles import exact_quantiles, quantile_columns
from tallyspark.operators.ranking import PART_ID, equal_count_tiers, global_row_number, sorted_partitions, top_k


def _disc(values, p):
    s = sorted(values)
    n = len(s)
    for r in range(1, n + 1):
        if r / n >= p:
            return s[r - 1]
    return s[-1]


def test_global_row_number_is_a_permutation(spark):
    rows = [(i, random.Random(i).randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    out = global_row_number(df, [F.col("v"), F.col("id")], "rn").toPandas()
    assert sorted(out.rn) == list(range(1, 501))
    expect = sorted(rows, key=lambda r: (r[1], r[0]))
    got = out.sort_values("rn")
    assert list(got.id) == [r[0] for r in expect]


def test_tiers_follow_ntile(spark):
    df = spark.createDataFrame([(i, float(i % 17)) for i in range(103)], "id long, x double")
    order = [F.col("x").desc(), F.col("id")]
    # Spark's own single-task ntile window is the brute-force reference
    expected = df.withColumn("tier", F.ntile(10).over(Window.orderBy(*order))).toPandas()
    for source in (df, df.repartition(5), df.repartition(40)):
        out = equal_count_tiers(source, order, 10, "tier").toPandas()
        sizes = out.groupby("tier").size().sort_index().tolist()
        assert sizes == [11, 11, 11] + [10] * 7
        ordered = out.sort_values(["x", "id"], ascending=[False, True])
        assert ordered.tier.is_monotonic_increasing
        assert dict(zip(out.id, out.tier)) == dict(zip(expected.id, expected.tier))


def test_tiers_with_fewer_rows_than_tiers_and_empty_input(spark):
    few = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, None)], "id long, x double")
    out = {r.id: r.tier for r in equal_count_tiers(few, [F.col("x").asc_nulls_last(), F.col("id")], 10).collect()}
    assert out == {1: 1, 2: 2, 3: 3}
    empty = few.where(F.lit(False))
    assert equal_count_tiers(empty, [F.col("id")], 4).count() == 0


def test_quantiles_match_numpy_with_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([1, 2, 2, 3, 100]))) for _ in range(900)]
    rows += [("a", float(rng.randint(0, 1000))) for _ in range(37)]
    rows += [("one", 5.0), (None, 1.0), (None, 4.0), ("nulls", None), ("nan", float("nan")), ("nan", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]
    _check_groups(rows, exact_quantiles(df, "v", probs, ["g"], "linear").toPandas(),
                  exact_quantiles(df, "v", probs, ["g"], "discrete").toPandas(), probs)


def test_quantiles_of_groups_that_span_partitions(spark, many_partitions):
    rng = random.Random(4)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(3000)]
    rows += [(f"g{i % 7}", float(rng.randint(0, 50))) for i in range(140)] + [(None, 3.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    hot = sorted_partitions(df.distinct(), [F.col("g"), F.col("v")]).where("g = 'hot'")
    assert hot.select(PART_ID).distinct().count() > 10
    probs = [0.1, 0.5, 0.9]
    _check_groups(rows, exact_quantiles(df, "v", probs, ["g"], "linear").toPandas(),
                  exact_quantiles(df, "v", probs, ["g"], "discrete").toPandas(), probs)
    whole = [v for _, v in rows]
    assert quantile_columns(df, "v", {"q": 0.9}).first().q == float(np.quantile(whole, 0.9))


def _check_groups(rows, lin, disc, probs):
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(lin.g.where(lin.g.notna(), None)) == set(groups)
    for g, vals in groups.items():
        sel = lin[lin.g.isna()] if g is None else lin[lin.g == g]
        sel_d = disc[disc.g.isna()] if g is None else disc[disc.g == g]
        for p in probs:
            got = sel[np.isclose(sel.p, p)].value.iloc[0]
            assert math.isclose(got, float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
            got_d = sel_d[np.isclose(sel_d.p, p)].value.iloc[0]
            assert got_d == _disc(vals, p)


def test_quantile_columns_whole_table(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "v double")
    row = quantile_columns(df, "v", {"med": 0.5}).first()
    assert row.med == 2.5
    row = quantile_columns(df, "v", {"med": 0.5}, method="discrete").first()
    assert row.med == 2.0
    empty = df.where("v > 10")
    assert quantile_columns(empty, "v", {"med": 0.5}).first().med is None


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(20)], "id long, v long")
    out = top_k(df, [F.col("v").desc(), F.col("id")], 3).orderBy("rank").collect()
    assert [(r.id, r.rank) for r in out] == [(4, 1), (9, 2), (14, 3)]

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import (
    add_days,
    coerce_date,
    coerce_number,
    contains_all,
    cut,
    indicator,
    label_ranges,
    normal_cdf,
    ratio,
    round_half_up,
    student_t_two_sided_p,
)
from tallyspark.operators.cleaning import normalize_columns, snake_case
from tallyspark.sources.tables import read_csv


def test_coercion_edges(spark):
    texts = ["12", "-0.5", ".3", "2006.0", "1d", "NaN", "tbd", "unknown", " 1", "", None, "1e5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(coerce_number("t").alias("n")).collect()]
    assert got == [12.0, -0.5, 0.3, 2006.0, None, None, None, None, None, None, None, None]
    dates = spark.createDataFrame([("2013-02-05",), ("2013-13-45",), ("x",), (None,)], "d string")
    assert [r.d for r in dates.select(coerce_date("d").alias("d")).collect()] == [dt.date(2013, 2, 5), None, None, None]


def test_rounding_ratio_indicator(spark):
    df = spark.createDataFrame([(29, 200, 2.675), (1, 0, None)], "n long, d long, x double")
    rows = df.select(
        round_half_up(ratio("n", "d"), 2).alias("r"), round_half_up("x", 2).alias("x"), indicator(F.col("x") > 1).alias("i")
    ).collect()
    assert rows[0].r == 0.15 and rows[0].x == 2.68 and rows[0].i == 1
    assert rows[1].r is None and rows[1].i == 0


def test_cut_and_labels(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 29.9, 30.0, 80.0, 100.0, 101.0, None]], "v double")
    right = [r.b for r in df.select(cut("v", [0, 30, 80, float("inf")], ["a", "b", "c"]).alias("b")).collect()]
    assert right == [None, None, "a", "a", "b", "c", "c", None]
    left = [r.b for r in df.select(cut("v", [0, 30, 80, 100], ["a", "b", "c"], right=False).alias("b")).collect()]
    assert left == [None, "a", "a", "b", "c", None, None, None]
    bands = ((0, 30, "low", False), (30, 80, "medium", False), (80, 100, "high", True))
    labels = [r.b for r in df.select(label_ranges("v", bands, "no data").alias("b")).collect()]
    assert labels == ["no data", "low", "low", "medium", "high", "high", "no data", "no data"]
    with pytest.raises(ValueError):
        cut("v", [0, 1], ["a", "b"])


def test_add_days_and_flags(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 30), 3.0, "Ежедневно, КРУГЛОСУТОЧНО"), (dt.date(2018, 1, 1), None, None)],
                               "d date, n double, h string")
    rows = df.select(add_days("d", "n").alias("c"), contains_all("h", ["ежедневно", "круглосуточно"]).alias("f")).collect()
    assert rows[0].c == dt.date(2019, 1, 2) and rows[0].f is True
    assert rows[1].c is None and rows[1].f is False


def test_distribution_functions(spark):
    df = spark.createDataFrame([(0.0, 10.0), (-1.96, 30.0), (None, 5.0)], "z double, df double")
    rows = df.select(normal_cdf(F.col("z")).alias("p"), student_t_two_sided_p(F.col("z"), F.col("df")).alias("t")).collect()
    assert abs(rows[0].p - 0.5) < 1e-12 and abs(rows[0].t - 1.0) < 1e-12
    assert abs(rows[1].p - 0.5 * math.erfc(1.96 / math.sqrt(2))) < 1e-12
    assert abs(rows[1].t - 0.0594) < 1e-3
    assert rows[2].p is None and rows[2].t is None


def test_headers_and_csv(spark, scratch):
    assert snake_case("Year of Release") == "year_of_release" and snake_case("company  ID") == "company_id"
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A  b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)
    assert normalize_columns(df, {"A  b": "a_b_2"}).columns == ["a_b", "a_b_2"]
    path = f"{scratch}/games.csv"
    with open(path, "w", encoding="utf-8") as f:
        # made-up catalogue rows for the test
        f.write('Name,User Score,Genre\n"Orbit, the game",tbd,Action\nNova,NA,\n')
    got = read_csv(spark, path).collect()
    assert got[0]["Name"] == "Orbit, the game" and got[0]["User Score"] == "tbd"
    assert got[1]["User Score"] is None and got[1]["Genre"] is None


def test_round_half_up_treats_binary_noise_as_the_decimal_half(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(6651.299999999999, 20.0), (-0.145, 1.0), (1e30, 1.0), (float("nan"), 1.0), (None, 1.0)], "x double, d double")
    got = [r.r for r in df.select(round_half_up(F.col("x") / F.col("d"), 2).alias("r")).collect()]
    assert got[0] == 332.57 and got[1] == -0.15 and got[2] == 1e30
    assert got[3] != got[3] and got[4] is None

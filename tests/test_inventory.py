import duckdb
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import profiling, relational
from tallyspark.operators.sets import link_check
from tallyspark.plans import inventory as inv
from tallyspark.sources.tables import SOURCE_TABLES
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_inventory(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(inv.table_inventory_job(spark, base), duck(base), inv.TABLE_INVENTORY_SQL)


@pytest.mark.parametrize("folder", ["odd"])
def test_null_profile_and_keys_match_pandas(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    nulls = {(r.table_name, r.column_name): r for r in inv.null_profile_job(spark, base).collect()}
    keys = {r.table_name: r for r in inv.key_check_job(spark, base).collect()}
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        pdf = con.sql(f"SELECT * FROM read_parquet('{base}/{t}.parquet')").df()
        for c in pdf.columns:
            r = nulls[(t, c)]
            expected = int(con.sql(f"SELECT count(*) - count(\"{c}\") FROM read_parquet('{base}/{t}.parquet')").fetchall()[0][0])
            assert r.nulls == expected
            assert abs(r.null_share - expected / len(pdf)) < 1e-12
        first = pdf.columns[0]
        k = keys[t]
        assert k.key_column == first and k.rows == len(pdf)
        assert k.nulls == pdf[first].isna().sum()
        assert k.distinct == pdf[first].nunique()
        assert k.repeated == k.rows - k.nulls - k.distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_null_profile_and_keys_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(inv.null_profile_job(spark, base), duck(base), inv.NULL_PROFILE_SQL)
    assert_same(inv.key_check_job(spark, base), duck(base), inv.KEY_CHECK_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_links_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(inv.table_links_job(spark, base), duck(base), inv.TABLE_LINKS_SQL)


def test_link_without_rows_or_values(spark):
    column = lambda *values: spark.createDataFrame([(v,) for v in values], "k string")
    check = lambda child, parent: tuple(link_check(child, "k", parent, "k").first())
    assert check(column("a", "a", "A", "b ", None), column("a", "b", "b", None)) == (5, 1, 2, 2, 1)
    assert check(column(), column("a", None)) == (0, 0, 0, 0, 1)
    assert check(column(None), column()) == (1, 1, 0, 0, 0)


def _values_per_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_key_check_deals_many_values_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 500)
    # 3000 values once, one value 1000 times and 100 rows without a value
    value = F.when(F.col("id") < 3000, F.col("id")).when(F.col("id") < 4000, -1)
    df = spark.range(0, 4100, numPartitions=3).select(value.cast("string").alias("k"))
    assert tuple(profiling.key_check(df, "k", "t").first()) == ("t", "k", 4100, 100, 3001, 999, False)
    assert tuple(profiling.key_check(df.where("k >= 0"), "k", "t").first()) == ("t", "k", 3000, 0, 3000, 0, True)
    (values,) = profiling._value_rows(df, ["k"])
    assert _values_per_task(values) < 1000

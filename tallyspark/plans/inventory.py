"""Cross-table data profiling of all raw source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import profiling
from tallyspark.operators.sets import link_check
from tallyspark.sources.tables import SOURCE_TABLES, read_table, read_tables

#: Links between the tables: columns of child tables, and the parent column that each refers to.
TABLE_LINKS = {
    "purchases.id": "players.id",
    "delivery_log.rest_id": "partners.rest_id",
    "dishes.rest_id": "partners.rest_id",
    "delivery_log.object_id": "dishes.object_id",
    "adverts.id": "flats.id",
    "venue_prices.id": "venues.id",
    "company_rounds.funded_company_id": "company_rounds.company_id",
    "acquisitions.acquired_company_id": "company_rounds.company_id",
    "acquisitions.acquiring_company_id": "company_rounds.company_id",
    "people.company_id": "company_rounds.company_id",
    "education.person_id": "people.id",
}


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base, SOURCE_TABLES)


def table_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of every source table."""
    return profiling.table_inventory(_tables(spark, base))


def null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of every source table, largest share first."""
    return profiling.null_profile(_tables(spark, base)).orderBy(
        F.desc("null_share"), "table_name", "column_name"
    )


def key_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each table's first column is a usable key."""
    frames = [profiling.key_check(df, df.columns[0], name) for name, df in _tables(spark, base).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_links_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows and keys without a counterpart for every link between the tables, to read before joining them."""
    found = []
    for child, parent in TABLE_LINKS.items():
        (child_table, child_key), (parent_table, parent_key) = child.split("."), parent.split(".")
        counts = link_check(read_table(spark, base, child_table), child_key, read_table(spark, base, parent_table), parent_key)
        found.append(counts.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
    return reduce(DataFrame.unionAll, found)


def _tables_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in SOURCE_TABLES)


TABLE_INVENTORY_SQL = _tables_sql(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    "CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count"
)


NULL_PROFILE_SQL = _tables_sql(
    "SELECT '{t}' AS table_name, column_name, nulls, nulls / (SELECT count(*) FROM {t}) AS null_share "
    "FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"
)

# The first column of each source table, the one checked as a key.
FIRST_COLUMNS = {
    "players": "id",
    "purchases": "transaction_id",
    "partners": "rest_id",
    "delivery_log": "user_id",
    "flats": "id",
    "adverts": "id",
    "app_sessions": "user_id",
    "game_catalog": "name",
    "venues": "id",
    "venue_prices": "id",
    "company_rounds": "company_id",
    "acquisitions": "id",
}

KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows, count(*) - count({k}) AS nulls,
       count(DISTINCT {k}) AS distinct, count({k}) - count(DISTINCT {k}) AS repeated,
       count(*) = count({k}) AND count({k}) = count(DISTINCT {k}) AS is_key
FROM {t}"""
    for t, k in FIRST_COLUMNS.items()
)


def _link_sql(child: str, parent: str) -> str:
    (c, ck), (p, pk) = child.split("."), parent.split(".")
    missing = f"FROM {c} WHERE {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    return f"""SELECT '{child}' AS child, '{parent}' AS parent, (SELECT count(*) FROM {c}) AS rows,
       (SELECT count(*) FROM {c} WHERE {ck} IS NULL) AS nulls, (SELECT count(*) {missing}) AS orphan_rows,
       (SELECT count(DISTINCT {ck}) {missing}) AS orphan_keys,
       (SELECT count(DISTINCT {pk}) FROM {p} WHERE {pk} NOT IN (SELECT {ck} FROM {c} WHERE {ck} IS NOT NULL)) AS unused_keys"""


TABLE_LINKS_SQL = "\nUNION ALL\n".join(_link_sql(child, parent) for child, parent in TABLE_LINKS.items())

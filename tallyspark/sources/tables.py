"""Reading the raw tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Reads are lazy, so
Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The raw tables of the six product areas, in their documented order.
SOURCE_TABLES = (
    "players",
    "purchases",
    "partners",
    "delivery_log",
    "flats",
    "adverts",
    "app_sessions",
    "game_catalog",
    "venues",
    "venue_prices",
    "company_rounds",
    "acquisitions",
)

# Text that pandas-style CSV readers treat as missing.
DEFAULT_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Quotes inside quoted fields are doubled, and white space is part of the value.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

STORED_ORDER = "_stored_order"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def with_stored_order(scan: DataFrame, name: str = STORED_ORDER) -> DataFrame:
    """Add a column that sorts rows in the order they are stored.

    On a file scan it uses the file path and the row index inside the file,
    so "keep the first row" logic does not depend on how Spark splits or
    schedules the scan. Other frames (built in memory) fall back to their
    partition order.
    """
    try:
        return scan.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        return scan.withColumn(
            name, F.struct(F.lit("").alias("file_path"), F.monotonically_increasing_id().alias("row_index"))
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
) -> DataFrame:
    """Header CSV with quoted fields, line breaks included; listed tokens become NULL in every column.

    Fields are read as text, so a token counts as missing whatever the column's
    type is. With a schema the header must name its columns in order, and the
    rest is cast: text that is no value of the type fails the read. Without one, every
    column stays text, so dirty numeric columns can be coerced explicitly.
    """
    reader = spark.read.options(**CSV_FORM, multiLine=True)
    if schema is None:
        wanted = text = reader.csv(path).schema
    else:
        wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        text = StructType([StructField(f.name, StringType()) for f in wanted])
    df = reader.schema(text).option("enforceSchema", False).csv(path)
    cells = [F.col(f"`{f.name}`") for f in wanted]
    return df.select(*[F.when(~c.isin(list(missing_tokens)), c).cast(f.dataType).alias(f.name) for c, f in zip(cells, wanted)])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Header CSV that ``read_csv`` reads back unchanged; NULL is an empty field.

    A file with quoted line breaks is read by one task, so files stay small.
    """
    df.write.options(**CSV_FORM, maxRecordsPerFile=rows_per_file).csv(path)

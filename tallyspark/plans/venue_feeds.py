"""Venue data as it arrives: CSV exports, and schedules written as free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.published import new_version, publish, tables_folder
from tallyspark.sources.tables import read_csv, read_table, write_csv

VENUE_SCHEMA = "id string, name string, address string, district string, category string, hours string, rating double, chain int, seats double"

# Monday to Sunday as schedules abbreviate them, and the words for "daily", "around the clock" and "break".
WEEKDAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
DAILY, ALL_DAY, BREAK = "ежедневно", "круглосуточно", "перерыв"

_DAY = f"(?:{'|'.join(WEEKDAYS)})"
_DAYS = f"{DAILY}|{_DAY}(?:-{_DAY})?(?:,{_DAY}(?:-{_DAY})?)*"
_CLOCK = "(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)"
OPEN_PART = f"^({_DAYS})[ ,]({_CLOCK}-{_CLOCK}|{ALL_DAY})$"
BREAK_PART = f"^{BREAK} {_CLOCK}-{_CLOCK}$"


def import_venues(spark: SparkSession, path: str) -> DataFrame:
    """The typed venue table from header CSV files; the usual marks of missing values become NULL."""
    return read_csv(spark, path, VENUE_SCHEMA)


def schedule_parts(hours: Column) -> Column:
    """The parts between semicolons, in lower case, with plain dashes and single spaces."""
    spaced = F.regexp_replace(F.lower(hours), r"[\s\x{A0}\x{2009}\x{202F}]+", " ")
    dashed = F.regexp_replace(spaced, r"[\x{2010}-\x{2015}\x{2212}]", "-")
    return F.split(F.trim(F.regexp_replace(dashed, " ?([-,;:]) ?", "$1")), ";")


def _minutes(clock: Column) -> Column:
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def _weekdays(days: Column) -> Column:
    number = lambda day: F.array_position(F.array(*map(F.lit, WEEKDAYS)), day).cast("int")

    def spread(item: Column) -> Column:
        first, last = number(F.substring(item, 1, 2)), number(F.substring(item, -2, 2))
        through = F.sequence(first, F.when(last < first, last + 7).otherwise(last))
        return F.transform(through, lambda d: (d - 1) % 7 + 1)

    return F.when(days == DAILY, F.sequence(F.lit(1), F.lit(7))).otherwise(F.flatten(F.transform(F.split(days, ","), spread)))


def _openings(part: Column) -> Column:
    """(weekday, opens, closes) of every day that a part names."""
    days, times = (F.regexp_extract(part, OPEN_PART, k) for k in (1, 2))
    opens = F.when(times == ALL_DAY, 0).otherwise(_minutes(times))
    until = F.when(times == ALL_DAY, 24 * 60).otherwise(_minutes(F.substring(times, 7, 5)))
    closes = F.when(until <= opens, until + 24 * 60).otherwise(until)
    return F.transform(_weekdays(days), lambda day: F.struct(day.alias("weekday"), opens.alias("opens"), closes.alias("closes")))


def _parsed(venues: DataFrame) -> DataFrame:
    parsed = venues.where(F.col("hours").isNotNull()).withColumn("_parts", schedule_parts(F.col("hours")))
    return parsed.withColumn("_known", F.forall("_parts", lambda p: p.rlike(OPEN_PART) | p.rlike(BREAK_PART)))


def opening_hours(venues: DataFrame) -> DataFrame:
    """One row per venue, weekday (1 is Monday) and distinct time, in minutes after the day's midnight.

    A closing time that isn't after the opening time is on the next day. Breaks
    give no rows but set ``has_break``. Venues without a schedule, and those in
    ``unknown_schedules``, have no rows. Each row is worked out from one venue, so nothing is shuffled.
    """
    known = _parsed(venues).where("_known")
    times = F.array_distinct(F.flatten(F.transform(F.filter("_parts", lambda p: p.rlike(OPEN_PART)), _openings)))
    return known.select("id", F.exists("_parts", lambda p: p.rlike(BREAK_PART)).alias("has_break"), F.explode(times).alias("t")).select(
        "id", "t.weekday", "t.opens", "t.closes", "has_break"
    )


def unknown_schedules(venues: DataFrame) -> DataFrame:
    """Venues of whose schedule any part has another form."""
    return _parsed(venues).where(~F.col("_known")).select(*venues.columns)


# ---------------------------------------------------------------- jobs


def venues_csv_import_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the venues as CSV and load them from there."""
    path = new_version(f"{tables_folder(spark)}/venues_csv")
    write_csv(read_table(spark, base, "venues"), path)
    return import_venues(spark, path)


def venue_opening_hours_job(spark: SparkSession, base: str) -> DataFrame:
    """Opening hours; venues with an unknown form of schedule go to quarantine."""
    venues = read_table(spark, base, "venues")
    publish(unknown_schedules(venues), f"{tables_folder(spark)}/venue_schedules_quarantine")
    return opening_hours(venues)


# ---------------------------------------------------------------- reference SQL

VENUES_CSV_IMPORT_SQL = """
SELECT * REPLACE (CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, CASE WHEN isnan(seats) THEN NULL ELSE seats END AS seats)
FROM (SELECT id, name, address, district, category, hours, rating, chain, seats FROM venues)
"""

VENUE_OPENING_HOURS_SQL = """
WITH part AS (
  SELECT id, unnest(string_split(replace(lower(hours), '–', '-'), '; ')) AS p FROM venues WHERE hours IS NOT NULL
), day AS (
  SELECT * FROM (VALUES ('пн', 1), ('вт', 2), ('ср', 3), ('чт', 4), ('пт', 5), ('сб', 6), ('вс', 7)) AS d(name, weekday)
), item AS (
  SELECT id, regexp_extract(p, '[0-9]{2}:.*|круглосуточно') AS time,
    unnest(string_split(replace(rtrim(regexp_replace(p, '([0-9]{2}:.*|круглосуточно)', ''), ', '), 'ежедневно', 'пн-вс'), ',')) AS days
  FROM part WHERE p NOT LIKE 'перерыв%'
), span AS (
  SELECT id, time, a.weekday AS first, b.weekday AS last
  FROM item JOIN day a ON a.name = left(days, 2) JOIN day b ON b.name = right(days, 2)
), clock AS (
  SELECT DISTINCT id, weekday,
    CASE WHEN time = 'круглосуточно' THEN 0 ELSE CAST(time[1:2] AS INT) * 60 + CAST(time[4:5] AS INT) END AS opens,
    CASE WHEN time = 'круглосуточно' THEN 1440 ELSE CAST(time[7:8] AS INT) * 60 + CAST(time[10:11] AS INT) END AS until
  FROM span JOIN day ON CASE WHEN first <= last THEN weekday BETWEEN first AND last ELSE weekday >= first OR weekday <= last END
)
SELECT id, weekday, opens, CASE WHEN until <= opens THEN until + 1440 ELSE until END AS closes,
  id IN (SELECT id FROM part WHERE p LIKE 'перерыв%') AS has_break
FROM clock
"""

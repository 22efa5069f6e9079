"""CSV imports and schedules, on the tables and on made-up odd rows."""

import pytest

from tallyspark.plans import venue_feeds as vf
from tallyspark.sources.published import publish, read_published
from tallyspark.sources.tables import DEFAULT_MISSING_TOKENS, read_csv, write_csv
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(vf.venues_csv_import_job, vf.VENUES_CSV_IMPORT_SQL), (vf.venue_opening_hours_job, vf.VENUE_OPENING_HOURS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)
    assert job(spark, base).count() > 0  # a second run finds its own place


TEXTS = [
    "Кафе «Мир», зал 2", 'say "yes"', '"', '""', '"quoted"', "back\\slash", "ends with \\", '\\"', "two\nlines", "two\r\nlines", "two\rlines", "\n", " lead", "trail ", "\t", "  ",
    "007", "1e3", "Null", "na", "NA ", ",", "#note", "'single'", "a;b", " ",
]


def test_every_text_survives_the_csv_files(spark, scratch):
    rows = [(str(k), t, "x", None, "d", t, 4.1 if k % 2 else None, k, 0.1 + 0.2) for k, t in enumerate(TEXTS)]
    rows += [(f"m{k}", t, "x", None, "d", t, None, None, None) for k, t in enumerate(DEFAULT_MISSING_TOKENS)]
    venues = spark.createDataFrame(rows, vf.VENUE_SCHEMA)
    write_csv(venues.repartition(3), f"{scratch}/csv", rows_per_file=7)
    loaded = vf.import_venues(spark, f"{scratch}/csv")
    assert loaded.schema == venues.schema
    missing = lambda r: tuple(None if v in DEFAULT_MISSING_TOKENS else v for v in r)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(missing, rows))


def test_marks_of_missing_numbers_and_wrong_headers(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as file:
        file.write("id,seats\n1,NaN\n2,#N/A\n3,12.5\n4,\n")
    assert [r.seats for r in read_csv(spark, f"{scratch}/export.csv", "id int, seats double").orderBy("id").collect()] == [None, None, 12.5, None]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, f"{scratch}/export.csv", "id int, price double").collect()


def test_schedules(spark):
    cases = {
        "пн-пт 11:00–02:00": ([(d, 660, 1560) for d in range(1, 6)], False),
        "СБ - ПН,  10:00 — 22:00 ; перерыв 13:00-14:00": ([(d, 600, 1320) for d in (6, 7, 1)], True),
        "ежедневно,круглосуточно": ([(d, 0, 1440) for d in range(1, 8)], False),
        "пн,ср-чт 09:00-12:00; пн 09:00-12:00; пн 13:00-24:00": ([(1, 540, 720), (3, 540, 720), (4, 540, 720), (1, 780, 1440)], False),
        "перерыв 13:00-14:00": ([], True),
        None: ([], False),
    }
    unknown = ["", "по записи", "пн-пт 9:00-18:00", "пн-пт 09:00-18:00; закрыто", "пн-пт 09:00-25:00", "пн пт 09:00-18:00"]
    venues = spark.createDataFrame([(str(k), h) for k, h in enumerate([*cases, *unknown])], "id string, hours string")
    found = {}
    for r in vf.opening_hours(venues).collect():
        found.setdefault(r.id, []).append((r.weekday, r.opens, r.closes, r.has_break))
    assert {k: sorted(v) for k, v in found.items()} == {str(k): sorted((*t, pause) for t in times) for k, (times, pause) in enumerate(cases.values()) if times}
    assert {r.hours for r in vf.unknown_schedules(venues).collect()} == set(unknown)


def test_readers_take_the_newest_finished_version(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{scratch}/table")
    for n in (3, 5):
        assert publish(spark.range(n), f"{scratch}/table").count() == n
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/version=999999999999999-x")
    assert read_published(spark, f"{scratch}/table").count() == 5

"""Built tables are published with their reports and quarantines, and a second run replaces them."""

import pytest

from tallyspark.plans import catalog, game_shop, listings, venues
from tallyspark.sources.published import read_published
from tests.oracle import assert_same, duck


@pytest.fixture
def odd(spark, data_root):
    return lambda *names: [spark.read.parquet(f"{data_root}/odd/{n}.parquet") for n in names]


def test_catalogue_and_audit(spark, odd, scratch):
    (raw,) = odd("game_catalog")
    catalog.build_catalog(raw, scratch)
    table = catalog.build_catalog(raw, scratch)
    assert set(read_published(spark, f"{scratch}/game_catalog").inputFiles()) == set(table.inputFiles())
    assert read_published(spark, f"{scratch}/game_catalog_audit").collect() == catalog.cleaning_audit(raw).collect()


def test_venues_and_repeats(spark, odd, scratch):
    raw, prices = odd("venues", "venue_prices")
    table = venues.build_venues(raw, prices, scratch)
    report = read_published(spark, f"{scratch}/venues_prepared_report").first()
    assert (report.venues, report.repeats_removed) == (raw.count(), raw.count() - table.count())


def test_trimmed_flats_and_bounds(spark, odd, data_root, scratch):
    (flats,) = odd("flats")
    table = listings.build_trimmed_flats(flats, scratch)
    assert table.count() == listings.trim_flats(flats).count()
    assert_same(read_published(spark, f"{scratch}/flats_trimmed_bounds"), duck(f"{data_root}/odd"), listings.LISTING_TRIM_BOUNDS_SQL)


def test_enriched_adverts_by_year_and_those_without_a_flat(spark, odd, scratch):
    flats, adverts = odd("flats", "adverts")
    few = flats.where("id % 3 <> 0")
    table = listings.build_enriched_listings(few, adverts, scratch)
    assert table.columns == listings.enriched_listings(few, adverts).columns
    assert any("publication_year=2017" in name for name in table.inputFiles())
    lost = read_published(spark, f"{scratch}/listings_enriched_quarantine")
    assert lost.count() == adverts.join(few, "id", "left_anti").count() > 0


def test_profile_and_key(spark, odd, scratch):
    players, purchases = odd("players", "purchases")
    profile = {(r.table_name, r.column_name): r for r in game_shop.build_data_profile(players, purchases, scratch).collect()}
    ids = players.select("id").toPandas().id
    own = profile["players", "id"]
    assert (own.rows, own.nulls, own.distinct_values) == (len(ids), ids.isna().sum(), ids.nunique())
    key = read_published(spark, f"{scratch}/player_key").first()
    assert key.is_key == (not ids.isna().any() and ids.is_unique)

"""Results do not depend on ANSI mode: parsing never relies on failing casts."""

import pytest

from compare import data_dir, duckdb_views, mismatches
from estateprep.plans import jobs, prepare
from estateprep.plans import reference_sql as sql

CASES = {
    "parse_listing_prices": sql.PARSED_LISTING_PRICES_SQL,
    "parse_sold_dates": sql.PARSED_SOLD_DATES_SQL,
    "normalize_postal_codes": sql.NORMALIZED_POSTAL_CODES_SQL,
    "derive_listing_features": sql.DERIVED_LISTING_FEATURES_SQL,
    "clean_listings": sql.CLEAN_LISTINGS_SQL,
    "ingest_listing_feed": sql.INGESTED_LISTING_FEED_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_results_without_ansi(spark, monkeypatch, name):
    monkeypatch.setattr(prepare, "_CLEANED", {})
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        folder = data_dir("odd")
        problems = mismatches(getattr(jobs, name)(spark, folder), duckdb_views(folder), CASES[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert not problems, "\n".join(problems)

"""Every job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from compare import data_dir, duckdb_views, mismatches
from estateprep.plans import jobs
from estateprep.plans import reference_sql as sql

CASES = {
    "normalize_postal_codes": sql.NORMALIZED_POSTAL_CODES_SQL,
    "store_zip_set": sql.STORE_ZIP_SET_SQL,
    "near_store_flag": sql.NEAR_STORE_FLAG_SQL,
    "zip_coordinate_lookup": sql.ZIP_COORDINATE_LOOKUP_SQL,
    "coordinate_coverage": sql.COORDINATE_COVERAGE_SQL,
    "near_store_median_price": sql.NEAR_STORE_MEDIAN_PRICE_SQL,
    "parse_listing_prices": sql.PARSED_LISTING_PRICES_SQL,
    "parse_sold_dates": sql.PARSED_SOLD_DATES_SQL,
    "derive_listing_features": sql.DERIVED_LISTING_FEATURES_SQL,
    "drop_incomplete_listings": sql.COMPLETE_LISTINGS_SQL,
    "incomplete_listing_reasons": sql.INCOMPLETE_LISTING_REASONS_SQL,
    "price_validity_totals": sql.PRICE_VALIDITY_TOTALS_SQL,
    "stage_counts": sql.STAGE_COUNTS_SQL,
    "bed_bath_price_medians": sql.BED_BATH_PRICE_MEDIANS_SQL,
    "bed_bath_first_price": sql.BED_BATH_FIRST_PRICE_SQL,
    "global_valid_price_median": sql.GLOBAL_VALID_PRICE_MEDIAN_SQL,
    "with_group_median": sql.WITH_GROUP_MEDIAN_SQL,
    "impute_price_group_median": sql.IMPUTED_PRICE_GROUP_MEDIAN_SQL,
    "impute_price_global_median": sql.IMPUTED_PRICE_GLOBAL_MEDIAN_SQL,
    "price_imputation_audit": sql.PRICE_IMPUTATION_AUDIT_SQL,
    "impute_lot_sold_median": sql.IMPUTED_LOT_SOLD_MEDIAN_SQL,
    "clean_listings": sql.CLEAN_LISTINGS_SQL,
    "assemble_feature_vectors": sql.ASSEMBLED_FEATURE_VECTORS_SQL,
    "robust_feature_stats": sql.ROBUST_FEATURE_STATS_SQL,
    "standard_feature_stats": sql.STANDARD_FEATURE_STATS_SQL,
    "split_exact": sql.EXACT_SPLIT_SQL,
    "split_random": sql.RANDOM_SPLIT_SQL,
    "robust_scale_fit_apply": sql.ROBUST_SCALE_FIT_APPLY_SQL,
    "standard_scale_fit_apply": sql.STANDARD_SCALE_FIT_APPLY_SQL,
    "prepare_robust": sql.PREPARED_ROBUST_SQL,
    "prepare_robust_global_median": sql.PREPARED_ROBUST_GLOBAL_MEDIAN_SQL,
    "export_training_csv": sql.PREPARED_ROBUST_SQL,
    "validate_listing_inputs": sql.VALIDATED_INPUTS_SQL,
    "ingest_listing_feed": sql.INGESTED_LISTING_FEED_SQL,
    "listing_feed_rejects": sql.LISTING_FEED_REJECTS_SQL,
    "repeated_listing_records": sql.REPEATED_LISTING_RECORDS_SQL,
    "latest_listing_per_property": sql.LATEST_LISTINGS_SQL,
    "broker_listing_skew": sql.BROKER_LISTING_SKEW_SQL,
    "listing_status_normalized": sql.LISTING_STATUS_SQL,
    "geocode_city_state": sql.GEOCODED_PLACES_SQL,
    "nearest_store_distance": sql.NEAREST_STORE_SQL,
}

DATA_SETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, data_set):
    folder = data_dir(data_set)
    con = duckdb_views(folder)
    problems = mismatches(getattr(jobs, name)(spark, folder), con, CASES[name])
    assert not problems, "\n".join(problems)

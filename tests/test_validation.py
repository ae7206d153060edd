"""Input checks stop a preparation before anything is written."""

import os

import pytest

from estateprep.operators.validate import InputValidationError, validate_inputs
from estateprep.plans import prepare


def _write_inputs(spark, folder, centroid_zips):
    # Made-up listings, stores and centroids.
    spark.createDataFrame(
        [(1, "100", 2.0, 1.0, 0.5, "08431", 900.0, None)],
        "listing_id bigint, price string, bed double, bath double, acre_lot double, "
        "zip_code string, house_size double, prev_sold_date string",
    ).write.parquet(f"{folder}/realty_listings.parquet")
    spark.createDataFrame([("08431",)], "zip string").write.parquet(f"{folder}/store_locations.parquet")
    spark.createDataFrame(
        [(z, 40.0, -74.0) for z in centroid_zips], "zip string, lat double, lng double"
    ).write.parquet(f"{folder}/zip_centroids.parquet")


def test_duplicate_centroid_codes_fail_the_check(spark, scratch):
    _write_inputs(spark, scratch, ["08431", "8431.0", "10001"])
    report = {(r["table_name"], r["check"]): r for r in validate_inputs(spark, scratch).collect()}
    assert len(report) == 7
    assert not report[("zip_centroids", "unique_code")]["passed"]
    assert report[("zip_centroids", "unique_code")]["offending"] == 2
    assert all(r["passed"] for k, r in report.items() if k[1] != "unique_code")
    with pytest.raises(InputValidationError):
        prepare.load_cleaned(spark, scratch)


def test_missing_table_is_reported(spark, scratch):
    _write_inputs(spark, scratch, ["08431"])
    report = {(r["table_name"], r["check"]): r["passed"] for r in validate_inputs(spark, scratch + "/none").collect()}
    assert report[("realty_listings", "present")] is False and report[("zip_centroids", "unique_code")] is False


def test_unreadable_table_is_reported(spark, scratch):
    _write_inputs(spark, scratch, ["00601"])
    os.makedirs(f"{scratch}/other/realty_listings.parquet")
    report = validate_inputs(spark, f"{scratch}/other").where("check = 'present'")
    assert not any(r["passed"] for r in report.collect())

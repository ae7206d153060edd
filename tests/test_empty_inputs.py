"""Every job runs on inputs without listings, and gives empty or zero results."""

import pytest

from estateprep.plans import jobs, prepare

LISTING_SCHEMA = (
    "listing_id bigint, property_id bigint, brokered_by bigint, status string, price string, "
    "bed double, bath double, acre_lot double, street string, city string, state string, "
    "zip_code string, house_size double, prev_sold_date string, captured_at timestamp, "
    "ingested_at timestamp, feed_file string"
)


@pytest.fixture()
def empty_folder(spark, scratch):
    # Made-up lookups; the listings table has no rows.
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(f"{scratch}/realty_listings.parquet")
    spark.createDataFrame([("08431",)], "zip string").write.parquet(f"{scratch}/store_locations.parquet")
    spark.createDataFrame([("08431", 40.0, -74.0)], "zip string, lat double, lng double").write.parquet(
        f"{scratch}/zip_centroids.parquet"
    )
    spark.createDataFrame([], "line_id bigint, feed_file string, line_no int, line string").write.parquet(
        f"{scratch}/listing_feed_lines.parquet"
    )
    return scratch


NAMES = [
    "near_store_median_price", "price_validity_totals", "stage_counts", "bed_bath_price_medians",
    "global_valid_price_median", "approx_global_price_median", "impute_price_group_median",
    "impute_price_group_first", "impute_lot_sold_median", "clean_listings", "robust_feature_stats",
    "standard_feature_stats", "split_exact", "split_random", "prepare_robust", "prepare_standard",
    "export_training_csv", "export_single_file_csv", "ingest_listing_feed",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_without_listings(spark, empty_folder, monkeypatch, name):
    monkeypatch.setattr(prepare, "_CLEANED", {})
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    if name == "price_validity_totals":
        assert rows[0]["n_listings"] == 0 and rows[0]["any_price_unfilled"] is False
    elif name in ("global_valid_price_median", "approx_global_price_median"):
        assert rows[0]["n_valid"] == 0 and rows[0][1] is None
    elif name == "stage_counts":
        assert {r["stage"]: r["n_rows"] for r in rows} == {"loaded": 0, "cleaned": 0, "train": 0, "test": 0}
    elif name in ("robust_feature_stats", "standard_feature_stats"):
        assert len(rows) == 6 and all(r["n"] == 0 for r in rows)
    else:
        assert rows == []

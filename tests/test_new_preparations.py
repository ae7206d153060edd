"""Preparing from CSV files, with saved statistics, and predicting prices."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from estateprep.operators.records import with_copy_keys
from estateprep.plans import jobs
from estateprep.plans.csv_files import prepare_csv_files
from estateprep.plans.listings import SCALED_FEATURES, derive_features
from estateprep.plans.saved_statistics import PreparationStatistics
from estateprep.sources.csv import scan_csv
from estateprep.sources.feed import FEED_HEADER

SCHEMA = "listing_id bigint, price string, bed double, bath double, acre_lot double, zip_code string, house_size double, prev_sold_date string"
STORES = "zip\n01001\n"
CENTROIDS = "zip,lat,lng,city\n01001,42.0,-72.0,Here\n01002,43.0,-73.0,There\n"


def write(path, *texts):
    """Made-up CSV files for the test."""
    os.makedirs(path)
    for i, text in enumerate(texts):
        with open(f"{path}/{i}.csv", "w", newline="") as f:
            f.write(text)
    return path


def test_csv_files_without_ids(spark, scratch):
    lines = [f"7,sold,{100 * i},3,2,0.5,,,,01001,{1000 + i},2020-01-0{i}" for i in range(1, 9)]
    lines += [lines[0]] * 4 + ["7,for_sale,NA,NA,2,N/A,,,,1002.0,900,", "too,few", "x,sold,1,1,1,1,,,,01001,1,"]
    stores, centroids = write(f"{scratch}/s", STORES), write(f"{scratch}/c", CENTROIDS)
    results = []
    for name, order in (("a", lines), ("b", lines[::-1])):
        files = ["\n".join([FEED_HEADER, *part]) + "\n" for part in (order[:5], order[5:])]
        out = f"{scratch}/out-{name}"
        rows = prepare_csv_files(spark, write(f"{scratch}/{name}", *files), stores, centroids, out).rows
        results.append(sorted(map(str, rows.collect())))
        rejected = spark.read.parquet(f"{out}/quarantine").select("reason", "line").collect()
        assert sorted(map(tuple, rejected)) == [("bad_number", lines[-1]), ("field_count", "too,few")]
        assert spark.read.option("header", True).csv(f"{out}/prepared").count() == 13
    assert results[0] == results[1]
    assert rows.where("split = 'test'").count() == 3
    # The first listing occurs five times; the row without a price takes the median of all prices.
    prices = sorted(r["price"] for r in rows.collect())
    valid = [100.0] * 5 + [100.0 * i for i in range(2, 9)]
    assert prices == sorted([*valid, statistics.median(valid)])


def test_csv_missing_words_and_columns(spark, scratch):
    path = write(f"{scratch}/t", "a,b,c\n1,NA,x\n2, 3,NA\n", "a,b,c\nNA,4.5,y\n")
    got = scan_csv(spark, path, "b double, a int", ("NA",)).collect()
    assert sorted(map(tuple, got), key=str) == [(3.0, 2), (4.5, None), (None, 1)]
    with pytest.raises(ValueError):
        scan_csv(spark, path, "d int")


def test_copy_keys_are_unique_and_stable(spark, monkeypatch):
    monkeypatch.setattr("estateprep.operators.records.COPIES_PER_BLOCK", 3)
    df = spark.createDataFrame([(1, "a")] * 10 + [(2, None)] * 3 + [(None, "")], "x int, y string")
    first = {tuple(r) for r in with_copy_keys(df, "key").collect()}
    again = {tuple(r) for r in with_copy_keys(df.repartition(5), "key").collect()}
    assert first == again and len({r[0] for r in first}) == 14
    assert sorted(str(r[1:]) for r in first) == sorted(str(tuple(r)) for r in df.collect())


def test_new_listings_use_saved_statistics(spark, scratch):
    stores = spark.createDataFrame([("1001",)], "zip string")
    centroids = spark.createDataFrame([("01001", 42.0, -72.0), ("01002", 44.0, -72.0)], "zip string, lat double, lng double")
    old = [(i, str(p), 3.0, 2.0, float(i), "01001", 10.0 * i, "2020-01-01") for i, p in enumerate((100, 200, 600), 1)]
    old.append((4, "50", None, 2.0, None, "1002", 40.0, None))
    new = [
        (11, "call", 3.0, 2.0, None, "1001", 30.0, "2300-01-01"),
        (12, "0", 9.0, None, 1.0, "1002", 20.0, None),
        (13, "5", 3.0, 2.0, 1.0, "09999", 20.0, None),
    ]
    PreparationStatistics.fit(derive_features(spark.createDataFrame(old, SCHEMA), stores, centroids)).save(f"{scratch}/s")
    saved = PreparationStatistics.load(spark, f"{scratch}/s")
    rows = {
        r["listing_id"]: r
        for r in saved.prepare(derive_features(spark.createDataFrame(new, SCHEMA), stores, centroids)).collect()
    }
    assert set(rows) == {11, 12}
    assert (rows[11]["price"], rows[12]["price"]) == (200.0, 150.0)
    assert rows[11]["acre_lot"] == 0.0 and rows[12]["bath"] is None and rows[11]["year_sold"] == 0
    assert rows[11]["house_size"] == pytest.approx((30 - 25) / 15)
    empty = PreparationStatistics.fit(derive_features(spark.createDataFrame([], SCHEMA), stores, centroids))
    unfilled = empty.prepare(derive_features(spark.createDataFrame(new[:2], SCHEMA), stores, centroids)).collect()
    assert [r["price"] for r in unfilled] == [None, None]
    assert all(r[f] is None for r in unfilled for f in SCALED_FEATURES)


def test_predicted_prices_beat_the_median(spark):
    folder = data_dir("sf0.01")
    train = [r[0] for r in jobs.prepare_robust(spark, folder).where("split = 'train'").select("price").collect()]
    got = jobs.predict_listing_prices(spark, folder).collect()
    assert len(got) > 1000 and all(0 < r["predicted_price"] < float("inf") for r in got)
    middle = statistics.median(train)
    error = statistics.median(abs(r["predicted_price"] - r["price"]) for r in got)
    assert error <= 0.9 * statistics.median(abs(middle - r["price"]) for r in got)


def test_empty_split_has_a_folder(spark, scratch):
    from estateprep.plans.listings import CleanedListings
    from estateprep.plans.prepare import prepare_robust

    stores = spark.createDataFrame([("1001",)], "zip string")
    centroids = spark.createDataFrame([("01001", 42.0, -72.0)], "zip string, lat double, lng double")
    one = spark.createDataFrame([(1, "100", 3.0, 2.0, 1.0, "01001", 10.0, None)], SCHEMA)
    result = prepare_robust(CleanedListings.build(derive_features(one, stores, centroids)), f"{scratch}/out")
    for part, n in (("train", 0), ("test", 1)):
        table = spark.read.option("header", True).csv(result.paths[part])
        assert table.count() == n and "price" in table.columns
    assert result.rows.select(F.count("*")).first()[0] == 1

"""Streaming ingestion takes every landed file exactly once across restarts."""

import os


from estateprep.streaming import listing_stream


def _land(spark, rows, folder, name, mtime):
    df = spark.createDataFrame(rows, listing_stream.LISTING_SCHEMA).coalesce(1)
    tmp = f"{folder}/_tmp_{name}"
    df.write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = f"{folder}/{name}.parquet"
    os.replace(f"{tmp}/{part}", target)
    os.utime(target, (mtime, mtime))


def _rows(ids):
    import datetime

    t = datetime.datetime(2024, 1, 1)
    # Invented listing rows.
    return [
        (i, i // 2, None, "sold", str(1000 * i), 3.0, 2.0, None, "x", "c", "s", "00601", 1000.0, "2020-01-01", t, t, f"f{i % 3}")
        for i in ids
    ]


def test_restarts_resume_and_never_duplicate(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(landing)
    _land(spark, _rows(range(0, 10)), landing, "a", 1_700_000_000)
    listing_stream.ingest_incremental(spark, landing, table, ck, files_per_batch=1)
    _land(spark, _rows(range(10, 25)), landing, "b", 1_700_000_100)
    # Forget that the last batch was committed, as if the job stopped between
    # writing the batch and recording its commit.
    commits = sorted(os.listdir(f"{ck}/commits"), key=lambda f: int(f) if f.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    listing_stream.ingest_incremental(spark, landing, table, ck, files_per_batch=1)
    _land(spark, _rows(range(25, 30)), landing, "c", 1_700_000_200)
    listing_stream.ingest_incremental(spark, landing, table, ck, files_per_batch=1)
    out = listing_stream.read_table(spark, table, listing_stream.LISTING_SCHEMA)
    ids = [r["listing_id"] for r in out.select("listing_id").collect()]
    assert sorted(ids) == list(range(30))


def test_clean_stream_gives_per_row_features(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(landing)
    _land(spark, _rows(range(5)), landing, "a", 1_700_000_000)
    stores = spark.createDataFrame([("601",)], "zip string")
    centroids = spark.createDataFrame([("00601", 18.0, -66.5)], "zip string, lat double, lng double")
    listing_stream.clean_incremental(spark, landing, stores, centroids, table, ck)
    out = listing_stream.read_table(spark, table).orderBy("listing_id").collect()
    assert [r["listing_id"] for r in out] == list(range(5))
    assert all(r["is_near_store"] == 1 and r["latitude"] == 18.0 and r["year_sold"] == 2020 for r in out)
    assert [r["price_valid"] for r in out] == [False, True, True, True, True]


def test_late_and_out_of_order_files_are_all_taken(spark, scratch):
    import datetime

    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(landing)
    # Later captures land first; an old capture lands last, long after.
    late = [(100 + i, 1, None, "sold", "1", 1.0, 1.0, None, "x", "c", "s", "1", 1.0, None,
             datetime.datetime(2022, 1, 1), datetime.datetime(2024, 6, 1), "f") for i in range(3)]
    _land(spark, _rows(range(10, 20)), landing, "new", 1_700_000_000)
    listing_stream.ingest_incremental(spark, landing, table, ck)
    _land(spark, late, landing, "late", 1_700_000_500)
    listing_stream.ingest_incremental(spark, landing, table, ck)
    ids = sorted(r[0] for r in listing_stream.read_table(spark, table).select("listing_id").collect())
    assert ids == list(range(10, 20)) + [100, 101, 102]


def test_files_much_older_than_the_newest_are_taken(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    os.makedirs(landing)
    _land(spark, _rows(range(10)), landing, "a", 1_700_000_000)
    listing_stream.ingest_incremental(spark, landing, table, ck)
    _land(spark, _rows(range(10, 20)), landing, "b", 1_700_000_000 - 10 * 86_400)
    listing_stream.ingest_incremental(spark, landing, table, ck)
    out = listing_stream.read_table(spark, table, listing_stream.LISTING_SCHEMA)
    assert sorted(r["listing_id"] for r in out.collect()) == list(range(20))

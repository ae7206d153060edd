"""Price histories don't depend on how, when or how often records land."""

import os
import re

import pytest
from compare import data_dir, duckdb_views, mismatches
from pyspark.sql import functions as F

from estateprep.plans.reference_sql import PROPERTY_PRICE_HISTORY_SQL
from estateprep.sources.tables import LISTINGS, read_table
from estateprep.streaming import price_history


def land(rows, scratch, landing, time):
    """Land rows as one file with the given modification time."""
    staged = f"{scratch}/staged-{time}"
    rows.coalesce(1).write.parquet(staged)
    (part,) = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    os.replace(f"{staged}/{part}", f"{landing}/{time}.parquet")
    os.utime(f"{landing}/{time}.parquet", (time, time))


@pytest.mark.parametrize("data_set", [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))])
def test_any_landing_order_gives_the_history_of_all_records(spark, scratch, data_set):
    folder = data_dir(data_set)
    listings = read_table(spark, folder, LISTINGS)
    places = [f"{scratch}/{name}" for name in ("landing", "table", "checkpoint")]
    # Records land in no order of time, and a part of them twice.
    part = F.pmod(F.xxhash64("listing_id"), F.lit(3))
    for time, rows in enumerate([part == 2, part == 0, part == 2, part == 1], 1_700_000_000):
        land(listings.where(rows), scratch, places[0], time)
        price_history.update_price_history(spark, *places, files_per_batch=1)
    found = price_history.read_price_history(spark, places[1])
    problems = mismatches(found, duckdb_views(folder), PROPERTY_PRICE_HISTORY_SQL)
    assert not problems, "\n".join(problems)


def test_late_records_split_and_join_versions_and_crashes_repeat_nothing(spark, scratch):
    # Invented records: (listing, day captured, price text).
    waves = [[(1, 1, "$100"), (2, 9, "100")], [(3, 5, "200")], [(4, 5, "100")]]
    expected = [[(1, 100.0)], [(1, 100.0), (5, 200.0), (9, 100.0)], [(1, 100.0)]]
    landing, table, checkpoint = (f"{scratch}/{name}" for name in ("landing", "table", "checkpoint"))
    for wave, (rows, versions) in enumerate(zip(waves, expected)):
        listings = spark.createDataFrame(rows, "listing_id long, day int, price string").select(
            "listing_id", F.lit(7).cast("long").alias("property_id"), F.lit("Sold").alias("status"), "price",
            F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("captured_at"),
            F.make_timestamp(F.lit(2024), F.lit(2), F.lit(wave + 1), F.lit(0), F.lit(0), F.lit(0)).alias("ingested_at"),
        )
        land(listings, scratch, landing, 1_700_000_000 + wave)
        price_history.update_price_history(spark, landing, table, checkpoint)
        # Forget that the batch was finished, as if the job had stopped just before noting it.
        for name in os.listdir(f"{checkpoint}/commits"):
            if re.fullmatch(rf"\.?{wave}(\.crc)?", name):
                os.remove(f"{checkpoint}/commits/{name}")
        price_history.update_price_history(spark, landing, table, checkpoint)
        found = price_history.read_price_history(spark, table).orderBy("valid_from").collect()
        assert [(r.valid_from.day, r.price) for r in found] == versions
        assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]
        assert {r.status for r in found} == {"sold"}

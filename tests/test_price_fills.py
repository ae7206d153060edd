"""Price fills: what they read, and their values on groups built to be awkward."""

import statistics

import pytest
from pyspark.sql import functions as F

from estateprep.operators import impute

ROWS = [  # listing_id, bed, bath, price, price_valid
    (1, 1.0, 1.0, 300.0, True), (2, 1.0, 1.0, 100.0, True), (3, 1.0, 1.0, 100.0, True), (4, 1.0, 1.0, None, False),
    (5, 0.0, 0.0, 7.0, True), (6, 0.0, 0.0, -1.0, False), (7, None, 1.0, 900.0, True), (8, None, 1.0, None, False),
    (9, 2.0, 2.0, None, False),
]
VALID = [r[3] for r in ROWS if r[4]]


@pytest.fixture()
def listings(spark):
    return spark.createDataFrame(ROWS, "listing_id long, bed double, bath double, price double, price_valid boolean")


@pytest.mark.parametrize(
    ("strategy", "group", "zeros", "overall"),
    [
        ("group_median", 100.0, 7.0, statistics.median(VALID)),
        ("approx_group_median", 100.0, 7.0, statistics.median_low(VALID)),
        ("group_first", 300.0, 7.0, statistics.median_low(VALID)),
        ("global_median", *[statistics.median(VALID)] * 3),
    ],
)
def test_fill_values(listings, strategy, group, zeros, overall):
    filled = {r.listing_id: r.price for r in impute.impute_price(listings, strategy).collect()}
    assert [filled[i] for i in (1, 2, 3, 5, 7)] == VALID
    assert [filled[i] for i in (4, 6, 8, 9)] == [group, zeros, overall, overall]


@pytest.mark.parametrize("strategy", impute.STRATEGIES)
def test_rows_are_read_twice(spark, listings, scratch, strategy):
    """Once for the statistics and once to fill, counted by an accumulator in the scan."""
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    counted = listings.coalesce(1).mapInArrow(count, listings.schema)
    impute.impute_price(counted, strategy).write.parquet(f"{scratch}/filled")
    assert reads.value == 2 * len(ROWS)


@pytest.mark.parametrize("strategy", impute.STRATEGIES)
def test_no_valid_price_leaves_nulls(listings, strategy):
    none = listings.withColumn("price_valid", F.lit(False))
    assert {r.price for r in impute.impute_price(none, strategy).collect()} == {None}

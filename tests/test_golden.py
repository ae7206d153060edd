"""A small hand-made case whose numbers reveal a wrong step order or median.

The listings, stores and centroids below are invented for the test.
"""

import pytest

from estateprep.operators.impute import impute_price
from estateprep.operators.scale import fit_robust, fit_standard, robust_stats
from estateprep.operators.split import split_exact
from estateprep.plans.listings import CleanedListings, derive_features, parse_listing_columns

LISTINGS = [
    (1, "$100,000", 2.0, 1.0, 0.25, "601", 1000.0, "2020-03-15"),
    (2, "200000", 2.0, 1.0, 0.75, "601", 1200.0, "2018-11-02"),
    (3, None, 2.0, 1.0, None, "10001", 1400.0, None),
    (4, "0", 3.0, 2.0, 9.0, "10001", 1600.0, None),
    (5, "600000", 3.0, 2.0, 0.5, "94105", 3000.0, "unknown"),
    (6, "-5", 9.0, 9.0, 1.0, "94105", 2000.0, "2021-07-04"),
    (7, "900000", 4.0, 3.0, 4.0, "99999", 2500.0, "2015-01-20"),
    (8, "700000", None, 1.0, 2.0, "601", None, "2019-05-05"),
    (9, None, None, 1.0, None, "601", 800.0, None),
    (10, "400000", 5.0, 4.0, 1.5, "10001", 2200.0, "2022-12-31"),
]
LISTING_SCHEMA = (
    "listing_id bigint, price string, bed double, bath double, acre_lot double, "
    "zip_code string, house_size double, prev_sold_date string"
)

# (price group median, price global median, price group pick, acre_lot,
#  is_near_store, is_sold, year_sold, month_sold) after cleaning.
EXPECTED = {
    1: (100000, 100000, 100000, 0.25, 0, 1, 2020, 3),
    2: (200000, 200000, 200000, 0.75, 0, 1, 2018, 11),
    3: (150000, 500000, 100000, 0.75, 1, 0, 0, 0),
    4: (600000, 500000, 600000, 9.0, 1, 0, 0, 0),
    5: (600000, 600000, 600000, 0.5, 0, 1, 0, 0),
    6: (500000, 500000, 400000, 1.0, 0, 1, 2021, 7),
    9: (500000, 500000, 400000, 0.75, 0, 0, 0, 0),
    10: (400000, 400000, 400000, 1.5, 1, 1, 2022, 12),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    listings = spark.createDataFrame(LISTINGS, LISTING_SCHEMA)
    stores = spark.createDataFrame([("10001",), ("10001",), (None,), ("55555",)], "zip string")
    centroids = spark.createDataFrame(
        [("00601", 18.0, -66.5), ("10001", 40.75, -74.0), ("94105", 37.75, -122.5)],
        "zip string, lat double, lng double",
    )
    return CleanedListings.build(derive_features(listings, stores, centroids))


def _by_id(df, col):
    return {r["listing_id"]: r[col] for r in df.collect()}


def test_rows_dropped_for_missing_size_or_coordinates(cleaned):
    ids = sorted(_by_id(cleaned.clean_listings(), "price"))
    assert ids == sorted(EXPECTED)


@pytest.mark.parametrize("strategy,slot", [("group_median", 0), ("global_median", 1), ("group_first", 2)])
def test_price_strategies(cleaned, strategy, slot):
    prices = _by_id(cleaned.rows(strategy), "price")
    assert prices == {i: float(e[slot]) for i, e in EXPECTED.items()}


def test_lot_flags_and_dates(cleaned):
    rows = {r["listing_id"]: r for r in cleaned.clean_listings().collect()}
    for i, e in EXPECTED.items():
        r = rows[i]
        assert (r["acre_lot"], r["is_near_store"], r["is_sold"], r["year_sold"], r["month_sold"]) == e[3:]


def test_exact_split_sizes(cleaned):
    split = split_exact(cleaned.clean_listings())
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 6, "test": 2}


def test_price_imputation_before_the_drop(spark):
    listings = spark.createDataFrame(LISTINGS, LISTING_SCHEMA)
    parsed = parse_listing_columns(listings).withColumnRenamed("price", "price_in")
    filled = _by_id(impute_price(parsed, "group_median", price_col="price_in"), "price")
    # Row 9 has no bed, so it takes the global median, not a group's.
    assert filled[9] == 500000.0 and filled[3] == 150000.0 and filled[8] == 700000.0


def test_robust_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 9.0)], "a double, b double")
    stats = {r["feature"]: r for r in robust_stats(df, ["a", "b"]).collect()}
    assert (stats["a"]["median"], stats["a"]["iqr"], stats["b"]["divisor"]) == (2.5, 3.0, 1.0)
    model = fit_robust(df, ["a", "b"])
    out = model.transform(df).collect()
    assert [round(r["a"], 6) if r["a"] is not None else None for r in out] == [-0.5, -0.166667, 0.166667, 2.5, None]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, 0.0, 4.0]


def test_standard_scaler_matches_mllib(spark):
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    ours = fit_standard(df, ["a", "b"]).transform(df).collect()
    assert [round(r["a"], 6) for r in ours] == [0.244949, 0.489898, 0.734847, 2.44949]
    assert [r["b"] for r in ours] == [0.0] * 4
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    mllib = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(vec).transform(vec)
    theirs = [r["s"] for r in mllib.select(vector_to_array("s").alias("s")).collect()]
    for o, t in zip(ours, theirs):
        assert o["a"] == pytest.approx(t[0]) and o["b"] == pytest.approx(t[1])

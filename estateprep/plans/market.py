"""Questions about the market, answered from listings: trends, drift and what a store is worth.

Each function takes a session and the folder holding the listing tables, as
those of :mod:`estateprep.plans.jobs` do.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import listing_status, postal_code
from ..operators.comparables import most_comparable
from ..operators.drift import feature_drift as drift_of
from ..operators.enrich import coordinate_lookup, lookup_join
from ..operators.quantiles import exact_median
from ..operators.records import latest_per_key
from ..operators.regression import clustered_least_squares
from ..session import materialize
from ..sources.tables import CENTROIDS, LISTINGS, STORES, read_table
from . import prepare
from .listings import MODEL_FEATURES, derive_features, with_parsed_price

# Listings that landed from this moment on are new to the saved statistics.
NEW_FROM = datetime(2024, 7, 1, tzinfo=timezone.utc)

# Sold properties that a property on sale is compared with.
COMPARABLES = 5


def regional_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per month of the country, each state and each county, and its yearly change.

    A property counts once a month, with its last valid price of that month.
    """
    columns = ["listing_id", "property_id", "captured_at", "ingested_at", "zip_code", "price"]
    priced = with_parsed_price(read_table(spark, data_dir, LISTINGS).select(*columns)).where("price_case = 'valid'")
    monthly = priced.withColumn("month", F.trunc(F.to_date("captured_at"), "month"))
    order = [F.desc("captured_at"), F.desc("ingested_at"), F.asc("listing_id")]
    last = latest_per_key(monthly, ["property_id", "month"], order)

    regions = read_table(spark, data_dir, CENTROIDS).select(postal_code("zip").alias("zip"), "state_name", "county_name")
    located = lookup_join(
        last.select("month", "price", postal_code("zip_code").alias("code")),
        "code", regions, "zip", {"state_name": "_state", "county_name": "_county"},
    )
    # An empty name stands for "all", as the median leaves out rows without a key.
    none = F.lit("")

    def region(level: str, state, county):
        return F.struct(F.lit(level).alias("level"), state.alias("state_name"), county.alias("county_name"))

    levels = F.array(
        region("country", none, none),
        F.when(F.col("_state").isNotNull(), region("state", F.col("_state"), none)),
        F.when(F.col("_state").isNotNull(), region("county", F.col("_state"), F.col("_county"))),
    )
    rows = located.select("month", "price", F.inline(F.array_compact(levels)))
    place = ["level", "state_name", "county_name"]
    medians = exact_median(rows, [*place, "month"], "price", "median_price", "n_properties")
    before = medians.select(*place, F.add_months("month", 12).alias("month"), F.col("median_price").alias("_before"))
    return medians.join(before, [*place, "month"], "left").select(
        "level",
        F.when(F.col("level") != "country", F.col("state_name")).alias("state_name"),
        F.when(F.col("level") == "county", F.col("county_name")).alias("county_name"),
        "month",
        "n_properties",
        F.col("median_price").cast("double").alias("median_price"),
        (F.col("median_price") / F.col("_before")).alias("year_ratio"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each predictor and the price have moved between earlier and new listings.

    A large drift says that saved statistics and models no longer fit. New
    listings are those that landed from :data:`NEW_FROM` on.
    """
    tables = [read_table(spark, data_dir, name) for name in (LISTINGS, STORES, CENTROIDS)]
    features = derive_features(*tables, extra=("ingested_at",)).withColumns(
        {
            "is_new": F.coalesce(F.col("ingested_at") >= F.lit(NEW_FROM), F.lit(True)),
            "price": F.when(F.col("price_valid"), F.col("price")),
        }
    )
    return drift_of(features, [*MODEL_FEATURES, "price"], "is_new")


def near_store_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a store nearby, and every other predictor, adds to the logarithm of a price, others being equal.

    Listings of one postal code are alike, which the errors allow for. Only
    listings with a valid price of their own take part.
    """
    cleaned = prepare.load_cleaned(spark, data_dir, validate=False)
    own = cleaned.rows("group_median", extra=("price_valid", "zip_code_int")).where("price_valid")
    priced = own.withColumn("log_price", F.log("price"))
    return clustered_least_squares(priced, "log_price", MODEL_FEATURES, "zip_code_int")


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most comparable sold properties, with their prices, for every property on sale.

    They have as many bedrooms and bathrooms and rank by distance, then by
    difference in living area. Properties count with their latest record;
    those without rooms, living area or coordinates take no part.
    """
    measures = ["bed", "bath", "house_size"]
    columns = ["listing_id", "property_id", "captured_at", "ingested_at", "zip_code", "status", "price", *measures]
    order = [F.desc("captured_at"), F.desc("ingested_at"), F.asc("listing_id")]
    latest = latest_per_key(read_table(spark, data_dir, LISTINGS).select(*columns), "property_id", order)
    coded = with_parsed_price(latest).select(
        "property_id", *measures, "price", "price_case",
        listing_status("status").alias("status"), postal_code("zip_code").alias("zip_code_int"),
    )
    located = coordinate_lookup(coded, read_table(spark, data_dir, CENTROIDS))
    compared = [*measures, "latitude", "longitude"]
    # NaN is greater than any number.
    finite = {name: F.when(F.abs(F.col(name)) < float("inf"), F.col(name)) for name in compared}
    homes = located.withColumns(finite).dropna(subset=compared).where("status in ('for_sale', 'sold')")
    homes = materialize(homes.select("property_id", *compared, "status", "price", "price_case"), "latest-homes")
    subjects = homes.where("status = 'for_sale'").select("property_id", *compared)
    sold = homes.where("status = 'sold' and price_case = 'valid'")
    found = most_comparable(subjects, sold, ["bed", "bath"], "house_size", "property_id", "price", COMPARABLES)
    return found.select(
        "property_id",
        F.col("rank").alias("comp_rank"),
        F.col("offer").alias("comp_property_id"),
        F.col("offer_value").alias("comp_price"),
        "distance_km",
    )

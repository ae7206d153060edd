"""Ready-to-run jobs over a data folder holding the listing tables.

Each function takes a session and the folder holding
``realty_listings``, ``store_locations`` and ``zip_centroids`` (Parquet)
and returns a DataFrame. Jobs that write (preparations, exports) write to
fresh folders under the session's work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    listing_status,
    nan_to_null,
    parse_sale_date,
    postal_code,
    presence_flag,
    month_or_zero,
    year_or_zero,
)
from ..operators import enrich, impute, places, records, scale, split, validate
from ..operators.joins import broadcast_if_small, literal_rows, one_row
from ..operators.quantiles import exact_median
from ..session import materialize, new_work_path
from ..sources import feed
from ..sources.tables import CENTROIDS, FEED_LINES, STORES, read_table
from ..sources.tables import LISTINGS as LISTINGS_TABLE
from . import prepare, price_model
from .listings import (
    FEATURE_COLUMNS,
    MODEL_FEATURES,
    SCALED_FEATURES,
    CleanedListings,
    derive_features,
    drop_incomplete,
    is_complete,
    parse_listing_columns,
    with_parsed_price,
)
from .market import NEW_FROM
from .saved_statistics import PreparationStatistics


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS_TABLE)


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORES)


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CENTROIDS)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listing_columns(_listings(spark, data_dir))


def _derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_features(
        _listings(spark, data_dir), _stores(spark, data_dir), _centroids(spark, data_dir)
    )


def _cleaned(spark: SparkSession, data_dir: str) -> CleanedListings:
    return prepare.load_cleaned(spark, data_dir, validate=False)


# --- Postal codes and lookups -------------------------------------------


def normalize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw postal-code text of the three inputs and its integer code."""
    return enrich.normalize_postal_codes(
        _listings(spark, data_dir), _stores(spark, data_dir), _centroids(spark, data_dir)
    )


def store_zip_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised store postal codes with their store counts."""
    return enrich.store_zip_set(_stores(spark, data_dir))


def near_store_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: normalised code and whether a store shares it."""
    listings = _listings(spark, data_dir).select(
        "listing_id", postal_code("zip_code").alias("zip_code_int")
    )
    return enrich.near_store_flag(listings, _stores(spark, data_dir)).select(
        "listing_id", "zip_code_int", "is_near_store"
    )


def zip_coordinate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: normalised code with its centroid latitude and longitude."""
    listings = _listings(spark, data_dir).select(
        "listing_id", postal_code("zip_code").alias("zip_code_int")
    )
    return enrich.coordinate_lookup(listings, _centroids(spark, data_dir)).select(
        "listing_id", "zip_code_int", "latitude", "longitude"
    )


def coordinate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per normalised code with coordinate and store coverage."""
    return enrich.coordinate_coverage(
        _listings(spark, data_dir), _stores(spark, data_dir), _centroids(spark, data_dir)
    )


def near_store_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median valid price of listings with and without a store in their postal code."""
    listings = with_parsed_price(
        _listings(spark, data_dir).select(postal_code("zip_code").alias("zip_code_int"), "price")
    ).withColumn("price_valid", F.col("price_case") == "valid")
    flagged = enrich.near_store_flag(listings, _stores(spark, data_dir))
    counts = flagged.groupBy("is_near_store").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("price_valid")).alias("n_valid"),
    )
    medians = exact_median(
        flagged.where(F.col("price_valid")), ["is_near_store"], "price", "median_price", "_n"
    ).select("is_near_store", "median_price")
    return counts.join(medians, "is_near_store", "left").select(
        F.col("is_near_store").cast("int").alias("is_near_store"),
        "n_listings",
        "n_valid",
        F.col("median_price").cast("double").alias("median_price"),
    )


def geocode_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: mean coordinates of its city and state, whatever its postal code."""
    listings = _listings(spark, data_dir).select("listing_id", "city", "state")
    return places.geocode_places(listings, _centroids(spark, data_dir)).select(
        "listing_id", "latitude", "longitude", "n_codes"
    )


def nearest_store_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: the nearest store and how far it is, by postal-code centroids.

    Distances are found once per centroid, so listings only take part in one
    lookup by postal code.
    """
    centroids = enrich.centroid_lookup(_centroids(spark, data_dir))
    stores = _stores(spark, data_dir).select("store_id", postal_code("zip").alias("zip_code_int"))
    sites = enrich.coordinate_lookup(stores, _centroids(spark, data_dir)).withColumnRenamed("store_id", "site_id")
    nearest = places.nearest_site(centroids, sites)
    by_code = materialize(centroids.join(nearest, ["latitude", "longitude"]), "nearest-stores")
    listings = _listings(spark, data_dir).select("listing_id", postal_code("zip_code").alias("zip_code_int"))
    columns = {"site_id": "nearest_store_id", "distance_km": "distance_km"}
    return enrich.lookup_join(listings, "zip_code_int", by_code, "zip", columns).drop("zip_code_int")


# --- Parsing -------------------------------------------------------------


def listing_status_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: the stored status and the one of three statuses it stands for."""
    return _listings(spark, data_dir).select(
        "listing_id", F.col("status").alias("raw_status"), listing_status("status").alias("status")
    )


def parse_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: raw price text, parsed value and its validity class."""
    raw = _listings(spark, data_dir).select("listing_id", F.col("price").alias("raw_price"))
    return with_parsed_price(raw, "raw_price")


def parse_sold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: sold flag from the raw text, parsed sale date, year and month."""
    date = parse_sale_date("prev_sold_date")
    return _listings(spark, data_dir).select(
        "listing_id",
        presence_flag("prev_sold_date").alias("is_sold"),
        date.alias("sold_date"),
        year_or_zero(date).alias("year_sold"),
        month_or_zero(date).alias("month_sold"),
    )


def derive_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: flags, coordinates, parsed price, sale year and month; nothing dropped."""
    return _derived(spark, data_dir).select(*FEATURE_COLUMNS)


def drop_incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with living area and coordinates; others are dropped."""
    return drop_incomplete(_derived(spark, data_dir)).select(*FEATURE_COLUMNS)


def incomplete_listing_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings the preparation drops, with whether size, coordinates or both are missing."""
    listings = _listings(spark, data_dir).select(
        "listing_id",
        "zip_code",
        nan_to_null("house_size").isNull().alias("no_size"),
        postal_code("zip_code").alias("zip_code_int"),
    )
    located = enrich.coordinate_lookup(listings, _centroids(spark, data_dir))
    return located.select(
        "listing_id",
        "zip_code",
        "no_size",
        (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_coords"),
    ).where(F.col("no_size") | F.col("no_coords"))


# --- Whole-table statistics --------------------------------------------


def price_validity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing, sold and price-class counts, and whether any price stays unfilled."""
    parsed = with_parsed_price(
        _listings(spark, data_dir).select(presence_flag("prev_sold_date").alias("is_sold"), "price"),
        case="case",
    )
    case = F.col("case")
    totals = parsed.agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.coalesce(F.sum("is_sold"), F.lit(0)).cast("bigint").alias("n_sold"),
        F.count_if(case == "valid").alias("n_valid_price"),
        F.count_if(case != "valid").alias("n_invalid_price"),
        F.count_if(case == "missing").alias("n_price_missing"),
        F.count_if(case == "unparseable").alias("n_price_unparseable"),
        F.count_if(case == "nonpositive").alias("n_price_nonpositive"),
    )
    return totals.withColumn(
        "any_price_unfilled",
        (F.col("n_valid_price") == 0) & (F.col("n_listings") > 0),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, cleaned, and in the exact train and test splits."""
    listings = _listings(spark, data_dir).select(
        nan_to_null("house_size").alias("house_size"),
        postal_code("zip_code").alias("zip_code_int"),
    )
    located = enrich.coordinate_lookup(listings, _centroids(spark, data_dir))
    counts = one_row(
        located.agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(is_complete()).alias("cleaned"),
        )
    )
    test = split.exact_test_rows(counts["cleaned"])
    rows = [
        ("loaded", counts["loaded"]),
        ("cleaned", counts["cleaned"]),
        ("train", counts["cleaned"] - test),
        ("test", test),
    ]
    return literal_rows(spark, rows, [("stage", "string"), ("n_rows", "bigint")])


def bed_bath_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median valid price per (bed, bath) group."""
    return impute.group_price_medians(_parsed(spark, data_dir)).select(
        "bed", "bath", "n_valid", F.col("median_price").cast("double").alias("median_price")
    )


def bed_bath_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic valid price per (bed, bath) group."""
    return impute.group_first_price(_parsed(spark, data_dir))


def global_valid_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of all valid prices, with their count."""
    return impute.global_price_median(_parsed(spark, data_dir), exact=True)


def approx_global_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median of all valid prices, with their count."""
    return impute.global_price_median(_parsed(spark, data_dir), exact=False).select(
        "n_valid", F.col("median_price").alias("approx_median_price")
    )


def with_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing with its (bed, bath) group's median valid price."""
    parsed = _parsed(spark, data_dir)
    joined = impute.with_group_median(
        parsed, impute.GROUP_KEYS, "price", F.col("price_valid"), "group_median_price"
    )
    return joined.select(
        "listing_id",
        "bed",
        "bath",
        F.when(F.col("price_valid"), F.col("price")).alias("price"),
        F.col("group_median_price").cast("double").alias("group_median_price"),
    )


# --- Imputation -----------------------------------------------------------


def _imputed(spark: SparkSession, data_dir: str, strategy: str, source: bool = False) -> DataFrame:
    parsed = _parsed(spark, data_dir).withColumnRenamed("price", "price_in")
    return impute.impute_price(
        parsed,
        strategy,
        price_col="price_in",
        out="price",
        source_col="source" if source else None,
    )


def impute_price_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid prices take their group's exact median, else the global median."""
    return _imputed(spark, data_dir, "group_median").select(
        "listing_id", "bed", "bath", "price_in", "price"
    )


def approx_impute_price_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group-median fill with sketch medians, for very large groups and tables."""
    return _imputed(spark, data_dir, "approx_group_median").select(
        "listing_id", "bed", "bath", "price_in", "price"
    )


def impute_price_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid price takes the exact median of all valid prices."""
    return _imputed(spark, data_dir, "global_median").select("listing_id", "price_in", "price")


def impute_price_group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid prices take one valid price of their group, else a sketch global median."""
    return _imputed(spark, data_dir, "group_first").select(
        "listing_id", "bed", "bath", "price_in", "price"
    )


def price_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, where its final price came from: own, group, global or none."""
    return _imputed(spark, data_dir, "group_median", source=True).select(
        "listing_id", "price_case", "source", "price"
    )


def impute_lot_sold_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with missing lot sizes filled from the median lot of sold kept rows."""
    kept = drop_incomplete(_derived(spark, data_dir))
    value = impute.lot_median(kept, "acre_lot", "is_sold", exact=True)
    return impute.fill_lot(kept.withColumnRenamed("acre_lot", "acre_lot_in"), value, "acre_lot_in").select(
        "listing_id", "is_sold", "acre_lot_in", "acre_lot"
    )


# --- Cleaning, statistics, splits and scaling ----------------------------


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings shared by both preparations, before any split."""
    return _cleaned(spark, data_dir).clean_listings()


def robust_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and IQR of the six scaled predictors over cleaned listings."""
    return scale.robust_stats(_cleaned(spark, data_dir).clean_listings(), SCALED_FEATURES, exact=True)


def approx_robust_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and IQR of the six scaled predictors over cleaned listings."""
    return scale.robust_stats(_cleaned(spark, data_dir).clean_listings(), SCALED_FEATURES, exact=False)


def standard_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the six scaled predictors over cleaned listings."""
    return scale.standard_stats(_cleaned(spark, data_dir).clean_listings(), SCALED_FEATURES)


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size 80/20 split of the cleaned listings."""
    rows = _cleaned(spark, data_dir).clean_listings()
    return split.split_exact(rows).select("listing_id", "split")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded per-row 80/20 split of the cleaned listings."""
    rows = _cleaned(spark, data_dir).clean_listings()
    return split.split_random(rows).select("listing_id", "split")


def robust_scale_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling fitted on the train rows of the exact split, applied to all rows."""
    rows = split.split_exact(_cleaned(spark, data_dir).clean_listings())
    model = scale.fit_robust(rows.where(F.col("split") == "train"), SCALED_FEATURES)
    return model.transform(rows).select("listing_id", "split", *SCALED_FEATURES)


def standard_scale_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scaling fitted on the train rows of the per-row split, applied to all rows."""
    rows = split.split_random(_cleaned(spark, data_dir).clean_listings())
    model = scale.fit_standard(rows.where(F.col("split") == "train"), SCALED_FEATURES)
    return model.transform(rows).select("listing_id", "split", *SCALED_FEATURES)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unscaled predictors of each cleaned listing as one array, beside its price."""
    rows = _cleaned(spark, data_dir).clean_listings()
    return rows.select("listing_id", scale.assemble_features(MODEL_FEATURES), "price")


# --- Preparations and exports ---------------------------------------------


def _prepare_robust(spark: SparkSession, data_dir: str, strategy: str) -> prepare.PreparedSplits:
    cleaned = prepare.load_cleaned(spark, data_dir, validate=True)
    return prepare.prepare_robust(cleaned, new_work_path(spark, "prepared-robust"), strategy)


def _prepare_standard(spark: SparkSession, data_dir: str, strategy: str) -> prepare.PreparedSplits:
    cleaned = prepare.load_cleaned(spark, data_dir, validate=True)
    return prepare.prepare_standard(cleaned, new_work_path(spark, "prepared-standard"), strategy)


def prepare_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust preparation with group-median prices; writes train and test CSV."""
    return _prepare_robust(spark, data_dir, "group_median").rows


def prepare_robust_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust preparation where every invalid price takes the global median."""
    return _prepare_robust(spark, data_dir, "global_median").rows


def prepare_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard preparation with group-median prices; writes one CSV file per split."""
    return _prepare_standard(spark, data_dir, "group_median").rows


def prepare_standard_group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard preparation where invalid prices take one valid price of their group."""
    return _prepare_standard(spark, data_dir, "group_first").rows


def prepare_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings filled and scaled with statistics saved from the earlier ones."""
    listings, stores, centroids = _listings(spark, data_dir), _stores(spark, data_dir), _centroids(spark, data_dir)
    is_old = F.coalesce(F.col("ingested_at") < F.lit(NEW_FROM), F.lit(False))
    path = new_work_path(spark, "preparation-statistics")
    PreparationStatistics.fit(derive_features(listings.where(is_old), stores, centroids)).save(path)
    saved = PreparationStatistics.load(spark, path)
    return saved.prepare(derive_features(listings.where(~is_old), stores, centroids))


def predict_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of the test listings, predicted by a saved model fitted on the train listings."""
    rows = _prepare_robust(spark, data_dir, "group_median").rows
    path = new_work_path(spark, "price-model")
    price_model.fit_price_model(rows.where("split = 'train'")).save(path)
    return price_model.predict_prices(PipelineModel.load(path), rows.where("split = 'test'"))


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust preparation's CSV folders read back by header, with their split."""
    result = _prepare_robust(spark, data_dir, "group_median")
    return prepare.read_robust_output(spark, result.paths["train"].rsplit("/", 1)[0])


def export_single_file_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard preparation's single-file CSV splits read back, with their split."""
    result = _prepare_standard(spark, data_dir, "group_median")
    return prepare.read_standard_output(spark, result.paths["train"].rsplit("/", 1)[0])


def validate_listing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, column and unique-code checks of the three inputs."""
    return validate.validate_inputs(spark, data_dir)


# --- Whole records ---------------------------------------------------------


def latest_listing_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent record of each property, so that relisted ones count once."""
    order = [F.desc("captured_at"), F.desc("ingested_at"), F.asc("listing_id")]
    return records.latest_per_key(_listings(spark, data_dir), "property_id", order)


def broker_listing_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per broker, with the share that the largest brokers hold together."""
    return records.group_sizes(_listings(spark, data_dir), "brokered_by").withColumnRenamed("n_rows", "n_listings")


def repeated_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records delivered more than once: equal in every column but the id.

    Copies of one record count several times in every statistic and can
    land on both sides of a split. One row per repeated record: its first
    (smallest) listing id, its property and the number of copies. Few records
    repeat, so 128-bit hashes are counted first, and only rows whose hash
    occurs twice are compared in full.
    """
    listings = read_table(spark, data_dir, LISTINGS_TABLE)
    content = [c for c in listings.columns if c != "listing_id"]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"_hash{seed}") for seed in (1, 2)]
    twice = listings.select(*hashes).groupBy("_hash1", "_hash2").count().where("count > 1")
    twice = materialize(twice.drop("count"), "repeated-hashes")
    rows = listings.select("*", *hashes).join(broadcast_if_small(twice), ["_hash1", "_hash2"], "left_semi")
    return (
        rows.groupBy(*content)
        .agg(F.min("listing_id").alias("first_listing_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("first_listing_id", "property_id", "n_copies")
    )


# --- Landed feed lines ------------------------------------------------------


def _ingest_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, FEED_LINES)
    root = new_work_path(spark, "listing-feed")
    return feed.ingest_feed(spark, lines, f"{root}/listings", f"{root}/quarantine")


def ingest_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows parsed from landed CSV lines; failing lines go to quarantine."""
    return _ingest_feed(spark, data_dir)[0]


def listing_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every content line that cannot become a listing row, with its reason."""
    return _ingest_feed(spark, data_dir)[1]

"""Per-listing features and the shared cleaning of both preparations.

Order matters, and changes the results:

1. Sold flag from the raw sale-date text (so unparseable dates count as sold).
2. Store flag and coordinates by normalised postal code.
3. Parse price and date; year and month become 0 without a usable date.
4. Fill invalid prices. Their statistics include rows that step 5 drops.
5. Drop rows without living area or coordinates.
6. Fill missing lot sizes from sold rows that survived step 5.

The cleaned table is written once to the work folder; both preparation
presets read it and only differ in the fallback statistics and date bounds
they apply on top of it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    NANOSECOND_DATE_BOUNDS,
    classify_price,
    is_missing_text,
    money_text,
    month_or_zero,
    nan_to_null,
    parse_decimal,
    parse_sale_date,
    postal_code,
    presence_flag,
    within_dates,
    year_or_zero,
)
from ..operators.enrich import attach_group_stats, coordinate_lookup, near_store_flag
from ..operators.impute import GROUP_KEYS
from ..operators.joins import one_row
from ..operators.quantiles import exact_quantiles
from ..session import materialize, new_work_path
from ..sources.tables import ListingInputs

SCALED_FEATURES = ("bed", "bath", "acre_lot", "house_size", "latitude", "longitude")
PASSTHROUGH_FEATURES = ("is_near_store", "is_sold", "year_sold", "month_sold")
MODEL_FEATURES = SCALED_FEATURES + PASSTHROUGH_FEATURES
REQUIRED_FOR_TRAINING = ("house_size", "latitude", "longitude")

FEATURE_COLUMNS = (
    "listing_id",
    "bed",
    "bath",
    "acre_lot",
    "house_size",
    "latitude",
    "longitude",
    "is_near_store",
    "is_sold",
    "year_sold",
    "month_sold",
    "price",
    "price_valid",
)
CLEAN_COLUMNS = (
    "listing_id",
    *MODEL_FEATURES,
    "price",
)

# Raw columns that the cleaned table keeps where the listings have them.
OPTIONAL_COLUMNS = ("property_id",)


def with_parsed_price(
    df: DataFrame, raw: str = "price", price: str = "price", case: str = "price_case"
) -> DataFrame:
    """Add the parsed price and its class, cleaning and parsing the text once.

    The missing flag, the text without '$' and ',' and the parsed number
    are each computed in their own projection (the optimizer keeps them
    separate because each is used more than once), then the value and its
    class are read from them.
    """
    staged = df.withColumns(
        {"_missing": is_missing_text(raw), "_money": money_text(raw)}
    ).withColumn("_number", parse_decimal("_money"))
    missing, number = F.col("_missing"), F.col("_number")
    return staged.withColumns(
        {price: F.when(~missing, number), case: classify_price(missing, number)}
    ).drop("_missing", "_money", "_number")


def parse_listing_columns(listings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed per-row columns of raw listings, before any lookup.

    Columns: ``listing_id, bed, bath, acre_lot, house_size, zip_code_int,
    is_sold, sold_date, price, price_case, price_valid`` (NaN measures
    become null) and the raw columns named in ``extra``.
    """
    typed = listings.select(
        "listing_id",
        nan_to_null("bed").alias("bed"),
        nan_to_null("bath").alias("bath"),
        nan_to_null("acre_lot").alias("acre_lot"),
        nan_to_null("house_size").alias("house_size"),
        postal_code("zip_code").alias("zip_code_int"),
        presence_flag("prev_sold_date").alias("is_sold"),
        parse_sale_date("prev_sold_date").alias("sold_date"),
        F.col("price").alias("_raw_price"),
        *extra,
    )
    return (
        with_parsed_price(typed, "_raw_price")
        .drop("_raw_price")
        .withColumn("price_valid", F.col("price_case") == F.lit("valid"))
    )


def derive_features(
    listings: DataFrame, stores: DataFrame, centroids: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Per listing row, the derived columns before any imputation.

    Nothing is dropped. Both lookups are broadcast hash joins, so this is a
    single map-only stage over the listings. Columns are
    :data:`FEATURE_COLUMNS` plus ``zip_code_int``, ``sold_date``,
    ``price_case`` and the raw columns named in ``extra``.
    """
    parsed = parse_listing_columns(listings, extra)
    enriched = coordinate_lookup(near_store_flag(parsed, stores), centroids)
    return enriched.select(
        *[c for c in FEATURE_COLUMNS if c not in ("year_sold", "month_sold")],
        year_or_zero("sold_date").alias("year_sold"),
        month_or_zero("sold_date").alias("month_sold"),
        "zip_code_int",
        "sold_date",
        "price_case",
        *extra,
    )


def is_complete(cols=REQUIRED_FOR_TRAINING) -> Column:
    """True when every column needed for training is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, cols=REQUIRED_FOR_TRAINING) -> DataFrame:
    """Keep rows whose ``cols`` are all non-null; missing bed or bath never drops a row."""
    return df.where(is_complete(cols))


@dataclass
class CleanedListings:
    """The cleaned listings table written once, plus its fallback statistics.

    ``table`` holds the kept rows (living area and coordinates present) with
    the postal code, raw price and lot, the exact group median and the group pick for
    every row's (bed, bath) group, as listed in ``group_stats``. The scalars
    are the global fallbacks: medians of valid prices over all rows, and of
    lot size over kept sold rows. Each has an exact form, which averages the
    two middle values of an even count, and a ``_low`` form, which is the
    lower of them and so always a value that occurs.
    """

    table: DataFrame
    group_stats: DataFrame
    n_loaded: int
    price_median: float | None
    price_median_low: float | None
    lot_median: float | None
    lot_median_low: float | None
    path: str = field(default="")
    validated: bool = field(default=False)

    @classmethod
    def build(cls, features: DataFrame, spark: SparkSession | None = None) -> "CleanedListings":
        """Compute the statistics and write the cleaned table.

        ``features`` is the output of :func:`derive_features`. It is read
        twice: once to count prices and lot sizes, from which every median
        follows, and once to write the kept rows.
        """
        spark = spark or features.sparkSession
        kept = is_complete()
        valid = F.col("price_valid")
        sold_lot = kept & (F.col("is_sold") == 1) & F.col("acre_lot").isNotNull()

        # How often each price occurs in each group, and each lot size of kept
        # sold rows; and the first listing with it. Far fewer rows than listings.
        # Every listing also counts once as loaded.
        no_key, zero = F.lit(None).cast("double"), F.lit(0.0)

        def tallied(stat: str, value: Column, bed: Column = no_key, bath: Column = no_key) -> Column:
            return F.struct(F.lit(stat).alias("_stat"), bed.alias("_k1"), bath.alias("_k2"), value.alias("_v"))

        values = F.array_compact(
            F.array(
                tallied("loaded", zero),
                F.when(valid, tallied("price", F.col("price"), F.col("bed"), F.col("bath"))),
                F.when(sold_lot, tallied("lot", F.col("acre_lot"))),
            )
        )
        counts = materialize(
            features.select("listing_id", F.inline(values))
            .groupBy("_stat", "_k1", "_k2", "_v")
            .agg(F.count(F.lit(1)).alias("_copies"), F.min("listing_id").alias("_first")),
            "value-counts",
        )

        # Group medians, and under keys of 0 the medians over all groups.
        prices = counts.where((F.col("_stat") == "price") & F.col("_k1").isNotNull() & F.col("_k2").isNotNull())
        stacked = prices.withColumn("_stat", F.lit("group")).unionByName(
            counts.withColumns({"_k1": zero, "_k2": zero})
        )
        medians = exact_quantiles(
            stacked, ["_stat", "_k1", "_k2"], "_v", [0.5], ["median"], "n", weight="_copies"
        )
        overall = medians.where(F.col("_stat") != "group").select("_stat", "median", "n").collect()
        scalars = {r["_stat"]: r["median"] for r in overall}
        low = one_row(
            counts.agg(
                *[
                    F.max(F.when((F.col("_stat") == stat) & (F.col("_v") <= F.lit(scalars.get(stat))), F.col("_v")))
                    .cast("double").alias(stat)
                    for stat in ("price", "lot")
                ]
            )
        )
        group_medians = medians.where(F.col("_stat") == "group").select(
            F.col("_k1").alias("bed"), F.col("_k2").alias("bath"),
            F.col("median").alias("group_median"),
        )
        firsts = prices.groupBy(F.col("_k1").alias("bed"), F.col("_k2").alias("bath")).agg(
            F.min_by("_v", "_first").alias("group_first")
        )
        group_stats = materialize(group_medians.join(firsts, list(GROUP_KEYS), "full"), "group-stats")
        table = (
            attach_group_stats(features.where(kept), group_stats, list(GROUP_KEYS))
            .select(
                "listing_id", "zip_code_int", "bed", "bath",
                F.col("acre_lot").alias("acre_lot_in"),
                "house_size", "latitude", "longitude", "is_near_store", "is_sold",
                "sold_date", "year_sold", "month_sold",
                F.col("price").alias("price_in"), "price_case", "price_valid",
                "group_median", "group_first",
                *[c for c in OPTIONAL_COLUMNS if c in features.columns],
            )
        )
        path = new_work_path(spark, "cleaned-listings")
        table.write.parquet(path)
        return cls(
            table=spark.read.parquet(path),
            group_stats=group_stats,
            n_loaded=next((int(r["n"]) for r in overall if r["_stat"] == "loaded"), 0),
            price_median=scalars.get("price"),
            price_median_low=low["price"],
            lot_median=scalars.get("lot"),
            lot_median_low=low["lot"],
            path=path,
        )

    @classmethod
    def from_inputs(cls, inputs: ListingInputs) -> "CleanedListings":
        extra = tuple(c for c in OPTIONAL_COLUMNS if c in inputs.listings.columns)
        return cls.build(derive_features(inputs.listings, inputs.stores, inputs.centroids, extra))

    def rows(
        self,
        price_strategy: str = "group_median",
        low_medians: bool = False,
        date_bounds: tuple[str, str] | None = None,
        extra: tuple[str, ...] = (),
    ) -> DataFrame:
        """The cleaned rows under one fill rule: :data:`CLEAN_COLUMNS` (+ ``extra``).

        ``price_strategy`` is 'group_median', 'global_median' or
        'group_first'; ``low_medians`` takes values that occur for the
        global price fallback and the lot fill; ``date_bounds`` zeroes year
        and month of sale dates outside the inclusive range.
        """
        t = self.table
        low = low_medians or price_strategy == "group_first"
        global_price = self.price_median_low if low else self.price_median
        lot = self.lot_median_low if low_medians else self.lot_median
        group = {
            "group_median": F.col("group_median"),
            "global_median": F.lit(None).cast("double"),
            "group_first": F.col("group_first"),
        }[price_strategy]
        price = F.when(F.col("price_valid"), F.col("price_in")).otherwise(
            F.coalesce(group, F.lit(global_price).cast("double"))
        )
        acre_lot = F.coalesce(F.col("acre_lot_in"), F.lit(lot).cast("double"))
        if date_bounds is not None:
            kept_date = within_dates("sold_date", date_bounds)
            year, month = year_or_zero(kept_date), month_or_zero(kept_date)
        else:
            year, month = F.col("year_sold"), F.col("month_sold")
        cols = {
            "acre_lot": acre_lot,
            "year_sold": year,
            "month_sold": month,
            "price": price,
        }
        return t.select(
            *[cols[c].alias(c) if c in cols else F.col(c) for c in CLEAN_COLUMNS],
            *extra,
        )

    def clean_listings(self) -> DataFrame:
        """The shared cleaning result: exact medians, any sale year kept."""
        return self.rows("group_median")

    def robust_rows(self, price_strategy: str = "group_median") -> DataFrame:
        """Rows of the robust preparation (sale dates bounded to nanosecond timestamps)."""
        return self.rows(price_strategy, low_medians=False, date_bounds=NANOSECOND_DATE_BOUNDS)

    def standard_rows(self, price_strategy: str = "group_median") -> DataFrame:
        """Rows of the standard preparation (fallback medians that occur, any sale year)."""
        return self.rows(price_strategy, low_medians=True)

"""Reading the three inputs of a listing preparation.

Inputs are Parquet tables (one folder or file per table) under a data
folder. Readers select only the columns a job uses, so the scan prunes
columns and pushes filters down. A missing table raises
``FileNotFoundError`` before any job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

LISTINGS = "realty_listings"
STORES = "store_locations"
CENTROIDS = "zip_centroids"
FEED_LINES = "listing_feed_lines"

# Columns the preparation reads from each input.
LISTING_COLUMNS = (
    "price",
    "bed",
    "bath",
    "acre_lot",
    "zip_code",
    "house_size",
    "prev_sold_date",
)
STORE_COLUMNS = ("zip",)
CENTROID_COLUMNS = ("zip", "lat", "lng")

REQUIRED_COLUMNS = {
    LISTINGS: LISTING_COLUMNS,
    STORES: STORE_COLUMNS,
    CENTROIDS: CENTROID_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; raise ``FileNotFoundError`` when it is absent."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


@dataclass(frozen=True)
class ListingInputs:
    """The three inputs of a preparation, as lazily read DataFrames."""

    listings: DataFrame
    stores: DataFrame
    centroids: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ListingInputs":
        return cls(
            read_table(spark, data_dir, LISTINGS),
            read_table(spark, data_dir, STORES),
            read_table(spark, data_dir, CENTROIDS),
        )

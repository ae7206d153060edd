"""Restartable ingestion and cleaning of landed listing files.

Listing files land in a folder, one per feed day, in landing order. Two
Structured Streaming jobs read that folder:

- :func:`ingest_incremental` appends every landed file's rows, unchanged,
  to a listings table;
- :func:`clean_incremental` appends, for every landed row, the per-row
  features (flags, coordinates, parsed price and sale date) that need no
  whole-table statistic. The store and centroid lookups are static
  DataFrames joined by broadcast.

Both take files oldest first (by modification time), a bounded number per
micro-batch, and write to a Parquet file sink. The sink and the query's
checkpoint make every file's rows appear exactly once, however often the
job stops and restarts, including between writing a batch and committing
it: a restart resumes after the last committed batch, and readers of the
sink folder only see committed files. Nothing is dropped for being late;
there is no watermark because no step aggregates over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..plans.listings import FEATURE_COLUMNS, derive_features

# Columns of landed listing files, in order.
LISTING_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("property_id", LongType()),
        StructField("brokered_by", LongType()),
        StructField("status", StringType()),
        StructField("price", StringType()),
        StructField("bed", DoubleType()),
        StructField("bath", DoubleType()),
        StructField("acre_lot", DoubleType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip_code", StringType()),
        StructField("house_size", DoubleType()),
        StructField("prev_sold_date", StringType()),
        StructField("captured_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("feed_file", StringType()),
    ]
)

DEFAULT_FILES_PER_BATCH = 200


def landed_listings(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    schema: StructType = LISTING_SCHEMA,
) -> DataFrame:
    """A stream of the Parquet listing files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        # By default files much older than the newest one seen are never read.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _run_to_end(stream: DataFrame, table_dir: str, checkpoint_dir: str, name: str) -> None:
    """Append the stream to ``table_dir`` until every landed file is taken, then stop."""
    query = (
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_incremental(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Take every newly landed file into the listings table, then stop.

    Run it whenever files have landed (or on a schedule); each run resumes
    after the last committed file.
    """
    stream = landed_listings(spark, landing_dir, files_per_batch)
    _run_to_end(stream, table_dir, checkpoint_dir, "ingest_listings")


def clean_incremental(
    spark: SparkSession,
    landing_dir: str,
    stores: DataFrame,
    centroids: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Append per-row features of every newly landed listing to a features table, then stop."""
    stream = landed_listings(spark, landing_dir, files_per_batch)
    features = derive_features(stream, stores, centroids).select(*FEATURE_COLUMNS)
    _run_to_end(features, table_dir, checkpoint_dir, "clean_listings")


def read_table(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The committed rows of a table written by one of the jobs above."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)

"""Every property's history of prices and statuses, kept up to date as files land.

Files arrive late, twice and out of order, so a new record can belong
anywhere in a property's past: it can split, join or move versions written
earlier. Each micro-batch therefore rewrites the whole history of the
properties it brings records of, and of no others.

Under the table folder, ``records`` holds what is needed of each record
taken so far, and ``versions`` the histories, marked with the batch that
wrote them. Both are only ever appended to. A batch that is taken again
after a crash adds equal rows, which count once. The table folder and the
checkpoint folder belong together: start both anew, or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import listing_status
from ..operators.joins import broadcast_if_small
from ..operators.records import latest_per_key
from ..plans.listings import with_parsed_price
from .listing_stream import DEFAULT_FILES_PER_BATCH, landed_listings

RECORDS = "property_id long, captured_at timestamp, ingested_at timestamp, listing_id long, price double, status string"
VERSIONS = "property_id long, valid_from timestamp, valid_to timestamp, price double, status string, batch long"


def price_records(listings: DataFrame) -> DataFrame:
    """What a history needs of each listing record.

    Of a property's records captured at the same moment only the last
    ingested counts. Records without a property or moment have no place in a
    history and are left out. Invalid prices and unknown statuses are null.
    """
    placed = listings.where("property_id is not null and captured_at is not null")
    parsed = with_parsed_price(placed.select("property_id", "captured_at", "ingested_at", "listing_id", "price", "status"))
    return _last_ingested(
        parsed.withColumns(
            {"price": F.when(F.col("price_case") == "valid", F.col("price")), "status": listing_status("status")}
        ).drop("price_case")
    )


def _last_ingested(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["property_id", "captured_at"], [F.desc("ingested_at"), F.asc("listing_id")])


def price_versions(records: DataFrame) -> DataFrame:
    """A row per stretch of time in which a property's price and status stayed the same."""
    past = Window.partitionBy("property_id").orderBy("captured_at")
    state = F.struct("price", "status")
    changed = ~F.lag(state).over(past).eqNullSafe(state)
    starts = _last_ingested(records).withColumn("_changed", changed).where("_changed")
    return starts.select(
        "property_id",
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(past).alias("valid_to"),
        "price",
        "status",
    )


def update_price_history(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Bring the history up to date with every newly landed file, then stop.

    Each run resumes after the last finished batch.
    """

    def take(batch: DataFrame, number: int) -> None:
        price_records(batch).write.mode("append").parquet(f"{table_dir}/records")
        touched = broadcast_if_small(batch.select("property_id").distinct())
        known = batch.sparkSession.read.schema(RECORDS).parquet(f"{table_dir}/records")
        versions = price_versions(known.join(touched, "property_id", "left_semi"))
        versions.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(f"{table_dir}/versions")

    query = (
        landed_listings(spark, landing_dir, files_per_batch)
        .writeStream.queryName("price_history")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(take)
        .start()
    )
    query.awaitTermination()


def read_price_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: ``property_id, valid_from, valid_to, price, status``."""
    versions = spark.read.schema(VERSIONS).parquet(f"{table_dir}/versions")
    newest = Window.partitionBy("property_id").orderBy(F.desc("batch"))
    current = versions.withColumn("_age", F.rank().over(newest)).where("_age = 1")
    return current.drop("_age", "batch").dropDuplicates(["property_id", "valid_from"])

"""The robust preparation for headered CSV files whose listings have no id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MISSING_TOKENS
from ..operators.records import with_copy_keys
from ..operators.validate import require_unique_codes
from ..session import materialize
from ..sources.csv import scan_csv
from ..sources.feed import ingest_feed
from ..sources.tables import LISTING_COLUMNS
from .listings import CleanedListings, derive_features
from .prepare import PreparedSplits, prepare_robust


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files under ``path``: ``feed_file, line_no, line``.

    Files are read in parallel pieces, so lines carry no number.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def prepare_csv_files(
    spark: SparkSession, listings: str, stores: str, centroids: str, output_dir: str
) -> PreparedSplits:
    """Clean, split and scale listings read from CSV, as :func:`prepare_robust` does.

    The three paths name headered CSV files or folders of them; a missing one
    raises. Lines that cannot become a listing are written with their reason
    to ``quarantine`` under ``output_dir``, and the train and test rows to
    ``prepared``. Equal listings all count, and each copy is split by itself.
    """
    store_rows = scan_csv(spark, stores, "zip string", MISSING_TOKENS)
    centroid_rows = scan_csv(spark, centroids, "zip string, lat double, lng double", MISSING_TOKENS)
    require_unique_codes(centroid_rows)
    accepted, _ = ingest_feed(
        spark, read_lines(spark, listings), f"{output_dir}/accepted", f"{output_dir}/quarantine",
        missing_words=True,
    )
    keyed = materialize(with_copy_keys(accepted.select(*LISTING_COLUMNS), "listing_id"), "keyed-listings")
    cleaned = CleanedListings.build(derive_features(keyed, store_rows, centroid_rows))
    return prepare_robust(cleaned, f"{output_dir}/prepared", keep_id=False)

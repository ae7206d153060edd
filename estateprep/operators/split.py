"""Seeded, reproducible train/test splits keyed by a row id.

Both splits hash ``'<seed>:<key>'`` with MD5, so a row's draw depends only
on the seed and its key: never on partitioning, input order, time or any
other column, and repeated rows with different keys are drawn
independently.

- :func:`split_random` marks a row 'test' when the first eight hex digits
  of its hash fall below ``fraction * 16^8``: each row independently, so
  sizes are only about right. Map-only, no shuffle.
- :func:`split_exact` ranks all rows by (hash, key) and marks exactly
  ``ceil(fraction * n)`` first ranks 'test'. The rank cut-off is found from
  counts per hash prefix (never a sort of all rows), and rows are then
  labelled by comparing with it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import one_row

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42

# Hex digits of the first hash-prefix histogram of the exact split: at most
# about a million buckets, small enough to total in one task.
FIRST_PREFIX_DIGITS = 5
# Most rows ordered in one task to find the cut-off; a bucket above it is
# split further by a longer prefix.
MAX_BUCKET_ROWS = 2_000_000


def split_hash(key: str, seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_random(
    df: DataFrame,
    key: str = "listing_id",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` = 'test' for each row independently with probability ``test_fraction``."""
    cut = int(test_fraction * 16**8)
    threshold = f"{cut:08x}"
    draw = F.substring(split_hash(key, seed), 1, 8)
    return df.withColumn(
        out, F.when(draw < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))
    )


def exact_test_rows(n: int, test_fraction: float = DEFAULT_TEST_FRACTION) -> int:
    """Number of test rows of an exact split of n rows: ceil(fraction * n), computed exactly."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def split_exact(
    df: DataFrame,
    key: str = "listing_id",
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` with exactly ``ceil(test_fraction * n)`` 'test' rows.

    ``key`` must be unique and non-null. Rows are ranked by (hash, key) and
    the first ranks are 'test'. The cut-off row is found without a global
    sort: one pass counts rows per hash prefix (uniform buckets, since the
    hash is); running totals over that small table give the row count, the
    number of test rows and the bucket holding the cut-off; a longer prefix
    splits that bucket while it holds more than ``MAX_BUCKET_ROWS`` rows,
    and only the final bucket's rows are ordered. Rows are then labelled by
    comparing with the cut-off, a map-only step.
    """
    h, k = split_hash(key, seed), F.col(key)
    hashed = df.select(h.alias("_h"), k.alias("_key"))
    digits, prefix, rank = FIRST_PREFIX_DIGITS, "", None
    # Narrow down to a hash-prefix bucket small enough to order in one task:
    # count rows per longer prefix inside the current bucket, and find the
    # bucket holding the cut-off rank by running totals over those counts.
    while True:
        rows = hashed.where(F.col("_h").startswith(prefix)) if prefix else hashed
        before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        buckets = (
            rows.groupBy(F.substring("_h", 1, digits).alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
            .persist()
        )
        try:
            if rank is None:
                # First level: the row count comes from the same histogram.
                n = buckets.agg(F.sum("_c").alias("n")).first()["n"] or 0
                rank = exact_test_rows(n, test_fraction)
                if rank == 0:
                    return df.withColumn(out, F.lit("train"))
            bucket = one_row(
                buckets.where((F.col("_before") < rank) & (F.col("_before") + F.col("_c") >= rank))
            )
        finally:
            buckets.unpersist()
        prefix, rank = bucket["_b"], rank - bucket["_before"]
        if bucket["_c"] <= MAX_BUCKET_ROWS or digits >= 32:
            break
        digits = min(digits + 2, 32)
    in_bucket = Window.orderBy("_h", "_key")
    cut = one_row(
        hashed.where(F.col("_h").startswith(prefix))
        .select("_h", "_key", F.row_number().over(in_bucket).alias("_r"))
        .where(F.col("_r") == rank)
    )
    is_test = (h < F.lit(cut["_h"])) | ((h == F.lit(cut["_h"])) & (k <= F.lit(cut["_key"])))
    return df.withColumn(out, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))

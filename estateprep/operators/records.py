"""Choosing, counting and keying whole records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .joins import broadcast_if_small

# Most copies of one record that a single row is expanded into at once.
COPIES_PER_BLOCK = 100_000


def latest_per_key(df: DataFrame, key: str | list[str], order: Sequence[Column]) -> DataFrame:
    """The first whole record of each ``key`` in the given order, columns unchanged.

    Spark keeps only the first row per key in each input partition before
    the shuffle, so a key with very many records sends one row per partition.
    """
    first = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


def group_sizes(df: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` with the share, rank and running share of the largest keys.

    Null is a key like any other. Keys of equal size share a rank. Ranks come
    from a table with one row per distinct size, never from a sort of all
    keys: n rows can have at most about sqrt(2n) distinct sizes.
    Columns: ``key, n_rows, share, size_rank, top_share``.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")), "group-sizes")
    sizes = counts.groupBy("n_rows").agg(F.count(F.lit(1)).alias("_keys"))
    down = Window.orderBy(F.desc("n_rows"))
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = F.col("n_rows") * F.col("_keys")
    ranked = sizes.select(
        F.col("n_rows").alias("_size"),
        (F.col("n_rows") / F.sum(rows).over(whole)).alias("share"),
        (F.sum("_keys").over(so_far) - F.col("_keys") + 1).alias("size_rank"),
        (F.sum(rows).over(so_far) / F.sum(rows).over(whole)).alias("top_share"),
    )
    return counts.join(broadcast_if_small(ranked), F.col("n_rows") == F.col("_size")).drop("_size")


def with_copy_keys(df: DataFrame, out: str) -> DataFrame:
    """Give rows without an id a unique text key that depends on their content alone.

    The key is a 128-bit hash of the row and the number of its copy, so equal
    rows get different keys and every run, file order and partitioning gives
    the same ones. Equal rows are counted and then written out again in
    blocks, so no task receives all copies of a very frequent row.
    """
    content = df.columns
    digest = F.concat_ws("-", *[F.hex(F.xxhash64(F.lit(seed), *content)) for seed in (1, 2)])
    counted = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    last_block = F.floor((F.col("_copies") - 1) / COPIES_PER_BLOCK)
    blocks = counted.select(
        "*", digest.alias("_digest"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block")
    ).repartition("_digest", "_block")
    first = F.col("_block") * COPIES_PER_BLOCK + 1
    last = F.least(F.col("_copies"), first + (COPIES_PER_BLOCK - 1))
    copies = blocks.select(*content, "_digest", F.explode(F.sequence(first, last)).alias("_copy"))
    return copies.select(F.concat_ws("-", "_digest", "_copy").alias(out), *content)

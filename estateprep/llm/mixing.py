"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the
source's target over its size. Walking through the source, the expected
copies add up; after one random offset, a document is emitted once for each
whole number that the running sum passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateprep.llm.text import numbered, word_count, written

_UNIT = float(1 << 53)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most: float
) -> DataFrame:
    """Targets for a table of (source, source_size), one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and
    divide ``share`` times the total size by weight. A target stops at
    ``most`` times its source's size; what it leaves is divided again among
    the others. Adds columns target and copies (target over size; 0 for an
    empty source).
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    tightest = Window.orderBy("_room", F.col("source").asc_nulls_last())
    from_here = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    filled = (
        sizes.withColumn("_weight", weight)
        .withColumn("_room", F.col("source_size") * most / F.col("_weight"))
        .withColumn("_taken", F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most)
        .withColumn("_level", (budget - F.col("_taken")) / F.sum("_weight").over(from_here))
        .withColumn("_full", F.col("_room") <= F.col("_level"))
        .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct("_room", "_level"))).over(everything))
    )
    target = F.when(F.col("_full"), F.col("source_size") * most).otherwise(
        F.col("_level._level") * F.col("_weight")
    )
    return filled.select(
        "source",
        "source_size",
        target.cast("double").alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size"))
        .otherwise(0.0)
        .alias("copies"),
    )


def systematic_copies(expected: Column, place: Column, offset: Column) -> Column:
    """Whole numbers passed between ``place`` and ``place`` + 1 documents."""
    passed = F.floor(expected * (place + 1) + offset) - F.floor(expected * place + offset)
    return F.least(passed, F.ceil(expected)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``key``, source, size (words), source_size, target, copies and
    taken (copies times size). Documents are walked from short to long, so
    that each source's taken words stay close to its target. A null text has
    no words; a null source is a source of its own; repeated rows are
    sampled separately. The same table and seed give the same mix.
    """
    sized = documents.select(F.col(key), "source", word_count(F.col("text")).alias("size"))
    sized = written(sized, "sizes")
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_documents")
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    # Eight length classes per doubling keep neighbours within a tenth of each other.
    length_class = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    cells = math.isqrt(sized.count()) // 64 + 1
    order = [F.col("size"), F.xxhash64(F.col(key), F.lit(seed)), F.col(key)]
    placed = numbered(sized, "source", order, "_place", length_class, cells)
    offset = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / F.lit(_UNIT)
    of = targets.withColumnRenamed("source", "_of")
    return (
        placed.join(F.broadcast(of) if _few(sizes) else of, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("copies", systematic_copies(F.col("copies"), F.col("_place"), offset))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(key, "source", "size", "source_size", "target", "copies", "taken")
    )


def _few(sources: DataFrame, most: int = 100_000) -> bool:
    return sources.limit(most + 1).count() <= most

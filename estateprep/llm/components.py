"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import written
from estateprep.operators.joins import broadcast_if_small


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every node of ``links`` (a, b), root being its component's smallest node.

    Each pass first hangs every node's larger neighbours onto its smallest
    one, then every node's smaller neighbours. Components shrink to stars in
    a few passes, and no pass gathers a node's neighbours in one place.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = written(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while before != (state := _state(edges)):
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), "m")
        edges = written(hung.distinct().withColumnRenamed("m", "v"), "links")
        near = edges.join(_smallest(edges), "u")
        pairs = near.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))))
        edges = written(pairs.select("col.u", F.col("col.m").alias("v")).where("u != v").distinct(), "links")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(roots)


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest of each node and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return broadcast_if_small(written(least, "smallest"))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the links, to see when they stop changing."""
    parts = F.xxhash64("u", "v")
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(parts.bitwiseAND(0xFFFFFFFF)),
            F.sum(F.shiftrightunsigned(parts, 32)),
        ).first()
    )

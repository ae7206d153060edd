"""Assigning documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, so
there is no ring or assignment table to keep. Growing from n to n + 1 shards
moves about one row in n + 1, and only into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import numbered, text_or_empty, written

_UNIT = float(1 << 53)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, numbered from 0.

    The key jumps from shard b to floor((b + 1) / r), with r drawn uniformly
    from a hash of the key and b, until the next jump would pass the last
    shard. A null key has a shard like any other value.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(_UNIT)
        further = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards)).cast("long")
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), further.alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda at: at["shard"]).cast("int")


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Each document's size, checksum, shard and place in its shard.

    Returns ``key``, size (UTF-8 bytes of the text plus 8 for the key),
    text_crc32, law ("key"), shard, slot (0, 1, ... within the shard) and
    grown_shard (the shard with one more shard). A null text has no bytes.
    Rows with the same key share a shard and get a slot each. Other columns
    are ignored.
    """
    text = text_or_empty(F.col("text"))
    sized = documents.select(
        F.col(key),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    sized = written(sized, "shards")
    cells = math.isqrt(sized.count()) + 1
    order = [F.col(key), F.col("text_crc32"), F.col("size")]
    placed = numbered(sized, "shard", order, "slot", F.lit(0), cells)
    return placed.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")

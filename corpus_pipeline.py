"""From raw documents to training shards, in five stages.

Each stage takes (spark, documents, data_dir) and returns the documents that
go on, as a table with the same columns; the last adds each row's shard.
``run`` writes every stage's result before the next one reads it, and keeps
only the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateprep.llm import decontamination, mixing, ngram_join, quality, sharding
from estateprep.llm.queries import SHARDS, SOURCE_WEIGHTS
from estateprep.llm.text import discard, written
from estateprep.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(documents, read_table(spark, data_dir, "labels"))
    return judged.where("_kept").select(documents.columns)


def told_apart(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the name of a column that differs in every row.

    That is doc_id, unless some rows lack or repeat it. Rows are numbered then.
    """
    ids = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    if ids.where("_rows > 1 or doc_id is null").isEmpty():
        return documents, "doc_id"
    return written(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered"), "_row"


def keep_distinct(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    It is the one with the smallest doc_id, or the first row where doc_ids
    repeat or are missing. Texts without words have no copies and all stay.
    """
    rows, key = told_apart(documents)
    groups = ngram_join.similar_documents(rows.select(key, "text"), key=key)
    later = groups.where(F.col("component_id") != F.col(key)).select(key)
    return rows.join(later, key, "left_anti").select(documents.columns)


def without_benchmark(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark text out; documents that are mostly benchmark text go."""
    marked = decontamination.find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    cut = decontamination.remove_leaks(marked)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks, repeats as rows."""
    rows, key = told_apart(documents)
    mixed = mixing.mix_sources(rows, SOURCE_WEIGHTS, key=key)
    copies = mixed.where("copies > 0").select(key, F.col("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return rows.join(copies, key).withColumn("_copies", times).select(documents.columns)


def shard(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return documents.withColumn("shard", sharding.jump_shard(F.col("doc_id"), SHARDS))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    documents, before = read_table(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        documents = written(stage(spark, documents, data_dir), name.replace(" ", "-"))
        discard(*before)
        before = [documents]
    return documents

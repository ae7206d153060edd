"""The corpus operators applied to whole tables, with production parameters.

Every function takes (spark, data_dir), reads the Parquet tables it needs
from that folder and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estateprep.llm import (
    chunk_dedup,
    decontamination,
    languages,
    licenses,
    mixing,
    ngram_join,
    quality,
    secrets,
    sharding,
    suffix_dedup,
    whitening,
)
from estateprep.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences that each document is or names."""
    documents = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(documents, licenses.known_licenses(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = quality.judge_quality(documents, read_table(spark, data_dir, "labels"), drop_text=True)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *[F.col(f"_measures.{name}") for name in counts],
        F.col("_base_failed").alias("base_failed"),
        F.col("_kept").alias("kept"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all secrets in each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base = [rule.kind for rule in secrets.BASE_RULES]
    spans = F.col("_secrets")

    def place(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def joined(of: Column) -> Column:
        return F.array_join(F.transform(of, place), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return secrets.find_secrets(documents).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that came earlier."""
    removed = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages that came earlier, found by chunks."""
    removed = chunk_dedup.remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.select("doc_id", "n_bytes", gone.alias("n_removed"), "spans", "text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    spans, items = F.col("_leaks.spans"), F.col("_leaks.items")
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("_leaks.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents.

    The others are held out, to measure how often the answer is right.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = languages.fit_languages(documents.where("not held_out").select("text", "lang"))
    found = languages.identify_languages(documents.select("doc_id", "held_out", "text"), model, drop_text=True)
    return found.withColumnRenamed("language", "lang_pred")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its 16 whitened components.

    A deviation that has outgrown a long is null.
    """
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))

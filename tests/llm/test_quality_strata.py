"""Certified quality cutoffs in strata with few labels."""

from pyspark.sql import functions as F

from estateprep.llm.quality import judge_quality


def test_junk_is_rejected_in_small_strata(spark):
    # Made-up texts: 60 different words each, and junk with a symbol at every other word.
    good = " ".join(f"w{i}x" for i in range(60))
    junk = " ".join(f"w{i}x" + "#$"[: i % 2] for i in range(60))
    sizes = {"en": 400, "de": 240, "fr": 120, "es": 110}
    rows = [(f"{lang}{i}", good, lang, 1) for lang, n in sizes.items() for i in range(n)]
    rows += [(f"{lang} junk", junk, lang, 0) for lang in sizes]
    documents = spark.createDataFrame(rows, "doc_id string, text string, lang string, quality int")
    judged = judge_quality(documents.drop("quality"), documents.select("doc_id", "quality"))
    assert judged.where(F.col("_base_failed")).isEmpty()
    rejected = {r.doc_id for r in judged.where(~F.col("_kept")).select("doc_id").collect()}
    assert rejected == {f"{lang} junk" for lang in sizes}

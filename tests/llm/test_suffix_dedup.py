"""Removal of repeated strings where hashes are nearly equal."""

from estateprep.llm.suffix_dedup import remove_repeats


def test_texts_whose_hashes_begin_alike_stay(spark):
    # Made-up lines of 100 bytes, searched for equal first 46 bits of their hashes.
    line = "two lines that differ at their end only and yet have hashes that begin with the same bits, see:"
    texts = [line + end for end in ("csmxa", "jugup", "ueblc", "odgnn")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(rows).collect()} == dict(enumerate(texts))

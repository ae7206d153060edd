"""Finding licence texts by canonical digest.

A text is brought to a canonical form in which wording alone counts: lower
case, no punctuation, no copyright lines, one spelling for words that
licences spell in several ways. Its digest is then looked up among the
digests of known licences. There is no partial matching: a text matches a
licence as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estateprep.llm.known_licenses import KNOWN_LICENSES
from estateprep.llm.text import text_or_empty
from estateprep.operators.joins import broadcast_if_small, literal_rows

# Lines that state who holds the rights: they name a year, a sign, a blank to
# fill in, or a holder. Other lines can begin with "copyright" by chance of
# line breaks, and belong to the wording.
_NO_HOLDER = "Holder|Owner|Licen[sc]e|Law|Notice|Act|Treat|And|Or|In"
_HELD = r"copyright\b[^\p{L}\p{N}\n]*(?:\(c\)|©|[\[<{]|\d{4}|by\b)|(?:\(c\)|©)[^\p{L}\p{N}\n]*\d{4}"
_HOLDER = rf"(?-i:Copyright\s+(?!{_NO_HOLDER})\p{{Lu}}\p{{Ll}})"
COPYRIGHT_LINE = (
    rf"(?im)^[^\p{{L}}\p{{N}}\n]*(?:{_HELD}|{_HOLDER})[^\n]*$"
    r"|^[^\p{L}\p{N}\n]*all rights reserved\.?[^\p{L}\p{N}\n]*$"
)

# Spellings that licence guidelines treat as the same word, after punctuation is gone.
SAME_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "https": "http",
}


def canonical(text: Column) -> Column:
    """The canonical form of a licence text."""
    out = F.lower(F.regexp_replace(text_or_empty(text), COPYRIGHT_LINE, " "))
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    spellings = "|".join(sorted(SAME_WORDS, key=len, reverse=True))
    respelled = out
    for word, standard in SAME_WORDS.items():
        respelled = F.regexp_replace(respelled, rf"\b{word}\b", standard)
    return F.when(out.rlike(rf"\b(?:{spellings})\b"), respelled).otherwise(out)


def license_digests(texts: DataFrame) -> DataFrame:
    """(digest, license) of a table of (license, text); one row per digest."""
    keyed = texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license")
    return keyed.groupBy("digest").agg(F.min("license").alias("license"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the package."""
    return literal_rows(spark, KNOWN_LICENSES, [("license", "string"), ("text", "string")])


def scan_licenses(documents: DataFrame, licenses: DataFrame, key: str = "doc_id") -> DataFrame:
    """The known licences that each document is, or states on a line.

    ``licenses`` holds (license, text). Returns ``key``, license (the licence
    whose text the whole document is, else null), notices (sorted names of
    the licences that one of its lines is) and n_notices (such lines, repeats
    counted). Null, empty and punctuation-only texts match nothing. Each
    row is judged by itself, repeated keys included.
    """
    known = broadcast_if_small(license_digests(licenses))
    text = text_or_empty(F.col("text"))
    lines = F.when(F.instr(text, "\n") > 0, F.split(text, "\n")).otherwise(F.array(text))
    row = F.struct(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"))
    units = documents.select(row.alias("of"), F.concat(F.array(text), lines).alias("units"))
    units = units.select("of", F.posexplode("units").alias("place", "unit"))
    units = units.select("of", "place", canonical(F.col("unit")).alias("unit"))
    digest = F.when(F.col("unit") != "", F.sha2(F.col("unit"), 256))
    # A unit without words keeps its row, so that every document has a result.
    found = units.select("of", "place", digest.alias("digest")).join(known, "digest", "left")
    found = found.where((F.col("place") == 0) | F.col("license").isNotNull())
    line = F.when(F.col("place") > 0, F.col("license"))
    return (
        found.groupBy("of")
        .agg(
            F.max(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(line)).alias("notices"),
            F.count(line).alias("n_notices"),
        )
        .select(F.col("of.id").alias(key), "license", "notices", "n_notices")
    )

"""Parse landed CSV lines of the listing feed into typed rows or rejects.

Input is a table of raw lines (``feed_file, line_no, line``), as landed
files are loaded line by line. Each line is handled on its own, so the
parse is a single map-only pass that scales with the number of lines:

1. Remove one leading byte-order mark and one trailing carriage return.
2. Skip blank lines and copies of the header, wherever they occur.
3. A line must split into exactly 12 fields under RFC 4180 quoting
   (checked with one anchored pattern whose alternatives never overlap, so
   matching is linear in the line length); otherwise it is rejected with
   reason ``field_count``.
4. The fields are split by Spark's CSV parser with an explicit schema.
   Empty fields are null; other text is kept exactly, untrimmed.
5. ``brokered_by`` must be a whole number and ``bed``, ``bath``,
   ``acre_lot`` and ``house_size`` decimal numbers (or empty); otherwise
   the line is rejected with reason ``bad_number``.

Accepted rows and rejected lines are written from one parse of the input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import DECIMAL_PATTERN, MISSING_TOKENS, WHOLE_PATTERN

# Header line of every landed listing file, in field order.
FEED_HEADER = (
    "brokered_by,status,price,bed,bath,acre_lot,street,city,state,zip_code,"
    "house_size,prev_sold_date"
)
FEED_FIELDS = tuple(FEED_HEADER.split(","))

# One RFC 4180 field: quoted (quotes doubled inside) or free of commas and quotes.
# Possessive repeats never step back, so a field of any length needs no stack.
FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,"]*+)'
LINE_PATTERN = "^" + ",".join([FIELD_PATTERN] * len(FEED_FIELDS)) + r"\z"

WHOLE_FIELDS = ("brokered_by",)
DECIMAL_FIELDS = ("bed", "bath", "acre_lot", "house_size")

TEXT_SCHEMA = ", ".join(f"{f} string" for f in FEED_FIELDS)
FEED_ROW_COLUMNS = ("feed_file", "line_no", *FEED_FIELDS)
REJECT_COLUMNS = ("feed_file", "line_no", "reason", "line")


def clean_line(line: str = "line"):
    """The line without one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(F.col(line), "^\ufeff", ""), "\r\\z", "")


def classify_lines(lines: DataFrame, missing_words: bool = False) -> DataFrame:
    """Parse every non-blank, non-header line; tag it accepted or rejected.

    With ``missing_words``, a numeric field holding a word for "no value"
    (such as NA) is null instead of a reason to reject the line.

    Returns ``feed_file, line_no, line`` plus the typed fields and
    ``reason`` (null for accepted lines, else 'field_count' or
    'bad_number').
    """
    cleaned = lines.select("feed_file", "line_no", "line", clean_line().alias("_c"))
    content = cleaned.where(
        ~F.col("_c").rlike(r"^\s*\z") & (F.col("_c") != F.lit(FEED_HEADER))
    )
    # The shape check runs once per line; parsing and the reject reason read it.
    checked = content.withColumn("_shaped", F.col("_c").rlike(LINE_PATTERN))
    shaped = F.col("_shaped")
    parsed = checked.withColumn(
        "_f",
        F.when(
            shaped,
            F.from_csv(
                F.col("_c"),
                TEXT_SCHEMA,
                {"quote": '"', "escape": '"', "mode": "PERMISSIVE"},
            ),
        ),
    )
    text = {f: F.col("_f").getField(f) for f in FEED_FIELDS}
    value = {f: F.when(text[f] != "", text[f]) for f in FEED_FIELDS}
    if missing_words:
        numeric = WHOLE_FIELDS + DECIMAL_FIELDS
        value |= {f: F.when(~F.trim(value[f]).isin(*MISSING_TOKENS), value[f]) for f in numeric}
    whole = {f: value[f].try_cast("bigint") for f in WHOLE_FIELDS}
    decimal = {f: value[f].try_cast("double") for f in DECIMAL_FIELDS}
    numbers_ok = F.lit(True)
    for f in WHOLE_FIELDS:
        numbers_ok = numbers_ok & (
            value[f].isNull() | (value[f].rlike(WHOLE_PATTERN) & whole[f].isNotNull())
        )
    for f in DECIMAL_FIELDS:
        numbers_ok = numbers_ok & (value[f].isNull() | value[f].rlike(DECIMAL_PATTERN))
    reason = F.when(~shaped, F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))
    typed = {**value, **whole, **decimal}
    return parsed.select(
        "feed_file",
        "line_no",
        "line",
        *[typed[f].alias(f) for f in FEED_FIELDS],
        reason.alias("reason"),
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed listing rows of accepted lines, keyed by (feed_file, line_no)."""
    return classified.where(F.col("reason").isNull()).select(*FEED_ROW_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the stored text, unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_feed(
    spark: SparkSession,
    lines: DataFrame,
    listings_path: str,
    quarantine_path: str,
    missing_words: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows to ``listings_path`` and rejects to ``quarantine_path``.

    Both outputs come from one parse, kept while the two appends run (a
    lost executor only recomputes its own lines). Returns the (accepted,
    rejected) tables as written.
    """
    classified = classify_lines(lines, missing_words).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted_rows(classified).write.mode("append").parquet(listings_path)
        rejected_lines(classified).write.mode("append").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return spark.read.parquet(listings_path), spark.read.parquet(quarantine_path)

"""Column expressions that turn raw listing text into typed values.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never fail on bad input: text that does
not parse becomes null (Spark's ``try_`` functions), whatever the ANSI
setting.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the listing feed uses to say "no value", compared after
# trimming and with case as written.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# The only date layout accepted for a previous sale: four-digit year,
# two-digit month and day.
SALE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SALE_DATE_FORMAT = "yyyy-MM-dd"

# Dates a 64-bit nanosecond timestamp can hold; the robust preparation
# treats sale dates outside this range as unusable.
NANOSECOND_DATE_BOUNDS = ("1677-09-22", "2262-04-11")

PRICE_CASES = ("valid", "missing", "unparseable", "nonpositive")


# Listing statuses, as written once case and separators are folded.
LISTING_STATUSES = ("for_sale", "sold", "ready_to_build")

WHITE_SPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing_text(c: str | Column) -> Column:
    """True for null, blank text, or one of the missing tokens. Never null."""
    c = _col(c)
    text = trimmed(c)
    return F.coalesce((text == F.lit("")) | text.isin(*MISSING_TOKENS), F.lit(True))


def presence_flag(c: str | Column) -> Column:
    """1 when the raw text holds a value, else 0 (an integer column)."""
    return F.when(is_missing_text(c), F.lit(0)).otherwise(F.lit(1))


def parse_decimal(c: str | Column) -> Column:
    """The double value of text that is exactly a decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def money_text(c: str | Column) -> Column:
    """Raw price text with every '$' and ',' removed, then trimmed."""
    return trimmed(F.regexp_replace(_col(c), r"[$,]", ""))


def parse_price(c: str | Column) -> Column:
    """Parsed price: null for missing or unparseable text, else its value.

    The value may be zero or negative; :func:`price_case` tells them apart.
    """
    c = _col(c)
    return F.when(~is_missing_text(c), parse_decimal(money_text(c)))


def classify_price(missing: Column, number: Column) -> Column:
    """Price class from the missing-text flag and the parsed number of the same text."""
    return (
        F.when(missing, F.lit("missing"))
        .when(number.isNull(), F.lit("unparseable"))
        .when(number <= 0, F.lit("nonpositive"))
        .otherwise(F.lit("valid"))
    )


def price_case(c: str | Column) -> Column:
    """'missing', 'unparseable', 'nonpositive' or 'valid' for raw price text."""
    c = _col(c)
    return classify_price(is_missing_text(c), parse_decimal(money_text(c)))


def invalid_mask(c: str | Column) -> Column:
    """True where a parsed value is null, NaN or not positive. Never null."""
    c = _col(c)
    return F.coalesce((c <= 0) | F.isnan(c), F.lit(True))


def parse_money(c: str | Column, strict: bool = False) -> Column:
    """Money text with every '$' and ',' removed, as a double.

    Numeric columns pass through as doubles. Text that is not a decimal
    number becomes null, or raises at run time when ``strict`` (an ANSI cast).
    """
    text = money_text(_col(c).cast("string"))
    return text.cast("double") if strict else parse_decimal(text)


def parse_date(
    c: str | Column,
    formats: tuple[str, ...] = (SALE_DATE_FORMAT,),
    bounds: tuple[str, str] | None = None,
) -> Column:
    """Date from text in the first of ``formats`` that parses, else null.

    Formats are tried in order on the trimmed text; with ``bounds`` a date
    outside the inclusive range becomes null too.
    """
    text = trimmed(c)
    attempts = [F.try_to_date(text, f) for f in formats]
    parsed = F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]
    return within_dates(parsed, bounds)


def valid_price(c: str | Column) -> Column:
    """Parsed price when it is a valid (positive) number, else null."""
    value = parse_price(c)
    return F.when(value > 0, value)


def postal_code(c: str | Column) -> Column:
    """Integer postal code from raw text, null when it is not a whole number.

    Any way to write the number gives the same code: '08431', '8431',
    '8431.0', '8.431e3', with white space around it or not. ZIP+4 text, empty
    text and junk give null, which matches nothing in a join.
    """
    number = parse_decimal(trimmed(c))
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_sale_date(c: str | Column) -> Column:
    """Calendar date for trimmed text in yyyy-MM-dd that names a real day."""
    text = trimmed(c)
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(text, SALE_DATE_FORMAT))


def listing_status(c: str | Column) -> Column:
    """One of :data:`LISTING_STATUSES`, else null.

    Case, outer white space, and white space or underscores between the words
    make no difference.
    """
    words = F.regexp_replace(trimmed(c), r"[\s_]+", "_")
    status = F.translate(words, ascii_uppercase, ascii_lowercase)
    return F.when(status.isin(*LISTING_STATUSES), status)


def within_dates(c: str | Column, bounds: tuple[str, str] | None) -> Column:
    """The date when it lies within the inclusive bounds (or no bounds), else null."""
    c = _col(c)
    if bounds is None:
        return c
    low, high = bounds
    return F.when(c.between(F.lit(low).cast("date"), F.lit(high).cast("date")), c)


def year_or_zero(c: str | Column) -> Column:
    """Calendar year of a date, 0 when the date is null."""
    return F.coalesce(F.year(_col(c)), F.lit(0))


def month_or_zero(c: str | Column) -> Column:
    """Calendar month (1-12) of a date, 0 when the date is null."""
    return F.coalesce(F.month(_col(c)), F.lit(0))


def replace_where(c: str | Column, mask: Column, other: Column) -> Column:
    """``other`` where the mask holds, otherwise the value itself."""
    return F.when(mask, other).otherwise(_col(c))

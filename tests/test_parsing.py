"""Column parsers on small made-up values, odd ones included."""

import datetime

from pyspark.sql import functions as F

from estateprep.functions import parsing as P


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_postal_codes_ignore_zeros_spaces_and_fraction(spark):
    got = _one_col(spark, ["00601", "601", "601.0", " 08431 ", "08431-1234", "", "abc", None, "601.5", "601."], P.postal_code)
    assert got == [601, 601, 601, 8431, None, None, None, None, None, None]


def test_price_cases(spark):
    raw = ["325000", "$325,000", " 325000 ", "325000.0", "16777217", "0", "-5", "NaN", "N/A", "NA",
           "null", "#N/A", "", "  ", None, "call", "Contact agent", "—", "1e3", "$"]
    cases = _one_col(spark, raw, P.price_case)
    prices = _one_col(spark, raw, P.parse_price)
    assert cases == ["valid"] * 5 + ["nonpositive"] * 2 + ["missing"] * 8 + ["unparseable"] * 3 + ["valid", "unparseable"]
    assert prices[:7] == [325000.0, 325000.0, 325000.0, 325000.0, 16777217.0, 0.0, -5.0]
    assert prices[7:15] == [None] * 8
    assert prices[-2:] == [1000.0, None]


def test_sale_dates_and_sold_flag(spark):
    raw = ["2020-03-15", "2020-02-30", "3019-04-02", " 2019-01-05 ", "03/15/2020", "unknown", "N/A", "", None, "0000-00-00"]
    dates = _one_col(spark, raw, P.parse_sale_date)
    sold = _one_col(spark, raw, P.presence_flag)
    assert dates == [datetime.date(2020, 3, 15), None, datetime.date(3019, 4, 2), datetime.date(2019, 1, 5),
                     None, None, None, None, None, None]
    assert sold == [1, 1, 1, 1, 1, 1, 0, 0, 0, 1]


def test_date_bounds_zero_far_future_years(spark):
    df = spark.createDataFrame([("3019-04-02",), ("2020-01-31",)], "v string")
    d = P.parse_sale_date("v")
    bounded = P.within_dates(d, P.NANOSECOND_DATE_BOUNDS)
    got = df.select(P.year_or_zero(bounded), P.month_or_zero(bounded), P.year_or_zero(d)).collect()
    assert [tuple(r) for r in got] == [(0, 0, 3019), (2020, 1, 2020)]


def test_nan_becomes_null(spark):
    got = _one_col(spark, [float("nan"), 1.5, None], P.nan_to_null, "double")
    assert got == [None, 1.5, None]


def test_all_white_space_around_values_is_ignored(spark):
    assert _one_col(spark, ["\t08431 ", "8431.0\n", "84 31"], P.postal_code) == [8431, 8431, None]
    prices = ["\t", "\t325000", "$ 5\r", "\nN/A\t", "3 25"]
    assert _one_col(spark, prices, P.price_case) == ["missing", "valid", "valid", "missing", "unparseable"]
    assert _one_col(spark, prices, P.parse_price) == [None, 325000.0, 5.0, None, None]
    dates = ["\t2020-03-15\r", " \t\n", "\x0bNULL"]
    assert _one_col(spark, dates, P.parse_sale_date) == [datetime.date(2020, 3, 15), None, None]
    assert _one_col(spark, dates, P.parse_date) == [datetime.date(2020, 3, 15), None, None]
    assert _one_col(spark, dates, P.presence_flag) == [1, 0, 0]


def test_postal_codes_in_exponent_notation(spark):
    texts = ["8.431e3", "84310e-1", "8.4315e3", "1e400", "99999999999", "-0", "1E2"]
    assert _one_col(spark, texts, P.postal_code) == [8431, 8431, None, None, None, 0, 100]

"""General operators on small made-up tables, odd rows included."""

import datetime

import pytest
from pyspark.sql import functions as F

from estateprep.functions.parsing import parse_date, parse_money
from estateprep.operators.enrich import attach_group_stats, distinct_keys, lookup_join, membership_flag
from estateprep.operators.impute import impute_subset_median, with_group_median


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "a", 10.0), (2, "a", None), (3, "b", 30.0), (4, None, 40.0), (5, "c", -1.0), (5, "c", -1.0)],
        "id int, k string, v double",
    )


def test_membership_flag_keeps_rows_with_repeated_keys(spark, people):
    other = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "key string")
    out = membership_flag(people, "k", other, "key", "hit").orderBy("id").collect()
    assert len(out) == people.count()
    assert [r["hit"] for r in out] == [1, 1, 0, 0, 0, 0]


def test_lookup_join_misses_and_duplicates(spark, people):
    dim = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "code string, x double")
    out = lookup_join(people, "k", dim, "code", {"x": "x"})
    assert out.count() == people.count() + 1
    assert out.where("k IS NULL OR k = 'c'").where("x IS NULL").count() == 3


def test_distinct_keys_and_group_stats(spark, people):
    keys = distinct_keys(people, "k", "key", count_as="n")
    assert {r["key"]: r["n"] for r in keys.collect()} == {"a": 2, "b": 1, "c": 2}
    stats = spark.createDataFrame([("a", 7.0)], "k string, s double")
    out = attach_group_stats(people, stats, ["k"]).orderBy("id").collect()
    assert [r["s"] for r in out] == [7.0, 7.0, None, None, None, None]


def test_generic_group_median_and_subset_fill(people):
    med = with_group_median(people, ["k"], "v", F.col("v") > 0, "m").orderBy("id").collect()
    assert [r["m"] for r in med] == [10.0, 10.0, 30.0, None, None, None]
    filled = impute_subset_median(people, "v", F.col("k").isNotNull() & (F.col("v") > 0)).orderBy("id").collect()
    assert [r["v"] for r in filled] == [10.0, 20.0, 30.0, 40.0, -1.0, -1.0]


def test_parse_money_strict_raises(spark):
    df = spark.createDataFrame([("$1,200",), ("call",)], "p string")
    assert [r[0] for r in df.select(parse_money("p")).collect()] == [1200.0, None]
    with pytest.raises(Exception):
        df.select(parse_money("p", strict=True)).collect()


def test_parse_date_formats_and_bounds(spark):
    df = spark.createDataFrame([("2020-01-05",), ("03/15/2020",), ("3019-04-02",), ("x",)], "d string")
    out = [r[0] for r in df.select(parse_date("d", ("yyyy-MM-dd", "MM/dd/yyyy"), ("1677-09-22", "2262-04-11"))).collect()]
    assert out == [datetime.date(2020, 1, 5), datetime.date(2020, 3, 15), None, None]


def test_joins_fall_back_to_shuffle_when_lookup_is_large(spark, people, monkeypatch):
    import estateprep.operators.joins as J

    dim = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "code string, x double")
    broadcast = sorted(tuple(r) for r in lookup_join(people, "k", dim, "code", {"x": "x"}).collect())
    monkeypatch.setattr(J, "BROADCAST_MAX_ROWS", 1)
    monkeypatch.setattr(J.broadcast_if_small, "__defaults__", (1,))
    shuffled = lookup_join(people, "k", dim, "code", {"x": "x"})
    assert sorted(tuple(r) for r in shuffled.collect()) == broadcast
    flags = membership_flag(people, "k", dim, "code", "hit").orderBy("id").collect()
    assert [r["hit"] for r in flags] == [1, 1, 1, 0, 1, 1]

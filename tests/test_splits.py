"""Split properties: complete, disjoint, exact or about right, and stable."""

import math

from pyspark.sql import functions as F

from estateprep.operators.split import split_exact, split_random, exact_test_rows


def _ids(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "listing_id")


def _assignment(df):
    return {r["listing_id"]: r["split"] for r in df.collect()}


def test_exact_split_size_and_stability(spark):
    base = _ids(spark, 4321)
    a = _assignment(split_exact(base))
    b = _assignment(split_exact(base.repartition(7).orderBy(F.rand(3))))
    assert len(a) == 4321 and a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 4321)
    c = _assignment(split_exact(base, seed=7))
    assert c != a and sum(v == "test" for v in c.values()) == sum(v == "test" for v in a.values())


def test_exact_split_of_tiny_inputs(spark):
    for n in (0, 1, 2, 5, 10):
        got = _assignment(split_exact(_ids(spark, n)))
        assert sum(v == "test" for v in got.values()) == exact_test_rows(n)


def test_exact_test_rows_at_round_numbers():
    assert [exact_test_rows(n) for n in (5, 10, 16190, 16191)] == [1, 2, 3238, 3239]


def test_random_split_is_per_row_and_about_right(spark):
    base = _ids(spark, 20000)
    a = _assignment(split_random(base))
    b = _assignment(split_random(base.where("listing_id % 2 = 0").repartition(5)))
    assert all(a[k] == v for k, v in b.items())
    t = sum(v == "test" for v in a.values())
    assert abs(t - 0.2 * 20000) <= 4 * math.sqrt(0.16 * 20000)


def test_exact_split_refines_large_buckets(spark, monkeypatch):
    import estateprep.operators.split as S

    base = _ids(spark, 3000)
    expected = _assignment(split_exact(base))
    monkeypatch.setattr(S, "MAX_BUCKET_ROWS", 5)
    monkeypatch.setattr(S, "FIRST_PREFIX_DIGITS", 1)
    assert _assignment(S.split_exact(base)) == expected

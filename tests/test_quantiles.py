"""The distributed exact quantiles against a brute-force computation."""

import math
import random

import numpy as np
import pytest

from estateprep.operators.quantiles import approx_quantiles, exact_quantiles, rank_spans


def _brute(values, p):
    xs = sorted(values)
    h = p * (len(xs) - 1)
    lo, hi = xs[math.floor(h)], xs[math.ceil(h)]
    frac = h - math.floor(h)
    return lo if frac == 0 else lo + (hi - lo) * frac


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    # Group "hot" holds a third of all rows; ties, negatives and nulls included.
    for i in range(3000):
        rows.append(("hot", float(rng.randint(-50, 400))))
    for g in range(60):
        for _ in range(rng.randint(1, 100)):
            rows.append((f"g{g}", rng.choice([1.0, 2.5, rng.uniform(0, 1e6)])))
    rows += [("hot", None), (None, 3.0)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("max_counted", [1_000_000, 50, 1])
def test_exact_quantiles_match_brute_force(spark, skewed, max_counted):
    got = exact_quantiles(
        skewed, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], partitions=13, max_counted_values=max_counted
    )
    rows = {r["g"]: r for r in got.collect()}
    groups = {}
    for g, v in skewed.collect():
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    assert set(rows) == set(groups)
    for g, values in groups.items():
        assert rows[g]["n"] == len(values)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert rows[g][name] == pytest.approx(_brute(values, p), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("max_counted", [1_000_000, 2])
def test_exact_median_without_keys_and_even_count(spark, max_counted):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]] + [(None,)], "v double")
    got = exact_quantiles(df, [], "v", [0.5, 0.25, 0.75], ["m", "q1", "q3"], max_counted_values=max_counted).collect()[0]
    assert (got["n"], got["m"], got["q1"], got["q3"]) == (4, 2.5, 1.75, 4.75)


def test_both_exact_paths_give_identical_bits(spark):
    rng = random.Random(11)
    rows = [(g, rng.uniform(-90, 90)) for g in ("a", "b") for _ in range(501)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs, names = [0.25, 0.5, 0.75, 0.1], ["a", "b", "c", "d"]
    counted = {r["g"]: tuple(r) for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    ranked = {r["g"]: tuple(r) for r in exact_quantiles(df, ["g"], "v", probs, names, max_counted_values=1).collect()}
    assert counted == ranked


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    got = exact_quantiles(df, [], "v", [0.5], ["m"]).collect()[0]
    assert got["m"] is None


def test_rank_spans_cover_every_rank_once(spark, skewed):
    counts = skewed.where("g IS NOT NULL AND v IS NOT NULL").groupBy("g", "v").count()
    spans = rank_spans(counts, ["g"], ["v"], "count", partitions=9).collect()
    by_group = {}
    for r in spans:
        by_group.setdefault(r["g"], []).append((r["_start"], r["count"], r["_n"]))
    for g, items in by_group.items():
        items.sort()
        n = items[0][2]
        position = 0
        for start, width, total in items:
            assert start == position and total == n
            position += width
        assert position == n


def test_approx_median_rank_within_tolerance(spark, skewed):
    got = {r["g"]: r for r in approx_quantiles(skewed, ["g"], "v", [0.5], ["m"]).collect()}
    data = [(g, v) for g, v in skewed.collect() if g is not None and v is not None]
    for g in got:
        xs = np.sort([v for gg, v in data if gg == g])
        n = len(xs)
        m = got[g]["m"]
        assert m in set(xs)
        target = math.ceil(0.5 * n)
        ranks = np.nonzero(xs == m)[0] + 1
        assert min(abs(ranks - target)) <= math.ceil(n / 10000)

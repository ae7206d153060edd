"""Market questions: against SQL, and against a direct least-squares fit."""

import os

import numpy as np
import pytest
from compare import data_dir, duckdb_views, mismatches

from estateprep.operators.drift import feature_drift
from estateprep.operators.regression import clustered_least_squares
from estateprep.plans import market, reference_sql
from estateprep.plans.listings import MODEL_FEATURES

DATA_SETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]
CASES = {
    "regional_price_trends": reference_sql.REGIONAL_PRICE_TRENDS_SQL,
    "feature_drift": reference_sql.FEATURE_DRIFT_SQL,
    "comparable_sales": reference_sql.COMPARABLE_SALES_SQL,
}


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data_set):
    folder = data_dir(data_set)
    problems = mismatches(getattr(market, name)(spark, folder), duckdb_views(folder), CASES[name])
    assert not problems, "\n".join(problems)


def test_drift_between_extremes(spark):
    rows = [(i, float(i % 5), None, i >= 50, i >= 50) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, same double, gone double, apart boolean, is_new boolean")
    found = {r.feature: r for r in feature_drift(df, ["same", "gone", "apart"], "is_new").collect()}
    assert (found["same"].drift, found["apart"].drift, found["gone"].drift) == (0.0, 1.0, None)
    assert (found["gone"].null_share_old, found["gone"].n_new) == (1.0, 0)
    old_only = {r.feature: r for r in feature_drift(df.where("not is_new"), ["same"], "is_new").collect()}
    assert (old_only["same"].drift, old_only["same"].null_share_new, old_only["same"].n_old) == (None, None, 50)


def by_hand(x, y, clusters):
    """Coefficients and errors from the matrices as written in textbooks."""
    x = np.column_stack([np.ones(len(y)), x])
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    scores = (x * (y - x @ b)[:, None])
    sums = np.array([scores[clusters == c].sum(axis=0) for c in np.unique(clusters)])
    return b[1:], np.sqrt(np.diag(inverse @ sums.T @ sums @ inverse))[1:]


def test_least_squares_with_clustered_errors(spark):
    rng = np.random.default_rng(7)
    clusters = rng.integers(0, 12, 400)
    x = rng.normal(size=(400, 3)) * [1, 1000, 0.01] + [0, 5000, 3]
    y = x @ [2, 0.001, -30] + rng.normal(size=12)[clusters] + rng.normal(size=400)
    rows = [(float(t), *map(float, v), float(v[0] - 2 * v[2]), 4.0, int(c)) for t, v, c in zip(y, x, clusters)]
    odd = [(None, 1.0, 1.0, 1.0, 1.0, 4.0, 1), (1.0, float("nan"), 1.0, 1.0, 1.0, 4.0, 1), (float("inf"),) * 6 + (1,)]
    df = spark.createDataFrame(rows + odd, "y double, a double, b double, c double, sum double, flat double, town int")
    expected, errors = by_hand(x, y, clusters)

    found = clustered_least_squares(df, "y", ["a", "b", "c", "flat"], "town").collect()
    assert [r.n_rows for r in found] == [400] * 4
    assert np.allclose([r.coefficient for r in found[:3]], expected, rtol=1e-9)
    assert np.allclose([r.std_error for r in found[:3]], errors, rtol=1e-9)
    assert found[3].coefficient is None and found[3].std_error is None

    # Of terms that depend on each other none is determined; the others keep their values.
    dependent = {r.term: r for r in clustered_least_squares(df, "y", ["a", "b", "c", "sum"], "town").collect()}
    assert [t for t, r in dependent.items() if r.coefficient is None] == ["a", "c", "sum"]
    assert np.allclose([dependent["b"].coefficient, dependent["b"].std_error], [expected[1], errors[1]], rtol=1e-8)
    assert {r.n_rows for r in clustered_least_squares(df.limit(0), "y", ["a"], "town").collect()} == {0}


def test_store_effect_covers_every_predictor(spark):
    found = market.near_store_price_effect(spark, data_dir("sf0.001")).collect()
    assert [r.term for r in found] == list(MODEL_FEATURES)
    assert all(r.n_rows > 0 and r.coefficient is not None and r.std_error > 0 for r in found)

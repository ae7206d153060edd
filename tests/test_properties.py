"""Property tests: quantiles against NumPy, scaling independent of test rows."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estateprep.operators.quantiles import exact_quantiles
from estateprep.operators.scale import fit_robust, fit_standard
from estateprep.operators.split import split_exact

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-20, 20).map(lambda x: x / 4)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, bound=st.sampled_from([1_000_000, 2]))
def test_quantiles_equal_numpy_linear(spark, rows, bound):
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"], max_counted_values=bound)
    for r in got.collect():
        xs = np.array([v for g, v in rows if g == r["g"]])
        assert r["n"] == len(xs)
        for name, p in (("a", 0.1), ("b", 0.5), ("c", 0.9)):
            assert r[name] == pytest.approx(float(np.quantile(xs, p, method="linear")), abs=1e-9)


def test_test_rows_never_change_fitted_scaling(spark):
    rows = [(i, float(i % 13), float((i * 7) % 29)) for i in range(1, 400)]
    base = split_exact(spark.createDataFrame(rows, "listing_id bigint, a double, b double"))
    changed = base.withColumn("a", F.when(F.col("split") == "test", F.col("a") * 1000).otherwise(F.col("a")))
    for df in (base, changed):
        df.cache()
    train = [d.where("split = 'train'") for d in (base, changed)]
    assert fit_robust(train[0], ["a", "b"]) == fit_robust(train[1], ["a", "b"])
    assert fit_standard(train[0], ["a", "b"]) == fit_standard(train[1], ["a", "b"])
    scaled = [fit_robust(t, ["a"]).transform(d).where("split = 'train'").orderBy("listing_id").collect()
              for t, d in zip(train, (base, changed))]
    assert [r["a"] for r in scaled[0]] == [r["a"] for r in scaled[1]]

"""Jobs stay exact when every group is too large for one task's buffer.

Lowering the distinct-value bound sends every group (and every global
median) through the range-sorted rank spans, as a very popular group would
be on a large table.
"""

import pytest

from compare import data_dir, duckdb_views, mismatches
from estateprep.operators import quantiles
from estateprep.plans import jobs, prepare
from estateprep.plans import reference_sql as sql

CASES = {
    "bed_bath_price_medians": sql.BED_BATH_PRICE_MEDIANS_SQL,
    "near_store_median_price": sql.NEAR_STORE_MEDIAN_PRICE_SQL,
    "impute_price_group_median": sql.IMPUTED_PRICE_GROUP_MEDIAN_SQL,
    "clean_listings": sql.CLEAN_LISTINGS_SQL,
    "robust_feature_stats": sql.ROBUST_FEATURE_STATS_SQL,
    "prepare_robust": sql.PREPARED_ROBUST_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_heavy_path_matches_sql(spark, monkeypatch, name):
    monkeypatch.setattr(quantiles, "MAX_COUNTED_VALUES", 3)
    monkeypatch.setattr(prepare, "_CLEANED", {})
    folder = data_dir("odd")
    problems = mismatches(getattr(jobs, name)(spark, folder), duckdb_views(folder), CASES[name])
    assert not problems, "\n".join(problems)

"""How far the values of features have moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import literal_rows, one_row
from .quantiles import running_totals
from .scale import stack_features


def feature_drift(df: DataFrame, features: Sequence[str], is_new: str) -> DataFrame:
    """Compare each feature's values in old rows with those in new ones.

    ``drift`` is the largest difference between the two distributions: over
    all values x, between the shares of old and of new values that are at
    most x (the Kolmogorov-Smirnov statistic). It is 0 for equal
    distributions and 1 for separate ones, whatever the feature's unit.

    Columns: ``feature, n_old, n_new`` (non-null values), ``null_share_old,
    null_share_new`` (null without such rows) and ``drift`` (null unless both
    sides have values). Values are counted before they are ranked, so a value
    that is very common costs no more than any other.
    """
    rows = one_row(df.agg(F.count_if(F.col(is_new)).alias("new"), F.count_if(~F.col(is_new)).alias("old")))
    counts = stack_features(df, features, is_new).groupBy("feature", "value").agg(
        F.count_if(~F.col(is_new)).alias("_old"), F.count_if(F.col(is_new)).alias("_new")
    )
    totals = running_totals(
        counts, ["feature"], ["value"], {"_old": ("_old_before", "n_old"), "_new": ("_new_before", "n_new")}
    )

    def share(side: str) -> Column:
        return F.try_divide(F.col(f"_{side}_before") + F.col(f"_{side}"), F.col(f"n_{side}"))

    measured = totals.groupBy("feature").agg(
        F.max("n_old").alias("n_old"), F.max("n_new").alias("n_new"), F.max(F.abs(share("old") - share("new"))).alias("drift")
    )
    names = literal_rows(df.sparkSession, [(f,) for f in features], [("feature", "string")])
    found = names.join(measured, "feature", "left")
    n = {side: F.coalesce(f"n_{side}", F.lit(0)).cast("bigint") for side in ("old", "new")}
    missing = [
        F.try_divide(F.lit(rows[side]) - n[side], F.lit(rows[side])).alias(f"null_share_{side}") for side in n
    ]
    return found.select("feature", *[c.alias(f"n_{side}") for side, c in n.items()], *missing, "drift")

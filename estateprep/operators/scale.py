"""Feature statistics, scalers and feature assembly.

Statistics are fitted on training rows only and applied to every row, so
test rows never influence them. All features are fitted in one pass by
stacking them into (feature, value) rows; the fitted model is a handful of
numbers per feature that travel to the executors as literals.

- Robust scaling: ``(x - median) / IQR`` with linearly interpolated
  quartiles; an IQR of 0 divides by 1; null stays null.
- Standard scaling: ``x / stddev`` (sample deviation, no centring); a zero
  deviation gives 0.0; null stays null. This equals MLlib's
  ``StandardScaler(withMean=False, withStd=True)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import literal_rows
from .quantiles import APPROX_ACCURACY, approx_quantiles, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def stack_features(df: DataFrame, features: Sequence[str], *kept: str) -> DataFrame:
    """Long form of ``features``: one (feature, value) row per non-null value, beside ``kept`` columns."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    return df.selectExpr(*kept, f"stack({len(features)}, {pairs}) AS (feature, value)").where(
        F.col("value").isNotNull()
    )


def _with_all_features(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Left-join statistics onto the fixed feature list so every feature has a row."""
    names = literal_rows(
        stats.sparkSession, [(f, i) for i, f in enumerate(features)], [("feature", "string"), ("_pos", "int")]
    )
    return names.join(stats, "feature", "left").orderBy("_pos").drop("_pos")


def robust_stats(
    df: DataFrame, features: Sequence[str], exact: bool = True
) -> DataFrame:
    """Per feature: ``n, q1, median, q3, iqr, divisor`` over non-null values."""
    long = stack_features(df, features)
    names = ["q1", "median", "q3"]
    if exact:
        q = exact_quantiles(long, ["feature"], "value", QUARTILES, names, "n")
    else:
        q = approx_quantiles(long, ["feature"], "value", QUARTILES, names, "n", APPROX_ACCURACY)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "divisor", F.when(F.col("iqr") == 0, F.lit(1.0)).otherwise(F.col("iqr"))
    )
    out = _with_all_features(q, features)
    return out.select(
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ("q1", "median", "q3", "iqr", "divisor")],
    )


def standard_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: ``n, mean, stddev`` (sample deviation; null when n < 2)."""
    long = stack_features(df, features)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    out = _with_all_features(stats, features)
    return out.select(
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
    )


@dataclass(frozen=True)
class RobustScalerModel:
    """Fitted robust scaler: per-feature centre and divisor."""

    centre: dict[str, float | None]
    divisor: dict[str, float | None]

    def scaled(self, feature: str) -> Column:
        x = F.col(feature).cast("double")
        return ((x - F.lit(self.centre[feature])) / F.lit(self.divisor[feature])).alias(feature)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.scaled(f) for f in self.centre})


@dataclass(frozen=True)
class StandardScalerModel:
    """Fitted standard scaler: per-feature sample deviation."""

    stddev: dict[str, float | None]

    def scaled(self, feature: str) -> Column:
        x = F.col(feature).cast("double")
        sd = self.stddev[feature]
        if sd == 0:
            return F.when(x.isNotNull(), F.lit(0.0)).alias(feature)
        return (x / F.lit(sd).cast("double")).alias(feature)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.scaled(f) for f in self.stddev})


def fit_robust(train: DataFrame, features: Sequence[str], exact: bool = True) -> RobustScalerModel:
    """Fit medians and IQRs of ``features`` on ``train``."""
    rows = {r["feature"]: r for r in robust_stats(train, features, exact).collect()}
    return RobustScalerModel(
        centre={f: rows[f]["median"] for f in features},
        divisor={f: rows[f]["divisor"] for f in features},
    )


def fit_standard(train: DataFrame, features: Sequence[str]) -> StandardScalerModel:
    """Fit sample deviations of ``features`` on ``train``."""
    rows = {r["feature"]: r for r in standard_stats(train, features).collect()}
    return StandardScalerModel(stddev={f: rows[f]["stddev"] for f in features})


def assemble_features(cols: Sequence[str], out: str = "features") -> Column:
    """Ordered array of doubles from ``cols``; a null input becomes NaN."""
    nan = F.lit(float("nan"))
    return F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in cols]).alias(out)


def to_vector(col: str | Column, out: str = "features") -> Column:
    """An array of doubles as an MLlib vector (``VectorUDT``), NaN kept, for MLlib estimators."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.col(col) if isinstance(col, str) else col).alias(out)


def flatten_features(col: str, width: int, prefix: str = "f") -> list[Column]:
    """Columns ``f0 .. f{width-1}`` taken from an array column, in order."""
    return [F.col(col)[i].alias(f"{prefix}{i}") for i in range(width)]

"""Preparing new listings with statistics saved from earlier ones.

A model expects inputs filled and scaled as its training rows were. The
medians and scales are therefore fitted once, saved, and applied to new
listings row by row: a new row never changes how another one is prepared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import NANOSECOND_DATE_BOUNDS, month_or_zero, within_dates, year_or_zero
from ..operators.impute import GROUP_KEYS, fill_price
from ..operators.joins import literal_rows
from ..operators.scale import RobustScalerModel, fit_robust
from .listings import CLEAN_COLUMNS, SCALED_FEATURES, CleanedListings, drop_incomplete

# Names of the two fill values among the saved scalars.
PRICE_FILL, LOT_FILL = "price fill", "acre_lot fill"


@dataclass(frozen=True)
class PreparationStatistics:
    """Fill medians and robust scales of a set of listings."""

    group_medians: DataFrame
    price_median: float | None
    lot_median: float | None
    scaler: RobustScalerModel

    @classmethod
    def fit(cls, features: DataFrame) -> "PreparationStatistics":
        """Fit on the derived features of earlier listings (see ``derive_features``)."""
        cleaned = CleanedListings.build(features)
        return cls(
            cleaned.group_stats.select(*GROUP_KEYS, F.col("group_median").alias("_fill")),
            cleaned.price_median,
            cleaned.lot_median,
            fit_robust(cleaned.robust_rows(), SCALED_FEATURES),
        )

    def save(self, path: str) -> None:
        """Write the statistics as two small Parquet tables under ``path``."""
        spark = self.group_medians.sparkSession
        rows = [(f, self.scaler.centre[f], self.scaler.divisor[f]) for f in SCALED_FEATURES]
        rows += [(PRICE_FILL, self.price_median, None), (LOT_FILL, self.lot_median, None)]
        schema = [("name", "string"), ("centre", "double"), ("divisor", "double")]
        literal_rows(spark, rows, schema).write.parquet(f"{path}/scalars")
        self.group_medians.write.parquet(f"{path}/group-medians")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparationStatistics":
        scalars = {r["name"]: r for r in spark.read.parquet(f"{path}/scalars").collect()}
        return cls(
            spark.read.parquet(f"{path}/group-medians"),
            scalars[PRICE_FILL]["centre"],
            scalars[LOT_FILL]["centre"],
            RobustScalerModel(
                {f: scalars[f]["centre"] for f in SCALED_FEATURES},
                {f: scalars[f]["divisor"] for f in SCALED_FEATURES},
            ),
        )

    def prepare(self, features: DataFrame) -> DataFrame:
        """Drop incomplete new listings, fill the rest and scale their predictors.

        A value whose statistic does not exist (no earlier listing had one)
        stays or becomes null.
        """
        sold = within_dates("sold_date", NANOSECOND_DATE_BOUNDS)
        kept = drop_incomplete(features).withColumns(
            {
                "year_sold": year_or_zero(sold),
                "month_sold": month_or_zero(sold),
                "acre_lot": F.coalesce("acre_lot", F.lit(self.lot_median).cast("double")),
            }
        )
        filled = fill_price(kept, self.group_medians, self.price_median)
        return self.scaler.transform(filled).select(*CLEAN_COLUMNS)

"""Checks on the three inputs before a preparation writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.parsing import postal_code
from ..sources.tables import CENTROIDS, LISTINGS, REQUIRED_COLUMNS, STORES, read_table
from .joins import literal_rows

CHECK_COLUMNS = [("table_name", "string"), ("check", "string"), ("passed", "boolean"), ("offending", "bigint")]


def duplicate_code_rows(centroids: DataFrame, zip_col: str = "zip") -> int:
    """Number of centroid rows whose normalised code occurs on more than one row."""
    per_code = (
        centroids.select(postal_code(zip_col).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = per_code.where(F.col("rows") > 1).agg(F.sum("rows").alias("n")).first()["n"]
    return int(total or 0)


def validation_results(spark: SparkSession, data_dir: str) -> list[tuple[str, str, bool, int]]:
    """Every check as (table_name, check, passed, offending)."""
    results = []
    for name in (LISTINGS, STORES, CENTROIDS):
        try:
            df = read_table(spark, data_dir, name)
        except (FileNotFoundError, AnalysisException):  # absent, or there but unreadable
            df = None
        results.append((name, "present", df is not None, 0))
        has_columns = df is not None and all(c in df.columns for c in REQUIRED_COLUMNS[name])
        results.append((name, "columns", has_columns, 0))
        if name == CENTROIDS:
            offending = duplicate_code_rows(df) if has_columns else 0
            results.append((name, "unique_code", has_columns and offending == 0, offending))
    return results


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report as a DataFrame, one row per check."""
    return literal_rows(spark, validation_results(spark, data_dir), CHECK_COLUMNS)


class InputValidationError(ValueError):
    """Raised when an input check fails before a preparation."""


def require_unique_codes(centroids: DataFrame) -> None:
    """Raise :class:`InputValidationError` when two centroids share a postal code."""
    offending = duplicate_code_rows(centroids)
    if offending:
        raise InputValidationError(f"{offending} centroid rows share their postal code with another")


def require_valid_inputs(spark: SparkSession, data_dir: str) -> None:
    """Raise :class:`InputValidationError` naming every failed check."""
    failed = [f"{t}.{c} (offending rows: {o})" for t, c, ok, o in validation_results(spark, data_dir) if not ok]
    if failed:
        raise InputValidationError("input checks failed: " + ", ".join(failed))

"""Enrich listings from the two lookups: store postal codes and centroids.

Both lookups are keyed by the normalised integer postal code
(:func:`estateprep.functions.parsing.postal_code`). They are small and
bounded (one row per code), so they are broadcast after a size check and
the large listings side is never shuffled for them, however skewed its
postal codes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import postal_code
from .joins import broadcast_if_small


def distinct_keys(df: DataFrame, key: str | Column, out: str = "key", count_as: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` (optionally with their row counts).

    A map-side combined aggregation, so a value repeated on a large share of
    rows costs no more than any other.
    """
    keyed = df.select((F.col(key) if isinstance(key, str) else key).alias(out)).where(
        F.col(out).isNotNull()
    )
    if count_as:
        return keyed.groupBy(out).agg(F.count(F.lit(1)).alias(count_as))
    return keyed.distinct()


def membership_flag(
    df: DataFrame, key: str, other: DataFrame, other_key: str | Column, out: str
) -> DataFrame:
    """Add ``out`` = 1 when ``key`` equals some value of ``other_key`` in ``other``, else 0.

    An existence join against the distinct keys of ``other`` (broadcast
    after a size check): never adds or drops rows, and null never matches.
    """
    keys = broadcast_if_small(distinct_keys(other, other_key, "_member_key"))
    return (
        df.join(keys, F.col(key) == F.col("_member_key"), "left")
        .withColumn(out, F.col("_member_key").isNotNull().cast("int"))
        .drop("_member_key")
    )


def lookup_join(
    df: DataFrame,
    key: str,
    dim: DataFrame,
    dim_key: str,
    cols: dict[str, str],
) -> DataFrame:
    """Left equi-join adding ``dim`` columns (``{dim_col: new_name}``) by key.

    Misses give nulls; duplicate dimension keys multiply rows, as a join
    does. The dimension is broadcast after a size check.
    """
    lookup = broadcast_if_small(
        dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(c).alias(n) for c, n in cols.items()])
    )
    return df.join(lookup, F.col(key) == F.col("_dim_key"), "left").drop("_dim_key")


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of per-group statistics on a composite key; null keys never match.

    ``stats`` has one row per group, so the join never multiplies rows; it
    is broadcast after a size check, which keeps skewed groups off the
    shuffle.
    """
    renamed = stats.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in stats.columns if c not in keys]
    )
    lookup = broadcast_if_small(renamed)
    cond = None
    for k in keys:
        eq = F.col(k) == F.col(f"_s_{k}")
        cond = eq if cond is None else cond & eq
    return df.join(lookup, cond, "left").drop(*[f"_s_{k}" for k in keys])


def store_zip_set(stores: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Distinct normalised store postal codes with the number of stores in each.

    Stores whose code is null or not a whole number (ZIP+4 included) are
    left out. Columns: ``zip int, n_stores bigint``.
    """
    return distinct_keys(stores, postal_code(zip_col), "zip", count_as="n_stores")


def centroid_lookup(centroids: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Centroids keyed by normalised code: ``zip int, latitude, longitude``."""
    return centroids.select(
        postal_code(zip_col).alias("zip"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
    ).where(F.col("zip").isNotNull())


def with_postal_code(df: DataFrame, raw_col: str = "zip_code", out: str = "zip_code_int") -> DataFrame:
    """Add the normalised integer postal code of ``raw_col``."""
    return df.withColumn(out, postal_code(raw_col))


def near_store_flag(
    df: DataFrame,
    stores: DataFrame,
    code_col: str = "zip_code_int",
    out: str = "is_near_store",
) -> DataFrame:
    """Add 1 when the row's code is the code of at least one store, else 0.

    An existence join against the distinct store codes: it never adds or
    drops rows, and a null code never matches.
    """
    return membership_flag(df, code_col, stores, postal_code("zip"), out)


def coordinate_lookup(
    df: DataFrame,
    centroids: DataFrame,
    code_col: str = "zip_code_int",
) -> DataFrame:
    """Left join adding ``latitude`` and ``longitude`` by normalised code.

    A miss (null, unparseable or unknown code) gives null coordinates. Two
    centroids with one code would give the row once per match;
    :func:`estateprep.operators.validate.validate_inputs` rejects such input
    before a preparation runs.
    """
    return lookup_join(
        df, code_col, centroid_lookup(centroids), "zip", {"latitude": "latitude", "longitude": "longitude"}
    )


def normalize_postal_codes(
    listings: DataFrame, stores: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Every distinct raw postal-code text of the three inputs and its code.

    One row per (source, raw) over non-null raw text, with the number of
    input rows holding it. Columns: ``source, raw, code, n_rows``.
    """

    def side(df: DataFrame, col: str, source: str) -> DataFrame:
        return (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("raw"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(source).alias("source"),
                "raw",
                postal_code("raw").alias("code"),
                "n_rows",
            )
        )

    return (
        side(listings, "zip_code", "listings")
        .unionByName(side(stores, "zip", "stores"))
        .unionByName(side(centroids, "zip", "centroids"))
    )


def coordinate_coverage(
    listings: DataFrame, stores: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Listings per normalised code, and whether the code has coordinates and a store.

    Listing codes are counted with a map-side combined aggregation, so one
    very popular code costs no more than any other; the per-code result is
    then matched against the two small lookups. Null or unparseable codes
    share one row with a null ``zip``.
    """
    counts = listings.groupBy(postal_code("zip_code").alias("zip")).agg(
        F.count(F.lit(1)).alias("n_listings")
    )
    has_coords = broadcast_if_small(
        centroid_lookup(centroids).select(F.col("zip").alias("_c")).distinct()
    )
    has_store = broadcast_if_small(store_zip_set(stores).select(F.col("zip").alias("_s")))
    return (
        counts.join(has_coords, F.col("zip") == F.col("_c"), "left")
        .join(has_store, F.col("zip") == F.col("_s"), "left")
        .select(
            "zip",
            "n_listings",
            F.col("_c").isNotNull().alias("has_coords"),
            F.col("_s").isNotNull().alias("has_store"),
        )
    )

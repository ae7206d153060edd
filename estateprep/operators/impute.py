"""Filling invalid prices and missing lot sizes.

A price is valid when it parsed to a positive number; only valid prices
feed any statistic, and valid prices are never changed. An invalid price
takes, by strategy:

- ``group_median``: the exact median of valid prices of its (bed, bath)
  group, else the exact median of all valid prices;
- ``approx_group_median``: the same with sketch medians;
- ``global_median``: the exact median of all valid prices;
- ``group_first``: one valid price of its group, picked deterministically
  (smallest ``listing_id``), else the lower median of all valid prices, which
  is a price that occurs.

Every fill reads the rows twice: once for its statistics and once to fill.
A row whose bed or bath is null belongs to no group. Statistics come from
aggregate tables joined back to the rows, never from a window over a whole
group, so a popular group never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .enrich import attach_group_stats
from .joins import one_row
from .quantiles import approx_quantiles, exact_median, exact_quantiles

GROUP_KEYS = ("bed", "bath")
STRATEGIES = ("group_median", "approx_group_median", "global_median", "group_first")


def _valid(df: DataFrame, valid_col: str) -> DataFrame:
    return df.where(F.col(valid_col))


def group_price_medians(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    exact: bool = True,
) -> DataFrame:
    """Median valid price per group with non-null keys: ``keys, n_valid, median_price``."""
    valid = _valid(df, valid_col)
    if exact:
        return exact_median(valid, keys, price_col, "median_price", "n_valid")
    return approx_quantiles(valid, keys, price_col, [0.5], ["median_price"], "n_valid")


def group_first_price(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    order_by: str = "listing_id",
) -> DataFrame:
    """One valid price per group, the one of the row with the smallest ``order_by``.

    ``min_by`` combines map-side, so the pick is cheap for skewed groups and
    the same on every run and partitioning. Columns: ``keys, n_valid,
    picked_price``.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        _valid(df, valid_col)
        .where(not_null)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.min_by(price_col, order_by).alias("picked_price"),
        )
    )


def global_price_median(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    exact: bool = True,
) -> DataFrame:
    """One row: ``n_valid`` and ``median_price`` over all valid prices (null if none)."""
    valid = _valid(df, valid_col)
    if exact:
        stats = exact_median(valid, [], price_col, "median_price", "n_valid")
    else:
        stats = approx_quantiles(valid, [], price_col, [0.5], ["median_price"], "n_valid")
    return stats.select(
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.col("median_price").cast("double").alias("median_price"),
    )


def fill_price(
    df: DataFrame,
    group_values: DataFrame | None,
    global_value: float | None,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    out: str = "price",
    source_col: str | None = None,
) -> DataFrame:
    """Keep valid prices; fill the rest from ``group_values`` then ``global_value``.

    ``group_values`` has ``keys`` and one value column ``_fill`` (or is
    None for a global-only fill). With ``source_col``, also record where
    each price came from: 'own', 'group', 'global' or 'none'.
    """
    keys = list(keys)
    fallback = F.lit(global_value).cast("double")
    if group_values is not None:
        joined = attach_group_stats(df, group_values.select(*keys, "_fill"), keys)
    else:
        joined = df.withColumn("_fill", F.lit(None).cast("double"))
    group_fill = F.col("_fill")
    valid = F.col(valid_col)
    filled = F.when(valid, F.col(price_col)).otherwise(F.coalesce(group_fill, fallback))
    result = joined.withColumn("_filled", filled)
    if source_col:
        result = result.withColumn(
            source_col,
            F.when(valid, F.lit("own"))
            .when(group_fill.isNotNull(), F.lit("group"))
            .when(fallback.isNotNull(), F.lit("global"))
            .otherwise(F.lit("none")),
        )
    return result.drop("_fill").withColumn(out, F.col("_filled")).drop("_filled")


def _with_overall(df: DataFrame, keys: Sequence[str], *values: str) -> DataFrame:
    """Every row twice: for its group (``_stat`` 'group') and, with keys of 0, for all rows ('all')."""
    types = dict(df.dtypes)

    def row(stat: str, of: list[Column]) -> Column:
        named = [c.cast(types[k]).alias(k) for k, c in zip(keys, of)]
        return F.struct(F.lit(stat).alias("_stat"), *named, *[F.col(v) for v in values])

    both = F.array(row("group", [F.col(k) for k in keys]), row("all", [F.lit(0) for _ in keys]))
    return df.select(F.inline(both))


def _split_overall(stats: DataFrame, keys: Sequence[str], value: str) -> tuple[DataFrame, float | None]:
    overall = [r[value] for r in stats.where(F.col("_stat") == "all").select(value).collect()]
    return stats.where(F.col("_stat") == "group").select(*keys, value), overall[0] if overall else None


def price_counts(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    order_by: str = "listing_id",
) -> DataFrame:
    """How often each valid price occurs in each group, and the first row with it.

    Columns: ``keys, _price, _copies, _first``. The table is written once; it
    has far fewer rows than ``df``, and every exact fill value follows from it.
    """
    counts = _valid(df, valid_col).groupBy(*keys, F.col(price_col).alias("_price"))
    return materialize(counts.agg(F.count(F.lit(1)).alias("_copies"), F.min(order_by).alias("_first")), "price-counts")


def price_medians(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    exact: bool = True,
) -> tuple[DataFrame, float | None]:
    """Group medians (``keys, median_price``) and the global median of valid prices.

    Both come from one scan of ``df`` and are written before they are used.
    """
    keys = list(keys)
    if exact:
        counts = _with_overall(price_counts(df, price_col, valid_col, keys, price_col), keys, "_price", "_copies")
        medians = exact_quantiles(
            counts, ["_stat", *keys], "_price", [0.5], ["median_price"], "_n", weight="_copies"
        )
    else:
        rows = _with_overall(_valid(df, valid_col), keys, price_col)
        sketches = approx_quantiles(rows, ["_stat", *keys], price_col, [0.5], ["median_price"], "_n")
        medians = materialize(sketches, "price-sketches")
    return _split_overall(medians, keys, "median_price")


def first_prices(
    df: DataFrame,
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    order_by: str = "listing_id",
) -> tuple[DataFrame, float | None]:
    """One valid price per group (``keys, picked_price``), and the lower median of all valid prices.

    The group's price is that of its first row by ``order_by``. Both come from
    one scan of ``df``, and the group table is written.
    """
    counts = price_counts(df, price_col, valid_col, keys, order_by)
    picked = counts.dropna(subset=list(keys)).groupBy(*keys).agg(F.min_by("_price", "_first").alias("picked_price"))
    median = one_row(exact_quantiles(counts, [], "_price", [0.5], ["m"], weight="_copies"))["m"]
    at_most = counts.where(F.col("_price") <= F.lit(median))
    overall = one_row(at_most.agg(F.max("_price").cast("double").alias("m")))["m"]
    return materialize(picked, "picked-prices"), overall


def impute_price(
    df: DataFrame,
    strategy: str = "group_median",
    price_col: str = "price",
    valid_col: str = "price_valid",
    keys: Sequence[str] = GROUP_KEYS,
    order_by: str = "listing_id",
    out: str = "price",
    source_col: str | None = None,
) -> DataFrame:
    """Fill invalid prices by one of :data:`STRATEGIES` (see the module notes)."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown price strategy {strategy!r}; use one of {STRATEGIES}")
    group_values = None
    if strategy in ("group_median", "approx_group_median"):
        groups, overall = price_medians(
            df, price_col, valid_col, keys, exact=strategy == "group_median"
        )
        group_values = groups.select(*keys, F.col("median_price").alias("_fill"))
    elif strategy == "group_first":
        groups, overall = first_prices(df, price_col, valid_col, keys, order_by)
        group_values = groups.select(*keys, F.col("picked_price").alias("_fill"))
    else:
        overall = one_row(global_price_median(df, price_col, valid_col))["median_price"]
    return fill_price(
        df,
        group_values,
        overall,
        price_col,
        valid_col,
        keys,
        out,
        source_col,
    )


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    where: Column,
    out: str,
    exact: bool = True,
) -> DataFrame:
    """Put each group's median of ``col`` (over rows where ``where`` holds) on all its rows.

    Aggregate-and-join rather than a window over the group: the medians are
    computed without gathering any group in one task and joined back. Rows
    with a null key, or whose group has no qualifying value, get null.
    """
    keys = list(keys)
    rows = df.where(where)
    if exact:
        stats = exact_median(rows, keys, col, out, "_n")
    else:
        stats = approx_quantiles(rows, keys, col, [0.5], [out], "_n")
    return attach_group_stats(df, stats.select(*keys, out), keys)


def impute_subset_median(
    df: DataFrame, col: str, where: Column, exact: bool = True, out: str | None = None
) -> DataFrame:
    """Fill nulls of ``col`` on all rows with its median over the rows where ``where`` holds.

    Values that are present, zero and negative included, are left alone;
    with no qualifying value the nulls stay null.
    """
    rows = df.where(where)
    if exact:
        stats = exact_median(rows, [], col, "m", "n")
    else:
        stats = approx_quantiles(rows, [], col, [0.5], ["m"], "n")
    value = one_row(stats.select(F.col("m").cast("double").alias("m")))["m"]
    return fill_lot(df, value, col, out or col)


def lot_median(
    df: DataFrame, lot_col: str = "acre_lot", where: str = "is_sold", exact: bool = True
) -> float | None:
    """Median lot size over rows where ``where`` is 1 and the lot is present."""
    rows = df.where(F.col(where) == 1)
    if exact:
        stats = exact_median(rows, [], lot_col, "m", "n")
    else:
        stats = approx_quantiles(rows, [], lot_col, [0.5], ["m"], "n")
    return one_row(stats.select(F.col("m").cast("double").alias("m")))["m"]


def fill_lot(
    df: DataFrame, value: float | None, lot_col: str = "acre_lot", out: str = "acre_lot"
) -> DataFrame:
    """Null lots take ``value`` (stay null when it is None); zero lots stay."""
    return df.withColumn(
        out, F.coalesce(F.col(lot_col).cast("double"), F.lit(value).cast("double"))
    )

"""Exact and approximate order statistics per group, safe for skewed groups.

Spark's ``median``/``percentile`` aggregates merge every distinct value of
a group in one task, which breaks down when one group holds a large share
of a big table. The exact path here first counts rows per (group, value),
a map-side combined aggregation, and checks how many distinct values each
group has. Groups within a fixed bound are finished by ``percentile`` on
those counts. Larger groups are ranked without ever gathering a group:

1. Range-partition the (group, value, count) rows by (group, value). The
   range partitioner samples the data, so a hot group is spread over many
   partitions, each holding a contiguous run of the sort order.
2. Write them once to the shared work folder so partition numbers are fixed.
3. Count per (partition, group); a running sum over that small table gives
   each partition's rank offset within its group, and a windowed running
   sum inside each (partition, group) run gives every row its exact rank
   span.
4. Keep only rows whose span holds a requested rank and aggregate them.

No step holds more than one range partition of one group, and the only
tables that are not partitioned are bounded by the number of range
partitions plus the number of groups.

The approximate path uses ``percentile_approx``, whose sketches are also
combined map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Rank accuracy of approximate medians: a returned value's rank lies within
# ceil(n / APPROX_ACCURACY) of the target rank.
APPROX_ACCURACY = 10000

# Most distinct values of one group that Spark's exact ``percentile`` may
# hold in one task's buffer; larger groups take the range-sorted path.
MAX_COUNTED_VALUES = 1_000_000

# Most heavy groups whose keys are broadcast to route rows between the paths
# (at most the number of distinct values divided by MAX_COUNTED_VALUES).
BROADCAST_GROUPS = 100_000


def _range_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions", "200")), 1)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weights: dict[str, tuple[str, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Sum columns over all earlier rows of each group, and over the whole group.

    ``rows`` must hold one row per (keys, order), with non-null keys.
    ``weights`` gives for each column to sum the names of the two results:
    the total of the rows before this one in ascending order, and the group's.
    """
    keys = list(keys)
    order = list(order)
    n_parts = partitions or _range_partitions(rows)
    ranged = rows.repartitionByRange(n_parts, *keys, *order).withColumn(
        "_part", F.spark_partition_id()
    )
    ranged = materialize(ranged, "ranked-values")

    per_part = ranged.groupBy("_part", *keys).agg(*[F.sum(w).alias(f"_pw_{w}") for w in weights])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        *keys,
        *[F.coalesce(F.sum(f"_pw_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_pw_{w}").over(group).alias(whole) for w, (_, whole) in weights.items()],
    )
    within = (
        Window.partitionBy("_part", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranged.join(offsets, ["_part", *keys]).select(
        *[c for c in ranged.columns if c != "_part"],
        *[
            (F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(within), F.lit(0))).alias(before)
            for w, (before, _) in weights.items()
        ],
        *[whole for _, whole in weights.values()],
    )


def rank_spans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weight: str,
    partitions: int | None = None,
) -> DataFrame:
    """Give every row its exact rank span within its group.

    ``weight`` is the number of copies a row stands for. The result adds
    ``_start`` (0-based rank of the row's first copy in the group's ascending
    order) and ``_n`` (total weight of the group); the row covers ranks
    ``_start`` to ``_start + weight - 1``. See :func:`running_totals`.
    """
    return running_totals(rows, keys, order, {weight: ("_start", "_n")}, partitions)


def _interpolated(position: Column, lo: Column, hi: Column) -> Column:
    """Linear interpolation between the order statistics at floor and ceil of ``position``.

    Written as Spark's ``percentile`` computes it, so both exact paths give
    the same bits: ``(ceil - pos) * lo + (pos - floor) * hi``, or ``lo``
    itself when the position is whole or both neighbours are equal.
    """
    lower, higher = F.floor(position), F.ceil(position)
    return (
        F.when((lower == higher) | (lo == hi), lo)
        .otherwise((higher - position) * lo + (position - lower) * hi)
    )


def _value_counts(df: DataFrame, keys: list[str], value: str, weight: str | None) -> DataFrame:
    not_null = F.col(value).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    copies = F.sum(weight) if weight else F.count(F.lit(1))
    return df.where(not_null).groupBy(*keys, value).agg(copies.alias("_w"))


def _ranked_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str,
    partitions: int | None,
) -> DataFrame:
    """Quantiles from exact rank spans (the path for groups of any size)."""
    ranked = rank_spans(values, keys, [value], "_w", partitions)
    start, width, n = F.col("_start"), F.col("_w"), F.col("_n")

    def covers(rank: Column) -> Column:
        return (rank >= start) & (rank < start + width)

    picks = []
    hit = F.lit(False)
    for i, p in enumerate(probs):
        position = (n - 1) * F.lit(float(p))
        lo_cover = covers(F.floor(position))
        hi_cover = covers(F.ceil(position))
        picks.append(F.when(lo_cover, F.col(value)).alias(f"_lo{i}"))
        picks.append(F.when(hi_cover, F.col(value)).alias(f"_hi{i}"))
        hit = hit | lo_cover | hi_cover
    chosen = ranked.where(hit).select(*keys, "_n", *picks)
    aggs = [F.max("_n").alias(count_name)]
    for i in range(len(probs)):
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}")]
    per_group = chosen.groupBy(*keys).agg(*aggs)
    out = [*keys, count_name]
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col(count_name) - 1) * F.lit(float(p))
        out.append(_interpolated(position, F.col(f"_lo{i}"), F.col(f"_hi{i}")).alias(name))
    return per_group.select(*out)


def _counted_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str,
) -> DataFrame:
    """Quantiles with Spark's exact ``percentile`` over (value, count) rows.

    Its buffer holds one entry per distinct value of a group, so callers
    use it only for groups whose distinct count has been checked.
    """
    qs = F.percentile(value, [float(p) for p in probs], F.col("_w"))
    per_group = values.groupBy(*keys).agg(
        F.sum("_w").alias(count_name), qs.alias("_qs")
    )
    return per_group.select(
        *keys,
        count_name,
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)],
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
    partitions: int | None = None,
    max_counted_values: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` for each group of ``keys``.

    For probability p over the n non-null values of a group, sorted
    ascending, the result is the value at 0-based position p * (n - 1),
    interpolating between its neighbours; the median of an even count is
    the average of the two middle values. Rows with a null key or value are
    ignored; groups with no value give no row (with no keys, one row with
    null quantiles). Returns ``keys``, ``count_name`` and one column per
    name in ``names``. With ``weight``, a row stands for that many copies.

    Values are first counted per (group, value). Groups with at most
    ``max_counted_values`` distinct values are finished by Spark's exact
    ``percentile`` on those counts; larger groups, which would not fit one
    task's buffer, go through the range-sorted rank spans. The result, one
    row per group, is materialized so it can be looked up and joined
    repeatedly without recomputing.
    """
    keys = list(keys)
    if max_counted_values is None:
        max_counted_values = MAX_COUNTED_VALUES
    values = _value_counts(df, keys, value, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keys:
            sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"))
            heavy = sizes.where(F.col("_d") > max_counted_values).select(*keys)
            n_heavy = heavy.count()
        else:
            n_heavy = int(values.limit(max_counted_values + 1).count() > max_counted_values)
        if n_heavy == 0:
            result = _counted_quantiles(values, keys, value, probs, names, count_name)
        elif not keys:
            result = _ranked_quantiles(values, keys, value, probs, names, count_name, partitions)
        else:
            heavy = heavy if n_heavy > BROADCAST_GROUPS else F.broadcast(heavy)
            light = _counted_quantiles(
                values.join(heavy, keys, "left_anti"), keys, value, probs, names, count_name
            )
            large = _ranked_quantiles(
                values.join(heavy, keys, "left_semi"), keys, value, probs, names, count_name, partitions
            )
            result = light.unionByName(large)
        if not keys:
            result = result.select(
                F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
                *[F.col(n) for n in names],
            )
        return materialize(result, "quantiles")
    finally:
        values.unpersist()


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "median",
    count_name: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Exact median per group (the average of the two middle values for even counts)."""
    return exact_quantiles(df, keys, value, [0.5], [name], count_name, partitions)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    count_name: str = "n",
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Sketch quantiles per group; each is an actual value of the group.

    A result's rank among the n sorted values lies within
    ``ceil(n / accuracy)`` of ``ceil(p * n)``. Rows with a null key or value
    are ignored.
    """
    keys = list(keys)
    not_null = F.col(value).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    qs = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    grouped = df.where(not_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), qs.alias("_qs")
    )
    return grouped.select(
        *keys,
        count_name,
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)],
    )


def approx_rank_tolerance(n: int, accuracy: int = APPROX_ACCURACY) -> int:
    """How far the rank of an approximate quantile may be from its target."""
    return math.ceil(n / accuracy)

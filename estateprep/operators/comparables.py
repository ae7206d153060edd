"""The most comparable rows of another table: alike, close by, of similar size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .places import PLACE, nearest_positions


def most_comparable(
    subjects: DataFrame, offers: DataFrame, same: list[str], measure: str, key: str, value: str, count: int
) -> DataFrame:
    """For each subject the ``count`` best offers with equal ``same`` columns.

    Offers rank by distance, then by difference in ``measure``, then by
    smallest ``key``. Both tables have ``latitude`` and ``longitude``; rows
    with a null in a column compared here match nothing. Returns the columns
    of ``subjects`` with ``rank`` (from 1), ``offer`` (its key),
    ``offer_value`` and ``distance_km``, a row per subject and offer.

    Subjects and offers are never paired directly. Offers are first reduced
    to ``count`` per position and measure. Positions are then matched with
    positions, and within one position a running window finds the measures
    just below and above each one asked for. What a task sorts at once is
    thus the different measures at one position, not its rows. All of these
    tables grow with the input, so none is broadcast.
    """
    compared = [*same, *PLACE, measure]
    cell = [*same, *PLACE]
    site = {f"site_{name}": name for name in PLACE}
    subjects = subjects.dropna(subset=compared)

    first = Window.partitionBy(*compared).orderBy(key)
    few = offers.dropna(subset=compared).withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= count)
    offer = F.struct(F.col(key).alias("offer"), F.col(value).alias("offer_value"))
    sizes = materialize(few.groupBy(*compared).agg(F.collect_list(offer).alias("_offers")), "offers")
    asked = materialize(subjects.select(*compared).distinct(), "asked")

    sites = sizes.groupBy(*cell).agg(F.sum(F.size("_offers")).alias("n_rows"))
    wanted = asked.join(nearest_positions(asked.select(*cell), sites, same, count).hint("merge"), cell)
    wanted = materialize(wanted, "wanted-positions")
    questions = wanted.select(*same, *[F.col(s).alias(name) for s, name in site.items()], measure).distinct()
    answers = _closest_measures(sizes, questions, cell, measure, count)
    answers = answers.withColumnsRenamed({name: s for s, name in site.items()})

    ranked = F.transform(
        "_closest", lambda o: F.struct("distance_km", o["gap"].alias("gap"), o["offer"].alias("offer"), o["offer_value"].alias("offer_value"))
    )
    best = (
        wanted.join(answers.hint("merge"), [*same, *site, measure])
        .groupBy(*compared)
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, count).alias("_best"))
    )
    found = subjects.join(best.hint("merge"), compared).select(*subjects.columns, F.posexplode("_best").alias("_at", "_offer"))
    return found.select(
        *subjects.columns, (F.col("_at") + 1).alias("rank"), "_offer.offer", "_offer.offer_value", "_offer.distance_km"
    )


def _closest_measures(sizes: DataFrame, questions: DataFrame, cell: list[str], measure: str, count: int) -> DataFrame:
    """Add ``_closest`` to questions: the ``count`` offers of their cell closest in ``measure``.

    Seen from any larger measure, the offers up to some measure always rank
    alike, and so do those above seen from a smaller one. Each measure
    therefore carries its first few on either side, and a question takes
    those of its neighbours.
    """

    def first_few(frame, sign: int) -> Column:
        own = F.transform(
            "_offers",
            lambda o: F.struct((F.col(measure) * sign).alias("turn"), o["offer"].alias("offer"), o["offer_value"].alias("offer_value")),
        )
        return F.slice(F.array_sort(F.flatten(F.collect_list(own).over(frame))), 1, count)

    rising = Window.partitionBy(*cell).orderBy(measure)
    carried = sizes.select(
        *cell, measure,
        F.lit(0).alias("_asks"),
        first_few(rising.rowsBetween(1 - count, 0), -1).alias("_below"),
        first_few(rising.rowsBetween(0, count - 1), 1).alias("_above"),
    )
    both = carried.unionByName(questions.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    # An offer of exactly the measure asked for counts as below.
    upward = Window.partitionBy(*cell).orderBy(measure, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    downward = Window.partitionBy(*cell).orderBy(F.desc(measure), F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    sided = both.withColumns(
        {"_below": F.last("_below", True).over(upward), "_above": F.last("_above", True).over(downward)}
    ).where("_asks = 1")
    none = F.array().cast(carried.schema["_below"].dataType)

    def gaps(side: str, sign: int) -> Column:
        return F.transform(
            F.coalesce(side, none),
            lambda o: F.struct(
                F.abs(o["turn"] * sign - F.col(measure)).alias("gap"), o["offer"].alias("offer"), o["offer_value"].alias("offer_value")
            ),
        )

    near = F.concat(gaps("_below", -1), gaps("_above", 1))
    return sided.select(*cell, measure, F.slice(F.array_sort(near), 1, count).alias("_closest"))

"""Join helpers: broadcast a side only after checking how big it is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most rows a lookup side may have to be broadcast (a few tens of MB for the
# narrow lookups used here). Postal-code lookups are bounded by the number
# of five-digit codes (100,000); statistics tables by the number of groups.
# Beyond this the join shuffles both sides instead, and adaptive execution
# splits skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``df``. Use it only on
    lookup and statistics tables, never on the large side of a join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def one_row(df: DataFrame) -> dict:
    """The single row of a whole-table aggregate, as a dict of scalars.

    Whole-table statistics (a global median, a count) are one row by
    construction; bringing them to the driver costs a few bytes and lets
    later steps use them as literals.
    """
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return rows[0].asDict()


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Sequence[tuple[str, str]]
) -> DataFrame:
    """A small DataFrame of report rows built from literals, without a Python data transfer.

    ``schema`` is a list of (name, Spark SQL type) pairs; ``rows`` hold
    already computed scalars (a handful of counts or names).
    """
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, schema)]) for row in rows
    ]
    if not structs:
        empty = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in schema])
        return spark.range(1).select(F.inline(F.array(empty))).limit(0)
    return spark.range(1).select(F.inline(F.array(*structs)))

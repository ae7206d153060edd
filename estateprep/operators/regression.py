"""Least squares on large tables, with errors that allow for groups of alike rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import literal_rows, one_row

# Below this share of the largest eigenvalue, terms count as linearly dependent.
DEPENDENT = 1e-11


def _products(df: DataFrame, left: Sequence[Column], right: Sequence[Column]) -> np.ndarray:
    """Sums over all rows of each left column times each right one, in one pass."""
    pairs = [(i, j) for i in range(len(left)) for j in range(len(right))]
    sums = one_row(df.agg(*[F.sum(left[i] * right[j]).alias(f"s{i}_{j}") for i, j in pairs]))
    return np.array([sums[f"s{i}_{j}"] or 0.0 for i, j in pairs]).reshape(len(left), len(right))


def clustered_least_squares(df: DataFrame, target: str, terms: Sequence[str], cluster: str) -> DataFrame:
    """Fit ``target`` on a constant and ``terms``, and tell how sure each coefficient is.

    Rows of one ``cluster`` may err together (homes of one town sell for more
    than their size says), so the errors come from each cluster's sum of
    residuals, not from rows as if they were independent.

    Returns ``term, coefficient, std_error, n_rows``, one row per term. Rows
    with a null, NaN or infinite value are left out. Terms that linear
    dependence leaves undetermined have null results. The driver only gets
    sums: a number for each pair of terms.
    """
    columns = [target, *terms]
    usable = F.lit(True)
    for c in columns:
        usable = usable & F.col(c).isNotNull() & (F.abs(F.col(c).cast("double")) < float("inf"))
    rows = df.where(usable).select(cluster, *[F.col(c).cast("double").alias(c) for c in columns])
    stats = one_row(
        rows.agg(
            F.count(F.lit(1)).alias("n"),
            *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("spread", F.stddev_pop))],
        )
    )
    schema = [("term", "string"), ("coefficient", "double"), ("std_error", "double"), ("n_rows", "bigint")]
    if not stats["n"]:
        return literal_rows(df.sparkSession, [(term, None, None, 0) for term in terms], schema)

    # Centred and scaled, terms of any unit can be compared, and the constant stands apart.
    spread = np.array([stats[f"spread_{c}"] for c in terms])
    spread[spread <= 1e-14 * np.abs([stats[f"mean_{c}"] for c in terms])] = np.inf
    x = [(F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(float(s)) for c, s in zip(terms, spread)]
    y = F.col(target) - F.lit(stats[f"mean_{target}"])
    sums = _products(rows, x, [*x, y])
    values, vectors = np.linalg.eigh(sums[:, :-1])
    free = values <= DEPENDENT * max(values[-1], 1.0)
    inverse = (vectors[:, ~free] / values[~free]) @ vectors[:, ~free].T
    slopes = inverse @ sums[:, -1]
    undetermined = np.abs(vectors[:, free]).max(axis=1, initial=0) > 1e-6

    residual = y
    for c, slope in zip(x, slopes):
        residual = residual - c * F.lit(float(slope))
    scores = rows.groupBy(cluster).agg(*[F.sum(residual * c).alias(f"_s{i}") for i, c in enumerate(x)])
    names = [F.col(f"_s{i}") for i in range(len(x))]
    errors = np.sqrt(np.maximum(np.diag(inverse @ _products(scores, names, names) @ inverse), 0))
    found = [
        (term, None, None, stats["n"]) if no else (term, float(b / s), float(e / s), stats["n"])
        for term, no, b, e, s in zip(terms, undetermined, slopes, errors, spread)
    ]
    return literal_rows(df.sparkSession, found, schema)

"""Whitening embeddings: uncorrelated components of equal spread.

Entries are first put on a grid (``GRID`` steps to a unit), so that sums and
products over the corpus are whole numbers: they are exact, and the same in
whatever order tasks finish. Copies of a vector count once, so that a vector
which is everywhere does not turn the axes towards itself.

The axes are the eigenvectors of the covariance. A solver in single
precision finds them roughly; matrix products in extended precision then
correct them, doubling the number of right digits each time (the iteration
of Ogita and Aishima). Axes whose eigenvalues are too close to tell apart at
that point are separated by solving the small problem between them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateprep.llm.text import written
from estateprep.operators.joins import one_row

GRID = 64
# Beyond this many steps from 0, a double no longer holds every whole number's half.
FURTHEST = 1 << 52
MOST_ROUNDS = 60


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """The vector in whole steps, rounded down; null if it can't be used.

    That is a vector that is null or empty, or has an entry that is null, not
    finite, or more than ``FURTHEST`` steps from 0.
    """
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * grid))
    far = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double") * grid) > FURTHEST))
    return F.when((F.size(vector) > 0) & ~far, steps)


def refined_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The matrix should be in extended precision (``numpy.longdouble``); the
    results then are right to double precision. Where eigenvalues are equal,
    any axes between them are as good, and some are returned.
    """
    size = len(matrix)
    norm = np.abs(matrix).sum(axis=0).max(initial=0)
    if not norm:
        return np.zeros(size, matrix.dtype), np.eye(size, dtype=matrix.dtype)
    matrix = matrix / norm
    smallest = 8 * size * np.finfo(matrix.dtype).eps
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(matrix.dtype)
    for _ in range(MOST_ROUNDS):
        skew = np.eye(size, dtype=matrix.dtype) - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        apart = turned - np.diag(values)
        unsure = 2 * (np.linalg.norm(apart) + np.linalg.norm(skew)) + smallest
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= unsure
        step = np.where(close, skew / 2, (turned + values * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ step
        split = _separate(matrix, vectors, values, unsure, smallest)
        if not split and max(np.abs(apart).max(), np.abs(skew).max()) <= smallest:
            break
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order] * norm, vectors / np.sqrt((vectors**2).sum(axis=0))


def _separate(
    matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, unsure: float, smallest: float
) -> bool:
    """Turn the vectors of each cluster of eigenvalues to its own axes, in place.

    Clusters whose vectors already are axes, or that can't be told apart at
    this precision, stay. Tells whether any was turned.
    """
    order = np.argsort(values, kind="stable")
    clusters = np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1)
    found = False
    for cluster in clusters:
        if len(cluster) == 1:
            continue
        own = vectors[:, cluster]
        middle = values[cluster].mean()
        inner = own.T @ (matrix @ own - middle * own)
        spread = np.abs(inner).max()
        if np.abs(inner - np.diag(np.diag(inner))).max() > max(smallest, spread * 1e-12):
            turn = np.linalg.eigh((inner / spread).astype(np.float64))[1]
            vectors[:, cluster] = own @ turn.astype(matrix.dtype)
            found = True
    return found


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for whole numbers, without rounding (Python integers where they must be)."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)


def _quotient(top: int, bottom: int) -> np.longdouble:
    """``top / bottom`` in extended precision: the nearest double, and what it leaves."""
    near = top / bottom
    p, q = near.as_integer_ratio()
    return np.longdouble(near) + np.longdouble((top * q - p * bottom) / (bottom * q))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of whole vectors of one length, one row each."""
    flat = batch.column(name).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _summed(df: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Entries of ``partial`` (a matrix for each batch of ``x``), added up by Spark.

    Returns rows of (i, j, total); there are as many as the matrix has entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch, "x"))
                part = part.astype(object) if kind.startswith("decimal") else part
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            entries = [Decimal(int(x)) if kind.startswith("decimal") else x for x in total.ravel()]
            arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(entries, arrow)], ["i", "j", "part"]
            )

    parts = df.select("x").mapInArrow(run, f"i int, j int, part {kind}")
    return parts.groupBy("i", "j").agg(F.sum("part").alias("total")).collect()


@dataclass
class Whitening:
    """Axes fitted to ``n`` different vectors, ready to be applied to any.

    ``middle`` is a whole vector near the mean and ``rest`` is n times what it
    lacks, so that n * (x - mean) = n * (x - middle) - rest without rounding.
    ``axes`` has one column per component, ``variances`` its eigenvalue and
    ``explained`` its share of all variance.
    """

    n: int
    middle: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of whole vectors, one row each."""
        centred = (x - self.middle).astype(np.float64) - self.rest.astype(np.float64) / self.n
        return centred @ (self.axes / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """n squared times the squared distance of each vector from the mean, exactly."""
        near = x - self.middle
        squares = [exact_product(row, row) for row in near]
        across = exact_product(near, self.rest)
        constant = sum(int(r) ** 2 for r in self.rest)
        return [self.n**2 * int(a) - 2 * self.n * int(b) + constant for a, b in zip(squares, across)]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit the axes to a table of different whole vectors ``x`` of one length.

    Components without variance are left out; None if there are no vectors.
    The driver gets sums only: a number for each pair of dimensions.
    """
    places = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place")
    sums = places.agg(F.count("value").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    rows = sorted(sums.collect())
    if not rows:
        return None
    n, totals = rows[0]["n"], [int(r["total"]) for r in rows]
    middle = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = np.array([t - n * int(m) for t, m in zip(totals, middle)], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        near = x - middle
        return exact_product(near.T, near)

    matrix = np.zeros((len(rows), len(rows)), np.longdouble)
    for i, j, total in _summed(distinct, products, "decimal(38,0)"):
        matrix[i, j] = _quotient(n * int(total) - int(rest[i]) * int(rest[j]), n * n)
    values, axes = refined_axes(matrix)
    varied = values > len(values) * np.finfo(np.float64).eps * max(values[0], 0)
    kept = np.flatnonzero(varied)[:components]
    return Whitening(
        n, middle, rest, axes[:, kept].astype(np.float64), values[kept].astype(np.float64),
        (values[kept] / np.trace(matrix)).astype(np.float64) if len(kept) else np.zeros(0),
    )


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def products(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return white.T @ white

    entries = _summed(distinct, products, "double")
    return max((abs(total / model.n - (i == j)) for i, j, total in entries), default=0.0)


def whiten(
    embeddings: DataFrame,
    components: int = 16,
    key: str = "vec_id",
    column: str = "embedding",
    grid: int = GRID,
) -> DataFrame:
    """Every usable vector in whitened components, the one of most variance first.

    Returns one row for each vector and component: ``key``, component (from
    1), n (different vectors), deviation (n squared times the squared distance
    from their mean, in steps of the grid, exact), whitened, explained (share
    of all variance) and identity_error (one value for all rows).

    Vectors that :func:`on_grid` can't use are dropped, and so are those of
    another length than most (of equally common lengths, the longest stays).
    Rows that repeat a key or a vector are all returned. Components without
    variance are left out, so a table of one vector gives no rows. Components
    may come out with either sign.
    """
    rows = embeddings.select(F.col(key), on_grid(F.col(column), grid).alias("x")).where("x is not null")
    distinct = written(rows.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count()
    length = one_row(lengths.agg(F.max(F.struct("count", "length"))["length"].alias("length")))["length"]
    distinct = distinct.where(F.size("x") == F.lit(length))
    kind = embeddings.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n bigint, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    model = fit_whitening(distinct, components)
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, model)
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, "x")
            each = np.repeat(np.arange(len(x)), count)
            columns = {
                key: batch.column(key).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), model.n)),
                "deviation": pa.array([Decimal(d) for d in model.deviations(x)], pa.decimal128(38, 0)).take(
                    pa.array(each)
                ),
                "whitened": pa.array(model.project(x).ravel()),
                "explained": pa.array(np.tile(model.explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.where(F.size("x") == F.lit(length)).mapInArrow(project, schema)

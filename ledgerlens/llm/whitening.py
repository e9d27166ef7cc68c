"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix A that only Spark ever holds. Each pass sums up
its small Gram matrix and factors it on the driver; the next pass divides every row by
the triangular factor and sums up the Gram matrix of the result, which is closer to the
identity. The first factor gets a shift so that it exists however ill-conditioned A is.
The product R of all factors has the singular values and right singular vectors of A,
to full precision, which squaring A only once would lose.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, scaled, usable
from ledgerlens.session import work_path

MOST_PASSES = 6


class Whitening(NamedTuple):
    """``n`` distinct vectors with their ``sums``; ``axes`` has a unit vector per column,
    ``spreads`` the variance along each and ``total`` that of all dimensions."""
    n: int
    sums: list[int]
    axes: np.ndarray
    spreads: np.ndarray
    total: float

    def transform(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors; NaN along an axis without variance."""
        scale = np.where(self.spreads > 0, np.sqrt(self.spreads), np.nan)
        return (x - np.array(self.sums) / max(self.n, 1)) @ self.axes / scale


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def _gram(vectors: DataFrame, width: int, size: int, change) -> np.ndarray:
    """Sum over all rows r of ``change(r)`` of r times its transpose."""
    upper = np.triu_indices(size)

    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(matrix(batch.column("x"), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(upper[0], pa.int32()), "j": pa.array(upper[1], pa.int32()),
                                          "value": pa.array(total[upper])})

    sums = vectors.select("x").mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["value"]
    return out


def triangular_factor(vectors: DataFrame, width: int, n: int, centre: np.ndarray) -> np.ndarray:
    """Upper triangular R with A = QR for the centred rows A of ``vectors`` (x)."""
    factors: list[np.ndarray] = []

    def orthogonalised(x):
        rows = x - centre
        for factor in factors:
            rows = _divided(rows, factor)
        return rows

    unit = np.finfo(float).eps / 2
    for number in range(MOST_PASSES):
        gram = _gram(vectors, width, width, orthogonalised)
        if number == 0:
            if not gram.any():
                return gram
            shift = 11 * (n * width + width * (width + 1)) * unit * np.trace(gram)
        elif np.abs(gram - np.eye(width)).max() < 100 * width * unit:
            break
        else:
            shift = 0.0
        try:
            factor = np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:  # some dimensions depend on others
            factor = np.linalg.cholesky(gram + 100 * width * unit * np.trace(gram) * np.eye(width)).T
        factors.append(factor)
    return np.linalg.multi_dot(factors[::-1]) if len(factors) > 1 else factors[0]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Whitening of the distinct vectors ``x`` (integers), each counted once."""
    spark = vectors.sparkSession
    folder = work_path(spark, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if n == 0 or width == 0:
        return Whitening(n, [0] * width, np.zeros((width, 0)), np.zeros(0), 0.0)
    sums = {r["at"]: r["total"] for r in distinct.select(F.posexplode("x").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("total")).collect()}
    sums = [sums.get(at, 0) for at in range(width)]
    factor = triangular_factor(distinct, width, n, np.array(sums) / n)
    _, sizes, axes = np.linalg.svd(factor)
    sizes = np.where(sizes > 1e-9 * sizes[0], sizes, 0.0)
    axes = axes[:components].T
    axes *= np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    spreads = sizes ** 2 / n
    return Whitening(n, sums, axes, spreads[:components], float(spreads.sum()))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity."""
    live = np.flatnonzero(fitted.spreads > 0)
    if len(live) == 0:
        return None

    def with_one(x):
        return np.column_stack([fitted.transform(x)[:, live], np.ones(len(x))])

    gram = _gram(vectors.select("x").distinct(), len(fitted.sums), len(live) + 1, with_one) / fitted.n
    mean = gram[-1, :-1]
    return float(np.abs(gram[:-1, :-1] - np.outer(mean, mean) - np.eye(len(live))).max())


def whiten(embeddings: DataFrame, *, vector: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """``embeddings`` without ``vector``, with whitened coordinates.

    Components are read in units of 1/``steps``, rounded down. Rows whose vector is
    NULL or has a NULL or non-finite component are dropped; short vectors are filled up
    with zeros. Repeated vectors count once in the fit, and all get their coordinates.
    New columns, in place of any with these names: ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n squared, exact), ``whitened``
    and ``explained`` (arrays by falling variance; NULL where there is none) and
    ``identity_error``.
    """
    own = ["x", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [c for c in embeddings.columns if c not in (vector, *own)]
    rows = embeddings.filter(usable(vector)).select(*others, scaled(vector, steps).alias("x"))
    fitted = fit_whitening(rows, components)
    error = identity_error(rows, fitted)
    n, sums, width = fitted.n, np.array(fitted.sums, np.int64), len(fitted.sums)
    offset = sum(s * s for s in fitted.sums)

    def project(batches):
        for batch in batches:
            x = matrix(batch.column("x"), width)
            far = [Decimal(n * n * a - 2 * n * b + offset)
                   for a, b in zip((x * x).sum(1).tolist(), (x @ sums).tolist())]
            found = fitted.transform(x)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in others},
                                              "deviation": pa.array(far, pa.decimal128(38, 0)), "whitened": lists})

    schema = rows.select(*others, F.lit(None).cast("decimal(38,0)").alias("deviation"),
                         F.lit(None).cast("array<double>").alias("whitened")).schema
    explained = [F.lit(float(s / fitted.total) if fitted.total else None).cast("double") for s in fitted.spreads]
    return rows.mapInArrow(project, schema).select(
        *others, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))

"""Correlation and simple regression as one aggregation per case.

Pearson uses the ``regr_*`` co-moment aggregates, so a constant column gives
NULL instead of an error. Spearman is Pearson on average ranks. The slope's
two-sided p-value under a t test with n-2 degrees of freedom equals the
regularised incomplete beta function I(1 - r^2; (n-2)/2, 1/2), evaluated on the
aggregated row with Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import average_ranks
from ledgerlens.session import ensure_checkpoint_dir, materialize


def pearson(x: str, y: str) -> Column:
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def relationship_summary(df: DataFrame, x: str, y: str, label: str) -> DataFrame:
    """One row: label, pearson, spearman, ols slope/intercept/r/p-value.

    Undefined statistics (constant x or y, fewer than 2 rows, p-value with fewer
    than 3 rows) are NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pairs = materialize(
        df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    ranked = average_ranks(average_ranks(pairs, "_x", "_rx"), "_y", "_ry")
    spearman = ranked.agg(pearson("_rx", "_ry").alias("spearman"))
    base = pairs.agg(
        F.count(F.lit(1)).alias("_n"), pearson("_x", "_y").alias("pearson"),
        F.regr_slope("_y", "_x").alias("ols_slope"),
        F.regr_intercept("_y", "_x").alias("ols_intercept"))
    r = F.least(F.greatest(F.col("pearson"), F.lit(-1.0)), F.lit(1.0))
    with_p = base.withColumn("_xb", 1 - r * r).withColumn("_a", (F.col("_n") - 2) / 2.0)
    pvalue = F.when(
        (F.col("_n") >= 3) & F.col("pearson").isNotNull(),
        F.expr("try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
               "CAST(_xb AS DOUBLE), CAST(_a AS DOUBLE), CAST(0.5 AS DOUBLE))").cast("double"))
    return with_p.select(
        F.lit(label).alias("label"), "pearson", spearman.scalar().alias("spearman"),
        "ols_slope", "ols_intercept", F.col("pearson").alias("ols_rvalue"),
        pvalue.alias("ols_pvalue"))


def multiple_regression(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and ``xs``: one row per term with
    (term, n, coefficient, std_error, p_value).

    Spark sums up the centred products of all rows; only that matrix, as wide as the
    number of terms, is solved on the driver. Residuals are then summed in a pass of their
    own, because taking them from the matrix would cancel digits when the fit is good.
    Rows with a NULL are left out. All figures are NULL without a degree of freedom or
    with linearly dependent terms; ``p_value`` also when ``std_error`` is 0.
    """
    names = [*xs, y]
    rows = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna())
    n, *means = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names]).first()
    free = n - len(xs) - 1
    figures = [(None, None)] * (len(xs) + 1)
    if free > 0:
        centred = [F.col(c) - m for c, m in zip(names, means)]
        products = np.array(rows.agg(*[F.sum(a * b) for a in centred for b in centred]).first(),
                            dtype=float).reshape(len(names), -1)
        spread, inner = products[:-1, :-1], products[:-1, -1]
        scale = np.sqrt(np.diag(spread))
        varies = scale > 1e-12 * np.sqrt(n) * np.abs(means[:-1])
        if varies.all() and np.linalg.eigvalsh(spread / np.outer(scale, scale))[0] > 1e-12:
            inverse = np.linalg.inv(spread / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes = inverse @ inner
            fitted = sum((c * float(b) for c, b in zip(centred, slopes)), F.lit(0.0))
            variance = rows.agg(F.sum(F.pow(centred[-1] - fitted, 2))).first()[0] / free
            at = np.array(means[:-1])
            errors = np.sqrt(variance * np.array([1 / n + at @ inverse @ at, *np.diag(inverse)]))
            figures = list(zip([means[-1] - float(at @ slopes), *slopes.tolist()], errors.tolist()))
    terms = df.sparkSession.createDataFrame(
        [(term, n, *pair) for term, pair in zip(["intercept", *xs], figures)],
        "term string, n long, coefficient double, std_error double")
    ratio = F.try_divide("coefficient", "std_error")
    return terms.select("*", _beta_tail(free / (free + ratio * ratio), F.lit(free / 2.0)).alias("p_value"))


def _beta_tail(x: Column, a: Column) -> Column:
    """Two-sided p-value of a t statistic: the regularised incomplete beta I(x; a, 1/2)."""
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                         x.cast("double"), a.cast("double"), F.lit(0.5)).cast("double")

"""Statistics built from Spark aggregates: exact quantiles from histograms and least squares.

Both reduce the data on the executors to something whose size does not grow
with the row count (a value histogram per group, or the k x k normal
equations of a k-term model) before anything else happens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Row counts per group and value (NULL values are left out)."""
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
            .agg(F.count(F.lit(1)).alias("_count")))


def exact_quantiles(hist: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float],
                    count: str = "_count") -> DataFrame:
    """For each group and quantile q, the smallest value with at least q of the group at or below it.

    Works on a histogram (group, value, count), so a group's work is bounded
    by its number of distinct values, however many rows it holds.
    """
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("_cum", F.sum(count).over(running))
           .withColumn("_n", F.sum(count).over(by_group)))
    picks = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    return cum.groupBy(*groups).agg(F.max("_n").alias("_n"), *picks)


def exact_medians(hist: DataFrame, groups: Sequence[str], value: str, name: str, count: str = "_count") -> DataFrame:
    """The median of each group of a histogram, as the mean of the two middle values if the count is even."""
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns({"_twice": 2 * F.sum(count).over(running), "_n": F.sum(count).over(by_group)})
    lower = F.min(F.when(F.col("_twice") >= F.col("_n"), F.col(value)))
    upper = F.min(F.when(F.col("_twice") > F.col("_n"), F.col(value)))
    return cum.groupBy(*groups).agg(((lower + upper) / 2).alias(name))


def normal_equations(df: DataFrame, features: Sequence[str], target: str) -> tuple[int, np.ndarray, np.ndarray,
                                                                                     float, float]:
    """Sums for least squares with an intercept: n, X'X, X'y, sum y and sum y^2, in one pass."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    k = len(cols)
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(cols[i] * y).alias(f"xy_{i}") for i in range(k)]
    sums += [F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    row = df.agg(*sums).first()
    n = int(row["n"])
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return n, xtx, xty, float(row["sy"] or 0.0), float(row["syy"] or 0.0)


def solve_centred(n: int, xtx: np.ndarray, xty: np.ndarray) -> np.ndarray | None:
    """Least-squares coefficients, intercept first, from normal equations; None for a singular design.

    Features are centred and scaled before the rank test, so that neither
    their units nor a few huge values decide it.
    """
    means, mean_y = xtx[0, 1:] / n, xty[0] / n
    spread = xtx[1:, 1:] - n * np.outer(means, means)
    variances = np.diag(spread)
    if (variances <= 1e-12 * np.diag(xtx)[1:]).any():
        return None
    scale = np.sqrt(variances)
    correlations = spread / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlations, tol=1e-9) < len(scale):
        return None
    slopes = np.linalg.solve(correlations, (xty[1:] - n * means * mean_y) / scale) / scale
    return np.concatenate([[mean_y - slopes @ means], slopes])


def least_squares(spark: SparkSession, df: DataFrame, features: Sequence[str], target: str,
                  terms: Sequence[str], count_name: str, with_r_squared: bool = False) -> DataFrame:
    """Ordinary least squares of target on features plus an intercept, one row per term.

    Rows with a NULL feature or target must be removed by the caller. The
    coefficients are NULL when the design is singular.
    """
    n, xtx, xty, sy, syy = normal_equations(df, features, target)
    k = len(features) + 1
    coef: list[float | None] = [None] * k
    r2: float | None = None
    beta = solve_centred(n, xtx, xty) if n >= k else None
    if beta is not None:
        coef = [float(b) for b in beta]
        total = syy - sy * sy / n
        residual = syy - 2 * float(beta @ xty) + float(beta @ xtx @ beta)
        r2 = 1.0 - residual / total if total > 0 else None
    rows = [(term, coef[i], n) + ((r2,) if with_r_squared else ()) for i, term in enumerate(terms)]
    schema = f"term string, coefficient double, {count_name} bigint" + (", r_squared double" if with_r_squared else "")
    return spark.createDataFrame(rows, schema)

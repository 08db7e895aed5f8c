"""Minimum covariance determinant (MCD) estimation for many groups of points at once, in Spark SQL.

The concentration step of Rousseeuw and Van Driessen (Technometrics 1999) refits the mean and covariance
to the points nearest to the current fit. Here each step is a single pass over all points: tasks aggregate
moments by group and narrow distance bin, and the nearest bins form the subset. A group's points are
never shuffled into a single task. A variance floor keeps the covariance nonsingular when most points
have the same value for a coordinate (Boudt et al., Statistics and Computing 2020).
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.session import materialize

_BINS_PER_LOG_UNIT = 16
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 10,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an MCD estimate for each `scope` to the points with coordinates `x0`, `x1`, ...

    Returns the point count `n`, `mean{i}`, `log_det` and the Cholesky factor `l{i}_{j}` per scope.
    `support` is the fraction of a scope's points used in the fit. `floors` are per-coordinate standard
    deviations whose squares are added to the variances. Iteration starts from the medians and stops
    once every log-determinant changes by less than `tolerance`, or after `max_steps`.
    """
    fits = materialize(_initial_robust_fit(points, floors))
    for _ in range(max_steps):
        fits = materialize(
            _concentration_step(points, fits.drop("previous"), floors, support)
        )
        if fits.filter(
            f"previous IS NULL OR abs(previous - log_det) >= {tolerance}"
        ).isEmpty():
            break
    return fits.drop("previous")


def with_mahalanobis_distance(
    points: DataFrame, fits: DataFrame, dimensions: int
) -> DataFrame:
    """Join each point to its scope's fit and add the Mahalanobis `distance`. Scopes without a fit get nulls."""
    axes = range(dimensions)
    joined_df = lookup(points, fits, ["scope"], ", ".join(f"x{i}" for i in axes))
    for i in axes:
        substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        joined_df = joined_df.selectExpr(
            "*", f"(x{i} - mean{i}{substitution_terms}) / l{i}_{i} AS z{i}"
        )
    return joined_df.selectExpr(
        "*", f"sqrt({' + '.join(f'z{i} * z{i}' for i in axes)}) AS distance"
    )


def consistency_factor(support: float, dimensions: int) -> float:
    """Return the MCD consistency factor for normal data, using the Wilson-Hilferty approximation.

    This is the ratio of the full covariance to that of the `support` fraction of points nearest the center.
    """
    if support == 1:
        return 1.0
    variance_p = 2 / (9 * dimensions)
    variance_p_plus_2 = 2 / (9 * (dimensions + 2))
    chi2_quantile = (
        dimensions
        * (1 - variance_p + NormalDist().inv_cdf(support) * math.sqrt(variance_p)) ** 3
    )
    return support / NormalDist(
        1 - variance_p_plus_2, math.sqrt(variance_p_plus_2)
    ).cdf(math.cbrt(chi2_quantile / (dimensions + 2)))


def _initial_robust_fit(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Initialize the fit from medians and interquartile ranges, using histograms with `floors` as bin widths."""
    axes = range(len(floors))
    binned = ", ".join(f"rint(x{i} / {floors[i]}) * {floors[i]}" for i in axes)
    binned_df = points.selectExpr("scope", f"posexplode(array({binned})) AS (axis, x)")
    quartiles = (
        F.expr(
            f"percentile(x, array(.25, .5, .75), count) FILTER (WHERE axis = {i}) AS q{i}"
        )
        for i in axes
    )
    return (
        binned_df.groupBy("scope", "axis", "x")
        .count()
        .groupBy("scope")
        .agg(*quartiles)
        .selectExpr(
            "scope",
            *(f"q{i}[1] AS mean{i}" for i in axes),
            *(
                f"hypot((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, {floors[i]}) AS l{i}_{i}"
                for i in axes
            ),
            *(f"0D AS l{i}_{j}" for i in axes for j in range(i)),
            "double(NULL) AS log_det",
        )
    )


def _concentration_step(
    points: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    axes = range(len(floors))
    pairs = [(i, j) for j, i in combinations_with_replacement(axes, 2)]
    moments = {f"mean{i}": f"x{i}" for i in axes} | {
        f"m{i}_{j}": f"x{i} * x{j}" for i, j in pairs
    }
    distance_bin = F.floor(_BINS_PER_LOG_UNIT * F.log1p(F.col("distance") ** 2)).alias(
        "band"
    )
    sums = (F.expr(f"sum({value}) AS {name}") for name, value in moments.items())
    bins = with_mahalanobis_distance(points, fits, len(floors)).groupBy(
        "scope", distance_bin
    )
    bins = bins.agg(
        F.count("*").alias("size"), F.max("log_det").alias("previous"), *sums
    )

    # Weight the boundary bin by the fraction of its points needed to reach the subset size.
    subset_size = f"ceil({support} * sum(size) OVER (PARTITION BY scope))"
    preceding_count = "(sum(size) OVER (PARTITION BY scope ORDER BY band) - size)"
    weighted_df = bins.selectExpr(
        "*",
        f"greatest(0D, least(1D, double({subset_size} - {preceding_count}) / size)) AS weight",
    )
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight * size) AS {name}")
        for name in moments
    )
    fit_df = weighted_df.groupBy("scope").agg(
        F.sum("size").alias("n"), F.max("previous").alias("previous"), *means
    )

    def cholesky_residual(i: int, j: int) -> str:
        covariance = f"{consistency_factor(support, len(floors))}D * (m{i}_{j} - mean{i} * mean{j})"
        return covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in axes:
        fit_df = fit_df.selectExpr(
            "*",
            f"sqrt(greatest(0D, {cholesky_residual(j, j)}) + {floors[j] ** 2}D) AS l{j}_{j}",
        )
        fit_df = fit_df.selectExpr(
            "*",
            *(
                f"({cholesky_residual(i, j)}) / l{j}_{j} AS l{i}_{j}"
                for i in axes[j + 1 :]
            ),
        )
    log_det = f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in axes)}) AS log_det"
    return fit_df.selectExpr("*", log_det).drop(*(f"m{i}_{j}" for i, j in pairs))

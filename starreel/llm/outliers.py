"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

A group's estimate is the mean and covariance of its support: the half of its points with the
smallest covariance determinant. A concentration step (C-step) refines the support by keeping the
points nearest to the previous estimate (Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator", 1999). A floor on each variance keeps the covariance
non-singular when most points are identical.

No group's points are sorted or collected. Each step pre-aggregates the moments into narrow distance
bins before the shuffle, then selects bins in order of increasing distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, log2

from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize

# Coordinates are quantized to this grid so that their sums do not depend on summation order.
GRID = 1024
BINS_PER_DOUBLING = 32

# C-steps have converged when no group's log determinant decreases by more than this.
TOLERANCE = 0.02
# The final estimate uses the points within this chi-square quantile of the raw MCD estimate.
REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    terms = range(200 + int(value))
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


class RobustCovariance:
    """MCD estimator for rows with a ``group``, a ``point`` array and a varying ``row`` ID.

    ``min_stddevs`` holds the minimum standard deviation of each coordinate.
    """

    def __init__(self, min_stddevs: Sequence[float]):
        self._floors = min_stddevs
        self._axes = range(len(min_stddevs))
        # Lower-triangular indices in column-major order.
        self._cells = [(i, j) for j, i in combinations_with_replacement(self._axes, 2)]
        self._moments = {
            "n": "1",
            **{f"s{i}": f"x{i}" for i in self._axes},
            **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells},
        }

    def fit(self, points: DataFrame, min_points: int) -> DataFrame:
        """Fit the ``center`` and Cholesky ``factor`` of each group with at least ``min_points``.

        C-steps start from the coordinate-wise medians. They converge because each step lowers the
        determinant, which is bounded below by the variance floors.
        """
        estimates = materialize(self._around_medians(points, min_points))
        while not estimates.filter(f"gain > {TOLERANCE}").isEmpty():
            estimates = materialize(self._concentrate(points, estimates))

        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.measure(points, estimates).filter(
            f"distance <= {cutoff * self._widening(0.5)}"
        )
        moments = self._sum(inliers, "group")
        return materialize(
            self._estimate(moments, self._widening(REWEIGHTING_QUANTILE))
        )

    def measure(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` from the group's estimate, or null if none."""
        whitened_exprs = []
        for i in self._axes:
            solved_terms = "".join(f" - {self._factor(i, j)} * z{j}" for j in range(i))
            whitened_exprs.append(
                f"(x{i} - center[{i}]{solved_terms}) / {self._factor(i, i)} AS z{i}"
            )
        distance = " + ".join(f"z{i} * z{i}" for i in self._axes)
        joined = self._on_grid(lookup(points, estimates, "group", row_id="row"))
        return joined.selectExpr("*", *whitened_exprs, f"{distance} AS distance")

    def _factor(self, i: int, j: int) -> str:
        return f"factor[{self._cells.index((i, j))}]"

    def _on_grid(self, points: DataFrame) -> DataFrame:
        quantized_exprs = (
            f"rint(point[{i}] * {GRID}) / {GRID} AS x{i}" for i in self._axes
        )
        return points.selectExpr("*", *quantized_exprs)

    def _widening(self, support_fraction: float) -> float:
        """Return the variance consistency factor for a normal trimmed to ``support_fraction``."""
        dof = len(self._axes)
        return support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, dof), dof + 2
        )

    def _around_medians(self, points: DataFrame, min_points: int) -> DataFrame:
        """Initialize each group's estimate from its coordinate-wise medians.

        An exact median keeps one counter per distinct value, so quantization bounds its memory use.
        """
        medians = ", ".join(f"median(x{i})" for i in self._axes)
        factor = ", ".join(
            f"{self._floors[i] if i == j else 0}D" for i, j in self._cells
        )
        return (
            self._on_grid(points)
            .groupBy("group")
            .agg(expr(f"array({medians}) AS center"), expr("count(*) AS n"))
            .filter(f"n >= {min_points}")
            .selectExpr(
                "group",
                "center",
                f"array({factor}) AS factor",
                "double('inf') AS least_log_det",
                "double('inf') AS gain",
            )
        )

    def _sum(self, scored_points: DataFrame, *keys: str) -> DataFrame:
        sum_exprs = [
            expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]
        return scored_points.groupBy(*keys).agg(
            expr("min(least_log_det) AS previous"), *sum_exprs
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run a C-step: refit each group's nearest half, weighting the boundary bin pro rata."""
        scored_points = self.measure(points, estimates).filter("center IS NOT NULL")
        distance_bin = floor(BINS_PER_DOUBLING * log2(col("distance") + 1 / GRID))
        bins = self._sum(
            scored_points.withColumn("ring", distance_bin), "group", "ring"
        ).selectExpr(
            "*",
            f"(sum(n) OVER (PARTITION BY group) + {len(self._axes) + 1}) div 2 AS half",
            "sum(n) OVER (PARTITION BY group ORDER BY ring) - n AS inside",
        )
        weighted_bins = bins.filter("inside < half").selectExpr(
            "*", "least((half - inside) / n, 1) w"
        )
        sum_exprs = [expr(f"sum(w * {name}) AS {name}") for name in self._moments]
        support_moments = weighted_bins.groupBy("group").agg(
            expr("min(previous) AS previous"), *sum_exprs
        )
        return self._estimate(support_moments, widening=1.0)

    def _estimate(self, moments: DataFrame, widening: float) -> DataFrame:
        cholesky_exprs = []
        for i, j in self._cells:
            residual = f"{widening}D * (s{i}_{j} - s{i} * s{j} / n) / n"
            residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            value = (
                f"sqrt({residual} + {self._floors[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{value} AS l{i}_{j}")
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return moments.selectExpr(
            "*", *cholesky_exprs, f"{log_det} AS log_det"
        ).selectExpr(
            "group",
            f"array({', '.join(f's{i} / n' for i in self._axes)}) AS center",
            f"array({', '.join(f'l{i}_{j}' for i, j in self._cells)}) AS factor",
            "least(previous, log_det) AS least_log_det",
            "previous - log_det AS gain",
        )

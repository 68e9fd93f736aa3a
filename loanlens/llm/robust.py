"""Minimum covariance determinant (MCD) estimation for many groups at once, using SQL expressions.

A group's MCD estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant. It is computed with concentration steps, or C-steps (Rousseeuw and
Van Driessen, 1999): select the points nearest the current estimate, refit on them, and repeat. A
variance floor on the diagonal keeps the covariance nonsingular when most points have the same value
in a dimension (Boudt et al., 2020).

Each step is one pre-aggregated pass. Points are summed by group and narrow distance bucket
(`ring`), and buckets are selected nearest first until they cover the support fraction. This avoids
sorting or collecting a group's points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
    to_json,
)

from loanlens.runtime import BROADCAST_BYTES, checkpoint_and_aggregate

RINGS_PER_DOUBLING = 16


@dataclass(frozen=True)
class MinCovarianceEstimator:
    """Fits and applies MCD estimates. Each point is a row with a `cohort` and an array `x`.

    `floors` holds one standard deviation per dimension, whose square is added to the measured
    variance. Iteration stops once no determinant has a relative decrease above `tolerance`. If all
    coordinates are integers, sums are exact and estimates don't depend on partitioning.
    """

    floors: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.01
    max_steps: int = 20

    def fit(self, points: DataFrame, initial_centers: DataFrame) -> DataFrame:
        """Return each cohort's point count `n`, `center` and `scatter` (row-major lower triangle).

        `initial_centers` has a `center` for each cohort and `start` index. All starts are refined
        in parallel, and the one with the lowest final `log_det` is selected, with ties broken by
        lowest index. `points` is read repeatedly, so it should be cached or checkpointed.
        """
        diagonal = ", ".join(f"{self.floors[i] * (i == j)}D" for i, j in self.triangle)
        estimates, _ = _checkpoint_estimates(
            initial_centers.selectExpr(
                "cohort",
                "struct(cohort, start) AS trial",
                "center",
                f"array({diagonal}) AS factor",
                "CAST(NULL AS DOUBLE) AS log_det",
                "CAST(NULL AS DOUBLE) AS log_det_before",
            )
        )
        for _ in range(self.max_steps):
            estimates, gain = _checkpoint_estimates(
                self._concentrate(points, estimates)
            )
            if gain <= self.tolerance:
                break
        best = F.min(struct("log_det", "trial.start", "n", "center", "scatter")).alias(
            "best"
        )
        return (
            estimates.groupBy("cohort")
            .agg(best)
            .select("cohort", "best.*")
            .drop("start")
        )

    def n_trusted(self, n: str) -> str:
        """Return a SQL expression for the support size of an estimate over `n` points."""
        return f"greatest(round({self.support}D * {n}), 1)"

    def with_factor(self, estimates: DataFrame) -> DataFrame:
        """Add the Cholesky `factor` of each row's `scatter`, and its `log_det`."""
        result = estimates
        for i, j in self.triangle:
            residual = f"scatter[{_tril_index(i, j)}]" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry = f"sqrt({residual})" if i == j else f"({residual}) / l{j}_{j}"
            result = result.selectExpr("*", f"{entry} AS l{i}_{j}")
        return result.selectExpr(
            *estimates.columns,
            f"array({', '.join(f'l{i}_{j}' for i, j in self.triangle)}) AS factor",
            f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in self._axes)}) AS log_det",
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the Mahalanobis `squared_distance` of `x` from the estimate in the same row."""
        result = df
        for i in self._axes:
            solved_terms = "".join(
                f" - factor[{_tril_index(i, j)}] * z{j}" for j in range(i)
            )
            result = result.selectExpr(
                "*",
                f"(x[{i}] - center[{i}]{solved_terms}) / factor[{_tril_index(i, i)}] AS z{i}",
            )
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return result.selectExpr(*df.columns, f"{sum_of_squares} AS squared_distance")

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def triangle(self) -> list[tuple[int, int]]:
        """The lower-triangle (row, column) indices of a scatter matrix or Cholesky factor."""
        return [(i, j) for i in self._axes for j in range(i + 1)]

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, with a Gaussian consistency correction."""
        moments = {f"s{i}": f"x[{i}]" for i in self._axes}
        moments |= {f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self.triangle}
        bucket = floor(log2(col("squared_distance") + 0.01) * RINGS_PER_DOUBLING)
        # Group by `trial` rather than the join key so Spark can split skewed join partitions.
        bucket_stats = (
            self.with_distance(points.join(estimates, "cohort"))
            .groupBy("trial", "log_det", bucket.alias("ring"))
            .agg(
                count("*").alias("m"),
                *(expr(f"sum({x}) AS {s}") for s, x in moments.items()),
            )
            .selectExpr("*", "sum(m) OVER (PARTITION BY trial) AS n")
        )
        n_closer = "sum(m) OVER (PARTITION BY trial ORDER BY ring) - m"
        dim = len(self.floors)
        correction = self.support / chi_square_cdf(
            chi_square_quantile(self.support, dim), dim + 2
        )
        scatter = (
            f"(s{i}_{j} - s{i} * s{j}) * {correction}D + {self.floors[i] ** 2 * (i == j)}D"
            for i, j in self.triangle
        )
        return self.with_factor(
            bucket_stats.selectExpr(
                "*", f"least(1D, ({self.n_trusted('n')} - ({n_closer})) / m) AS share"
            )
            .filter("share > 0")
            .groupBy("trial", "n", col("log_det").alias("log_det_before"))
            .agg(*(expr(f"sum(share * {s}) / sum(share * m) AS {s}") for s in moments))
            .selectExpr(
                "trial.cohort",
                "trial",
                "n",
                "log_det_before",
                f"array({', '.join(f's{i}' for i in self._axes)}) AS center",
                f"array({', '.join(scatter)}) AS scatter",
            )
        )


def quartiles(points: DataFrame) -> DataFrame:
    """Compute the `lower`, `median` and `upper` quartiles of integer vectors `x` per `cohort`."""
    spec = "PARTITION BY cohort, axis"
    probs = {"lower": 0.25, "median": 0.5, "upper": 0.75}
    sorted_by_axis = sort_array(collect_list(struct("axis", *probs)))
    return (
        points.selectExpr("cohort", "posexplode(x) AS (axis, value)")
        .groupBy("cohort", "axis", "value")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*", f"sum(n) OVER ({spec} ORDER BY value) / sum(n) OVER ({spec}) AS share"
        )
        .groupBy("cohort", "axis")
        .agg(
            *(
                expr(f"min(IF(share >= {p}, value, NULL)) AS {q}")
                for q, p in probs.items()
            )
        )
        .groupBy("cohort")
        .agg(*(sorted_by_axis[name].alias(name) for name in probs))
    )


def _checkpoint_estimates(estimates: DataFrame) -> tuple[DataFrame, float]:
    """Return checkpointed estimates, broadcast if small, and the largest decrease in `log_det`."""
    gain = coalesce(col("log_det_before") - col("log_det"), lit(math.inf))
    n_bytes = F.sum(octet_length(to_json(struct("*"))))
    checkpointed, metrics = checkpoint_and_aggregate(
        estimates, gain=F.max(gain), n_bytes=n_bytes
    )
    is_small = (metrics["n_bytes"] or 0) <= BROADCAST_BYTES
    return (
        checkpointed.hint("broadcast" if is_small else "merge"),
        metrics["gain"] or 0.0,
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at a positive `value`, with `dof` degrees of freedom."""
    shape, half = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _tril_index(row: int, column: int) -> int:
    """Return the flat index of an entry in a row-major packed lower triangle."""
    return row * (row + 1) // 2 + column

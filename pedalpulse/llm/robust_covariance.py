"""Per-group minimum covariance determinant (MCD) estimation, without sampling.

The concentration steps (C-steps) follow Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999). As in Boudt et al., "The Minimum Regularized
Covariance Determinant Estimator" (2020), the covariance is regularized with a fixed diagonal, since
most texts score exactly zero on some statistics and the estimate would otherwise be singular.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.lookup import salted_join
from pedalpulse.session import prepare_python_workers
from pedalpulse.storage import create_scratch_folder

_ESTIMATE_SCHEMA = (
    "struct<centre: array<double>, whitening: array<double>, log_det: double>"
)

# Points are aggregated into log-scale distance bins (rings), 16 per doubling of squared distance.
_RINGS_PER_DOUBLING = 16
_INNERMOST, _OUTERMOST = 2.0**-10, 2.0**14

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Robust estimator that fits the most concentrated ``support`` fraction of each group."""

    resolution: Sequence[float]
    """Minimum standard deviation per coordinate, used to regularize the covariance."""
    support: float = 0.7
    min_points: int = 50
    """Groups with fewer points get no estimate."""
    tolerance: float = 0.02
    """Iteration stops when no group's log-determinant changes by more than this."""
    max_steps: int = 20

    def fit(
        self, points: DataFrame, hot_key_hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Return an ``estimate`` per ``group`` of ``points``. The coordinates ``x`` must be finite.

        Estimates are initialized from each coordinate's median and quartiles. Each step scans the
        points once and sums their moments per ring, reducing a group of any size to a few hundred
        rows. Pass the largest groups' hashes as ``hot_key_hashes`` to skip per-step skew detection.
        """
        prepare_python_workers(points.sparkSession)
        scratch = create_scratch_folder(points.sparkSession, "covariances")
        estimates = scratch.store(self._start(points))
        for _ in range(self.max_steps):
            estimates = scratch.store(
                self._concentrate(points, estimates, hot_key_hashes)
            )
            log_det_change = F.abs(F.col("estimate.log_det") - F.col("log_det_before"))
            if estimates.where(log_det_change > self.tolerance).isEmpty():
                break
        return estimates.select("group", "estimate")

    def squared_distance(self, x: Column, estimate: Column) -> Column:
        """Return the squared Mahalanobis distance of ``x``, or null if ``estimate`` is null."""
        n_dims = len(self.resolution)
        offsets = [x[i] - estimate["centre"][i] for i in range(n_dims)]
        whitened = [
            reduce(
                add,
                (
                    estimate["whitening"][i * n_dims + j] * offsets[j]
                    for j in range(i + 1)
                ),
            )
            for i in range(n_dims)
        ]
        return reduce(add, (F.pow(coordinate, 2) for coordinate in whitened))

    def _start(self, points: DataFrame) -> DataFrame:
        """Compute initial estimates from histograms with a bin width of ``resolution / 4``."""
        values = points.select("group", F.posexplode("x").alias("axis", "value"))
        bin_width = F.get(F.lit(list(self.resolution)), "axis") / 4
        bin_centre = (F.round(F.col("value") / bin_width) * bin_width).alias("middle")
        bins = values.groupBy("group", "axis", bin_centre).count()
        histograms = bins.groupBy("group").agg(
            F.sort_array(F.collect_list(F.array("axis", "middle", "count"))).alias(
                "bins"
            ),
            (F.sum("count") / len(self.resolution)).alias("points"),
        )
        estimate = F.udf(self._from_histograms, _ESTIMATE_SCHEMA, useArrow=True)("bins")
        eligible_groups = histograms.where(F.col("points") >= self.min_points)
        return eligible_groups.select("group", estimate.alias("estimate"))

    def _concentrate(
        self,
        points: DataFrame,
        estimates: DataFrame,
        hot_key_hashes: Collection[int] | None,
    ) -> DataFrame:
        """Run one C-step: refit each group on the points nearest under its current estimate."""
        joined = salted_join(
            points, estimates.select("group", "estimate"), "group", hot_key_hashes
        )
        distance = self.squared_distance(F.col("x"), F.col("estimate"))
        clipped_distance = F.least(
            F.greatest(distance, F.lit(_INNERMOST)), F.lit(_OUTERMOST)
        )
        ring = F.floor(_RINGS_PER_DOUBLING * F.log2(clipped_distance)).alias("ring")
        # Summing the pairwise products of (1, x) gives the count, sums and second moments.
        terms = ["1D", *(f"x[{axis}]" for axis in range(len(self.resolution)))]
        sum_exprs = [
            f"sum({a} * {b})" for i, a in enumerate(terms) for b in terms[: i + 1]
        ]
        ring_moments = (
            joined.where(F.col("estimate").isNotNull())
            .groupBy("group", F.col("estimate.log_det").alias("log_det_before"), ring)
            .agg(F.expr(f"array({', '.join(sum_exprs)})").alias("moments"))
        )
        sorted_moments = F.sort_array(F.collect_list(F.struct("ring", "moments")))[
            "moments"
        ]
        groups = ring_moments.groupBy("group", "log_det_before").agg(
            sorted_moments.alias("rings")
        )
        estimate = F.udf(self._from_rings, _ESTIMATE_SCHEMA, useArrow=True)("rings")
        return groups.select("group", "log_det_before", estimate.alias("estimate"))

    def _from_histograms(self, bins: list[list[float]]) -> tuple:
        axes, bin_centres, counts = np.array(bins).T
        quartiles = [
            np.quantile(
                bin_centres[axes == axis],
                [0.25, 0.5, 0.75],
                weights=counts[axes == axis],
                method="inverted_cdf",
            )
            for axis in range(len(self.resolution))
        ]
        q1, median, q3 = np.transpose(quartiles)
        # Use only the quartile nearer the median, because the other may fall among the outliers.
        scale = 2 * np.minimum(median - q1, q3 - median) / _NORMAL_IQR
        return self._estimate(median, np.diag(scale**2))

    def _from_rings(self, ring_moments: list[list[float]]) -> tuple:
        """Estimate from the innermost rings, partially weighting the last to reach ``support``."""
        n_dims = len(self.resolution)
        moments = np.array(ring_moments)
        counts = moments[:, 0]
        remaining = self.support * counts.sum() - (counts.cumsum() - counts)
        lower = np.zeros((n_dims + 1, n_dims + 1))
        lower[np.tril_indices(n_dims + 1)] = np.clip(remaining / counts, 0, 1) @ moments
        means = (lower + np.tril(lower, -1).T) / lower[0, 0]
        centre = means[0, 1:]
        # Consistency correction: the variance of a truncated normal relative to the full normal.
        ratio = (
            chi_square_cdf(chi_square_quantile(self.support, n_dims), n_dims + 2)
            / self.support
        )
        return self._estimate(
            centre, (means[1:, 1:] - np.outer(centre, centre)) / ratio
        )

    def _estimate(self, centre: np.ndarray, scatter: np.ndarray) -> tuple:
        cholesky_factor = np.linalg.cholesky(
            scatter + np.diag(np.square(self.resolution))
        )
        log_det = 2 * float(np.log(np.diag(cholesky_factor)).sum())
        return centre.tolist(), np.linalg.inv(cholesky_factor).ravel().tolist(), log_det


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty transformation."""
    return dof * _cube_root_distribution(dof).inv_cdf(probability) ** 3


def chi_square_cdf(value: float, dof: int) -> float:
    """Approximate the chi-square CDF, the inverse of :func:`chi_square_quantile`."""
    return _cube_root_distribution(dof).cdf(math.cbrt(value / dof))


def _cube_root_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))

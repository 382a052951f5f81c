"""Linear models and clustering with MLlib."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.storage import materialize, create_scratch_folder

_RIDGE_PENALTY = 1e-4
_MAX_KMEANS_ITERATIONS = 100


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature, kept as plain floats for easy storage."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of ``features`` as a native expression."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    training_df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    family: Literal["gaussian", "binomial"],
) -> LinearModel:
    """Fit a least-squares (``gaussian``) or logistic (``binomial``) regression.

    Rows with identical features are pre-aggregated into a weighted mean, which does not change the
    fit. With low-cardinality, non-null features this takes one pass, and the solver's input does
    not grow with the training data. Empty input gives a model that always scores 0.
    """
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    agg_df = training_df.groupBy(*feature_cols).agg(
        F.avg(target.cast("double")).alias("label"),
        F.count("*").cast("double").alias("weight"),
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    with create_scratch_folder(training_df.sparkSession, "examples") as scratch:
        agg_df = scratch.store(agg_df)
        if agg_df.isEmpty():
            return LinearModel(0.0, {})
        model = regression.fit(
            agg_df.withColumn("features", array_to_vector(F.array(*features)))
        )
    weights = dict(zip(features, map(float, model.coefficients), strict=True))
    return LinearModel(model.intercept, weights)


def assign_clusters(
    points: DataFrame, features_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means ``cluster_id`` computed from the array column ``features_col``.

    Identical points share a cluster. No cluster is empty given at least ``k`` distinct points.
    """
    points = materialize(points, "points")
    if points.isEmpty():
        return points.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(k=k, seed=seed, maxIter=_MAX_KMEANS_ITERATIONS, tol=1e-6)
    model = kmeans.fit(
        points.select(array_to_vector(F.col(features_col)).alias("features"))
    )
    sizes = model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), sizes)
        if size
    ]

    # K-means can return fewer than k clusters; seed more at the point farthest from any centroid.
    while len(centroids) < k:
        min_distance = F.array_min(_squared_distances(features_col, centroids)).alias(
            "gap"
        )
        farthest = (
            points.select(min_distance, features_col)
            .orderBy(F.desc("gap"), features_col)
            .first()
        )
        if farthest.gap < 1e-24:
            break
        centroids.append(farthest[features_col])

    distances = F.col("_distances")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return (
        points.withColumn("_distances", _squared_distances(features_col, centroids))
        .withColumn("cluster_id", nearest.cast("int"))
        .drop("_distances")
    )


def _squared_distances(features_col: str, centroids: list[list[float]]) -> Column:
    def squared_distance_to(centroid: list[float]) -> Column:
        squared_diffs = F.zip_with(
            features_col, F.lit(centroid), lambda x, y: (x - y) * (x - y)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.array(*map(squared_distance_to, centroids))

"""Cluster places by the shape of their outbreak curve, independent of its magnitude.

A shape is a place's weekly new cases, normalised to sum to 1. Shapes are clustered with k-means.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casechatter.functions.numbers import non_negative_delta
from casechatter.plans.places import PLACE_KEY, pivot_counts_by_day
from casechatter.storage.scratch import materialize

NUM_WEEKS = 7


def compute_weekly_shapes(stats: DataFrame, end_date: date) -> DataFrame:
    """Compute ``new_cases`` and ``shape`` up to ``end_date`` for places with a count at every week boundary."""
    week_end_dates = [
        end_date - timedelta(weeks=weeks_ago) for weeks_ago in range(NUM_WEEKS, -1, -1)
    ]
    counts = F.col("counts")
    weekly_deltas = [
        non_negative_delta(counts[week + 1], counts[week]) for week in range(NUM_WEEKS)
    ]
    complete_df = pivot_counts_by_day(stats, week_end_dates).filter(
        F.forall(counts, F.isnotnull)
    )
    return (
        complete_df.select(
            *PLACE_KEY,
            F.array(*weekly_deltas).alias("rises"),
            sum(weekly_deltas).alias("new_cases"),
        )
        .filter(F.col("new_cases") > 0)
        .select(
            *PLACE_KEY,
            "new_cases",
            F.transform("rises", lambda delta: delta / F.col("new_cases")).alias(
                "shape"
            ),
        )
    )


def assign_clusters(
    shapes: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost k-means run, since a single run can get stuck on outliers.

    Spark's k-means fails if it finds fewer initial centres than clusters, so the cluster count is
    capped at the number of distinct shapes and ``initSteps`` is set to the cluster count.
    """
    shapes = materialize(shapes)
    num_clusters = len(shapes.select("shape").distinct().take(num_clusters))
    if num_clusters < 2:
        return shapes.withColumn("cluster", F.lit(0))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    estimator = KMeans(
        predictionCol="cluster",
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=50,
        tol=1e-3,
    )
    models = [estimator.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return the number of ``places`` and the ``mean_shape`` for each ``cluster``."""
    mean_shape = F.array(*[F.avg(F.col("shape")[week]) for week in range(NUM_WEEKS)])
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("places"), mean_shape.alias("mean_shape")
    )


def with_centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each place with the Euclidean ``distance`` from its shape to its cluster centroid."""
    distance = F.sqrt(
        sum(
            F.pow(F.col("shape")[week] - F.col("mean_shape")[week], 2)
            for week in range(NUM_WEEKS)
        )
    )
    return assignments.join(centroids, "cluster").select(
        *PLACE_KEY, "new_cases", "cluster", distance.alias("distance")
    )

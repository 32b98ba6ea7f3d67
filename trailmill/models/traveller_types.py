"""Cluster users into traveller types by their transport mode shares, using k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.models.features import (
    COMMON_MODES,
    has_common_mode,
    repartition_deterministically,
)
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

SEGMENTS_TABLE = "segments"

N_SEGMENTS = 5
MIN_ACTIVITIES = 3

_TOLERANCE = 1e-9

_Centroids = list[list[float]]


def mode_mixes(
    activities: DataFrame, min_activities: int = MIN_ACTIVITIES
) -> DataFrame:
    """Return each user's count of activities with a common mode, and the share of each mode."""
    total = F.count("*")
    shares = [
        F.count_if(F.col("transportation_mode") == mode) / total
        for mode in COMMON_MODES
    ]
    return (
        activities.where(has_common_mode())
        .groupBy("user_id")
        .agg(total.alias("n_activities"), F.array(*shares).alias("profile"))
        .where(F.col("n_activities") >= min_activities)
    )


def segment_users(
    activities: DataFrame, target: Target, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return each user's ``segment`` and ``distance`` to the segment's centroid.

    No segment is empty unless there are fewer distinct profiles than segments. Writes each
    segment's size and mean mode shares to the target.
    """
    users = materialize(mode_mixes(activities), "mode-mixes")
    centroids = _refine_centroids(
        users, _fit_initial_centroids(users, n_segments), n_segments
    )
    assignments = _with_nearest_centroid(users, centroids)
    target.save(SEGMENTS_TABLE, _segment_means(assignments))
    return assignments.select("user_id", "n_activities", "segment", "distance")


def _fit_initial_centroids(users: DataFrame, n_segments: int) -> _Centroids:
    profiles = users.groupBy("profile").count()
    first_profiles = profiles.orderBy("profile").limit(n_segments + 1).collect()
    if len(first_profiles) <= n_segments or n_segments == 1:
        return [row.profile for row in first_profiles[:n_segments]]
    examples = repartition_deterministically(profiles, "profile").withColumn(
        "features", array_to_vector("profile")
    )
    model = KMeans(k=n_segments, weightCol="count", maxIter=200, tol=0.0, seed=1).fit(
        examples
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_centroids(
    users: DataFrame, centroids: _Centroids, n_segments: int
) -> _Centroids:
    """Run Lloyd's algorithm until every centroid is the mean of its assigned users.

    MLlib may stop before convergence or leave a cluster empty. A missing centroid is reseeded
    with the profile farthest from its nearest centroid.
    """
    while centroids:
        assignments = _with_nearest_centroid(users, centroids)
        segments = sorted(_segment_means(assignments).collect())
        means = [[segment[mode] for mode in COMMON_MODES] for segment in segments]
        if len(means) < n_segments:
            outlier = assignments.orderBy(F.desc("distance"), "profile").first()
            if outlier.distance > _TOLERANCE:
                means.append(outlier.profile)
        if len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=_TOLERANCE
        ):
            break
        centroids = means
    return centroids


def _with_nearest_centroid(users: DataFrame, centroids: _Centroids) -> DataFrame:
    def score_centroid(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: F.pow(share - mean, 2)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"), score_centroid
    )
    return users.withColumn("nearest", F.array_min(distances)).select(
        *users.columns, "nearest.*"
    )


def _segment_means(assignments: DataFrame) -> DataFrame:
    means = [
        F.avg(F.col("profile")[i]).alias(mode) for i, mode in enumerate(COMMON_MODES)
    ]
    return assignments.groupBy("segment").agg(F.count("*").alias("n_users"), *means)

"""Jobs for sketch-based approximations and machine learning predictions."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.analytics import estimates
from trailmill.models import (
    legs,
    next_cell,
    transport_mode,
    traveller_types,
    trip_duration,
    unusual_trips,
)
from trailmill.schemas import ACTIVITIES, TRACKPOINTS
from trailmill.sources.tables import read_recordings, read_table
from trailmill.sources.target import Target


def approx_visitors_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user and activity counts per district."""
    return estimates.estimate_visitors_per_district(*read_recordings(spark, data_dir))


def approx_coverage_by_period(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly spatial coverage sketches and merge them into yearly and overall estimates."""
    monthly_sketches = estimates.monthly_coverage(
        read_table(spark, data_dir, TRACKPOINTS)
    )
    return estimates.estimate_coverage_by_period(
        Target(spark, target).save("monthly_coverage", monthly_sketches)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles for each transportation mode."""
    return estimates.estimate_speed_quantiles(*read_recordings(spark, data_dir))


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each recording to another with a near-identical route."""
    return estimates.find_similar_routes(read_table(spark, data_dir, TRACKPOINTS))


def predict_transport_mode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on labelled recordings and predict each activity's transportation mode."""
    recordings = read_recordings(spark, data_dir)
    return transport_mode.learn_and_predict(*recordings, Target(spark, target))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model to predict trip duration from endpoints, mode and departure time."""
    return trip_duration.learn_and_predict(
        *read_recordings(spark, data_dir), Target(spark, target)
    )


def predict_next_cell(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model on historical tracks to predict the next district a user will enter."""
    return next_cell.train_and_predict(
        *read_recordings(spark, data_dir), Target(spark, target)
    )


def cluster_users_by_mode_mix(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    n_segments: int = traveller_types.N_SEGMENTS,
) -> DataFrame:
    """Cluster users into segments by their mix of transportation modes."""
    activities = read_table(spark, data_dir, ACTIVITIES)
    return traveller_types.segment_users(activities, Target(spark, target), n_segments)


def detect_mode_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split unlabelled recordings into legs at mode changes and predict each leg's mode."""
    return legs.train_and_find_legs(
        *read_recordings(spark, data_dir), Target(spark, target)
    )


def score_unusual_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank trips by anomaly score for their mode and area to find label errors, faults or detours."""
    return unusual_trips.fit_and_score(
        *read_recordings(spark, data_dir), Target(spark, target)
    )

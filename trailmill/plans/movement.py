"""Jobs for track metrics, track cleaning and temporal analysis of activities."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.analytics import cleaning, schedules, simplify, stays, tracks
from trailmill.functions.steps import GAP_MINUTES
from trailmill.schemas import ACTIVITIES, TRACKPOINTS
from trailmill.sources.tables import read_recordings, read_table
from trailmill.sources.target import Target


def point_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance, elapsed time and altitude change from the previous point."""
    return tracks.compute_point_steps(read_table(spark, data_dir, TRACKPOINTS))


def activity_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a summary of each activity's distance, duration, ascent, gaps and bounding box."""
    summary = tracks.summarise_activities(*read_recordings(spark, data_dir))
    return Target(spark, target).save("activity_summary", summary)


def distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance by user, mode and year, with subtotals and a grand total."""
    return tracks.distance_rollup(*read_recordings(spark, data_dir))


def split_trips_at_gaps(
    spark: SparkSession, data_dir: str, minutes: int = GAP_MINUTES
) -> DataFrame:
    """Split activities into separate trips at recording gaps."""
    return tracks.split_at_gaps(read_table(spark, data_dir, TRACKPOINTS), minutes)


def clean_trackpoints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid points, quarantine GPS logger errors and return each point's validation result."""
    points = read_table(spark, data_dir, TRACKPOINTS)
    return cleaning.write_clean_points(points, Target(spark, target, base=data_dir))


def fill_invalid_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid altitudes from the nearest valid values."""
    return cleaning.fill_altitudes(read_table(spark, data_dir, TRACKPOINTS))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to one position per minute, aligned to minute boundaries."""
    return cleaning.resample(read_table(spark, data_dir, TRACKPOINTS))


def stay_points(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = stays.STAY_RADIUS_M,
    min_seconds: int = stays.STAY_SECONDS,
) -> DataFrame:
    """Detect stay points, where a user remained within ``radius_m`` for at least ``min_seconds``."""
    return stays.detect_stay_points(
        read_table(spark, data_dir, TRACKPOINTS), radius_m, min_seconds
    )


def simplify_tracks(
    spark: SparkSession,
    data_dir: str,
    tolerance_m: float = simplify.TOLERANCE_M,
    exact: bool = False,
) -> DataFrame:
    """Simplify each track to the points needed to preserve its shape."""
    return simplify.simplify(
        read_table(spark, data_dir, TRACKPOINTS), tolerance_m, exact
    )


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of activities by the same user that overlap in time."""
    return schedules.find_overlapping_pairs(read_table(spark, data_dir, ACTIVITIES))


def recorded_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recorded time per calendar day, counting overlaps once."""
    return schedules.recorded_time_per_day(read_table(spark, data_dir, ACTIVITIES))


def mode_transitions(
    spark: SparkSession,
    data_dir: str,
    max_wait_seconds: int = schedules.MAX_WAIT_SECONDS,
) -> DataFrame:
    """Count mode transitions between consecutive activities at most ``max_wait_seconds`` apart."""
    return schedules.count_mode_transitions(
        read_table(spark, data_dir, ACTIVITIES), max_wait_seconds
    )

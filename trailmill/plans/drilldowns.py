"""Drill-down jobs that trace standard report metrics to their source rows and subtotals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.analytics import questions, tracks
from trailmill.analytics.questions import (
    FOCUS_MODE,
    FOCUS_USER,
    LANDMARK_LAT,
    LANDMARK_LON,
)
from trailmill.functions import steps, times
from trailmill.functions.geo import (
    CELL_COLUMNS,
    STREET_DECIMALS,
    grid_cell,
    has_valid_position,
)
from trailmill.functions.steps import GAP_MINUTES
from trailmill.operators import ranking
from trailmill.operators.joins import stack
from trailmill.schemas import ACTIVITIES, DISPLAY_NAMES, TRACKPOINTS
from trailmill.sources.tables import read_recordings, read_store, read_table


def scan_table(
    spark: SparkSession, data_dir: str, table: str = TRACKPOINTS
) -> DataFrame:
    """Return all rows and columns of a table."""
    return read_table(spark, data_dir, table)


def count_rows(
    spark: SparkSession, data_dir: str, table: str = TRACKPOINTS
) -> DataFrame:
    """Count the rows of one table."""
    return questions.row_count(table, read_table(spark, data_dir, table))


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ID range of each stored table, one row per table."""
    return stack(
        *[
            df.agg(
                F.lit(DISPLAY_NAMES[table]).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.min("id").cast("string").alias("first_id"),
                F.max("id").cast("string").alias("last_id"),
            )
            for table, df in read_store(spark, data_dir).by_name().items()
        ]
    )


def filter_activities(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = FOCUS_USER,
    mode: str | None = FOCUS_MODE,
) -> DataFrame:
    """Filter activities by user and mode, returning those included in the report's total distance."""
    return questions.choose_activities(
        read_table(spark, data_dir, ACTIVITIES), user_id, mode
    )


def filter_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activities that have a transportation mode."""
    return questions.filter_labelled(read_table(spark, data_dir, ACTIVITIES))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users with at least one activity."""
    return questions.get_distinct_users(read_table(spark, data_dir, ACTIVITIES))


def count_by_key(spark: SparkSession, data_dir: str, key: str = "user_id") -> DataFrame:
    """Count the activities per ``user_id``, ``transportation_mode`` or ``year``."""
    activities = read_table(spark, data_dir, ACTIVITIES).withColumn(
        "year", times.start_year()
    )
    return questions.count_activities(activities, key)


def count_by_user_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's activities per transportation mode."""
    return questions.count_activities_by_user_and_mode(
        read_table(spark, data_dir, ACTIVITIES)
    )


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts per user and mode, sorted by user and then by descending count."""
    counts = count_by_user_mode(spark, data_dir)
    return counts.orderBy("user_id", F.desc("n_activities"), "transportation_mode")


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user with the most activities for each transportation mode."""
    counts = count_by_user_mode(spark, data_dir)
    order_by = [F.desc("n_activities"), "user_id"]
    return ranking.first_per_group(counts, ["transportation_mode"], *order_by)


def arg_max(
    spark: SparkSession, data_dir: str, key: str = "transportation_mode"
) -> DataFrame:
    """Find the ``transportation_mode``, ``user_id`` or ``year`` with the most activities."""
    return ranking.top_k(
        count_by_key(spark, data_dir, key).dropna(), "n_activities", key, 1
    )


def top_k(
    spark: SparkSession, data_dir: str, k: int = questions.TOP_USERS
) -> DataFrame:
    """Find the top ``k`` activities by duration, which contribute most to the recorded hours."""
    durations = elapsed_time(spark, data_dir).where(F.col("seconds").isNotNull())
    return ranking.top_k(durations, "seconds", "activity_id", k)


def start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's start year, the grouping key for yearly totals."""
    activities = tracks.rename_to_activity_id(read_table(spark, data_dir, ACTIVITIES))
    return activities.select("activity_id", times.start_year().alias("year"))


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's signed duration, in seconds and rounded down to minutes."""
    seconds = times.duration_seconds()
    return tracks.rename_to_activity_id(read_table(spark, data_dir, ACTIVITIES)).select(
        "activity_id",
        seconds.alias("seconds"),
        F.floor(seconds / times.MINUTE).alias("minutes"),
    )


def duration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity count and total duration per start year."""
    return questions.yearly_totals(read_table(spark, data_dir, ACTIVITIES))


def whole_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole hours recorded per year, both in total and modulo 24."""
    seconds = F.col("seconds")
    return duration_by_year(spark, data_dir).select(
        "year",
        times.whole_hours(seconds).alias("total_hours"),
        times.whole_hours(seconds, wrap_days=True).alias("hours_beyond_days"),
    )


def join_points_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trackpoints to activities to add each point's user ID."""
    activities, trackpoints = read_recordings(spark, data_dir)
    return tracks.with_user(trackpoints, activities)


def semi_join_points(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = FOCUS_USER,
    mode: str | None = FOCUS_MODE,
) -> DataFrame:
    """List the points of activities that match the given user and mode."""
    matching_activities = filter_activities(spark, data_dir, user_id, mode)
    return tracks.filter_points_by_activities(
        matching_activities, read_table(spark, data_dir, TRACKPOINTS)
    )


def snap_to_grid(
    spark: SparkSession, data_dir: str, decimals: int = STREET_DECIMALS
) -> DataFrame:
    """Return the grid cell of every point with a valid position."""
    valid_points = read_table(spark, data_dir, TRACKPOINTS).where(has_valid_position())
    return valid_points.withColumns(grid_cell(decimals)).select(
        F.col("id").alias("point_id"), *CELL_COLUMNS
    )


def filter_grid_cell(
    spark: SparkSession,
    data_dir: str,
    lat: float = LANDMARK_LAT,
    lon: float = LANDMARK_LON,
) -> DataFrame:
    """List the points recorded in the grid cell of a landmark."""
    return questions.filter_points_in_cell(
        read_table(spark, data_dir, TRACKPOINTS), lat, lon
    )


def join_cell_visits(
    spark: SparkSession,
    data_dir: str,
    lat: float = LANDMARK_LAT,
    lon: float = LANDMARK_LON,
) -> DataFrame:
    """List the activities that have a point in a landmark's grid cell, with their user IDs."""
    points = filter_grid_cell(spark, data_dir, lat, lon)
    return questions.get_activities_for_points(
        points, read_table(spark, data_dir, ACTIVITIES)
    )


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in km of every step between two valid positions."""
    return _read_steps(spark, data_dir, "step_km").where(F.col("step_km").isNotNull())


def filter_valid_ascents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps that count as altitude gain: increases between two valid altitudes."""
    return _read_steps(spark, data_dir, "altitude_change").where(
        F.col("altitude_change") > 0
    )


def filter_time_gaps(
    spark: SparkSession, data_dir: str, minutes: int = GAP_MINUTES
) -> DataFrame:
    """List recording gaps: steps that last at least ``minutes`` minutes."""
    is_gap = F.col("step_seconds") >= minutes * times.MINUTE
    return _read_steps(spark, data_dir, "step_seconds").where(is_gap)


def sum_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total distance of each recorded track, in km."""
    return tracks.aggregate_steps(
        read_table(spark, data_dir, TRACKPOINTS), distance_km=steps.step_km()
    )


def sum_ascent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the altitude gain in feet per user, excluding users with no gain."""
    totals = questions.step_totals_per_user(*read_recordings(spark, data_dir))
    return questions.filter_users_with_positive(totals, "altitude_gain")


def count_gaps(
    spark: SparkSession, data_dir: str, minutes: int = GAP_MINUTES
) -> DataFrame:
    """Count the recording gaps and affected activities per user."""
    totals = questions.step_totals_per_user(*read_recordings(spark, data_dir), minutes)
    return totals.where(F.col("n_gaps") > 0).drop("altitude_gain")


def _read_steps(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    point_steps = tracks.compute_point_steps(read_table(spark, data_dir, TRACKPOINTS))
    return point_steps.select("point_id", "prev_point_id", "activity_id", measure)

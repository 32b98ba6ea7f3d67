"""Jobs for the standard report queries, the combined report and ad-hoc SQL against a store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.analytics import questions
from trailmill.analytics.questions import FOCUS_MODE, FOCUS_USER, TOP_USERS
from trailmill.analytics.report import write_report
from trailmill.functions.geo import STREET_DECIMALS
from trailmill.functions.steps import GAP_MINUTES
from trailmill.schemas import ACTIVITIES, USERS
from trailmill.sources.catalog import run_sql
from trailmill.sources.tables import (
    read_recordings,
    read_store,
    read_table,
    read_tables,
)
from trailmill.sources.target import Target

# Default statement and bind parameters for sql_query.
LONG_RECORDINGS_PER_YEAR = """
    SELECT year(a.start_date_time) AS year,
           count(*) AS n_activities,
           count(DISTINCT a.user_id) AS n_users,
           count(a.transportation_mode) AS n_with_mode,
           sum(sizes.n_points) AS n_points
    FROM activities a
    JOIN gps_users u ON u.id = a.user_id AND u.has_labels
    JOIN (SELECT activity_id, count(*) AS n_points FROM trackpoints GROUP BY activity_id) sizes
      ON sizes.activity_id = a.id
    WHERE year(a.start_date_time) >= :from_year AND sizes.n_points >= :min_points
    GROUP BY year(a.start_date_time)
"""
LONG_RECORDINGS_VALUES = {"from_year": 2008, "min_points": 100}


def full_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all eleven standard queries and write the results as one report."""
    return write_report(read_store(spark, data_dir), Target(spark, target))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, activities and trackpoints."""
    return questions.table_counts(read_store(spark, data_dir))


def avg_activities_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of activities per user, including users with no activities."""
    return questions.avg_activities_per_user(
        *read_tables(spark, data_dir, USERS, ACTIVITIES)
    )


def top_users_by_activities(
    spark: SparkSession, data_dir: str, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users by activity count."""
    return questions.top_users_by_activities(read_table(spark, data_dir, ACTIVITIES), k)


def users_by_mode(
    spark: SparkSession, data_dir: str, mode: str = questions.RIDE_MODE
) -> DataFrame:
    """Find the users who have used the given transportation mode."""
    return questions.users_by_mode(read_table(spark, data_dir, ACTIVITIES), mode)


def activities_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities per transportation mode."""
    return questions.count_activities_by_mode(read_table(spark, data_dir, ACTIVITIES))


def year_most_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year in which the most activities started."""
    return questions.year_most_activities(read_table(spark, data_dir, ACTIVITIES))


def year_most_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the most recorded hours modulo 24 (whole days are discarded)."""
    return questions.year_most_hours(read_table(spark, data_dir, ACTIVITIES))


def year_most_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the most total hours and flag whether it also has the most activities."""
    return questions.year_most_total_hours(read_table(spark, data_dir, ACTIVITIES))


def distance_traveled(
    spark: SparkSession,
    data_dir: str,
    user_id: str = FOCUS_USER,
    mode: str = FOCUS_MODE,
) -> DataFrame:
    """Compute the total distance for a user and mode across all years."""
    return questions.distance_traveled(*read_recordings(spark, data_dir), user_id, mode)


def distance_traveled_in_year(
    spark: SparkSession,
    data_dir: str,
    user_id: str = FOCUS_USER,
    mode: str = FOCUS_MODE,
    year: int = questions.FOCUS_YEAR,
) -> DataFrame:
    """Compute the total distance for a user and mode across activities that started in ``year``."""
    return questions.distance_traveled(
        *read_recordings(spark, data_dir), user_id, mode, year
    )


def top_users_by_ascent(
    spark: SparkSession, data_dir: str, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users by altitude gain, in feet (the stored unit)."""
    totals = questions.step_totals_per_user(*read_recordings(spark, data_dir))
    return questions.top_climbers(totals, k)


def top_users_by_ascent_meters(
    spark: SparkSession, data_dir: str, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users by altitude gain, in metres."""
    altitude_gain_m = F.col("altitude_gain") * questions.METRES_PER_FOOT
    top_users = top_users_by_ascent(spark, data_dir, k)
    return top_users.select("user_id", altitude_gain_m.alias("altitude_gain_m"))


def gaps_per_user(
    spark: SparkSession, data_dir: str, minutes: int = GAP_MINUTES
) -> DataFrame:
    """Count each user's recording gaps."""
    totals = questions.step_totals_per_user(*read_recordings(spark, data_dir), minutes)
    return questions.filter_users_with_positive(totals, "n_gaps")


def invalid_activities_per_user(
    spark: SparkSession, data_dir: str, minutes: int = GAP_MINUTES
) -> DataFrame:
    """Count each user's activities that have a recording gap."""
    totals = questions.step_totals_per_user(*read_recordings(spark, data_dir), minutes)
    return questions.filter_users_with_positive(totals, "n_invalid_activities")


def users_at_location(
    spark: SparkSession,
    data_dir: str,
    lat: float = questions.LANDMARK_LAT,
    lon: float = questions.LANDMARK_LON,
    decimals: int = STREET_DECIMALS,
) -> DataFrame:
    """Find the users who recorded a point in the grid cell containing the given coordinates."""
    return questions.users_at_location(
        *read_recordings(spark, data_dir), lat, lon, decimals
    )


def most_used_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's most used transportation mode, ordered by user id."""
    return questions.most_used_mode(read_table(spark, data_dir, ACTIVITIES)).orderBy(
        "user_id"
    )


def sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    values: Mapping | None = None,
) -> DataFrame:
    """Run a parameterised SQL statement, defaulting to a count of long recordings per year."""
    if statement is None:
        statement = LONG_RECORDINGS_PER_YEAR
        values = {**LONG_RECORDINGS_VALUES, **(values or {})}
    return run_sql(read_store(spark, data_dir), statement, values)

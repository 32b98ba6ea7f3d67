"""Queries for the eleven standard questions about a store.

String comparisons are exact, and ties are broken by the smallest user, year or mode. Points are
pre-aggregated to one row per activity before they are joined to users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import (
    filter_points_by_activities,
    aggregate_steps,
    with_user,
)
from trailmill.functions.geo import STREET_DECIMALS, cell_number
from trailmill.functions.steps import GAP_MINUTES, is_gap, altitude_gain_feet, step_km
from trailmill.functions.times import duration_seconds, start_year, whole_hours
from trailmill.operators.joins import stack
from trailmill.operators.ranking import first_per_group, top_k
from trailmill.schemas import ACTIVITIES, DISPLAY_NAMES, USERS
from trailmill.sources.tables import Store

# Defaults for the standard report: ranking size, ride mode, filters for the distance query, and
# the landmark to check for visitors (the Forbidden City in Beijing).
TOP_USERS = 20
RIDE_MODE = "taxi"
FOCUS_USER = "112"
FOCUS_MODE = "walk"
FOCUS_YEAR = 2008
LANDMARK_LAT = 39.916
LANDMARK_LON = 116.397

METRES_PER_FOOT = 0.3048


def row_count(table: str, rows: DataFrame) -> DataFrame:
    """Return a table's display name and row count."""
    name = F.lit(DISPLAY_NAMES.get(table, table))
    return rows.agg(name.alias("table_name"), F.count("*").alias("n_rows"))


def table_counts(store: Store) -> DataFrame:
    return stack(*[row_count(table, rows) for table, rows in store.by_name().items()])


def avg_activities_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Return mean activities per user, including inactive users, or null if there are no users."""

    def get_row_count(table: str) -> Column:
        return F.sum(
            F.when(F.col("table_name") == DISPLAY_NAMES[table], F.col("n_rows"))
        )

    counts = stack(row_count(USERS, users), row_count(ACTIVITIES, activities))
    return counts.agg(
        F.try_divide(get_row_count(ACTIVITIES), get_row_count(USERS)).alias(
            "avg_activities"
        )
    )


def choose_activities(
    activities: DataFrame,
    user_id: str | None = None,
    mode: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Filter activities by user, mode and start year. ``None`` disables a filter."""
    columns = [F.col("user_id"), F.col("transportation_mode"), start_year()]
    for column, value in zip(columns, [user_id, mode, year]):
        if value is not None:
            activities = activities.where(column == value)
    return activities


def filter_labelled(activities: DataFrame) -> DataFrame:
    return activities.where(F.col("transportation_mode").isNotNull())


def count_activities(activities: DataFrame, *keys: str) -> DataFrame:
    return activities.groupBy(*keys).agg(F.count("*").alias("n_activities"))


def top_users_by_activities(activities: DataFrame, k: int = TOP_USERS) -> DataFrame:
    return top_k(count_activities(activities, "user_id"), "n_activities", "user_id", k)


def get_distinct_users(rows: DataFrame) -> DataFrame:
    return rows.select("user_id").distinct()


def users_by_mode(activities: DataFrame, mode: str = RIDE_MODE) -> DataFrame:
    return get_distinct_users(choose_activities(activities, mode=mode))


def count_activities_by_mode(activities: DataFrame) -> DataFrame:
    return count_activities(filter_labelled(activities), "transportation_mode")


def count_activities_by_user_and_mode(activities: DataFrame) -> DataFrame:
    return count_activities(
        filter_labelled(activities), "user_id", "transportation_mode"
    )


def most_used_mode(activities: DataFrame) -> DataFrame:
    """Return each user's most frequent mode and its count. Users without a mode are omitted."""
    sort_order = [F.desc("n_activities"), "transportation_mode"]
    return first_per_group(
        count_activities_by_user_and_mode(activities), ["user_id"], *sort_order
    )


def yearly_totals(activities: DataFrame) -> DataFrame:
    """Return the activity count and total signed duration per start year.

    ``seconds`` is null if no activity in that year has an end time.
    """
    with_start_time = activities.where(F.col("start_date_time").isNotNull())
    return with_start_time.groupBy(start_year().alias("year")).agg(
        F.count("*").alias("n_activities"), F.sum(duration_seconds()).alias("seconds")
    )


def year_most_activities(activities: DataFrame) -> DataFrame:
    return top_k(yearly_totals(activities).drop("seconds"), "n_activities", "year", 1)


def year_most_hours(activities: DataFrame, wrap_days: bool = True) -> DataFrame:
    """Return the start year with the most recorded hours.

    The standard report discards whole days of each year's total first, so it ranks by a number
    from 0 to 23. ``wrap_days=False`` ranks by the full total.
    """
    totals = yearly_totals(activities).where(F.col("seconds").isNotNull())
    hours = totals.select(
        "year", whole_hours(F.col("seconds"), wrap_days).alias("hours")
    )
    return top_k(hours, "hours", "year", 1)


def year_most_total_hours(activities: DataFrame) -> DataFrame:
    """Return the year with the most total hours, and whether it also has the most activities."""
    top_year = year_most_hours(activities, wrap_days=False)
    return top_year.join(year_most_activities(activities), "year", "left").select(
        "year", "hours", F.col("n_activities").isNotNull().alias("also_most_activities")
    )


def distance_traveled(
    activities: DataFrame,
    trackpoints: DataFrame,
    user_id: str | None = FOCUS_USER,
    mode: str | None = FOCUS_MODE,
    year: int | None = None,
) -> DataFrame:
    """Return the total distance of matching activities in km, rounded once to the nearest metre."""
    points = filter_points_by_activities(
        choose_activities(activities, user_id, mode, year), trackpoints
    )
    total = F.coalesce(F.sum("distance_km"), F.lit(0.0))
    return aggregate_steps(points, distance_km=step_km()).agg(
        F.bround(total, 3).alias("distance_km")
    )


def step_totals_per_user(
    activities: DataFrame, trackpoints: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Return each user's altitude gain in feet, gap count and number of activities with a gap.

    Spark prunes any metrics the caller doesn't use, including their source columns from the scan.
    """
    totals = aggregate_steps(
        trackpoints, rise=altitude_gain_feet(), n_gaps=is_gap(gap_minutes).cast("long")
    )
    return (
        with_user(totals, activities)
        .groupBy("user_id")
        .agg(
            F.sum("rise").alias("altitude_gain"),
            F.sum("n_gaps").alias("n_gaps"),
            F.count_if(F.col("n_gaps") > 0).alias("n_invalid_activities"),
        )
    )


def filter_users_with_positive(user_totals: DataFrame, metric: str) -> DataFrame:
    """Select one metric from ``step_totals_per_user`` for the users where it is positive."""
    return user_totals.where(F.col(metric) > 0).select("user_id", metric)


def top_climbers(user_totals: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` users from ``step_totals_per_user`` by altitude gain in feet."""
    return top_k(
        filter_users_with_positive(user_totals, "altitude_gain"),
        "altitude_gain",
        "user_id",
        k,
    )


def filter_points_in_cell(
    trackpoints: DataFrame,
    lat: float = LANDMARK_LAT,
    lon: float = LANDMARK_LON,
    decimals: int = STREET_DECIMALS,
) -> DataFrame:
    """Filter points to the grid cell containing a position (a rectangle, not a radius).

    The range predicate is logically redundant, but enables Parquet predicate pushdown.
    """
    cell_width = 10.0**-decimals
    for column, degrees in ((F.col("lat"), lat), (F.col("lon"), lon)):
        trackpoints = trackpoints.where(
            column.between(degrees - 2 * cell_width, degrees + 2 * cell_width)
            & (cell_number(column, decimals) == cell_number(F.lit(degrees), decimals))
        )
    return trackpoints


def get_activities_for_points(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each known activity referenced by ``points``, with its user."""
    return with_user(points.select("activity_id").distinct(), activities)


def users_at_location(
    activities: DataFrame,
    trackpoints: DataFrame,
    lat: float = LANDMARK_LAT,
    lon: float = LANDMARK_LON,
    decimals: int = STREET_DECIMALS,
) -> DataFrame:
    return get_distinct_users(
        get_activities_for_points(
            filter_points_in_cell(trackpoints, lat, lon, decimals), activities
        )
    )

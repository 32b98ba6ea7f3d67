"""Aggregations on a grid of rounded coordinates: density, flows, road speeds and home ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.analytics.tracks import (
    rename_to_activity_id,
    get_activity_users,
    get_timed_steps,
    trip_ends,
    with_user,
)
from trailmill.functions.geo import (
    CELL_COLUMNS,
    DISTRICT_DECIMALS,
    STREET_DECIMALS,
    cell_number,
    distance_km,
    grid_cell,
    has_valid_position,
)
from trailmill.functions.steps import is_usable, speed_kmh
from trailmill.functions.times import duration_seconds
from trailmill.operators.ranking import exact_median
from trailmill.sources.workspace import materialize

ZOOM_DECIMALS = (1, 2, 3)
ROAD_MODES = ("car", "taxi", "bus")


def count_points_per_cell(trackpoints: DataFrame, decimals: int) -> DataFrame:
    """Count valid positions per activity and cell, which greatly reduces downstream join input."""
    cells = trackpoints.where(has_valid_position()).withColumns(grid_cell(decimals))
    return cells.groupBy("activity_id", *CELL_COLUMNS).agg(
        F.count("*").alias("n_points")
    )


def build_heatmap(
    activities: DataFrame,
    trackpoints: DataFrame,
    zoom_levels: Sequence[int] = ZOOM_DECIMALS,
) -> DataFrame:
    """Count the points, activities and users per cell at several zoom levels.

    Points without a matching activity contribute only to ``n_points``. Each level is rounded from
    the original coordinates.
    """
    cells = [
        F.struct(
            F.lit(decimals).alias("decimals"),
            *[index.alias(name) for name, index in grid_cell(decimals).items()],
        )
        for decimals in zoom_levels
    ]
    visits = (
        trackpoints.where(has_valid_position())
        .select("activity_id", F.inline(F.array(*cells)))
        .groupBy("activity_id", "decimals", *CELL_COLUMNS)
        .count()
    )
    return (
        with_user(visits, activities, "left")
        .groupBy("decimals", *CELL_COLUMNS)
        .agg(
            F.sum("count").alias("n_points"),
            F.count("user_id").alias("n_activities"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def compute_origin_destination_flows(
    activities: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Return trip count, user count and median duration per origin-destination district pair."""
    flow_keys = ["from_lat", "from_lon", "to_lat", "to_lon"]
    trips = (
        trip_ends(trackpoints)
        .where(F.col("n_positions") >= 2)
        .join(rename_to_activity_id(activities), "activity_id")
        .select(
            *[
                cell_number(F.col(name), DISTRICT_DECIMALS).alias(name)
                for name in flow_keys
            ],
            "user_id",
            F.when(duration_seconds() >= 0, duration_seconds()).alias("seconds"),
        )
    )
    trips = materialize(trips, "trips")
    counts = trips.groupBy(*flow_keys).agg(
        F.count("*").alias("n_trips"), F.count_distinct("user_id").alias("n_users")
    )
    medians = exact_median(trips, flow_keys, "seconds").withColumnRenamed(
        "median", "median_seconds"
    )
    return counts.join(medians, flow_keys, "left")


def compute_road_speeds(
    activities: DataFrame, trackpoints: DataFrame, modes: Sequence[str] = ROAD_MODES
) -> DataFrame:
    """Return the speed of road traffic per district and hour, and its ratio to the all-day speed.

    Each step is attributed entirely to the district and hour in which it starts.
    """
    road_activities = activities.where(F.col("transportation_mode").isin(*modes))
    hourly = (
        get_timed_steps(trackpoints, road_activities)
        .withColumns(grid_cell(DISTRICT_DECIMALS, "prev_"))
        .groupBy(*CELL_COLUMNS, F.hour("prev_date_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("km").alias("km"),
            F.sum("seconds").alias("seconds"),
        )
    )
    district_window = Window.partitionBy(*CELL_COLUMNS)
    speed = speed_kmh(F.col("km"), F.col("seconds"))
    all_day_speed = speed_kmh(
        F.sum("km").over(district_window), F.sum("seconds").over(district_window)
    )
    return hourly.select(
        *CELL_COLUMNS,
        "hour_of_day",
        "n_steps",
        speed.alias("speed_kmh"),
        F.try_divide(speed, all_day_speed).alias("speed_ratio"),
    )


def compute_home_ranges(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Return each user's home cell and the RMS and maximum distance of their points from it.

    The home cell is the street cell visited on the most distinct days. Ties are broken by highest
    point count, then by smallest cell.
    """
    points = trackpoints.where(is_usable())
    visits = (
        points.withColumns(grid_cell(STREET_DECIMALS))
        .groupBy(
            "activity_id", *CELL_COLUMNS, F.col("date_time").cast("date").alias("day")
        )
        .count()
    )
    cells = (
        with_user(visits, activities)
        .groupBy("user_id", *CELL_COLUMNS)
        .agg(F.count_distinct("day").alias("n_days"), F.sum("count").alias("n_points"))
    )
    sort_key = F.struct(-F.col("n_days"), -F.col("n_points"), *CELL_COLUMNS, "n_days")
    home_cells = (
        cells.groupBy("user_id")
        .agg(F.min(sort_key).alias("base"), F.count("*").alias("n_cells"))
        .select("user_id", "base.cell_lat", "base.cell_lon", "base.n_days", "n_cells")
    )
    home_cells = materialize(home_cells, "bases")

    scale = 10**STREET_DECIMALS
    activity_homes = get_activity_users(activities).join(home_cells, "user_id")
    ranges = (
        points.join(materialize(activity_homes, "owners"), "activity_id")
        .withColumns(
            {
                "base_lat": F.col("cell_lat") / scale,
                "base_lon": F.col("cell_lon") / scale,
            }
        )
        .withColumn("km", distance_km("base_"))
        .groupBy("user_id")
        .agg(F.sqrt(F.avg(F.pow("km", 2))).alias("rms_km"), F.max("km").alias("max_km"))
    )
    return home_cells.join(ranges, "user_id")

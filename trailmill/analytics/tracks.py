"""Compute and aggregate steps between the consecutive points of an activity.

Points are sorted by ``id`` (recording order), since timestamps can be duplicated or out of order.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import has_valid_position, packed_cell
from trailmill.functions.steps import (
    FIX_COLUMNS,
    GAP_MINUTES,
    altitude_change,
    has_speed,
    is_gap,
    altitude_gain_feet,
    step_km,
    step_seconds,
)
from trailmill.functions.times import duration_seconds, start_year
from trailmill.operators.sequences import (
    AdjacentPairTotals,
    Sequences,
    position,
    sum_before,
)
from trailmill.sources.workspace import measured

# Key columns that identify each short or long piece from ``build_tracks``.
PIECE_KEY = ["activity_id", "piece"]

# Grouping columns for each level of the distance rollup.
_ROLLUP_LEVELS = {
    "user_mode_year": ["user_id", "transportation_mode", "year"],
    "user": ["user_id"],
    "mode_year": ["transportation_mode", "year"],
    "mode": ["transportation_mode"],
    "total": [],
}


def rename_to_activity_id(activities: DataFrame) -> DataFrame:
    """Rename ``id`` to ``activity_id`` to match the trackpoints' join key."""
    return activities.withColumnRenamed("id", "activity_id")


def get_activity_users(activities: DataFrame) -> DataFrame:
    return rename_to_activity_id(activities).select("activity_id", "user_id")


def with_user(df: DataFrame, activities: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``user_id`` of each row's activity. Unmatched rows are dropped by default."""
    return df.join(get_activity_users(activities), "activity_id", how).select(
        *df.columns, "user_id"
    )


def filter_points_by_activities(
    activities: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Keep the points that belong to one of the given activities."""
    activity_ids = measured(
        rename_to_activity_id(activities).select("activity_id"), "chosen"
    )
    return trackpoints.join(activity_ids, "activity_id", "left_semi").select(
        trackpoints.columns
    )


def filter_points_with_activity_id(trackpoints: DataFrame) -> DataFrame:
    return trackpoints.where(F.col("activity_id").isNotNull())


def build_tracks(
    trackpoints: DataFrame, activities: DataFrame | None = None
) -> Sequences:
    """Group points into one sequence per activity, ordered by ``id``.

    If ``activities`` is given, keep only their points and add ``transportation_mode``.
    """
    tracks = Sequences.of(
        filter_points_with_activity_id(trackpoints), ["activity_id"], ["id"]
    )
    if activities is None:
        return tracks
    return tracks.join(
        rename_to_activity_id(activities).select("activity_id", "transportation_mode")
    )


def build_steps(
    trackpoints: DataFrame, activities: DataFrame | None = None
) -> Sequences:
    """Return the ``build_tracks`` result with the previous point's position and timestamp added."""
    return build_tracks(trackpoints, activities).with_previous(
        "lat", "lon", "date_time"
    )


def aggregate_steps(
    trackpoints: DataFrame,
    row_totals: Mapping[str, tuple[Callable, Column]] | None = None,
    **step_sums: Column,
) -> DataFrame:
    """Sum ``step_sums`` over each activity's steps and aggregate ``row_totals`` over its points."""
    totals = AdjacentPairTotals(
        ["activity_id"], "id", FIX_COLUMNS, step_sums, row_totals or {}
    )
    return totals.of(filter_points_with_activity_id(trackpoints)).select(
        "activity_id", *step_sums, *totals.row_totals
    )


def compute_point_steps(trackpoints: DataFrame) -> DataFrame:
    """Return each point's sequence number in its activity and deltas from the previous point."""
    tracks = build_tracks(trackpoints).with_previous("id", *FIX_COLUMNS, seq=position())
    return tracks.rows.select(
        F.col("id").alias("point_id"),
        "activity_id",
        F.col("seq").cast("int"),
        F.col("prev_id").alias("prev_point_id"),
        step_km().alias("step_km"),
        step_seconds().alias("step_seconds"),
        altitude_change().alias("altitude_change"),
    )


def get_timed_steps(trackpoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the activities' steps that have a defined speed, with their ``km`` and ``seconds``."""
    steps = build_steps(trackpoints, activities).rows.where(has_speed())
    return steps.withColumns({"km": step_km(), "seconds": step_seconds()})


def get_cell_entries(trackpoints: DataFrame, decimals: int) -> Sequences:
    """Keep the valid positions at which a track starts or enters a ``cell`` from ``prev_cell``."""
    tracks = build_tracks(trackpoints.withColumn("cell", packed_cell(decimals)))
    cells = tracks.where(has_valid_position()).with_previous("cell")
    return cells.where(~F.col("cell").eqNullSafe(F.col("prev_cell")))


def trip_ends(trackpoints: DataFrame) -> DataFrame:
    """Return each activity's first and last valid position, as ``from_*`` and ``to_*``."""
    valid_points = filter_points_with_activity_id(trackpoints).where(
        has_valid_position()
    )
    return valid_points.groupBy("activity_id").agg(
        F.count("*").alias("n_positions"),
        F.max("id").alias("to_id"),
        *[F.min_by(axis, "id").alias(f"from_{axis}") for axis in ("lat", "lon")],
        *[F.max_by(axis, "id").alias(f"to_{axis}") for axis in ("lat", "lon")],
    )


def get_destinations(trackpoints: DataFrame) -> DataFrame:
    """Return each activity's last valid position, as ``point_id``, ``lat`` and ``lon``."""
    destinations = trip_ends(trackpoints).select(
        "activity_id", "to_id", "to_lat", "to_lon"
    )
    return destinations.toDF("activity_id", "point_id", "lat", "lon")


def summarise_activities(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Return point count, duration, distance, ascent, gap count and bounding box per activity."""
    bbox_aggs = {
        f"{name}_{axis}": (agg_func, F.when(has_valid_position(), F.col(axis)))
        for axis in ("lat", "lon")
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    step_sums = {
        "distance_km": step_km(),
        "ascent_feet": altitude_gain_feet(),
        "n_gaps": is_gap().cast("long"),
    }
    totals = aggregate_steps(
        trackpoints, {"n_points": (F.sum, F.lit(1)), **bbox_aggs}, **step_sums
    )
    return (
        rename_to_activity_id(activities)
        .join(totals, "activity_id", "left")
        .fillna(0, ["n_points", *step_sums])
        .select(
            "activity_id",
            "user_id",
            "transportation_mode",
            "n_points",
            duration_seconds().alias("duration_seconds"),
            *step_sums,
            *bbox_aggs,
        )
    )


def distance_rollup(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Return the distance per user, mode and start year, with subtotals and a grand total.

    ``level`` distinguishes subtotal rows from groups whose mode or year is null.
    """
    dimensions = _ROLLUP_LEVELS["user_mode_year"]
    base_totals = (
        rename_to_activity_id(activities)
        .join(
            aggregate_steps(trackpoints, distance_km=step_km()), "activity_id", "left"
        )
        .withColumn("year", start_year())
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n_activities"),
            F.sum("distance_km").alias("distance_km"),
        )
    )

    def nullify_if_rolled_up(dimension: str) -> Column:
        levels = [
            level
            for level, group_cols in _ROLLUP_LEVELS.items()
            if dimension in group_cols
        ]
        return F.when(F.col("level").isin(levels), F.col(dimension))

    exploded = base_totals.withColumn(
        "level", F.explode(F.lit(list(_ROLLUP_LEVELS)))
    ).withColumns(
        {dimension: nullify_if_rolled_up(dimension) for dimension in dimensions}
    )
    grand_total_placeholder = activities.sparkSession.range(1).select(
        F.lit("total").alias("level")
    )
    return (
        exploded.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            *[
                F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
                for metric in ("n_activities", "distance_km")
            ]
        )
    )


def summarise_runs(
    steps: Sequences, starts_run: Column, length_km: Column, *extra_aggs: Column
) -> DataFrame:
    """Split tracks where ``starts_run`` is true and return one row per run, with its ``run_no``."""
    start_flag = starts_run.cast("int")
    numbered_steps = steps.with_running(earlier_cuts=sum_before(start_flag)).rows
    run_no = (F.col("earlier_cuts") + start_flag + 1).cast("int").alias("run_no")
    return numbered_steps.groupBy("activity_id", run_no).agg(
        F.min("id").alias("first_point_id"),
        F.max("id").alias("last_point_id"),
        F.min_by("date_time", "id").alias("start_time"),
        F.max_by("date_time", "id").alias("end_time"),
        F.count("*").alias("n_points"),
        F.coalesce(F.sum(length_km), F.lit(0.0)).alias("distance_km"),
        *extra_aggs,
    )


def split_at_gaps(trackpoints: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Split each activity into trips at time gaps, excluding the distance across each gap."""
    follows_gap = is_gap(gap_minutes)
    trips = summarise_runs(
        build_steps(trackpoints), follows_gap, F.when(~follows_gap, step_km())
    )
    return trips.withColumnRenamed("run_no", "trip_no")

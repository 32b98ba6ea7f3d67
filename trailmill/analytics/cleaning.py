"""Track cleaning: GPS quality checks, altitude imputation and resampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import filter_points_with_activity_id, build_tracks
from trailmill.functions.geo import distance_km, wrap_longitude
from trailmill.functions.steps import GAP_MINUTES, is_usable, valid_altitude
from trailmill.functions.times import (
    MINUTE,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
)
from trailmill.operators.joins import stack
from trailmill.operators.sequences import (
    Sequences,
    following,
    last_known,
    max_before,
    next_known,
    position,
)
from trailmill.schemas import TRACKPOINTS
from trailmill.sources.target import Target

SPIKE_KM = 1.0
REJECTED_POINTS = "rejected_points"


def with_quality_verdicts(
    trackpoints: DataFrame, spike_km: float = SPIKE_KM
) -> DataFrame:
    """Add a data quality ``verdict`` column to the track points.

    Checks run in order, each considering only the points that passed the earlier ones:

    - ``no_activity``: the activity ID is null.
    - ``invalid``: the point has no timestamp or no valid position.
    - ``stale``: a preceding point has the same or a later timestamp.
    - ``spike``: the point is more than ``spike_km`` from both neighbours, which are within
      ``spike_km`` of each other.

    Points that pass every check are marked ``kept``.
    """
    is_in_order = F.col("latest").isNull() | (F.col("date_time") > F.col("latest"))
    initial_verdict = F.when(
        is_usable(), F.when(is_in_order, "kept").otherwise("stale")
    ).otherwise("invalid")
    tracks = (
        build_tracks(trackpoints)
        .with_running(latest=max_before(F.when(is_usable(), F.col("date_time"))))
        .transform(lambda points: points.withColumn("verdict", initial_verdict))
        .split_by("verdict")
        .with_previous(
            "lat",
            "lon",
            next_lat=following(F.col("lat")),
            next_lon=following(F.col("lon")),
        )
    )
    is_spike = (
        (F.col("verdict") == "kept")
        & F.col("prev_lat").isNotNull()
        & F.col("next_lat").isNotNull()
        & (distance_km("prev_") > spike_km)
        & (distance_km("next_") > spike_km)
        & (distance_km("prev_", "next_") <= spike_km)
    )
    verdict = F.when(is_spike, "spike").otherwise(F.col("verdict"))
    orphan_points = trackpoints.where(F.col("activity_id").isNull())
    return stack(
        tracks.rows.select(*trackpoints.columns, verdict.alias("verdict")),
        orphan_points.withColumn("verdict", F.lit("no_activity")),
    )


def write_clean_points(trackpoints: DataFrame, target: Target) -> DataFrame:
    """Write valid points to the track point table, quarantine the rest and return all verdicts."""
    destination = F.when(F.col("verdict") == "kept", TRACKPOINTS).otherwise(
        REJECTED_POINTS
    )
    columns_by_table = {
        TRACKPOINTS: trackpoints.columns,
        REJECTED_POINTS: [*trackpoints.columns, "verdict"],
    }
    with target.commit() as commit:
        commit.truncate(columns_by_table)
        commit.route(
            with_quality_verdicts(trackpoints).withColumn("table", destination),
            "table",
            columns_by_table,
        )
    valid_points = commit.read(TRACKPOINTS).withColumn("verdict", F.lit("kept"))
    all_points = stack(valid_points, commit.read(REJECTED_POINTS))
    return all_points.select(F.col("id").alias("point_id"), "activity_id", "verdict")


def fill_altitudes(trackpoints: DataFrame) -> DataFrame:
    """Impute missing and invalid altitudes, recording the source of each value in ``origin``.

    Gaps between two valid altitudes are linearly interpolated by row position. Leading gaps are
    backfilled and trailing gaps are forward-filled. If an activity has no valid altitude, its
    values are null with origin ``unknown``.
    """
    measured = valid_altitude()
    row_position = F.col("place")
    neighbour_columns = {
        f"{direction}_{name}": find_nearest(F.when(measured.isNotNull(), value))
        for direction, find_nearest in (("prev", last_known), ("next", next_known))
        for name, value in (("feet", measured), ("place", row_position))
    }
    tracks = (
        build_tracks(trackpoints)
        .with_running(place=position())
        .with_running(**neighbour_columns)
    )

    prev_offset = row_position - F.col("prev_place")
    next_offset = F.col("next_place") - row_position
    weighted_sum = F.col("prev_feet") * next_offset + F.col("next_feet") * prev_offset
    altitude_by_origin = {
        "measured": measured,
        "interpolated": _divide_half_even(weighted_sum, prev_offset + next_offset),
        "carried": F.coalesce("prev_feet", "next_feet"),
    }
    origins = [
        F.when(value.isNotNull(), origin)
        for origin, value in altitude_by_origin.items()
    ]
    return tracks.rows.select(
        F.col("id").alias("point_id"),
        "activity_id",
        F.coalesce(*altitude_by_origin.values()).cast("int").alias("altitude"),
        F.coalesce(*origins, F.lit("unknown")).alias("origin"),
    )


def _divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide using exact integer arithmetic, rounding half to even. Requires a positive divisor."""
    remainder = F.pmod(dividend, divisor)
    quotient = F.call_function("div", dividend - remainder, divisor)
    return quotient + (remainder * 2 + quotient.bitwiseAND(1) > divisor).cast("long")


def resample(trackpoints: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Resample each activity's positions to whole minutes using linear interpolation.

    Gaps of ``gap_minutes`` or longer are not interpolated. Points are ordered by timestamp rather
    than ID, and equal timestamps are deduplicated by keeping the first recorded point (lowest ID).
    """
    points = filter_points_with_activity_id(trackpoints).withColumn(
        "second", epoch_seconds(F.col("date_time"))
    )
    steps = (
        Sequences.of(points, ["activity_id"], ["second"])
        .where(is_usable())
        .merge_ties(*[F.min_by(axis, "id").alias(axis) for axis in ("lat", "lon")])
        .with_previous("second", "lat", "lon")
    )

    second = F.col("second")
    prev_second = F.col("prev_second")
    minute = F.col("minute")
    interval_start = F.when(
        second - prev_second < gap_minutes * MINUTE, prev_second
    ).otherwise(second - 1)
    first_minute = floor_to(interval_start, MINUTE) + MINUTE
    last_minute = floor_to(second, MINUTE)
    minute_grid = steps.rows.withColumn(
        "minute",
        F.explode(
            F.when(
                first_minute <= last_minute,
                F.sequence(first_minute, last_minute, F.lit(MINUTE)),
            )
        ),
    )

    is_measured = minute == second
    fraction = (minute - prev_second) / (second - prev_second)
    lat = F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * fraction
    lon_delta = F.col("lon") - F.col("prev_lon")
    wrapped_lon_delta = F.when(
        F.abs(lon_delta) > 180, wrap_longitude(lon_delta)
    ).otherwise(lon_delta)
    lon = wrap_longitude(F.col("prev_lon") + wrapped_lon_delta * fraction)
    return minute_grid.select(
        "activity_id",
        from_epoch_seconds(minute).alias("minute_time"),
        F.when(is_measured, F.col("lat")).otherwise(lat).alias("lat"),
        F.when(is_measured, F.col("lon")).otherwise(lon).alias("lon"),
        is_measured.alias("is_measured"),
    )

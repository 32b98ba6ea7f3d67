"""Metrics between consecutive track points. The previous point's columns are prefixed ``prev_``.

Invalid points are not skipped: a metric that depends on an invalid value is null for both the
incoming and the outgoing step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmill.functions.geo import distance_km, has_valid_position
from trailmill.functions.times import HOUR, MINUTE, seconds_between

# Sentinel value that GPS loggers write for a missing altitude.
INVALID_ALTITUDE = -777
GAP_MINUTES = 5

FIX_COLUMNS = ["lat", "lon", "altitude", "date_time"]


def is_usable() -> Column:
    """Check whether a point has both a timestamp and a valid position."""
    return F.col("date_time").isNotNull() & has_valid_position()


def valid_altitude(prefix: str = "") -> Column:
    altitude = F.col(f"{prefix}altitude")
    return F.when(altitude != INVALID_ALTITUDE, altitude.cast("long"))


def step_km() -> Column:
    return F.when(
        has_valid_position("prev_") & has_valid_position(), distance_km("prev_")
    )


def step_seconds() -> Column:
    return seconds_between(F.col("prev_date_time"), F.col("date_time"))


def altitude_change() -> Column:
    return valid_altitude() - valid_altitude("prev_")


def altitude_gain_feet() -> Column:
    """Return the altitude gain in feet, or 0 for a descent or a missing altitude."""
    return F.greatest(altitude_change(), F.lit(0))


def is_gap(minutes: int = GAP_MINUTES) -> Column:
    """Check whether at least ``minutes`` elapsed since the previous point. Never null."""
    return F.coalesce(step_seconds() >= minutes * MINUTE, F.lit(False))


def has_speed() -> Column:
    """Check for valid positions and a positive elapsed time below the gap threshold."""
    has_valid_interval = step_seconds().between(1, GAP_MINUTES * MINUTE - 1)
    return has_valid_position("prev_") & has_valid_position() & has_valid_interval


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the elapsed time is zero."""
    return F.try_divide(km * HOUR, seconds)

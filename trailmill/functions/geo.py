"""Geospatial helpers for coordinates, distances and grid cells.

A position is a pair of columns, ``<prefix>lat`` and ``<prefix>lon``, identified by its prefix.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000

# Grid precision in decimal places: street cells are about 100 m wide and district cells about 1 km.
STREET_DECIMALS = 3
DISTRICT_DECIMALS = 2

CELL_COLUMNS = ["cell_lat", "cell_lon"]
AXES = ["x", "y", "z"]

# Added to search ranges so that floating-point error never excludes a candidate.
EPSILON_M = 1e-6

_LON_OFFSET = 1 << 31


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range. NaN is out of range, and nulls propagate."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def has_valid_position(prefix: str = "") -> Column:
    return is_valid_position(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180)."""
    wrapped = F.when(degrees >= 180, degrees - 360).when(degrees < -180, degrees + 360)
    return wrapped.otherwise(degrees)


def distance_km(start_prefix: str, end_prefix: str = "") -> Column:
    """Return the great-circle distance between two valid positions."""
    return haversine_km(
        *[
            F.col(prefix + axis)
            for prefix in (start_prefix, end_prefix)
            for axis in ("lat", "lon")
        ]
    )


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def distance_m(start_prefix: str, end_prefix: str = "") -> Column:
    return distance_km(start_prefix, end_prefix) * 1000


def to_cartesian(prefix: str = "") -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in metres.

    A grid over these axes needs no special handling at the poles or the antimeridian, and the
    difference along any axis never exceeds the great-circle distance.
    """
    lat = F.radians(f"{prefix}lat")
    lon = F.radians(f"{prefix}lon")
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    coords = [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_M,
    ]
    return {prefix + axis: coord for axis, coord in zip(AXES, coords)}


def length(components: list[Column]) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(reduce(add, [F.pow(component, 2) for component in components]))


def bounding_box(axes: Iterable[str] = AXES) -> list[Column]:
    """Return min and max aggregates for each axis, named ``low_<axis>`` and ``high_<axis>``."""
    agg_funcs = {"low": F.min, "high": F.max}
    return [
        agg_func(axis).alias(f"{bound}_{axis}")
        for axis in axes
        for bound, agg_func in agg_funcs.items()
    ]


def max_box_distance(prefix_a: str, prefix_b: str) -> Column:
    """Return the maximum Euclidean distance between two bounding boxes, identified by prefix."""

    def max_delta(high_prefix: str, low_prefix: str, axis: str) -> Column:
        return F.col(f"{high_prefix}high_{axis}") - F.col(f"{low_prefix}low_{axis}")

    return length(
        [
            F.greatest(
                max_delta(prefix_a, prefix_b, axis), max_delta(prefix_b, prefix_a, axis)
            )
            for axis in AXES
        ]
    )


def chord_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )


def cell_number(degrees: Column, decimals: int) -> Column:
    """Scale a coordinate by ``10**decimals`` and round half to even."""
    return F.rint(degrees * float(10**decimals)).try_cast("long")


def grid_cell(decimals: int, prefix: str = "") -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices of a position."""
    return {
        f"cell_{axis}": cell_number(F.col(prefix + axis), decimals)
        for axis in ("lat", "lon")
    }


def pack_cell(cell_lat: Column, cell_lon: Column) -> Column:
    """Encode a grid cell as a 64-bit integer that sorts by ``cell_lat``, then ``cell_lon``."""
    return F.shiftleft(cell_lat.cast("long"), 32).bitwiseOR(
        cell_lon.cast("long") + _LON_OFFSET
    )


def unpack_cell(packed: Column, prefix: str = "cell_") -> list[Column]:
    """Decode a ``pack_cell`` value into ``<prefix>lat`` and ``<prefix>lon``."""
    return [
        F.shiftright(packed, 32).alias(f"{prefix}lat"),
        (packed.bitwiseAND(0xFFFFFFFF) - _LON_OFFSET).alias(f"{prefix}lon"),
    ]


def packed_cell(decimals: int, prefix: str = "") -> Column:
    """Return the grid cell of a valid position, encoded as a 64-bit integer."""
    return pack_cell(**grid_cell(decimals, prefix))

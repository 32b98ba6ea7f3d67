"""Visits to places of interest, matched by radius or polygon, and trip destination analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import get_destinations, build_tracks, with_user
from trailmill.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    EPSILON_M,
    distance_m,
    has_valid_position,
    to_cartesian,
    is_valid_position,
)
from trailmill.operators.density import density_clusters
from trailmill.operators.joins import BoxIndex, Extent
from trailmill.operators.nearest import join_nearest_site
from trailmill.operators.sequences import position

CLUSTER_METRES = 100.0
CLUSTER_MIN_TRIPS = 4

_FINEST_CELL_M = 1_000
_FINEST_CELL_DEGREES = 0.01


def join_places_within_radius(points: DataFrame, places: DataFrame) -> DataFrame:
    """Join each point to every ``place_id`` whose radius contains it. Supports streaming points."""
    circles = (
        _get_place_centres(places)
        .where(_has_radius())
        .withColumns(to_cartesian("site_"))
    )
    radius = F.least("radius_m", F.lit(2 * EARTH_RADIUS_M)) + EPSILON_M
    centre = [F.col(f"site_{axis}") for axis in AXES]
    index = BoxIndex(
        circles,
        [Extent(coord - radius, coord + radius) for coord in centre],
        _FINEST_CELL_M,
    )
    return (
        index.join(points.where(has_valid_position()).withColumns(to_cartesian()), AXES)
        .where(distance_m("site_") <= F.col("radius_m"))
        .select("place_id", *points.columns)
    )


def summarise_place_visitors(
    activities: DataFrame, trackpoints: DataFrame, places: DataFrame
) -> DataFrame:
    """Return per-user counts and first and last timestamps within each place's radius."""
    visits = (
        join_places_within_radius(trackpoints, places)
        .groupBy("place_id", "activity_id")
        .agg(
            F.count("*").alias("n_points"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )
    return (
        with_user(visits, activities)
        .groupBy("place_id", "user_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_activities"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_boundary_visits(trackpoints: DataFrame, places: DataFrame) -> DataFrame:
    """Return each run of consecutive valid track positions inside a place's boundary polygon.

    Latitude and longitude are treated as planar coordinates. A polygon must have at least three
    vertices, all of them valid.
    """
    is_valid_polygon = (F.size("boundary") >= 3) & F.forall(
        "boundary", lambda vertex: is_valid_position(vertex["lat"], vertex["lon"])
    )
    polygons = places.where(is_valid_polygon).select("place_id", "boundary")
    boxes = polygons.select(
        "place_id",
        *[
            F.array_min(f"boundary.{axis}").alias(f"low_{axis}")
            for axis in ("lat", "lon")
        ],
        *[
            F.array_max(f"boundary.{axis}").alias(f"high_{axis}")
            for axis in ("lat", "lon")
        ],
    )
    extents = [
        Extent(F.col(f"low_{axis}"), F.col(f"high_{axis}")) for axis in ("lat", "lon")
    ]
    index = BoxIndex(boxes, extents, _FINEST_CELL_DEGREES)

    def join_containing_polygons(points: DataFrame) -> DataFrame:
        candidates = index.join(points, ["lat", "lon"]).join(polygons, "place_id")
        return candidates.where(_is_inside_polygon(F.col("boundary"))).drop("boundary")

    matched_points = (
        build_tracks(trackpoints)
        .where(has_valid_position())
        .with_running(seq=position())
        .transform(join_containing_polygons)
        .split_by("place_id")
        .with_running(seq_inside=position())
    )
    # Gaps and islands: both row numbers advance during a visit, so their difference identifies it.
    visit_id = (F.col("seq") - F.col("seq_inside")).alias("visit")
    visits = matched_points.rows.groupBy("activity_id", "place_id", visit_id).agg(
        F.min("id").alias("first_point_id"),
        F.max("id").alias("last_point_id"),
        F.min_by("date_time", "id").alias("entered_at"),
        F.max_by("date_time", "id").alias("left_at"),
        F.count("*").alias("n_points"),
    )
    key_columns = ["place_id", "first_point_id"]
    return visits.select(*key_columns, *visits.drop(*key_columns, "visit").columns)


def find_nearest_places(trackpoints: DataFrame, places: DataFrame) -> DataFrame:
    """Return the nearest place to each trip's destination, with no distance limit."""
    nearest = join_nearest_site(
        get_destinations(trackpoints),
        "activity_id",
        _get_place_centres(places),
        "place_id",
    )
    is_within_radius = _has_radius() & (F.col("distance_m") <= F.col("radius_m"))
    return nearest.select(
        "activity_id",
        "point_id",
        "place_id",
        "distance_m",
        F.coalesce(is_within_radius, F.lit(False)).alias("within_radius"),
    )


def cluster_destinations(
    trackpoints: DataFrame,
    radius_m: float = CLUSTER_METRES,
    min_trips: int = CLUSTER_MIN_TRIPS,
) -> DataFrame:
    """Find popular destinations by density-based clustering of trip end positions."""
    return density_clusters(
        get_destinations(trackpoints), "activity_id", radius_m, min_trips
    )


def _get_place_centres(places: DataFrame) -> DataFrame:
    valid_places = places.where(has_valid_position()).select(
        "place_id", "radius_m", "lat", "lon"
    )
    return valid_places.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def _has_radius() -> Column:
    return (F.col("radius_m") >= 0) & ~F.isnan("radius_m")


def _is_inside_polygon(vertices: Column) -> Column:
    """Test containment by ray casting: an eastward ray must cross an odd number of edges."""
    lat, lon = F.col("lat"), F.col("lon")

    def ray_crosses_edge(start: Column, i: Column) -> Column:
        end = vertices[(i + 1) % F.size(vertices)]
        fraction = (lat - start["lat"]) / (end["lat"] - start["lat"])
        crossing_lon = start["lon"] + (end["lon"] - start["lon"]) * fraction
        return F.when((start["lat"] > lat) != (end["lat"] > lat), lon < crossing_lon)

    return F.size(F.filter(vertices, ray_crosses_edge)) % 2 == 1

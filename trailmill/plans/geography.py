"""Geospatial jobs: maps, places of interest, user encounters and graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.analytics import (
    corridors,
    encounters,
    geojson,
    maps,
    masking,
    networks,
    places,
)
from trailmill.analytics.encounters import (
    MEETING_METRES,
    MEETING_SECONDS,
    find_meetings,
)
from trailmill.analytics.questions import FOCUS_USER, LANDMARK_LAT, LANDMARK_LON
from trailmill.schemas import ACTIVITIES, TRACKPOINTS
from trailmill.sources.tables import read_recordings, read_table, read_tables
from trailmill.sources.target import Target
from trailmill.sources.workspace import new_folder_path


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points, activities and users per grid cell at three zoom levels."""
    return maps.build_heatmap(*read_recordings(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, user count and median duration per origin-destination district pair."""
    return maps.compute_origin_destination_flows(*read_recordings(spark, data_dir))


def road_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed of cars, taxis and buses per district and hour of the day."""
    return maps.compute_road_speeds(*read_recordings(spark, data_dir))


def user_home_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's home cell and their RMS and maximum distance from it."""
    return maps.compute_home_ranges(*read_recordings(spark, data_dir))


def place_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users seen within each place's radius, with counts and first and last timestamps."""
    return places.summarise_place_visitors(
        *read_tables(spark, data_dir, ACTIVITIES, TRACKPOINTS, "places")
    )


def place_boundary_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entry into and exit from a place's boundary polygon."""
    return places.find_boundary_visits(
        *read_tables(spark, data_dir, TRACKPOINTS, "places")
    )


def nearest_place_to_trip_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip's destination as the place nearest to its last valid position."""
    return places.find_nearest_places(
        *read_tables(spark, data_dir, TRACKPOINTS, "places")
    )


def trip_end_clusters(
    spark: SparkSession,
    data_dir: str,
    metres: float = places.CLUSTER_METRES,
    min_trips: int = places.CLUSTER_MIN_TRIPS,
) -> DataFrame:
    """Find popular destinations by density-based clustering of trip end points."""
    return places.cluster_destinations(
        read_table(spark, data_dir, TRACKPOINTS), metres, min_trips
    )


def close_encounters(
    spark: SparkSession,
    data_dir: str,
    metres: float = MEETING_METRES,
    seconds: int = MEETING_SECONDS,
) -> DataFrame:
    """Find the pairs of users who were in the same place at the same time."""
    meetings = find_meetings(*read_recordings(spark, data_dir), metres, seconds)
    return encounters.summarise_meetings_by_pair(meetings)


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the encounter graph."""
    activities, trackpoints = read_recordings(spark, data_dir)
    return encounters.find_encounter_groups(
        activities, find_meetings(activities, trackpoints)
    )


def contact_chain(
    spark: SparkSession, data_dir: str, source: str = FOCUS_USER
) -> DataFrame:
    """Trace a user's direct and indirect contacts, with the earliest time each is reachable."""
    return encounters.trace_contacts(
        find_meetings(*read_recordings(spark, data_dir)), source
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, min_users: int = networks.HOTSPOT_MIN_USERS
) -> DataFrame:
    """Merge adjacent cells with at least ``min_users`` distinct users into hotspot regions."""
    return networks.find_hotspot_regions(*read_recordings(spark, data_dir), min_users)


def cell_rank(
    spark: SparkSession, data_dir: str, iterations: int = networks.PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each grid cell's PageRank in the graph of recorded cell transitions."""
    return networks.compute_cell_pagerank(
        read_table(spark, data_dir, TRACKPOINTS), iterations
    )


def travel_time_to_centre(
    spark: SparkSession,
    data_dir: str,
    lat: float = LANDMARK_LAT,
    lon: float = LANDMARK_LON,
) -> DataFrame:
    """Compute the shortest travel time from each district to a landmark over the trip graph."""
    return networks.compute_travel_times_to(
        read_table(spark, data_dir, TRACKPOINTS), lat, lon
    )


def frequent_routes(
    spark: SparkSession, data_dir: str, min_users: int = corridors.MIN_USERS
) -> DataFrame:
    """Find district sequences travelled by at least ``min_users`` users, with no maximum length."""
    return corridors.find_frequent_routes(*read_recordings(spark, data_dir), min_users)


def export_tracks_geojson(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every track as a GeoJSON feature and read back the exported positions."""
    output_dir = target or new_folder_path(spark, "geojson")
    geojson.write_features(*read_recordings(spark, data_dir), output_dir)
    return geojson.read_positions(spark, output_dir)


def publish_masked_tracks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    radius_m: float = masking.END_RADIUS_M,
    min_users: int = masking.MIN_USERS,
) -> DataFrame:
    """Write masked, low-precision tracks and report why each point was published or suppressed."""
    recordings = read_recordings(spark, data_dir)
    return masking.publish_masked(
        *recordings, Target(spark, target), radius_m, min_users
    )

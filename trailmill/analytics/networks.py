"""Graph analytics on grid cells: hotspot regions, centrality and travel times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.maps import count_points_per_cell
from trailmill.analytics.questions import LANDMARK_LAT, LANDMARK_LON
from trailmill.analytics.tracks import (
    get_cell_entries,
    filter_points_with_activity_id,
    with_user,
)
from trailmill.functions.geo import (
    CELL_COLUMNS,
    DISTRICT_DECIMALS,
    STREET_DECIMALS,
    cell_number,
    pack_cell,
    packed_cell,
    unpack_cell,
)
from trailmill.functions.steps import is_usable
from trailmill.functions.times import seconds_between
from trailmill.operators.components import with_components
from trailmill.operators.pagerank import pagerank
from trailmill.operators.paths import shortest_paths
from trailmill.sources.workspace import materialize

HOTSPOT_MIN_USERS = 3
PAGERANK_ITERATIONS = 20

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def find_hotspot_regions(
    activities: DataFrame, trackpoints: DataFrame, min_users: int = HOTSPOT_MIN_USERS
) -> DataFrame:
    """Merge adjacent street cells with at least ``min_users`` distinct users into regions.

    A region is identified by its smallest cell, ordered by latitude and then longitude.
    """
    lat, lon = F.col("cell_lat"), F.col("cell_lon")
    hotspots = (
        with_user(count_points_per_cell(trackpoints, STREET_DECIMALS), activities)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count_distinct("user_id").alias("n_users"))
        .where(F.col("n_users") >= min_users)
        .withColumn("cell", pack_cell(lat, lon))
    )
    hotspots = materialize(hotspots, "busy-cells")
    neighbours = F.array(
        *[pack_cell(lat + d_lat, lon + d_lon) for d_lat, d_lon in _NEIGHBOUR_OFFSETS]
    )
    edges = hotspots.select(
        F.col("cell").alias("src"), F.explode(neighbours).alias("dst")
    ).join(hotspots.select(F.col("cell").alias("dst")), "dst", "left_semi")
    return with_components(hotspots, "cell", edges).select(
        *CELL_COLUMNS,
        "n_users",
        *unpack_cell(F.col("component"), "region_"),
        F.col("component_size").alias("region_size"),
    )


def compute_cell_pagerank(
    trackpoints: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Score street cells by PageRank over the recorded cell-to-cell transitions."""
    entries = get_cell_entries(trackpoints, STREET_DECIMALS).rows
    transitions = (
        entries.where(F.col("prev_cell").isNotNull())
        .groupBy(F.col("prev_cell").alias("src"), F.col("cell").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(transitions, iterations).select(
        *unpack_cell(F.col("node")), "score"
    )


def compute_travel_times_to(
    trackpoints: DataFrame, lat: float = LANDMARK_LAT, lon: float = LANDMARK_LON
) -> DataFrame:
    """Return the shortest travel time from each district to the one containing ``lat``, ``lon``.

    Paths chain recorded trips. A trip can be entered at any point but must be followed to its end.
    """
    points = filter_points_with_activity_id(trackpoints).where(is_usable())
    points = points.withColumn("cell", packed_cell(DISTRICT_DECIMALS))
    destinations = points.groupBy("activity_id").agg(
        F.max_by("cell", "id").alias("end_cell"),
        F.max_by("date_time", "id").alias("end_time"),
    )
    # The search starts at the target, so the edges point against the direction of travel.
    edges = (
        points.join(materialize(destinations, "ends"), "activity_id")
        .where(
            (F.col("date_time") < F.col("end_time"))
            & (F.col("cell") != F.col("end_cell"))
        )
        .groupBy(F.col("end_cell").alias("src"), F.col("cell").alias("dst"))
        .agg(
            F.min(seconds_between(F.col("date_time"), F.col("end_time"))).alias(
                "weight"
            )
        )
    )
    target = pack_cell(
        *[cell_number(F.lit(degrees), DISTRICT_DECIMALS) for degrees in (lat, lon)]
    )
    return shortest_paths(edges, target).select(
        *unpack_cell(F.col("node")),
        F.col("cost").alias("total_seconds"),
        F.col("hops").cast("int").alias("n_links"),
    )

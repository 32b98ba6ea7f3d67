"""Exact grid-based DBSCAN on the sphere, avoiding pairwise comparisons in dense regions.

Space is divided into cubic cells small enough that any two points in a cell are neighbours (Gan
and Tao, "DBSCAN Revisited", SIGMOD 2015). Only points in sparse cells run a neighbour search, so
each point is a candidate for a bounded number of others. All points in a dense cell are core
points of the same cluster, and a single pair of neighbours is enough to connect two dense cells.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import AXES, EPSILON_M, chord_m, to_cartesian, length
from trailmill.operators.components import connected_components
from trailmill.operators.joins import join_lookup, stack, with_prefix
from trailmill.sources.workspace import materialize

# Two boxes with at most this many location pairs are compared by brute force.
_MAX_BRUTE_FORCE_PAIRS = 4_096
# Subdivisions per axis when the bounding-box test is inconclusive.
_SUBDIVISIONS = 4


def density_clusters(
    points: DataFrame, id_column: str, metres: float, min_points: int
) -> DataFrame:
    """Cluster points by ``lat`` and ``lon``, assigning each a ``role`` and a ``cluster_id``.

    A ``core`` point has at least ``min_points`` points within ``metres``, including itself.
    Connected core points form a cluster, identified by their smallest id. A ``border`` point gets
    the smallest cluster id among its core neighbours. All other points are ``noise``.
    """
    radius = chord_m(metres)
    cell_size = (radius - EPSILON_M) / math.sqrt(3)
    points = materialize(points.select(id_column, "lat", "lon"), "points")
    locations = materialize(
        _merge_coincident_points(points, id_column, cell_size, min_points), "spots"
    )

    neighbours = _join_within_distance(
        locations.where(~F.col("is_crowded")), locations, radius
    )
    neighbours = materialize(
        neighbours.select("a_spot", "a_cube", "b_spot", "b_cube", "b_weight"),
        "neighbours",
    )
    sparse_cores = (
        neighbours.groupBy(F.col("a_spot").alias("spot"), F.col("a_cube").alias("cube"))
        .agg(F.sum("b_weight").alias("n_neighbours"))
        .where(F.col("n_neighbours") >= min_points)
    )
    dense_locations = locations.where("is_crowded")
    cores = materialize(
        stack(*[df.select("spot", "cube") for df in (sparse_cores, dense_locations)]),
        "cores",
    )

    edges_to_core = neighbours.join(
        with_prefix(cores, "b_"), ["b_spot", "b_cube"], "left_semi"
    )
    core_edges = edges_to_core.join(with_prefix(cores, "a_"), "a_spot", "left_semi")
    cell_edges = stack(
        core_edges.select("a_cube", "b_cube"),
        *_link_dense_cells(dense_locations, cell_size, radius),
    )
    clusters = connected_components(cell_edges.distinct().toDF("src", "dst")).toDF(
        "cube", "component"
    )

    border_edges = edges_to_core.join(with_prefix(cores, "a_"), "a_spot", "left_anti")
    members = stack(
        cores.withColumn("role", F.lit("core")),
        border_edges.select("a_spot", "b_cube", F.lit("border")).toDF(
            "spot", "cube", "role"
        ),
    )
    roles = (
        members.join(clusters, "cube", "left")
        .groupBy("spot", "role")
        .agg(F.min(F.coalesce("component", "cube")).alias("cluster_id"))
    )
    return points.join(locations.join(roles, "spot"), ["lat", "lon"], "left").select(
        id_column, F.coalesce("role", F.lit("noise")).alias("role"), "cluster_id"
    )


def _grid_columns(cell_size: float) -> dict[str, Column]:
    return {f"grid_{axis}": F.floor(F.col(axis) / cell_size) for axis in AXES}


def _merge_coincident_points(
    points: DataFrame, id_column: str, cell_size: float, min_points: int
) -> DataFrame:
    """Deduplicate coincident points into weighted locations and flag those in dense cells.

    Locations (``spot``) and dense cells (``cube``) are identified by their smallest point id.
    Each location in a sparse cell is treated as its own cell.
    """
    grid = _grid_columns(cell_size)
    locations = (
        points.groupBy("lat", "lon")
        .agg(F.min(id_column).alias("spot"), F.count("*").alias("weight"))
        .withColumns(to_cartesian())
        .withColumns(grid)
    )
    cells = locations.groupBy(*grid).agg(
        F.min("spot").alias("cube"), (F.sum("weight") >= min_points).alias("is_crowded")
    )
    cell_id = F.when(F.col("is_crowded"), F.col("cube")).otherwise(F.col("spot"))
    return (
        join_lookup(locations, cells, list(grid))
        .drop(*grid)
        .withColumn("cube", cell_id)
    )


def _pair_distance() -> Column:
    return length([F.col(f"a_{axis}") - F.col(f"b_{axis}") for axis in AXES])


def _join_within_distance(
    queries: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join each query point (``a_*``) to the candidates (``b_*``) within ``radius``."""
    cell_size = 2 * radius
    grid = _grid_columns(cell_size)
    for name, axis in zip(grid, AXES):
        first, last = (
            F.floor((F.col(axis) + sign * (radius + EPSILON_M)) / cell_size)
            for sign in (-1, 1)
        )
        queries = queries.withColumn(name, F.explode(F.sequence(first, last)))
    indexed = with_prefix(candidates.withColumns(grid), "b_", *grid)
    return (
        with_prefix(queries, "a_", *grid)
        .join(indexed, list(grid))
        .where(_pair_distance() <= radius)
    )


def _with_box_id(locations: DataFrame, cell_size: float) -> DataFrame:
    """Add ``box``: the grid cell of width ``cell_size`` that contains each location."""
    return locations.withColumn(
        "box",
        F.struct(
            *[index.alias(name) for name, index in _grid_columns(cell_size).items()]
        ),
    )


def _summarise_boxes(locations: DataFrame, cell_size: float) -> DataFrame:
    """Return each box with its ``parent``, location count, bounds and a representative location."""
    boxes = (
        _with_box_id(locations, cell_size)
        .groupBy("cube", "box")
        .agg(
            F.count("*").alias("size"),
            *[F.min_by(axis, "spot").alias(axis) for axis in AXES],
            *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        )
    )
    parent = [
        F.floor(F.col("box")[name] / _SUBDIVISIONS).alias(name)
        for name in _grid_columns(cell_size)
    ]
    return boxes.withColumn("parent", F.struct(*parent))


def _min_box_distance() -> Column:
    """Return the minimum distance between two bounding boxes."""

    def axis_gap(left: str, right: str, axis: str) -> Column:
        return F.col(f"{left}_low_{axis}") - F.col(f"{right}_high_{axis}")

    return length(
        [
            F.greatest(axis_gap("a", "b", x), axis_gap("b", "a", x), F.lit(0))
            for x in AXES
        ]
    )


def _link_dense_cells(
    dense_locations: DataFrame, cell_size: float, radius: float
) -> Iterator[DataFrame]:
    """Find the pairs of dense cells connected by at least one pair of neighbours.

    Two boxes connect their cells if their representative locations are neighbours, and are pruned
    if their bounds are more than ``radius`` apart. Of the remaining pairs, small ones are compared
    by brute force, and large ones are subdivided and checked again.
    """
    cell_columns = ["a_cube", "b_cube"]
    boxes = _summarise_boxes(dense_locations, cell_size)
    pairs = _join_within_distance(boxes, boxes, 3 * radius).where(
        F.col("a_cube") < F.col("b_cube")
    )
    while True:
        candidates = pairs.where(_min_box_distance() <= radius).select(
            *cell_columns,
            "a_box",
            "b_box",
            (_pair_distance() <= radius).alias("is_linked"),
            (F.col("a_size") <= _MAX_BRUTE_FORCE_PAIRS / F.col("b_size")).alias(
                "is_small"
            ),
        )
        candidates = materialize(candidates, "boxes")
        linked = candidates.where("is_linked").select(*cell_columns)
        unresolved = candidates.join(linked, cell_columns, "left_anti").drop(
            *cell_columns
        )
        location_pairs = _expand_to_member_pairs(
            unresolved.where("is_small"),
            _with_box_id(dense_locations, cell_size),
            "box",
        )
        yield stack(
            linked,
            location_pairs.where(_pair_distance() <= radius).select(*cell_columns),
        )

        large_pairs = unresolved.where(~F.col("is_small")).select("a_box", "b_box")
        if large_pairs.isEmpty():
            return
        cell_size /= _SUBDIVISIONS
        pairs = _expand_to_member_pairs(
            large_pairs.toDF("a_parent", "b_parent"),
            _summarise_boxes(dense_locations, cell_size),
            "parent",
        )


def _expand_to_member_pairs(
    pairs: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Expand each pair of keys into the cross product of their members."""
    for prefix in ("a_", "b_"):
        pairs = pairs.join(with_prefix(members, prefix), prefix + key)
    return pairs

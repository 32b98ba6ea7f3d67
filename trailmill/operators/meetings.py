"""Spatiotemporal proximity join between tracks of different owners.

Each point is assigned to every space-time grid cell within half the search range, so nearby points
share the cell containing their midpoint. Three steps then reduce the number of comparisons. Cells
with a single owner are dropped. Identical tracks are deduplicated into one ``shape``. Owners are
paired by their bounding boxes within a cell, so points of the same owner are never compared.

A track's points are grouped into small bounding boxes, and two owners' boxes are joined in tiles to
spread a dense owner pair across many tasks. Sparse cells skip tiling and join their boxes directly.
Box pairs that are entirely within range need no point distances; for the rest, the search for each
point stops at its first match. Point pairs are never expanded into rows.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    EPSILON_M,
    haversine_km,
    bounding_box,
    chord_m,
    max_box_distance,
    to_cartesian,
)
from trailmill.operators.joins import join_with_fanout, join_lookup, with_prefix
from trailmill.operators.sequences import Sequences, block_index, position
from trailmill.sources.workspace import materialize

# Grid cell width as a multiple of the search range.
_CELL_RANGES = 4
# Approximate number of owners per tile when joining owners.
_TILE_OWNERS = 256
# Maximum number of points per box, and approximate number of boxes per tile.
_BOX_POINTS = 128
_BOXES_PER_TILE = 24
# A cell with more boxes than this is dense.
_MAX_SPARSE_CELL_BOXES = 96

_POINT_COLUMNS = ["lat", "lon", "time"]


class Encounters(NamedTuple):
    """Encounters between shapes, where a shape represents a group of identical tracks.

    ``moments`` has ``a_shape``, ``b_shape`` (at least ``a_shape``) and the ``time`` of the later of
    two nearby points; it may contain duplicates. ``owners`` has one row per ``shape`` and
    ``owner``, with the owner's ``n_tracks`` of that shape and the shape's ``n_owners``.
    """

    moments: DataFrame
    owners: DataFrame

    def between_owners(self, shape_pairs: DataFrame) -> DataFrame:
        """Expand each shape pair into the corresponding pairs of different owners.

        ``a_owner`` sorts before ``b_owner``, and ``n_track_pairs`` counts their pairs of tracks.
        """
        owner_counts = self.owners.select("shape", "n_owners").distinct()
        left = (
            join_lookup(
                shape_pairs, owner_counts.toDF("b_shape", "n_owners"), "b_shape"
            )
            .join(with_prefix(self.owners, "a_"), "a_shape")
            .withColumn("b_tile", _tile_index("a_owner"))
        )
        right = with_prefix(
            self.owners.withColumn("tile", _explode_tile_indices()), "b_"
        )
        a, b = F.col("a_owner"), F.col("b_owner")
        return (
            join_with_fanout(left, right, ["b_shape", "b_tile"])
            .where(
                F.when(F.col("a_shape") == F.col("b_shape"), a < b).otherwise(a != b)
            )
            .select(
                *shape_pairs.columns,
                F.least(a, b).alias("a_owner"),
                F.greatest(a, b).alias("b_owner"),
                (F.col("a_n_tracks") * F.col("b_n_tracks")).alias("n_track_pairs"),
            )
        )


def find_encounters(
    points: DataFrame, owners: DataFrame, metres: float, seconds: int
) -> Encounters:
    """Find the points of different owners that are at most ``metres`` and ``seconds`` apart.

    ``points`` has ``track``, ``lat``, ``lon`` and an integer ``time``. ``owners`` maps each
    ``track`` to its ``owner``; tracks missing from ``owners`` are excluded.
    """
    ranges = {axis: metres + EPSILON_M for axis in AXES} | {"time": max(seconds, 1)}
    cell_points = materialize(
        _filter_multi_owner_cells(_assign_grid_cells(points, ranges), owners),
        "shared-cells",
    )
    shapes = materialize(_group_identical_tracks(cell_points, owners), "shapes")

    samples = shapes.where("is_sample").select("track", "shape", "owner")
    boxes = materialize(
        _build_bounding_boxes(cell_points, ranges, seconds).join(samples, "track"),
        "boxes",
    )
    times = [
        _encounter_times(*prefixes, metres, seconds)
        for prefixes in (("a_", "b_"), ("b_", "a_"))
    ]
    encounter_times = _find_candidate_box_pairs(boxes, ranges).select(
        F.least("a_shape", "b_shape").alias("a_shape"),
        F.greatest("a_shape", "b_shape").alias("b_shape"),
        F.explode(F.array_union(*times)).alias("time"),
    )
    return Encounters(
        encounter_times, shapes.select("shape", "owner", "n_tracks", "n_owners")
    )


def _assign_grid_cells(points: DataFrame, ranges: Mapping[str, float]) -> DataFrame:
    cell_points = points.withColumns(to_cartesian())
    for axis, radius in ranges.items():
        width = radius * _CELL_RANGES
        first, last = (
            F.floor((F.col(axis) + sign * radius / 2) / width) for sign in (-1, 1)
        )
        cell_points = cell_points.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first, last))
        )
    cell = F.xxhash64(*[f"cell_{axis}" for axis in ranges])
    return cell_points.select(cell.alias("cell"), "track", *_POINT_COLUMNS)


def _filter_multi_owner_cells(cell_points: DataFrame, owners: DataFrame) -> DataFrame:
    """Keep each track's distinct points in cells with multiple owners, and add ``n_owners``."""
    cell_tracks = cell_points.select("cell", "track").distinct().join(owners, "track")
    owner_counts = cell_tracks.groupBy("cell").agg(
        F.count_distinct("owner").alias("n_owners")
    )
    filtered = cell_points.join(
        materialize(owner_counts.where(F.col("n_owners") > 1), "crowds"), "cell"
    )
    # Rehash the cell ID so that Spark doesn't deduplicate within the join's skewed partitions.
    return filtered.withColumn("cell", F.xxhash64("cell")).distinct()


def _group_identical_tracks(cell_points: DataFrame, owners: DataFrame) -> DataFrame:
    """Group tracks by a 128-bit content hash, and select one ``track`` per group and owner.

    Sampling the tracks of two owners is enough to find every encounter of any track in the group.
    """
    content_hash = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "cell", *_POINT_COLUMNS))
            for seed in (1, 2)
        ]
    )
    owner_tracks = (
        cell_points.groupBy("track")
        .agg(content_hash.alias("content"))
        .join(owners, "track")
        .groupBy("content", "owner")
        .agg(F.min("track").alias("track"), F.count("*").alias("n_tracks"))
    )
    shapes = owner_tracks.groupBy("content").agg(
        F.min("track").alias("shape"),
        F.max("track").alias("last"),
        F.count("*").alias("n_owners"),
    )
    is_sample = F.col("track").isin(F.col("shape"), F.col("last"))
    return (
        join_lookup(owner_tracks, shapes, "content")
        .withColumn("is_sample", is_sample)
        .drop("content")
    )


def _tile_count() -> Column:
    return F.ceil(F.col("n_owners") / _TILE_OWNERS)


def _tile_index(owner_col: str) -> Column:
    return F.pmod(F.xxhash64(owner_col), _tile_count())


def _explode_tile_indices() -> Column:
    return F.explode(F.sequence(F.lit(0), _tile_count() - 1))


def _build_bounding_boxes(
    cell_points: DataFrame, ranges: Mapping[str, float], seconds: int
) -> DataFrame:
    """Group each track's ``points`` in a cell into bounding boxes spanning at most ``seconds``."""
    keys = ["cell", "n_owners", "track", "period"]
    bucketed = cell_points.withColumn("period", F.floor(F.col("time") / (seconds + 1)))
    numbered = (
        Sequences.of(bucketed, keys, _POINT_COLUMNS).with_running(place=position()).rows
    )
    box = block_index("place", _BOX_POINTS).alias("box")
    boxes = numbered.withColumns(to_cartesian()).groupBy(*keys, box)
    return boxes.agg(
        *bounding_box(ranges),
        F.collect_list(F.struct(*_POINT_COLUMNS)).alias("points"),
        F.collect_set("time").alias("times"),
    )


def _boxes_within_range(ranges: Mapping[str, float]) -> Column:
    """Check whether bounding boxes ``a`` and ``b`` are within range along every axis."""
    conditions = [
        F.col(f"{side}_low_{axis}") <= F.col(f"{other_side}_high_{axis}") + radius
        for axis, radius in ranges.items()
        for side, other_side in ("ab", "ba")
    ]
    return reduce(and_, conditions)


def _find_candidate_owner_pairs(
    boxes: DataFrame, ranges: Mapping[str, float]
) -> DataFrame:
    """Return the candidate owner pairs in each cell, with each owner's number of box tiles."""
    extents = boxes.groupBy("cell", "n_owners", "owner").agg(
        F.ceil(F.count("*") / _BOXES_PER_TILE).alias("n_tiles"),
        *[F.min(f"low_{axis}").alias(f"low_{axis}") for axis in ranges],
        *[F.max(f"high_{axis}").alias(f"high_{axis}") for axis in ranges],
    )
    join_keys = ["cell", "tile_row", "tile_column"]
    left = extents.withColumns(
        {"tile_row": _tile_index("owner"), "tile_column": _explode_tile_indices()}
    )
    right = extents.withColumns(
        {"tile_row": _explode_tile_indices(), "tile_column": _tile_index("owner")}
    )
    return (
        join_with_fanout(
            with_prefix(left, "a_", *join_keys),
            with_prefix(right, "b_", *join_keys),
            join_keys,
        )
        .where((F.col("a_owner") < F.col("b_owner")) & _boxes_within_range(ranges))
        .select("cell", "a_owner", "b_owner", "a_n_tiles", "b_n_tiles")
    )


def _find_candidate_box_pairs(
    boxes: DataFrame, ranges: Mapping[str, float]
) -> DataFrame:
    """Return pairs of boxes from different owners that may contain an encounter."""

    def join_sparse_cell_boxes(sparse_boxes: DataFrame) -> DataFrame:
        sides = [with_prefix(sparse_boxes, prefix, "cell") for prefix in ("a_", "b_")]
        pairs = join_with_fanout(*sides, ["cell"])
        return pairs.where(
            (F.col("a_owner") < F.col("b_owner")) & _boxes_within_range(ranges)
        )

    dense_cells = (
        boxes.groupBy("cell").count().where(F.col("count") > _MAX_SPARSE_CELL_BOXES)
    )
    if dense_cells.isEmpty():
        return join_sparse_cell_boxes(boxes)
    dense_cells = materialize(dense_cells, "dense-cells")
    sparse_pairs = join_sparse_cell_boxes(boxes.join(dense_cells, "cell", "left_anti"))
    dense_pairs = _join_dense_cell_boxes(
        boxes.join(dense_cells, "cell", "left_semi"), ranges
    )
    return sparse_pairs.union(dense_pairs.select(sparse_pairs.columns))


def _join_dense_cell_boxes(boxes: DataFrame, ranges: Mapping[str, float]) -> DataFrame:
    owner_pairs = _find_candidate_owner_pairs(boxes, ranges)

    def assign_tiles(prefix: str, other_prefix: str) -> DataFrame:
        box_hash = F.xxhash64(f"{prefix}track", f"{prefix}period", f"{prefix}box")
        tile_indices = F.sequence(F.lit(0), F.col(f"{other_prefix}n_tiles") - 1)
        return (
            owner_pairs.join(
                with_prefix(boxes, prefix, "cell"), ["cell", f"{prefix}owner"]
            )
            .withColumn(f"{prefix}tile", F.pmod(box_hash, f"{prefix}n_tiles"))
            .withColumn(f"{other_prefix}tile", F.explode(tile_indices))
        )

    join_keys = ["cell", "a_owner", "b_owner", "a_tile", "b_tile"]
    pairs = join_with_fanout(
        assign_tiles("a_", "b_"), assign_tiles("b_", "a_"), join_keys
    )
    return pairs.where(_boxes_within_range(ranges))


def _encounter_times(
    prefix: str, other_prefix: str, metres: float, seconds: int
) -> Column:
    """Return the times of a box's points with an earlier or simultaneous match in the other box."""
    all_in_range = max_box_distance(prefix, other_prefix) <= chord_m(metres) - EPSILON_M

    def is_in_time_window(time: Column) -> Column:
        return time.between(
            F.col(f"{other_prefix}low_time"),
            F.col(f"{other_prefix}high_time") + seconds,
        )

    def is_match(point: Column, candidate: Column) -> Column:
        lat_distance = (
            F.abs(F.radians(point["lat"] - candidate["lat"])) * EARTH_RADIUS_M
        )
        distance = (
            haversine_km(point["lat"], point["lon"], candidate["lat"], candidate["lon"])
            * 1000
        )
        time_delta = point["time"] - candidate["time"]
        return (
            time_delta.between(0, seconds)
            & (lat_distance <= metres + EPSILON_M)
            & (distance <= metres)
        )

    def has_match(point: Column) -> Column:
        return is_in_time_window(point["time"]) & F.exists(
            f"{other_prefix}points", lambda x: is_match(point, x)
        )

    matched_times = F.filter(f"{prefix}points", has_match)["time"]
    return F.when(
        all_in_range, F.filter(f"{prefix}times", is_in_time_window)
    ).otherwise(matched_times)

"""Track simplification using the Douglas-Peucker algorithm (Douglas and Peucker, 1973).

Each segment is split at its farthest point until all points are within the tolerance. Segments
longer than a block are split by distributed aggregation, and the rest locally within tasks. Both
paths use the same split rule and arithmetic, so the result is independent of the block size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import PIECE_KEY, build_tracks
from trailmill.functions.geo import has_valid_position, wrap_longitude
from trailmill.operators.batches import group_starts, rebatch_by_group
from trailmill.operators.joins import stack
from trailmill.operators.sequences import block_index, get_max_block_rows, first_before
from trailmill.sources.workspace import materialize, release

TOLERANCE_M = 25.0
METRES_PER_DEGREE = 111_195

# On a zigzag or spiral, each split separates only one vertex, which takes quadratic time. After
# this many consecutive splits that leave more than 15/16 of a segment, split at the midpoint.
_MAX_UNBALANCED_SPLITS = 24


def simplify(
    trackpoints: DataFrame, tolerance_m: float = TOLERANCE_M, exact: bool = False
) -> DataFrame:
    """Simplify each track to a polyline within ``tolerance_m`` of all its valid positions.

    Distances use a planar projection around each activity's first position. Long zigzags are
    occasionally split at the midpoint, which may retain a few extra points. With ``exact``, every
    split is at the farthest point, and a zigzag takes time quadratic in its number of vertices.
    """
    patience = math.inf if exact else _MAX_UNBALANCED_SPLITS
    origin_lat = F.coalesce("origin_lat", "lat")
    origin_lon = F.coalesce("origin_lon", "lon")
    delta_lon = wrap_longitude(F.col("lon") - origin_lon)
    x = (delta_lon * METRES_PER_DEGREE * F.cos(F.radians(origin_lat))).alias("x")
    y = (F.col("lat") * METRES_PER_DEGREE).alias("y")
    columns = [*PIECE_KEY, "id", "lat", "lon", x, y]
    tracks = (
        build_tracks(trackpoints)
        .where(has_valid_position())
        .with_running(
            origin_lat=first_before(F.col("lat")), origin_lon=first_before(F.col("lon"))
        )
    )

    def simplify_partitions(pieces: DataFrame) -> DataFrame:
        simplified = pieces.mapInArrow(
            partial(_simplify_pieces, tolerance_m, patience), pieces.schema
        )
        return simplified.select(
            F.col("id").alias("point_id"), "activity_id", "lat", "lon"
        )

    simplified_short = simplify_partitions(
        tracks.short_pieces().select(*columns, F.lit(0).alias("n_lopsided"))
    )
    if tracks.long is None:
        return simplified_short
    points = materialize(tracks.long_pieces().select(*columns, "seq"), "long-tracks")
    pieces = (
        _join_segment_points(
            _split_long_segments(points, tolerance_m, patience), points
        )
        .withColumn("piece", F.col("first.seq"))
        .select(*points.columns, "n_lopsided")
        .repartition(*PIECE_KEY)
        .sortWithinPartitions(*PIECE_KEY, "seq")
    )
    return stack(
        simplified_short, simplify_partitions(pieces).dropDuplicates(["point_id"])
    )


def _squared_distance_to_segment[T: (Column, np.ndarray)](
    x: T, y: T, end_x: T, end_y: T, clip: Callable[[T, float, float], T]
) -> T:
    """Return the squared distance from (x, y) to the segment from the origin to (end_x, end_y)."""
    squared_length = clip(end_x * end_x + end_y * end_y, 1e-300, 1e300)
    projection = clip((x * end_x + y * end_y) / squared_length, 0.0, 1.0)
    dx = x - projection * end_x
    dy = y - projection * end_y
    return dx * dx + dy * dy


def _join_segment_points(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Join each segment to its points, keeping only the endpoints if ``is_straight`` is set."""
    block_size = get_max_block_rows(points.sparkSession)
    first_seq = F.col("first.seq")
    last_seq = F.col("last.seq")
    piece_ids = F.sequence(
        block_index("first.seq", block_size), block_index("last.seq", block_size)
    )
    is_inside = F.col("seq").between(first_seq, last_seq) & ~F.col("is_straight")
    joined = segments.withColumn("piece", F.explode(piece_ids)).join(points, PIECE_KEY)
    return joined.where(is_inside | F.col("seq").isin(first_seq, last_seq))


def _split_long_segments(
    points: DataFrame, tolerance: float, patience: float
) -> DataFrame:
    """Split tracks until each ``first``-``last`` segment is within tolerance or fits in a block."""
    point = F.struct("seq", "x", "y")
    first = F.col("first")
    last = F.col("last")
    span = last["seq"] - first["seq"]
    n_unbalanced = F.col("n_lopsided")
    is_pending = ~F.col("is_straight") & (
        span > get_max_block_rows(points.sparkSession)
    )

    squared_distance = _squared_distance_to_segment(
        *[F.col(axis) - first[axis] for axis in "xy"],
        *[last[axis] - first[axis] for axis in "xy"],
        lambda value, low, high: F.least(F.greatest(value, F.lit(low)), F.lit(high)),
    )
    farthest = F.max_by(point, F.struct(squared_distance, -F.col("seq")))
    midpoint = F.max(
        F.when(F.col("seq") == F.shiftright(first["seq"] + last["seq"], 1), point)
    )
    split_point = F.when(n_unbalanced < patience, farthest).otherwise(midpoint)

    def build_segment(start: Column, end: Column, is_straight: bool = False) -> Column:
        count = F.when(
            16 * (end["seq"] - start["seq"]) > 15 * span, n_unbalanced + 1
        ).otherwise(0)
        fields = {
            "first": start,
            "last": end,
            "n_lopsided": count,
            "is_straight": is_straight,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    subsegments = F.array(
        build_segment(first, F.col("cut")), build_segment(F.col("cut"), last)
    )
    replacements = F.when(F.col("bends"), subsegments).otherwise(
        F.array(build_segment(first, last, True))
    )

    initial_segments = points.groupBy("activity_id").agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    initial_segments = initial_segments.withColumns(
        {"n_lopsided": F.lit(0), "is_straight": F.lit(False)}
    )
    segments = materialize(initial_segments, "segments")
    while not segments.where(is_pending).isEmpty():
        new_segments = (
            _join_segment_points(segments.where(is_pending), points)
            .groupBy("activity_id", first, last, n_unbalanced)
            .agg(
                split_point.alias("cut"),
                (F.max(squared_distance) > tolerance**2).alias("bends"),
            )
            .select("activity_id", F.inline(replacements))
        )
        previous_segments = segments
        segments = materialize(
            stack(segments.where(~is_pending), new_segments), "segments"
        )
        release(previous_segments)
    return segments


def _simplify_pieces(
    tolerance: float, patience: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in rebatch_by_group(batches, PIECE_KEY):
        x, y, n_unbalanced = (
            points[name].to_numpy() for name in ("x", "y", "n_lopsided")
        )
        starts = group_starts(points, PIECE_KEY)
        keep_mask = _douglas_peucker_mask(
            x, y, starts, n_unbalanced[starts], tolerance, patience
        )
        yield from points.filter(keep_mask).to_batches()


def _douglas_peucker_mask(
    x: np.ndarray,
    y: np.ndarray,
    first: np.ndarray,
    n_unbalanced: np.ndarray,
    tolerance: float,
    patience: float,
) -> np.ndarray:
    """Return a mask of the points to keep, splitting segments breadth-first across all pieces."""
    last = np.append(first[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    while len(first):
        keep_mask[first] = keep_mask[last] = True
        sizes = last - first + 1
        starts = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        rows = a + np.arange(len(a)) - np.repeat(starts, sizes)
        squared_distances = _squared_distance_to_segment(
            x[rows] - x[a], y[rows] - y[a], x[b] - x[a], y[b] - y[a], np.clip
        )

        max_squared_distances = np.maximum.reduceat(squared_distances, starts)
        is_farthest = squared_distances == np.repeat(max_squared_distances, sizes)
        farthest = np.minimum.reduceat(np.where(is_farthest, rows, len(x)), starts)
        split_rows = np.where(n_unbalanced < patience, farthest, (first + last) // 2)

        first, split_rows, last, n_unbalanced = np.stack(
            [first, split_rows, last, n_unbalanced]
        )[:, max_squared_distances > tolerance**2]
        span = np.tile(last - first, 2)
        first = np.append(first, split_rows)
        last = np.append(split_rows, last)
        n_unbalanced = np.where(
            16 * (last - first) > 15 * span, np.tile(n_unbalanced, 2) + 1, 0
        )
    return keep_mask

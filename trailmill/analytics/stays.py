"""Stay point detection (based on Li et al., ACM GIS 2008).

The scan starts with the first point as its anchor. The anchor's run extends until a point falls
outside the radius. If the run meets the minimum duration, it is a stay and the scan resumes after
it; otherwise the next point becomes the anchor. Each decision depends on the previous one, so the
scan can't be expressed as a window function.

Long activities are still scanned in parallel, by splitting them into stretches at boundaries that
no stay can cross. A long stretch, such as one from a stationary logger, is processed a few pieces
per pass. From later pieces, the scan receives only the points where one of its runs ends. These are
searched for piece by piece, skipping pieces whose bounding box rules out the end of a run.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmill.analytics.stay_scan import StayScan
from trailmill.analytics.tracks import PIECE_KEY, build_tracks
from trailmill.functions.geo import (
    AXES,
    EPSILON_M,
    bounding_box,
    chord_m,
    max_box_distance,
    to_cartesian,
    length,
)
from trailmill.functions.steps import is_usable
from trailmill.functions.times import epoch_seconds, from_epoch_seconds
from trailmill.operators.joins import stack, with_prefix
from trailmill.operators.sequences import block_index, get_max_block_rows
from trailmill.sources.workspace import materialize, release

STAY_RADIUS_M = 200.0
STAY_SECONDS = 1_200

_STRETCH = ["activity_id", "stretch"]
_PART = [*_STRETCH, "part"]
_PARTS_PER_SCAN = 4


def detect_stay_points(
    trackpoints: DataFrame,
    radius_m: float = STAY_RADIUS_M,
    min_seconds: int = STAY_SECONDS,
) -> DataFrame:
    """Return the runs of usable points that remain within ``radius_m`` for ``min_seconds``."""
    scan = StayScan(chord_m(radius_m), min_seconds)
    tracks = build_tracks(trackpoints).where(is_usable())
    columns = [
        *PIECE_KEY,
        "id",
        "lat",
        "lon",
        epoch_seconds(F.col("date_time")).alias("time"),
    ]
    short_tracks = (
        tracks.short_pieces()
        .select(*columns, F.lit(True).alias("may_anchor"))
        .drop("piece")
    )
    short_track_stays = _format_stays(
        _long_runs(short_tracks, ["activity_id"], scan), F.col("n_rows")
    )
    if tracks.long is None:
        return short_track_stays
    long_track_stays = stack(
        *_scan_stretches(tracks.long_pieces().select(*columns, "seq"), scan)
    )
    return stack(
        short_track_stays,
        _format_stays(long_track_stays, F.col("last.seq") - F.col("first.seq") + 1),
    )


def _format_stays(stays: DataFrame, n_points: Column) -> DataFrame:
    return stays.select(
        "first.activity_id",
        F.col("first.id").alias("first_point_id"),
        F.col("last.id").alias("last_point_id"),
        "first.lat",
        "first.lon",
        from_epoch_seconds(F.col("first.time")).alias("arrived_at"),
        from_epoch_seconds(F.col("last.time")).alias("left_at"),
        n_points.alias("n_points"),
    )


def _long_runs(points: DataFrame, keys: list[str], scan: StayScan) -> DataFrame:
    """Scan contiguous, sorted groups and return the ``first`` and ``last`` row of each stay."""
    schema = StructType().add("first", points.schema).add("last", points.schema)
    return points.mapInArrow(
        partial(scan.stays, keys=keys), schema.add("n_rows", "long")
    )


def _assign_stretches(pieces: DataFrame, scan: StayScan) -> DataFrame:
    """Prune redundant points, then add a per-activity ``row`` number and a ``stretch`` ID.

    Each stretch is identified by its first row number.
    """
    extra_fields = StructType.fromDDL("row long, is_after_cut boolean")
    sorted_pieces = pieces.repartition(*PIECE_KEY).sortWithinPartitions(
        *PIECE_KEY, "seq"
    )
    prepared = sorted_pieces.mapInArrow(
        scan.prepare, StructType([*pieces.schema, *extra_fields])
    )
    prepared = materialize(prepared, "pieces")

    activity_window = Window.partitionBy("activity_id").orderBy("piece")
    preceding_window = activity_window.rowsBetween(Window.unboundedPreceding, -1)
    is_after_cut = F.col("is_after_cut")
    rows_before = F.col("rows_before")
    piece_summaries = (
        prepared.groupBy(*PIECE_KEY)
        .agg(
            F.count("*").alias("size"),
            F.min(F.when(is_after_cut, F.col("row"))).alias("cut"),
        )
        .withColumn("rows_before", F.sum("size").over(preceding_window))
        .withColumn("cut", F.col("cut") + rows_before)
        .withColumn("last_cut", F.max("cut").over(preceding_window))
        .where(rows_before > 0)
    )
    stretch_id = F.when(is_after_cut, F.col("cut")).otherwise(F.col("last_cut"))
    return (
        prepared.join(materialize(piece_summaries, "cuts"), PIECE_KEY, "left")
        .fillna(0, ["rows_before", "cut", "last_cut"])
        .withColumns({"row": F.col("row") + rows_before, "stretch": stretch_id})
    )


def _scan_stretches(pieces: DataFrame, scan: StayScan) -> Iterator[DataFrame]:
    """Yield the stays found in each pass. Stretches of typical length need only one pass."""
    block_size = get_max_block_rows(pieces.sparkSession)
    points = _assign_stretches(pieces, scan).select(
        *_STRETCH,
        block_index("row", block_size).alias("part"),
        "row",
        "seq",
        "id",
        "lat",
        "lon",
        "time",
    )
    points = materialize(points, "stretches")
    boundary_coords = [F.max_by(axis, "row").alias(f"edge_{axis}") for axis in AXES]
    parts = points.withColumns(to_cartesian()).groupBy(*_PART)
    parts = parts.agg(*bounding_box(), *boundary_coords, F.max("row").alias("last_row"))
    # Track the unprocessed parts. ``start`` is the row at which the scan of their stretch resumes.
    parts = materialize(parts.withColumn("start", F.col("stretch")), "parts")
    last_part_in_pass = block_index("start", block_size) + _PARTS_PER_SCAN - 1
    while True:
        current_parts = parts.where(F.col("part") <= last_part_in_pass).select(
            *_PART, "start"
        )
        current_points = (
            points.join(current_parts, _PART)
            .where(F.col("row") >= F.col("start"))
            .drop("start")
        )
        current_points = current_points.withColumn("may_anchor", F.lit(True))
        boundaries = parts.where(F.col("part") == last_part_in_pass)
        later_parts = parts.where(F.col("part") > last_part_in_pass)
        is_last_pass = later_parts.isEmpty()
        if not is_last_pass:
            current_points = stack(
                current_points,
                _find_run_ends(points, current_points, boundaries, later_parts, scan),
            )
        sorted_points = current_points.repartition(*_STRETCH).sortWithinPartitions(
            *_STRETCH, "row"
        )
        stays = materialize(_long_runs(sorted_points, _STRETCH, scan), "stays")
        yield stays
        if is_last_pass:
            return

        processed_rows = boundaries.select(*_STRETCH, "last_row").union(
            stays.select("last.*")[*_STRETCH, "row"]
        )
        cursors = processed_rows.groupBy(*_STRETCH).agg(
            (F.max("last_row") + 1).alias("start")
        )
        remaining_parts = (
            later_parts.drop("start").join(cursors, _STRETCH).where("last_row >= start")
        )
        previous_parts = parts
        parts = materialize(remaining_parts, "parts")
        release(previous_parts)
        if parts.isEmpty():
            return


def _find_run_ends(
    points: DataFrame,
    current_points: DataFrame,
    boundaries: DataFrame,
    later_parts: DataFrame,
    scan: StayScan,
) -> DataFrame:
    """Return the last and exit rows in ``later_parts`` for runs anchored in the current pass."""

    def distance_to_boundary(prefix: str) -> Column:
        return length([F.col(prefix + axis) - F.col(f"edge_{axis}") for axis in AXES])

    # A run can extend into later parts only if it includes the boundary (this pass's last point).
    boundaries = boundaries.select(*_STRETCH, *[f"edge_{axis}" for axis in AXES])
    anchors = current_points.withColumns(to_cartesian()).join(boundaries, _STRETCH)
    anchors = materialize(
        anchors.where(distance_to_boundary("") <= scan.reach + EPSILON_M), "anchors"
    )

    anchor_boxes = anchors.groupBy(boundaries.columns).agg(*bounding_box())
    ends_all_runs = distance_to_boundary("far_edge_") > scan.width + EPSILON_M
    cutoff_part = F.min(F.when(ends_all_runs, F.col("part"))).over(
        Window.partitionBy(*_STRETCH)
    )
    candidate_parts = (
        with_prefix(later_parts, "far_", *_PART)
        .join(anchor_boxes, _STRETCH)
        .where(max_box_distance("", "far_") > scan.reach - EPSILON_M)
        .withColumn("horizon", F.coalesce(cutoff_part, "part"))
        .where(F.col("part") <= F.col("horizon"))
    )
    candidate_parts = materialize(candidate_parts.select(_PART), "opened-parts")

    non_anchor_points = points.withColumn("may_anchor", F.lit(False))
    search_points = stack(
        non_anchor_points.join(candidate_parts, _PART),
        anchors.select(current_points.columns)
        .drop("part")
        .join(candidate_parts, _STRETCH),
    )
    exits = search_points.groupBy(*_PART).applyInArrow(
        lambda group: scan.exits(group),
        StructType([*search_points.schema]).add("exit", "long"),
    )
    first_exits = exits.groupBy(*_STRETCH, "row").agg(F.min("exit").alias("exit"))
    run_end_keys = stack(
        first_exits.select(
            *_STRETCH, F.explode(F.array(F.col("exit") - 1, "exit")).alias("row")
        ),
        later_parts.groupBy(*_STRETCH).agg(F.max("last_row").alias("row")),
    )
    run_end_keys = run_end_keys.distinct().withColumn(
        "part", block_index("row", get_max_block_rows(points.sparkSession))
    )
    run_end_keys = materialize(
        run_end_keys.join(later_parts, _PART, "left_semi"), "run-ends"
    )
    release(anchors, candidate_parts)
    return non_anchor_points.join(run_end_keys, [*_PART, "row"], "left_semi")

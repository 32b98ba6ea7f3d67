"""Read-only, point-level reconciliation of a delivery against a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, build_tracks
from trailmill.functions.steps import FIX_COLUMNS
from trailmill.ingest.parsing import (
    FILE_KEY,
    MAX_POINTS,
    find_loadable_files,
    parse_file_points,
)
from trailmill.maintenance.duplicates import compute_track_digests
from trailmill.operators.joins import join_lookup
from trailmill.operators.ranking import first_per_group
from trailmill.operators.sequences import Sequences
from trailmill.sources.workspace import materialize

# A file's candidate matches are the activities with the same user, start time and end time.
_SPAN_KEY = ["user_id", "start_date_time", "end_date_time"]
_CONTENT_KEY = [*_SPAN_KEY, "digest"]


def reconcile(
    trajectory_lines: DataFrame,
    activities: DataFrame,
    trackpoints: DataFrame,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Return each loadable file with its best-matching activity and a ``status``.

    File lines and stored points are matched one-to-one on position, altitude and time. ``n_lost``
    counts the unmatched lines out of ``n_lines``, and ``n_extra`` the unmatched points. Candidates
    are ranked by exact sequence match, then fewest unmatched rows, then smallest id. The status is
    the first that applies of ``missing``, ``no_points``, ``identical`` and ``differs``.

    Both sides are deduplicated by digest, and only files without an exact match are compared
    point by point.
    """
    files = materialize(find_loadable_files(trajectory_lines, max_points), "files")
    candidates = rename_to_activity_id(activities).join(files, _SPAN_KEY, "left_semi")
    candidates = materialize(candidates.select("activity_id", *_SPAN_KEY), "candidates")
    lines = parse_file_points(
        trajectory_lines, files.join(candidates, _SPAN_KEY, "left_semi")
    )
    lines = materialize(lines.select(*FILE_KEY, "line_no", *FIX_COLUMNS), "lines")

    file_digests = compute_track_digests(
        Sequences(lines, None, FILE_KEY, ["line_no"])
    ).drop("n_points")
    delivered = files.withColumnRenamed("n_points", "n_lines").join(
        file_digests, FILE_KEY, "left"
    )
    delivered = materialize(delivered, "delivered")
    activity_digests = compute_track_digests(
        build_tracks(trackpoints).join(candidates.select("activity_id"))
    )
    stored = candidates.join(activity_digests, "activity_id", "left").fillna(
        0, ["n_points"]
    )
    stored = stored.groupBy(*_CONTENT_KEY, "n_points").agg(
        F.min("activity_id").alias("activity_id")
    )
    stored = materialize(stored, "stored")

    mismatched = delivered.dropna(subset="digest").join(
        stored, _CONTENT_KEY, "left_anti"
    )
    best_matches = _select_best_matches(
        first_per_group(mismatched, _CONTENT_KEY, "file_name"),
        lines,
        stored,
        trackpoints,
    )
    exact_matches = stored.withColumns(
        {"n_matched": F.col("n_points"), "status": F.lit("identical")}
    )
    n_matched = F.coalesce("n_matched", F.lit(0))
    return join_lookup(
        delivered, exact_matches.unionByName(best_matches), _CONTENT_KEY, "left"
    ).select(
        *FILE_KEY,
        F.expr("if(n_points = 0, 'no_points', coalesce(status, 'missing')) AS status"),
        "activity_id",
        "n_lines",
        (F.col("n_lines") - n_matched).alias("n_lost"),
        (F.coalesce("n_points", F.lit(0)) - n_matched).alias("n_extra"),
    )


def _select_best_matches(
    files: DataFrame, lines: DataFrame, stored: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Return the candidate with the fewest unmatched lines and points for each content key."""
    pairs = files.select(*_CONTENT_KEY, "file_name").join(
        stored.drop("digest"), _SPAN_KEY
    )
    pairs = materialize(pairs, "pairs")
    pair_key = [*FILE_KEY, "activity_id"]
    grouped_lines = lines.join(pairs.select(pair_key), FILE_KEY).groupBy(
        *pair_key, *FIX_COLUMNS
    )
    grouped_points = trackpoints.join(pairs, "activity_id", "left_semi").groupBy(
        "activity_id", *FIX_COLUMNS
    )
    match_counts = (
        grouped_lines.agg(F.count("*").alias("n_delivered"))
        .join(
            grouped_points.agg(F.count("*").alias("n_stored")),
            ["activity_id", *FIX_COLUMNS],
        )
        .groupBy(pair_key)
        .agg(F.sum(F.least("n_delivered", "n_stored")).alias("n_matched"))
    )
    scored = pairs.join(match_counts, pair_key, "left").fillna(0, ["n_matched"])
    best = first_per_group(
        scored, _CONTENT_KEY, F.expr("n_points - 2 * n_matched"), "activity_id"
    )
    return best.drop("file_name").withColumn("status", F.lit("differs"))

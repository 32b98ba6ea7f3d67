"""Sessionize each user's live fixes, starting a new session after every inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.steps import GAP_MINUTES
from trailmill.functions.times import MINUTE, epoch_seconds, floor_to, seconds_between
from trailmill.operators.sequences import Sequences, max_before
from trailmill.sources.target import Commit, Snapshot
from trailmill.sources.workspace import materialize
from trailmill.streaming.fixes import deduplicate_fixes
from trailmill.streaming.job import StreamJob
from trailmill.streaming.keyed_table import KeyedTable

SESSIONS = KeyedTable("sessions", ["user_id", "session_start"])

# A session start superseded by a late fix is never reused, so its rows here need no tombstones.
SESSION_TRACKS = KeyedTable("session_tracks", ["session_start", "user_id", "track_id"])


def build_user_sessions_job(
    fixes: DataFrame, gap_minutes: int = GAP_MINUTES
) -> StreamJob:
    """Maintain each user's sessions, including open ones. A late fix may merge two sessions.

    Spark's session windows would require a watermark and hold all of a user's fixes in one task.
    Instead, each batch is pre-aggregated into time buckets as long as the inactivity gap, so no
    session boundary can fall between a bucket's fixes. The buckets are merged with the summaries
    of existing sessions within the gap, so the cost of extending a session is independent of its
    length.
    """
    gap_seconds = gap_minutes * MINUTE

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        time_bucket = floor_to(epoch_seconds(F.col("date_time")), gap_seconds).alias(
            "slot"
        )
        time_buckets = batch_df.groupBy("user_id", time_bucket, "track_id").agg(
            F.min("date_time").alias("earliest"),
            F.max("date_time").alias("session_end"),
            F.count("*").alias("n_fixes"),
        )
        time_buckets = materialize(time_buckets.drop("slot"), "slots")
        if not commit.folders(SESSIONS.name):
            intervals = _assign_session_start(
                time_buckets.withColumn("n_tracks", F.lit(0)), gap_seconds
            )
            new_tracks = SESSION_TRACKS.upsert(
                commit, intervals.select(SESSION_TRACKS.keys).distinct()
            )
            SESSIONS.upsert(commit, _aggregate_sessions(intervals, new_tracks))
            return
        existing_sessions = materialize(
            _find_overlapping_sessions(commit, time_buckets, gap_seconds), "reopened"
        )
        summaries = existing_sessions.withColumnRenamed("session_start", "earliest")
        intervals = _assign_session_start(
            time_buckets.unionByName(summaries, allowMissingColumns=True), gap_seconds
        )
        new_tracks = SESSION_TRACKS.upsert(
            commit, _find_new_session_tracks(commit, intervals)
        )
        SESSIONS.replace_rows(
            commit, existing_sessions, _aggregate_sessions(intervals, new_tracks)
        )

    timestamped_fixes = deduplicate_fixes(fixes.where(F.col("date_time").isNotNull()))
    timestamped_fixes = timestamped_fixes.select("user_id", "track_id", "date_time")
    return StreamJob(timestamped_fixes, "append", write_batch, SESSIONS.read)


def _find_overlapping_sessions(
    snapshot: Snapshot, time_buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return existing sessions less than ``gap_seconds`` from their user's batch time range."""
    batch_ranges = time_buckets.groupBy("user_id").agg(
        F.min("earliest").alias("since"), F.max("session_end").alias("until")
    )
    user_sessions = SESSIONS.read(
        snapshot, lambda df: df.join(batch_ranges, "user_id", "left_semi")
    )
    idle_seconds = F.greatest(
        seconds_between(F.col("session_end"), F.col("since")),
        seconds_between(F.col("until"), F.col("session_start")),
    )
    return (
        user_sessions.join(batch_ranges, "user_id")
        .where(idle_seconds < gap_seconds)
        .select(user_sessions.columns)
    )


def _assign_session_start(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to time buckets (rows with a ``track_id``) and existing sessions."""
    idle_seconds = seconds_between(F.col("reached"), F.col("earliest"))
    new_session_start = F.when(
        F.coalesce(idle_seconds >= gap_seconds, F.lit(True)), F.col("earliest")
    )
    sequences = (
        Sequences.of(intervals, ["user_id"], ["earliest", "track_id"])
        .with_running(reached=max_before(F.col("session_end")))
        .with_running(opened=max_before(new_session_start))
    )
    session_start = F.coalesce(new_session_start, "opened").alias("session_start")
    return materialize(
        sequences.rows.select(*intervals.columns, session_start), "spans"
    )


def _find_new_session_tracks(snapshot: Snapshot, intervals: DataFrame) -> DataFrame:
    """Return the tracks added to each session by new time buckets or by merged sessions."""
    is_time_bucket = F.col("track_id").isNotNull()
    merged_sessions = intervals.where(
        ~is_time_bucket & (F.col("earliest") != F.col("session_start"))
    ).select(
        "user_id",
        F.col("earliest").alias("session_start"),
        F.col("session_start").alias("heir"),
    )
    existing_tracks = SESSION_TRACKS.read_groups(snapshot, merged_sessions.drop("heir"))
    reassigned_tracks = existing_tracks.join(merged_sessions, SESSIONS.keys)
    candidates = intervals.where(is_time_bucket).select(SESSION_TRACKS.keys)
    candidates = candidates.union(
        reassigned_tracks.select("heir", "user_id", "track_id")
    ).distinct()
    candidates = materialize(candidates, "session-tracks")
    return candidates.subtract(SESSION_TRACKS.read_groups(snapshot, candidates))


def _aggregate_sessions(intervals: DataFrame, new_tracks: DataFrame) -> DataFrame:
    """Aggregate intervals per session, carrying over the track count if its start is unchanged."""
    existing_track_count = F.when(
        F.col("earliest") == F.col("session_start"), F.col("n_tracks")
    )
    partial_aggregates = intervals.withColumn(
        "n_tracks", existing_track_count
    ).unionByName(new_tracks.withColumn("n_tracks", F.lit(1)), allowMissingColumns=True)
    return partial_aggregates.groupBy(*SESSIONS.keys).agg(
        F.max("session_end").alias("session_end"),
        F.sum("n_fixes").alias("n_fixes"),
        F.sum("n_tracks").alias("n_tracks"),
    )

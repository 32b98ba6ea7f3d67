"""Streaming jobs that replay stored tables. Rerun a job with the same ``target`` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.ingest.parsing import FILE_KEY
from trailmill.schemas import ACTIVITIES, TRACKPOINTS
from trailmill.sources.tables import read_table, read_tables
from trailmill.streaming import files, fixes, modes, sessions, tracks
from trailmill.streaming.inputs import Replay


def stream_ingest_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each trajectory file exactly once as it arrives."""
    replay = Replay(spark, data_dir, target)
    label_tables = read_tables(spark, data_dir, "label_lines", "labeled_ids")
    return replay.run(
        files.load_files(replay.stream("trajectory_lines", *FILE_KEY), *label_tables)
    )


def stream_store_fixes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and store streaming GPS fixes, routing late and invalid ones separately."""
    replay = Replay(spark, data_dir, target)
    return replay.run(fixes.store_fixes(_stream_point_feed(replay)))


def stream_latest_position(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest known position of each user."""
    replay = Replay(spark, data_dir, target)
    return replay.run(fixes.latest_positions(_stream_point_feed(replay)))


def stream_track_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each track's total distance and altitude gain, handling out-of-order fixes."""
    replay = Replay(spark, data_dir, target)
    return replay.run(tracks.track_totals(_stream_point_feed(replay)))


def stream_gap_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit alerts for gaps in live tracks and retract those invalidated by late-arriving fixes."""
    replay = Replay(spark, data_dir, target)
    return replay.run(tracks.gap_alerts(_stream_point_feed(replay)))


def stream_user_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionise each user's streaming fixes with a five-minute inactivity gap."""
    replay = Replay(spark, data_dir, target)
    return replay.run(sessions.build_user_sessions_job(_stream_point_feed(replay)))


def stream_cell_traffic(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain fix and user counts per district over a one-hour sliding window."""
    replay = Replay(spark, data_dir, target)
    return replay.run(fixes.cell_traffic(_stream_point_feed(replay)))


def stream_place_visitors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report each place's daily visitors from the live feed."""
    replay = Replay(spark, data_dir, target)
    return replay.run(
        fixes.place_visits(
            _stream_point_feed(replay), read_table(spark, data_dir, "places")
        )
    )


def stream_points_by_mode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the activity and trackpoint streams and maintain counts per transportation mode."""
    replay = Replay(spark, data_dir, target)
    streams = [replay.stream(table, "id") for table in (ACTIVITIES, TRACKPOINTS)]
    return replay.run(modes.count_points_by_mode(*streams))


def _stream_point_feed(replay: Replay) -> DataFrame:
    return replay.stream("point_feed", "received_at", "fix_id")

"""Counts per transportation mode from separate activity and trackpoint streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.questions import filter_labelled
from trailmill.analytics.tracks import (
    rename_to_activity_id,
    filter_points_with_activity_id,
)
from trailmill.operators.joins import stack
from trailmill.sources.target import Commit
from trailmill.streaming.job import StreamJob
from trailmill.streaming.keyed_table import KeyedTable

MODE_COUNTS = "mode_counts"

_MODE_COLUMN = "transportation_mode"
_MODE_USER_KEY = [_MODE_COLUMN, "user_id"]
_COUNT_COLUMNS = ["n_activities", "n_users", "n_points"]
_MATCHED_ACTIVITIES = KeyedTable("matched_activities", ["activity_id"])
_TRAVELLERS = KeyedTable("travellers", ["user_id", _MODE_COLUMN])


def count_points_by_mode(activities: DataFrame, trackpoints: DataFrame) -> StreamJob:
    """Count activities, users and points per mode, regardless of which stream arrives first.

    A stream-stream join would keep every point in state indefinitely. Aggregating the union keeps
    one row per activity, which is counted once it has both a mode and a point. Each batch applies
    deltas to the totals instead of recounting all activities, and detects a mode's new users from
    a table with one row per user and mode.
    """
    labeled_activities = rename_to_activity_id(filter_labelled(activities)).select(
        "activity_id", *_MODE_USER_KEY
    )
    points = filter_points_with_activity_id(trackpoints).select(
        "activity_id", F.lit(1).alias("n_points")
    )
    matched_activities = (
        labeled_activities.unionByName(points, allowMissingColumns=True)
        .groupBy("activity_id")
        .agg(
            *[F.max(name).alias(name) for name in _MODE_USER_KEY],
            F.sum("n_points").alias("n_points")
        )
        .dropna()
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        previous_snapshot = commit.before
        updated_df = _MATCHED_ACTIVITIES.upsert(commit, batch_df)
        user_modes = updated_df.select(_TRAVELLERS.keys).distinct()
        if previous_snapshot.folders(_TRAVELLERS.name):
            user_modes = user_modes.subtract(
                _TRAVELLERS.read_groups(previous_snapshot, user_modes)
            )
        partial_counts = [
            _to_mode_count_deltas(
                updated_df, n_activities=1, n_points=F.col("n_points")
            ),
            _to_mode_count_deltas(_TRAVELLERS.upsert(commit, user_modes), n_users=1),
        ]
        if MODE_COUNTS in previous_snapshot.tables():
            previous_df = _MATCHED_ACTIVITIES.read_groups(
                previous_snapshot, updated_df.select("activity_id")
            )
            partial_counts.append(
                _to_mode_count_deltas(
                    previous_df, n_activities=-1, n_points=-F.col("n_points")
                )
            )
            partial_counts.append(previous_snapshot.read(MODE_COUNTS))
        by_mode = stack(*partial_counts).groupBy(_MODE_COLUMN)
        commit.replace(
            {
                MODE_COUNTS: by_mode.agg(
                    *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
                )
            }
        )

    return StreamJob(
        matched_activities,
        "update",
        write_batch,
        lambda snapshot: snapshot.read(MODE_COUNTS),
    )


def _to_mode_count_deltas(df: DataFrame, **deltas: Column | int) -> DataFrame:
    """Map each row to count deltas for its mode. Unspecified deltas default to zero."""
    return df.select(
        _MODE_COLUMN,
        *[F.lit(deltas.get(name, 0)).alias(name) for name in _COUNT_COLUMNS]
    )

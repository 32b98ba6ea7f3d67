"""Streaming jobs that store, locate and count individual GPS fixes from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.places import join_places_within_radius
from trailmill.functions.geo import CELL_COLUMNS, DISTRICT_DECIMALS, grid_cell
from trailmill.functions.steps import FIX_COLUMNS, is_usable
from trailmill.functions.times import HOUR, seconds_between
from trailmill.operators.joins import stack
from trailmill.sources.target import Commit, Snapshot
from trailmill.streaming.job import StreamJob
from trailmill.streaming.keyed_table import KeyedTable

LATE_SECONDS = HOUR

# Destination table for each category of fix.
FIX_TABLES = {
    "stored": "stored_fixes",
    "late": "late_fixes",
    "rejected": "rejected_fixes",
}

LATEST_POSITIONS = KeyedTable("latest_positions", ["user_id"])
PLACE_VISITS = KeyedTable("place_visits", ["place_id", "user_id", "day"])
CELL_TRAFFIC = KeyedTable("cell_traffic", ["window_start", *CELL_COLUMNS])
_TRAFFIC_BY_USER = KeyedTable("cell_traffic_by_user", [*CELL_TRAFFIC.keys, "user_id"])


def deduplicate_fixes(fixes: DataFrame) -> DataFrame:
    """Deduplicate fixes by ``fix_id``, no matter how late a duplicate arrives."""
    return fixes.dropDuplicates(["fix_id"])


def store_fixes(fixes: DataFrame, late_seconds: int = LATE_SECONDS) -> StreamJob:
    """Deduplicate fixes, quarantine invalid ones and route the rest to the late or stored table."""
    delay = seconds_between(F.col("date_time"), F.col("received_at"))
    valid_destination = F.when(delay > late_seconds, FIX_TABLES["late"]).otherwise(
        FIX_TABLES["stored"]
    )
    destination = F.when(is_usable(), valid_destination).otherwise(
        FIX_TABLES["rejected"]
    )
    routed_fixes = deduplicate_fixes(fixes).withColumns(
        {"delay_seconds": delay, "table": destination}
    )
    columns_by_table = dict.fromkeys(
        FIX_TABLES.values(), routed_fixes.drop("table").columns
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.route(batch_df, "table", columns_by_table)

    def read_result(snapshot: Snapshot) -> DataFrame:
        output_columns = [
            "fix_id",
            "user_id",
            "track_id",
            *FIX_COLUMNS,
            "delay_seconds",
        ]
        return stack(
            *[
                snapshot.read(table).select(
                    *output_columns, F.lit(category).alias("destination")
                )
                for category, table in FIX_TABLES.items()
            ]
        )

    return StreamJob(routed_fixes, "append", write_batch, read_result)


def latest_positions(fixes: DataFrame) -> StreamJob:
    """Maintain the latest valid fix per user. Duplicates don't affect the max aggregation."""
    value_columns = ["fix_id", "track_id", "lat", "lon"]
    latest_fixes = (
        fixes.where(is_usable())
        .groupBy("user_id")
        .agg(F.max(F.struct("date_time", *value_columns)).alias("fix"))
        .select("user_id", *[f"fix.{name}" for name in (*value_columns, "date_time")])
    )
    return StreamJob(
        latest_fixes, "update", LATEST_POSITIONS.upsert, LATEST_POSITIONS.read
    )


def place_visits(fixes: DataFrame, places: DataFrame) -> StreamJob:
    """Count fixes per user, place and day. Only fixes that match a place are kept in state."""
    visits = (
        join_places_within_radius(fixes.where(is_usable()), places)
        .dropDuplicates(["fix_id", "place_id"])
        .groupBy("place_id", "user_id", F.col("date_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_fixes"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )
    return StreamJob(visits, "update", PLACE_VISITS.upsert, PLACE_VISITS.read)


def cell_traffic(
    fixes: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Compute the fix count and exact distinct user count per district over a sliding window.

    State holds one row per user, because a set of users per district could grow without bound.
    """
    counts_by_user = (
        deduplicate_fixes(fixes.where(is_usable()))
        .withColumns(grid_cell(DISTRICT_DECIMALS))
        .groupBy(
            F.window("date_time", window_duration, slide_duration),
            *CELL_COLUMNS,
            "user_id",
        )
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            *CELL_COLUMNS,
            "user_id",
            "count",
        )
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        updated_keys = _TRAFFIC_BY_USER.upsert(commit, batch_df).select(
            *CELL_TRAFFIC.keys
        )
        totals = (
            _TRAFFIC_BY_USER.read_groups(commit, updated_keys)
            .groupBy(*CELL_TRAFFIC.keys)
            .agg(F.sum("count").alias("n_fixes"), F.count("*").alias("n_users"))
        )
        CELL_TRAFFIC.upsert(commit, totals)

    return StreamJob(counts_by_user, "update", write_batch, CELL_TRAFFIC.read)

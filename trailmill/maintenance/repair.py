"""Repair issues found by the audits and compact a store's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.maintenance.transfers import fingerprints, require_equal
from trailmill.schemas import ACTIVITIES, STORE_SCHEMAS, TRACKPOINTS, USERS
from trailmill.sources.tables import Store
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

REPAIRED_ACTIVITIES = "repaired_activities"

# Sort order for each table. Each ends with the unique id, so a hot key's rows can be split
# across files.
_SORT_COLUMNS = {
    USERS: ["id"],
    ACTIVITIES: ["user_id", "id"],
    TRACKPOINTS: ["activity_id", "id"],
}


def with_times_from_points(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Set each activity's start and end to the timestamps of its first and last point, by id.

    This matches the audit rule, so a null timestamp on the first or last point is propagated.
    An activity without points keeps its timestamps. ``was_changed`` marks the corrected rows.
    """
    first = F.min_by("date_time", "id").alias("first")
    last = F.max_by("date_time", "id").alias("last")
    bounds = (
        trackpoints.groupBy("activity_id")
        .agg(F.struct(first, last))
        .toDF("id", "bounds")
    )
    has_points = F.col("bounds").isNotNull()
    start = F.when(has_points, F.col("bounds.first")).otherwise(
        F.col("start_date_time")
    )
    end = F.when(has_points, F.col("bounds.last")).otherwise(F.col("end_date_time"))
    is_same = start.eqNullSafe(F.col("start_date_time")) & end.eqNullSafe(
        F.col("end_date_time")
    )
    updates = {"start_date_time": start, "end_date_time": end, "was_changed": ~is_same}
    return activities.join(bounds, "id", "left").withColumns(updates).drop("bounds")


def write_repairs(repaired: DataFrame, target: Target) -> DataFrame:
    """Write ``with_times_from_points`` output as the activity table; return the changed rows."""
    repaired = materialize(repaired, "repairs")
    tables = {ACTIVITIES: repaired, REPAIRED_ACTIVITIES: repaired.where("was_changed")}
    with target.commit() as commit:
        commit.replace({name: df.drop("was_changed") for name, df in tables.items()})
    return commit.read(REPAIRED_ACTIVITIES)


def compact(store: Store, target: Target) -> Store:
    """Compact a store into fewer, sorted files, committing only if it matches the original.

    Frequent small loads scatter each activity's points across many small files. Clustering points
    by activity lets partial aggregation reduce the shuffle size, and lets filters on a user or an
    activity skip most files.
    """
    tables = store.by_name()
    with target.commit() as commit:
        commit.replace(
            {name: df.orderBy(*_SORT_COLUMNS[name]) for name, df in tables.items()}
        )
        compacted = Store(*map(commit.read, STORE_SCHEMAS))
        require_equal(fingerprints(tables), fingerprints(compacted.by_name()))
    return compacted

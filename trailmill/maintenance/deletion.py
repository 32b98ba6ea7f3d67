"""Cascading deletes of users and activities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.maintenance.integrity import IntegrityError, missing_parents
from trailmill.operators.joins import stack, with_membership
from trailmill.schemas import (
    ACTIVITIES,
    FOREIGN_KEYS,
    STORE_SCHEMAS,
    TRACKPOINTS,
    USERS,
)
from trailmill.sources.tables import Store
from trailmill.sources.target import Snapshot, Target
from trailmill.sources.workspace import materialize

REMOVED_ROWS = "removed_rows"


def delete_with_cascade(store: Store, requests: DataFrame, target: Target) -> DataFrame:
    """Write the store without the requested rows and their descendants; return the deletion log.

    Each non-null ``user_id`` or ``activity_id`` in a request is handled independently. An unknown
    id deletes nothing, not even orphans that reference it. The result is committed only if the
    deletion creates no new orphans.
    """
    requested_users = requests.select(F.col("user_id").alias("id")).dropna().distinct()
    users = store.users.join(requested_users, "id", "left_semi").select("id")

    requested_activities = requests.select(F.col("activity_id").alias("id")).dropna()
    flagged = with_membership(
        store.activities.select("id", "user_id"), requested_activities, "is_named"
    )
    flagged = with_membership(flagged, users.toDF("user_id"), "loses_user")
    activities = materialize(
        flagged.where(F.col("is_named") | F.col("loses_user")), "removals"
    )
    activity_ids = activities.select(F.col("id").alias("activity_id"))

    remaining_points = store.trackpoints.join(activity_ids, "activity_id", "left_anti")
    remaining = Store(
        store.users.join(requested_users, "id", "left_anti"),
        store.activities.join(activities, "id", "left_anti"),
        remaining_points.select(store.trackpoints.columns),
    )
    deletion_log = stack(
        _build_deletion_log(USERS, users, F.lit(True)),
        _build_deletion_log(ACTIVITIES, activities, F.col("is_named")),
        _build_deletion_log(
            TRACKPOINTS,
            store.trackpoints.join(activity_ids, "activity_id"),
            F.lit(False),
        ),
    )
    with target.commit() as commit:
        commit.create(STORE_SCHEMAS)
        commit.replace({**remaining.by_name(), REMOVED_ROWS: deletion_log})
        _require_no_new_orphans(store, commit)
    return commit.read(REMOVED_ROWS)


def _require_no_new_orphans(before: Store, after: Snapshot) -> None:
    for child, fk_column, parent in FOREIGN_KEYS:
        missing = missing_parents(after.read(child), fk_column, after.read(parent))
        if (
            deleted := before.by_name()[parent]
            .join(missing.toDF("id"), "id", "left_semi")
            .first()
        ):
            raise IntegrityError(
                f"rows of {child} still refer to the removed {fk_column} {deleted.id}"
            )


def _build_deletion_log(table: str, df: DataFrame, is_requested: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("id").cast("string").alias("row_id"),
        F.when(is_requested, "requested").otherwise("cascade").alias("cause"),
    )

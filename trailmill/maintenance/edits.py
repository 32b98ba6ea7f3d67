"""Apply staged edits to the activity table, enforcing database-style constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.maintenance.integrity import MAX_MODE_LENGTH
from trailmill.operators.joins import stack, with_membership
from trailmill.operators.ranking import first_per_group, with_running_totals
from trailmill.schemas import ACTIVITIES, ACTIVITY_VALUE_COLUMNS
from trailmill.sources.catalog import Namespace
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

APPLIED_EDITS = "applied_edits"
REJECTED_EDITS = "rejected_edits"


def validate_edits(edits: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate edits and split them into valid rows and rejected rows with a ``reason``."""
    user_ids = users.select(F.col("id").alias("user_id"))
    reason = (
        F.when(F.col("user_id").isNull(), "user_id_null")
        .when(~F.col("is_known"), "unknown_user")
        .when(F.length("transportation_mode") > MAX_MODE_LENGTH, "mode_too_long")
    )
    flagged = with_membership(edits.distinct(), user_ids, "is_known")
    flagged = materialize(
        flagged.select(*edits.columns, reason.alias("reason")), "edits"
    )
    is_valid = F.col("reason").isNull()
    return flagged.where(is_valid).drop("reason"), flagged.where(~is_valid)


def append_new_activities(
    namespace: Namespace, edits: DataFrame, users: DataFrame, quarantine: Target
) -> DataFrame:
    """Append valid edits with a null ``activity_id`` to the catalog's activity table.

    New rows get consecutive ids above the current maximum, ordered by ``edit_id``. Returns the
    table as read back, with ``is_new`` marking the appended rows.
    """
    valid, rejected = validate_edits(edits.where(F.col("activity_id").isNull()), users)
    quarantine.save(REJECTED_EDITS, rejected)
    max_id = namespace.read(ACTIVITIES).agg(F.max("id")).first()[0] or 0
    numbered = with_running_totals(valid, ["edit_id"], place=F.lit(1))
    namespace.append(ACTIVITIES, numbered.withColumn("id", F.col("place") + max_id))
    return namespace.read(ACTIVITIES).withColumn("is_new", F.col("id") > max_id)


def apply_corrections(
    activities: DataFrame, edits: DataFrame, users: DataFrame, target: Target
) -> DataFrame:
    """Upsert the latest valid edit for each activity and write the resulting table.

    An edit with an unknown id is inserted under that id. The operation is idempotent.
    Returns the table as read back, with each row's ``outcome``: inserted, updated or kept.
    """
    valid, rejected = validate_edits(
        edits.where(F.col("activity_id").isNotNull()), users
    )
    latest = first_per_group(
        valid, ["activity_id"], F.desc("edited_at"), F.desc("edit_id")
    )
    existing = activities.select("id", F.lit("updated").alias("outcome"))
    upserts = latest.withColumnRenamed("activity_id", "id").join(existing, "id", "left")
    with target.commit() as commit:
        commit.replace(
            {
                APPLIED_EDITS: upserts.fillna({"outcome": "inserted"}),
                REJECTED_EDITS: rejected,
            }
        )
        upserts = commit.read(APPLIED_EDITS)
        unchanged = activities.join(upserts, "id", "left_anti")
        commit.replace(
            {
                ACTIVITIES: stack(
                    unchanged, upserts.select("id", *ACTIVITY_VALUE_COLUMNS)
                )
            }
        )
    merged = commit.read(ACTIVITIES).join(upserts.select("id", "outcome"), "id", "left")
    return merged.fillna({"outcome": "kept"})

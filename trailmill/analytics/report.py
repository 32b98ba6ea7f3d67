"""Combine the results of all standard queries into a single report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics import questions
from trailmill.operators.joins import stack
from trailmill.sources.tables import Store
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

REPORT_TABLE = "report"


def build_standard_report(store: Store) -> DataFrame:
    """Return one row per ``task`` and ``item``, with its ``amount`` and, for task 11, a ``detail``.

    Uses the same query functions as the individual jobs. Altitude gain and gap counts are computed
    in a single pass over the trackpoints.
    """
    users, activities, trackpoints = store
    user_totals = materialize(
        questions.step_totals_per_user(activities, trackpoints), "user-totals"
    )
    user_col = "user_id"
    mode_col = "transportation_mode"
    one = F.lit(1)
    return stack(
        _to_report_rows("1", questions.table_counts(store), "n_rows", "table_name"),
        _to_report_rows(
            "2", questions.avg_activities_per_user(users, activities), "avg_activities"
        ),
        _to_report_rows(
            "3", questions.top_users_by_activities(activities), "n_activities", user_col
        ),
        _to_report_rows("4", questions.users_by_mode(activities), one, user_col),
        _to_report_rows(
            "5",
            questions.count_activities_by_mode(activities),
            "n_activities",
            mode_col,
        ),
        _to_report_rows(
            "6a", questions.year_most_activities(activities), "n_activities", "year"
        ),
        _to_report_rows("6b", questions.year_most_hours(activities), "hours", "year"),
        _to_report_rows(
            "7", questions.distance_traveled(activities, trackpoints), "distance_km"
        ),
        _to_report_rows(
            "8", questions.top_climbers(user_totals), "altitude_gain", user_col
        ),
        _to_report_rows(
            "9",
            questions.filter_users_with_positive(user_totals, "n_gaps"),
            "n_gaps",
            user_col,
        ),
        _to_report_rows(
            "10", questions.users_at_location(activities, trackpoints), one, user_col
        ),
        _to_report_rows(
            "11",
            questions.most_used_mode(activities),
            "n_activities",
            user_col,
            detail=mode_col,
        ),
    )


def write_report(store: Store, target: Target) -> DataFrame:
    """Write the report and return a DataFrame that reads the saved table.

    All report tasks share one write, so any failure raises without leaving a partial report.
    """
    return target.save(REPORT_TABLE, build_standard_report(store))


def _to_report_rows(
    task: str,
    df: DataFrame,
    amount: Column | str,
    item: str | None = None,
    detail: str | None = None,
) -> DataFrame:
    return df.select(
        F.lit(task).alias("task"),
        (F.col(item) if item else F.lit("")).cast("string").alias("item"),
        (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
        (F.col(amount) if isinstance(amount, str) else amount)
        .cast("double")
        .alias("amount"),
    )

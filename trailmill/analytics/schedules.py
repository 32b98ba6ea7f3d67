"""Temporal analysis of user activities: overlaps, daily recorded time and mode transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.times import (
    DAY,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
    seconds_between,
)
from trailmill.operators.joins import BoxIndex, Extent, with_prefix
from trailmill.operators.sequences import Sequences

MAX_WAIT_SECONDS = 1_800

_FINEST_SLOT_SECONDS = 64


def find_overlapping_pairs(activities: DataFrame) -> DataFrame:
    """Return pairs of activities by the same user that overlap for a positive duration.

    Two intervals overlap if and only if the later one starts within the earlier one, so this is a
    range join of start times to intervals, keyed by user and time bucket. Its cost scales with the
    number of actual overlaps.
    """
    intervals = _get_activity_intervals(activities)
    earlier = with_prefix(intervals, "a_", "user_id")
    later = with_prefix(intervals, "b_", "user_id")
    index = BoxIndex(
        earlier, [Extent(F.col("a_start"), F.col("a_end") - 1)], _FINEST_SLOT_SECONDS
    )
    return (
        index.join(later, ["b_start"], keys=["user_id"])
        .where((F.col("a_start") < F.col("b_start")) | (F.col("a_id") < F.col("b_id")))
        .select(
            F.least("a_id", "b_id").alias("activity_a"),
            F.greatest("a_id", "b_id").alias("activity_b"),
            "user_id",
            (F.least("a_end", "b_end") - F.col("b_start")).alias("overlap_seconds"),
            F.coalesce(F.col("a_mode") != F.col("b_mode"), F.lit(False)).alias(
                "modes_conflict"
            ),
        )
    )


def recorded_time_per_day(activities: DataFrame) -> DataFrame:
    """Return recorded seconds per user and day, both as a raw sum and with overlaps counted once.

    Intervals that start in the same second are pre-aggregated, which limits each window partition
    to 86,400 rows.
    """
    start = F.col("start")
    end = F.col("end")
    midnight = F.col("midnight")
    day_starts = F.sequence(floor_to(start, DAY), floor_to(end - 1, DAY), F.lit(DAY))
    daily_intervals = (
        _get_activity_intervals(activities)
        .withColumn("midnight", F.explode(day_starts))
        .withColumns(
            {"start": F.greatest(start, midnight), "end": F.least(end, midnight + DAY)}
        )
        .groupBy("user_id", "midnight", "start")
        .agg(
            F.count("*").alias("n"),
            F.sum(end - start).alias("seconds"),
            F.max(end).alias("end"),
        )
    )
    day_window = Window.partitionBy("user_id", "midnight").orderBy("start")
    covered_until = F.max("end").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_intervals.withColumn(
            "fresh", F.greatest(end - F.greatest(start, covered_until), F.lit(0))
        )
        .groupBy("user_id", "midnight")
        .agg(
            F.sum("n").alias("n_activities"),
            F.sum("seconds").alias("summed_seconds"),
            F.sum("fresh").alias("covered_seconds"),
        )
        .withColumn("midnight", from_epoch_seconds(midnight).cast("date"))
        .withColumnRenamed("midnight", "day")
    )


def count_mode_transitions(
    activities: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Count transitions between a user's consecutive activities, grouped by pair of modes.

    The next activity must start within ``max_wait_seconds`` after the previous one ends. An
    activity with a null mode produces no transition, but still separates its neighbours.
    """
    started_activities = activities.where(F.col("start_date_time").isNotNull())
    user_sequences = Sequences.of(
        started_activities, ["user_id"], ["start_date_time", "id"]
    )
    transitions = user_sequences.with_previous(
        "transportation_mode", "end_date_time"
    ).rows.select(
        "user_id",
        F.col("prev_transportation_mode").alias("from_mode"),
        F.col("transportation_mode").alias("to_mode"),
        seconds_between(F.col("prev_end_date_time"), F.col("start_date_time")).alias(
            "wait"
        ),
    )
    counts = (
        transitions.dropna()
        .where(F.col("wait").between(0, max_wait_seconds))
        .groupBy("from_mode", "to_mode")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("wait").alias("avg_wait_seconds"),
        )
    )
    outgoing_total = F.sum("n_transitions").over(Window.partitionBy("from_mode"))
    return counts.withColumn("share", F.col("n_transitions") / outgoing_total)


def _get_activity_intervals(activities: DataFrame) -> DataFrame:
    return activities.where(F.col("end_date_time") > F.col("start_date_time")).select(
        "id",
        "user_id",
        F.col("transportation_mode").alias("mode"),
        epoch_seconds(F.col("start_date_time")).alias("start"),
        epoch_seconds(F.col("end_date_time")).alias("end"),
    )

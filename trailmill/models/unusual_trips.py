"""Rank trips by anomaly score relative to the baseline for their mode and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, build_steps
from trailmill.functions.geo import distance_km, has_valid_position, packed_cell
from trailmill.functions.steps import is_usable, step_km, step_seconds
from trailmill.models.features import speed_band
from trailmill.operators.ranking import with_running_totals
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

BASELINES_TABLE = "trip_norms"

# A (mode, area) group with fewer trips than this falls back to the mode's global baseline.
MIN_BASELINE_TRIPS = 20
ANOMALY_THRESHOLD = 3.0

# Lower bound on each metric's spread. Without it, any deviation from a low-variance group
# would produce an extreme z-score.
_MIN_SPREADS = {"pace": 0.5, "winding": 0.3, "fault_share": 0.03}

_AREA_DECIMALS = 0
_MIN_MOVING_STEPS = 3
_MAX_PLAUSIBLE_KM_PER_SECOND = 0.35
_STATIONARY_KM = 0.2
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_trip_metrics(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Compute the starting ``area`` and three metrics for each activity that has trackpoints.

    ``pace`` is the mean speed band while moving. ``winding`` is the log ratio of path length to
    straight-line distance. ``fault_share`` is the fraction of points that are unusable, have
    out-of-order timestamps or imply an implausible speed from the previous point.
    """
    km, band = F.col("km"), F.col("band")
    exceeds_max_speed = (
        km > F.greatest(step_seconds(), F.lit(1)) * _MAX_PLAUSIBLE_KM_PER_SECOND
    )
    is_faulty = ~is_usable().eqNullSafe(True) | (step_seconds() < 0) | exceeds_max_speed
    steps = build_steps(trackpoints).rows.withColumns(
        {"km": step_km(), "band": speed_band()}
    )
    steps = steps.withColumn("is_faulty", F.coalesce(is_faulty, F.lit(False)))

    is_moving = (band > 0) & ~F.col("is_faulty")
    valid_position_id = F.when(has_valid_position(), F.col("id"))
    trips = steps.groupBy("activity_id").agg(
        F.count_if(is_moving).alias("n_moving"),
        F.avg(F.when(is_moving, band)).alias("pace"),
        F.sum(F.when(is_moving, km)).alias("km"),
        F.avg(F.col("is_faulty").cast("int")).alias("fault_share"),
        *[
            F.min_by(axis, valid_position_id).alias(f"from_{axis}")
            for axis in ("lat", "lon")
        ],
        *[
            F.max_by(axis, valid_position_id).alias(f"to_{axis}")
            for axis in ("lat", "lon")
        ],
    )
    has_enough_movement = F.col("n_moving") >= _MIN_MOVING_STEPS
    winding = F.log(
        (km + _STATIONARY_KM) / (distance_km("from_", "to_") + _STATIONARY_KM)
    )
    return trips.join(rename_to_activity_id(activities), "activity_id").select(
        "activity_id",
        "user_id",
        "transportation_mode",
        packed_cell(_AREA_DECIMALS, "from_").alias("area"),
        F.when(has_enough_movement, F.col("pace")).alias("pace"),
        F.when(has_enough_movement, winding).alias("winding"),
        "fault_share",
    )


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Return each metric's quartiles per mode and area. A null area marks the global baseline."""
    areas = F.explode(F.array_distinct(F.array("area", F.lit(None))))
    quartiles = [
        F.percentile_approx(metric, [0.25, 0.5, 0.75], 10_000).alias(metric)
        for metric in _MIN_SPREADS
    ]
    return (
        trips.withColumn("area", areas)
        .groupBy("transportation_mode", "area")
        .agg(F.count("*").alias("n_trips"), F.struct(*quartiles).alias("norm"))
        .where(F.col("area").isNull() | (F.col("n_trips") >= MIN_BASELINE_TRIPS))
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank trips by descending anomaly score.

    Computes three robust z-scores: ``mislabelled`` for a labelled trip's pace (two-sided),
    ``detour`` for excess winding and ``faulty`` for excess fault share. ``score`` is their
    maximum. ``reason`` names the highest one, or is ``ordinary`` below ``ANOMALY_THRESHOLD``.
    """
    # Wrap the mode in an array for a null-safe join, so unlabelled trips match their own baseline.
    mode_key = F.array("transportation_mode").alias("mode")
    local_baselines = baselines.select(
        mode_key, "area", F.col("norm").alias("local_norm")
    )
    global_baselines = baselines.where(F.col("area").isNull()).select(mode_key, "norm")
    with_baseline = (
        trips.select("*", mode_key)
        .join(local_baselines, ["mode", "area"], "left")
        .join(global_baselines, "mode", "left")
        .withColumn("norm", F.coalesce("local_norm", "norm"))
    )
    is_labelled = F.col("transportation_mode").isNotNull()
    z_scores = {
        "mislabelled": F.when(is_labelled, F.abs(_robust_z_score("pace"))),
        "detour": _robust_z_score("winding"),
        "faulty": _robust_z_score("fault_share"),
    }
    scores = {
        f"{reason}_score": F.greatest(z, F.lit(0.0)) for reason, z in z_scores.items()
    }
    max_score = F.greatest(*scores)
    reasons = [
        F.when(F.col(f"{reason}_score") == max_score, reason) for reason in z_scores
    ]
    scored = with_baseline.withColumns(scores).select(
        "activity_id",
        "user_id",
        "transportation_mode",
        F.when(max_score < ANOMALY_THRESHOLD, "ordinary")
        .otherwise(F.coalesce(*reasons))
        .alias("reason"),
        max_score.alias("score"),
        *scores,
    )
    with_sort_key = scored.withColumn("usualness", -F.col("score"))
    ranked = with_running_totals(
        with_sort_key, ["usualness", "activity_id"], rank=F.lit(1)
    )
    return ranked.select("rank", *scored.columns)


def fit_and_score(
    activities: DataFrame, trackpoints: DataFrame, target: Target
) -> DataFrame:
    """Fit baselines on all trips, save them to the target and rank the same trips against them."""
    trips = materialize(compute_trip_metrics(activities, trackpoints), "trips")
    return score_trips(trips, target.save(BASELINES_TABLE, fit_baselines(trips)))


def _robust_z_score(metric: str) -> Column:
    q1, median, q3 = (F.col("norm")[metric][i] for i in range(3))
    spread = F.greatest((q3 - q1) / _STANDARD_NORMAL_IQR, F.lit(_MIN_SPREADS[metric]))
    return (F.col(metric) - median) / spread

"""Segment activities into single-mode legs with a hidden Markov model.

The hidden state is the mode and the observation is a step's speed band. Emission probabilities
are estimated from the labelled activities.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import build_steps, summarise_runs, build_tracks
from trailmill.functions.steps import step_km, step_seconds
from trailmill.functions.times import MINUTE
from trailmill.models.features import (
    COMMON_MODES,
    N_SPEED_BANDS,
    has_common_mode,
    mode_name,
    speed_band,
)
from trailmill.models.viterbi import Viterbi, decode
from trailmill.operators.sequences import Sequences
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

MODEL_TABLE = "speeds_by_mode"

# Log-likelihood penalty for switching modes. A minute of travel counts as one observation.
SWITCH_COST = 5.0

# Minimum emission probability for every mode and band, so a GPS outlier can't start a new leg.
_PROBABILITY_FLOOR = 0.005


def speeds_by_mode(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Build the model table: total minutes per common mode and speed band."""
    steps = _build_observations(trackpoints, activities.where(has_common_mode())).rows
    minutes = steps.groupBy("transportation_mode", "band").agg(
        F.sum("minutes").alias("minutes")
    )
    return minutes.where(F.col("minutes") > 0)


def find_legs(
    model: DataFrame,
    trackpoints: DataFrame,
    activities: DataFrame | None = None,
    switch_cost: float = SWITCH_COST,
) -> DataFrame:
    """Return the legs of the given activities, or of all tracks if ``activities`` is None.

    Each point belongs to one leg, and adjacent legs have different modes. The mode is null if
    the track is entirely stationary or the model is empty.
    """
    steps = _build_observations(trackpoints, activities)
    log_probs = _log_likelihoods(model)
    known_modes = np.flatnonzero(~np.isnan(log_probs[0]))
    passthrough_cols = ["date_time", "km"]
    if len(known_modes):
        decoded = decode(
            Viterbi(log_probs[:, known_modes], switch_cost), steps, *passthrough_cols
        )
        decoded_mode = F.get(F.lit(known_modes.tolist()), F.col("state").cast("int"))
        mode_index = F.coalesce(decoded_mode, F.lit(-1))
    else:
        decoded, mode_index = steps.rows, F.lit(-1)
    decoded = decoded.select(
        "activity_id", "id", *passthrough_cols, mode_index.alias("mode")
    )
    decoded = materialize(decoded, "decoded")

    mode_changed = F.coalesce(F.col("mode") != F.col("prev_mode"), F.lit(False))
    mode = mode_name(F.max("mode")).alias("transportation_mode")
    legs = summarise_runs(
        build_tracks(decoded).with_previous("mode"), mode_changed, F.col("km"), mode
    )
    return legs.withColumnRenamed("run_no", "leg_no")


def train_and_find_legs(
    activities: DataFrame, trackpoints: DataFrame, target: Target
) -> DataFrame:
    """Train on labelled activities, save the model and return the legs of unlabelled activities."""
    model = target.save(MODEL_TABLE, speeds_by_mode(activities, trackpoints))
    unlabelled = activities.where(F.col("transportation_mode").isNull())
    return find_legs(model, trackpoints, unlabelled)


def _build_observations(
    trackpoints: DataFrame, activities: DataFrame | None
) -> Sequences:
    """Add each step's ``km``, ``band`` and weight in ``minutes`` (zero for stationary steps)."""
    features = {"km": step_km(), "band": F.coalesce(speed_band(), F.lit(0))}
    weight = F.when(
        F.col("band") > 0, F.least(step_seconds() / MINUTE, F.lit(1.0))
    ).otherwise(0.0)
    return build_steps(trackpoints, activities).transform(
        lambda steps: steps.withColumns(features).withColumn("minutes", weight)
    )


def _log_likelihoods(model: DataFrame) -> np.ndarray:
    """Return a (band, mode) matrix of emission log-likelihoods. Unseen modes are all NaN."""
    minutes = np.zeros((N_SPEED_BANDS, len(COMMON_MODES)))
    for row in model.collect():
        minutes[row.band, COMMON_MODES.index(row.transportation_mode)] = row.minutes
    totals = minutes.sum(axis=0)
    return np.log(minutes / np.where(totals > 0, totals, np.nan) + _PROBABILITY_FLOOR)

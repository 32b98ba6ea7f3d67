"""Predict trip duration from origin, destination, transportation mode and departure time."""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, trip_ends
from trailmill.functions.geo import distance_km
from trailmill.functions.times import duration_seconds
from trailmill.models.features import repartition_deterministically, is_training_period
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

MODEL = "duration_regression"
PREDICTIONS_TABLE = "predicted_durations"
SCORES = "duration_error"

MIN_SECONDS = 60
MAX_SECONDS = 14_400

_RUSH_HOURS = (7, 8, 9, 17, 18, 19)
# A trip ending this close to its start is a round trip, so its endpoints don't reflect its length.
_LOOP_KM = 0.1

_log = logging.getLogger(__name__)


def build_duration_features(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Return labelled trips of plausible duration, with ``actual_seconds`` and feature columns."""
    km = distance_km("from_", "to_")
    mode = F.col("transportation_mode")
    is_rush_hour = F.hour("start_date_time").isin(*_RUSH_HOURS)
    return (
        rename_to_activity_id(activities)
        .where(mode.isNotNull() & duration_seconds().between(MIN_SECONDS, MAX_SECONDS))
        .join(trip_ends(trackpoints).where(F.col("n_positions") >= 2), "activity_id")
        .select(
            "activity_id",
            F.when(is_training_period(), "training").otherwise("test").alias("split"),
            duration_seconds().alias("actual_seconds"),
            F.log(km + _LOOP_KM).alias("log_km"),
            (km < _LOOP_KM).alias("is_loop"),
            F.when(km >= _LOOP_KM, mode).alias("mode"),
            F.when(is_rush_hour, mode).alias("rush_hour_mode"),
        )
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a linear regression on log duration, so mode and rush hour have multiplicative effects.

    Feature hashing bounds the model size regardless of the number of distinct mode values, and
    handles unseen modes at prediction time.
    """
    hasher = FeatureHasher(
        inputCols=["log_km", "is_loop", "mode", "rush_hour_mode"],
        outputCol="features",
        numFeatures=512,
    )
    regression = LinearRegression(regParam=1e-3, solver="normal")
    examples = repartition_deterministically(train_df, "activity_id").withColumn(
        "label", F.log("actual_seconds")
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the duration range allowed in training."""
    log_min = F.lit(math.log(MIN_SECONDS))
    log_max = F.lit(math.log(MAX_SECONDS))
    seconds = F.exp(F.least(F.greatest("prediction", log_min), log_max))
    return model.transform(trips).select(
        *trips.columns, seconds.alias("predicted_seconds")
    )


def compute_mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Return the test-set mean absolute error of the model and of a training-median baseline."""
    train_df, test_df = (
        predictions.where(F.col("split") == split) for split in ("training", "test")
    )
    # An exact median keeps one counter per distinct duration, so the allowed range bounds memory.
    median = train_df.agg(F.median("actual_seconds")).first()[0]
    estimates = {
        "error_seconds": F.col("predicted_seconds"),
        "baseline_error_seconds": F.lit(median),
    }
    return test_df.agg(
        F.count("*").alias("n_test"),
        *[
            F.avg(F.abs(F.col("actual_seconds") - estimate)).alias(name)
            for name, estimate in estimates.items()
        ],
    )


def learn_and_predict(
    activities: DataFrame, trackpoints: DataFrame, target: Target
) -> DataFrame:
    """Train on earlier trips, predict all trips, and save the model, predictions and metrics."""
    trips = materialize(build_duration_features(activities, trackpoints), "trips")
    train_df = trips.where(F.col("split") == "training")
    with target.commit() as commit:
        if train_df.isEmpty():
            predictions = trips.withColumn(
                "predicted_seconds", F.lit(None).cast("double")
            )
        else:
            model = fit(train_df)
            commit.save_model(MODEL, model)
            predictions = predict(model, trips)
        columns = ["activity_id", "split", "actual_seconds", "predicted_seconds"]
        commit.replace({PREDICTIONS_TABLE: predictions.select(columns)})
        commit.replace(
            {SCORES: compute_mean_absolute_errors(commit.read(PREDICTIONS_TABLE))}
        )
    _log.info("on the test rows: %s", commit.read(SCORES).first().asDict())
    return commit.read(PREDICTIONS_TABLE)

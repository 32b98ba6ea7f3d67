"""Classify an activity's transport mode from its speed distribution."""

import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, build_steps
from trailmill.models.features import (
    N_SPEED_BANDS,
    has_common_mode,
    repartition_deterministically,
    is_training_period,
    mode_name,
    mode_index,
    speed_band,
)
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

MODEL_NAME = "mode_classifier"
PREDICTIONS_TABLE = "predicted_modes"
METRICS_TABLE = "mode_accuracy"

MIN_POINTS = 10

_log = logging.getLogger(__name__)


def build_speed_profiles(trackpoints: DataFrame) -> DataFrame:
    """Return each activity's ``n_points`` and ``profile``, computed only from its own points.

    The profile holds the share of stationary steps, followed by the share of moving steps at or
    above each higher speed band. Counts, unlike averages, are robust to GPS outliers.
    """
    n_steps, n_moving, *band_counts = [
        F.count_if(F.col("band") >= band) for band in range(N_SPEED_BANDS)
    ]
    shares = [
        F.try_divide(n_steps - n_moving, n_steps),
        *[F.try_divide(n, n_moving) for n in band_counts],
    ]
    profile = F.array(*[F.coalesce(share, F.lit(0.0)) for share in shares]).alias(
        "profile"
    )
    bands = build_steps(trackpoints).rows.select(
        "activity_id", speed_band().alias("band")
    )
    return bands.groupBy("activity_id").agg(F.count("*").alias("n_points"), profile)


def fit(train_df: DataFrame) -> RandomForestClassificationModel:
    """Train a random forest on rows with an ``activity_id``, a ``profile`` and a common mode."""
    examples = repartition_deterministically(train_df, "activity_id").select(
        array_to_vector("profile").alias("features"), mode_index().alias("label")
    )
    # Disable bootstrapping so no tree gets an empty sample and votes for an unseen mode.
    classifier = RandomForestClassifier(
        numTrees=20, maxDepth=7, bootstrap=False, seed=1
    )
    return classifier.fit(examples)


def predict(model: RandomForestClassificationModel, profiles: DataFrame) -> DataFrame:
    """Add ``predicted_mode`` to rows with a ``profile``."""
    scored = model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    return scored.select(
        *profiles.columns, mode_name(F.col("prediction")).alias("predicted_mode")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test accuracy of the model and of a majority-class baseline."""
    train_df, test_df = (
        predictions.where(F.col("split") == split) for split in ("training", "test")
    )
    majority_class = train_df.agg(
        F.mode("transportation_mode", deterministic=True)
    ).first()[0]
    prediction_cols = {
        "accuracy": F.col("predicted_mode"),
        "baseline_accuracy": F.lit(majority_class),
    }
    return test_df.agg(
        F.count("*").alias("n_test"),
        *[
            F.avg((F.col("transportation_mode") == prediction).cast("int")).alias(
                metric
            )
            for metric, prediction in prediction_cols.items()
        ],
    )


def learn_and_predict(
    activities: DataFrame, trackpoints: DataFrame, target: Target
) -> DataFrame:
    """Fit on labelled training-period activities and classify every activity with enough points.

    Writes the model, the predictions and the test-period accuracy to the target.
    """
    split = (
        F.when(has_common_mode() & is_training_period(), "training")
        .when(has_common_mode(), "test")
        .otherwise("unlabelled")
    )
    profiles = (
        build_speed_profiles(trackpoints)
        .where(F.col("n_points") >= MIN_POINTS)
        .join(rename_to_activity_id(activities), "activity_id")
        .select("activity_id", split.alias("split"), "transportation_mode", "profile")
    )
    profiles = materialize(profiles, "profiles")
    train_df = profiles.where(F.col("split") == "training")
    with target.commit() as commit:
        if train_df.isEmpty():
            predictions = profiles.withColumn(
                "predicted_mode", F.lit(None).cast("string")
            )
        else:
            model = fit(train_df)
            commit.save_model(MODEL_NAME, model)
            predictions = predict(model, profiles)
        commit.replace({PREDICTIONS_TABLE: predictions.drop("profile")})
        commit.replace({METRICS_TABLE: accuracy(commit.read(PREDICTIONS_TABLE))})
    _log.info("on the test rows: %s", commit.read(METRICS_TABLE).first().asDict())
    return commit.read(PREDICTIONS_TABLE)

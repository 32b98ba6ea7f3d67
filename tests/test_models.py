"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import (
    METRES_PER_DEGREE,
    NOON,
    time_at,
    make_df,
    point,
    collect_rows,
)
from tests.comparison import assert_same_rows, run_duckdb
from trailmill.models import (
    legs,
    next_cell,
    transport_mode,
    traveller_types,
    trip_duration,
    unusual_trips,
)
from trailmill.models.features import COMMON_MODES
from trailmill.operators.sequences import BLOCK_ROWS_SETTING
from trailmill.plans.shared_sql import VALID_POINTS_CTE, cell
from trailmill.session import using_settings
from trailmill.sources.tables import read_recordings
from trailmill.sources.target import Target

LATER = NOON.replace(year=2011)


@pytest.fixture(scope="module")
def recordings(spark, samples):
    return read_recordings(spark, str(samples / "sf0.1"))


def make_track(activity_id: int, speeds_kmh: list[float]) -> list[tuple]:
    """Build a northbound track with one point every 30 seconds."""
    points, lat = [], 0.0
    for n, speed in enumerate([0, *speeds_kmh]):
        lat += speed / 3.6 * 30 / METRES_PER_DEGREE
        points.append(point(activity_id * 1_000 + n, activity_id, lat, seconds=30 * n))
    return points


def test_mode_classifier_beats_majority_class_baseline(spark, recordings):
    activities, trackpoints = recordings
    target = Target(spark)
    predictions = transport_mode.learn_and_predict(activities, trackpoints, target)

    rows = collect_rows(predictions, "split", "transportation_mode", "predicted_mode")
    majority_class = statistics.mode(
        mode for split, mode, _ in rows if split == "training"
    )
    is_correct = [
        (mode == pred, mode == majority_class)
        for split, mode, pred in rows
        if split == "test"
    ]
    accuracy, baseline = np.mean(is_correct, axis=0)
    assert accuracy > baseline + 0.4
    assert collect_rows(target.read(transport_mode.METRICS_TABLE)) == [
        (len(is_correct), pytest.approx(accuracy), pytest.approx(baseline))
    ]

    model_dir = target.snapshot().model_folder(transport_mode.MODEL_NAME)
    reloaded_model = RandomForestClassificationModel.load(model_dir)
    reloaded_predictions = transport_mode.predict(
        reloaded_model, transport_mode.build_speed_profiles(trackpoints)
    )
    prediction_cols = ["activity_id", "predicted_mode"]
    assert (
        predictions.select(prediction_cols)
        .subtract(reloaded_predictions.select(prediction_cols))
        .isEmpty()
    )

    is_training = F.year("start_date_time") < 2010
    relabelled = activities.withColumn(
        "transportation_mode",
        F.when(is_training, F.col("transportation_mode")).otherwise("bus"),
    )
    relabelled_predictions = transport_mode.learn_and_predict(
        relabelled, trackpoints.repartition(5), Target(spark)
    )
    assert_same_rows(
        relabelled_predictions.select(prediction_cols),
        predictions.select(prediction_cols),
    )


def test_duration_model_beats_median_baseline(spark, recordings):
    target = Target(spark)
    rows = collect_rows(trip_duration.learn_and_predict(*recordings, target))
    median = np.median([actual for _, split, actual, _ in rows if split == "training"])
    errors = [
        (pred - actual, median - actual)
        for _, split, actual, pred in rows
        if split == "test"
    ]
    mae, baseline = np.abs(errors).mean(axis=0)
    assert mae < 0.7 * baseline
    assert collect_rows(target.read(trip_duration.SCORES)) == [
        (len(errors), pytest.approx(mae), pytest.approx(baseline))
    ]
    assert PipelineModel.load(
        target.snapshot().model_folder(trip_duration.MODEL)
    ).stages


@pytest.mark.parametrize(
    ("start", "mode", "seconds"), [(NOON, "subway", 600), (LATER, None, None)]
)
def test_models_handle_zero_or_one_training_row(spark, start, mode, seconds):
    activities = [
        (1, "a", "subway", start, time_at(600, start)),
        (2, "b", "raft", LATER, time_at(90, LATER)),
    ]
    points = make_track(1, [50] * 12) + make_track(2, [4] * 9)
    points += [point(3_000 + n, 3, None, math.nan, None, None) for n in range(10)]
    tables = (
        make_df(spark, "activities", [*activities, (3, "c", "walk", None, None)]),
        make_df(spark, "trackpoints", points),
    )
    modes = transport_mode.learn_and_predict(*tables, Target(spark))
    assert collect_rows(modes, "activity_id", "predicted_mode") == [
        (1, mode),
        (2, mode),
        (3, mode),
    ]
    assert collect_rows(modes.where("activity_id > 1"), "split") == [
        ("test",),
        ("unlabelled",),
    ]
    durations = trip_duration.learn_and_predict(*tables, Target(spark))
    assert (
        collect_rows(durations, "predicted_seconds") == [(pytest.approx(seconds),)] * 2
    )


LATER_MOVES_SQL = f"""
    WITH {VALID_POINTS_CTE},
    entries AS (
        SELECT activity_id, located.id, {cell("lat", 100)} AS y, {cell("lon", 100)} AS x
        FROM located JOIN activities ON activities.id = activity_id
        WHERE year(start_date_time) >= 2010
        WINDOW w AS (PARTITION BY activity_id ORDER BY located.id)
        QUALIFY (y, x) IS DISTINCT FROM lag((y, x)) OVER w)
    SELECT activity_id, (row_number() OVER w)::INT AS move_no, y AS cell_lat, x AS cell_lon,
           lead(y) OVER w AS next_lat, lead(x) OVER w AS next_lon
    FROM entries WINDOW w AS (PARTITION BY activity_id ORDER BY id) QUALIFY next_lat IS NOT NULL"""


def test_next_cell_accuracy_exceeds_threshold(spark, samples, recordings):
    predictions = next_cell.train_and_predict(*recordings, Target(spark))
    expected = run_duckdb(LATER_MOVES_SQL, samples / "sf0.1")
    assert_same_rows(predictions.drop("predicted_lat", "predicted_lon"), expected)
    assert np.mean([row[4:6] == row[6:] for row in collect_rows(predictions)]) > 0.62


def test_next_cell_predictions_do_not_use_future_points(spark, recordings):
    activities, trackpoints = recordings
    model = Target(spark).save(
        "model", next_cell.fit(next_cell.district_moves(*recordings))
    )
    row_number = F.row_number().over(Window.partitionBy("activity_id").orderBy("id"))
    prefix_points = (
        trackpoints.withColumn("place", row_number).where("place <= 15").drop("place")
    )
    masked_moves = next_cell.district_moves(activities, prefix_points).withColumn(
        "next_lat", F.lit(0)
    )
    prefix_predictions, full_predictions = (
        set(collect_rows(next_cell.predict(model, moves).drop("next_lat")))
        for moves in (masked_moves, next_cell.district_moves(*recordings))
    )
    assert prefix_predictions and prefix_predictions < full_predictions


def test_predicted_cell_differs_from_current_cell(spark, awkward, as_if_huge):
    activities, trackpoints = read_recordings(spark, str(awkward))
    held_out = activities.withColumn(
        "start_date_time", F.lit("2011-01-01").cast("timestamp_ntz")
    )
    predictions = collect_rows(
        next_cell.train_and_predict(held_out, trackpoints, Target(spark))
    )
    assert predictions and all(
        None not in row and row[2:4] != row[6:] for row in predictions
    )


def assert_segments_converged(activities, target: Target) -> None:
    counts = defaultdict(Counter)
    for user, mode in collect_rows(activities, "user_id", "transportation_mode"):
        counts[user][mode] += mode in COMMON_MODES
    profiles = {
        user: tuple(modes[mode] / modes.total() for mode in COMMON_MODES)
        for user, modes in counts.items()
        if modes.total() >= 3
    }
    rows = collect_rows(traveller_types.segment_users(activities, target))
    assert [row[:2] for row in rows] == [
        (user, counts[user].total()) for user in sorted(profiles)
    ]

    members = defaultdict(list)
    for user, _, segment, _ in rows:
        members[segment].append(profiles[user])
    assert sorted(members) == list(range(min(5, len(set(profiles.values())))))
    centroids = {
        segment: np.mean(vectors, axis=0) for segment, vectors in members.items()
    }
    for user, _, segment, distance in rows:
        distances = {
            candidate: math.dist(profiles[user], centroid)
            for candidate, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[segment], abs=1e-7)
        assert distance <= min(distances.values()) + 1e-7
    for segment, size, *centroid in collect_rows(
        target.read(traveller_types.SEGMENTS_TABLE)
    ):
        assert size == len(members[segment]) and centroid == pytest.approx(
            centroids[segment]
        )


def test_user_segmentation_converges(spark, recordings):
    assert_segments_converged(recordings[0], Target(spark))


@pytest.mark.parametrize("n_profiles", [0, 2, 6])
def test_user_segmentation_with_few_distinct_profiles(spark, n_profiles):
    modes = [
        ["walk"] * 3 + ["bus"] * (user % n_profiles) for user in range(4 * n_profiles)
    ]
    trips = [
        (str(user), mode)
        for user, user_modes in enumerate(modes)
        for mode in [*user_modes, "boat"]
    ]
    activities = [(n, user, mode, None, None) for n, (user, mode) in enumerate(trips)]
    assert_segments_converged(make_df(spark, "activities", activities), Target(spark))


def test_legs_split_at_mode_changes(spark, recordings):
    rng = random.Random(5)
    speeds = [
        kmh * rng.uniform(0.85, 1.15) for kmh in [4.5] * 40 + [110] * 40 + [14] * 40
    ]
    speeds[20:22] = [300, -300]
    points = make_track(1, speeds) + make_track(2, [0] * 20) + make_track(3, [])
    legs_df = legs.find_legs(
        legs.speeds_by_mode(*recordings), make_df(spark, "trackpoints", points)
    )
    assert collect_rows(
        legs_df, "activity_id", "leg_no", "transportation_mode", "n_points"
    ) == [
        (1, 1, "walk", 41),
        (1, 2, "train", 40),
        (1, 3, "bike", 40),
        (2, 1, None, 21),
        (3, 1, None, 1),
    ]


def test_legs_are_independent_of_block_size(spark, recordings):
    rng = random.Random(6)
    model = Target(spark).save("model", legs.speeds_by_mode(*recordings))
    segments = [
        (rng.choice([0, 4.5, 14, 40, 110]), rng.choice([3, 9, 30])) for _ in range(25)
    ]
    speeds = [
        kmh * rng.uniform(0.7, 1.3) for kmh, n_steps in segments for _ in range(n_steps)
    ]
    points = (
        make_track(1, speeds)
        + make_track(2, [4.5] * 60 + [0] * 70)
        + make_track(3, [0] * 70)
    )
    trackpoints = make_df(spark, "trackpoints", points + make_track(4, [14]))
    results = []
    for block_size in (4, 32, 65_536):
        with using_settings(spark, {BLOCK_ROWS_SETTING: block_size}):
            legs_df = legs.find_legs(model, trackpoints)
            legs_df = legs_df.select(
                "activity_id", "leg_no", "transportation_mode", "n_points"
            )
            results.append(collect_rows(legs_df))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 8
    assert results[0][-3:-1] == [(2, 1, "walk", 131), (3, 1, None, 71)]


def test_legs_recover_masked_labels(spark, recordings):
    activities, trackpoints = recordings
    mode = F.col("transportation_mode")
    is_training = F.year("start_date_time") < 2010
    masked_activities = activities.withColumn(
        "transportation_mode", F.when(is_training, mode)
    )
    true_labels = activities.where(mode.isin(*COMMON_MODES)).select("id", mode)
    legs_df = legs.train_and_find_legs(masked_activities, trackpoints, Target(spark))
    legs_df = legs_df.join(true_labels.toDF("activity_id", "truth"), "activity_id")
    accuracy = F.sum(F.when(mode == F.col("truth"), F.col("n_points"))) / F.sum(
        "n_points"
    )
    assert legs_df.agg(accuracy).first()[0] > 0.75


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = random.Random(2)
    points = [
        p for n in range(10, 50) for p in make_track(n, [rng.uniform(3.5, 5.5)] * 40)
    ]
    points += make_track(1, [60] * 40) + make_track(2, [5] * 40 + [-5] * 40)
    points += [
        p if p[0] % 3 else (*p[:2], 400.0, *p[3:]) for p in make_track(3, [4.5] * 40)
    ]
    activities = [(n, "u", "walk", None, None) for n in range(50)]
    tables = make_df(spark, "activities", activities), make_df(
        spark, "trackpoints", points
    )
    scored = unusual_trips.fit_and_score(*tables, Target(spark))
    ranked = collect_rows(scored, "rank", "activity_id", "reason")
    assert [rank for rank, _, _ in ranked] == list(range(1, 44))
    assert {row[1:] for row in ranked[:3]} == {
        (1, "mislabelled"),
        (2, "detour"),
        (3, "faulty"),
    }
    assert {reason for _, _, reason in ranked[3:]} == {"ordinary"}

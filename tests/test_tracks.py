"""Tests for track analyses that have no reference SQL, and for general track invariants."""

import cmath
import json
import math
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import (
    METRES_PER_DEGREE,
    time_at,
    make_df,
    point,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_matches_reference_sql, assert_same_rows
from trailmill.analytics import cleaning, questions, report, stays
from trailmill.analytics.simplify import simplify
from trailmill.analytics.stay_scan import StayScan
from trailmill.functions.geo import EARTH_RADIUS_M, has_valid_position
from trailmill.operators.sequences import BLOCK_ROWS_SETTING
from trailmill.plans import geography, movement
from trailmill.schemas import TRACKPOINTS
from trailmill.session import using_settings
from trailmill.sources.tables import read_store, read_table
from trailmill.sources.target import Target


def project_tracks(trackpoints) -> dict[int, list[tuple[int, complex]]]:
    valid_points = trackpoints.where(has_valid_position()).dropna(
        subset=["activity_id"]
    )
    sorted_rows = collect_rows(valid_points, "activity_id", "id", "lat", "lon")
    tracks = {}
    for activity_id, rows in groupby(sorted_rows, lambda row: row[0]):
        rows = list(rows)
        _, _, first_lat, first_lon = rows[0]
        lon_scale = math.cos(math.radians(first_lat))
        tracks[activity_id] = [
            (
                point_id,
                complex(((lon - first_lon + 180) % 360 - 180) * lon_scale, lat)
                * METRES_PER_DEGREE,
            )
            for _, point_id, lat, lon in rows
        ]
    return tracks


def distance_to_segment(coord: complex, start: complex, end: complex) -> float:
    projection = ((coord - start) * (end - start).conjugate()).real / (
        abs(end - start) ** 2 or 1
    )
    return abs(coord - start - min(1, max(0, projection)) * (end - start))


def douglas_peucker_size(coords: list[complex]) -> int:
    distances = [distance_to_segment(coord, coords[0], coords[-1]) for coord in coords]
    if max(distances) <= 25:
        return min(len(coords), 2)
    split = distances.index(max(distances))
    return (
        douglas_peucker_size(coords[: split + 1])
        + douglas_peucker_size(coords[split:])
        - 1
    )


def assert_preserves_shape(tracks: dict, retained_ids: set[int]) -> None:
    for track in tracks.values():
        indices = [
            index
            for index, (point_id, _) in enumerate(track)
            if point_id in retained_ids
        ]
        assert indices[0] == 0 and indices[-1] == len(track) - 1
        for a, b in pairwise(indices):
            start, end = track[a][1], track[b][1]
            assert all(
                distance_to_segment(coord, start, end) <= 25.001
                for _, coord in track[a:b]
            )


@pytest.mark.parametrize("tables", ["awkward", "samples"])
def test_simplify_preserves_shape_and_matches_douglas_peucker_size(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables) / (
        "sf0.01" if tables == "samples" else ""
    )
    points = read_table(spark, str(data_dir), TRACKPOINTS)
    simplified = collect_rows(simplify(points), "point_id")
    tracks = project_tracks(points)
    assert_preserves_shape(tracks, {point_id for (point_id,) in simplified})
    assert len(simplified) == sum(
        douglas_peucker_size([coord for _, coord in track]) for track in tracks.values()
    )


def test_simplify_is_independent_of_block_size(spark, tmp_path):
    rng, coord, heading, coords = random.Random(2), 0j, 1 + 0j, []
    for _ in range(200):
        heading *= cmath.exp(1j * rng.gauss(0, 0.4))
        coords.append(coord := coord + 20 * heading)
    zigzag = [complex(40 * n, (-1) ** n * (400 - n)) for n in range(34)]
    points = [
        point(1_000 * activity_id + n, activity_id, degrees.imag, degrees.real)
        for activity_id, track in enumerate([coords, zigzag, coords[:3], [0j] * 50])
        for n, degrees in enumerate(coord / METRES_PER_DEGREE for coord in track)
    ]
    trackpoints = read_table(
        spark, str(write_tables(tmp_path, trackpoints=points)), TRACKPOINTS
    )
    results = []
    for block_size in (4, 32, 65_536):
        with using_settings(spark, {BLOCK_ROWS_SETTING: block_size}):
            results.append(collect_rows(simplify(trackpoints), "point_id"))
    assert results[0] == results[1] == results[2]
    tracks = project_tracks(trackpoints)
    assert_preserves_shape(tracks, {point_id for (point_id,) in results[0]})
    reference_size = sum(
        douglas_peucker_size([coord for _, coord in track]) for track in tracks.values()
    )
    assert len(results[0]) <= 1.1 * reference_size


def test_exact_simplify_keeps_only_corners_of_long_zigzag(spark, tmp_path):
    corners = [complex(300 * n, (-1) ** n * (1_000 - n)) for n in range(600)]
    coords = [
        a + (b - a) * step / 4
        for a, b in zip(corners, corners[1:])
        for step in range(4)
    ]
    degrees = [coord / METRES_PER_DEGREE for coord in [*coords, corners[-1]]]
    points = [point(n, 1, coord.imag, coord.real) for n, coord in enumerate(degrees)]
    trackpoints = read_table(
        spark, str(write_tables(tmp_path, trackpoints=points)), TRACKPOINTS
    )
    assert collect_rows(simplify(trackpoints, exact=True), "point_id") == [
        (4 * n,) for n in range(600)
    ]
    assert 600 < simplify(trackpoints).count() <= 630


def test_simplify_reduces_long_straight_line_to_endpoints(spark):
    degrees = F.col("id") * 1e-5
    line = spark.range(200_000).withColumns(
        {"activity_id": F.lit(1), "lat": degrees, "lon": degrees}
    )
    with using_settings(spark, {BLOCK_ROWS_SETTING: 16_384}):
        assert collect_rows(simplify(line), "point_id") == [(0,), (199_999,)]


def test_detects_stays_spanning_multiple_blocks(spark, tmp_path):
    rng = random.Random(3)
    points = []
    northing = 0.0
    seconds = 0
    # Simulate driving, parking, slow movement that repeatedly exits the stay radius,
    # and repeated or decreasing timestamps.
    phases = [(300, 20), (0, 30), (9, 60), (0, 0), (0, -20), (60, 40)]
    for step_metres, step_seconds in rng.choices(phases, k=40):
        noise = rng.choice([0, 20])
        for _ in range(rng.choice([5, 40, 90])):
            northing = northing + step_metres
            seconds = seconds + step_seconds
            lat = (northing + rng.uniform(-noise, noise)) / METRES_PER_DEGREE
            points.append(point(len(points), 1, lat=lat, seconds=seconds))
    data_dir = write_tables(tmp_path, trackpoints=points)
    with using_settings(spark, {BLOCK_ROWS_SETTING: 32}):
        assert_matches_reference_sql(spark, movement.stay_points, data_dir)


def test_segment_without_split_points_is_scanned_in_multiple_passes(spark, tmp_path):
    rng, points, northing, seconds = random.Random(8), [], 0.0, 0
    for n_points, step_metres, step_seconds in [
        (400, 0, 20),
        (150, 3, 60),
        (200, 0, 0),
        (300, 0, 9),
    ]:
        for _ in range(n_points):
            northing, seconds = northing + step_metres, seconds + step_seconds
            lat, lon = (
                rng.gauss(mean, 25) / METRES_PER_DEGREE for mean in (northing, 0)
            )
            points.append(point(len(points), 1, lat, lon, seconds=seconds))
    data_dir = write_tables(tmp_path, trackpoints=points)
    with using_settings(spark, {BLOCK_ROWS_SETTING: 32}):
        assert_matches_reference_sql(spark, movement.stay_points, data_dir)


def test_task_input_size_is_bounded_for_long_stays(spark, tmp_path, monkeypatch):
    northings = {
        1: [150 * (n % 2) for n in range(3_000)],
        2: [n / 7.1 for n in range(3_000)],
    }
    points = [
        point(
            10_000 * activity_id + n,
            activity_id,
            northing / METRES_PER_DEGREE,
            seconds=5 * n,
        )
        for activity_id, track in northings.items()
        for n, northing in enumerate(track)
    ]

    class GuardedScan(StayScan):
        def stays(self, batches, keys):
            batches = list(batches)
            if batches:
                sizes = (
                    pa.Table.from_batches(batches)
                    .group_by(keys)
                    .aggregate([([], "count_all")])
                )
                assert max(sizes["count_all"].to_pylist()) <= 12 * 32
            return StayScan.stays(self, batches, keys)

        def exits(self, points):
            assert len(points) <= 5 * 32
            return StayScan.exits(self, points)

    monkeypatch.setattr(stays, "StayScan", GuardedScan)
    data_dir = write_tables(tmp_path, trackpoints=points)
    with using_settings(spark, {BLOCK_ROWS_SETTING: 32}):
        assert_matches_reference_sql(spark, movement.stay_points, data_dir)


def test_exits_returns_first_row_outside_each_anchor_radius():
    northings = np.random.default_rng(1).normal(0, 45, 4_000)
    row_indices = np.arange(4_000)
    may_anchor = np.arange(4_000) < 2_000
    lat = np.degrees(northings / EARTH_RADIUS_M)
    columns = {
        "row": row_indices,
        "lat": lat,
        "lon": 0 * lat,
        "time": row_indices,
        "may_anchor": may_anchor,
    }
    table = pa.table(columns)
    actual = StayScan(reach=200, min_seconds=1).exits(table)
    is_outside = np.abs(northings[:2_000, None] - northings[2_000:]) > 200
    assert actual["row"].to_pylist() == np.flatnonzero(is_outside.any(axis=1)).tolist()
    assert (
        actual["exit"].to_pylist()
        == (2_000 + is_outside.argmax(axis=1)[is_outside.any(axis=1)]).tolist()
    )


@pytest.mark.parametrize(
    "job",
    [geography.close_encounters, geography.encounter_groups, geography.contact_chain],
)
def test_encounter_jobs_match_reference_sql_with_duplicate_tracks(spark, tmp_path, job):
    rng, activities, points = random.Random(4), [], []
    users_per_track = [
        ["112", "112"],
        ["a"],
        ["a", "a"],
        ["112", "b"],
        list(map(str, range(300))),
    ]
    users_per_track += [
        rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 3))
        for _ in range(25)
    ]
    for users in users_per_track:
        fixes = [
            (40 + rng.randrange(9) * 0.0008, rng.randrange(1_200)) for _ in range(2)
        ]
        for user in users:
            activities.append((len(activities) + 1, user, None, None, None))
            for lat, seconds in fixes:
                points.append(point(len(points), len(activities), lat, seconds=seconds))
    data_dir = write_tables(tmp_path, activities=activities, trackpoints=points)
    assert_matches_reference_sql(spark, job, data_dir)


def test_frequent_routes_include_long_routes_and_all_subroutes(spark, tmp_path):
    # Five users share districts 0 to 29, four diverge at 12, and one traverses that branch repeatedly.
    paths = (
        [range(30)] * 5 + [[*range(12), 50, 51]] * 4 + [[11, 50, 51, 50, 11, 50, 51]]
    )
    activities = [(n, f"u{n}", None, None, None) for n in range(len(paths))]
    points = [
        point(100 * activity_id + n, activity_id, lat=district / 100)
        for activity_id, path in enumerate(paths)
        for n, district in enumerate(path)
    ]
    data_dir = write_tables(tmp_path, activities=activities, trackpoints=points)
    routes = collect_rows(geography.frequent_routes(spark, str(data_dir)))
    assert len(routes) == 28 * 29 // 2 + 1
    assert [row for row in routes if row[-1]] == [
        (">".join(f"{district}:11600" for district in range(30)), 30, 5, 5, True),
        ("11:11600>50:11600>51:11600", 3, 5, 5, True),
    ]


def test_geojson_export_writes_one_feature_per_line(spark, tmp_path):
    activities = [(n, "c", "vélo", None, None) for n in (2, 3)]
    activities.append((1, 'a "b"\n', None, time_at(0), None))
    points = [
        point(1, 1, 10.0, 179.0),
        point(2, 1, 14.0, -177.0),
        point(3, 2, 1e-5, 2.0),
    ]
    points += [point(4, 2, 91.0), point(5, 2, 1e-5, 2.0), point(6, 3)]
    data_dir = write_tables(tmp_path, activities=activities, trackpoints=points)
    geography.export_tracks_geojson(spark, str(data_dir), str(tmp_path / "out"))

    texts = [path.read_text("utf-8") for path in (tmp_path / "out").glob("part-*")]
    features = [json.loads(line) for text in texts for line in text.splitlines()]
    first, second = sorted(
        features, key=lambda feature: feature["properties"]["activity_id"]
    )
    assert list(first["properties"].values()) == [
        1,
        'a "b"\n',
        None,
        "2008-06-01T12:00:00",
        None,
    ]
    expected_coords = [[[179, 10], [180, 11]], [[-180, 11], [-177, 14]]]
    assert first["geometry"] == {
        "type": "MultiLineString",
        "coordinates": expected_coords,
    }
    assert second["geometry"] == {
        "type": "LineString",
        "coordinates": [[2, 1e-5], [2, 1e-5]],
    }


def test_cleaning_routes_every_point_to_clean_or_rejected_table(
    spark, awkward, tmp_path
):
    points = read_table(spark, str(awkward), TRACKPOINTS)
    target = Target(spark, tmp_path)
    for _ in range(2):
        cleaning.write_clean_points(points, target)
    rejected = target.read(cleaning.REJECTED_POINTS)
    assert_same_rows(target.read(TRACKPOINTS).union(rejected.drop("verdict")), points)
    verdicts = {verdict for (verdict,) in collect_rows(rejected, "verdict")}
    assert verdicts == {"no_activity", "invalid", "stale", "spike"}


def test_task_failure_aborts_report_commit(spark, awkward, tmp_path, monkeypatch):
    failing_df = spark.range(1).select(
        F.raise_error("on purpose").cast("string").alias("user_id")
    )
    monkeypatch.setattr(questions, "users_by_mode", lambda _: failing_df)
    target = Target(spark, tmp_path)
    with pytest.raises(Exception, match="on purpose"):
        report.write_report(read_store(spark, str(awkward)), target)
    assert target.snapshot().tables() == []


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.tuples(st.floats(-95, 95), st.floats(-185, 185)), min_size=20))
def test_reversing_track_preserves_distance(spark, positions):
    activities = make_df(spark, "activities", [(1, "112", "walk", None, None)])

    def compute_distance(direction: int) -> float:
        points = [
            point(direction * n, 1, *position) for n, position in enumerate(positions)
        ]
        return questions.distance_traveled(
            activities, make_df(spark, TRACKPOINTS, points)
        ).first()[0]

    assert compute_distance(1) == pytest.approx(compute_distance(-1), abs=0.0011)

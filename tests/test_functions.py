"""Tests comparing column expressions with Python parsing and arithmetic. Malformed lines are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_tables import MALFORMED_LINES, UNUSUAL_VALID_LINES
from tests.building import make_df, collect_rows, make_trajectory_rows
from trailmill.functions import geo, text, times
from trailmill.ingest.parsing import POINT_COLUMNS, parse_well_formed_points

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, schema: str, rows, expression) -> list:
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


@few_examples
@given(st.lists(st.text("a1.,, \t\u00a0\u3000\u2028\u200b"), min_size=30))
def test_tokens_and_trimming_handle_unicode_whitespace(spark, lines):
    rows = [(line,) for line in lines]
    line = F.col("line")
    assert evaluate(spark, "line string", rows, text.tokens(line)) == [
        line.replace(",", " ").split() for line in lines
    ]
    assert evaluate(spark, "line string", rows, text.trim_whitespace(line)) == list(
        map(str.strip, lines)
    )


def test_file_stem_strips_only_last_extension(spark):
    stems = {
        "a.plt": "a",
        "a.plt.bak": "a.plt",
        "a": "a",
        "a.": "a",
        ".a": "",
        "a (1).x": "a (1)",
    }
    actual = evaluate(spark, "name string", zip(stems), text.file_stem(F.col("name")))
    assert actual == list(stems.values())


def test_parses_unusual_valid_lines_and_drops_malformed_lines(spark):
    lines = make_trajectory_rows("1", "f", UNUSUAL_VALID_LINES + MALFORMED_LINES)
    points = parse_well_formed_points(make_df(spark, "trajectory_lines", lines))
    assert [row[1:] for row in collect_rows(points, "line_no", *POINT_COLUMNS)] == [
        (1.0, 0.5, -776, 1000.0, datetime(2008, 2, 9, 3, 4, 5)),
        (1.0, -0.02, 102, 0.0, datetime(2008, 2, 29, 23, 59, 59)),
        (400.0, -999.0, 2**31 - 1, 0.0, datetime(1, 1, 1)),
        (0.0, 0.0, -(2**31), 0.0, datetime(9999, 12, 31, 23, 59, 59)),
        (1.0, 2.0, -777, 0.0, datetime(1582, 10, 10, 2, 30)),
    ]


@few_examples
@given(st.lists(st.datetimes().map(lambda ts: ts.replace(microsecond=0)), min_size=30))
def test_epoch_seconds_ignore_session_time_zone(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2008, 3, 9, 2, 30),
        datetime(2008, 11, 2, 1, 30),
    ]
    seconds = times.epoch_seconds(F.col("time"))
    round_trip = F.struct(seconds, times.from_epoch_seconds(seconds))
    assert evaluate(spark, "time timestamp_ntz", zip(timestamps), round_trip) == [
        ((ts - datetime(1970, 1, 1)).total_seconds(), ts) for ts in timestamps
    ]


def test_whole_hours_with_and_without_days(spark):
    rows = [(90_000,), (-60,), (3_599,), (86_400,)]
    seconds = F.col("n")
    assert evaluate(spark, "n long", rows, times.whole_hours(seconds)) == [
        25,
        -1,
        0,
        24,
    ]
    assert evaluate(spark, "n long", rows, times.whole_hours(seconds, True)) == [
        1,
        23,
        0,
        0,
    ]


def test_great_circle_distances(spark):
    pairs = [(0, 0, 1, 0), (0, 179.5, 0, -179.5), (90, 0, 90, 120), (10, 20, -10, -160)]
    schema = "a_lat double, a_lon double, lat double, lon double"
    assert evaluate(spark, schema, pairs, geo.distance_km("a_")) == pytest.approx(
        [111.19508, 111.19508, 0, 20015.114], abs=1e-3
    )


def test_cells_round_half_to_even_and_packing_preserves_order(spark):
    ties = [(0.25,), (0.75,), (-0.25,), (float("nan"),)]
    assert evaluate(spark, "x double", ties, geo.cell_number(F.col("x"), 1)) == [
        2,
        8,
        -2,
        None,
    ]

    cells = [
        (lat, lon)
        for lat in (-90_000, -1, 0, 90_000)
        for lon in (-180_000, -1, 0, 180_000)
    ]
    packed = geo.pack_cell(F.col("y"), F.col("x"))
    cell_ids = evaluate(spark, "y long, x long", cells, packed)
    assert cell_ids == sorted(set(cell_ids))
    assert (
        evaluate(spark, "y long, x long", cells, F.struct(*geo.unpack_cell(packed)))
        == cells
    )

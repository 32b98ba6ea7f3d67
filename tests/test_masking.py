"""Tests for the contents and privacy of published masked tracks."""

import pytest
from pyspark.sql import functions as F

from tests.building import METRES_PER_DEGREE, NOON, make_df, point, collect_rows
from tests.comparison import assert_same_rows, run_duckdb
from trailmill.analytics.masking import MASKED_TRACKS, publish_masked
from trailmill.plans import geography, geography_sql
from trailmill.schemas import ACTIVITIES, TRACKPOINTS
from trailmill.sources.target import Target


@pytest.mark.parametrize("tables", ["awkward", "samples"])
def test_masking_verdicts_match_brute_force_reference(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables) / (
        "sf0.01" if tables == "samples" else ""
    )
    verdicts = geography.publish_masked_tracks(spark, str(data_dir), str(tmp_path))
    expected = run_duckdb(geography_sql.MASKING_VERDICTS, data_dir)
    assert_same_rows(verdicts.drop("track_code"), expected)
    published = verdicts.where("verdict = 'published'").drop("point_id", "verdict")
    assert_same_rows(Target(spark, tmp_path).read(MASKED_TRACKS), published)


def test_track_codes_are_unique_per_activity_and_run(spark):
    """Five users walk 1 km north; the first also has a trip ending near the 700 m point."""
    activities = [(n, f"u{n % 5}", None, None, None) for n in range(6)]
    offsets = [(n, metres) for n in range(5) for metres in (0, 199, 400, 700, 1000)] + [
        (5, 750)
    ]
    points = [
        point(point_id, activity_id, metres / METRES_PER_DEGREE, 180.0, seconds=3599)
        for point_id, (activity_id, metres) in enumerate(offsets)
    ]
    tables = make_df(spark, ACTIVITIES, activities), make_df(spark, TRACKPOINTS, points)
    first_run, second_run = (publish_masked(*tables, Target(spark)) for _ in range(2))

    expected = [("near_end", None, 17), ("published", NOON, 5), ("rare_cell", None, 4)]
    assert collect_rows(first_run.groupBy("verdict", "hour_start").count()) == expected
    assert (
        first_run.union(second_run).agg(F.count_distinct("track_code")).first()[0] == 10
    )

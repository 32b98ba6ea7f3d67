"""Tests for the data that maintenance jobs write, reject and leave unchanged."""

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, time_at, make_df, point, collect_rows
from tests.comparison import assert_same_rows
from trailmill.maintenance import deletion, edits, repair
from trailmill.maintenance.duplicates import find_duplicate_activities
from trailmill.schemas import ACTIVITIES
from trailmill.sources.catalog import Namespace
from trailmill.sources.tables import read_store, read_table
from trailmill.sources.target import Target


@pytest.fixture
def users(spark):
    return make_df(spark, "gps_users", [("007", True)])


def edit(edit_id, activity_id, user_id="007", mode="walk") -> tuple:
    return edit_id, activity_id, user_id, mode, None, None, NOON


def test_append_preserves_existing_files_and_quarantines_invalid_edits(
    spark, users, tmp_path
):
    tables = Namespace(spark)
    quarantine = Target(spark, tmp_path)
    tables.create_tables([ACTIVITIES])
    tables.append(
        ACTIVITIES, make_df(spark, ACTIVITIES, [(41, "007", None, None, None)])
    )
    existing_files = set(tables.read(ACTIVITIES).inputFiles())
    staged = [edit(9, None, mode="bus"), edit(2, None), edit(2, None), edit(3, 41)]
    staged += [edit(4, None, None), edit(5, None, "7"), edit(6, None, mode="x" * 41)]

    result = edits.append_new_activities(
        tables, make_df(spark, "activity_edits", staged), users, quarantine
    )
    assert collect_rows(result, "id", "transportation_mode") == [
        (41, None),
        (42, "walk"),
        (43, "bus"),
    ]
    assert existing_files < set(tables.read(ACTIVITIES).inputFiles())
    assert collect_rows(quarantine.read(edits.REJECTED_EDITS), "edit_id", "reason") == [
        (4, "user_id_null"),
        (5, "unknown_user"),
        (6, "mode_too_long"),
    ]


def test_apply_corrections_is_idempotent(spark, awkward, tmp_path):
    store = read_store(spark, str(awkward))
    target = Target(spark, tmp_path)
    staged = read_table(spark, str(awkward), "activity_edits")
    first_run = edits.apply_corrections(store.activities, staged, store.users, target)
    second_run = edits.apply_corrections(
        target.read(ACTIVITIES), staged, store.users, target
    )
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))
    assert {outcome for (outcome,) in collect_rows(second_run, "outcome")} == {
        "kept",
        "updated",
    }
    assert not target.read(edits.REJECTED_EDITS).isEmpty()


def test_cascading_delete_leaves_other_rows_unchanged(spark, awkward, tmp_path):
    store = read_store(spark, str(awkward))
    requests = read_table(spark, str(awkward), "delete_requests")
    deleted = deletion.delete_with_cascade(store, requests, Target(spark, tmp_path))
    remaining = read_store(spark, str(tmp_path)).by_name()
    for table, df in store.by_name().items():
        deleted_ids = [
            row_id for name, row_id, _ in collect_rows(deleted) if name == table
        ]
        assert deleted_ids
        assert_same_rows(
            remaining[table], df.where(~F.col("id").cast("string").isin(deleted_ids))
        )


def test_duplicates_require_same_point_order_and_null_positions(spark):
    nan = float("nan")
    tracks = {
        1: [(0.0, nan), (None, 2.0)],
        2: [(-0.0, nan), (None, 2.0)],
        3: [(None, 2.0), (0.0, nan)],
        4: [(0.0, nan), (2.0, None)],
        0: [(0.0, nan), (None, 2.0)],
    }
    points = [
        point(10 * activity_id + n, activity_id, *position)
        for activity_id, positions in tracks.items()
        for n, position in enumerate(positions)
    ]
    activities = [
        (activity_id, str(activity_id), None, None, None)
        for activity_id in (1, 2, 3, 4)
    ]
    tables = make_df(spark, "activities", activities), make_df(
        spark, "trackpoints", points
    )
    assert collect_rows(find_duplicate_activities(*tables)) == [(2, 1, 2, 2, False)]


def test_compaction_sorts_points_within_each_file(spark, awkward, as_if_huge):
    store = read_store(spark, str(awkward))
    compacted = repair.compact(store, Target(spark)).trackpoints
    assert_same_rows(compacted, store.trackpoints)
    for file in compacted.inputFiles():
        keys = spark.read.parquet(file).select("activity_id", "id").dropna().collect()
        assert keys == sorted(keys)

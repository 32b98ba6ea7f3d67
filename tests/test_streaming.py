"""Tests for streaming jobs with out-of-order data, restarts and replayed micro-batches."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import make_arrow_table, time_at, make_df, collect_rows
from tests.comparison import assert_same_rows, run_duckdb
from trailmill.plans import live_sql
from trailmill.schemas import ACTIVITIES, SCHEMAS, TRACKPOINTS
from trailmill.sources.tables import read_table
from trailmill.sources.target import Target
from trailmill.streaming import files, fixes, modes, sessions, tracks
from trailmill.streaming.inputs import stream_table
from trailmill.streaming.keyed_table import KeyedTable

FEED_JOBS = {
    "STREAM_STORE_FIXES": lambda feed, _: fixes.store_fixes(feed),
    "STREAM_LATEST_POSITION": lambda feed, _: fixes.latest_positions(feed),
    "STREAM_CELL_TRAFFIC": lambda feed, _: fixes.cell_traffic(feed),
    "STREAM_PLACE_VISITORS": fixes.place_visits,
    "STREAM_TRACK_TOTALS": lambda feed, _: tracks.track_totals(feed, block_fixes=4),
    "STREAM_GAP_ALERTS": lambda feed, _: tracks.gap_alerts(feed, block_fixes=4),
    "STREAM_USER_SESSIONS": lambda feed, _: sessions.build_user_sessions_job(feed),
}


class StreamSourceDir:
    """A streaming file source directory for one table."""

    def __init__(self, spark, tmp_path, table: str):
        self.folder = tmp_path / table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def receive(self, batch) -> None:
        pq.write_table(
            batch, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


def split_randomly_in_half(data_dir, table: str) -> list:
    arrow_table = pq.read_table(data_dir / f"{table}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [arrow_table.take(shuffled_indices[offset::2]) for offset in range(2)]


def drop_last_batch_commit(tmp_path) -> None:
    """Simulate a crash after the target commit but before Spark updates its commit log."""
    commit_log_dir = tmp_path / "target" / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commit_log_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commit_log_dir / name).unlink(missing_ok=True)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, tmp_path / "target")


@pytest.mark.parametrize("name", FEED_JOBS)
def test_restarts_and_out_of_order_data_do_not_change_result(
    spark, awkward, tmp_path, target, name
):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    job = FEED_JOBS[name](source.stream, read_table(spark, str(awkward), "places"))
    for batch in split_randomly_in_half(awkward, "point_feed"):
        source.receive(batch)
        result = job.catch_up(target, state_partitions=2)
        drop_last_batch_commit(tmp_path)
    assert target.snapshot().version == 2
    assert_same_rows(result, run_duckdb(getattr(live_sql, name), awkward))


def test_retry_after_uncommitted_write_does_not_duplicate_rows(
    spark, awkward, tmp_path, target
):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    source.receive(pq.read_table(awkward / "point_feed.parquet"))
    job = fixes.store_fixes(source.stream)

    def write_then_fail(commit, batch):
        job.write(commit, batch)
        raise OSError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, write=write_then_fail).catch_up(target, state_partitions=2)
    assert_same_rows(
        job.catch_up(target), run_duckdb(live_sql.STREAM_STORE_FIXES, awkward)
    )


def make_point_feed(*seconds: int):
    rows = [(n, "u", 1, 0.0, 0.0, 0, time_at(n), time_at(n)) for n in seconds]
    return make_arrow_table(SCHEMAS["point_feed"], rows)


def test_late_fixes_update_then_retract_gap_alert(spark, tmp_path, target):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    results = []
    for batch in ([0, 599], [299], [400]):
        source.receive(make_point_feed(*batch))
        alerts = tracks.gap_alerts(source.stream).catch_up(target, state_partitions=2)
        results.append(collect_rows(alerts, "prev_fix_id", "fix_id"))
    assert results == [[(0, 599)], [(299, 599)], []]


def test_late_fix_merges_two_sessions(spark, tmp_path, target):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    results = []
    for batch in ([0, 300], [299]):
        source.receive(make_point_feed(*batch))
        user_sessions = sessions.build_user_sessions_job(source.stream).catch_up(
            target, state_partitions=2
        )
        results.append(collect_rows(user_sessions, "session_start", "n_fixes"))
    assert results == [[(time_at(0), 1), (time_at(300), 1)], [(time_at(0), 3)]]


def test_session_merge_updates_summary_and_tracks_incrementally(
    spark, tmp_path, target
):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    results = []
    for batch in ([(1, 0), (1, 200), (2, 400), (3, 1_000)], [(2, 500), (1, 750)]):
        rows = [
            (second, "u", track, 0.0, 0.0, 0, time_at(second), time_at(0))
            for track, second in batch
        ]
        source.receive(make_arrow_table(SCHEMAS["point_feed"], rows))
        user_sessions = sessions.build_user_sessions_job(source.stream).catch_up(
            target, state_partitions=2
        )
        results.append(
            collect_rows(user_sessions, "session_end", "n_fixes", "n_tracks")
        )
    assert results == [
        [(time_at(400), 3, 2), (time_at(1_000), 1, 1)],
        [(time_at(1_000), 6, 3)],
    ]
    added_tracks = target.snapshot().read_last_write(sessions.SESSION_TRACKS.name)
    assert collect_rows(added_tracks, "session_start", "track_id") == [(time_at(0), 3)]


def test_track_with_sparse_fix_ids_is_aggregated_in_blocks(
    spark, tmp_path, target, as_if_huge
):
    rows = [
        (n * 100_000, "u", 1, 0.0, 0.0, n % 5, time_at(n), time_at(n))
        for n in range(60)
    ]
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    source.receive(make_arrow_table(SCHEMAS["point_feed"], rows))
    totals = tracks.track_totals(source.stream).catch_up(target, state_partitions=2)
    assert collect_rows(totals) == [("u", 1, 60, 0.0, 48)]


def test_late_fix_reprocesses_only_its_own_and_adjacent_blocks(spark, tmp_path, target):
    source = StreamSourceDir(spark, tmp_path, "point_feed")
    # The late fix has null coordinates, so it removes the only step with a nonzero distance.
    initial_rows = [
        (n * 8, "u", 1, 0.3 * (n > 50), 0.0, n, time_at(n), time_at(n))
        for n in range(100)
    ]
    for rows in (
        initial_rows,
        [(405, "u", 1, None, None, 60, time_at(50), time_at(200))],
    ):
        source.receive(make_arrow_table(SCHEMAS["point_feed"], rows))
        job = tracks.track_totals(source.stream, block_fixes=4)
        totals = job.catch_up(target, state_partitions=2)
    assert collect_rows(totals) == [("u", 1, 101, 0.0, 108)]

    snapshot = target.snapshot()
    changed_blocks = tracks.get_changed_block_ranges(
        snapshot, snapshot.read_last_write("track_blocks")
    ).rows
    before = [(False, 50), (False, 51)]
    after = [(True, 50), (True, 51), (True, 60)]
    assert (
        collect_rows(changed_blocks, "is_current", "first_altitude") == before + after
    )


def test_points_are_counted_when_arriving_before_or_after_their_activity(
    spark, awkward, tmp_path, target
):
    sources = {
        table: StreamSourceDir(spark, tmp_path, table)
        for table in (ACTIVITIES, TRACKPOINTS)
    }
    job = modes.count_points_by_mode(*[source.stream for source in sources.values()])
    for table, batch_index in (
        (TRACKPOINTS, 0),
        (ACTIVITIES, 0),
        (TRACKPOINTS, 1),
        (ACTIVITIES, 1),
    ):
        sources[table].receive(split_randomly_in_half(awkward, table)[batch_index])
        result = job.catch_up(target, state_partitions=2)
    assert_same_rows(result, run_duckdb(live_sql.STREAM_POINTS_BY_MODE, awkward))
    assert target.read("travellers").count() == sum(
        row.n_users for row in result.collect()
    )


def test_keyed_table_compaction_preserves_rows(spark, target):
    table = KeyedTable("pairs", ["part", "key"], max_writes=3)
    expected = {}
    for step in range(6):
        group = step % 2
        rows = [(group, 10 * group + n, step // 4) for n in range(step, 5)]
        expected[group] = rows
        with target.commit() as commit:
            replacement_df = make_df(spark, "part long, key long, value long", rows)
            group_keys = make_df(spark, "part long", [(group,)])
            existing_df = (
                table.read_groups(commit, group_keys)
                if step
                else replacement_df.limit(0)
            )
            table.replace_rows(commit, existing_df, replacement_df)
        assert collect_rows(table.read(commit)) == sorted(sum(expected.values(), []))
        assert len(commit.folders("pairs")) <= 3


def test_compaction_skips_large_base_write_and_retains_tombstones(spark, target):
    table = KeyedTable("numbers", ["id"], max_writes=3)
    with target.commit() as initial_commit:
        table.upsert(initial_commit, spark.range(50_000))
    for step in range(4):
        with target.commit() as commit:
            table.replace_rows(commit, spark.range(step, step + 1), spark.range(0))
    assert commit.folders("numbers")[:-2] == initial_commit.folders("numbers")
    assert table.read(commit).selectExpr("min(id)", "count(*)").first() == (4, 49_996)

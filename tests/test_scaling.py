"""Tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from trailmill.analytics import encounters, masking, tracks
from trailmill.functions.steps import step_km
from trailmill.operators import pagerank, similarity
from trailmill.operators.joins import join_lookup, join_salted
from trailmill.operators.meetings import find_encounters
from trailmill.operators.paths import get_frontier_edges
from trailmill.operators.sequences import (
    BLOCK_COLUMN,
    BLOCK_ROWS_SETTING,
    assign_fixed_size_blocks,
    position,
)
from trailmill.plans import geography, movement, reports
from trailmill.session import using_settings
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

# Lower the thresholds so that AQE treats a few thousand rows like a few gigabytes.
SMALL_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
    BLOCK_ROWS_SETTING: 512,
}


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture
def hot_points(spark):
    """Skewed track points, with a third of the rows in a single activity."""
    n = F.col("id")
    with using_settings(spark, SMALL_THRESHOLDS):
        yield spark.range(60_000, numPartitions=16).withColumns(
            {
                "activity_id": F.when(n % 3 == 0, -1).otherwise(F.floor(n / 50)),
                "lat": F.sin(n),
                "lon": F.cos(n),
                "altitude": (n % 100).cast("int"),
                "date_time": F.lit("2008-01-01").cast("timestamp_ntz"),
            }
        )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def largest_partition_share(df) -> float:
    partition_ids = df.withColumn("part", F.spark_partition_id()).toPandas()["part"]
    return partition_ids.value_counts(normalize=True).max()


def test_ascent_query_scans_pruned_columns_once_without_python_udfs(
    spark, data_dir, capsys
):
    plan = get_query_plan(reports.top_users_by_ascent(spark, data_dir), capsys)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,activity_id:bigint,altitude:int",
        "id:bigint,user_id:string",
    ]
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_bounding_box_filter_is_pushed_down(spark, data_dir, capsys):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_query_plan(reports.users_at_location(spark, data_dir), capsys)
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert (
        "GreaterThanOrEqual(lat,39.91" in pushed_filters
        and "LessThanOrEqual(lon,116.39" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        movement.split_trips_at_gaps,
        movement.fill_invalid_altitudes,
        movement.resample_tracks,
        movement.simplify_tracks,
        movement.stay_points,
        geography.place_boundary_visits,
    ],
)
def test_chained_transforms_on_short_tracks_share_one_shuffle(
    spark, data_dir, capsys, job
):
    assert (
        get_query_plan(job(spark, data_dir), capsys).count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        geography.place_visitors,
        geography.place_boundary_visits,
        geography.nearest_place_to_trip_end,
        geography.close_encounters,
        movement.overlapping_activities,
        reports.avg_activities_per_user,
    ],
)
def test_large_inputs_avoid_cartesian_and_broadcast_joins(
    spark, data_dir, as_if_huge, capsys, job
):
    assert not re.search(
        "Cartesian|Broadcast", get_query_plan(job(spark, data_dir), capsys)
    )


def test_skewed_activity_is_split_across_window_partitions(hot_points):
    assert largest_partition_share(tracks.compute_point_steps(hot_points)) < 0.1


def test_skewed_activity_stays_split_after_join_on_activity_id(
    spark, hot_points, capsys
):
    activities = spark.range(-1, 1_200).withColumn("transportation_mode", F.lit("walk"))
    assert (
        largest_partition_share(tracks.build_steps(hot_points, activities).rows) < 0.1
    )
    totals = tracks.aggregate_steps(
        tracks.filter_points_by_activities(activities, hot_points), km=step_km()
    )
    assert re.search(
        r"hashpartitioning\(activity_id#\w+, block#", get_query_plan(totals, capsys)
    )


def test_join_lookup_splits_hot_key_when_joining_own_aggregate(hot_points):
    point_counts = hot_points.groupBy("activity_id").count()
    assert largest_partition_share(hot_points.join(point_counts, "activity_id")) > 0.33
    assert (
        largest_partition_share(join_lookup(hot_points, point_counts, "activity_id"))
        < 0.1
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, hot_points):
    lookup = spark.range(-1, 600).toDF("activity_id").withColumn("known", F.lit(1))
    with using_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = join_salted(hot_points, lookup, "activity_id", ["id"])
        assert largest_partition_share(joined) < 0.1
        assert tuple(joined.agg(F.count("*"), F.sum("known")).first()) == (
            60_000,
            40_000,
        )


def test_blocks_are_sized_by_row_count_with_sparse_ids(hot_points):
    sparse_tracks = tracks.build_tracks(
        hot_points.withColumn("id", F.col("id") * 100_000)
    )
    block_sizes = [
        size for _, size in sparse_tracks.long.groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert sum(block_sizes) == 20_000
    assert max(block_sizes) <= 512 and len(block_sizes) < 20_000 / 512 + 32


def test_short_activities_use_one_shuffle_despite_skewed_activity(
    spark, hot_points, capsys
):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        steps = tracks.build_steps(hot_points).with_running(place=position())
        assert steps.long is not None
        assert (
            get_query_plan(steps.short, capsys).count("Exchange hashpartitioning") == 1
        )


def test_dense_encounters_between_two_owners_are_distributed_across_tasks(spark):
    n = F.col("id")
    points = spark.range(200_000, numPartitions=4).withColumns(
        {
            "track": n % 200,
            "lat": 40 + F.sin(n) * 1e-4,
            "lon": 116 + F.cos(n * 3) * 1e-4,
        }
    )
    owners = spark.range(200).select(n.alias("track"), (n % 2).alias("owner"))
    with using_settings(spark, {"spark.sql.shuffle.partitions": 8}):
        moments = find_encounters(
            points.withColumn("time", 100 + n % 3), owners, 100, 60
        ).moments
        partition_sizes = (
            moments.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.max() < 0.2 * partition_sizes.sum()


def test_path_search_expands_only_frontier_edge_blocks(spark):
    edges = spark.range(5_000).selectExpr("id AS src", "id + 1 AS dst")
    frontier = spark.range(77, 78).toDF("node")
    assert (
        0
        < get_frontier_edges(
            assign_fixed_size_blocks(edges, ["src"], 100), frontier
        ).count()
        <= 100
    )


def test_prefix_filter_prunes_sets_sharing_only_frequent_items(spark):
    n = F.col("id")
    rare_items = F.sequence(
        1_000 + F.least(n, F.lit(498)) * 20, 1_011 + F.least(n, F.lit(498)) * 20
    )
    sets = spark.range(500).withColumn(
        "items", F.concat(F.sequence(F.lit(1), F.lit(20)), rare_items)
    )
    candidates = similarity.prefix_items(
        sets, sets.select("id", F.size("items").alias("size")), 0.5
    )
    assert {row.id for row in candidates.collect()} == {498, 499}


def test_candidate_pairs_are_generated_only_from_rare_items(spark, monkeypatch):
    """All sets share the same frequent items, and each shares one rare item with its neighbour."""
    original_verify = similarity._verified
    pair_counts = []
    n = F.col("id")

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.select("id", "leader").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    item_ranges = F.sequence(F.lit(1), F.lit(20)), F.sequence(
        100 + n * 20, 110 + n * 20
    )
    items = F.concat(*item_ranges, F.array(-F.floor(n / 2)))
    sets = spark.range(1_500).withColumns({"piece": F.lit(0), "items": items})
    assert similarity.find_similar_pairs(sets, 0.5).isEmpty()
    assert sum(pair_counts) < 10 * 1_500


def test_users_with_duplicate_tracks_are_counted_without_pairwise_expansion(
    spark, monkeypatch
):
    materialized = []

    def materialize_spy(df, label):
        materialized.append(materialize(df, label))
        return materialized[-1]

    monkeypatch.setattr(encounters, "materialize", materialize_spy)
    activities = spark.range(3_000).selectExpr("id", "string(id) AS user_id")
    # Place three user clusters in a line so that only the middle one is in range of both others.
    points = activities.selectExpr(
        "id AS activity_id",
        "id % 3 * 8e-4 AS lat",
        "0D AS lon",
        "timestamp_ntz'2008' AS date_time",
    )
    groups = encounters.find_encounter_groups(
        activities, encounters.find_meetings(activities, points)
    )
    actual = groups.groupBy("group_id", "group_size", "n_contacts").count().collect()
    assert sorted(actual) == [("0", 3_000, 1_999, 2_000), ("0", 3_000, 2_999, 1_000)]
    assert max(table.count() for table in materialized) == 3_000


def test_sparse_cells_match_bounding_boxes_in_one_join(spark):
    points = spark.range(9).selectExpr(
        "id AS track", "id * 1e-5 AS lat", "0D AS lon", "id AS time"
    )
    moments = find_encounters(
        points, points.selectExpr("track", "track AS owner"), 100, 60
    ).moments
    assert moments._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert moments.select("a_shape", "b_shape").distinct().count() == 36


def test_pagerank_handles_dangling_nodes_without_full_fan_out(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    dangling_edges = spark.range(500).selectExpr(
        "id AS src", "-1 - id AS dst", "1 AS weight"
    )
    pagerank.pagerank(dangling_edges, iterations=1)
    assert (
        materialized["shares"].groupBy("node").count().agg(F.max("count")).first()[0]
        == 2
    )


def capture_masking_steps(points, monkeypatch) -> dict:
    """Mask the tracks of seven users and return the intermediate and final DataFrames by label."""
    spark, steps = points.sparkSession, {}

    def materialize_spy(df, label):
        steps[label] = df
        return materialize(df, label)

    monkeypatch.setattr(masking, "materialize", materialize_spy)
    activities = spark.range(-1, 1200).withColumn(
        "user_id", F.pmod("id", F.lit(7)).cast("string")
    )
    result = masking.publish_masked(activities.hint("broadcast"), points, Target(spark))
    return steps | {"result": result}


def test_masking_shuffles_points_once_with_pruned_columns(
    spark, hot_points, monkeypatch, capsys
):
    """The few busy cells are below the broadcast threshold; points and trip endpoints exceed it."""
    timestamped_points = hot_points.withColumn(
        "date_time", F.timestamp_add("SECOND", "id", "date_time")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "40k",
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 2,
    }
    with using_settings(spark, settings):
        for df in capture_masking_steps(timestamped_points, monkeypatch).values():
            df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    assert [columns for columns in shuffled_columns if "id" in columns] == [
        {"id", "activity_id", "user_id", "zone", "lat", "lon", "hour_start"}
    ]


def test_masking_splits_skewed_user_zone_across_partitions(hot_points, monkeypatch):
    """The skewed activity simulates a stationary logger with about a metre of GPS jitter."""
    jitter = F.when(F.col("activity_id") == -1, 1e-5).otherwise(1.0)
    coordinates = {axis: 0.5 + F.col(axis) * jitter for axis in ("lat", "lon")}
    steps = capture_masking_steps(hot_points.withColumns(coordinates), monkeypatch)
    assert largest_partition_share(steps["marked"]) < 0.1

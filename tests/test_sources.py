"""Tests for targets, the shared workspace, directory trees, the catalog and SQL queries."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from tests.building import make_df, collect_rows
from tests.comparison import assert_same_rows
from trailmill.sources import workspace
from trailmill.sources.catalog import Namespace, run_sql
from trailmill.sources.deliveries import read_delivery
from trailmill.sources.files import SharedPath
from trailmill.sources.tables import read_store
from trailmill.sources.target import Target
from trailmill.sources.tree import (
    DirectoryTreeReader,
    write_trajectory_files,
    write_tree,
)


def test_failed_commit_leaves_target_unchanged(spark, tmp_path):
    target = Target(spark, tmp_path)
    target.save("numbers", spark.range(3))
    failing_df = spark.range(1).select(
        F.raise_error("on purpose").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="on purpose"), target.commit() as commit:
        commit.replace({"numbers": spark.range(5), "more": failing_df})
    assert target.snapshot().tables() == ["numbers"]
    assert target.read("numbers").count() == 3


def test_overwrite_keeps_previous_version_readable(spark, tmp_path):
    target = Target(spark, tmp_path)
    previous_df = target.save("numbers", spark.range(3))
    assert collect_rows(target.save("numbers", previous_df.where("id > 1"))) == [(2,)]
    assert previous_df.count() == 3


def test_save_rejects_schema_mismatch(spark, tmp_path):
    target = Target(spark, tmp_path)
    target.save("numbers", spark.range(1))
    with pytest.raises(ValueError, match="differs"):
        target.save("numbers", spark.range(1).toDF("other"))


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    target = Target(spark, tmp_path)
    with pytest.raises(FileExistsError), target.commit() as stale_commit:
        target.save("numbers", spark.range(1))
        stale_commit.append({"numbers": spark.range(9)})
    assert target.read("numbers").count() == 1


def test_intermediate_tables_are_written_under_shared_root(spark):
    (file,) = workspace.materialize(
        spark.range(1, numPartitions=1), "probe"
    ).inputFiles()
    assert workspace.shared_root(spark).removeprefix("file:") in file


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    retained_df = workspace.materialize(spark.range(3), "probe")
    with workspace.short_lived_tables():
        files = workspace.materialize(spark.range(3), "probe").inputFiles()
    assert files and not any(SharedPath(spark, file).exists() for file in files)
    assert retained_df.count() == 3


def test_shared_root_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.trailmill.neverSet")
    monkeypatch.setattr(workspace, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_root(spark)


def test_delivery_round_trips_through_directory_tree(spark, awkward, tmp_path):
    delivery = read_delivery(spark, str(awkward))
    root = str(tmp_path / "a tree")
    write_tree(delivery, root, line_end="\r")
    read_back = read_delivery(spark, root)
    for actual, expected in zip(read_back[:3], delivery[:3]):
        assert_same_rows(actual, expected)
    assert delivery.folders.subtract(read_back.folders).isEmpty()
    with pytest.raises(FileExistsError):
        write_tree(delivery, root)


@pytest.mark.parametrize("range_bytes", [1, 7, 4_097])
def test_byte_range_reads_handle_mixed_line_endings(spark, tmp_path, range_bytes):
    contents = {
        "mixed": "a\r\nb\rc\n\n\r\r\né\u2028步\x0c\n"
        + "x" * 4_090
        + "\r\n"
        + "y" * 5_000
        + "\r",
        "unended": "one\ntwo",
        "blank": "\n",
        "nothing": "",
    }
    trajectory_dir = tmp_path / "Data" / "1" / "Trajectory"
    trajectory_dir.mkdir(parents=True)
    for name, content in contents.items():
        (trajectory_dir / name).write_bytes(content.encode())
    assert collect_rows(
        DirectoryTreeReader(spark, str(tmp_path), range_bytes).trajectory_lines()
    ) == [
        ("1", name, line_no, line.decode())
        for name, content in sorted(contents.items())
        for line_no, line in enumerate(content.encode().splitlines(), 1)
    ]


def test_rejects_path_traversal_in_file_names(spark, tmp_path):
    lines = make_df(spark, "trajectory_lines", [("1", "../../../escaped", 1, "")])
    with pytest.raises(Exception, match="not usable as a name"):
        write_trajectory_files(lines, str(tmp_path / "tree"))
    assert not list(tmp_path.rglob("escaped"))


def test_dropping_catalog_tables(spark, tmp_path):
    namespace = Namespace(spark, location=str(tmp_path))
    namespace.create_tables()
    namespace.append(
        "gps_users", make_df(spark, "has_labels boolean, id string", [(True, "007")])
    )
    assert collect_rows(namespace.read("gps_users")) == [("007", True)]

    namespace.drop_tables()
    assert list(Path(tmp_path).rglob("*.parquet"))
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        namespace.drop_table("gps_users")
    namespace.create_tables()
    assert namespace.read("gps_users").isEmpty()


def test_run_sql_binds_parameters_and_raises_on_invalid_statements(spark, awkward):
    store = read_store(spark, str(awkward))
    statement = "SELECT id FROM User WHERE id = ?"
    assert collect_rows(run_sql(store, statement, ["007"])) == [("007",)]
    assert collect_rows(run_sql(store, statement, ["' OR '' = '"])) == []
    with pytest.raises(ParseException):
        run_sql(store, "SELEC 1")
    with pytest.raises(AnalysisException):
        run_sql(store, "SELECT speed FROM trackpoints")

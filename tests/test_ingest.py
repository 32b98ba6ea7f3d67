"""Tests for ingestion side effects: quarantining, rejections, restarts and repeated merges."""

import pyarrow.parquet as pq
import pytest
from tests.building import point, collect_rows, make_trajectory_rows, write_tables
from trailmill.plans import load_stages
from trailmill.sources.deliveries import read_delivery


@pytest.fixture(scope="module")
def delivery(spark, awkward):
    return read_delivery(spark, str(awkward))


def test_path_keys_include_empty_folders_and_orphan_files(spark, tmp_path):
    lines = make_trajectory_rows("1", "a.b.plt", []) + make_trajectory_rows(
        "3", "c", []
    )
    folders = zip(["Data/1", "Data/1/Trajectory", "Data/2/Trajectory"])
    write_tables(tmp_path, trajectory_lines=lines, dataset_folders=folders)
    assert collect_rows(load_stages.path_keys(spark, str(tmp_path))) == [
        (None, "3", "c", "c"),
        ("Data/1/Trajectory", "1", "a.b.plt", "a.b"),
        ("Data/2/Trajectory", "2", None, None),
    ]

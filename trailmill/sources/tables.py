"""Read job input tables with their fixed schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailmill.schemas import ACTIVITIES, SCHEMAS, STORE_SCHEMAS, TRACKPOINTS
from trailmill.sources.files import SharedPath
from trailmill.sources.target import Target


class Store(NamedTuple):
    """Loaded recordings: users, their activities and each activity's points, sequenced by ``id``."""

    users: DataFrame
    activities: DataFrame
    trackpoints: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(STORE_SCHEMAS, self))


class Delivery(NamedTuple):
    """Raw files to ingest, with one row per line, and their directory listing."""

    trajectory_lines: DataFrame
    label_lines: DataFrame
    labeled_ids: DataFrame
    folders: DataFrame


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a directory of ``<name>.parquet`` datasets or from another job's target."""
    snapshot = Target(spark, data_dir).snapshot()
    return [
        (
            snapshot.read(name)
            if snapshot.knows(name)
            else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
        )
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    snapshot = Target(spark, data_dir).snapshot()
    paths = (
        snapshot.folders(name)
        if name in snapshot.tables()
        else [f"{data_dir}/{name}.parquet"]
    )
    return sum(SharedPath(spark, path).total_bytes() for path in paths)


def read_store(spark: SparkSession, data_dir: str) -> Store:
    return Store(*read_tables(spark, data_dir, *STORE_SCHEMAS))


def read_recordings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the activities and trackpoints tables, the inputs to most analyses."""
    return read_tables(spark, data_dir, ACTIVITIES, TRACKPOINTS)

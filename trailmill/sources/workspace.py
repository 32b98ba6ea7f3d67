"""Directories for intermediate tables and default outputs under ``spark.checkpoint.dir``.

This directory is shared by all executors, so data written there survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trailmill.session import runs_in_one_process
from trailmill.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trailmill-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/trailmill/{label}-{uuid.uuid4().hex}"


class BucketSpec(NamedTuple):
    """A table's bucket count and bucketing column. Grouping by that column avoids a shuffle."""

    number: int
    column: str


def materialize(
    rows: DataFrame, label: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory and return them as a plain Parquet scan.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics for choosing a join strategy. The table is deleted when it is released, the
    enclosing ``short_lived_tables`` block exits, or the application ends.

    Each task writes one file per bucket it has rows for, so repartition the input to match
    ``buckets`` first.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, f"intermediate/{label}")
    if buckets:
        materialized_df = _write_bucketed(rows, folder, buckets)
    else:
        rows.write.parquet(folder)
        materialized_df = spark.read.schema(rows.schema).parquet(folder)
    table_path = SharedPath(spark, folder)
    table_path.remove_when_application_ends()
    _scoped_folders.get([]).append(table_path)
    _materialized_folders[materialized_df] = table_path
    return materialized_df


def _write_bucketed(rows: DataFrame, folder: str, buckets: BucketSpec) -> DataFrame:
    """Write ``rows`` as a bucketed table and return a scan of it.

    Bucketing requires a catalog table. The scan retains the bucket spec, so the catalog entry can
    be dropped immediately.
    """
    spark = rows.sparkSession
    table_name = f"trailmill_{uuid.uuid4().hex}"
    rows.write.bucketBy(*buckets).saveAsTable(table_name, format="parquet", path=folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            folder.remove()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables materialized inside a ``with`` block when the block exits."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def measured(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for accurate size statistics, unless they can already be broadcast.

    Spark estimates a filtered table at its unfiltered size, and would shuffle a large table to
    join it with a few rows. Materializing first lets the actual size decide between a broadcast
    join and a shuffle join.
    """
    return rows if fits_broadcast(rows) else materialize(rows, label)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

"""Streaming ingestion of trajectory files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.ingest.load import last_ids
from trailmill.ingest.parsing import FILE_KEY, MAX_POINTS
from trailmill.ingest.receipts import loaded_activities
from trailmill.ingest.recordings import (
    SOURCE_FILES,
    LastIds,
    Screening,
    activity_rows,
    number_files,
    point_rows,
)
from trailmill.ingest.users import build_user_rows
from trailmill.schemas import ACTIVITIES, SCHEMAS, STORE_SCHEMAS, TRACKPOINTS, USERS
from trailmill.sources.tables import Delivery, Store
from trailmill.sources.target import Commit, Snapshot
from trailmill.sources.tree import DirectoryTreeReader, read_trajectory_files
from trailmill.sources.workspace import materialize
from trailmill.streaming.inputs import stream_ticks
from trailmill.streaming.job import StreamJob

SEEN_FILES = "seen_files"


def load_files(
    trajectory_lines: DataFrame,
    label_lines: DataFrame,
    labeled_ids: DataFrame,
    max_points: int = MAX_POINTS,
) -> StreamJob:
    """Append users, activities and points from incoming files, using the batch load rules.

    All lines of a file must arrive in the same micro-batch. A redelivered file is neither loaded
    nor quarantined again. Each commit records the last assigned ids, so the id sequences continue
    across batches and restarts.
    """
    write_batch = partial(
        _load_batch,
        label_lines=label_lines,
        labeled_ids=labeled_ids,
        max_points=max_points,
    )
    return StreamJob(trajectory_lines, "append", write_batch, loaded_activities)


def load_files_from_tree(
    root: str, label_lines: DataFrame, labeled_ids: DataFrame
) -> StreamJob:
    """Run ``load_files`` on trajectory files that are moved atomically into a directory tree.

    Each trigger lists the tree the same way as a batch load, so it includes files that Spark's
    file source would skip by name. A file is reread only if its size has changed. Start the job
    with a ``processingTime`` trigger, or it will poll the tree continuously.
    """

    def write_batch(commit: Commit, _: DataFrame) -> None:
        listed_files = DirectoryTreeReader(commit.spark, root).trajectory_files()
        commit.create({SEEN_FILES: listed_files.schema})
        new_files = materialize(
            listed_files.subtract(commit.read(SEEN_FILES)), "arrivals"
        )
        if new_files.isEmpty() and commit.knows(SOURCE_FILES):
            return
        commit.append({SEEN_FILES: new_files})
        lines = materialize(read_trajectory_files(new_files, root), "lines")
        _load_batch(commit, lines, label_lines, labeled_ids, MAX_POINTS)

    return StreamJob(
        stream_ticks(label_lines.sparkSession), "append", write_batch, loaded_activities
    )


def _load_batch(
    commit: Commit,
    lines: DataFrame,
    label_lines: DataFrame,
    labeled_ids: DataFrame,
    max_points: int,
) -> None:
    commit.create(STORE_SCHEMAS)
    validation = Screening(lines, max_points)
    store = Store(*map(commit.read, STORE_SCHEMAS))
    id_offsets = LastIds(*(commit.progress("last_ids") or last_ids(store)))
    files_with_ids = number_files(
        _filter_new_files(validation.accepted, commit), id_offsets
    )
    empty_folders_df = commit.spark.createDataFrame(
        [], SCHEMAS["dataset_folders"]
    ).limit(0)
    users = build_user_rows(
        Delivery(lines, label_lines, labeled_ids, empty_folders_df), validation.files
    )
    quarantine_tables = {
        table: df.subtract(commit.read(table)) if commit.folders(table) else df
        for table, df in validation.quarantine().items()
    }
    new_users = users.join(store.users, "id", "left_anti")
    commit.append({USERS: new_users, SOURCE_FILES: files_with_ids, **quarantine_tables})

    files = commit.read_last_write(SOURCE_FILES)
    activities = activity_rows(files, label_lines, labeled_ids)
    commit.append({ACTIVITIES: activities, TRACKPOINTS: point_rows(files, lines)})
    n_files, n_points = files.agg(F.count("*"), F.sum("n_points")).fillna(0).first()
    commit.note_progress(
        last_ids=LastIds(id_offsets.activity + n_files, id_offsets.point + n_points)
    )


def _filter_new_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    if not snapshot.folders(SOURCE_FILES):
        return files
    already_loaded = snapshot.read(SOURCE_FILES).join(files, FILE_KEY, "left_semi")
    return files.join(already_loaded, FILE_KEY, "left_anti")

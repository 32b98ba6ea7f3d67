"""Read and write a delivery as a directory tree of text files::

    labeled_ids.txt
    Data/<user_id>/labels.txt
    Data/<user_id>/Trajectory/<file_name>

Spark's text source skips names that start with a dot or an underscore, decompresses files based on
their extension, ignores empty directories and keeps the full file listing on the driver. Instead,
executors list and read the tree directly through ``pyarrow.fs``, splitting large files into byte
ranges.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmill.operators.batches import iter_rows, to_batches
from trailmill.operators.joins import stack
from trailmill.sources.files import SharedPath, open_folder
from trailmill.sources.tables import Delivery
from trailmill.sources.workspace import fits_broadcast, materialize

RANGE_BYTES = 16 << 20
_TASK_BYTES = 128 << 20

_LABELED_IDS_PATH = "labeled_ids.txt"
_LABELS_PATH_PATTERN = r"\AData/([^/]+)/labels\.txt\z"
_TRAJECTORY_PATH_PATTERN = r"\AData/([^/]+)/Trajectory/([^/]+)\z"

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "size": pa.int64()}
)
_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "lines": pa.list_(pa.binary())}
)


class DirectoryTreeReader:
    """Lists a directory tree once and reads it as delivery tables. Lines end in LF, CRLF or CR.

    Spark underestimates these tables' sizes from the listing, so materialize them before joining.
    """

    def __init__(self, spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES):
        self._root, self._range_bytes = root, range_bytes
        self._entries = materialize(
            _list_tree(spark, SharedPath(spark, root).uri()), "listing"
        )
        self._files = self._entries.where(~F.col("is_folder"))

    def trajectory_files(self) -> DataFrame:
        """Return the ``path`` and ``size`` of every file in a trajectory directory."""
        return self._files.where(F.col("path").rlike(_TRAJECTORY_PATH_PATTERN)).select(
            "path", "size"
        )

    def trajectory_lines(self) -> DataFrame:
        return read_trajectory_files(
            self.trajectory_files(), self._root, self._range_bytes
        )

    def label_lines(self) -> DataFrame:
        files_df = self._files.where(F.col("path").rlike(_LABELS_PATH_PATTERN))
        user_id = F.regexp_extract("path", _LABELS_PATH_PATTERN, 1)
        return _read_lines(files_df, self._root, self._range_bytes, user_id=user_id)

    def labeled_ids(self) -> DataFrame:
        files_df = self._files.where(F.col("path") == _LABELED_IDS_PATH)
        return _read_lines(files_df, self._root, self._range_bytes).select("line_text")

    def dataset_folders(self) -> DataFrame:
        return self._entries.where("is_folder").select(
            F.col("path").alias("folder_path")
        )


def read_trajectory_files(
    files_df: DataFrame, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the trajectory files listed by ``path`` (relative to ``root``) and ``size``."""
    user_id, file_name = (
        F.regexp_extract("path", _TRAJECTORY_PATH_PATTERN, group) for group in (1, 2)
    )
    return _read_lines(
        files_df, root, range_bytes, user_id=user_id, file_name=file_name
    )


def write_trajectory_files(
    lines_df: DataFrame, root: str, line_end: str = "\n"
) -> None:
    """Write trajectory lines to files in a new directory tree."""
    _write_files(_with_path(lines_df, _trajectory_path()), root, line_end)


def write_tree(delivery: Delivery, root: str, line_end: str = "\n") -> None:
    """Write a complete delivery to a new directory tree, including empty directories."""
    labels_path = F.concat(
        F.lit("Data/"), _validate_path_segment("user_id"), F.lit("/labels.txt")
    )
    lines_df = stack(
        _with_path(delivery.trajectory_lines, _trajectory_path()),
        _with_path(delivery.label_lines, labels_path),
        _with_path(
            delivery.labeled_ids.withColumn("line_no", F.lit(1)),
            F.lit(_LABELED_IDS_PATH),
        ),
    )
    _write_files(lines_df, root, line_end)
    path = F.col("folder_path")
    validated_path = _validate_path_value(
        path, path.startswith("Data/") & ~F.array_contains(F.split(path, "/"), "..")
    )
    uri = SharedPath(lines_df.sparkSession, root).uri()
    _foreach_partition(
        delivery.folders.select(validated_path.alias("path")),
        partial(_make_folders, uri=uri),
    )


def _trajectory_path() -> Column:
    """Return each row's trajectory file path, relative to the root directory."""
    return F.concat(
        F.lit("Data/"),
        _validate_path_segment("user_id"),
        F.lit("/Trajectory/"),
        _validate_path_segment("file_name"),
    )


def _with_path(lines_df: DataFrame, path: Column) -> DataFrame:
    return lines_df.select(path.alias("path"), "line_no", "line_text")


def _validate_path_value(value: Column, is_valid: Column) -> Column:
    """Return ``value`` if valid; otherwise fail the job to prevent path traversal."""
    error = F.raise_error(
        F.concat(F.lit("not usable as a name in a folder tree: "), value)
    )
    return F.when(is_valid, value).otherwise(error)


def _validate_path_segment(column: str) -> Column:
    segment = F.col(column)
    return _validate_path_value(
        segment, ~segment.contains("/") & ~segment.isin("", ".", "..")
    )


def _list_tree(spark: SparkSession, uri: str) -> DataFrame:
    """List the top level in a single task, then the user directories in parallel."""
    schema = "path string, is_folder boolean, size long"
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_top_level, uri=uri), schema
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(partial(_list_subfolders, uri=uri), schema)


def _entries(file_infos: Iterable[pyarrow.fs.FileInfo]) -> Iterator[tuple]:
    for entry in file_infos:
        if entry.type != pyarrow.fs.FileType.NotFound:
            yield entry.path, not entry.is_file, entry.size


def _list_top_level(_: Iterable[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    fs = open_folder(uri)
    file_infos = fs.get_file_info(pyarrow.fs.FileSelector("Data"))
    return to_batches(
        _entries([*file_infos, fs.get_file_info(_LABELED_IDS_PATH)]), _ENTRY_SCHEMA
    )


def _list_subfolders(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple]:
        fs = open_folder(uri)
        for path, is_folder, size in iter_rows(batches):
            yield path, is_folder, size
            if is_folder:
                selector = pyarrow.fs.FileSelector(path, recursive=True)
                yield from _entries(fs.get_file_info(selector))

    return to_batches(iter_entries(), _ENTRY_SCHEMA)


def _read_lines(
    files_df: DataFrame, root: str, range_bytes: int, **keys: Column
) -> DataFrame:
    """Return one row per line, with the path-derived ``keys``, ``line_no`` and ``line_text``.

    Files spanning multiple byte ranges are read twice; the first pass counts the lines per range.
    """
    uri = SharedPath(files_df.sparkSession, root).uri()
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, math.ceil(total_bytes / _TASK_BYTES))

    def read_files(selected_files_df: DataFrame) -> DataFrame:
        start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
        ranges_df = selected_files_df.select("path", "size", start.alias("start"))
        return ranges_df.repartition(n_tasks, "path", "start").mapInArrow(
            partial(_read_ranges, uri=uri, range_bytes=range_bytes),
            "path string, start long, lines array<binary>",
        )

    single_range_df = read_files(files_df.where(F.col("size").between(1, range_bytes)))
    ranges_df = single_range_df.withColumn("lines_before", F.lit(0).cast("long"))
    if max_file_bytes > range_bytes:
        multi_range_df = read_files(files_df.where(F.col("size") > range_bytes))
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy("start")
        )
        offsets_df = multi_range_df.withColumn("n_lines", F.size("lines")).select(
            "path", "start", (cumulative_lines - F.col("n_lines")).alias("lines_before")
        )
        offsets_df = materialize(offsets_df, "offsets")
        join_hint = "broadcast" if fits_broadcast(offsets_df) else "merge"
        ranges_df = stack(
            ranges_df,
            multi_range_df.join(offsets_df.hint(join_hint), ["path", "start"]),
        )
    lines_df = ranges_df.withColumns(keys).select(
        *keys, "lines_before", F.posexplode("lines")
    )
    return lines_df.select(
        *keys,
        (F.col("lines_before") + F.col("pos") + 1).alias("line_no"),
        F.make_valid_utf8(F.col("col").cast("string")).alias("line_text"),
    )


def _read_ranges(
    batches: Iterable[pa.RecordBatch], uri: str, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each byte range."""
    fs = open_folder(uri)
    buffer = []
    buffered_bytes = 0
    for path, size, start in iter_rows(batches):
        with fs.open_input_file(path) as file:
            read_start, read_end = (
                _find_line_start(file, size, offset)
                for offset in (start, start + range_bytes)
            )
            buffer.append(
                (
                    path,
                    start,
                    file.read_at(read_end - read_start, read_start).splitlines(),
                )
            )
        buffered_bytes += read_end - read_start
        if buffered_bytes >= range_bytes:
            yield from to_batches(buffer, _RANGE_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield from to_batches(buffer, _RANGE_SCHEMA)


def _find_line_start(file: pa.NativeFile, size: int, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    lookahead_bytes = 4096
    while 0 < offset < size:
        # A trailing CR may be the first half of a CRLF, so defer it to the next read.
        line_end = re.search(
            rb"\n|\r(?=[^\n])", file.read_at(lookahead_bytes + 1, offset - 1)
        )
        if line_end:
            return offset - 1 + line_end.end()
        offset += lookahead_bytes
    return min(offset, size)


def _foreach_partition(
    rows: DataFrame, action: Callable[[Iterable[tuple]], None]
) -> None:
    """Call ``action`` once per partition, passing its rows as tuples."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(iter_rows(batches))
        return iter(())

    rows.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _write_files(lines_df: DataFrame, root: str, line_end: str) -> None:
    root_dir = SharedPath(lines_df.sparkSession, root)
    if root_dir.exists():
        raise FileExistsError(
            f"{root} exists already; a tree is written to a new folder"
        )
    SharedPath(lines_df.sparkSession, f"{root}/Data").make_folder()
    sorted_df = lines_df.repartition("path").sortWithinPartitions("path", "line_no")
    content = F.concat("line_text", F.lit(line_end)).cast("binary").alias("content")
    _foreach_partition(
        sorted_df.select("path", content), partial(_write_partition, uri=root_dir.uri())
    )


def _write_partition(rows: Iterable[tuple], uri: str) -> None:
    """Write each file to a temporary path and rename it, so task retries leave no partial output."""
    fs = open_folder(uri)
    temp_path = f".draft-{uuid.uuid4().hex}"
    for path, lines in groupby(rows, key=itemgetter(0)):
        if "/" in path:
            fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as file:
            file.writelines(map(itemgetter(1), lines))
        fs.move(temp_path, path)


def _make_folders(rows: Iterable[tuple], uri: str) -> None:
    fs = open_folder(uri)
    for (path,) in rows:
        fs.create_dir(path)

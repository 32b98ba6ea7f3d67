"""A job's output directory: a set of Parquet tables with atomic multi-table commits.

Each write goes to a new subdirectory, ``<target>/<table>/<version>-<random>``. A small manifest,
published last, lists the subdirectories of each table. A failed job therefore exposes no partial
writes, and overwriting a table deletes no files. A target supports only one writer at a time.

A store of plain ``<table>.parquet`` datasets is also a valid target, with those as its initial data.
"""

import copy
import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from trailmill.schemas import STORE_SCHEMAS
from trailmill.sources.files import SharedPath
from trailmill.sources.workspace import new_folder_path

_MANIFESTS_DIR = "_manifests"

_log = logging.getLogger(__name__)


class TargetNotEmpty(RuntimeError):
    """Raised when a job would replace existing rows without overwrite enabled."""


class Snapshot:
    """A target's tables as recorded in a single manifest version."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self.spark = spark
        self.path = path
        self.manifest = manifest

    @property
    def version(self) -> int:
        """The number of commits up to and including this one."""
        return self.manifest["version"]

    def tables(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def folders(self, table: str) -> list[str]:
        """List the table's data directories; empty if it is missing or was never written to."""
        return [
            part if _is_uri(part) else f"{self.path}/{part}"
            for part in self._parts(table)
        ]

    def knows(self, table: str) -> bool:
        """Return whether the manifest records the table as either existing or dropped."""
        return table in self.manifest["tables"] or table in self.manifest["dropped"]

    def model_folder(self, name: str) -> str:
        return f"{self.path}/{self.manifest['models'][name]}"

    def progress(self, name: str, default=None):
        """Return the latest progress marker that the writer recorded under ``name``."""
        return self.manifest["progress"].get(name, default)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(*self.folders(table))

    def read_last_write(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(
            *self.folders(table)[-1:]
        )

    def _parts(self, table: str) -> list[str]:
        return self.manifest["tables"].get(table, {}).get("parts", [])

    def _schema(self, table: str) -> StructType:
        if table not in self.manifest["tables"]:
            raise LookupError(
                f"{self.path} has no table {table}; it has {self.tables()}"
            )
        return StructType.fromJson(self.manifest["tables"][table]["schema"])


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which others see only after it commits."""

    def __init__(self, before: Snapshot):
        manifest = copy.deepcopy(before.manifest) | {"version": before.version + 1}
        super().__init__(before.spark, before.path, manifest)
        self.before = before

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty tables. Existing tables must match the given schema."""
        for table, schema in schemas.items():
            normalized = StructType(
                [StructField(field.name, field.dataType) for field in schema]
            )
            self.manifest["tables"].setdefault(
                table, {"schema": normalized.jsonValue(), "parts": []}
            )
            actual = self._schema(table).simpleString()
            expected = normalized.simpleString()
            if actual != expected:
                raise ValueError(
                    f"table {table} is {actual}, which differs from {expected}"
                )

    def create_empty(
        self, schemas: Mapping[str, StructType], overwrite: bool = False
    ) -> None:
        """Create missing tables. Truncate non-empty ones if ``overwrite`` is set; otherwise raise."""
        self.create(schemas)
        if overwrite:
            self.truncate(schemas)
        for table in schemas:
            if self.folders(table) and not self.read(table).isEmpty():
                raise TargetNotEmpty(f"{self.path} already holds rows of {table}")

    def drop(self, table: str) -> None:
        """Mark a table as dropped in the manifest without deleting its files."""
        del self.manifest["tables"][table]
        self.manifest["dropped"] = sorted({*self.manifest["dropped"], table})

    def borrow(self, source: Snapshot) -> None:
        """Reference the data directories of ``source`` for store tables this target doesn't own."""
        for table, schema in STORE_SCHEMAS.items():
            is_owned = self.knows(table) and not any(
                map(_is_uri, self._parts(table)[-1:])
            )
            if table in source.tables() and not is_owned:
                self.create({table: schema})
                source_dirs = source.folders(table)
                self._parts(table)[:] = [
                    SharedPath(self.spark, path).uri() for path in source_dirs
                ]

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to tables concurrently, so small writes don't leave the cluster idle."""
        self.create({table: df.schema for table, df in tables.items()})
        parts = {table: self._new_part(table) for table in tables}
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(df.write.parquet),
                    f"{self.path}/{parts[table]}",
                )
                for table, df in tables.items()
            ]
        for future in futures:
            future.result()
        for table, part in parts.items():
            self._parts(table).append(part)

    def truncate(self, tables: Iterable[str], n_parts_to_keep: int = 0) -> None:
        """Truncate each table to its first ``n_parts_to_keep`` writes. No files are deleted."""
        for table in tables:
            del self._parts(table)[n_parts_to_keep:]

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each table with the given DataFrame."""
        self.truncate(tables)
        self.append(tables)

    def route(
        self, df: DataFrame, table_col: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named in its ``table_col`` column, evaluating ``df`` once.

        ``columns`` maps every possible destination table to its column names.
        """
        self.create(
            {table: df.select(*names).schema for table, names in columns.items()}
        )
        output_dir = self._new_part("-".join(columns))
        df.write.partitionBy(table_col).parquet(f"{self.path}/{output_dir}")
        for table in columns:
            part = f"{output_dir}/{table_col}={table}"
            if SharedPath(self.spark, f"{self.path}/{part}").exists():
                self._parts(table).append(part)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted model to a new subdirectory, whose path ``model_folder`` returns."""
        part = self._new_part(name)
        model.save(f"{self.path}/{part}")
        self.manifest["models"][name] = part

    def note_progress(self, **markers) -> None:
        """Record progress markers, which are committed atomically with the data."""
        self.manifest["progress"].update(markers)

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.version}-{uuid.uuid4().hex[:12]}"


class Target:
    """A job's output directory. Defaults to a new one under the cluster's shared directory.

    A job that modifies only some tables of a store can pass that store as ``base``. The target
    then references the other tables without copying them, and can be read as a complete store.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, base: str | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_folder_path(spark, "output")
        self._base = base

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        manifest = {
            "version": 0,
            "tables": {},
            "dropped": [],
            "models": {},
            "progress": {},
        }
        if latest_path := SharedPath(
            self.spark, f"{self.path}/{_MANIFESTS_DIR}/*.json"
        ).last_match():
            manifest |= json.loads(SharedPath(self.spark, latest_path).read_text())
        snapshot = Snapshot(self.spark, self.path, manifest)
        if untracked := ",".join(
            table for table in STORE_SCHEMAS if not snapshot.knows(table)
        ):
            parquet_glob = SharedPath(
                self.spark, f"{self.path}/{{{untracked}}}.parquet"
            )
            for entry in parquet_glob.matching_names():
                table = entry.removesuffix(".parquet")
                schema = STORE_SCHEMAS[table].jsonValue()
                manifest["tables"][table] = {"schema": schema, "parts": [entry]}
        return snapshot

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the saved table, read back from storage."""
        with self.commit() as commit:
            commit.replace({table: df})
        return commit.read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes in the ``with`` block, or none if it raises."""
        commit = Commit(self.snapshot())
        yield commit
        if self._base:
            commit.borrow(Target(self.spark, self._base).snapshot())
        manifest_path = f"{self.path}/{_MANIFESTS_DIR}/{commit.version:012d}.json"
        SharedPath(self.spark, manifest_path).publish_text(json.dumps(commit.manifest))
        _log.info("%s now holds the tables %s", self.path, ", ".join(commit.tables()))


def _is_uri(part: str) -> bool:
    return ":/" in part

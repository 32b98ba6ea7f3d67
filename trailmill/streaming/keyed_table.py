"""A merge-on-read table that streaming jobs upsert into by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.operators.joins import stack
from trailmill.operators.ranking import first_per_group
from trailmill.sources.files import SharedPath
from trailmill.sources.target import Commit, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A target table with one current row per key.

    Each batch appends only changed rows, with a ``version`` and an ``is_withdrawn`` tombstone flag.
    Reads select the latest version of each key. After ``max_writes`` writes, recent ones are
    compacted, which bounds both the file count and the versions per key. Compaction skips an older
    write as long as it is larger than all later writes combined.

    The first key column should increase over time, so that lookups on it can skip older files.
    """

    name: str
    keys: Sequence[str]
    max_writes: int = 32

    def read(
        self,
        snapshot: Snapshot,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows, applying ``key_filter`` before resolving versions."""
        versions = snapshot.read(self.name)
        return self._current(snapshot, key_filter(versions).select(versions.columns))

    def read_groups(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must include the first key column."""
        candidates = self.versions_from(snapshot, keys_df)
        matched_df = candidates.join(keys_df, keys_df.columns, "left_semi")
        return self._current(snapshot, matched_df.select(candidates.columns))

    def versions_from(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return all row versions whose first key column is at least its minimum in ``keys_df``."""
        min_key = keys_df.agg(F.min(self.keys[0])).scalar()
        return snapshot.read(self.name).where(F.col(self.keys[0]) >= min_key)

    def upsert(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Upsert rows and return a scan of the written data to avoid recomputing them."""
        self._write(commit, df.withColumn("is_withdrawn", F.lit(False)))
        return commit.read_last_write(self.name).select(df.columns)

    def replace_rows(
        self, commit: Commit, existing_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace ``existing_df`` with ``new_df``, deleting keys that are no longer present."""
        changes = stack(
            existing_df.withColumn("change", F.lit(-1)),
            new_df.withColumn("change", F.lit(1)),
        )
        self.apply_changes(commit, changes.select(*new_df.columns, "change"))

    def apply_changes(self, commit: Commit, changes: DataFrame) -> None:
        """Delete rows with ``change`` -1 and upsert rows with 1. Matching pairs cancel out."""
        grouped_changes = changes.repartition(*self.keys).groupBy(
            changes.drop("change").columns
        )
        net_changes = grouped_changes.agg(F.sum("change").alias("net"))
        resolved_changes = first_per_group(
            net_changes.where(F.col("net") != 0), self.keys, F.desc("net")
        )
        self._write(
            commit,
            resolved_changes.withColumn("is_withdrawn", F.col("net") < 0).drop("net"),
        )

    def _current(self, snapshot: Snapshot, versions: DataFrame) -> DataFrame:
        if len(snapshot.folders(self.name)) > 1:
            versions = self._newest(versions)
        return versions.where(~F.col("is_withdrawn")).drop("version", "is_withdrawn")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(
            versions.repartition(*self.keys), self.keys, F.desc("version")
        )

    def _write(self, commit: Commit, changes: DataFrame) -> None:
        if len(folders := commit.folders(self.name)) >= self.max_writes:
            sizes = [
                SharedPath(commit.spark, folder).total_bytes() for folder in folders
            ]
            n_retained = 0
            while n_retained < len(sizes) - 2 and sizes[n_retained] > sum(
                sizes[n_retained + 1 :]
            ):
                n_retained += 1
            compacted_df = self._newest(
                commit.spark.read.parquet(*folders[n_retained:])
            )
            # Tombstones must be kept as long as older versions of their rows may exist.
            compacted_df = (
                compacted_df
                if n_retained
                else compacted_df.where(~F.col("is_withdrawn"))
            )
            commit.truncate([self.name], n_retained)
            commit.append({self.name: compacted_df.orderBy(*self.keys)})
        version = F.lit(commit.version).cast("long")
        commit.append({self.name: changes.withColumn("version", version)})

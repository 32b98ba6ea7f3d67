"""Streaming sources: incoming Parquet files, a rate source and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from trailmill.schemas import SCHEMAS
from trailmill.session import shuffle_partitions
from trailmill.sources.tables import read_table, table_bytes
from trailmill.sources.target import Target
from trailmill.streaming.job import StreamJob

REPLAY_BATCHES = 3

# Target input size in bytes per staged file and per state partition.
_FILE_BYTES = 1 << 20
_STATE_BYTES = 2 << 20


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming Parquet files from a directory, using the fixed schema of ``table``."""
    # Moved files keep their modification time, and by default Spark skips files over a week old.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_ticks(spark: SparkSession) -> DataFrame:
    """Emit one row per trigger, to drive jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


class Replay:
    """Replays stored tables through a streaming job in micro-batches, for backfills or testing.

    The rows are staged once, unchanged, in the job's target, so a replay is also resumable.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        n_batches: int = REPLAY_BATCHES,
    ):
        self._target = Target(spark, target)
        self._data_dir = data_dir
        self._n_batches = n_batches
        self._input_bytes = 0

    def stream(self, table: str, *arrival_order: str) -> DataFrame:
        """Stream a table range-partitioned by ``arrival_order``. Ties arrive in the same batch."""
        spark = self._target.spark
        staging_table = f"replayed_{table}"
        size_bytes = table_bytes(spark, self._data_dir, table)
        self._input_bytes += size_bytes
        if staging_table not in self._target.snapshot().tables():
            n_files = self._n_batches * self._fit_to_cluster(
                size_bytes / self._n_batches / _FILE_BYTES
            )
            source_df = read_table(spark, self._data_dir, table)
            self._target.save(
                staging_table, source_df.repartitionByRange(n_files, *arrival_order)
            )
        snapshot = self._target.snapshot()
        files_per_batch = max(
            len(snapshot.read(staging_table).inputFiles()) // self._n_batches, 1
        )
        return stream_table(
            spark, *snapshot.folders(staging_table), table, files_per_batch
        )

    def run(self, job: StreamJob) -> DataFrame:
        """Run a job until all replayed input is processed and return its result."""
        return job.catch_up(
            self._target, self._fit_to_cluster(self._input_bytes / _STATE_BYTES)
        )

    def _fit_to_cluster(self, desired_partitions: float) -> int:
        """Round a partition count up to at least 2, capped at the session's shuffle partitions."""
        return min(
            max(math.ceil(desired_partitions), 2),
            shuffle_partitions(self._target.spark),
        )

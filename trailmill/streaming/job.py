"""Run a streaming query and commit each micro-batch to a target exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailmill.session import using_settings
from trailmill.sources.target import Commit, Snapshot, Target
from trailmill.sources.workspace import short_lived_tables

# Input can be arbitrarily late, so state is never evicted and must be stored off-heap.
# Session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query with callbacks to ``write`` each micro-batch and ``read`` the result.

    A batch's rows and id are committed atomically. Spark replays the last batch after a restart;
    if it was already committed, the replay is a no-op. The Spark checkpoint is also stored in the
    target, so restarting a job on the same target resumes it.
    """

    updates: DataFrame
    output_mode: str
    write: Callable[[Commit, DataFrame], object]
    read: Callable[[Snapshot], DataFrame]

    def start(
        self, target: Target, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the options of ``DataStreamWriter.trigger``.

        The state partition count is fixed on the first run and defaults to the shuffle partition
        count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= target.snapshot().progress("batch_id", -1):
                # Already committed, but the batch must still be evaluated to advance the state.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_tables(), target.commit() as commit:
                self.write(commit, batch_df)
                commit.note_progress(batch_id=batch_id)

        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{target.path}/_checkpoint")
            .foreachBatch(process_batch)
        )
        spark = self.updates.sparkSession
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with using_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, target: Target, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop, and return the current result."""
        self.start(target, state_partitions, availableNow=True).awaitTermination()
        snapshot = target.snapshot()
        if snapshot.progress("batch_id") is None:
            # No input has arrived yet, so write an empty batch to create the tables.
            with target.commit() as snapshot:
                self.write(
                    snapshot, target.spark.createDataFrame([], self.updates.schema)
                )
        return self.read(snapshot)

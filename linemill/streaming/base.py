"""Shared infrastructure for streaming jobs: store folder, checkpoints and exactly-once commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemill.session import (
    SHUFFLE_PARTITIONS_KEY,
    create_child_session,
    get_shuffle_partitions,
)
from linemill.storage.filesystem import qualify_path

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Arbitrarily late data is accepted, so state is never evicted. RocksDB keeps it off the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system a plain rename is atomic, whereas the default checkpoint file manager
# spawns several shell processes for each file it commits.
_FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming job that keeps all of its outputs and checkpoints in the ``store`` folder.

    When restarted on the same store, it resumes without losing or duplicating input.
    """

    # True if the job outputs its input lines and so needs them with invalid UTF-8 preserved.
    takes_raw_lines = False

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = str(store)

    def source_session(self) -> SparkSession:
        """Create a session for the input streams, applying defaults only to unset config keys."""
        is_mounted = qualify_path(self.spark, self.store).startswith("file:")
        defaults = {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
            **_ROCKSDB_STATE_CONF,
            **(_FILESYSTEM_CHECKPOINT_CONF if is_mounted else {}),
        }
        missing_conf = {
            k: v for k, v in defaults.items() if self.spark.conf.get(k, None) is None
        }
        return create_child_session(self.spark, missing_conf)

    @abstractmethod
    def writers(self, *sources: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers for the given inputs, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, *sources: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.store}/checkpoints/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers(*sources).items()
        ]

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all available input, then stop."""
        queries = self.start(*sources, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's commit label, which stays the same if the batch is replayed."""
    return f"batch-{batch_id}"


def create_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each batch, cached for reuse, and its label."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_label(batch_id))
        finally:
            batch_df.unpersist()

    return df.writeStream.foreachBatch(write_batch)


def create_update_writer(
    aggregated_df: DataFrame, commit: Callable[[DataFrame, str], bool]
) -> DataStreamWriter:
    """Create an update-mode writer that calls ``commit`` with each batch's updated rows and label."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not commit(updates_df, batch_label(batch_id)):
            # A replayed batch is already committed, but Spark only saves its state if it is computed.
            updates_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)

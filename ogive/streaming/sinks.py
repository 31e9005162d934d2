"""Streaming sinks that process all available data and then stop. The next run resumes from the checkpoint.

A micro-batch retried after a failure keeps its batch ID, and each sink commits a batch ID only
once. Combined with checkpointing, this gives exactly-once semantics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ogive.functions.sql import columns, quoted
from ogive.session import (
    temporary_default_settings,
    get_shuffle_partitions,
    temporary_settings,
)
from ogive.sources.files import Folder
from ogive.sources.outputs import BucketedTable, VersionedTable

# Compact an upserted table after this many batches to keep reads cheap.
COMPACTION_BATCHES = 50

# Duplicates can arrive arbitrarily late, so IDs are never evicted and the state must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class AppendSink:
    """An append-only Parquet sink that writes each row exactly once."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        _run_stream(
            stream.writeStream.format("parquet").option(
                "path", (self.folder / "rows").path
            ),
            self.folder,
        )

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self.folder.spark.read.parquet((self.folder / "rows").path)


class UpsertSink:
    """A sink that upserts rows by key. Each batch writes only the changed rows."""

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        compaction_batches: int = COMPACTION_BATCHES,
    ):
        self.folder = folder
        self.key = list(key)
        self.compaction_batches = compaction_batches
        self._changes = VersionedTable(folder / "rows")

    def drain(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop. Streams with few keys can set a lower ``state_partitions``."""
        _run_stream(
            stream.writeStream.outputMode("update").foreachBatch(self._store),
            self.folder,
            state_partitions,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        changes_df = self._changes.all_parts(version_column="_batch")
        values_sql = ", ".join(
            quoted(name)
            for name in changes_df.columns
            if name not in (*self.key, "_batch")
        )
        latest_df = changes_df.groupBy(*self.key).agg(
            *columns(f"max_by(struct({values_sql}), _batch) AS newest")
        )
        return latest_df.select(*self.key, "newest.*")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. Batches use even version numbers; odd ones are reserved for compactions."""
        if 2 * batch_id in self._changes.versions():
            # The batch is already written, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._changes.write(batch_df, 2 * batch_id)
        if (batch_id + 1) % self.compaction_batches == 0:
            self._changes.write(self.read(), 2 * batch_id + 1, whole=True)


class MergeSink:
    """A sink that merges each batch into a bucketed table, reading and rewriting only the affected buckets.

    ``merge`` combines the existing rows with the batch. It must be idempotent, since a batch can be replayed.
    """

    def __init__(
        self, table: BucketedTable, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ):
        self.table = table
        self.merge = merge

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        _run_stream(stream.writeStream.foreachBatch(self._store), self.table.folder)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_df, self.merge, version=batch_id)


def _run_stream(
    writer: DataStreamWriter, folder: Folder, state_partitions: int | None = None
) -> None:
    """Run a streaming query over all available data. A resumed query keeps the settings from its first run."""
    spark = folder.spark
    writer = writer.option("checkpointLocation", (folder / "checkpoint").path)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_shuffle_partitions(spark)
        )
    }
    with temporary_default_settings(spark, _ROCKSDB_STATE_SETTINGS), temporary_settings(
        spark, shuffle_settings
    ):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Shared components for streaming jobs: a file source, checkpointing and sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.runtime.filesystem import Location
from tallyhouse.runtime.scratch import scratch_scope
from tallyhouse.sources.tables import KeyedTable, VersionedTable, read_rows

# State grows with the number of customers, so keep it off-heap and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """A streaming source that reads a Parquet file or directory tree with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int = 1000

    def stream(self) -> DataFrame:
        # Spark's file source requires a directory unless the path is a glob pattern.
        parent, _, name = Location(self.spark, self.path).path.rpartition("/")
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            # By default, Spark skips files modified more than a week before the newest file.
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)
        )


class StreamJob(ABC):
    """Base class for streaming jobs that keep a table and a checkpoint in one target directory.

    Restarting on the same directory resumes from the checkpoint with exactly-once semantics.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = Location(spark, target)

    def start(self, source: Arrivals, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(self.transform(source)).trigger(**trigger)
        return writer.option(
            "checkpointLocation", (self.target / "checkpoint").path
        ).start()

    def catch_up(self, source: Arrivals) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(source).awaitTermination()
        return self.read()

    @abstractmethod
    def transform(self, source: Arrivals) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed batch."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter: ...


class AppendJob(StreamJob):
    """Appends rows through Spark's file sink, whose metadata log exposes only completed batches."""

    partitions: Sequence[str] = ()

    def read(self) -> DataFrame:
        return read_rows(self.target / "table", self.schema)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = (
            df.to(self.schema)
            .writeStream.format("parquet")
            .partitionBy(*self.partitions)
        )
        return writer.option("path", (self.target / "table").path)


class UpsertJob(StreamJob):
    """Upserts a streaming aggregate by key, writing only the keys updated in each batch.

    Each batch writes full values rather than increments, so replays are idempotent.
    """

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.table = KeyedTable(self.target / "table", self.schema, self.keys)

    def start(self, source: Arrivals, interval: str | None = None) -> StreamingQuery:
        with _START_LOCK, _temporary_conf_defaults(
            source.spark, ROCKSDB_STATE_SETTINGS
        ):
            return super().start(source, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            self.table.patch(updates_df)


class MicroBatchJob(StreamJob):
    """Processes each micro-batch as a static DataFrame, so joins can adapt to its size and skew.

    The batch ID is committed with the rows, so replayed batches are skipped.
    """

    table: VersionedTable

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write for one micro-batch of the transformed stream."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has_load(batch_id):
            with scratch_scope():
                self.table.patch(self.changes(batch_df), batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys; a query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

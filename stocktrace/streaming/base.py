"""Base classes and helpers for streaming jobs: output location, checkpointing and lifecycle."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocktrace.sources.scratch import ScratchTable, scratch_scope

# Duplicates can arrive arbitrarily late, so no watermark evicts the deduplication state.
# Use RocksDB to keep that unbounded state on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs may share a session, so serialize starts to keep config overrides from leaking between them.
_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how many duplicates arrive or how late.

    ``dropDuplicates`` alone would shuffle every duplicate of a key to the task holding its state.
    To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one folder.

    When restarted with the same folder, it resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def settings(self) -> dict[str, str]:
        """Return the session config overrides for the job's query."""
        conf = self.spark.conf
        return {
            key: value
            for key, value in STATE_DEFAULTS.items()
            if conf.get(key, None) is None
        }

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query, with an optional trigger such as ``processingTime="1 minute"``."""
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with _START_LOCK, _override_conf(self.spark, self.settings()):
            writer = self.writer(stream).option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A job that applies each micro-batch to append-only and keyed tables.

    Spark replays an interrupted batch with the same batch id, and those tables skip versions that
    are already committed. Together, this gives exactly-once semantics.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch of the prepared stream as the given version."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that it can be reread without rerunning stateful operators,
        # and from the job's own session, where adaptive query execution is not disabled.
        with scratch_scope():
            batch_table = ScratchTable(batch)
            if batch_table.count:
                self.apply(batch_table.read(self.spark), batch_id + 1)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Apply each micro-batch of a stream to a `TableStore` exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airlag.sources.filesystem import FileSystem
from airlag.sources.scratch import scratch_scope
from airlag.sources.store import TableStore

_NO_BATCH = -1


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, an output and checkpoint folder, and a batch handler.

    Each batch's changes are committed atomically with its batch ID. If Spark replays the last
    batch after a restart, the stored ID shows whether it has already been applied.

    The feeds have unbounded lateness, so a watermark could never safely evict per-flight state.
    Jobs keep that state in their tables instead, and executors hold only the current batch.
    """

    stream: DataFrame
    folder: str
    update: Callable[[TableStore, DataFrame], None]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with the given processing-time trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> TableStore:
        """Process all input received since the last run, then stop and return the store."""
        spark = self.stream.sparkSession
        self._start(availableNow=True).awaitTermination()
        store = TableStore(spark, self.folder)
        if "batch" not in store.notes:
            # No input has arrived yet, so process an empty batch to create the tables.
            self.update(store, spark.createDataFrame([], self.stream.schema))
            store.commit(batch=_NO_BATCH)
        return store

    def _start(self, **trigger_options: Any) -> StreamingQuery:
        store = TableStore(self.stream.sparkSession, self.folder)
        checkpoint = store.path("_checkpoint")
        last_batch_id = store.notes.get("batch", _NO_BATCH)
        if last_batch_id != _NO_BATCH and not FileSystem(
            store.spark, checkpoint
        ).exists(checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so input would be counted twice"
            )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > last_batch_id:
                with scratch_scope():
                    self.update(store, batch_df)
                store.commit(batch=batch_id)

        writer = self.stream.writeStream.foreachBatch(apply_batch)
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )

"""Exactly-once writing of micro-batches to outputs.

On restart, Spark replays any batch that was in progress when the query stopped. The batch ID is
therefore committed together with the rows, so a sink can skip a batch it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vinculo.runtime.scratch import scratch_scope
from vinculo.sources.outputs import CommitMetadata, Output
from vinculo.sources.upsert_table import UpsertTable

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the function that writes each micro-batch to an output.

    The checkpoint is stored in the output directory, so the two are moved or restored together.
    """

    stream: DataFrame
    output: Output
    write_batch: Callable[[DataFrame, int], object]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        By default it processes all available data and stops. With a trigger interval such as
        "1 minute", it runs indefinitely.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self._write)
            .option("checkpointLocation", f"{self.output.folder}/_progress")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> Output:
        """Process all available data, blocking until the query finishes.

        If no data has ever arrived, create an empty output.
        """
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.output.exists():
            empty_df = self.output.spark.createDataFrame([], self.stream.schema)
            self._write(empty_df, _BEFORE_FIRST_BATCH)
        return self.output

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)


def build_batch_metadata(batch_id: int) -> CommitMetadata:
    """Build the commit metadata that ``is_batch_committed`` uses to detect a replayed batch."""
    return {"batch": batch_id}


def is_batch_committed(output: Output, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the output."""
    last_batch_id = output.note().get("batch")
    return last_batch_id is not None and last_batch_id >= batch_id


def append_idempotently(output: Output, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to the output unless it has already been committed."""
    if not is_batch_committed(output, batch_id):
        output.write(batch_df, build_batch_metadata(batch_id), append=True).compact()


def merge_once(table: UpsertTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert a batch into the table unless it has already been committed.

    Using the table as the stream's state means late-arriving rows are never dropped.
    """
    if not is_batch_committed(table.output, batch_id):
        table.merge(changes, build_batch_metadata(batch_id))

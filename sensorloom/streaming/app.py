"""Run multiple streaming queries as one application."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorloom.schemas import TableSpec
from sensorloom.sources.scratch import new_scratch_location, scratch_scope
from sensorloom.sources.tables import KeyedTable

# Takes a micro-batch and its tag, an idempotency key that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]

IMMEDIATE_TRIGGER = "0 seconds"

# Spark retains progress for the last 100 batches, so poll often enough not to miss any.
_PROGRESS_CHECK_SECONDS = 20

log = logging.getLogger(__name__)


class StreamApp:
    """A group of streaming queries that share a lifecycle and an ``output`` directory.

    Exiting the ``with`` block awaits all queries. If one fails, the others are stopped and its
    error is raised. A ``live`` application runs until then; otherwise it processes the available
    input and terminates.
    """

    def __init__(
        self, spark: SparkSession, output: str, checkpoints: str, live: bool = False
    ):
        self.spark = spark
        self.output = output
        self.checkpoints = checkpoints
        self.live = live
        self.queries: list[StreamingQuery] = []
        self._errors: dict[str, Exception] = {}
        self._warned_batches: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> StreamApp:
        """Create an application that processes the available input and writes to scratch space."""
        output = new_scratch_location(spark, "stream")
        return cls(spark, output, f"{output}/checkpoints")

    def __enter__(self) -> StreamApp:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            running = self.queries if exc_value is None else []
            while running:
                next_check = time.monotonic() + _PROGRESS_CHECK_SECONDS
                while running and time.monotonic() < next_check:
                    running = [query for query in running if not self._has_ended(query)]
                self._warn_of_dropped_rows()
        finally:
            for query in self.queries:
                query.stop()

    def location(self, name: str) -> str:
        return f"{self.output}/{name}"

    def table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.location(spec.name), spec)

    def append(
        self, name: str, stream: DataFrame, interval: str = IMMEDIATE_TRIGGER
    ) -> str:
        """Append the stream to a Parquet sink with exactly-once semantics and return its path."""
        writer = stream.writeStream.format("parquet").option(
            "path", self.location(name)
        )
        self._start(name, writer, interval)
        return self.location(name)

    def upsert(self, table: KeyedTable, stream: DataFrame) -> KeyedTable:
        """Upsert each batch's new and updated rows, and return the table.

        Replayed batches are rewritten idempotently. They cannot be skipped, because a stateful
        aggregation commits its state only when the batch is consumed.
        """
        self._start_handler(
            table.spec.name, stream, lambda batch, _: table.upsert(batch)
        )
        return table

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each non-empty micro-batch, cached for reuse.

        The count consumes the whole batch, so a stateful aggregation commits its state even if
        ``handler`` has nothing to write.
        """

        def handle_cached(batch: DataFrame, tag: str) -> None:
            try:
                if batch.persist().count():
                    with scratch_scope(self.spark):
                        handler(batch, tag)
            finally:
                batch.unpersist()

        self._start_handler(name, stream, handle_cached)

    def _start_handler(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> None:
        query_id: Future[str] = Future()

        def handle_tagged(batch: DataFrame, batch_id: int) -> None:
            try:
                handler(batch, f"{query_id.result()}-{batch_id}")
            except Exception as error:
                self._errors[query_id.result()] = error
                raise

        writer = stream.writeStream.outputMode("update").foreachBatch(handle_tagged)
        query_id.set_result(self._start(name, writer, IMMEDIATE_TRIGGER).id)

    def _start(
        self, name: str, writer: DataStreamWriter, interval: str
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if self.live else {"availableNow": True}
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoints}/{name}"
        )
        self.queries.append(query)
        return query

    def _has_ended(self, query: StreamingQuery) -> bool:
        terminated = query.awaitTermination(0.5)
        # A long Python error can cause a stack overflow in Spark, which then reports a clean exit.
        if terminated and query.id in self._errors:
            raise self._errors[query.id]
        return terminated

    def _warn_of_dropped_rows(self) -> None:
        """Log a warning for rows behind the watermark, which Spark otherwise drops silently."""
        for query in self.queries:
            for progress in query.recentProgress:
                dropped = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped and progress.batchId > self._warned_batches.get(
                    query.id, -1
                ):
                    self._warned_batches[query.id] = progress.batchId
                    log.warning(
                        "Batch %d came too late for %d windows.",
                        progress.batchId,
                        dropped,
                    )

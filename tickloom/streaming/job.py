"""Start, stop and drain streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.store import ParquetStore

FLUSH_INTERVAL = "5 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and a reader for its output table. Each start resumes from the checkpoint."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def for_each_batch(
        cls,
        stream: DataFrame,
        store: ParquetStore,
        process_batch: Callable[[DataFrame, int], None],
        view: Callable[[DataFrame], DataFrame],
    ) -> StreamJob:
        """Create a job that updates ``store`` by calling ``process_batch(batch_df, batch_id)``.

        ``process_batch`` must be idempotent. The checkpoint is stored inside the table directory
        to keep batch ids consistent with the stored rows.
        """
        writer = stream.writeStream.option(
            "checkpointLocation", store.state_path("checkpoint")
        )
        return cls(writer.foreachBatch(process_batch), lambda: view(store.read()))

    def start(self) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every `FLUSH_INTERVAL`."""
        return self.writer.trigger(processingTime=FLUSH_INTERVAL).start()

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        run([self])
        return self.read()


def run(jobs: Sequence[StreamJob], live_seconds: float = 0.0) -> None:
    """Run jobs concurrently for ``live_seconds`` or until interrupted, then write all pending rows.

    The first failure stops all jobs.
    """
    if live_seconds > 0:
        deadline = time.monotonic() + live_seconds
        with ExitStack() as stack:
            queries = [_register_stop_on_exit(stack, job.start()) for job in jobs]
            _monitor_queries(queries, deadline)
    with ExitStack() as stack:
        writers = (job.writer.trigger(availableNow=True) for job in jobs)
        for query in [
            _register_stop_on_exit(stack, writer.start()) for writer in writers
        ]:
            query.awaitTermination()


def _register_stop_on_exit(stack: ExitStack, query: StreamingQuery) -> StreamingQuery:
    stack.callback(query.stop)
    return query


def _monitor_queries(queries: Sequence[StreamingQuery], deadline: float) -> None:
    try:
        while (remaining := deadline - time.monotonic()) > 0:
            for error in filter(None, (query.exception() for query in queries)):
                raise error
            time.sleep(min(1.0, remaining))
    except KeyboardInterrupt:
        return

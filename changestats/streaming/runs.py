"""Helpers for starting and stopping streaming jobs."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changestats import storage

OUT_OF_ORDER_MESSAGE = (
    "a batch holds a record that arrived before one of an earlier batch, so the result would be wrong; "
    "start afresh with batches that follow arrival order, or take the records as received"
)


class Topic(Protocol):
    """A sink for published records: a ``SegmentFolder`` or a ``BrokerTopic``."""

    def append(self, df: DataFrame, write_id: str) -> None: ...


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming job.

    With a trigger ``interval`` such as ``"5 seconds"``, the job runs until stopped. Without one, it processes
    the available input and terminates. A job restarted with the same ``progress`` directory resumes from it.

    A job whose result depends on arrival order fails on out-of-order batches. With ``as_received``, it
    instead treats every record in a batch as having arrived after those in earlier batches.
    """

    progress: str
    interval: str | None = None
    as_received: bool = False

    def stage(self, name: str) -> Run:
        """Return the config for one stage of a multi-stage job, with its own progress subdirectory."""
        return replace(self, progress=f"{self.progress}/{name}")


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run_config: Run,
    output_mode: str = "append",
    hold: Callable[[DataFrame], DataFrame] | None = storage.cached,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, write_id)`` for each non-empty micro-batch.

    Source offsets are committed only after ``handler`` returns. The write id is stable across replays and
    unique across batches and jobs. ``hold`` materializes the batch so the handler can reuse it without
    recomputation; the default suits narrow rows. Pass ``None`` only for stateless streams, as Spark commits
    state only once a batch is fully evaluated. Temporary tables are released after each batch.
    """
    checkpoint_dir = f"{run_config.progress}/checkpoint"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            storage.read_text(stream.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        write_id = f"{query_id}_{batch_id}"
        with storage.temporary_tables():
            df = hold(batch) if hold else batch
            if not df.isEmpty():
                handler(df, write_id)

    trigger = (
        {"processingTime": run_config.interval}
        if run_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def await_termination(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, propagating the exception if one fails."""
    for query in queries:
        query.awaitTermination()


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Wait for each running query, in order, to process all input available at that point."""
    for query in queries:
        # The first call may return after a poll that started before the call and so missed new input.
        query.processAllAvailable()
        query.processAllAvailable()


def stop_gracefully(
    queries: Iterable[StreamingQuery], timeout_seconds: float = 60
) -> None:
    """Stop each query after its current batch. A batch that exceeds the timeout is replayed on restart."""
    for query in queries:
        deadline = time.monotonic() + timeout_seconds
        previous_batch_ts = _last_finished_batch(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            if _last_finished_batch(query) != previous_batch_ts:
                break
            time.sleep(0.05)
        query.stop()


def _last_finished_batch(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None

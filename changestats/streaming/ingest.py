"""Streaming jobs that ingest records into a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changestats.operators.feed import ingest_feed, route_feed
from changestats.operators.records import ARRIVAL_ORDER
from changestats.sources.partitioned_log import DEFAULT_PARTITIONS, PartitionedLog
from changestats.sources.schemas import CHANGE_RECORDS_SCHEMA
from changestats.sources.segments import SegmentFolder
from changestats.streaming.runs import Run, Topic, start_foreach_batch


def change_topic(spark: SparkSession, path: str) -> SegmentFolder:
    """Return a topic folder readable by any job that consumes change records."""
    return SegmentFolder(spark, path, CHANGE_RECORDS_SCHEMA)


def feed_topic(
    spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
) -> PartitionedLog:
    """Return a log of change records with ``capture_id`` and ``message_no``. Its partition count is fixed."""
    record_schema = (
        "record_ts timestamp, arrived_at timestamp, record_key string, payload string"
    )
    return PartitionedLog(
        spark,
        path,
        f"{record_schema}, capture_id bigint, message_no bigint",
        partitions,
    )


def start_feed_topic(
    captures: DataFrame, topic: PartitionedLog, run_config: Run
) -> StreamingQuery:
    """Publish one unkeyed record per feed message, with offsets that continue across batches."""

    def publish_batch(batch: DataFrame, write_id: str) -> None:
        topic.append_numbered(route_feed(batch, topic.partitions), write_id)

    return start_foreach_batch(captures, publish_batch, run_config, hold=None)


def start_feed_ingest(
    captures: DataFrame, topic: Topic, run_config: Run
) -> StreamingQuery:
    """Forward feed messages without a shuffle to a broker, which assigns offsets itself, or to a job's next stage."""
    return start_foreach_batch(
        ingest_feed(captures), topic.append, run_config, hold=None
    )


def start_relay(records: DataFrame, topic: Topic, run_config: Run) -> StreamingQuery:
    """Publish landed change records to another topic, such as one on a broker.

    Arrival order is preserved only within each task, because tasks publish in parallel.
    """

    def publish_batch(batch: DataFrame, write_id: str) -> None:
        topic.append(batch.sortWithinPartitions(*ARRIVAL_ORDER), write_id)

    return start_foreach_batch(records, publish_batch, run_config, hold=None)

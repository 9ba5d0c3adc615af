"""Queries over the captured feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators import feed
from changestats.operators.statistics import GROUP_COLUMNS
from changestats.sources.document_index import DocumentIndex
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir
from changestats.streaming.end_to_end import (
    start_feed_to_index,
    start_feed_to_statistics,
)
from changestats.streaming.feed_loss import (
    lost_messages_table,
    matches_table,
    start_feed_loss,
)
from changestats.streaming.indexing import rejects_folder
from changestats.streaming.ingest import change_topic, feed_topic, start_feed_topic
from changestats.streaming.runs import Run, await_termination
from changestats.streaming.statistics import read_statistics, stat_topics


def _publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir = new_work_dir(spark, "feed-topic")
    topic = feed_topic(spark, f"{work_dir}/topic")
    start_feed_topic(
        stream_table(spark, data_dir, "feed_captures"),
        topic,
        Run(f"{work_dir}/progress"),
    ).awaitTermination()
    return topic.read()


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captures into a topic of unkeyed records, one per feed message."""
    return _publish_feed(spark, data_dir).select(
        "capture_id", "message_no", "topic", "record_key", "payload"
    )


def feed_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captures to a 16-partition topic and return each message with its partition and offset."""
    message_columns = ["capture_id", "message_no", "payload", "record_ts"]
    return _publish_feed(spark, data_dir).select(
        *message_columns, "partition_id", "record_offset"
    )


def feed_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captures into a record topic and compute the three statistics from it."""
    work_dir = new_work_dir(spark, "feed-to-stats")
    topics = stat_topics(spark, f"{work_dir}/stats")
    captures = stream_table(spark, data_dir, "feed_captures")
    await_termination(
        start_feed_to_statistics(
            captures,
            change_topic(spark, f"{work_dir}/topic"),
            topics,
            Run(f"{work_dir}/progress"),
        )
    )
    return read_statistics(topics).select(*GROUP_COLUMNS, "event_count")


def feed_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captures into a record topic and build a document index from it."""
    work_dir = new_work_dir(spark, "feed-to-index")
    topic = change_topic(spark, f"{work_dir}/topic")
    index = DocumentIndex(spark, f"{work_dir}/index")
    rejects = rejects_folder(spark, f"{work_dir}/rejects")
    captures = stream_table(spark, data_dir, "feed_captures")
    await_termination(
        start_feed_to_index(
            captures, topic, index, rejects, Run(f"{work_dir}/progress")
        )
    )
    return (
        index.read()
        .withColumnsRenamed(feed.CAPTURE_COLUMN_MAPPING)
        .select("doc_id", "payload", "capture_id")
    )


def feed_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each connection's capture for message count, truncation, resume id and duplicates."""
    return feed.audit_captures(read_table(spark, data_dir, "feed_captures"))


def feed_loss_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the captured changes against the log to find those that were never published."""
    work_dir = new_work_dir(spark, "feed-loss")
    matches = matches_table(spark, f"{work_dir}/matches")
    lost = lost_messages_table(spark, f"{work_dir}/lost")
    captures = stream_table(spark, data_dir, "feed_captures")
    records = stream_table(spark, data_dir, "change_records")
    start_feed_loss(
        captures, records, matches, lost, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return matches.read().select(
        "capture_id",
        "doc_id",
        "logged_at",
        F.col("logged_at").isNull().alias("is_lost"),
    )

"""Parse captured feed connections into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestats.functions import frames
from changestats.functions.text import fingerprint
from changestats.functions.windows import MINUTE, plus_seconds, window_start
from changestats.operators.ordered import (
    RangePartitionedWindow,
    aggregate_as_of,
    next_non_null,
    previous_non_null,
    running_sum,
)
from changestats.storage import prepare_lookup, written

CHANGES_TOPIC = "changes"
# Maps feed record columns to their capture equivalents.
CAPTURE_COLUMN_MAPPING = {
    "partition_id": "capture_id",
    "record_offset": "message_no",
    "record_ts": "captured_at",
}


def ingest_feed(captures: DataFrame, topic: str = CHANGES_TOPIC) -> DataFrame:
    """Emit one unkeyed record per message, with its raw payload and capture time. ``captures`` may be a stream.

    Each capture is its own log partition, with offsets starting at 1. Assigning offsets therefore needs no
    coordination between tasks, and a capture ingested twice produces duplicate rows rather than new records.
    """
    payloads = frames.extract_message_payloads(F.col("frames"))
    return (
        captures.withColumn("frames", frames.split_frames(F.col("raw_text")))
        .select(
            "capture_id",
            "captured_at",
            F.posexplode(payloads).alias("index", "payload"),
        )
        .select(
            F.lit(topic).alias("topic"),
            F.col("capture_id").alias("partition_id"),
            (F.col("index").cast("bigint") + 1).alias("record_offset"),
            F.col("captured_at").alias("record_ts"),
            F.col("captured_at").alias("arrived_at"),
            F.lit(None).cast("string").alias("record_key"),
            "payload",
        )
    )


def route_feed(captures: DataFrame, num_partitions: int) -> DataFrame:
    """Return :func:`ingest_feed` records with ``capture_id``, ``message_no``, an assigned partition and ``record_no``.

    Messages with the same timestamp are assigned to partitions in contiguous ranges, with boundaries shifted
    by a hash of the timestamp. This balances the partitions and keeps arrival order, which breaks ties by
    partition, consistent with feed order. Only the ranges are sorted, not the individual messages.
    """
    messages = ingest_feed(captures).withColumnsRenamed(
        {"partition_id": "capture_id", "record_offset": "message_no"}
    )
    capture_key = ["record_ts", "capture_id"]
    timestamp_window = Window.partitionBy("record_ts")
    scaled_index = (
        F.col("before") + F.col("message_no") - 1
    ) * num_partitions + F.pmod(F.xxhash64("record_ts"), num_partitions)
    message_ranges = (
        messages.groupBy(*capture_key)
        .agg(F.max("message_no").alias("size"))
        .withColumn(
            "before",
            F.sum("size").over(timestamp_window.orderBy("capture_id")) - F.col("size"),
        )
        .withColumn("total", F.sum("size").over(timestamp_window))
        .withColumn("message_no", F.explode(F.sequence(F.lit(1), "size")))
        .groupBy(
            *capture_key,
            F.call_function("div", scaled_index, "total").alias("partition_id"),
        )
        .agg(
            F.min("message_no").alias("first"),
            F.max("message_no").alias("last"),
            F.count("*").alias("size"),
        )
    )
    partition_window = RangePartitionedWindow.in_blocks(
        message_ranges, ["partition_id"], capture_key, window_start("record_ts", MINUTE)
    )
    return (
        messages.join(
            prepare_lookup(
                partition_window.scan(last_no=running_sum(F.col("size"))).rows()
            ),
            capture_key,
        )
        .where(F.col("message_no").between(F.col("first"), F.col("last")))
        .withColumn("record_no", F.col("last_no") - F.col("last") + F.col("message_no"))
        .select(*messages.columns, "partition_id", "record_no")
    )


def audit_captures(captures: DataFrame) -> DataFrame:
    """Report each capture's message count, truncation, last event id and overlap with the collector's previous capture."""
    frames_col = F.col("frames")
    summaries = written(
        captures.withColumn("frames", frames.split_frames(F.col("raw_text"))).select(
            "capture_id",
            F.transform(frames.extract_message_payloads(frames_col), fingerprint).alias(
                "contents"
            ),
            frames.is_truncated(frames_col).alias("is_cut"),
            frames.last_event_id(frames_col).alias("last_event_id"),
        )
    )
    predecessors = (
        RangePartitionedWindow.evenly(
            captures.drop("raw_text"), ["collector"], ["captured_at", "capture_id"]
        )
        .scan(previous_id=previous_non_null(F.col("capture_id")))
        .rows()
    )
    previous_fingerprints = summaries.select(
        F.col("capture_id").alias("previous_id"), F.explode("contents").alias("content")
    ).distinct()
    duplicate_counts = (
        summaries.join(predecessors, "capture_id")
        .select("capture_id", "previous_id", F.explode("contents").alias("content"))
        .join(previous_fingerprints, ["previous_id", "content"], "left_semi")
        .groupBy("capture_id")
        .agg(F.count("*").alias("repeats"))
    )
    return summaries.join(duplicate_counts, "capture_id", "left").select(
        "capture_id",
        F.size("contents").cast("bigint").alias("messages"),
        "is_cut",
        "last_event_id",
        F.zeroifnull("repeats").alias("repeated_messages"),
    )


def with_logged_at(
    messages: DataFrame, log_records: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add ``logged_at``: the id's first ``arrived_at`` within ``tolerance_seconds`` of ``captured_at``, if any."""
    first_arrivals = aggregate_as_of(
        messages.withColumn("_time", plus_seconds("captured_at", -tolerance_seconds)),
        log_records.select("doc_id", F.col("arrived_at").alias("_time"), "arrived_at"),
        ["doc_id"],
        "_time",
        _first_arrival=next_non_null(F.col("arrived_at")),
    )
    arrived_at = F.col("_first_arrival")
    logged_at = F.when(
        arrived_at <= plus_seconds("captured_at", tolerance_seconds), arrived_at
    )
    return first_arrivals.select(*messages.columns, logged_at.alias("logged_at"))

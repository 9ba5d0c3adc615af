"""Audit how records are distributed in a log. Duplicate rows count once, except in delivery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.windows import DAY, HOUR, MINUTE, window_start
from changestats.operators.offsets import build_offset_bitmaps, with_record_count_from
from changestats.operators.ordered import (
    RangePartitionedWindow,
    previous_non_null,
    running_min,
)
from changestats.operators.records import PARTITION_COLUMNS, POSITION_COLUMNS
from changestats.storage import prepare_lookup, checkpoint_dataframe


def delivery_report(records: DataFrame) -> DataFrame:
    """Return the delivery count, distinct record count, offset range and time range of each partition."""
    bitmaps = build_offset_bitmaps(
        records,
        F.count("*").alias("deliveries"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        F.min("record_ts").alias("min_ts"),
        F.max("record_ts").alias("max_ts"),
    )
    return bitmaps.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("record_count").alias("record_count"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def key_partition_audit(raw_records: DataFrame) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic and therefore have no ordering guarantee."""
    keys = ["topic", "key_bytes"]
    order = ["arrived_at", "partition_id", "record_offset"]
    keyed_records = raw_records.where(F.col("key_bytes").isNotNull()).select(
        *keys, *order
    )
    position = F.struct("partition_id", "record_offset")
    # Duplicates are adjacent in this sort order, so the same scan also detects them.
    with_previous = (
        RangePartitionedWindow.evenly(keyed_records, keys, order)
        .scan(before=previous_non_null(position))
        .rows()
    )
    per_partition = with_previous.groupBy(*keys, "partition_id").agg(
        F.count_if(~position.eqNullSafe(F.col("before"))).alias("record_count"),
        F.count_if(F.col("partition_id") != F.col("before.partition_id")).alias(
            "switches"
        ),
        F.max("arrived_at").alias("last_arrival"),
    )
    return (
        per_partition.groupBy("topic", F.hex("key_bytes").alias("key_hex"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count("*").alias("partition_count"),
            F.sum("switches").alias("switches"),
            F.max_by("partition_id", F.struct("last_arrival", "partition_id")).alias(
                "last_partition"
            ),
        )
        .where(F.col("partition_count") > 1)
    )


def partition_balance(raw_records: DataFrame) -> DataFrame:
    """Report load and partition skew (busiest partition relative to the mean) per topic and arrival hour.

    The mean covers every partition seen for the topic, including those idle during that hour.
    """
    size_bytes = F.zeroifnull(F.length("key_bytes")).cast("bigint") + F.zeroifnull(
        F.length("value_bytes")
    )
    hourly_load = (
        raw_records.select(
            *POSITION_COLUMNS,
            window_start("arrived_at", HOUR).alias("hour_start"),
            size_bytes.alias("size"),
        )
        .distinct()
        .groupBy(*PARTITION_COLUMNS, "hour_start")
        .agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("byte_count"),
            F.min_by("partition_id", F.struct(-F.col("records"), "partition_id")).alias(
                "busiest_partition"
            ),
            F.max("records").alias("busiest_records"),
        )
    )
    partition_counts = raw_records.groupBy("topic").agg(
        F.count_distinct("partition_id").alias("partitions")
    )
    imbalance = F.col("busiest_records") * F.col("partitions") / F.col("record_count")
    return hourly_load.join(partition_counts, "topic").select(
        "topic",
        "hour_start",
        "record_count",
        "byte_count",
        "busiest_partition",
        imbalance.alias("imbalance"),
    )


def offsets_for_times(
    records: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return the offset to replay each partition from to cover all records sent since each ``seek_time``.

    A topic's seek times are the starts of its non-empty windows. Timestamps need not increase with offsets.
    """
    min_offsets = checkpoint_dataframe(
        records.groupBy(
            *PARTITION_COLUMNS,
            window_start("record_ts", window_seconds).alias("seek_time"),
        ).agg(F.min("record_offset").alias("least_offset"))
    )
    # The index has an entry for every partition at every seek time of its topic, even when idle.
    # Repartition the few partition rows first, or a single task would generate all the entries.
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    index_entries = (
        min_offsets.select(*PARTITION_COLUMNS)
        .distinct()
        .repartition(parallelism, *PARTITION_COLUMNS)
        .join(
            prepare_lookup(min_offsets.select("topic", "seek_time").distinct()), "topic"
        )
        .join(min_offsets, [*PARTITION_COLUMNS, "seek_time"], "left")
    )
    start_offsets = (
        RangePartitionedWindow.in_blocks(
            index_entries,
            PARTITION_COLUMNS,
            ["seek_time"],
            window_start("seek_time", DAY),
        )
        .scan(start_offset=running_min(F.col("least_offset"), backward=True))
        .rows()
        .select(*PARTITION_COLUMNS, "seek_time", "start_offset")
    )
    return with_record_count_from(
        start_offsets, records, "start_offset", "replay_records"
    ).fillna({"replay_records": 0})

"""Log retention that removes expired records while preserving those a consumer group still needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.windows import HOUR, plus_seconds
from changestats.operators.consumers import with_is_needed
from changestats.operators.offsets import count_records, build_offset_bitmaps
from changestats.operators.records import PARTITION_COLUMNS
from changestats.storage import prepare_lookup, save_table

DEFAULT_RETENTION_SECONDS = 4 * HOUR


class UnreadRecordsLostError(RuntimeError):
    """The trimmed log is missing records that a consumer group has not read, so the original must be kept."""


def trim_log(
    records: DataFrame,
    groups: DataFrame,
    commits: DataFrame,
    path: str,
    keep_seconds: int = DEFAULT_RETENTION_SECONDS,
) -> DataFrame:
    """Write the log without its expired prefix to a new folder and return a per-partition report.

    A record is expired if it arrived more than ``keep_seconds`` before the log's latest arrival. Each trimmed
    partition starts at its first record that has not expired or that one of ``groups`` still needs. The report
    contains that ``start_offset`` and the counts ``removed_records``, ``kept_records`` and ``held_records``
    (expired but retained). Payloads are not shuffled, and the original log is not modified.
    """
    is_expired = (
        F.col("arrived_at")
        < records.select(plus_seconds(F.max("arrived_at"), -keep_seconds)).scalar()
    )
    first_retained_offset = F.min(
        F.when(F.col("is_needed") | ~F.col("is_expired"), F.col("record_offset"))
    )
    start_offsets = prepare_lookup(
        with_is_needed(groups, commits, records.withColumn("is_expired", is_expired))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.coalesce(first_retained_offset, F.max("record_offset") + 1).alias(
                "start_offset"
            )
        )
    )
    joined = records.join(start_offsets, PARTITION_COLUMNS)
    is_kept = F.col("record_offset") >= F.col("start_offset")
    trimmed = save_table(joined.where(is_kept).select(*records.columns), path)

    def count_unread(log: DataFrame) -> int:
        return count_records(with_is_needed(groups, commits, log).where("is_needed"))

    if missing_count := count_unread(records) - count_unread(trimmed):
        raise UnreadRecordsLostError(f"{path} lacks {missing_count} unread records")

    records_by_metric = {
        "removed_records": joined.where(~is_kept),
        "kept_records": trimmed,
        "held_records": trimmed.where(is_expired),
    }
    report = start_offsets
    for metric, subset in records_by_metric.items():
        counts = (
            build_offset_bitmaps(subset)
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("record_count").alias(metric))
        )
        report = counts.join(report, PARTITION_COLUMNS, "right")
    return report.fillna(0).select(
        *PARTITION_COLUMNS, "start_offset", *records_by_metric
    )

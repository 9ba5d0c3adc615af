"""Starting positions for streams, and a consumer that delivers raw topics as text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestats.operators.records import (
    ARRIVAL_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    end_offsets,
    project_records,
    read_from_offsets,
)
from changestats.sources.segments import SegmentFolder
from changestats.storage import min_timestamp_literal
from changestats.streaming.runs import Run, start_foreach_batch

DELIVERED_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, arrived_at timestamp, "
    "key_text string, value_text string"
)
POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"


def skip_backlog(
    stream_df: DataFrame, backlog_df: DataFrame, progress_dir: str
) -> DataFrame:
    """Start a stream at the end offsets of ``backlog_df``, saved on the first run and reused on restart."""
    start_offsets_table = SegmentFolder(
        stream_df.sparkSession, f"{progress_dir}/start", POSITIONS_SCHEMA
    )
    start_offsets_table.append(
        end_offsets(backlog_df).withColumnRenamed("end_offset", "next_offset"),
        write_id="first-start",
    )
    return read_from_offsets(stream_df, start_offsets_table.read())


def filter_since_subscription(
    stream_df: DataFrame, subscribed_at: Column, progress_dir: str
) -> DataFrame:
    """Keep records that arrived at or after ``subscribed_at``, which is saved on the first run and reused on restart."""
    subscription_table = SegmentFolder(
        stream_df.sparkSession,
        f"{progress_dir}/subscription",
        "subscribed_at timestamp",
    )
    single_row_df = stream_df.sparkSession.range(1, numPartitions=1)
    subscription_table.append(
        single_row_df.select(subscribed_at.alias("subscribed_at")),
        write_id="first-start",
    )
    return stream_df.where(
        F.col("arrived_at")
        >= min_timestamp_literal(subscription_table.read(), "subscribed_at")
    )


class Consumer:
    """A consumer group that stores its ``records``, ``positions`` and progress under ``<base_dir>/<group>``."""

    def __init__(self, spark: SparkSession, base_dir: str, group: str):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", group):
            raise ValueError(
                f"a group name has only letters, digits, '.', '_' and '-': {group!r}"
            )
        self.records = SegmentFolder(
            spark, f"{base_dir}/{group}/records", DELIVERED_SCHEMA
        )
        self.positions = SegmentFolder(
            spark, f"{base_dir}/{group}/positions", POSITIONS_SCHEMA
        )
        self.progress = f"{base_dir}/{group}/progress"

    def start(
        self,
        raw_df: DataFrame,
        topics: Sequence[str] | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Deliver every record in ``topics`` (all topics by default) exactly once."""
        if topics is not None:
            raw_df = raw_df.where(F.col("topic").isin(*topics))
        decoded_df = project_records(raw_df).select(
            *ARRIVAL_ORDER, "key_text", "value_text"
        )
        return start_foreach_batch(
            decoded_df, self._deliver, Run(self.progress, interval), hold=None
        )

    def _deliver(self, batch_df: DataFrame, write_id: str) -> None:
        saved_offsets_df = self.positions.read(before=write_id).select(
            *PARTITION_COLUMNS, "next_offset"
        )
        self.records.append(
            self._not_yet_delivered(batch_df, saved_offsets_df, write_id), write_id
        )
        batch_offsets_df = end_offsets(
            self.records.read_written(write_id)
        ).withColumnRenamed("end_offset", "next_offset")
        updated_offsets_df = (
            saved_offsets_df.unionByName(batch_offsets_df)
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.max("next_offset").alias("next_offset"))
        )
        self.positions.replace(updated_offsets_df, write_id)

    def _not_yet_delivered(
        self, batch_df: DataFrame, saved_offsets_df: DataFrame, write_id: str
    ) -> DataFrame:
        """Deduplicate the batch and drop records that were already delivered.

        Records at or above the saved offset are new; those below it are duplicates or out-of-order arrivals.
        The output is read only if the batch has records below it, and only for their arrival time range.
        """
        if self.positions.is_new():
            return batch_df.distinct()
        below_offset_df = (
            batch_df.select(*ARRIVAL_ORDER)
            .join(saved_offsets_df, PARTITION_COLUMNS)
            .where(F.col("record_offset") < F.col("next_offset"))
        )
        min_arrival, max_arrival = below_offset_df.select(
            F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
        ).first()
        if min_arrival is None:
            return batch_df.distinct()
        in_arrival_range = F.col("arrived_at").between(
            F.timestamp_micros(F.lit(min_arrival)),
            F.timestamp_micros(F.lit(max_arrival)),
        )
        return batch_df.distinct().join(
            self.records.read(before=write_id).where(in_arrival_range),
            POSITION_COLUMNS,
            "left_anti",
        )

"""Topics stored as Parquet, partitioned by topic and partition ID, with contiguous offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.ordered import (
    RangePartitionedWindow,
    previous_non_null,
    row_number,
)
from changestats.operators.records import PARTITION_COLUMNS, end_offsets
from changestats.sources.segments import SEGMENT_COLUMN, SegmentFolder
from changestats.storage import prepare_lookup, temporary_tables

DEFAULT_PARTITIONS = 16


class PartitionedLog:
    """A log whose records have a topic, partition and offset, plus the columns of ``record_schema``.

    Keep ``partitions`` constant for the lifetime of a log: changing it maps keys to different partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        record_schema: str,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        schema = (
            f"topic string, partition_id bigint, record_offset bigint, {record_schema}"
        )
        self.folder = SegmentFolder(spark, path, schema, PARTITION_COLUMNS)
        self.partitions = partitions
        self._ends = SegmentFolder(
            spark,
            f"{path}/_ends",
            "topic string, partition_id bigint, end_offset bigint",
        )

    def partition_for(self, key: Column) -> Column:
        """Hash ``key`` to a ``partition_id`` that is stable across runs."""
        return F.pmod(F.xxhash64(key), F.lit(self.partitions))

    def append(
        self, df: DataFrame, order: Sequence[str], write_id: str | None = None
    ) -> None:
        """Append each row to its ``topic`` and ``partition_id``, deduplicating rows that tie on ``order``."""
        sort_key = F.struct(*order)
        with temporary_tables():
            # Duplicates are adjacent after the shuffle for row numbering, so no extra shuffle is needed.
            with_previous = RangePartitionedWindow.evenly(
                df, PARTITION_COLUMNS, order
            ).scan(before=previous_non_null(sort_key))
            numbered_df = (
                with_previous.where(~sort_key.eqNullSafe(F.col("before")))
                .scan(record_no=row_number())
                .rows()
            )
            self.append_numbered(numbered_df, write_id)

    def append_numbered(self, df: DataFrame, write_id: str | None = None) -> None:
        """Like :meth:`append`, for rows that already have a 1-based ``record_no`` within each partition."""
        offset = F.col("record_no") - 1
        if not self.folder.is_new():
            df = df.join(prepare_lookup(self.ends()), PARTITION_COLUMNS, "left")
            offset = offset + F.zeroifnull("end_offset")
        records_df = df.withColumn("record_offset", offset)
        self.folder.append(
            records_df.sortWithinPartitions(*PARTITION_COLUMNS, "record_offset"),
            write_id,
        )

    def read(self) -> DataFrame:
        return self.folder.read().select(*self.folder.schema.names)

    def ends(self) -> DataFrame:
        """Return each partition's ``end_offset``, reading only the writes since the last call."""
        for write_id in self.folder.writes_missing_from(self._ends):
            offsets_df = (
                self._ends.read()
                .drop(SEGMENT_COLUMN)
                .unionByName(end_offsets(self.folder.read_written(write_id)))
            )
            self._ends.replace(
                offsets_df.groupBy(*PARTITION_COLUMNS).agg(
                    F.max("end_offset").alias("end_offset")
                ),
                write_id,
            )
        return self._ends.read().drop(SEGMENT_COLUMN)

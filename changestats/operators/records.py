"""Basic operations on log records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.text import decode_utf8

PARTITION_COLUMNS = ["topic", "partition_id"]
# A position uniquely identifies a record. A redelivered record is an exact duplicate row, so
# ``distinct()`` over a position and any other columns leaves one row per record.
POSITION_COLUMNS = [*PARTITION_COLUMNS, "record_offset"]
# The order in which records were appended to the log, across all topics and partitions.
ARRIVAL_ORDER = ["arrived_at", *POSITION_COLUMNS]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. With partial aggregation, a hot key shuffles only one row per task."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    )
    return latest.select(*keys, "_picked.*")


def position_id() -> Column:
    """Build an ID from a record's topic, partition and offset, such as ``changes_3_17``."""
    return F.concat_ws("_", *POSITION_COLUMNS)


def project_records(raw_records: DataFrame) -> DataFrame:
    """Replace ``key_bytes`` and ``value_bytes`` with ``key_text`` and ``value_text``."""
    decoded_cols = {
        "key_text": decode_utf8(F.col("key_bytes")),
        "value_text": decode_utf8(F.col("value_bytes")),
    }
    return raw_records.withColumns(decoded_cols).drop("key_bytes", "value_bytes")


def end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``, the first offset after its last record."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )


def read_from_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records at or after their partition's ``next_offset``. Partitions without one are read in full.

    ``records`` may be a streaming DataFrame. ``positions`` must have at most one row per partition.
    """
    return (
        records.join(
            positions.select(*PARTITION_COLUMNS, "next_offset"),
            PARTITION_COLUMNS,
            "left",
        )
        .where(
            F.col("next_offset").isNull()
            | (F.col("record_offset") >= F.col("next_offset"))
        )
        .select(*records.columns)
    )

"""A lossless archive of the change log as gzipped JSON Lines, partitioned by UTC arrival date and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.offsets import count_records
from changestats.sources.schemas import CHANGE_RECORDS_SCHEMA

# The default timestamp format only has millisecond precision.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "lineSep": "\n"}
_ARCHIVE_PARTITION_COLUMNS = ["arrival_date", "arrival_hour"]


class IncompleteArchiveError(RuntimeError):
    """Raised when the archive's record count does not match the log's."""


def write_archive(records: DataFrame, path: str) -> None:
    """Write deduplicated records to a new archive directory and verify the record count."""
    deduplicated = records.distinct().withColumns(
        {"arrival_date": F.to_date("arrived_at"), "arrival_hour": F.hour("arrived_at")}
    )
    # Rebalancing coalesces a low-volume hour into one file and splits a skewed hour across tasks.
    writer = deduplicated.hint(
        "rebalance", *_ARCHIVE_PARTITION_COLUMNS
    ).write.partitionBy(*_ARCHIVE_PARTITION_COLUMNS)
    writer.options(compression="gzip", **_JSON_OPTIONS).json(path)
    verify_archive(records, path)


def verify_archive(records: DataFrame, path: str) -> None:
    """Raise :class:`IncompleteArchiveError` unless the archive and log record counts match."""
    expected_count = count_records(records)
    actual_count = read_archive(records.sparkSession, path).count()
    if actual_count != expected_count:
        raise IncompleteArchiveError(
            f"{path} holds {actual_count} records, but the log has {expected_count}"
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records. A malformed line fails the read instead of producing a row of nulls."""
    return (
        spark.read.schema(CHANGE_RECORDS_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
        .drop(*_ARCHIVE_PARTITION_COLUMNS)
    )

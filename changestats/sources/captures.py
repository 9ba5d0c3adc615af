"""Streaming source for feed captures that collectors write as plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.session import configure

MAX_CAPTURE_BYTES = 64 * 2**20


def stream_capture_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream feed captures from ``<path>/<collector>/<file>``, with one file per closed connection.

    ``capture_id`` is a hash of the file path and ``captured_at`` is the file's modification time. Each file becomes
    one row. A file larger than ``MAX_CAPTURE_BYTES`` fails the job, so collectors should reconnect or rotate first.
    """
    reader = configure(spark).readStream.options(
        wholetext=True, recursiveFileLookup=True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_path = F.col("_metadata.file_path")
    error_message = F.concat(
        F.lit("split this capture, which is too large for one task: "), file_path
    )
    return (
        reader.format("text")
        .load(path)
        .where(
            F.assert_true(
                F.col("_metadata.file_size") <= MAX_CAPTURE_BYTES, error_message
            ).isNull()
        )
        .select(
            F.xxhash64(file_path).alias("capture_id"),
            F.split_part(file_path, F.lit("/"), F.lit(-2)).alias("collector"),
            F.col("_metadata.file_modification_time").alias("captured_at"),
            F.col("value").alias("raw_text"),
        )
    )

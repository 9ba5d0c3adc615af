"""Newline-delimited bulk-load files for a search cluster, with an action line and a source line per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Each file is sent as a single bulk request.
MAX_FILE_BYTES = 8 * 2**20
# Documents are grouped into size classes whose upper bounds start at 2 KiB and grow by a factor of eight.
_MIN_SIZE_CLASS_BYTES = 2**11
_SIZE_CLASS_RATIO = 8


def write_bulk_files(
    documents: DataFrame,
    path: str,
    index_name: str = "changes",
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Export ``doc_id`` and ``payload`` to a new directory, replacing line breaks in payloads with spaces.

    No file exceeds ``max_bytes`` unless a single document does. Spark can only limit files by row count, so
    documents of similar size are written together. This does not require a shuffle.
    """
    action_metadata = F.struct(
        F.lit(index_name).alias("_index"), F.col("doc_id").alias("_id")
    )
    action_line = F.to_json(F.struct(action_metadata.alias("index")))
    source_line = F.regexp_replace("payload", r"[\r\n]", " ")
    # Keep both lines in one row so they are never split across files.
    requests = documents.select(
        F.concat(action_line, F.lit("\n"), source_line).alias("value")
    )
    size_limits = [
        _MIN_SIZE_CLASS_BYTES * _SIZE_CLASS_RATIO**power for power in range(8)
    ]
    size_class = F.coalesce(
        *(F.when(F.octet_length("value") < limit, limit) for limit in size_limits)
    )

    requests.limit(0).write.text(path)
    for (limit,) in requests.select(size_class).dropna().distinct().collect():
        writer = requests.where(size_class == limit).write.mode("append")
        writer.options(maxRecordsPerFile=max(max_bytes // limit, 1), lineSep="\n").text(
            path
        )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``action_line`` and ``source_line`` for each document in the bulk files."""
    lines = F.col("lines")
    files = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    line_pairs = F.transform(
        F.sequence(F.lit(0), F.size(lines) - 2, F.lit(2)),
        lambda index: F.struct(
            lines[index].alias("action_line"), lines[index + 1].alias("source_line")
        ),
    )
    return (
        files.select(F.split("value", "\n").alias("lines"))
        .select(F.inline(line_pairs))
        .select(
            F.get_json_object("action_line", "$.index._id").alias("doc_id"),
            "action_line",
            "source_line",
        )
    )

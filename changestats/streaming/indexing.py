"""Streaming jobs that upsert the latest value per key. Writes are idempotent under replays and duplicate rows.

The tables order versions by each record's log position, so these jobs need no streaming state and give
the same result regardless of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestats.operators.records import ARRIVAL_ORDER, position_id
from changestats.sources.document_index import DocumentIndex
from changestats.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from changestats.sources.schemas import RAW_RECORDS_SCHEMA, REJECTED_RECORDS_SCHEMA
from changestats.sources.segments import SegmentFolder
from changestats.streaming.commits import Committer
from changestats.streaming.runs import Run, start_foreach_batch


def rejects_folder(spark: SparkSession, path: str) -> SegmentFolder:
    """Return the dead-letter folder for records without a valid id, each with its rejection ``reason``."""
    return SegmentFolder(spark, path, REJECTED_RECORDS_SCHEMA)


def latest_values(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest raw record per topic and key."""
    return KeyedTable(
        spark, path, RAW_RECORDS_SCHEMA, ["topic", "key_bytes"], ARRIVAL_ORDER
    )


def write_rejects(
    rejected_records: DataFrame, rejects: SegmentFolder, write_id: str
) -> None:
    """Write a batch's rejected records, if there are any."""
    if not rejected_records.isEmpty():
        rejects.append(rejected_records, write_id)


def start_indexing(
    records: DataFrame,
    index: DocumentIndex,
    rejects: SegmentFolder,
    run_config: Run,
    committer: Committer | None = None,
) -> StreamingQuery:
    """Upsert each full payload by its document id, and write each record without an id to ``rejects`` once."""

    def upsert_batch(batch: DataFrame, write_id: str) -> None:
        index.write_records(batch, write_id)
        write_rejects(index.rejects(write_id), rejects, write_id)
        if committer:
            committer.commit(batch, write_id)

    index.create()
    return start_foreach_batch(records, upsert_batch, run_config, hold=None)


def start_position_indexing(
    records: DataFrame, index: DocumentIndex, run_config: Run
) -> StreamingQuery:
    """Index each payload, unparsed, under an id derived from its log position."""

    def with_position_id(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"doc_id": position_id(), "reason": F.lit(None).cast("string")}
        )

    def upsert_batch(batch: DataFrame, write_id: str) -> None:
        index.write_records(batch, write_id, with_position_id)

    index.create()
    return start_foreach_batch(
        records.dropna(subset="payload"), upsert_batch, run_config, hold=None
    )


def start_latest_values(
    raw_records: DataFrame, table: KeyedTable, run_config: Run
) -> StreamingQuery:
    """Materialize keyed topics as a table. A null value (tombstone) deletes its key; a later value reinserts it."""
    changes = raw_records.dropna(subset="key_bytes").withColumn(
        TOMBSTONE_COLUMN, F.col("value_bytes").isNull()
    )
    table.create()
    return start_foreach_batch(changes, table.upsert, run_config, hold=None)

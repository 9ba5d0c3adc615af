"""Queries that build, update and validate the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.jobs import index_upkeep
from changestats.operators import documents, history
from changestats.operators.records import POSITION_COLUMNS
from changestats.sources.document_index import DocumentIndex
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir, save_table
from changestats.streaming.consume import filter_since_subscription
from changestats.streaming.dedupe import deduplicated_topic, start_dedupe
from changestats.streaming.indexing import (
    rejects_folder,
    start_position_indexing,
    start_indexing,
)
from changestats.streaming.runs import Run


def document_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the change stream by payload id with last-write-wins semantics."""
    work_dir = new_work_dir(spark, "index")
    index = DocumentIndex(spark, f"{work_dir}/index")
    rejects = rejects_folder(spark, f"{work_dir}/rejects")
    records = stream_table(spark, data_dir, "change_records")
    start_indexing(
        records, index, rejects, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return index.read().select("doc_id", "payload")


def index_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each group that starts at the latest offsets, index the records that arrived since it subscribed."""
    groups = read_table(spark, data_dir, "consumer_groups").where(
        ~F.col("reset_policy").eqNullSafe("earliest")
    )
    indexed = groups.select(
        "group_name", F.lit("").alias("doc_id"), F.lit("").alias("payload")
    ).limit(0)
    for group_name, topic, started_at in groups.select(
        "group_name", "topic", F.unix_micros("started_at")
    ).collect():
        work_dir = new_work_dir(spark, "index-from-latest")
        index = DocumentIndex(spark, f"{work_dir}/index")
        run_config = Run(f"{work_dir}/progress")
        topic_records = stream_table(spark, data_dir, "change_records").where(
            F.col("topic") == topic
        )
        records = filter_since_subscription(
            topic_records, F.timestamp_micros(F.lit(started_at)), run_config.progress
        )
        start_indexing(
            records, index, rejects_folder(spark, f"{work_dir}/rejects"), run_config
        ).awaitTermination()
        indexed = indexed.union(
            index.read().select(F.lit(group_name), "doc_id", "payload")
        )
    return indexed


def index_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one index from the stored documents, change stream and write requests, then serve all read requests."""
    work_dir = new_work_dir(spark, "index-serving")
    index = DocumentIndex(spark, f"{work_dir}/index")
    rejects = rejects_folder(spark, f"{work_dir}/rejects")
    records = stream_table(spark, data_dir, "change_records")
    requests = read_table(spark, data_dir, "document_requests")
    index.create(read_table(spark, data_dir, "indexed_documents"))
    start_indexing(
        records, index, rejects, Run(f"{work_dir}/progress")
    ).awaitTermination()
    index.put(requests)
    index.compact()
    return index.get(requests)


def coordinate_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the change stream by log position, so payloads do not need an id."""
    work_dir = new_work_dir(spark, "coordinate-index")
    index = DocumentIndex(spark, f"{work_dir}/index")
    records = stream_table(spark, data_dir, "change_records")
    start_position_indexing(
        records, index, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return index.read().select("doc_id", "payload")


def dedupe_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream into a new topic, keeping the first record of each change."""
    work_dir = new_work_dir(spark, "dedupe")
    topic = deduplicated_topic(spark, f"{work_dir}/clean")
    rejects = rejects_folder(spark, f"{work_dir}/rejects")
    records = stream_table(spark, data_dir, "change_records")
    start_dedupe(
        records, topic, rejects, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return topic.read().select("doc_id", *POSITION_COLUMNS, "record_ts", "payload")


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payload for each document id in the log, as a batch query."""
    return documents.get_latest_documents(read_table(spark, data_dir, "change_records"))


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a copy of the existing index, incrementing document versions."""
    index = DocumentIndex(spark, new_work_dir(spark, "merged-index"))
    index.create(read_table(spark, data_dir, "indexed_documents"))
    return index_upkeep.upsert_documents(
        index, read_table(spark, data_dir, "change_records")
    )


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all read requests from the stored index."""
    requests = read_table(spark, data_dir, "document_requests")
    return documents.get_documents(
        requests, read_table(spark, data_dir, "indexed_documents")
    )


def put_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all write requests to a copy of the index and return the outcome and version for each."""
    index = DocumentIndex(spark, new_work_dir(spark, "index-after-writes"))
    index.create(read_table(spark, data_dir, "indexed_documents"))
    responses = index.put(read_table(spark, data_dir, "document_requests"))
    return responses.select("request_id", "doc_id", "outcome", "doc_version")


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the log in hourly segments, compact them, and report how much of each segment is retained."""
    work_dir = new_work_dir(spark, "compaction")
    hourly = DocumentIndex(spark, f"{work_dir}/hourly")
    compacted = DocumentIndex(spark, f"{work_dir}/compacted")
    index_upkeep.index_by_hour(hourly, read_table(spark, data_dir, "change_records"))
    return index_upkeep.compact_index(hourly, compacted)


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index with the log, reporting whether they match for each document id."""
    records = read_table(spark, data_dir, "change_records")
    return documents.reconcile_index(
        records, read_table(spark, data_dir, "indexed_documents")
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between change counts and stored document counts per website."""
    return documents.duplicate_inflation(read_table(spark, data_dir, "change_records"))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table with every document version and its validity interval."""
    versions = history.document_history(read_table(spark, data_dir, "change_records"))
    return save_table(versions, new_work_dir(spark, "document-history"))


def documents_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each read request with a point-in-time lookup in the log, as of the request time."""
    requests = read_table(spark, data_dir, "document_requests")
    return history.documents_as_of(
        requests, read_table(spark, data_dir, "change_records")
    )


def document_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields added, removed and changed when documents are overwritten."""
    return history.document_field_changes(read_table(spark, data_dir, "change_records"))

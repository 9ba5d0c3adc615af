"""Searching, summarising and exporting the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestats.operators import search, sketches
from changestats.sources.bulk_files import read_bulk_files, write_bulk_files
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir, save_table
from changestats.streaming.dedupe import alerts_topic, start_search_alerts
from changestats.streaming.runs import Run


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of the terms in titles and comments."""
    postings = search.build_term_index(read_table(spark, data_dir, "indexed_documents"))
    return save_table(
        postings.sortWithinPartitions("term"), new_work_dir(spark, "term-index")
    )


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.search_documents(
        searches, read_table(spark, data_dir, "indexed_documents")
    )


def search_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the change stream against saved searches, emitting one alert per search and matching change."""
    work_dir = new_work_dir(spark, "search-alerts")
    alerts = alerts_topic(spark, f"{work_dir}/alerts")
    searches = read_table(spark, data_dir, "saved_searches")
    records = stream_table(spark, data_dir, "change_records")
    start_search_alerts(
        records, searches, alerts, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return alerts.read().select(*alerts.schema.names)


def index_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent websites, change types, editors and log types in the index."""
    return search.index_facets(read_table(spark, data_dir, "indexed_documents"))


def indexed_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the indexed IDs and probe it for each requested ID."""
    id_filter = sketches.build_id_filter(
        read_table(spark, data_dir, "indexed_documents")
    )
    saved_filter = save_table(id_filter, new_work_dir(spark, "id-filter"))
    return sketches.probe_id_filter(
        read_table(spark, data_dir, "document_requests"), saved_filter
    )


def bulk_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as bulk-load files for a search cluster, and read the files back."""
    path = new_work_dir(spark, "bulk-export")
    write_bulk_files(read_table(spark, data_dir, "indexed_documents"), path)
    return read_bulk_files(spark, path)

"""Batch upserts and compaction for a document index, with reports on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.windows import HOUR, window_start
from changestats.operators.documents import filter_with_doc_id
from changestats.operators.records import ARRIVAL_ORDER, get_latest_per_key
from changestats.sources.document_index import DocumentIndex


def upsert_documents(index: DocumentIndex, records_df: DataFrame) -> DataFrame:
    """Upsert log records into the index and return every document with its ``outcome``.

    Each record increments its document's version exactly once, so the same log, an extended log or a
    different part of it can safely be merged at any time.
    """
    prior_versions_df = index.read().select(
        "doc_id", F.col("doc_version").alias("version_before")
    )
    index.write_records(records_df)
    outcome = (
        F.when(F.col("version_before").isNull(), "created")
        .when(F.col("version_before") < F.col("doc_version"), "updated")
        .otherwise("untouched")
    )
    merged_df = index.read().join(prior_versions_df, "doc_id", "left")
    return merged_df.select(
        "doc_id", "payload", "doc_version", outcome.alias("outcome")
    )


def index_by_hour(index: DocumentIndex, records_df: DataFrame) -> None:
    """Populate a new index with one bulk write per arrival hour, containing that hour's latest payload per id."""
    writes_df = filter_with_doc_id(records_df).select(
        "doc_id",
        window_start("arrived_at", HOUR).alias("hour"),
        "payload",
        *ARRIVAL_ORDER,
    )
    hourly_latest_df = get_latest_per_key(
        writes_df, ["doc_id", "hour"], ARRIVAL_ORDER
    ).withColumnRenamed("arrived_at", "indexed_at")
    index.create(
        hourly_latest_df.withColumn("doc_version", F.lit(1).cast("bigint")),
        by_hour=True,
    )


def compact_index(index: DocumentIndex, target: DocumentIndex) -> DataFrame:
    """Compact ``index`` into ``target`` (possibly in place) and report document counts and reclaimed bytes per hour."""

    def summarize_by_hour(versions_df: DataFrame, prefix: str) -> DataFrame:
        return versions_df.groupBy(
            window_start("indexed_at", HOUR).alias("segment_start")
        ).agg(
            F.count("*").alias(f"{prefix}_docs"),
            F.sum(F.octet_length("payload")).alias(f"{prefix}_bytes"),
        )

    pre_compaction_df = summarize_by_hour(index.stored_versions(), "written")
    index.compact(target)
    return (
        pre_compaction_df.join(
            summarize_by_hour(target.stored_versions(), "live"), "segment_start", "left"
        )
        .fillna(0)
        .withColumn("reclaimed_bytes", F.col("written_bytes") - F.col("live_bytes"))
        .select("segment_start", "written_docs", "live_docs", "reclaimed_bytes")
    )

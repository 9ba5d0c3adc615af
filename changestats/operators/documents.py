"""The document index, which stores each change's full payload by id with last-write-wins semantics.

Ids are compared as exact strings, and arrival order determines the last write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.changes import document_id, website
from changestats.functions.json_fields import FieldExtractor, with_payload_fields
from changestats.functions.text import fingerprint
from changestats.operators.ordered import RangePartitionedWindow, row_number
from changestats.operators.records import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    get_latest_per_key,
)
from changestats.storage import prepare_lookup

REQUEST_ORDER = ["requested_at", "request_id"]


def filter_with_doc_id(records: DataFrame, **fields: FieldExtractor) -> DataFrame:
    """Extract ``doc_id`` and the given payload fields, dropping rows without a ``doc_id``."""
    return with_payload_fields(records, doc_id=document_id, **fields).where(
        F.col("doc_id").isNotNull()
    )


def get_latest_changes(
    records: DataFrame, *columns: str, **fields: FieldExtractor
) -> DataFrame:
    """Return the latest record per ``doc_id``, pruned to the given columns and payload fields before the shuffle."""
    arrival_key = F.struct(*ARRIVAL_ORDER).alias("_arrival")
    projected = filter_with_doc_id(records, **fields).select(
        "doc_id", *columns, *fields, arrival_key
    )
    return get_latest_per_key(projected, ["doc_id"], ["_arrival"]).drop("_arrival")


def get_latest_documents(records: DataFrame) -> DataFrame:
    """Return the latest ``payload`` per ``doc_id``, as if replaying the log into an empty index."""
    return get_latest_changes(records, "payload")


def get_documents(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up the stored document, if any, for each ``GET`` request."""
    reads = (
        requests.where(F.col("verb") == "GET").select("request_id", "doc_id").distinct()
    )
    return reads.join(index, "doc_id", "left").select(
        "request_id",
        "doc_id",
        F.col("doc_version").isNotNull().alias("found"),
        "doc_version",
        "payload",
    )


def validate_writes(requests: DataFrame) -> DataFrame:
    """Deduplicate ``PUT`` requests and set a rejection ``reason`` on those that lack an id or a JSON object payload."""
    writes = (
        requests.where(F.col("verb") == "PUT")
        .select(*REQUEST_ORDER, "doc_id", "payload")
        .distinct()
    )
    is_missing_id = F.col("doc_id").isNull() | (F.col("doc_id") == "")
    return with_payload_fields(
        writes,
        reason=lambda body: F.when(is_missing_id, "missing_id").when(
            ~body.is_object(), "not_object"
        ),
    )


def write_outcomes(writes: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``outcome`` and resulting ``doc_version`` for each row of :func:`validate_writes`.

    Rejected requests keep their ``reason`` and ``payload``.
    """
    accepted = writes.where(F.col("reason").isNull()).select(*REQUEST_ORDER, "doc_id")
    stored_versions = prepare_lookup(
        index.select("doc_id", F.col("doc_version").alias("stored_version"))
    )
    is_insert = F.col("stored_version").isNull() & (F.col("write_no") == 1)
    applied = (
        RangePartitionedWindow.evenly(accepted, ["doc_id"], REQUEST_ORDER)
        .scan(write_no=row_number())
        .rows()
        .join(stored_versions, "doc_id", "left")
        .select(
            "request_id",
            "doc_id",
            F.when(is_insert, "created").otherwise("updated").alias("outcome"),
            (F.zeroifnull("stored_version") + F.col("write_no")).alias("doc_version"),
        )
    )
    rejected = writes.dropna(subset="reason").select(
        "request_id", "doc_id", "reason", "payload"
    )
    return applied.unionByName(
        rejected.withColumn("outcome", F.lit("rejected")), allowMissingColumns=True
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the documents produced by applying the accepted rows of :func:`validate_writes` to an empty index."""
    writes_by_id = writes.where(F.col("reason").isNull()).groupBy("doc_id")
    return writes_by_id.agg(
        F.max_by("payload", F.struct(*REQUEST_ORDER)).alias("payload"),
        F.count("*").alias("doc_version"),
        F.max("requested_at").alias("indexed_at"),
    )


def reconcile_index(records: DataFrame, index: DataFrame) -> DataFrame:
    """Return each id's ``status``: ``current``, ``stale``, ``missing``, ``pending`` or ``index_only``.

    A mismatch between the log and the index is ``pending`` only if the record arrived after the index's last write.
    """
    log_fingerprints = get_latest_changes(
        records, "arrived_at", logged=lambda payload: fingerprint(payload.text)
    )
    index_fingerprints = index.select("doc_id", fingerprint("payload").alias("stored"))
    last_indexed_at = index.select(F.max("indexed_at")).scalar()
    status = (
        F.when(F.col("logged").isNull(), "index_only")
        .when(F.col("logged") == F.col("stored"), "current")
        .when(
            last_indexed_at.isNull() | (F.col("arrived_at") > last_indexed_at),
            "pending",
        )
        .when(F.col("stored").isNull(), "missing")
        .otherwise("stale")
    )
    return log_fingerprints.join(index_fingerprints, "doc_id", "full").select(
        "doc_id", status.alias("status")
    )


def duplicate_inflation(records: DataFrame) -> DataFrame:
    """Measure how duplicates inflate each website's statistics by comparing delivery, record and document counts."""
    has_id = F.col("doc_id").isNotNull()
    return (
        with_payload_fields(records, website=website, doc_id=document_id)
        .groupBy("website", "doc_id", *POSITION_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("website", "doc_id")
        .agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("records"))
        .groupBy("website")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("records").alias("record_count"),
            F.sum(F.when(has_id, 0).otherwise(F.col("records"))).alias(
                "records_without_id"
            ),
            F.count("doc_id").alias("document_count"),
            F.sum(F.when(has_id, F.col("records") - 1).otherwise(0)).alias(
                "resent_records"
            ),
        )
    )

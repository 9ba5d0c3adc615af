"""Parse raw payloads into typed columns. All functions support streaming, except those that deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.changes import (
    bot_label,
    change_time,
    document_id,
    reject_reason,
    website,
)
from changestats.functions.json_fields import (
    Payload,
    boolean_at,
    integer_at,
    string_at,
    with_payload_fields,
)
from changestats.operators.records import POSITION_COLUMNS


def classify_bot(records: DataFrame) -> DataFrame:
    """Add ``label``: ``bot``, ``non-bot`` or ``parse-error``."""
    return with_payload_fields(records, label=bot_label)


def key_by_website(records: DataFrame) -> DataFrame:
    """Add ``website``, which is ``parse-error`` if the payload has no website."""
    return with_payload_fields(records, website=website)


def check_ids(records: DataFrame) -> DataFrame:
    """Add ``doc_id`` and a rejection ``reason``. Exactly one of them is null."""
    return with_payload_fields(records, doc_id=document_id, reason=reject_reason)


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`check_ids` into accepted rows with an id and rejected rows with a reason."""
    accepted = validated.where(F.col("doc_id").isNotNull()).drop("reason")
    rejected = validated.where(F.col("doc_id").isNull()).drop("doc_id")
    return accepted, rejected


def extract_fields(records: DataFrame) -> DataFrame:
    """Return one row per distinct record with its ``label``, ``website`` and ``doc_id``."""
    parsed = with_payload_fields(
        records, label=bot_label, website=website, doc_id=document_id
    )
    return parsed.select(*POSITION_COLUMNS, "label", "website", "doc_id").distinct()


def parse_typed_changes(records: DataFrame) -> DataFrame:
    """Add ``is_readable`` and a typed column per known field. Fields with an unexpected JSON type are null."""
    return with_payload_fields(
        records.withColumn("record_date", F.to_date("record_ts")),
        change_id=string_at("meta.id"),
        server_name=string_at("server_name"),
        change_type=string_at("type"),
        title=string_at("title"),
        user_name=string_at("user"),
        is_bot=boolean_at("bot"),
        namespace_id=integer_at("namespace"),
        old_length=integer_at("length.old"),
        new_length=integer_at("length.new"),
        event_ts=change_time,
        is_readable=Payload.is_object,
    )

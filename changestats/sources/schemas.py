"""Declared schemas of the input tables. Timestamps are UTC instants."""

from __future__ import annotations

# Topic, partition and offset identify a record. record_ts is the producer's send time, used for
# windowing; arrived_at is the log append time.
_RECORD_METADATA_SCHEMA = "topic string, partition_id bigint, record_offset bigint, record_ts timestamp, arrived_at timestamp"

# The change topic. Each payload is one change as a JSON string.
CHANGE_RECORDS_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, record_key string, payload string"
IDENTIFIED_RECORDS_SCHEMA = f"doc_id string, {CHANGE_RECORDS_SCHEMA}"
REJECTED_RECORDS_SCHEMA = f"{CHANGE_RECORDS_SCHEMA}, reason string"

# Undecoded records from any topic. A null value is a tombstone that deletes its key.
RAW_RECORDS_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, key_bytes binary, value_bytes binary"

# The server-sent events received over the lifetime of one feed connection.
FEED_CAPTURES_SCHEMA = (
    "capture_id bigint, collector string, captured_at timestamp, raw_text string"
)

INDEXED_DOCUMENTS_SCHEMA = (
    "doc_id string, payload string, doc_version bigint, indexed_at timestamp"
)

DOCUMENT_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, verb string, doc_id string, payload string"

OUTBOX_MESSAGES_SCHEMA = "message_id bigint, topic string, record_key string, payload string, created_at timestamp"

# next_offset is the first offset that the group has not read yet.
GROUP_COMMITS_SCHEMA = (
    "commit_id bigint, group_name string, topic string, partition_id bigint, "
    "next_offset bigint, committed_at timestamp"
)

CONSUMER_GROUPS_SCHEMA = (
    "group_name string, topic string, reset_policy string, started_at timestamp"
)

SAVED_SEARCHES_SCHEMA = "search_id bigint, search_text string"

EVENTS_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"

TABLE_SCHEMAS = {
    "app_records": RAW_RECORDS_SCHEMA,
    "change_records": CHANGE_RECORDS_SCHEMA,
    "consumer_groups": CONSUMER_GROUPS_SCHEMA,
    "document_requests": DOCUMENT_REQUESTS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "feed_captures": FEED_CAPTURES_SCHEMA,
    "group_commits": GROUP_COMMITS_SCHEMA,
    "indexed_documents": INDEXED_DOCUMENTS_SCHEMA,
    "outbox_messages": OUTBOX_MESSAGES_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
}

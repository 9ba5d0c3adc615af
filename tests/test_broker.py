"""Test Kafka connector options and column mappings without a running broker."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changestats.sources.broker import (
    BrokerTopic,
    as_change_records,
    from_kafka_messages,
    to_kafka_messages,
)
from tests.support import timestamp_at, make_dataframe, record, collect_rows


def as_received(messages_df):
    """Add the broker-assigned topic, partition, offset and timestamp columns."""
    position_columns = {
        "topic": F.lit("relayed"),
        "partition": F.lit(3),
        "offset": F.lit(2**40),
    }
    return messages_df.withColumns(
        {**position_columns, "timestamp": F.lit(timestamp_at(99))}
    )


def test_read_options_start_from_policy_or_saved_offsets(spark):
    topic = BrokerTopic(
        spark, "broker.example:9092", "changes", {"kafka.security.protocol": "SSL"}
    )
    assert topic.read_options("latest", max_records=500) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "changes",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
    }
    assert json.loads(topic.read_options({1: 2**40, 0: 7})["startingOffsets"]) == {
        "changes": {"0": 7, "1": 2**40}
    }
    with pytest.raises(ValueError, match="soon"):
        topic.read_options("soon")


def test_caller_options_override_the_producer_defaults(spark):
    options = BrokerTopic(
        spark, "broker.example:9092", "changes", {"kafka.linger.ms": "0"}
    ).write_options()
    assert (
        options.items()
        >= {
            "topic": "changes",
            "kafka.linger.ms": "0",
            "kafka.compression.type": "snappy",
        }.items()
    )


def test_kafka_round_trip_preserves_key_payload_and_record_timestamp(spark):
    rows = [
        record(0, None, sent=0.000001),
        record(1, "", record_key=""),
        record(2, "ü\n", record_key="k"),
    ]
    records_df = make_dataframe(spark, rows)
    received_df = as_change_records(
        from_kafka_messages(as_received(to_kafka_messages(records_df)))
    )
    assert received_df.dtypes == records_df.dtypes
    content_columns = ["record_key", "payload", "record_ts"]
    assert collect_rows(received_df, *content_columns) == collect_rows(
        records_df, *content_columns
    )
    assert set(
        collect_rows(received_df, "partition_id", "record_offset", "arrived_at")
    ) == {(3, 2**40, timestamp_at(99))}


def test_message_without_headers_falls_back_to_broker_timestamp(spark):
    messages_df = to_kafka_messages(make_dataframe(spark, [record(0)])).withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert collect_rows(
        from_kafka_messages(as_received(messages_df)), "record_ts", "arrived_at"
    ) == [(timestamp_at(99), timestamp_at(99))]

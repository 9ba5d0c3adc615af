"""Read and write Kafka topics through Spark's Kafka connector.

The connector is not bundled with Spark; add the ``spark-sql-kafka-0-10`` package when submitting.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.functions.text import decode_utf8
from changestats.session import configure

# High-throughput producer settings: linger briefly to fill and compress batches, and avoid losing or
# reordering records on retry.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
    "kafka.compression.type": "snappy",
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
}

# Kafka stores one timestamp per record. This header carries the producer timestamp, in epoch
# microseconds, so that the topic can use the record timestamp for arrival time (LogAppendTime).
SENT_AT_HEADER = "sent_at"


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. ``options``, including any security settings, are passed to the connector unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self,
        starting_offsets: str | Mapping[int, int] = "earliest",
        max_records: int | None = None,
    ) -> DataFrame:
        """Stream raw records. ``starting_offsets`` is ignored when resuming from a checkpoint."""
        reader = configure(self.spark).readStream.format("kafka")
        return from_kafka_messages(
            reader.options(**self.read_options(starting_offsets, max_records)).load()
        )

    def read(self, starting_offsets: str | Mapping[int, int] = "earliest") -> DataFrame:
        """Read the raw records currently in the topic as a batch."""
        return from_kafka_messages(
            configure(self.spark)
            .read.format("kafka")
            .options(**self.read_options(starting_offsets))
            .load()
        )

    def append(self, df: DataFrame, write_id: str) -> None:
        """Publish ``record_key`` and ``payload``, as text or bytes, with their ``record_ts``.

        Kafka cannot deduplicate writes by ``write_id``, so delivery is at-least-once.
        """
        to_kafka_messages(df).write.format("kafka").options(
            **self.write_options()
        ).mode("append").save()

    def read_options(
        self, starting_offsets: str | Mapping[int, int], max_records: int | None = None
    ) -> dict[str, str]:
        """Build reader options. ``starting_offsets`` is ``earliest``, ``latest`` or each partition's next offset."""
        if isinstance(starting_offsets, Mapping):
            starting_offsets = json.dumps(
                {
                    self.name: {
                        str(partition): starting_offsets[partition]
                        for partition in sorted(starting_offsets)
                    }
                }
            )
        elif starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"start at 'earliest', 'latest' or given offsets, not at {starting_offsets!r}"
            )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if max_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return {**options, "includeHeaders": "true", **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }


def to_kafka_messages(df: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink's ``key``, ``value`` and ``headers`` columns."""
    sent_at = F.unix_micros("record_ts").cast("string").cast("binary")
    header = F.struct(F.lit(SENT_AT_HEADER).alias("key"), sent_at.alias("value"))
    return df.select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to raw records. Without a ``sent_at`` header, ``record_ts`` is the Kafka timestamp."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == SENT_AT_HEADER), 0)
    sent_at = F.timestamp_micros(header["value"].cast("string").try_cast("bigint"))
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.coalesce(sent_at, F.col("timestamp")).alias("record_ts"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
    )


def as_change_records(raw_records: DataFrame) -> DataFrame:
    """Decode raw key and value bytes as UTF-8 into ``record_key`` and ``payload``."""
    decoded_columns = {
        "record_key": decode_utf8(F.col("key_bytes")),
        "payload": decode_utf8(F.col("value_bytes")),
    }
    return raw_records.withColumns(decoded_columns).drop("key_bytes", "value_bytes")

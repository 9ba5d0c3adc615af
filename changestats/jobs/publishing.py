"""Publishing to partitioned topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.fields import key_by_website
from changestats.operators.records import POSITION_COLUMNS
from changestats.sources.partitioned_log import DEFAULT_PARTITIONS, PartitionedLog
from changestats.sources.schemas import OUTBOX_MESSAGES_SCHEMA
from changestats.sources.segments import SegmentFolder

_PUBLISHED_SCHEMA = "record_ts timestamp, record_key string, payload string"
_RECEIPTS_SCHEMA = "message_id bigint, topic string, partition_id bigint, record_offset bigint, record_ts timestamp"
_SOURCE_POSITION = dict(
    zip(POSITION_COLUMNS, ["source_topic", "source_partition", "source_offset"])
)


class Publisher:
    """Publishes outbox messages to ``log`` and records ``receipts`` and ``failures`` under the same folder."""

    def __init__(
        self, spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.log = PartitionedLog(
            spark,
            f"{folder}/log",
            f"message_id bigint, {_PUBLISHED_SCHEMA}",
            partitions,
        )
        self.receipts = SegmentFolder(spark, f"{folder}/receipts", _RECEIPTS_SCHEMA)
        self.failures = SegmentFolder(
            spark, f"{folder}/failures", f"{OUTBOX_MESSAGES_SCHEMA}, reason string"
        )

    def publish(self, messages: DataFrame) -> None:
        """Append unprocessed messages to the log, oldest first.

        Messages with the same key go to the same partition. Messages without a key are distributed evenly.
        """
        processed_ids = (
            self.log.read()
            .select("message_id")
            .union(self.failures.read().select("message_id"))
        )
        pending = messages.join(processed_ids, "message_id", "left_anti")
        has_topic = F.col("topic").isNotNull() & (F.col("topic") != "")
        partition_id = self.log.partition_for(
            F.coalesce("record_key", F.col("message_id").cast("string"))
        )
        routed = pending.where(has_topic).withColumns(
            {"partition_id": partition_id, "record_ts": F.col("created_at")}
        )
        self.log.append(routed, order=["record_ts", "message_id"])
        self.failures.append(
            pending.where(~has_topic).distinct().withColumn("reason", F.lit("no_topic"))
        )
        # Derive receipts from the written log, backfilling any that a failed call left missing.
        for write_id in self.log.folder.writes_missing_from(self.receipts):
            self.receipts.append(self.log.folder.read_written(write_id), write_id)

    def outcomes(self) -> DataFrame:
        """Return every message with its ``status`` (``sent`` or ``failed``) and, if sent, its partition and offset."""
        message_columns = ["message_id", "topic", "record_key", "payload"]
        sent = self.log.read().select(
            *message_columns,
            F.lit("sent").alias("status"),
            "partition_id",
            "record_offset",
        )
        failed = self.failures.read().select(
            *message_columns, F.lit("failed").alias("status")
        )
        return sent.unionByName(failed, allowMissingColumns=True)


def website_log(
    spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
) -> PartitionedLog:
    """Return a log of changes keyed by website, each with its source topic, partition and offset."""
    source_schema = "source_topic string, source_partition bigint, source_offset bigint"
    return PartitionedLog(
        spark, path, f"{_PUBLISHED_SCHEMA}, {source_schema}", partitions
    )


def rekey_by_website(
    records: DataFrame, log: PartitionedLog, topic: str = "changes.by-website"
) -> None:
    """Republish records missing from ``log``, keeping each website's changes ordered within one partition."""
    source_columns = list(_SOURCE_POSITION.values())
    renamed = records.drop("record_key").withColumnsRenamed(_SOURCE_POSITION)
    pending = renamed.join(
        log.read().select(*source_columns), source_columns, "left_anti"
    )
    keyed = key_by_website(pending).withColumnRenamed("website", "record_key")
    routed = keyed.withColumns(
        {"topic": F.lit(topic), "partition_id": log.partition_for(F.col("record_key"))}
    )
    log.append(routed, order=["arrived_at", *source_columns])

"""Queries that consume logs and monitor consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.jobs.consumer_groups import ConsumerGroupReader
from changestats.jobs.retention import trim_log
from changestats.operators import consumers
from changestats.operators.records import POSITION_COLUMNS
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir
from changestats.streaming.consume import Consumer
from changestats.streaming.indexing import latest_values, start_latest_values
from changestats.streaming.runs import Run


def _read_commits_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "group_commits"), read_table(
        spark, data_dir, "change_records"
    )


def consume_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all application topics from the earliest offset and deliver each record once as text."""
    consumer = Consumer(spark, new_work_dir(spark, "consume"), group="reader")
    consumer.start(stream_table(spark, data_dir, "app_records")).awaitTermination()
    return consumer.records.read().select(*POSITION_COLUMNS, "key_text", "value_text")


def latest_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the application topics as a table of the latest value per key, applying tombstones."""
    work_dir = new_work_dir(spark, "latest-values")
    table = latest_values(spark, f"{work_dir}/values")
    raw_records = stream_table(spark, data_dir, "app_records")
    start_latest_values(
        raw_records, table, Run(f"{work_dir}/progress")
    ).awaitTermination()
    hex_columns = [
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
    ]
    return table.read().select("topic", *hex_columns, "partition_id", "record_offset")


def resume_consumers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each consumer group's unconsumed records and commit its new offsets."""
    reader = ConsumerGroupReader(spark, new_work_dir(spark, "resume"))
    delivered = reader.resume(
        read_table(spark, data_dir, "consumer_groups"),
        *_read_commits_and_records(spark, data_dir),
    )
    return delivered.select("group_name", *POSITION_COLUMNS, "record_key", "payload")


def read_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that must be retained because at least one listed group has not consumed them."""
    groups = read_table(spark, data_dir, "consumer_groups")
    flagged_records = consumers.with_is_needed(
        groups, *_read_commits_and_records(spark, data_dir)
    )
    return (
        flagged_records.where("is_needed")
        .select(*POSITION_COLUMNS, "record_key", "payload")
        .distinct()
    )


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log without records that are over four hours old and consumed by all groups; report per partition."""
    commits, log = _read_commits_and_records(spark, data_dir)
    return trim_log(
        log,
        read_table(spark, data_dir, "consumer_groups"),
        commits,
        new_work_dir(spark, "trimmed-log"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag for every partition of its topic."""
    groups = read_table(spark, data_dir, "consumer_groups")
    return consumers.consumer_lag(groups, *_read_commits_and_records(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer group's lag at each offset commit."""
    return consumers.consumer_lag_history(*_read_commits_and_records(spark, data_dir))


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from record arrival to offset commit for each consumer group."""
    return consumers.commit_latency(*_read_commits_and_records(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits that rewound a group's offset, with the number of records replayed."""
    return consumers.find_offset_rewinds(*_read_commits_and_records(spark, data_dir))

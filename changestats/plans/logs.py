"""Writing, archiving and auditing record logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.jobs import publishing
from changestats.operators import log_audit, offsets
from changestats.sources.archive import read_archive, write_archive
from changestats.sources.tables import read_table
from changestats.storage import new_work_dir


def _publish_messages(messages: DataFrame) -> DataFrame:
    publisher = publishing.Publisher(
        messages.sparkSession, new_work_dir(messages.sparkSession, "publish")
    )
    publisher.publish(messages)
    return publisher.outcomes()


def publish_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unkeyed outbox messages evenly across 16 partitions and return their log positions."""
    messages = read_table(spark, data_dir, "outbox_messages")
    return _publish_messages(messages.where(F.col("record_key").isNull())).drop(
        "record_key"
    )


def publish_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish keyed outbox messages, partitioned by key and ordered within each key, and return their log positions."""
    messages = read_table(spark, data_dir, "outbox_messages")
    return _publish_messages(messages.where(F.col("record_key").isNotNull()))


def rekey_by_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the change log keyed by website, and map each old position to its new one."""
    log = publishing.website_log(spark, new_work_dir(spark, "by-website"))
    publishing.rekey_by_website(read_table(spark, data_dir, "change_records"), log)
    return log.read().select(
        F.col("source_topic").alias("topic"),
        F.col("source_partition").alias("partition_id"),
        F.col("source_offset").alias("record_offset"),
        F.col("record_key").alias("website"),
        F.col("partition_id").alias("new_partition"),
        F.col("record_offset").alias("new_offset"),
    )


def log_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the change log as compressed JSON Lines, then restore it from the archive."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "change_records"), path)
    return read_archive(spark, path)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offsets and timestamps per partition for the change and application logs."""
    change_report, app_report = (
        log_audit.delivery_report(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("log_name"), "*"
        )
        for name in ("change_records", "app_records")
    )
    return change_report.unionByName(app_report)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the change log."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "change_records"))


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of replay starting offsets at 15-minute intervals."""
    return log_audit.offsets_for_times(read_table(spark, data_dir, "change_records"))


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List application keys that span multiple partitions and therefore have no ordering guarantee."""
    return log_audit.key_partition_audit(read_table(spark, data_dir, "app_records"))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly partition skew in the application topics."""
    return log_audit.partition_balance(read_table(spark, data_dir, "app_records"))

"""Streaming and batch bot counts, website counts and event time series, plus late-data analysis."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.jobs.backfill import (
    StatisticsStore,
    correct_website_counts,
    website_counts_table,
)
from changestats.operators import counts, lateness
from changestats.operators.records import POSITION_COLUMNS
from changestats.operators.statistics import (
    ALL_STATISTICS,
    BOTS,
    GROUP_COLUMNS,
    TIMESERIES,
    TIMESERIES_SECONDS,
    WEBSITES,
    Statistic,
)
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir
from changestats.streaming.runs import Run, process_all_available, stop_gracefully
from changestats.streaming.statistics import (
    read_statistics,
    received_updates_table,
    start_running_counts,
    start_statistics,
    start_subscriber,
    stat_topics,
)
from changestats.streaming.window_counts import (
    counts_table,
    start_grace_counts,
    start_hopping_counts,
)


def _run_and_read_statistics(
    spark: SparkSession, data_dir: str, start: Callable, statistics: Sequence[Statistic]
) -> DataFrame:
    work_dir = new_work_dir(spark, "statistics")
    topics = stat_topics(spark, f"{work_dir}/topics", statistics)
    start(
        stream_table(spark, data_dir, "change_records"),
        topics,
        Run(f"{work_dir}/progress"),
    ).awaitTermination()
    return read_statistics(topics).withColumns(
        {"key_hex": F.hex("record_key"), "message": F.col("payload")}
    )


def change_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bot counts, website counts per minute and the 10-second event time series from one stream."""
    return _run_and_read_statistics(
        spark, data_dir, start_statistics, ALL_STATISTICS
    ).select(*GROUP_COLUMNS, "event_count")


def bot_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running totals of bot, human and unparseable changes."""
    published = _run_and_read_statistics(spark, data_dir, start_running_counts, [BOTS])
    return published.select(F.col("stat_key").alias("label"), "event_count", "message")


def website_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts per website and minute, with windowed keys and no grace period."""
    published = _run_and_read_statistics(spark, data_dir, start_statistics, [WEBSITES])
    return published.select(
        F.col("stat_key").alias("website"),
        "window_start",
        "event_count",
        "key_hex",
        "message",
    )


def event_timeseries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total record count per 10-second window, with no grace period."""
    published = _run_and_read_statistics(
        spark, data_dir, start_statistics, [TIMESERIES]
    )
    fields = F.from_json(
        "message",
        "start_time string, end_time string, window_size bigint, event_count bigint",
    )
    return published.withColumn("fields", fields).select("fields.*", "key_hex")


def live_stats_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics and subscriber queries concurrently, and return each received update with its latency."""
    work_dir = new_work_dir(spark, "live-updates")
    topics = stat_topics(spark, f"{work_dir}/topics")
    updates_table = received_updates_table(spark, f"{work_dir}/inbox")
    run_config = Run(f"{work_dir}/progress", interval="100 milliseconds")
    queries = [start_subscriber(topics, updates_table, run_config.stage("subscriber"))]
    try:
        records = stream_table(spark, data_dir, "change_records")
        queries.insert(
            0,
            start_statistics(
                records, topics, run_config.stage("statistics"), every_update=True
            ),
        )
        process_all_available(queries)
    finally:
        stop_gracefully(queries)
    return updates_table.read().select(*updates_table.schema.names)


def hopping_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per label over five-minute hopping windows that advance every minute."""
    work_dir = new_work_dir(spark, "hopping-counts")
    table = counts_table(spark, f"{work_dir}/counts", "label")
    records = stream_table(spark, data_dir, "change_records")
    start_hopping_counts(records, table, Run(f"{work_dir}/progress")).awaitTermination()
    return table.read()


def grace_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per website and minute with a two-minute grace period and bounded state."""
    work_dir = new_work_dir(spark, "grace-counts")
    table = counts_table(spark, f"{work_dir}/counts", "website")
    records = stream_table(spark, data_dir, "change_records")
    start_grace_counts(records, table, Run(f"{work_dir}/progress")).awaitTermination()
    return table.read().drop("window_end")


def bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot, human and unparseable changes in batch."""
    return counts.bot_counts(read_table(spark, data_dir, "change_records"))


def website_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per website and minute in batch, including late records."""
    return counts.website_counts(read_table(spark, data_dir, "change_records"))


def event_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records per 10-second window in batch, including late records."""
    return counts.event_timeseries(read_table(spark, data_dir, "change_records"))


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and hour, using the same operator as the windowed statistics."""
    return counts.tumbling_counts(
        read_table(spark, data_dir, "events"), "1 hour", ["event_type"], time="ts"
    )


def stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all three statistics from the retained log, including late records."""
    store = StatisticsStore(spark, new_work_dir(spark, "backfill"))
    store.backfill(read_table(spark, data_dir, "change_records"))
    return store.read()


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that arrive on time for 10-second windows with no grace period."""
    on_time_records = lateness.drop_late(
        read_table(spark, data_dir, "change_records"), TIMESERIES_SECONDS
    )
    return on_time_records.select(*POSITION_COLUMNS, "record_ts")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records dropped when there is no grace period, with the stream time that closed their windows."""
    return lateness.find_late_records(read_table(spark, data_dir, "change_records"))


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped under each candidate grace period, for both window sizes."""
    return lateness.grace_period_tradeoff(read_table(spark, data_dir, "change_records"))


def late_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the streaming website counts, merge in late records, and return the corrected windows."""
    table = website_counts_table(spark, new_work_dir(spark, "corrections"))
    correct_website_counts(table, read_table(spark, data_dir, "change_records"))
    return table.read().where(F.col("late_count") > 0)

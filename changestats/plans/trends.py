"""Reports and alerts on traffic over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestats.operators import sketches, trends, website_models
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir
from changestats.streaming.activity import silence_alerts_table, start_silence_alerts
from changestats.streaming.runs import Run


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changelog of running bot counts that a subscriber would receive."""
    return trends.count_changelog(read_table(spark, data_dir, "change_records"))


def top_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most active websites in each hour."""
    return trends.top_websites(read_table(spark, data_dir, "change_records"))


def bot_share_by_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bot traffic per website and hour."""
    return trends.bot_share_by_website(read_table(spark, data_dir, "change_records"))


def counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute counts by hour and day, per website and overall, with each period's peak."""
    return trends.counts_rollup(read_table(spark, data_dir, "change_records"))


def event_rate_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the 10-second time series and add a five-minute rolling rate for charts."""
    return trends.event_rate_smoothed(read_table(spark, data_dir, "change_records"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide outages of at least one minute, with the traffic before and after each."""
    return trends.feed_outages(read_table(spark, data_dir, "change_records"))


def website_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minutes in which a website's traffic exceeds four times its recent baseline."""
    return trends.website_spikes(read_table(spark, data_dir, "change_records"))


def event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute counts by producer timestamp and by event time."""
    return trends.event_time_counts(read_table(spark, data_dir, "change_records"))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of delivery delay per hour."""
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "change_records")
    )


def website_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each website's count one minute ahead over the last hour of the log."""
    return website_models.website_rate_forecast(
        read_table(spark, data_dir, "change_records")
    )


def website_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the websites into five clusters by their mix of changes."""
    return website_models.website_clusters(
        read_table(spark, data_dir, "change_records")
    )


def website_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain open and closed alerts for websites that are inactive for over 15 minutes."""
    work_dir = new_work_dir(spark, "silence")
    alerts = silence_alerts_table(spark, f"{work_dir}/alerts")
    records = stream_table(spark, data_dir, "change_records")
    start_silence_alerts(
        records, alerts, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return alerts.read()

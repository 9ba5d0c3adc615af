"""Streaming jobs that upsert windowed counts into a table as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changestats.operators.counts import hopping_counts, tumbling_counts
from changestats.operators.fields import classify_bot, key_by_website
from changestats.sources.keyed_table import KeyedTable
from changestats.streaming.runs import Run, start_foreach_batch


def counts_table(spark: SparkSession, path: str, key: str) -> KeyedTable:
    """Return the table of current counts, keyed by the string column ``key`` and the window start."""
    schema = f"{key} string, window_start timestamp, window_end timestamp, event_count bigint"
    return KeyedTable(spark, path, schema, [key, "window_start"])


def start_hopping_counts(
    records: DataFrame,
    table: KeyedTable,
    run_config: Run,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> StreamingQuery:
    """Count by ``label`` in hopping windows. Windows never close, so state grows by three rows per slide."""
    counts = hopping_counts(
        classify_bot(records), window_duration, slide_duration, ["label"]
    )
    return start_foreach_batch(counts, table.upsert, run_config, output_mode="update")


def start_grace_counts(
    records: DataFrame,
    table: KeyedTable,
    run_config: Run,
    window_duration: str = "1 minute",
    grace_period: str = "2 minutes",
) -> StreamingQuery:
    """Count by ``website`` in tumbling windows, evicting each after its grace period to keep state bounded.

    Records within the grace period are always counted. Later ones count only if their window is not yet evicted.
    """
    counts = tumbling_counts(
        key_by_website(records).withWatermark("record_ts", grace_period),
        window_duration,
        ["website"],
    )
    return start_foreach_batch(counts, table.upsert, run_config, output_mode="update")

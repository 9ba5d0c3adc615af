"""Batch and streaming counts per key and time window. Duplicate and late rows are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.operators.fields import classify_bot, key_by_website


def hopping_counts(
    df: DataFrame,
    size: str,
    hop: str,
    keys: Sequence[Column | str] = (),
    time: Column | str = "record_ts",
) -> DataFrame:
    """Count rows per key in epoch-aligned windows of ``size`` that start every ``hop``.

    Window starts are inclusive and ends are exclusive. Rows with a null timestamp are dropped.
    """
    counts = df.groupBy(F.window(time, size, hop), *keys).agg(
        F.count("*").alias("event_count")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "*",
    ).drop("window")


def tumbling_counts(
    df: DataFrame,
    size: str,
    keys: Sequence[Column | str] = (),
    time: Column | str = "record_ts",
) -> DataFrame:
    """Count rows per key in non-overlapping windows. See :func:`hopping_counts`."""
    return hopping_counts(df, size, size, keys, time)


def bot_counts(records: DataFrame) -> DataFrame:
    """Return the all-time ``event_count`` per ``label``."""
    return classify_bot(records).groupBy("label").agg(F.count("*").alias("event_count"))


def website_counts(records: DataFrame, size: str = "1 minute") -> DataFrame:
    """Return the ``event_count`` per ``website`` and tumbling window."""
    counts = tumbling_counts(key_by_website(records), size, ["website"])
    return counts.select("website", "window_start", "event_count")


def event_timeseries(records: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Return the ``event_count`` per tumbling window, without reading payloads."""
    return tumbling_counts(records, size)

"""Gap-based sessionization: group each key's records into spans, splitting where inactivity exceeds the gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestats.functions.windows import plus_seconds, window_start


def build_partial_spans(
    df: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Compute ``span_start``, ``span_end`` and the aggregates per key and tumbling window of ``gap_seconds``.

    Rows in the same window cannot be more than the gap apart, so they always belong to one span.
    """
    grouped = df.groupBy(key, window_start("record_ts", gap_seconds).alias("_window"))
    bounds = [
        F.min("record_ts").alias("span_start"),
        F.max("record_ts").alias("span_end"),
    ]
    return grouped.agg(*bounds, *aggregates).drop("_window")


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing ``sum_columns``.

    Even a hot key has at most one partial and one merged span per gap interval, or about 100 rows
    a day for a 30-minute gap. A window partitioned only by key is therefore safe from skew.
    """
    key_window = Window.partitionBy(key).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("span_start") > plus_seconds(max_previous_end, gap_seconds)
    return (
        spans.withColumn("_follows_pause", starts_new_span)
        .withColumn("_span_no", F.count_if("_follows_pause").over(key_window))
        .groupBy(key, "_span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("_span_no")
    )

"""Detect records that arrive after their window has closed.

Stream time is the maximum ``record_ts`` among the records that arrived earlier, in any partition. A
window with no grace period closes when stream time reaches its end. Unlike a Spark watermark, which
advances only between micro-batches, this is evaluated per record and does not depend on batching.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.windows import (
    DAY,
    MINUTE,
    plus_seconds,
    window_end,
    window_start,
)
from changestats.operators.fields import key_by_website
from changestats.operators.ordered import (
    RangePartitionedWindow,
    running_max,
    running_min,
)
from changestats.operators.records import ARRIVAL_ORDER, POSITION_COLUMNS
from changestats.storage import prepare_lookup


def window_closings(
    records: DataFrame, window_sizes: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the arrival that closed each window, as ``closed_by`` per ``window_seconds`` and ``window_start``.

    A window is closed by the first arrival in any later window, so checking lateness needs only one row per
    window and does not shuffle the records. The result is marked for broadcast if it is small enough.
    """
    series_keys = [*group_cols, "window_seconds"]
    arrivals = records.select(
        *group_cols, "record_ts", F.struct(*ARRIVAL_ORDER).alias("first_arrival")
    )
    first_arrival = F.min("first_arrival").alias("first_arrival")
    if len(window_sizes) > 1:
        base_window_start = window_start("record_ts", math.gcd(*window_sizes)).alias(
            "record_ts"
        )
        arrivals = arrivals.groupBy(*group_cols, base_window_start).agg(first_arrival)
    windows = (
        arrivals.select("*", _explode_windows("record_ts", window_sizes))
        .groupBy(*series_keys, "window_start")
        .agg(first_arrival)
    )
    closed_by = running_min(F.col("first_arrival"), inclusive=False, backward=True)
    by_day = RangePartitionedWindow.in_blocks(
        windows, series_keys, ["window_start"], window_start("window_start", DAY)
    )
    return prepare_lookup(by_day.scan(closed_by=closed_by).rows().drop("first_arrival"))


def with_is_late(windowed: DataFrame, closings: DataFrame) -> DataFrame:
    """Add ``is_late`` to records with ``window_seconds`` and ``window_start``. It is false for rows with no window."""
    joined = windowed.join(closings, closings.drop("closed_by").columns, "left")
    is_late = F.col("closed_by").isNotNull() & (
        F.struct(*ARRIVAL_ORDER) > F.col("closed_by")
    )
    return joined.withColumn("is_late", is_late).drop("closed_by")


def mark_late(
    records: DataFrame, window_seconds: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``window_start`` and ``is_late`` for the given window size.

    Stream time is tracked separately per value of ``group_cols``, e.g. per partition. These must not be null.
    """
    windowed = records.select("*", _explode_windows("record_ts", [window_seconds]))
    return with_is_late(
        windowed, window_closings(records, [window_seconds], group_cols)
    ).drop("window_seconds")


def drop_late(
    records: DataFrame, window_seconds: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows that are late for the given window size; see :func:`mark_late`."""
    return (
        mark_late(records, window_seconds, group_cols)
        .where(~F.col("is_late"))
        .select(*records.columns)
    )


def website_counts_by_lateness(records: DataFrame) -> DataFrame:
    """Count on-time (``live_count``) and late (``late_count``) rows per website and minute."""
    return (
        key_by_website(mark_late(records, MINUTE))
        .groupBy("website", "window_start")
        .agg(
            F.count_if(~F.col("is_late")).alias("live_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )


def find_late_with_stream_time(records: DataFrame, window_seconds: int) -> DataFrame:
    """Return the arrival columns, ``record_ts``, ``stream_time`` and ``copies`` of each late record.

    Only one-second arrival buckets that may contain a late row are sorted. Rows known to be on time are reduced
    to the first arrival per ``record_ts`` before the shuffle, since the others cannot advance stream time.
    """
    arrival_second = window_start("arrived_at", 1).alias("second")
    arrivals = records.select(
        arrival_second, F.struct(*ARRIVAL_ORDER).alias("arrival"), "record_ts"
    )
    end_ts = window_end("record_ts", window_seconds)
    candidates = (
        arrivals.join(
            prepare_lookup(_find_candidate_late_seconds(arrivals, window_seconds)),
            "second",
        )
        .groupBy(
            "record_ts",
            "before",
            F.when(end_ts <= F.col("after"), F.col("arrival")).alias("doubtful"),
        )
        .agg(F.min("arrival").alias("arrival"), F.count("*").alias("copies"))
        .drop("doubtful")
    )
    return (
        RangePartitionedWindow.evenly(candidates, [], ["arrival"])
        .scan(so_far=running_max(F.col("record_ts")))
        .rows()
        .withColumn("stream_time", F.greatest("before", "so_far"))
        .where(_has_closed(end_ts))
        .select("arrival.*", "record_ts", "stream_time", "copies")
    )


def find_late_records(records: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Return the late records for the given window size, flagging those also late for one-minute windows."""
    late_records = find_late_with_stream_time(records, window_seconds)
    late_for_minute = _has_closed(window_end("record_ts", MINUTE)).alias(
        "late_for_minute"
    )
    return late_records.select(
        *POSITION_COLUMNS, "record_ts", "stream_time", late_for_minute
    )


def grace_period_tradeoff(
    records: DataFrame,
    window_sizes: Sequence[int] = (10, 60),
    grace_periods: Sequence[int] = (0, 1, 10, 60, 600, 3600),
) -> DataFrame:
    """Count dropped rows and affected windows for each window size and grace period, both in seconds."""
    end_ts = plus_seconds("window_start", F.col("window_seconds"))
    dropped_copies = (
        F.when(_has_closed(plus_seconds(end_ts, grace)), F.col("copies"))
        for grace in grace_periods
    )
    dropped_by_grace = F.array(*map(F.sum, dropped_copies))
    windows = (
        find_late_with_stream_time(records, math.gcd(*window_sizes))
        .select("stream_time", "copies", _explode_windows("record_ts", window_sizes))
        .groupBy("window_seconds", "window_start")
        .agg(dropped_by_grace.alias("dropped"))
    )

    def build_drop_metrics(window_seconds: int, grace_index: int) -> Column:
        dropped = F.when(
            F.col("window_seconds") == window_seconds, F.col("dropped")[grace_index]
        )
        return F.struct(
            F.lit(window_seconds).alias("window_seconds"),
            F.lit(grace_periods[grace_index]).alias("grace_seconds"),
            F.zeroifnull(F.sum(dropped)).alias("dropped_rows"),
            F.count_if(dropped > 0).alias("affected_windows"),
        )

    # A global aggregate returns one row even for an empty log, so every combination is reported.
    drop_metrics = [
        build_drop_metrics(size, index)
        for size in window_sizes
        for index in range(len(grace_periods))
    ]
    kept_rows = records.select(F.count("*")).scalar() - F.col("dropped_rows")
    return (
        windows.agg(F.array(*drop_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .select(
            "window_seconds",
            "grace_seconds",
            "dropped_rows",
            kept_rows.alias("kept_rows"),
            "affected_windows",
        )
    )


def _find_candidate_late_seconds(arrivals: DataFrame, window_seconds: int) -> DataFrame:
    """Return each arrival ``second`` that may contain a late row, with the stream time ``before`` and ``after`` it."""
    ts_ranges = arrivals.groupBy("second").agg(
        F.min("record_ts").alias("least"), F.max("record_ts").alias("greatest")
    )
    return (
        RangePartitionedWindow.in_blocks(
            ts_ranges, [], ["second"], window_start("second", DAY)
        )
        .scan(before=running_max(F.col("greatest"), inclusive=False))
        .rows()
        .withColumn("after", F.greatest("before", "greatest"))
        .where(window_end("least", window_seconds) <= F.col("after"))
        .select("second", "before", "after")
    )


def _has_closed(closing_time: Column) -> Column:
    return closing_time <= F.col("stream_time")


def _explode_windows(time_col: str, window_sizes: Sequence[int]) -> Column:
    windows = (
        F.struct(
            F.lit(size).alias("window_seconds"),
            window_start(time_col, size).alias("window_start"),
        )
        for size in window_sizes
    )
    return F.inline(F.array(*windows))

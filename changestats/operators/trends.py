"""Time series reports built on windowed counts. Duplicate and late rows are included.

Each report first aggregates the records into counts per window, so later stages scale with the
time range and the number of websites rather than the size of the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestats.functions.changes import (
    BOT,
    NON_BOT,
    PARSE_ERROR,
    bot_label,
    change_time,
    website,
)
from changestats.functions.json_fields import with_payload_fields
from changestats.functions.windows import (
    DAY,
    HOUR,
    MINUTE,
    plus_seconds,
    window_end,
    window_start,
)
from changestats.operators.counts import event_timeseries, website_counts
from changestats.operators.fields import classify_bot
from changestats.operators.ordered import (
    RangePartitionedWindow,
    previous_non_null,
    running_sum,
)
from changestats.operators.ranking import top_per_group
from changestats.storage import checkpoint_dataframe


def with_moving_counts(
    counts: DataFrame, keys: Sequence[str], **frames: tuple[int, int]
) -> DataFrame:
    """Add a rolling sum of ``event_count`` per frame, given as inclusive offsets in seconds from ``window_start``.

    The series is partitioned by day, and each row is replicated to every day whose frames can include it.
    """
    lookback = max(0, *(-start for start, _ in frames.values()))
    lookahead = max(0, *(end for _, end in frames.values()))
    epoch_seconds = F.unix_seconds("window_start")
    days = F.sequence(
        F.floor((epoch_seconds - lookahead) / DAY),
        F.floor((epoch_seconds + lookback) / DAY),
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(epoch_seconds)
    sums = {
        name: F.zeroifnull(F.sum("event_count").over(day_window.rangeBetween(*frame)))
        for name, frame in frames.items()
    }
    replicated = counts.withColumn("_day", F.explode(days))
    return (
        replicated.withColumns(sums)
        .where(F.col("_day") == F.floor(epoch_seconds / DAY))
        .drop("_day")
    )


def count_changelog(records: DataFrame, seconds: int = 30) -> DataFrame:
    """Return the running count per bot label after each arrival-time interval in which it changed."""
    deltas = (
        classify_bot(records)
        .groupBy("label", window_end("arrived_at", seconds).alias("interval_end"))
        .agg(F.count("*").alias("added"))
    )
    window = RangePartitionedWindow.in_blocks(
        deltas, ["label"], ["interval_end"], window_start("interval_end", DAY)
    )
    totals = window.scan(running_count=running_sum(F.col("added"))).rows()
    return totals.select("label", "interval_end", "added", "running_count")


def top_websites(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top websites by event count, with their share of that hour's parseable changes."""
    hourly = (
        website_counts(records, "1 hour")
        .where(F.col("website") != PARSE_ERROR)
        .withColumnRenamed("window_start", "hour_start")
    )
    totals = hourly.groupBy("hour_start").agg(F.sum("event_count").alias("hour_total"))
    top_sites = top_per_group(
        hourly,
        ["hour_start"],
        [F.desc("event_count"), F.asc("website")],
        limit,
        "site_rank",
    )
    share = F.col("event_count") / F.col("hour_total")
    return top_sites.join(totals, "hour_start").select(
        "hour_start", "site_rank", "website", "event_count", share.alias("share")
    )


def bot_share_by_website(records: DataFrame) -> DataFrame:
    """Count bot, non-bot and unparseable changes per website and hour, and compute the bot share."""
    label = F.col("label")
    return (
        with_payload_fields(records, label=bot_label, website=website)
        .groupBy("website", window_start("record_ts", HOUR).alias("hour_start"))
        .agg(
            F.count_if(label == BOT).alias("bot_count"),
            F.count_if(label == NON_BOT).alias("non_bot_count"),
            F.count_if(label == PARSE_ERROR).alias("error_count"),
        )
        .withColumn(
            "bot_share",
            F.try_divide("bot_count", F.col("bot_count") + F.col("non_bot_count")),
        )
    )


def counts_rollup(records: DataFrame) -> DataFrame:
    """Roll up website counts by hour and day, with the peak minute. Rows with a null website cover all websites."""
    minute_counts = (
        website_counts(records)
        .groupingSets(
            [["window_start", "website"], ["window_start"]], "window_start", "website"
        )
        .agg(F.sum("event_count").alias("minute_count"))
    )
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            window_start("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in (("hour", HOUR), ("day", DAY))
    )
    peak_sort_key = F.struct(-F.col("minute_count"), "window_start")
    return (
        minute_counts.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "website")
        .agg(
            F.sum("minute_count").alias("event_count"),
            F.min_by("window_start", peak_sort_key).alias("peak_minute"),
            F.max("minute_count").alias("peak_count"),
        )
    )


def event_rate_smoothed(
    records: DataFrame, step: int = 10, span: int = 5 * MINUTE
) -> DataFrame:
    """Return zero-filled ``step``-second counts for each non-empty hour, with the trailing ``span``-second rate."""
    counts = event_timeseries(records, f"{step} seconds")
    hourly = counts.groupBy(window_start("window_start", HOUR).alias("hour_start")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("window_start", "event_count"))
        ).alias("counts")
    )

    def build_window(offset):
        start = plus_seconds("hour_start", offset)
        return F.struct(
            start.alias("window_start"),
            F.zeroifnull(F.col("counts")[start]).alias("event_count"),
        )

    zero_filled = hourly.select(
        F.inline(
            F.transform(
                F.sequence(F.lit(0), F.lit(HOUR - 1), F.lit(step)), build_window
            )
        )
    )
    return with_moving_counts(zero_filled, [], recent=(step - span, 0)).select(
        "window_start", "event_count", (F.col("recent") / span).alias("rate_per_second")
    )


def feed_outages(
    records: DataFrame, step: int = 10, min_gap_seconds: int = MINUTE
) -> DataFrame:
    """Find runs of empty windows lasting at least ``min_gap_seconds``.

    Each outage includes the row counts for the ``min_gap_seconds`` before and after it.
    """
    max_offset = min_gap_seconds - step
    counts = with_moving_counts(
        event_timeseries(records, f"{step} seconds"),
        [],
        rows_before=(-max_offset, 0),
        rows_after=(0, max_offset),
    )
    return (
        RangePartitionedWindow.in_blocks(
            checkpoint_dataframe(counts),
            [],
            ["window_start"],
            window_start("window_start", DAY),
        )
        .scan(last_busy=previous_non_null(F.struct("window_end", "rows_before")))
        .rows()
        .select(
            F.col("last_busy.window_end").alias("outage_start"),
            F.col("window_start").alias("outage_end"),
            (
                F.unix_seconds("window_start") - F.unix_seconds("last_busy.window_end")
            ).alias("silent_seconds"),
            "last_busy.rows_before",
            "rows_after",
        )
        .where(F.col("silent_seconds") >= min_gap_seconds)
    )


def website_spikes(
    records: DataFrame, baseline_minutes: int = 30, factor: int = 4, min_count: int = 5
) -> DataFrame:
    """Find minutes where a website's count exceeds ``factor`` times its mean over the previous ``baseline_minutes``.

    The first ``baseline_minutes`` of the log have an incomplete baseline and are never reported.
    """
    first_minute = records.select(window_start(F.min("record_ts"), MINUTE)).scalar()
    count = F.col("event_count")
    baseline_total = F.col("earlier")
    return (
        with_moving_counts(
            website_counts(records),
            ["website"],
            earlier=(-baseline_minutes * MINUTE, -MINUTE),
        )
        .where(
            (count >= min_count) & (count * baseline_minutes > baseline_total * factor)
        )
        .where(
            F.col("window_start")
            >= plus_seconds(first_minute, baseline_minutes * MINUTE)
        )
        .select(
            "website",
            "window_start",
            "event_count",
            (baseline_total / baseline_minutes).alias("baseline"),
        )
    )


def event_time_counts(records: DataFrame) -> DataFrame:
    """Compare per-minute counts by record time (when a row was sent) and event time (when the change was made)."""
    record_minute = F.col("sent_minute")
    event_minute = F.col("made_minute")
    minute = F.col("window_start")
    pair_counts = (
        with_payload_fields(records, made_at=change_time)
        .groupBy(
            window_start("record_ts", MINUTE).alias("sent_minute"),
            window_start("made_at", MINUTE).alias("made_minute"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    conditions = {
        "by_record_time": record_minute == minute,
        "by_event_time": event_minute == minute,
        "in_both": record_minute == event_minute,
        "untimed": event_minute.isNull(),
    }
    return (
        pair_counts.withColumn(
            "window_start",
            F.explode(
                F.array_distinct(F.array_compact(F.array(record_minute, event_minute)))
            ),
        )
        .groupBy("window_start")
        .agg(
            *(
                F.sum(F.when(condition, F.col("row_count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

"""Definitions and message formats of the three published statistics.

All three share the counts schema (``stat``, ``stat_key``, ``window_start`` and ``event_count``), so any
subset can be computed with one scan, one parse and one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.changes import bot_label, website
from changestats.functions.json_fields import FieldExtractor, with_payload_fields
from changestats.functions.windows import (
    MINUTE,
    decode_windowed_key,
    window_bounds,
    window_start,
    encode_windowed_key,
)

GROUP_COLUMNS = ["stat", "stat_key", "window_start"]
COUNTS_SCHEMA = (
    "stat string, stat_key string, window_start timestamp, event_count bigint"
)
MESSAGE_SCHEMA = "record_key binary, payload string, record_ts timestamp"

# The message key that consumers expect for a statistic with no grouping key.
CONSTANT_KEY = "key-to-group"
TIMESERIES_SECONDS = 10


@dataclass(frozen=True)
class Statistic:
    """A count per ``key`` and window. With no key it counts all records; with no window it covers all time.

    ``message`` builds the JSON payload from the counts schema, and ``count_field`` names the payload's count field.
    """

    name: str
    key: FieldExtractor | None
    window_seconds: int | None
    message: Callable[[], Column]
    count_field: Callable[[], Column]


def bot_counts_json() -> Column:
    """Serialize a bot count as JSON, e.g. ``{"bot":3}``."""
    return F.to_json(F.create_map("stat_key", "event_count"))


def website_counts_json() -> Column:
    """Serialize a website count, e.g. ``{"website":"a.example","count":2}``. The window is only in the message key."""
    return F.to_json(
        F.struct(
            F.col("stat_key").alias("website"), F.col("event_count").alias("count")
        )
    )


def event_timeseries_json() -> Column:
    """Serialize a time series window as JSON.

    Example: ``{"start_time":"2024-01-01T00:00:00Z","end_time":...,"window_size":10000,"event_count":2}``
    """
    return F.to_json(
        F.struct(
            *window_bounds(F.col("window_start"), TIMESERIES_SECONDS), "event_count"
        )
    )


BOTS = Statistic("bots", bot_label, None, bot_counts_json, lambda: F.col("stat_key"))
WEBSITES = Statistic(
    "website", website, MINUTE, website_counts_json, lambda: F.lit("count")
)
TIMESERIES = Statistic(
    "timeseries",
    None,
    TIMESERIES_SECONDS,
    event_timeseries_json,
    lambda: F.lit("event_count"),
)
ALL_STATISTICS = (BOTS, WEBSITES, TIMESERIES)


def with_stat_keys(records: DataFrame, statistics: Sequence[Statistic]) -> DataFrame:
    """Add a key column named after each statistic. Payloads are parsed only if a key requires it."""
    payload_keys = {
        statistic.name: statistic.key for statistic in statistics if statistic.key
    }
    constant_keys = {
        statistic.name: F.lit(CONSTANT_KEY)
        for statistic in statistics
        if not statistic.key
    }
    return (
        with_payload_fields(records, **payload_keys) if payload_keys else records
    ).withColumns(constant_keys)


def explode_statistics(
    keyed_records: DataFrame, statistics: Sequence[Statistic]
) -> DataFrame:
    """Explode each :func:`with_stat_keys` row into one per statistic, with its group columns and ``window_seconds``."""

    def build_group_struct(statistic: Statistic) -> Column:
        seconds = statistic.window_seconds
        start = (
            window_start("record_ts", seconds)
            if seconds
            else F.lit(None).cast("timestamp")
        )
        return F.struct(
            F.lit(statistic.name).alias("stat"),
            F.col(statistic.name).alias("stat_key"),
            start.alias("window_start"),
            F.lit(seconds).cast("int").alias("window_seconds"),
        )

    return keyed_records.select(
        "*", F.inline(F.array(*map(build_group_struct, statistics)))
    )


def count_statistics(
    records: DataFrame, statistics: Sequence[Statistic] = ALL_STATISTICS
) -> DataFrame:
    """Compute the statistics over all rows, including late ones. ``records`` may be a streaming DataFrame."""
    grouped = explode_statistics(
        with_stat_keys(records, statistics), statistics
    ).groupBy(*GROUP_COLUMNS)
    return grouped.agg(F.count("*").alias("event_count"))


def to_messages(
    counts: DataFrame, statistic: Statistic, sent_at: Column | None = None
) -> DataFrame:
    """Encode each count of ``statistic`` as a keyed JSON message, timestamped with ``sent_at`` or the current time."""
    key = F.col("stat_key")
    encoded_key = (
        encode_windowed_key(key, F.col("window_start"))
        if statistic.window_seconds
        else key.cast("binary")
    )
    return counts.where(F.col("stat") == statistic.name).select(
        encoded_key.alias("record_key"),
        statistic.message().alias("payload"),
        (F.current_timestamp() if sent_at is None else sent_at).alias("record_ts"),
    )


def from_messages(messages: DataFrame, statistic: Statistic) -> DataFrame:
    """Add the counts schema columns by decoding the ``record_key`` and ``payload`` from :func:`to_messages`."""
    if statistic.window_seconds:
        key, start = decode_windowed_key(F.col("record_key"))
    else:
        key = F.col("record_key").cast("string")
        start = F.lit(None).cast("timestamp")
    decoded = messages.withColumns(
        {"stat": F.lit(statistic.name), "stat_key": key, "window_start": start}
    )
    fields = F.from_json("payload", "map<string,string>")
    return decoded.withColumn(
        "event_count", fields[statistic.count_field()].cast("bigint")
    )


def get_latest_updates(
    messages: DataFrame, statistic: Statistic, order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest decoded message for each key, with the key's number of ``updates``."""
    # Counts only increase, so the highest count breaks ties between messages sent together.
    sort_key = F.struct(*order_columns, "event_count")
    by_key = from_messages(messages, statistic).groupBy("record_key")
    latest = by_key.agg(
        F.max_by("payload", sort_key).alias("payload"), F.count("*").alias("updates")
    )
    return from_messages(latest, statistic)

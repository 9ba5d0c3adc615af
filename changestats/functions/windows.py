"""Epoch-aligned, half-open time windows and their binary message keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_WINDOW_START_BYTES = 8


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def window_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the tumbling window that contains ``timestamp``."""
    return plus_seconds(window_start(timestamp, seconds), seconds)


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def window_bounds(start: Column, seconds: int) -> list[Column]:
    """Return ``start_time`` and ``end_time`` as ISO-8601 UTC strings, and ``window_size`` in milliseconds."""
    iso_8601 = "yyyy-MM-dd'T'HH:mm:ssXXX"
    return [
        F.date_format(start, iso_8601).alias("start_time"),
        F.date_format(plus_seconds(start, seconds), iso_8601).alias("end_time"),
        F.lit(seconds * 1000).cast("bigint").alias("window_size"),
    ]


def encode_windowed_key(key: Column, start: Column) -> Column:
    """Encode the key as UTF-8 bytes followed by the window start as 8-byte big-endian epoch milliseconds."""
    start_bytes = F.unhex(
        F.lpad(F.hex(F.unix_millis(start)), 2 * _WINDOW_START_BYTES, "0")
    )
    return F.concat(key.cast("binary"), start_bytes)


def decode_windowed_key(encoded: Column) -> tuple[Column, Column]:
    """Decode the output of :func:`encode_windowed_key` into the key string and window start."""
    key = F.substring(encoded, 1, F.length(encoded) - _WINDOW_START_BYTES).cast(
        "string"
    )
    start_bytes = F.substring(encoded, -_WINDOW_START_BYTES, _WINDOW_START_BYTES)
    signed_decimal = F.conv(F.hex(start_bytes), 16, -10)
    return key, F.timestamp_millis(signed_decimal.cast("bigint"))

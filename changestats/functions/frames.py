"""Column expressions for parsing server-sent events (SSE).

Lines end with CRLF, LF or CR, and an empty line terminates a frame. A complete frame with ``data`` lines
is a message. Comments and other fields carry no data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?dm) makes ^, $ and . treat only LF as a line terminator.
_EMPTY_LINE = r"(?dm)^\n"
_DATA_LINE = r"(?dm)^data(?:: ?(.*))?$"
_ID_LINE = r"(?dm)^id: ?(.*)$"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_frames(raw_text: Column) -> Column:
    """Split a capture into frames on empty lines. The last element is the unterminated remainder, usually empty."""
    text = F.coalesce(raw_text, F.lit(""))
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, _EMPTY_LINE)


def extract_message_payloads(frames: Column) -> Column:
    """Extract message payloads from the output of :func:`split_frames`, preserving order."""
    data_lines = _extract_from_complete_frames(frames, _DATA_LINE)
    messages = F.filter(data_lines, lambda lines: F.size(lines) > 0)
    return F.transform(messages, lambda lines: F.array_join(lines, "\n"))


def last_event_id(frames: Column) -> Column:
    """Return the ``Last-Event-ID`` a client sends on reconnect, or null if no complete frame has an id."""
    return F.try_element_at(
        F.flatten(_extract_from_complete_frames(frames, _ID_LINE)), F.lit(-1)
    )


def is_truncated(frames: Column) -> Column:
    """Return whether the capture ends in the middle of a frame."""
    return F.element_at(frames, -1) != ""


def _extract_from_complete_frames(frames: Column, line_pattern: str) -> Column:
    complete_frames = F.slice(frames, 1, F.size(frames) - 1)
    return F.transform(
        complete_frames,
        lambda frame: F.regexp_extract_all(frame, F.lit(line_pattern), 1),
    )

"""Rebuilding conversations from the event log of a chat service, and formatting them for training.

An event has ``conv_id``; ``turn`` and ``message_id``, which together identify and order a message; ``seq``,
which orders the events of a message; and ``kind``, ``role`` and ``text``. The kinds are:

``message``, ``edit``
    Sets the message text.
``delta``
    Appends streamed text to the message.
``regenerate``
    Resets the message to this text, or to empty if there is none.
``delete``
    Deletes the message. A later event other than a delta can recreate it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestats.llm.batches import BLOCK_BYTES, ddl_to_arrow_schema
from changestats.llm.chat_template import Message, parse, render, unescape

EVENT_KINDS = ("message", "edit", "delta", "regenerate", "delete")
TURNS_PER_PART = 256

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert a table of final messages (``conv_id``, ``turn``, ``role`` and ``text``) to an event log.

    Every row becomes a message, including duplicates. Ties on ``turn`` are broken by role and text, nulls last.
    """
    # Match the partitioning of format_conversations to avoid shuffling the texts again.
    partition_keys = ["conv_id", _part(TURNS_PER_PART)]
    window = Window.partitionBy(*partition_keys, "turn").orderBy(
        F.asc_nulls_last("role"), F.asc_nulls_last("text")
    )
    event_columns = {
        "message_id": F.row_number().over(window),
        "seq": F.lit(0),
        "kind": F.lit("message"),
    }
    return (
        messages.select("conv_id", "turn", "role", "text")
        .repartition(*partition_keys)
        .withColumns(event_columns)
    )


def format_conversations(
    events: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay each message's events to get its final text, and render the conversations with a loss mask.

    Returns ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text, and ``loss_spans``, the code point ranges
    covering the texts of ``trained_roles``. Each conversation is split into parts of ``turns_per_part`` turn
    numbers to distribute long conversations across tasks. Concatenating them in ``part`` order gives the full text.

    Null text is treated as empty, and a message's role is its last non-null role, or empty. A null turn, message
    id or sequence number sorts last, and rows with a null ``conv_id`` form one conversation. Events of a null or
    unknown kind are ignored. Redelivered events are deduplicated, and other ties on ``seq`` are broken by kind,
    role and text. Text is never truncated. Empty input produces no rows, and parts whose messages are all deleted
    are omitted. Other columns are not read.
    """
    schema = ddl_to_arrow_schema(_FORMATTED_SCHEMA)

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_parts() -> Iterator[tuple[tuple, int]]:
            for (conv_id, part), rows in groupby(
                _iter_rows(batches), itemgetter("conv_id", "part")
            ):
                replayed = (
                    _replay_events(events)
                    for _, events in groupby(rows, itemgetter("turn", "message_id"))
                )
                if messages := [message for message in replayed if message]:
                    formatted, spans = render(messages, trained_roles)
                    yield (conv_id, part, len(messages), formatted, spans), len(
                        formatted
                    )

        return _batch_rows(iter_parts(), schema)

    key_columns = [
        F.col(name).cast("bigint") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    return (
        events.where(F.col("kind").isin(*EVENT_KINDS))
        .select(*key_columns, "kind", "role", "text")
        .repartition("conv_id", _part(turns_per_part))
        .withColumn("part", _part(turns_per_part))
        .sortWithinPartitions(
            *map(
                F.asc_nulls_last,
                ("conv_id", "turn", "message_id", "seq", "kind", "role", "text"),
            )
        )
        .mapInArrow(format_parts, _FORMATTED_SCHEMA)
    )


def audit_formatted(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums of the training input, to compare with the source.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's role, line feed, text and
    line feed; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is order-dependent, so a conversation's parts stream sequentially through one task.
    """
    schema = ddl_to_arrow_schema(_AUDIT_SCHEMA)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _batch_rows(
            (
                ((conv_id, *_compute_digests(parts)), 256)
                for conv_id, parts in conversations
            ),
            schema,
        )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_parts.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _part(turns_per_part: int) -> Column:
    return F.call_function("div", "turn", F.lit(turns_per_part))


def _replay_events(events: Iterable[dict]) -> Message | None:
    """Apply a message's sorted events and return its final state, or ``None`` if it is deleted."""
    role, chunks = "", []
    for event, _ in groupby(events):
        role = role if event["role"] is None else event["role"]
        if event["kind"] == "delete":
            chunks = None
        elif event["kind"] != "delta":
            chunks = [event["text"] or ""]
        elif chunks is not None:
            chunks.append(event["text"] or "")
    return None if chunks is None else Message(role, "".join(chunks))


def _compute_digests(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_rows(
    sized_rows: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, size)`` pairs into record batches of bounded size."""
    rows, batch_size = [], 0
    for row, size in sized_rows:
        rows.append(dict(zip(schema.names, row)))
        batch_size += size
        if batch_size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)

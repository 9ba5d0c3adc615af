"""Field extractors for change events, used by the statistics and the index.

Pass them to ``with_payload_fields``, as in ``with_payload_fields(records, label=bot_label)``. For a feed with
different field names, bind the path first: ``functools.partial(bot_label, path="editor.is_bot")``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changestats.functions.json_fields import Payload

BOT = "bot"
NON_BOT = "non-bot"
PARSE_ERROR = "parse-error"

# A change timestamp is valid if it falls between the years 1970 and 2100.
VALID_EPOCH_SECONDS_RANGE = (0, 4_102_444_800)
# A page size outside this range is treated as corrupt and counts as 0.
VALID_PAGE_SIZE_RANGE = (0, 2**31 - 1)

_PADDED_TRUE = r"\A[\x00-\x20]*true[\x00-\x20]*\z"
_NON_ZERO_INTEGER = r"\A-?[1-9]\d*\z"


def bot_label(payload: Payload, path: str = "bot") -> Column:
    """Return ``bot`` for true, a non-zero integer or the string "true" (optionally padded), else ``non-bot``.

    Return ``parse-error`` if the payload is malformed or the field is missing.
    """
    text = payload.scalar_text(path)
    variant = payload.variant(path)
    return (
        F.when(text == "false", NON_BOT)
        .when(text.rlike(_PADDED_TRUE), BOT)
        .when(variant.isNull(), PARSE_ERROR)
        .when(
            text.rlike(_NON_ZERO_INTEGER) & (F.schema_of_variant(variant) != "STRING"),
            BOT,
        )
        .otherwise(NON_BOT)
    )


def website(payload: Payload, path: str = "server_name") -> Column:
    """Return the hostname as is, the string ``null`` for a JSON null, or an empty string for an object or array.

    Return ``parse-error`` if the payload is malformed or the field is missing.
    """
    variant = payload.variant(path)
    fallback = (
        F.when(variant.isNull(), PARSE_ERROR)
        .when(F.is_variant_null(variant), "null")
        .otherwise("")
    )
    return F.coalesce(payload.scalar_text(path), fallback)


def document_id(payload: Payload, path: str = "meta.id") -> Column:
    """Return the document id as text, or null unless it is a non-empty string, a number or a boolean."""
    return F.nullif(payload.scalar_text(path), F.lit(""))


def reject_reason(payload: Payload, path: str = "meta.id") -> Column:
    """Return the reason a payload has no valid :func:`document_id`, or null if it has one."""
    return (
        F.when(document_id(payload, path).isNotNull(), None)
        .when(payload.text.isNull() | (payload.text == ""), "no_payload")
        .when(~payload.is_object(), "not_object")
        .when(payload.variant(path).isNull(), "missing_id")
        .otherwise("unusable_id")
    )


def change_time(payload: Payload, path: str = "timestamp") -> Column:
    """Return the event time of the change, as opposed to the time its record was sent."""
    return F.timestamp_seconds(payload.integer(path, between=VALID_EPOCH_SECONDS_RANGE))


def size_change(payload: Payload, path: str = "length") -> Column:
    """Return the net change in page size, in bytes."""
    new_size, old_size = (
        payload.integer(f"{path}.{name}", between=VALID_PAGE_SIZE_RANGE)
        for name in ("new", "old")
    )
    return F.zeroifnull(new_size) - F.zeroifnull(old_size)

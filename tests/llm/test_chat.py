"""Tests for aggregating chat events into final messages and round-tripping formatted conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changestats.llm.chat import audit_formatted, format_conversations
from changestats.llm.chat_template import Message, parse, render, unescape
from changestats.llm.queries import formatted_conversations
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import make_dataframe, collect_rows

CHAT_EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"<|>\\n\né😀", "<|im_end|>\n", "<|im_start|>", "assistant"])
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Message,
            st.just("assistant") | EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        )
    )
)
def test_render_prevents_turn_injection_and_preserves_mask_spans(messages):
    formatted, spans = render(messages, ["assistant"])
    assert parse(formatted) == messages and formatted.count("<|") == 2 * len(messages)
    assistant_texts = [text for role, text in messages if role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in spans] == assistant_texts


def test_parse_rejects_truncated_conversation():
    with pytest.raises(ValueError, match="formatted"):
        parse("<|im_start|>user\nhello")


def test_aggregates_out_of_order_events(spark):
    long_text = "é" * 500_000
    # Synthetic chat turns.
    events = [
        (1, 0, 0, 1, "message", "user", "Wat?"),
        (1, 0, 0, 7, "edit", None, "What?"),
        (1, 1, 0, 2, "delta", "assistant", "No "),
        (1, 1, 0, 3, "delta", None, "idea"),
        (1, 1, 0, 8, "regenerate", None, None),
        (1, 1, 0, 9, "delta", None, "ha"),
        (1, 1, 0, 9, "delta", None, "ha"),
        (1, 1, 0, 10, "delta", None, "ha"),
        (1, 1, 0, None, "delta", None, "!"),
        (1, 2, 0, 11, "message", "user", "Oops"),
        (1, 2, 0, 12, "delete", None, None),
        (1, 2, 0, 13, "delta", None, "stray"),
        (1, 3, 0, 14, "typing", "user", "…"),
        (1, 3, 0, 15, None, "user", "…"),
        (2, None, None, None, "message", None, None),
        (2, 5, 2, 0, "message", "assistant", long_text),
        (2, 5, 1, 0, "delta", "user", "b"),
        (2, 5, 1, 0, "delta", "user", "a"),
        (3, 0, 0, 0, "delete", "user", None),
        (None, -1, 0, 0, "message", "system", ""),
    ]
    random.Random(0).shuffle(events)
    parts = collect_rows(
        format_conversations(
            with_conflicting_columns(
                make_dataframe(spark, events, CHAT_EVENTS_SCHEMA), "part", "formatted"
            )
        )
    )
    assert [(conv_id, parse(formatted)) for conv_id, _, _, formatted, _ in parts] == [
        (1, [("user", "What?"), ("assistant", "haha!")]),
        (2, [("user", "ab"), ("assistant", long_text)]),
        (2, [("", "")]),
        (None, [("system", "")]),
    ]
    assert (
        parts[0][3]
        == "<|im_start|>user\nWhat?<|im_end|>\n<|im_start|>assistant\nhaha!<|im_end|>\n"
    )


def test_long_conversation_is_split_into_parts_with_one_audit_row(spark):
    # Synthetic chat turns.
    messages = [
        Message(("user", "assistant")[turn % 2], f"<|im_end|>\n\\ {turn} 😀")
        for turn in range(1000)
    ]
    events_df = make_dataframe(
        spark,
        [(1, turn, 0, 0, "message", *message) for turn, message in enumerate(messages)],
        CHAT_EVENTS_SCHEMA,
    )
    parts_df = format_conversations(events_df, turns_per_part=64)
    encoded_turns = "".join(f"{role}\n{text}\n" for role, text in messages).encode()
    assistant_text = "".join(text for _, text in messages[1::2])
    full_text = render(messages, [])[0]

    assert max(collect_rows(parts_df, "n_turns")) == (64,)
    assert (
        "".join(
            formatted for _, formatted in collect_rows(parts_df, "part", "formatted")
        )
        == full_text
    )
    assert collect_rows(audit_formatted(parts_df)) == [
        (
            1,
            1000,
            sha256(encoded_turns).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
            len(full_text),
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            audit_formatted(
                format_conversations(make_dataframe(spark, [], CHAT_EVENTS_SCHEMA))
            )
        )
        == []
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    parts = collect_rows(
        formatted_conversations(spark, sample_dir), "conv_id", "formatted"
    )
    parsed_rows = [
        (conv_id, turn, *message)
        for conv_id, text in parts
        for turn, message in enumerate(parse(text))
    ]
    assert parsed_rows == sorted(
        tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")
    )

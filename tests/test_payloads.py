"""Test field extraction from JSON payloads. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from functools import partial
from unittest import mock

from changestats.functions.changes import (
    bot_label,
    change_time,
    document_id,
    reject_reason,
    website,
)
from changestats.functions.json_fields import (
    Payload,
    boolean_at,
    integer_at,
    string_at,
    with_payload_fields,
)
from changestats.operators.history import document_field_changes
from changestats.operators.payload_schema import payload_field_profile
from changestats.operators.search import build_term_index
from tests.support import timestamp_at, make_dataframe, record, collect_rows

UNREADABLE_RESULT = ("parse-error", "parse-error", None, "not_object")
MISSING_FIELDS_RESULT = ("parse-error", "parse-error", None, "missing_id")
HUGE_INTEGER = "1" + "0" * 45 + "7"

# Maps each payload to its expected (label, website, document id, reject reason).
CASES = {
    '{"bot":true,"server_name":"a.example","meta":{"id":"x"}}': (
        "bot",
        "a.example",
        "x",
        None,
    ),
    '{"bot":false}': ("non-bot", "parse-error", None, "missing_id"),
    '{"bot":null,"server_name":null,"meta":{"id":null}}': (
        "non-bot",
        "null",
        None,
        "unusable_id",
    ),
    '{"bot":" true\\u0001\\n","server_name":7,"meta":{"id":7}}': (
        "bot",
        "7",
        "7",
        None,
    ),
    '{"bot":"true\\u00a0","server_name":" A ","meta":{"id":" "}}': (
        "non-bot",
        " A ",
        " ",
        None,
    ),
    '{"bot":"TRUE","server_name":true,"meta":"x"}': (
        "non-bot",
        "true",
        None,
        "missing_id",
    ),
    '{"bot":"1","server_name":"","meta":{"id":""}}': (
        "non-bot",
        "",
        None,
        "unusable_id",
    ),
    '{"bot":-1,"server_name":{},"meta":{"id":{}}}': ("bot", "", None, "unusable_id"),
    '{"bot":0,"server_name":["a"],"meta":{"id":["a"]}}': (
        "non-bot",
        "",
        None,
        "unusable_id",
    ),
    '{"bot":1.0,"server_name":1.0,"meta":{"id":1.0}}': ("non-bot", "1.0", "1.0", None),
    '{"bot":1e2,"meta":{"id":false}}': ("non-bot", "parse-error", "false", None),
    f'{{"bot":{HUGE_INTEGER},"server_name":{HUGE_INTEGER},"meta":{{"id":{HUGE_INTEGER}}}}}': (
        "bot",
        HUGE_INTEGER,
        HUGE_INTEGER,
        None,
    ),
    '{"bot":[true],"meta":[{"id":"x"}]}': (
        "non-bot",
        "parse-error",
        None,
        "missing_id",
    ),
    '{"bot":false,"bot":true,"meta":{"id":"a","id":"b"}}': (
        "bot",
        "parse-error",
        "b",
        None,
    ),
    '{"meta":{"id":"a"},"meta":{}}': MISSING_FIELDS_RESULT,
    '\n {"b\\u006ft":true,"server_name":"\\u00fc\\"\\ud83d\\ude00"}': (
        "bot",
        'ü"😀',
        None,
        "missing_id",
    ),
    '{"bot":true} and {"bot":false}': ("bot", "parse-error", None, "missing_id"),
    '{"Bot":true,"meta.id":"x","id":"x","in":{"bot":true,"server_name":"a"}}': MISSING_FIELDS_RESULT,
    '{"_misfit":"no","bot":true}': ("bot", "parse-error", None, "missing_id"),
    "{}": MISSING_FIELDS_RESULT,
    '[{"bot":true}]': UNREADABLE_RESULT,
    '{"bot":true,"server_name":"a","meta":{"id":"x"}': UNREADABLE_RESULT,
    '{"bot":true,}': UNREADABLE_RESULT,
    '{"bot":true,"other":NaN}': UNREADABLE_RESULT,
    '{"bot":true,"other":01}': UNREADABLE_RESULT,
    '{"bot":true,"other":"raw\nbreak"}': UNREADABLE_RESULT,
    '{"bot":true,"other":"\\x"}': UNREADABLE_RESULT,
    "{'bot':true}": UNREADABLE_RESULT,
    "null": UNREADABLE_RESULT,
    " ": UNREADABLE_RESULT,
    "": ("parse-error", "parse-error", None, "no_payload"),
    None: ("parse-error", "parse-error", None, "no_payload"),
}

VALUES = [
    *(
        "true",
        "false",
        "null",
        "0",
        "7",
        "-3",
        "1.0",
        "2e3",
        "1e999",
        "9223372036854775808",
        "[]",
        "[1]",
        "{}",
    ),
    *(
        '"true"',
        '" true"',
        '"false"',
        '"null"',
        '""',
        '"7"',
        '"1.5"',
        '"a"',
        '"{}"',
        '"[[x]]"',
        '"\\"Infinity\\""',
    ),
]


def random_payload(rng: random.Random) -> str:
    def generate_object(*names):
        return (
            "{"
            + ",".join(
                f'"{name}":{generate_value(name)}'
                for name in rng.choices(names, k=rng.randrange(6))
            )
            + "}"
        )

    def generate_value(name):
        return (
            generate_object("id", "i", "s")
            if name == "meta" and rng.random() < 0.8
            else rng.choice(VALUES)
        )

    text = generate_object("s", "b", "bot", "server_name", "meta", "other")
    position = rng.randrange(len(text) + 1)
    corrupted = (
        text[:position]
        + rng.choice(["", *"{}[],:\"'\\ x0\t"])
        + text[position + rng.randrange(2) :]
    )
    return rng.choice([text, text, corrupted])


def reference_extract_fields(payload: str) -> tuple:
    try:
        change = json.JSONDecoder().raw_decode(payload.lstrip())[0]
    except ValueError:
        change = None
    is_object = isinstance(change, dict)
    change = change if is_object else {}
    meta = change["meta"] if isinstance(change.get("meta"), dict) else {}

    def get_typed_value(expected_type, value):
        return (
            value
            if type(value) is expected_type
            and (expected_type is not int or value < 2**63)
            else None
        )

    def to_text(value):
        by_type = {str: value, float: mock.ANY, list: "", dict: ""}
        return by_type.get(type(value), json.dumps(value))

    bot = change.get("bot")
    is_bot = (
        bot.strip() == "true"
        if isinstance(bot, str)
        else isinstance(bot, int) and bot != 0
    )
    return (
        is_object,
        get_typed_value(str, change.get("s")),
        get_typed_value(bool, change.get("b")),
        get_typed_value(int, meta.get("i")),
        ("bot" if is_bot else "non-bot") if "bot" in change else "parse-error",
        to_text(change["server_name"]) if "server_name" in change else "parse-error",
        None if meta.get("id") is None else to_text(meta["id"]) or None,
    )


def make_change_log(spark, payloads):
    return make_dataframe(
        spark, [record(offset, payload) for offset, payload in enumerate(payloads)]
    )


def read_fields(spark, payloads, **fields) -> dict:
    rows = collect_rows(
        with_payload_fields(make_change_log(spark, payloads), **fields),
        "payload",
        *fields,
    )
    return {payload: tuple(values) for payload, *values in rows}


def test_extracts_label_website_id_and_reject_reason(spark):
    assert (
        read_fields(
            spark,
            CASES,
            label=bot_label,
            site=website,
            doc_id=document_id,
            reason=reject_reason,
        )
        == CASES
    )


def test_typed_accessors_do_not_coerce_values(spark):
    expected = {
        '{"v":"1"}': ("1", None, None),
        '{"v":true}': (None, True, None),
        '{"v":-9223372036854775808}': (None, None, -(2**63)),
        '{"v":9223372036854775808}': (None, None, None),
        '{"v":2.0}': (None, None, None),
        '{"v":2e0}': (None, None, None),
        '{"v":null}': (None, None, None),
        '{"v":["1"]}': (None, None, None),
    }
    fields = {
        "text": string_at("v"),
        "flag": boolean_at("v"),
        "number": integer_at("v"),
    }
    assert read_fields(spark, expected, **fields) == expected


def test_accessors_match_reference_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    payloads = {random_payload(rng) for _ in range(20_000)}
    fields = {
        "readable": Payload.is_object,
        "text": string_at("s"),
        "flag": boolean_at("b"),
        "number": integer_at("meta.i"),
        "label": bot_label,
        "site": website,
        "doc_id": document_id,
    }
    for payload, actual in read_fields(spark, payloads, **fields).items():
        assert actual == reference_extract_fields(payload), payload


def test_accessors_support_custom_json_paths(spark):
    payload = '{"editor":{"is_bot":1},"at":1704067260}'
    fields = {
        "label": partial(bot_label, path="editor.is_bot"),
        "made": partial(change_time, path="at"),
    }
    assert read_fields(spark, [payload], readable=Payload.is_object, **fields) == {
        payload: (True, "bot", timestamp_at(60))
    }


def test_field_changes_compare_parsed_values_not_raw_json(spark):
    old = '{"meta":{"id":"a"},"n":100,"deep":{"x":[1.50,0.0],"y":"A"},"order":[1,2],"flag":1,"text":"1","gone":null}'
    new = (
        ' {"deep":{"y":"\\u0041","x":[15e-1,-0]},"n":1e2,"order":[2,1],"flag":true,"text":1,'
        '"meta":{"id":"a"},"new":null} trailing'
    )
    assert collect_rows(
        document_field_changes(make_change_log(spark, [old, new])),
        "field_name",
        "change_kind",
    ) == [
        ("flag", "changed"),
        ("gone", "removed"),
        ("new", "added"),
        ("order", "changed"),
        ("text", "changed"),
    ]


def test_field_changes_handle_deep_nesting_huge_numbers_and_lone_surrogates(spark):
    nested_array = "[" * 900 + "]" * 900
    old = f'{{"meta":{{"id":"a"}},"deep":{nested_array},"big":{HUGE_INTEGER},"far":1}}'
    new = f'{{"meta":{{"id":"a"}},"deep":{nested_array},"big":{HUGE_INTEGER[:-1]}8,"far":1e{"9" * 30},"\\ud800":0}}'
    assert collect_rows(
        document_field_changes(make_change_log(spark, [old, new])), "field_name"
    ) == [("?",), ("big",), ("far",)]


def test_profile_handles_deep_nesting_and_counts_each_path_once_per_record(spark):
    payloads = [
        '{"n":' * 40 + "1" + "}" * 40,
        '{"a.b":1,"a":{"b":2.5},"7":[{"hidden":1}],"größe":null}',
    ]
    profile = collect_rows(
        payload_field_profile(make_change_log(spark, payloads)),
        "field_path",
        "json_type",
        "record_count",
    )
    nested = [
        (".".join("n" * depth), "object" if depth < 40 else "number", 1)
        for depth in range(1, 41)
    ]
    assert profile == [
        ("7", "array", 1),
        ("a", "object", 1),
        ("a.b", "number", 1),
        ("größe", "null", 1),
        *nested,
    ]


def test_term_index_tokenizes_full_text_before_lowercasing(spark):
    payload = '{"title":"İx ΟΔΟΣ e\\u0301 ٣","comment":"' + "word " * 20_000 + 'End"}'
    postings = build_term_index(
        make_dataframe(spark, [("d", payload)], "doc_id string, payload string")
    )
    assert collect_rows(postings, "term", "frequency", "first_position") == [
        ("e", 1, 2),
        ("end", 1, 20_000),
        ("İx".lower(), 1, 0),
        ("word", 20_000, 0),
        ("οδος", 1, 1),
        ("٣", 1, 3),
    ]

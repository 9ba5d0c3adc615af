"""Small synthetic input tables covering the edge cases that the schemas allow.

Timestamps cross midnight, tie, and fall exactly on window, gap and tolerance boundaries. Offsets can be
very large, negative, non-contiguous and inconsistent with arrival order. The data is skewed towards one id,
one editor, one website and one heavily duplicated record, and many payloads are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import timestamp_at

TOPICS = ["changes", "Changes", "007"]
FIRST_OFFSETS = [0, -70, 2**40 - 5]
HOSTS = (
    ["hot.example"] * 8
    + [f"site{n}.example" for n in range(12)]
    + ["HOT.example", " ü.example", "parse-error", ""]
)
EDITOR_NAMES = ["Hot"] * 6 + [
    "hot",
    "Ünï",
    "😀",
    "ｚ",
    "",
    *(f"editor {n}" for n in range(10)),
]
TITLES = ["Main", "main", "Ärger 1", "Page_2", "страница", "😀", "ｚ", ""]
WORDS = ["red", "RED", "green", "Grün", "blue-42", "青", "a_b", "x²", "?!"]
EDGE_CASE_VALUES = [
    None,
    True,
    False,
    0,
    7,
    -2,
    1.5,
    "true",
    " true\t",
    "TRUE",
    "7",
    "",
    [],
    [True],
    {},
    {"a": 1},
    2**70,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"ok"',
    '[{"bot":true}]',
    '{"bot":tr',
    "{'bot':true}",
    "<p>busy</p>",
    "{}",
]
AMBIGUOUS_FIELDS = {
    "origin": {"bot": True, "meta": {"id": "in"}},
    "origin.bot": False,
    "Bot": 1,
    "a`b: X<>, ": {"": [{}]},
}
EDGE_CASE_SSE_LINES = [
    ":ok",
    "event: ping",
    "id: 1",
    "id:  2",
    "id:",
    "id",
    "Data: x",
    "database: y",
    "data",
    "data:  z",
    " ",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    changes = _random_log(
        rng,
        700,
        lambda: {
            "record_key": rng.choice([None, "", "repair"]),
            "payload": _random_payload(rng),
        },
    )
    payloads = [row["payload"] for row in changes if row["payload"] is not None]
    return {
        "change_records": changes,
        "app_records": _random_log(rng, 300, lambda: _random_raw_content(rng)),
        "feed_captures": [
            _random_capture(rng, capture_id, payloads) for capture_id in range(40)
        ],
        "indexed_documents": _index(rng, payloads),
        "document_requests": _with_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(200)]
        ),
        "outbox_messages": _with_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(200)]
        ),
        "group_commits": [
            _random_commit(rng, commit_id, changes) for commit_id in range(150)
        ],
        "consumer_groups": [
            {
                "group_name": name,
                "topic": topic,
                "reset_policy": policy,
                "started_at": _random_timestamp(rng),
            }
            for name, topic, policy in [
                ("steady", "changes", "latest"),
                ("a/b=ü 1", "007", "earliest"),
                ("01", "changes", "earliest"),
                ("shouting", "Changes", "EARLIEST"),
                ("", "changes", None),
                ("idle", "retired", "earliest"),
            ]
        ],
        "saved_searches": [
            {"search_id": search_id, "search_text": text}
            for search_id, text in enumerate(
                [
                    None,
                    "",
                    " ?! ",
                    "red",
                    "red",
                    "Red, red GRÜN",
                    "42 青 main",
                    "unknown",
                ]
            )
        ],
        "events": [
            {
                "event_id": n // 2,
                "ts": _random_timestamp(rng) if n % 3 else None,
                "event_type": rng.choice([None, "a", "A"]),
            }
            for n in range(100)
        ],
    }


def _random_timestamp(rng: random.Random):
    boundary = rng.choice(
        [0, 0, 0, 900, 1800, -1800, 3600, -3 * 3600, 3 * 3600, 26 * 3600]
    )
    return timestamp_at(
        boundary
        + rng.choice(
            [
                0,
                0,
                -1e-6,
                1e-6,
                10,
                -10,
                60,
                70,
                rng.randrange(-300, 300),
                rng.uniform(0, 59),
            ]
        )
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(all_rows)
    return all_rows


def _random_log(rng: random.Random, num_records: int, make_content) -> list[dict]:
    next_offsets = {
        (topic, partition): first_offset
        for topic in TOPICS
        for partition, first_offset in enumerate(FIRST_OFFSETS)
    }
    rows = []
    for arrived_at in sorted(_random_timestamp(rng) for _ in range(num_records)):
        topic, partition = rng.choice([("changes", 0), rng.choice(list(next_offsets))])
        offset = next_offsets[topic, partition]
        next_offsets[topic, partition] += rng.choice([1] * 40 + [2, 3, 64, 65, 10**6])
        if rng.random() < 0.05:
            arrived_at = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice(
                [0] * 8 + [1e-6, 0.0015, 1, 10, 60, 900, 4000, -0.0015, -40]
            )
        )
        position = {"topic": topic, "partition_id": partition, "record_offset": offset}
        rows.append(
            {
                **position,
                "record_ts": arrived_at - delay,
                "arrived_at": arrived_at,
                **make_content(),
            }
        )
    return _with_duplicates(rng, rows)


def _random_doc_id(rng: random.Random) -> str:
    return rng.choice(
        [
            "hot",
            rng.choice(["HOT", " hot", "7", "true", 'q"\\\n']),
            *[f"id-{rng.randrange(250)}"] * 3,
        ]
    )


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.07:
        return rng.choice(MALFORMED_PAYLOADS)
    revision = rng.randrange(80)
    fields = {
        "meta": {
            "id": (
                _random_doc_id(rng)
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_VALUES)
            )
        },
        "server_name": rng.choice(HOSTS),
        "bot": rng.random() < 0.3,
        "type": rng.choice(["edit", "edit", "new", "log", "categorize"]),
        "title": rng.choice(TITLES),
        "user": rng.choice(EDITOR_NAMES),
        "namespace": rng.randrange(3),
        "comment": " ".join(rng.choices(WORDS, k=rng.randrange(6))),
        "timestamp": rng.choice(
            [int(_random_timestamp(rng).timestamp())] * 9
            + [-1, 0, 4_102_444_800, 4_102_444_801]
        ),
        "length": {
            "old": rng.choice([0, 10, -5, "3", 2.0]),
            "new": rng.choice([7, 2**31 - 1, 2**31]),
        },
        "revision": {
            "old": revision - rng.choice([1] * 6 + [2, 0, -1]),
            "new": revision,
        },
        "log_type": rng.choice(["move", "protect"]),
        "log_params": rng.choice([[], *[{"target": rng.choice(TITLES)}] * 4]),
    }
    for name in rng.sample(list(fields), k=rng.choice([0, 0, 1, 2])):
        if rng.random() < 0.3:
            del fields[name]
        else:
            fields[name] = rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.1:
        fields |= AMBIGUOUS_FIELDS
    shuffled = dict(rng.sample(list(fields.items()), k=len(fields)))
    text = json.dumps(
        shuffled, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    return rng.choice(
        [text] * 6
        + [
            f"{text} x",
            f" \t{text}",
            '{"bot":"first","meta":{"id":"first"},' + text[1:],
        ]
    )


def _random_raw_content(rng: random.Random) -> dict:
    keys = [
        None,
        b"",
        b"hot",
        b"hot",
        b"hot",
        b"\xff",
        b"\xfe",
        b"\x00",
        b"key-%d" % rng.randrange(30),
    ]
    values = [None, b"", b" a\x00", "grün".encode(), b"cut \xe2\x82"]
    return {"key_bytes": rng.choice(keys), "value_bytes": rng.choice(values)}


def _random_capture(rng: random.Random, capture_id: int, payloads: list[str]) -> dict:
    lines = []
    for _ in range(rng.randrange(12)):
        lines += rng.choices(EDGE_CASE_SSE_LINES, k=rng.choice([0, 0, 1, 2]))
        if rng.random() < 0.8:
            payload = rng.choice(
                [
                    rng.choice(payloads),
                    rng.choice(payloads[:3]),
                    _random_payload(rng) or "a\u2028b\x85",
                ]
            )
            lines += [
                rng.choice(["data: ", "data:"]) + part for part in payload.split("\n")
            ]
        lines += [""] * rng.choice([1, 1, 1, 2, 3])
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = "".join(line + line_ending for line in lines) + rng.choice(
        ["", "", "data: cut", f"id: 9{line_ending}"]
    )
    raw_text = rng.choice(
        [text] * 6 + [None, "", line_ending + text, "\N{BYTE ORDER MARK}" + text]
    )
    collector = rng.choice(["a", "a", "b"])
    return {
        "capture_id": capture_id,
        "collector": collector,
        "captured_at": _random_timestamp(rng),
        "raw_text": raw_text,
    }


def _index(rng: random.Random, payloads: list[str]) -> list[dict]:
    documents = []
    for doc_id in sorted({_random_doc_id(rng) for _ in range(300)}):
        matching_payloads = [
            payload for payload in payloads if json.dumps(doc_id) in payload
        ]
        payload = rng.choice([*matching_payloads, rng.choice(payloads)])
        documents.append(
            {
                "doc_id": doc_id,
                "payload": payload,
                "doc_version": rng.randrange(4),
                "indexed_at": timestamp_at(0),
            }
        )
    return documents


def _random_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
        "verb": rng.choice(["GET", "GET", "PUT", "PUT", "get"]),
        "doc_id": rng.choice([None, "", "new", *[_random_doc_id(rng)] * 6]),
        "payload": rng.choice(
            [_random_payload(rng), _random_payload(rng), rng.choice(MALFORMED_PAYLOADS)]
        ),
    }


def _random_message(rng: random.Random, message_id: int) -> dict:
    return {
        "message_id": message_id,
        "topic": rng.choice([None, "", " ", "007", "a/b=ü%20", "out", "out", "out"]),
        "record_key": rng.choice(
            [None, None, "", "hot", "hot", "Hot", f"key-{rng.randrange(20)}"]
        ),
        "payload": rng.choice([None, "", ' "text",\n\t']),
        "created_at": _random_timestamp(rng),
    }


def _random_commit(rng: random.Random, commit_id: int, changes: list[dict]) -> dict:
    base_record = rng.choice(changes)
    return {
        "commit_id": commit_id,
        "group_name": rng.choice(["steady", "steady", "a/b=ü 1", "unlisted"]),
        "topic": rng.choice([base_record["topic"]] * 9 + ["retired"]),
        "partition_id": base_record["partition_id"],
        "next_offset": base_record["record_offset"]
        + rng.choice([0, 1, 1, 1, 63, -(2**41), 2**41]),
        "committed_at": rng.choice([base_record["arrived_at"], _random_timestamp(rng)]),
    }

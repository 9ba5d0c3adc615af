"""A chat template that prevents control token injection and round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Double existing backslashes, then insert a backslash into every ``<|`` so that no control token remains."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(escaped: str) -> str:
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], escaped)


def render(
    messages: Iterable[Message], trained_roles: Collection[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and loss mask: a ``[start, end)`` code point span per text of ``trained_roles``."""
    parts, spans, offset = [], [], 0
    for role, text in messages:
        header = TURN_START + escape(role).replace("\n", "\\n") + "\n"
        body = escape(text)
        if role in trained_roles:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts += [header, body, TURN_END]
        offset += len(header) + len(body) + len(TURN_END)
    return "".join(parts), spans


def parse(formatted: str) -> list[Message]:
    """Parse text produced by :func:`render` back into the original messages."""
    *turns, remainder = formatted.split(TURN_END)
    if remainder or not all(
        turn.startswith(TURN_START) and "\n" in turn for turn in turns
    ):
        raise ValueError("not a formatted conversation")
    return [
        Message(*map(unescape, turn.removeprefix(TURN_START).split("\n", 1)))
        for turn in turns
    ]

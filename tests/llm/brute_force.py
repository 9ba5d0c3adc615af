"""Brute-force reference implementations of the operators in plain Python. Documents are a dict of id to text."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

Documents = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def repeated_spans(
    docs: Documents, window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's duplicate byte ranges and the bytes left after removing them."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return result


def shingles(text: str | None, size: int = 5) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def jaccard_groups(
    docs: Documents, threshold_percent: int = 75, shingle_size: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the lowest id in its connected component of near duplicates."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in docs.items()
    }
    components = {doc_id: doc_id for doc_id in docs}
    for left_id, right_id in combinations(docs, 2):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and components[left_id] != components[right_id]
        ):
            intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return {doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in docs}


def without_repeated_lines(
    docs: Documents,
    min_lines: int = 3,
    min_bytes: int = 200,
    boilerplate_from: int | None = None,
) -> Documents:
    """Deduplicate lines by checking every sequence of non-blank lines against all earlier sequences."""
    doc_frequencies = Counter(
        line
        for text in docs.values()
        for line in set(map(bytes.strip, (text or "").encode().split(b"\n")))
    )
    boilerplate = {
        (line,)
        for line, count in doc_frequencies.items()
        if boilerplate_from and count >= boilerplate_from
    }
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.encode().strip())
            for line_no, line in enumerate(lines)
            if words(line)
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                sequence = tuple(line for _, line in non_blank[start:end])
                if (
                    len(sequence) >= min_lines
                    or sum(map(len, sequence)) >= min_bytes
                    or sequence in boilerplate
                ):
                    removed |= (
                        set(range(non_blank[start][0], non_blank[end - 1][0] + 1))
                        if sequence in seen
                        else set()
                    )
                    seen.add(sequence)
        result[doc_id] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return result


def substring_distance(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the earliest end of such a match."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for position, symbol in enumerate(text):
        next_column = [0]
        for row, pattern_symbol in enumerate(pattern):
            next_column.append(
                min(
                    column[row] + (pattern_symbol != symbol),
                    column[row + 1] + 1,
                    next_column[row] + 1,
                )
            )
        column = next_column
        best = min(best, (next_column[-1], position))
    return best


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated 5-grams, plus a rule failure flag."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def find_phrase_positions(text: str | None, phrase: list[str | None]) -> list[int]:
    """Return the token positions where ``phrase`` starts. ``None`` matches any word or a position outside the text."""
    tokens = dict(
        enumerate(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
    )
    required = [(offset, word) for offset, word in enumerate(phrase) if word]
    starts = (
        position - required[0][0]
        for position, word in tokens.items()
        if word == required[0][1]
    )
    return [
        start
        for start in starts
        if all(tokens.get(start + offset) == word for offset, word in required)
    ]


def mix_targets(sizes: dict, weights: dict, volume: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing until none exceeds its cap."""
    fixed_targets = {source: 0 for source in sizes if not weights[source]}
    while uncapped := [source for source in sizes if source not in fixed_targets]:
        scale = (volume * sum(sizes.values()) - sum(fixed_targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return fixed_targets | {
                source: scale * weights[source] for source in uncapped
            }
        fixed_targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return fixed_targets


def totals(pairs) -> dict:
    """Sum ``(key, value)`` pairs by key."""
    return {
        key: sum(value for _, value in group)
        for key, group in groupby(sorted(pairs, key=str), lambda p: p[0])
    }

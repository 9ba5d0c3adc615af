"""Tests that benchmark items match only within their edit distance tolerance."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changestats.llm import decontamination
from changestats.llm.decontamination import (
    ItemIndex,
    MatchTolerance,
    best_match,
    drop_contaminated,
    find_contamination,
)
from changestats.llm.queries import contamination_report
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 2), max_size=100),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert best_match(pattern, text) == brute_force.substring_distance(pattern, text)


def test_index_finds_all_matches_with_small_vocabulary():
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(8, 25)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 120)) for _ in range(40)]
    index = ItemIndex(
        list(range(len(items))),
        [" ".join(item).encode() for item in items],
        MatchTolerance(),
    )
    best_matches = [
        [
            (item_id, *brute_force.substring_distance(item, text))
            for item_id, item in enumerate(items)
        ]
        for text in texts
    ]
    expected = [
        [match for match in matches if match[1] <= len(items[match[0]]) // 5]
        for matches in best_matches
    ]
    assert index.search([" ".join(text).encode() for text in texts]) == {
        "benchmark_matches": expected
    }
    assert sum(map(len, expected)) > 50


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from("abcdefghijkl"), min_size=1, max_size=30),
    st.lists(
        st.tuples(
            st.integers(0, 30), st.integers(0, 1), st.sampled_from(["", "x", "a"])
        ),
        max_size=8,
    ),
    st.integers(0, 60),
)
def test_search_uses_exact_distance_for_arbitrary_edits(item, edits, error_percent):
    text = list(item)
    tolerance = MatchTolerance(error_percent, min_words=1)
    for position, n_removed, inserted in edits:
        text[position : position + n_removed] = inserted
    distance, last_word = brute_force.substring_distance(item, text)
    expected = (
        [(7, distance, last_word)] if distance <= tolerance.max_edits(len(item)) else []
    )
    index = ItemIndex([7], [" ".join(item).encode()], tolerance)
    assert index.search([" ".join(text).encode()]) == {"benchmark_matches": [expected]}


def test_shared_prefix_does_not_trigger_verification_of_all_items(monkeypatch):
    verified = set()

    def spy_best_match(item, *args):
        verified.add(tuple(item))
        return best_match(item, *args)

    monkeypatch.setattr(decontamination, "best_match", spy_best_match)
    prefix = generate_text(5000, 10)
    items = [
        f"{prefix} {generate_text(item_id, 30)}".encode() for item_id in range(2000)
    ]
    texts = [f"{prefix} {generate_text(5001, 100)} ".encode() * 20, items[77]]
    actual = ItemIndex(list(range(len(items))), items, MatchTolerance()).search(texts)
    assert actual == {"benchmark_matches": [[], [(77, 0, 39)]]} and len(verified) == 1


@pytest.mark.parametrize("index_bytes", [2**20, 300])
def test_finds_contamination_with_edge_cases_in_single_or_multiple_index_blocks(
    spark, index_bytes
):
    item = generate_text(1, 30)
    null_id_item = generate_text(2, 20)
    benchmark_df = make_dataframe(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, null_id_item),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
        ITEMS_SCHEMA,
    )
    texts = {
        **EDGE_CASE_TEXTS,
        1: f"{generate_text(3, 10)}\n{item.upper().replace(' ', '!! ')}",
        2: replace_random_words(item, 5, 6),
        3: replace_random_words(item, 5, 7),
        4: f"{generate_text(4, 50_000)} {null_id_item}",
    }
    docs_df = with_conflicting_columns(
        documents(spark, texts, more=[(1, texts[1]), (None, item)]),
        "benchmark_matches",
        "digest",
    )
    result_df = find_contamination(
        docs_df, benchmark_df, index_bytes=index_bytes
    ).cache()

    matches = collect_by_id(result_df, "benchmark_matches")
    assert {
        doc_id: [tuple(match.values()) for match in doc_matches]
        for doc_id, doc_matches in matches.items()
        if doc_matches
    } == {
        1: [(1, 0, 39), (2, 0, 39)],
        2: [(1, 6, 29), (2, 6, 29)],
        4: [(None, 0, 50_019)],
        None: [(1, 0, 29), (2, 0, 29)],
    }
    assert collect_rows(result_df, "digest") == [("mine",)] * docs_df.count()


@pytest.mark.parametrize("index_bytes", [2**20, 300])
def test_passage_match_counts_as_contamination(spark, index_bytes):
    long_item = generate_text(1, 200)
    lines = [generate_text(2, 8), generate_text(3, 40), generate_text(4, 7)]
    words = long_item.split()
    benchmark_df = make_dataframe(
        spark, [(1, long_item), (2, "\n".join(lines))], ITEMS_SCHEMA
    )
    texts = {
        1: " ".join(words[50:150]),
        2: " ".join([*words[21:25], "x", *words[26:30], "x", *words[31:34]]),
        3: f"x {lines[0]} x",
        4: f"{long_item} {lines[0]}",
        5: " ".join(words[50:60]),
        6: lines[2],
    }
    docs_df = with_conflicting_columns(documents(spark, texts), "passage_matches")
    result_df = find_contamination(docs_df, benchmark_df, index_bytes=index_bytes)
    actual = collect_by_id(result_df, "benchmark_matches", "passage_matches")
    assert {
        doc_id: [
            [tuple(match.values()) for match in matches] for matches in match_lists
        ]
        for doc_id, match_lists in actual.items()
    } == {
        1: [[], [(1, 0, 12)]],
        2: [[], [(1, 2, 12)]],
        3: [[], [(2, 0, 8)]],
        4: [[(1, 0, 199)], [(2, 0, 207)]],
        5: [[], []],
        6: [[], []],
    }
    assert collect_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (5,),
        (6,),
    ]


@pytest.mark.parametrize(
    "error_percent, min_words, width", [(20, 8, 13), (0, 4, 6), (35, 9, 9)]
)
def test_passage_search_matches_brute_force(
    monkeypatch, error_percent, min_words, width
):
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", 100)
    rng = random.Random(width)
    tolerance = MatchTolerance(error_percent, min_words, width)
    items = [
        [rng.choices("abc", k=rng.randint(0, 15)) for _ in range(rng.randint(1, 3))]
        for _ in range(15)
    ]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(70)]

    def find_closest_match(item_id, patterns, text):
        candidates = [
            (brute_force.substring_distance(pattern, text), len(pattern))
            for pattern in patterns
            if len(pattern) >= min_words
        ]
        return sorted(
            (item_id, *match)
            for match, length in candidates
            if match[0] <= tolerance.max_edits(length)
        )[:1]

    full_matches = [[] for _ in texts]
    passage_matches = [[] for _ in texts]
    for item_id, lines in enumerate(items):
        words = sum(lines, [])
        passages = lines + [
            words[start : start + width] for start in range(len(words) - width + 1)
        ]
        for text_idx, text in enumerate(texts):
            full_matches[text_idx] += (
                matches := find_closest_match(item_id, [words], text)
            )
            passage_matches[text_idx] += (
                [] if matches else find_closest_match(item_id, passages, text)
            )
    item_texts = ["\n".join(map(" ".join, lines)).encode() for lines in items]
    index = decontamination.BenchmarkIndex(
        list(range(len(items))), item_texts, tolerance
    )
    matches = index.search([" ".join(text).encode() for text in texts])
    assert (
        matches
        == {"benchmark_matches": full_matches, "passage_matches": passage_matches}
        and sum(map(len, passage_matches)) > 30
    )


def test_handles_empty_documents_and_benchmark(spark):
    docs_df = with_conflicting_columns(
        documents(spark, {1: generate_text(1, 30)}), "row"
    )
    benchmark_df = make_dataframe(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert collect_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_rows(docs_df)
    assert (
        collect_rows(drop_contaminated(docs_df, benchmark_df))
        == collect_rows(drop_contaminated(docs_df.limit(0), benchmark_df))
        == []
    )


def test_report_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    exact_match_ids = {
        doc_id
        for doc_id, text in read_document_texts(sample_dir).items()
        if any(item in text for item in items)
    }
    flagged = collect_by_id(
        contamination_report(spark, sample_dir).where("contaminated"), "min_distance"
    )
    assert exact_match_ids and all(
        flagged.pop(doc_id) == 0 for doc_id in exact_match_ids
    )
    assert len(flagged) < len(exact_match_ids) / 5

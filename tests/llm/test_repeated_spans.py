"""Test suffix arrays, anchors, and repeated span removal against their reference definitions."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changestats.llm import anchors, repeated_spans
from changestats.llm.queries import repeated_span_report
from changestats.llm.repeated_spans import remove_repeated_spans
from changestats.llm.suffix_array import suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)

SMALL_ALPHABET_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes)


def outcomes(result_df) -> dict:
    rows_by_id = collect_by_id(result_df, "removed_spans", "kept_bytes")
    return {
        doc_id: ([tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, (spans, kept_bytes) in rows_by_id.items()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_STRATEGY, st.integers(1, 6))
def test_suffix_array_matches_naive_sort(text, repeats):
    text *= repeats
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(SMALL_ALPHABET_STRATEGY, max_size=4), st.integers(1, 12), st.integers(0, 8)
)
def test_equal_windows_share_anchor_and_runs_flag_duplicates(
    texts, anchor_bytes, margin
):
    window_size = max(anchor_bytes + margin, 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "SLICE_WINDOWS", 32)
        patch.setattr(anchors, "MAX_RUN_WINDOWS", 11)
        runs = anchors.compute_anchor_runs(texts, window_size, anchor_bytes)
    anchor_by_window, covered_positions = {}, []
    for text_idx, start, end, anchor, may_have_duplicates in zip(*runs):
        windows = [
            texts[text_idx][position : position + window_size]
            for position in range(start, end)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_have_duplicates or len(set(windows)) == len(windows)
        covered_positions += [(text_idx, position) for position in range(start, end)]
    assert covered_positions == [
        (i, position)
        for i, text in enumerate(texts)
        for position in range(len(text) - window_size + 1)
    ]


def test_removes_duplicate_documents_and_passages_with_edge_cases(spark):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    min_length_span = "".join(f"{n:02d}" for n in range(50))
    texts = {
        **EDGE_CASE_TEXTS,
        1: original,
        2: original,
        3: replace_random_words(original, 3, 5),
        4: f"{generate_text(4, 50)} {passage} {generate_text(5, 50)} {passage}",
        5: f"{passage}\n{generate_text(6, 80)}",
        6: "ab" * 2000,
        7: f"<{min_length_span}>",
        8: f"[{min_length_span}]",
        9: f"({min_length_span[:99]})",
        # A match that crosses a document boundary does not count as a repeat.
        10: min_length_span[:50],
        11: min_length_span[50:],
        12: generate_text(12, 200),
        13: EDGE_CASE_TEXTS[2**63 - 1][55_000:75_000],
    }
    docs_df = documents(
        spark, texts, more=[(12, texts[12]), (2, original), (None, original)]
    )
    result_df = remove_repeated_spans(
        with_conflicting_columns(
            docs_df, "removed_spans", "kept_bytes", "edges", "start"
        )
    ).cache()

    actual = outcomes(result_df)
    assert actual == {
        **brute_force.repeated_spans(texts, 100),
        None: ([], original.encode()),
    }
    assert (actual[2][1], actual[6][1], actual[8], actual[9][0], actual[12][0]) == (
        b"",
        b"ab",
        ([(1, 101)], b"[]"),
        [],
        [],
    )
    assert result_df.count() == docs_df.count()
    assert set(collect_by_id(result_df, "edges", "start", "odd.name").values()) == {
        ("mine",) * 3
    }


def test_splitting_oversized_buckets_preserves_result(spark, monkeypatch):
    rng = random.Random(0)
    texts = {
        n: "common".join("".join(rng.choices("ab", k=20)) for _ in range(2))
        for n in range(300)
    }
    bucketed_dfs = []
    original_bucketing = repeated_spans._in_bounded_buckets

    def bucketing_spy(*args):
        bucketed_dfs.append(original_bucketing(*args))
        return bucketed_dfs[0]

    monkeypatch.setattr(repeated_spans, "_in_bounded_buckets", bucketing_spy)
    result_df = remove_repeated_spans(
        documents(spark, texts), min_bytes=14, max_bucket_bytes=400
    )
    assert outcomes(result_df) == brute_force.repeated_spans(texts, 14)
    bucket_sizes = brute_force.totals(
        (row["anchor"], len(row["text"])) for row in bucketed_dfs[0].collect()
    )
    assert max(bucket_sizes.values()) <= 400


def test_empty_input_returns_no_rows(spark):
    assert outcomes(remove_repeated_spans(documents(spark, {}))) == {}


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_by_id(
        repeated_span_report(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.repeated_spans(
            texts, 100
        ).items()
    }

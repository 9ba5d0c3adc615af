"""Tests that the rare-word index finds every occurrence of a license template's key phrases."""

from __future__ import annotations

import pytest

from changestats.llm.license_templates import BASE_TEMPLATES, TEMPLATES, Template
from changestats.llm.licenses import inverse_document_frequencies, scan_licenses
from changestats.llm.queries import license_report
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_rows


def find_template_matches(
    text: str | None, templates=TEMPLATES
) -> list[tuple[int, str, str]]:
    return sorted(
        (max(start, 0), template.name, template.label)
        for template in templates
        for start in brute_force.find_phrase_positions(
            text, [word if is_key else None for word, is_key in template.words()]
        )
    )


def test_scan_handles_wording_variants_and_edge_cases(spark):
    texts = {
        **EDGE_CASE_TEXTS,
        **{
            100 + i: f"Some text.\n{template.wording}"
            for i, template in enumerate(TEMPLATES)
        },
        1: "CC-BY-NC cc_by_nc; released UNDER\nthe (MIT) License",
        2: "under the MIT licensed; cc by ncé; license MIT the under; Apache License version 20",
        3: "GNU General Public License, version 3",
        4: "GNU General Public License as printed by the Free Software Society; either version 3",
        5: "GNU General Public License as published by the Free Software Foundation; either version 9",
        6: "under the MİT license",
        7: "cc by nc " * 20_000,
    }
    docs_df = with_conflicting_columns(
        documents(spark, texts, more=[(1, texts[1]), (None, "cc by nc")]),
        "n_words",
        "word",
    )
    result_df = scan_licenses(docs_df).cache()

    matches = collect_by_id(result_df, "license_matches")
    assert {
        doc_id: [tuple(match.values())[:3] for match in doc_matches]
        for doc_id, doc_matches in matches.items()
    } == {
        doc_id: find_template_matches(text)
        for doc_id, text in {**texts, None: "cc by nc"}.items()
    }
    assert [match["start"] for match in matches[1]] == [0, 3, 7] and matches[
        2
    ] == matches[5] == matches[6] == []
    assert all(
        max(match["score"] for match in matches[100 + i]) == 1
        for i in range(len(TEMPLATES))
    )
    assert 0.5 < matches[3][0]["score"] < 1 and 0.5 < matches[4][0]["score"] < 1
    assert [
        collect_by_id(result_df, "n_words", "word")[doc_id] for doc_id in (-7, 1)
    ] == [(0, "mine"), (11, "mine")]
    assert result_df.count() == docs_df.count()


def test_idf_counts_documents_not_occurrences(spark):
    idf = inverse_document_frequencies(
        documents(spark, {1: "a b b b", 2: "A", 3: None}), {"a", "b", "c"}
    )
    assert 0 < idf["a"] < idf["b"] < idf["c"]


def test_template_requires_at_least_one_keyword(spark):
    result_df = scan_licenses(
        documents(spark, {1: "is copyleft"}),
        [Template("short", "left", "it is [copyleft]")],
    )
    assert [
        match["label"] for match in collect_by_id(result_df, "license_matches")[1]
    ] == ["left"]
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "any", "some words")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, {}))) == []


def test_report_on_sample_data(spark, sample_dir):
    def build_expected_row(text):
        base_matches = find_template_matches(text, BASE_TEMPLATES)
        join_labels = lambda matches: ",".join(sorted({label for *_, label in matches}))
        return (
            len(base_matches),
            *(
                (base_matches[0][0], base_matches[-1][0])
                if base_matches
                else (None, None)
            ),
            join_labels(base_matches),
            join_labels(find_template_matches(text)),
        )

    report = collect_by_id(
        license_report(spark, sample_dir),
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
    )
    assert report == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_document_texts(sample_dir).items()
    }

"""Tests that line deduplication removes only later occurrences of repeated line sequences."""

from __future__ import annotations

import random

import pytest

from changestats.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from changestats.llm.queries import repeated_line_report
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_deduplicates_menus_and_paragraphs_with_edge_cases(spark):
    paragraph = generate_text(1, 60)
    texts = {
        **EDGE_CASE_TEXTS,
        1: f"Home\nNews\nAbout\n{paragraph}\nEnd",
        2: "Top\n  Home\r\n\nNews\nAbout\nMine\nEnd",
        3: f"First\n{paragraph}\nEnd\n",
        4: "Home\nNews\nOther",
        5: "x\nx\nx\nx\nx",
        6: "p\nq\nr",
        7: "p\nq\nr",
    }
    docs_df = documents(
        spark, texts, more=[(6, texts[6]), (2, texts[2]), (None, texts[1])]
    )
    result_df = remove_repeated_lines(
        with_conflicting_columns(docs_df, "removed_lines", "line", "size")
    ).cache()

    actual = collect_by_id(result_df, "text")
    assert actual == {**brute_force.without_repeated_lines(texts), None: texts[1]}
    assert [actual[doc_id] for doc_id in range(2, 8)] == [
        "Top\nMine\nEnd",
        "First\n",
        texts[4],
        "x",
        texts[6],
        "",
    ]
    assert collect_by_id(result_df, "removed_lines", "line", "odd.name")[2] == (
        [1, 2, 3, 4],
        "mine",
        "mine",
    )
    assert result_df.count() == docs_df.count()


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (5, 12)])
def test_finds_all_duplicate_sequences_when_every_line_repeats(
    spark, min_lines, min_bytes
):
    rng = random.Random(min_lines)
    texts = {
        doc_id: "\n".join(rng.choices(["a", "b", "c", "dddd", "eeeeeeeee", ""], k=12))
        for doc_id in range(150)
    }
    result_df = remove_repeated_lines(documents(spark, texts), min_lines, min_bytes)
    assert collect_by_id(result_df, "text") == brute_force.without_repeated_lines(
        texts, min_lines, min_bytes
    )


def test_removes_short_line_at_document_frequency_threshold(spark):
    texts = {
        1: "Share\na\nShare",
        2: "End\nb\n Share\r\nEnd",
        3: "c\nEnd",
        4: "Share",
        5: None,
    }
    docs_df = documents(
        spark, texts, more=[(1, texts[1]), (3, texts[3]), (None, "Share\nEnd")]
    )
    actual = collect_by_id(remove_repeated_lines(docs_df, boilerplate_from=3), "text")
    assert actual == {
        1: "Share\na",
        2: "End\nb\nEnd",
        3: "c\nEnd",
        4: "",
        5: None,
        None: "Share\nEnd",
    }


def test_drops_only_documents_emptied_by_deduplication(spark):
    many_lines = "\n".join(map(str, range(30_000)))
    docs_df = documents(
        spark,
        {1: many_lines, 2: many_lines + "\n", 3: "", 4: None, 5: f"{many_lines}\nmine"},
    )
    deduplicated_df = drop_repeated_lines(
        with_conflicting_columns(docs_df, "row", "removed_lines")
    )
    expected = [(1, many_lines), (3, ""), (4, None), (5, "mine")]
    assert collect_rows(deduplicated_df) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, {}))) == []


def test_report_on_sample_data(spark, sample_dir):
    actual = collect_by_id(repeated_line_report(spark, sample_dir), "text")
    assert actual == brute_force.without_repeated_lines(
        read_document_texts(sample_dir), boilerplate_from=5
    )

"""Tests that quality counts are exact and the model's probabilities are calibrated."""

from __future__ import annotations

import numpy as np
import pytest

from changestats.llm.learning import fit_calibration, sample_labelled_documents, sigmoid
from changestats.llm.quality import (
    assess_quality,
    drop_low_quality,
    train_quality_model,
)
from changestats.llm.queries import quality_report
from changestats.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

LABELS_SCHEMA = "doc_id bigint, label bigint"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.5 * margins - 1)).astype(float)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_training_sample_respects_max_examples(spark):
    docs_df = documents(spark, {doc_id: "text" for doc_id in range(50)})
    assert (
        sample_labelled_documents(
            docs_df,
            make_dataframe(spark, [(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA),
            max_examples=7,
        ).count()
        == 7
    )


def test_filters_low_quality_documents_with_edge_cases(spark):
    # Add symbol noise to every fourth text to make it low quality.
    texts = {
        doc_id: generate_text(doc_id, 60).replace(
            " ", "$$$ " if doc_id % 4 == 0 else " "
        )
        for doc_id in range(120)
    }
    texts |= {
        **EDGE_CASE_TEXTS,
        200: "a <b>\n\n \n \na <b>\na <b> \na <b>",
        201: f"v w x y z {generate_text(201, 40)} v w x y z",
        202: f"v w x y z {generate_text(202, 39)} v w x y z",
        203: "x " * 6 + generate_text(203, 50),
        204: generate_text(204, 9),
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (-7, 0),
        (1, 1),
        (None, 1),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, more=[(1, texts[1]), (None, texts[3])]),
        "kept",
        "row",
        "label",
    )
    model = train_quality_model(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    result_df = assess_quality(docs_df, model).cache()

    counts = collect_by_id(result_df, *COUNT_COLUMNS)
    assert counts == {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in {**texts, None: texts[3]}.items()
    }
    assert (counts[200][2:4], counts[201][4:], counts[202][4:], counts[203][4]) == (
        (8, 2),
        (10, False),
        (10, True),
        6,
    )
    expected_ids = [
        1,
        *(doc_id for doc_id in range(120) if doc_id % 4),
        201,
        203,
        2**63 - 1,
        None,
    ]
    assert collect_rows(result_df.where("kept"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert collect_rows(drop_low_quality(docs_df, model), "doc_id", "kept", "row") == [
        (doc_id, "mine", "mine") for doc_id in expected_ids
    ]


def test_applies_only_rules_without_labels_and_handles_empty_input(spark):
    docs_df = documents(spark, {1: generate_text(1, 10), 2: "short"})
    model = train_quality_model(
        docs_df.limit(0), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_id(assess_quality(docs_df, model), "quality", "kept") == {
        1: (0.5, True),
        2: (0.5, False),
    }
    assert collect_rows(assess_quality(docs_df.limit(0), model)) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    model = train_quality_model(
        docs_df,
        make_dataframe(
            spark, [pair for pair in labels.items() if pair[0] % 2], LABELS_SCHEMA
        ),
    )
    predictions = collect_by_id(
        assess_quality(docs_df, model).where("n_words >= 10 AND doc_id % 2 = 0"), "kept"
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels.items()
                if doc_id in predictions
            ]
        )
        > 0.97
    )


def test_report_on_sample_data(spark, sample_dir):
    expected = {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    assert collect_by_id(quality_report(spark, sample_dir), *COUNT_COLUMNS) == expected

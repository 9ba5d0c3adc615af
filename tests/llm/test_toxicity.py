"""Evaluate the toxicity model on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from changestats.llm.learning import SparseRows
from changestats.llm.queries import toxicity_report
from changestats.llm.toxicity import (
    FactorizationMachine,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

LABELS_SCHEMA = "doc_id bigint, label bigint"
# Synthetic insults and groups. Each insult is toxic only when paired with one specific group.
PAIRS = [
    ("zork", "elves", 1),
    ("zork", "gnomes", 0),
    ("quux", "gnomes", 1),
    ("quux", "elves", 0),
]


def test_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.5]), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    rows = SparseRows(
        np.array([0, 2, 5]), np.array([1.0, 0.5, 2.0]), np.array([0, 0, 3])
    )
    dense = np.array([1.0, 0, 0.5, 0, 0, 2.0])
    pairwise_sum = np.triu(
        model.factors @ model.factors.T * np.outer(dense, dense), 1
    ).sum()
    assert model.margins(rows) == pytest.approx(
        [0.5, 0.5 + dense @ model.weights + pairwise_sum]
    )


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    rng = random.Random(0)
    cases = [rng.choice([*PAIRS, *[("", "", 0)] * 6]) for _ in range(1400)]
    texts = [
        f"{insult} {generate_text(i, 30)} {group}"
        for i, (insult, group, _) in enumerate(cases)
    ]
    train_df = documents(spark, dict(enumerate(texts[:1000])))
    labels_df = make_dataframe(
        spark, [(i, case[2]) for i, case in enumerate(cases[:1000])], LABELS_SCHEMA
    )
    held_out_ids = [i for i in range(1000, 1400) if cases[i][0]]

    def compute_accuracy(rank: int) -> float:
        scores = train_toxicity_model(train_df, labels_df, rank=rank).probabilities(
            [texts[i].encode() for i in held_out_ids]
        )
        return np.mean((scores > 0.5) == [cases[i][2] for i in held_out_ids])

    assert compute_accuracy(rank=8) > 0.98 and compute_accuracy(rank=0) < 0.85


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts = {
        **EDGE_CASE_TEXTS,
        **{i: f"{generate_text(i, 40)} {'Zork! ' * 3 * (i % 2)}" for i in range(100)},
    }
    labels = [(i, i % 2) for i in range(60)] + [
        (-7, 0),
        (-5, 0),
        (1, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (999, 1),
    ]
    toxic_suffix_text = generate_text(0, 30_000) + " zork" * 1000
    docs_df = with_conflicting_columns(
        documents(spark, texts, more=[(1, texts[1]), (None, toxic_suffix_text)]),
        "toxicity",
        "label",
    )
    result_df = score_toxicity(
        docs_df,
        train_toxicity_model(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA)),
    ).cache()

    scores = collect_by_id(result_df, "toxicity")
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[-7] == scores[-5] == scores[-4]
    )
    assert {doc_id for doc_id, score in scores.items() if score > 0.3} == {
        None,
        *range(1, 100, 2),
    }
    assert collect_rows(result_df, "label") == [("mine",)] * docs_df.count()


def test_model_without_labels_predicts_non_toxic_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, {1: "zork"})
    model = train_toxicity_model(
        docs_df.limit(0), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_id(score_toxicity(docs_df, model), "toxicity") == {
        1: pytest.approx(0.01, abs=0.001)
    }
    assert collect_rows(score_toxicity(docs_df.limit(0), model)) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    report = collect_by_id(
        toxicity_report(spark, sample_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in report.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    held_out_rows = [
        row for row in read_table_rows(sample_dir, "labels") if report[row["doc_id"]][0]
    ]
    toxic_doc_preds, clean_doc_preds = (
        [report[row["doc_id"]][2] for row in held_out_rows if row["toxic"] == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_doc_preds) >= 0.6 and np.mean(clean_doc_preds) <= 0.05

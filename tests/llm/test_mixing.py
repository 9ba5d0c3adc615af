"""Tests that source mixing meets its targets exactly and that its shards resemble a uniform shuffle."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changestats.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    repeating_weights,
)
from changestats.llm.queries import source_mix_report
from changestats.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_samples_follow_hypergeometric_distribution(spark):
    distribution_params = (F.lit(value).cast("bigint") for value in (30, 12, 10))
    outcome_counts = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(*distribution_params, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(11):
        expected = (
            20_000
            * math.comb(12, outcome)
            * math.comb(18, 10 - outcome)
            / math.comb(30, 10)
        )
        assert (
            abs(outcome_counts.pop(outcome, 0) - expected)
            <= 4 * math.sqrt(expected) + 1
        )
    assert not outcome_counts


def test_split_quotas_assigns_each_slot_once_to_balanced_well_mixed_shards(spark):
    quotas = {0: 30_000, 1: 59_999, 2: 8, 3: 0}
    ranges = collect_rows(
        split_quotas(
            make_dataframe(
                spark, list(quotas.items()), "source_no bigint, blocks bigint"
            ),
            300,
            seed=1,
        )
    )
    slots = sorted(
        (source, slot)
        for _, source, start, count in ranges
        for slot in range(start, start + count)
    )
    assert slots == [
        (source, slot) for source, quota in quotas.items() for slot in range(quota)
    ]

    shard_sizes = brute_force.totals((shard, count) for shard, _, _, count in ranges)
    assert sorted(shard_sizes) == list(range(300)) and set(shard_sizes.values()) == {
        300,
        301,
    }
    variance = statistics.pvariance(
        [count for _, source, _, count in ranges if source == 0]
    )
    assert variance == pytest.approx(300 * (1 / 3) * (2 / 3), rel=0.3)


def test_mix_is_exact_and_deterministic_with_edge_cases(spark):
    rng = random.Random(0)
    source_names = ["B", "a", "empty", "huge", "é", None]
    rows = [
        (
            doc_id,
            rng.choice(["B", "B", "B", "a", "é", None]),
            generate_text(doc_id, rng.randint(1, 300)),
        )
        for doc_id in range(900)
    ]
    rows += [(doc_id, "huge", text) for doc_id, text in EDGE_CASE_TEXTS.items()] + [
        (1000, "empty", None)
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(
            spark, [*rows, rows[0], (None, "a", "no id")], SOURCE_DOCUMENTS_SCHEMA
        ),
        "shard",
        "size",
        "row",
    )
    config = MixConfig(
        repeating_weights([3, 1, 2]), volume=1.5, block_words=500, blocks_per_shard=50
    )
    mixed_rows = mix_sources(docs_df, config).toArrow().to_pylist()

    words = {doc_id: brute_force.words(text) for doc_id, _, text in rows}
    source_sizes = brute_force.totals(
        (source, len(words[doc_id])) for doc_id, source, _ in rows
    )
    targets = brute_force.mix_targets(
        source_sizes, dict(zip(source_names, [3, 1, 2] * 2)), 1.5, 2
    )
    sampled_word_counts = brute_force.totals(
        (row["source"], row["taken"]) for row in mixed_rows
    )
    assert all(
        abs(sampled_word_counts.get(source, 0) - target) <= 0.5
        for source, target in targets.items()
    )
    assert all(
        brute_force.words(row["text"]) == words[row["doc_id"]][: row["taken"]] != []
        for row in mixed_rows
    )
    assert sum(row["taken"] < len(words[row["doc_id"]]) for row in mixed_rows) <= len(
        source_names
    )
    assert len({(row["doc_id"], row["epoch"]) for row in mixed_rows}) == len(mixed_rows)
    assert {(row["epoch"], row["size"], row["row"]) for row in mixed_rows} == {
        (0, "mine", "mine"),
        (1, "mine", "mine"),
    }

    shard_sizes = Counter(row["shard"] for row in mixed_rows)
    assert len(shard_sizes) > 10
    for shard, count in shard_sizes.items():
        assert [row["position"] for row in mixed_rows if row["shard"] == shard] == list(
            range(count)
        )
        assert len({row["source"] for row in mixed_rows if row["shard"] == shard}) >= 3
    rerun_rows = collect_rows(
        plan_mix(docs_df.repartition(5), config).uses, "doc_id", "shard", "position"
    )
    assert rerun_rows == sorted(
        (row["doc_id"], row["shard"], row["position"]) for row in mixed_rows
    )


def test_excludes_unweighted_source_even_when_others_are_exhausted(spark):
    docs_df = make_dataframe(
        spark,
        [(1, "a", "x y"), (2, "b", generate_text(0, 50))],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    plan = plan_mix(docs_df, MixConfig(named_weights({"a": 1}), max_epochs=3))
    assert collect_rows(plan.documents) == [(1, 2, 2, 6.0), (2, 50, 50, 0.0)]
    assert collect_rows(plan.uses, "doc_id", "epoch", "taken") == [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(
                make_dataframe(spark, [], SOURCE_DOCUMENTS_SCHEMA),
                MixConfig(repeating_weights([1])),
            )
        )
        == []
    )


def test_report_on_sample_data(spark, sample_dir):
    docs = {
        row["doc_id"]: (row["source"], len(row["text"].split()))
        for row in read_table_rows(sample_dir, "documents")
    }
    source_sizes = brute_force.totals(docs.values())
    targets = brute_force.mix_targets(
        source_sizes,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(source_sizes))},
        1.5,
        2,
    )
    report = collect_by_id(
        source_mix_report(spark, sample_dir), "size", "source_size", "target", "taken"
    )
    for doc_id, (source, size) in docs.items():
        assert report[doc_id][:3] == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= report[doc_id][3] <= 2 * size
    sampled_word_counts = brute_force.totals(
        (source, report[doc_id][3]) for doc_id, (source, _) in docs.items()
    )
    assert sampled_word_counts == pytest.approx(targets, abs=0.51)

"""Tests that the Jaccard similarity join has no false negatives and never enumerates all pairs in a group."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from changestats.llm import near_duplicates
from changestats.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from changestats.llm.parity_sketch import cell_keys, plan_sketches
from changestats.llm.queries import near_duplicate_report
from changestats.llm.tokens import Tokens, counts_to_bounds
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
from tests.support import collect_rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 5), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_a_key_and_stay_within_max_distance(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 400), *rng.integers(400, 5000, 100).tolist()]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        n_different = int(union_size * (1 - threshold))
        n_left_only = int(rng.choice([0, n_different // 2, n_different]))
        set_pair = [
            shingles[: union_size - n_different + n_left_only],
            shingles[n_left_only:],
        ]
        shingle_sets = Tokens(
            np.concatenate(set_pair),
            counts_to_bounds(np.array(list(map(len, set_pair)))),
        )
        sketches = plan_sketches(shingle_sets.counts(), threshold)
        keys = cell_keys(shingle_sets, sketches, threshold)
        band = sketches.band[:2].min()
        left_idx, right_idx = np.flatnonzero(sketches.band == band)
        n_shared_keys = len(np.intersect1d(keys.of(left_idx), keys.of(right_idx)))
        assert n_shared_keys > 0
        assert all(
            len(keys.of(i)) - n_shared_keys <= sketches.max_distance[i]
            for i in (left_idx, right_idx)
        )


def test_grouping_handles_transitive_chains_thresholds_and_edge_cases(spark):
    base_text = generate_text(1, 200)
    texts = {
        **EDGE_CASE_TEXTS,
        1: base_text,
        2: base_text.replace("ba", "BA").replace(" ", " \n"),
        3: replace_random_words(base_text, 3, 3),
        4: replace_random_words(base_text, 4, 30),
        # Documents 5 and 6 share 75 of 100 shingles; 7 and 8 share only 74 of 100.
        5: make_numbered_words(0, 104),
        6: make_numbered_words(0, 79),
        7: make_numbered_words(1000, 1104),
        8: make_numbered_words(1000, 1078),
        9: "ONE",
        10: "one two",
        11: "É",
        12: "é",
        13: generate_text(13, 50),
        14: replace_random_words(EDGE_CASE_TEXTS[2**63 - 1], 14, 500),
        # Only adjacent documents in this chain are similar, and the chain spans multiple size bands.
        **{
            100 + i * 7 % 30: make_numbered_words(5000 + 8 * i, 5110 + 15 * i)
            for i in range(30)
        },
    }
    docs_df = documents(
        spark, texts, more=[(13, texts[13]), (3, texts[3]), (None, base_text)]
    )
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "component_id", "size", "group")
    )

    expected = brute_force.jaccard_groups(texts)
    assert collect_rows(result_df) == sorted(
        (doc_id, *values) for doc_id, values in expected.items()
    )
    assert [expected[doc_id][1] for doc_id in (-6, 2, 3, 4, 6, 8, 9, 12, 129)] == [
        -6,
        1,
        1,
        4,
        5,
        8,
        -3,
        12,
        100,
    ]


def test_grouping_near_threshold_is_exact_with_small_tiles(spark):
    rng = random.Random(0)
    passage = generate_text(0, 90)
    texts = {
        doc_id: replace_random_words(
            generate_text(doc_id % 3 + 1, 120), doc_id, rng.randint(0, 6)
        )
        for doc_id in range(240)
    }
    texts |= {
        doc_id: f"{passage} {generate_text(doc_id, rng.randint(5, 40))}"
        for doc_id in range(240, 330)
    }
    result_df = find_near_duplicate_groups(documents(spark, texts), block_bytes=6000)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force.jaccard_groups(texts)


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the number of documents in each tile compared by the test's joins."""
    tile_sizes = []
    original_find_links = near_duplicates._links

    def spy_find_links(tiled_df, config):
        tile_sizes.extend(
            row["count"]
            for row in tiled_df.groupBy("crowd", "left", "right").count().collect()
        )
        return original_find_links(tiled_df, config)

    monkeypatch.setattr(near_duplicates, "_links", spy_find_links)
    return tile_sizes


def test_skips_comparisons_between_documents_sharing_only_a_passage(spark, tiles):
    # The passage has 96 shingles, so a document with up to 32 more is a near-duplicate of the passage alone.
    texts = {
        doc_id: f"{make_numbered_words(0, 100)} {make_numbered_words(doc_id * 100, doc_id * 100 + doc_id % 90)}"
        for doc_id in range(1, 3000)
    }
    result_df = find_near_duplicate_groups(documents(spark, texts), block_bytes=100_000)
    assert collect_by_id(result_df, "component_id") == {
        doc_id: 1 if doc_id % 90 <= 32 else doc_id for doc_id in texts
    }
    assert sum(tiles) < len(texts) / 2


def test_large_group_has_bounded_tile_replication(spark, tiles):
    texts = {
        doc_id: replace_random_words(generate_text(0, 150), doc_id, 1)
        for doc_id in range(3000)
    }
    # This document has the lowest ID and shares many of the group's cells, but is slightly too short to belong to it.
    prefix = " ".join(generate_text(0, 150).split()[:105])
    result_df = find_near_duplicate_groups(
        documents(spark, {**texts, -1: prefix}), block_bytes=100_000
    )
    assert collect_by_id(result_df, "component_id") == {
        **dict.fromkeys(texts, 0),
        -1: -1,
    }
    assert sum(tiles) < 2.1 * len(texts) and max(tiles) < 200


def test_deduplication_keeps_lowest_id_and_null_id_rows(spark):
    docs_df = documents(
        spark,
        {1: "a b c d e f", 2: "a b c d e g", 3: "a b x"},
        more=[(None, "a b c d e f")] * 2,
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "component_id"),
        SimilarityConfig(shingle_words=2, threshold=0.6),
    )
    assert collect_rows(deduplicated_df, "doc_id", "component_id") == [
        (1, "mine"),
        (3, "mine"),
        (None, "mine"),
        (None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, {}))) == []


def test_rejects_threshold_unsupported_by_sketches():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.5)


def test_report_on_sample_data(spark, sample_dir):
    actual = collect_by_id(
        near_duplicate_report(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_groups(read_document_texts(sample_dir))

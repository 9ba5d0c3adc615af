"""Test that token hashes map one-to-one to their source words."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from changestats.llm.batches import block_ranges
from changestats.llm.tokens import HashIndex, split

FRAGMENT_STRATEGY = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"abcdefgh", b" ", b"\n", b"\x0b"]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=25).map(b"".join), max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    expected = [
        list(zip(*(text.split()[offset:] for offset in range(size)))) for text in texts
    ]
    ngrams = split(texts).ngrams(size)
    assert ngrams.counts().tolist() == list(map(len, expected))
    assert ngrams.distinct().counts().tolist() == [
        len(set(text_ngrams)) for text_ngrams in expected
    ]
    pairs = set(zip(ngrams.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({ngram_hash for ngram_hash, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_hash_index_finds_only_indexed_hashes():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    index = HashIndex(hashes[::7])
    query_positions, index_positions = index.find(hashes)
    assert query_positions.tolist() == list(range(0, 5000, 7))
    assert (index.hashes[index_positions] == hashes[::7]).all()
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])


def test_blocks_cover_all_rows_and_exceed_size_limit_by_at_most_one_row():
    assert list(block_ranges(np.array([4, 0, 5, 30, 1, 1]), 10)) == [
        (0, 4),
        (4, 5),
        (5, 6),
    ]
    assert list(block_ranges(np.zeros(0, int), 10)) == []

"""Suffix array construction with DC3, the difference cover {1, 2} mod 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

# Three ranks must fit in one 64-bit sort key.
MAX_LENGTH = 2**21


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, sorted lexicographically by suffix."""
    if len(text) > MAX_LENGTH:
        raise ValueError(
            f"cannot sort the suffixes of more than {MAX_LENGTH} bytes at once"
        )
    return _sort_suffixes(np.frombuffer(text, np.uint8).astype(np.int64) + 1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must be positive so that zero padding sorts first."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(symbols.max()) + 1

    sample = _sort_sample(padded, length, base)
    # Each non-sample suffix is one symbol followed by a sample suffix, whose rank is now known.
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < length]

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * len(rank) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (padded[starts] * base + padded[starts + 1]) * len(rank) + rank[
            starts + 2
        ]

    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, length, 3)))
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample))
        + np.searchsorted(two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample))
    )
    merged = np.full(length, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample(padded: np.ndarray, length: int, base: int) -> np.ndarray:
    """Sort the suffixes at offsets 1 and 2 mod 3 by ranking their leading triples, recursing to break ties."""
    # The first half must end in a padded triple so that comparisons cannot run into the second half.
    starts = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples = (padded[starts] * base + padded[starts + 1]) * base + padded[starts + 2]
    unique_triples, ranks = np.unique(triples, return_inverse=True)
    return starts[
        (
            np.argsort(ranks)
            if len(unique_triples) == len(starts)
            else _sort_suffixes(ranks + 1)
        )
    ]

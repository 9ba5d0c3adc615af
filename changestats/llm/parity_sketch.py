"""Parity sketches for bounding the similarity of shingle sets.

A sketch is an array of cells. Each shingle is XORed into the cell selected by its hash, so shingles shared
by two sets cancel out when their sketches are compared, and the number of differing cells is a lower
bound on the size of the symmetric difference. Two variants are used: 64-bit cells, which are selective
enough to be join keys, and 1-bit cells, which are compared 64 at a time.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from changestats.llm.tokens import (
    GOLDEN_RATIO_64,
    Tokens,
    counts_to_bounds,
    concat_ranges,
    hash_ngrams,
    split,
)

# Band b holds sets with sizes in (2 ** (b - 1), 2 ** b]. The first band also holds all smaller sets.
_FIRST_BAND = 7
# The low bits of a cell key encode its band.
BAND_MASK = 63


class Sketches(NamedTuple):
    """Sketch parameters, with one entry per set and band in which that set could have a match."""

    set_no: np.ndarray
    band: np.ndarray
    # Maximum number of cells in which a similar set's sketch can differ.
    max_distance: np.ndarray


def shingle_sets(texts: list[bytes], shingle_words: int) -> Tokens:
    """Return each text's distinct word shingles, with A-Z lowercased. A text with too few words is one shingle."""
    words = split([text.lower() for text in texts])
    shingles = words.ngrams(shingle_words)
    is_short = (words.counts() > 0) & (shingles.counts() == 0)
    short_indices = np.flatnonzero(is_short)
    short_hashes = np.array(
        [hash_ngrams(words.of(idx), len(words.of(idx)))[0] for idx in short_indices],
        np.uint64,
    )
    hashes = np.insert(shingles.hashes, shingles.bounds[short_indices], short_hashes)
    return Tokens(hashes, shingles.bounds + counts_to_bounds(is_short)).distinct()


def plan_sketches(sizes: np.ndarray, threshold: Fraction) -> Sketches:
    """Assign sets to size bands. Pairs are compared in the smaller set's band, so a set may also probe one lower."""
    numer, denom = threshold.as_integer_ratio()
    primary_bands = _band(sizes)
    non_empty = np.flatnonzero(sizes)
    probing = np.flatnonzero(_band(-(-sizes * numer // denom)) < primary_bands)
    set_indices = np.concatenate([non_empty, probing])
    max_match_sizes = np.concatenate(
        [sizes[non_empty] * denom // numer, 1 << (primary_bands[probing] - 1)]
    )
    bands = np.concatenate([primary_bands[non_empty], primary_bands[probing] - 1])
    return Sketches(
        set_indices,
        bands,
        _max_difference(sizes[set_indices] + max_match_sizes, threshold),
    )


def cell_keys(sets: Tokens, sketches: Sketches, threshold: Fraction) -> Tokens:
    """Return each sketch's non-empty cells as join keys. Similar sets share one of any ``max_distance + 1`` keys.

    Sketches with fewer non-empty cells than that may match only on empty cells, so they also get a sentinel key.
    """
    numer, denom = threshold.as_integer_ratio()
    # Use enough cells that the largest set in a band fills well over the number allowed to differ.
    widths = (1 << sketches.band) * (denom - numer) // (2 * numer - denom) + 1
    sizes = sets.counts()[sketches.set_no]
    cell_bounds = counts_to_bounds(widths + 1)
    shingles = sets.hashes[concat_ranges(sets.bounds[sketches.set_no], sizes)]
    cell_indices = (shingles >> 33).view(np.int64) * np.repeat(widths, sizes) >> 31

    cells = Tokens(np.zeros(cell_bounds[-1], np.uint64), cell_bounds)
    np.bitwise_xor.at(
        cells.hashes,
        np.repeat(cell_bounds[:-1], sizes) + cell_indices,
        shingles * GOLDEN_RATIO_64,
    )
    is_sparse = cells.totals(cells.hashes != 0) <= sketches.max_distance
    cells.hashes[cell_bounds[1:][is_sparse] - 1] = GOLDEN_RATIO_64
    non_empty = cells.where(cells.hashes != 0)
    bands = np.repeat(sketches.band, non_empty.counts())
    return Tokens(
        non_empty.hashes.view(np.int64) & ~BAND_MASK | bands, non_empty.bounds
    )


def merge_groups(
    sets: Tokens, groups: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Merge groups that contain similar sets, returning each group's id and the smallest id in its component.

    Runs a breadth-first search from one group at a time, comparing only against unvisited sets. A cluster
    of similar sets therefore costs one comparison per set, and sets in the same group are never compared.
    """
    ids, group_indices, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    members = np.split(
        np.argsort(group_indices, kind="stable"), counts_to_bounds(group_sizes)[1:-1]
    )
    bits = _build_bit_sketches(sets)
    sizes = sets.counts()
    component_ids = ids.copy()
    is_unvisited = np.ones(len(groups), bool)
    for start_group in np.argsort(group_sizes, kind="stable"):
        if not is_unvisited[members[start_group][0]]:
            continue
        component = [start_group]
        is_unvisited[members[start_group]] = False
        for set_idx in (set_idx for group in component for set_idx in members[group]):
            unvisited = np.flatnonzero(is_unvisited)
            if not len(unvisited):
                break
            distances = np.bitwise_count(bits[unvisited] ^ bits[set_idx]).sum(
                axis=1, dtype=np.int64
            )
            candidates = unvisited[
                distances
                <= _max_difference(sizes[unvisited] + sizes[set_idx], threshold)
            ]
            for group in (
                np.unique(
                    group_indices[
                        _filter_by_jaccard(sets, set_idx, candidates, threshold)
                    ]
                )
                if len(candidates)
                else ()
            ):
                component.append(group)
                is_unvisited[members[group]] = False
        component_ids[component] = ids[component].min()
    return ids, component_ids


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _FIRST_BAND).astype(np.int64)


def _max_difference(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of the symmetric difference between two similar sets."""
    numer, denom = threshold.as_integer_ratio()
    return size_sum * (denom - numer) // (denom + numer)


def _build_bit_sketches(sets: Tokens) -> np.ndarray:
    """Build bit sketches with about eight bits per shingle, so that few differences cancel out in collisions."""
    set_count = len(sets.counts())
    bits = np.zeros((set_count, len(sets.hashes) // set_count // 8 + 1), np.uint64)
    offsets = (sets.hashes >> 6).view(np.int64) % bits.shape[1]
    np.bitwise_xor.at(
        bits.reshape(-1),
        sets.owners() * bits.shape[1] + offsets,
        np.uint64(1) << (sets.hashes & 63),
    )
    return bits


def _filter_by_jaccard(
    sets: Tokens, set_idx: int, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the ``candidates`` whose exact Jaccard similarity with set ``set_idx`` meets the threshold."""
    numer, denom = threshold.as_integer_ratio()
    query = sets.of(set_idx)
    sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
    candidate_sets = Tokens(
        sets.hashes[concat_ranges(sets.bounds[candidates], sizes)],
        counts_to_bounds(sizes),
    )
    overlap = candidate_sets.totals(
        query.take(np.searchsorted(query, candidate_sets.hashes), mode="clip")
        == candidate_sets.hashes
    )
    return candidates[denom * overlap >= numer * (len(query) + sizes - overlap)]

"""Vectorized tokenization into words, lines and n-grams, stored as 64-bit hashes in flat NumPy arrays."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return counts_to_group_ids(self.counts())

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def take(self, text_indices: np.ndarray) -> Tokens:
        counts = self.bounds[text_indices + 1] - self.bounds[text_indices]
        return Tokens(
            self.hashes[concat_ranges(self.bounds[text_indices], counts)],
            counts_to_bounds(counts),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token integer ``values`` within each text."""
        return np.diff(counts_to_bounds(values)[self.bounds])

    def where(self, mask: np.ndarray) -> Tokens:
        return Tokens(self.hashes[mask], counts_to_bounds(mask)[self.bounds])

    def distinct(self) -> Tokens:
        """Return each text's distinct tokens in ascending hash order."""
        sorted_tokens = Tokens(self.hashes.copy(), self.bounds)
        for text_idx in np.flatnonzero(self.counts() > 1):
            sorted_tokens.of(text_idx).sort()
        return sorted_tokens.where(
            is_run_start(sorted_tokens.hashes) | is_run_start(self.owners())
        )

    def ngrams(self, size: int) -> Tokens:
        """Return each text's n-grams of ``size`` tokens, in order."""
        counts = np.maximum(self.counts() - size + 1, 0)
        return Tokens(
            hash_ngrams(self.hashes, size)[concat_ranges(self.bounds[:-1], counts)],
            counts_to_bounds(counts),
        )


class HashIndex:
    """A set of hashes for bulk token lookups. A bitmap filters out most misses before the binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._shift = np.uint64(58 - len(self.hashes).bit_length())
        self._occupied = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the tokens that are in the set, and their indices in ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(tokens >> self._shift).view(np.int64)]
        )
        hash_indices = np.searchsorted(self.hashes, tokens[candidates])
        is_match = self.hashes.take(hash_indices, mode="clip") == tokens[candidates]
        return candidates[is_match], hash_indices[is_match]


def split(texts: list[bytes], separators: bytes = WHITE_SPACE) -> Tokens:
    """Split texts into non-empty tokens on the ``separators`` bytes, which must include the newline."""
    data, starts, ends, bounds = locate_tokens(texts, separators)
    return Tokens(hash_spans(data, starts, ends), bounds)


def locate_tokens(
    texts: list[bytes], separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts and return the buffer, token start and end offsets, and per-text token bounds."""
    data = b"\n".join([b"", *texts, b""])
    in_token = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return (
        data,
        starts,
        ends,
        np.searchsorted(starts, counts_to_bounds(text_lengths(texts) + 1)),
    )


def casefold_texts(texts: list[bytes]) -> list[bytes]:
    """Apply Unicode case folding to each text."""
    return [
        (
            text.lower()
            if text.isascii()
            else text.decode(errors="replace").casefold().encode()
        )
        for text in texts
    ]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span ``data[start:end]`` in eight-byte chunks."""
    chunks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & low_bytes_mask(lengths))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_tail)
        offsets = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
        tail = chunks[starts[span_indices] + offsets] & low_bytes_mask(
            lengths[span_indices] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail + mix64(offsets.view(np.uint64))), counts_to_bounds(n_tail)[:-1]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes. The result is indexed by window start."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as overlapping little-endian integers, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def low_bytes_mask(n_bytes: np.ndarray | int) -> np.ndarray:
    """Return a bitmask for the low ``n_bytes`` bytes of a 64-bit value."""
    return _LOW_BYTE_MASKS.take(n_bytes, mode="clip")


def text_lengths(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given consecutive group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start

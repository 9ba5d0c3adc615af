"""Minimizer-based bucketing of fixed-length substrings, so that equal substrings always share a bucket.

A *window* is the fixed-length substring at a given position. Its *anchor* (minimizer) is the minimum hash of
its substrings of a given shorter length. Equal windows have equal anchors, and adjacent windows usually share
an anchor, so a whole *run* of windows can be shuffled to one bucket as a single text segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from changestats.llm.batches import block_ranges
from changestats.llm.tokens import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    is_run_start,
    text_lengths,
    low_bytes_mask,
    mix64,
    sliding_uint64_view,
    counts_to_group_ids,
    concat_ranges,
)

# Long texts are hashed in slices of this many windows, to bound memory use regardless of text length.
SLICE_WINDOWS = 2**16
# Only periodic text produces longer runs. Splitting them bounds the segment size.
MAX_RUN_WINDOWS = 512


class AnchorRuns(NamedTuple):
    """Runs of windows: all windows starting in ``[start, end)`` of text ``text_no`` share ``anchor``."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    # Whether the anchor substring repeats within the run. If it does not, the run's windows are all distinct.
    recurs: np.ndarray

    def take(self, selection: np.ndarray) -> AnchorRuns:
        return AnchorRuns(*(field[selection] for field in self))


def compute_anchor_runs(
    texts: list[bytes], window: int, anchor_bytes: int
) -> AnchorRuns:
    """Assign each window of the texts to exactly one run. A text's runs do not depend on the other texts."""
    window_counts = np.maximum(text_lengths(texts) - window + 1, 0)
    text_no, offset, end = _split_ranges(
        np.zeros_like(window_counts), window_counts, SLICE_WINDOWS
    )
    block_runs = [AnchorRuns(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))]
    for block_start, block_end in block_ranges(end - offset + window, SLICE_WINDOWS):
        slices = [
            texts[text_no[i]][offset[i] : end[i] + window - 1]
            for i in range(block_start, block_end)
        ]
        runs = _compute_slice_runs(slices, window, anchor_bytes)
        i = runs.text_no + block_start
        block_runs.append(
            runs._replace(
                text_no=text_no[i],
                start=runs.start + offset[i],
                end=runs.end + offset[i],
            )
        )
    runs = AnchorRuns(*map(np.concatenate, zip(*block_runs)))
    run_no, start, end = _split_ranges(runs.start, runs.end, MAX_RUN_WINDOWS)
    return runs.take(run_no)._replace(start=start, end=end)


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``size`` and return each chunk's range index, start and end."""
    chunk_counts = -((starts - ends) // size)
    range_no = counts_to_group_ids(chunk_counts)
    chunk_starts = starts[range_no] + size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return range_no, chunk_starts, np.minimum(chunk_starts + size, ends[range_no])


def _compute_slice_runs(
    slices: list[bytes], window: int, anchor_bytes: int
) -> AnchorRuns:
    bounds = counts_to_bounds(text_lengths(slices))
    hashes = _substring_hashes(b"".join(slices), anchor_bytes)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)

    # Windows starting at or after this position in each slice cross into the next slice.
    valid_ends = bounds[1:] - window + 1
    is_start = is_run_start(anchors)
    is_start[bounds[:-1]] = is_start[valid_ends[:-1]] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(anchors))

    recurs = np.zeros(len(starts), bool)
    is_anchor_repeat = (hashes[window - anchor_bytes :] == anchors) & ~is_start
    recurs[np.searchsorted(starts, np.flatnonzero(is_anchor_repeat)) - 1] = True

    slice_no = np.searchsorted(bounds, starts, "right") - 1
    offset = bounds[slice_no]
    runs = AnchorRuns(
        slice_no, starts - offset, ends - offset, anchors[starts].view(np.int64), recurs
    )
    return runs.take(starts < valid_ends[slice_no])


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. A collision only puts different windows in the same bucket."""
    word_hashes = mix64(sliding_uint64_view(data) & low_bytes_mask(length))
    count = len(data) - length + 1
    hashes = word_hashes[max(length - 8, 0) :][:count].copy()
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in training documents.

An item allowed ``k`` edits is split into ``k + 1`` segments, at least one of which must match exactly.
Documents are scanned for these segments, and the text around each hit is verified with the bit-parallel
edit distance algorithm of Myers (1999). Thousands of items may share a segment, such as a prompt prefix,
so candidates with too many bigrams missing from the text are pruned first. The scan needs no shuffle.

A document may quote only part of an item, so each item's lines and sliding word windows are searched as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.llm.batches import Columns, block_ranges, map_texts, encode_utf8
from changestats.llm.columns import with_struct_fields
from changestats.llm.tables import stored, with_shuffle_join_hint
from changestats.llm.tokens import (
    NON_ALPHANUMERIC,
    HashIndex,
    Tokens,
    casefold_texts,
    is_run_start,
    concat_ranges,
    hash_ngrams,
    split,
)

_OUTPUT_COLS = ("benchmark_matches", "passage_matches")
_MATCHES_SCHEMA = ", ".join(
    f"{name} array<struct<item_id: bigint, distance: int, last_word: bigint>>"
    for name in _OUTPUT_COLS
)
# Maximum n-gram length used to look up a segment. Limits the number of passes over a text.
_LOOKUP_WORDS = 6
# A posting maps a segment hash (``piece``) to an item and the segment's word ``offset`` in that item.
_POSTING_DTYPE = np.dtype(
    [("piece", np.uint64), ("item_no", np.int64), ("offset", np.int64)]
)
# Approximate number of (hit, item) pairs per window verification batch. Limits memory usage.
_PAIRS_AT_ONCE = 2**13

Match = tuple[int | None, int, int]


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: up to ``error_percent`` of an item's words may be inserted, deleted or replaced.

    Items shorter than ``min_words`` words never match, since they occur by chance and are no evidence of leakage.
    The same thresholds apply to an item's passages: each line and each sliding window of ``window_words`` words.
    """

    error_percent: int = 20
    min_words: int = 8
    window_words: int = 13

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words at least 1"
            )
        if not self.min_words <= self.window_words <= 64:
            raise ValueError("window_words must be from min_words to 64")

    def max_edits(self, words: int) -> int:
        return words * self.error_percent // 100


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = 2**23,
) -> DataFrame:
    """Add ``benchmark_matches``: the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each match has the ``item_id``, the minimum word-level edit ``distance``, and the zero-based ``last_word``
    position of the first span at that distance. Matching ignores case and ASCII punctuation. Items are
    broadcast in blocks of about ``index_bytes``; each additional block costs one more scan.

    Also adds ``passage_matches``: items that match only by a passage rather than in full (see
    :class:`MatchTolerance`). Their ``distance`` and ``last_word`` refer to the closest passage.

    Null and empty texts on either side never match, and an empty benchmark produces no matches.
    Results depend only on a row's full text, so null ids and duplicate rows need no special handling. Duplicate
    items match once, identical texts with different ids match once per id, and items without an id are reported
    with a null id. Empty input returns no rows, and existing output columns are overwritten.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    ).distinct()
    num_blocks = (
        items.select(F.zeroifnull(F.sum(F.length("text") + 8))).first()[0]
        // index_bytes
        + 1
    )

    def build_matches_column(block_no: int) -> Column:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_no
        ).toArrow()
        index = BenchmarkIndex(
            block_items["item_id"].to_pylist(),
            block_items["text"].to_pylist(),
            tolerance,
        )
        return map_texts(index.search, _MATCHES_SCHEMA)

    if num_blocks == 1:
        return with_struct_fields(docs, build_matches_column(0))

    # Materialize only the few matching texts, block by block, so just one index is in memory at a time.
    digest = F.sha2(encode_utf8("text"), 256)

    def materialize_block_hits(block_no: int) -> DataFrame:
        scanned_df = with_struct_fields(
            docs.select("text"), build_matches_column(block_no)
        )
        return stored(
            scanned_df.where(is_contaminated())
            .select(digest.alias("digest"), *_OUTPUT_COLS)
            .distinct()
        )

    hits_df = reduce(
        DataFrame.unionByName, map(materialize_block_hits, range(num_blocks))
    )
    agg_exprs = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in _OUTPUT_COLS
    )
    matches_df = stored(hits_df.groupBy("digest").agg(*agg_exprs))
    keyed_df = docs.drop(*_OUTPUT_COLS).select(
        F.struct("*").alias("row"), digest.alias("digest")
    )
    return keyed_df.join(matches_df, "digest", "left").select(
        "row.*", *(F.coalesce(name, F.array()).alias(name) for name in _OUTPUT_COLS)
    )


def is_contaminated() -> Column:
    """Return a predicate for rows where :func:`find_contamination` found a full or partial match."""
    return F.size(F.concat(*_OUTPUT_COLS)) > 0


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    scanned_df = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, tolerance
    )
    return scanned_df.where(~is_contaminated()).select("row.*")


def drop_contaminated_by_original(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop rows that equal a contaminated row of ``originals`` or were derived from one by deleting lines.

    Deleting a line can leave fragments of an item that are too short to detect. A row is derived from an
    original if it has the same ``doc_id`` and a subset of its lines, so rows with a null id or text are kept.
    """
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    scanned_df = find_contamination(
        originals.select("doc_id", "text"), benchmark, tolerance
    )
    contaminated_df = stored(
        scanned_df.where(is_contaminated()).select(
            F.col("doc_id").alias("leak_id"), line_hashes.alias("leak_lines")
        )
    )
    join_condition = (F.col("row.doc_id") == F.col("leak_id")) & (
        F.size(F.array_except("lines", "leak_lines")) == 0
    )
    hashed_df = docs.select(F.struct("*").alias("row"), line_hashes.alias("lines"))
    return hashed_df.join(
        with_shuffle_join_hint(contaminated_df), join_condition, "left_anti"
    ).select("row.*")


class BenchmarkIndex:
    """Search index for full and passage-level matches of benchmark items."""

    def __init__(
        self, item_ids: list[int | None], texts: list[bytes], tolerance: MatchTolerance
    ) -> None:
        items_by_line = defaultdict(list)
        for item_no, text in enumerate(texts):
            for line in set(text.split(b"\n")) - {text}:
                items_by_line[line].append(item_no)
        self._item_ids = item_ids
        self._items_of_line = list(items_by_line.values())
        self._items = ItemIndex(list(range(len(texts))), texts, tolerance)
        self._lines = ItemIndex(
            list(range(len(items_by_line))), list(items_by_line), tolerance
        )
        self._windows = WindowIndex(texts, tolerance)

    def search(self, texts: list[bytes]) -> Columns:
        words = _tokenize(texts)
        full_matches = defaultdict(dict)
        partial_matches = defaultdict(dict)
        for text_no, item_no, *match in self._items.matches(words):
            full_matches[text_no][item_no] = match
        for text_no, item_no, *match in self._passage_matches(words):
            if item_no not in full_matches[text_no]:
                partial_matches[text_no][item_no] = min(
                    match, partial_matches[text_no].get(item_no, match)
                )
        columns = {name: [[] for _ in texts] for name in _OUTPUT_COLS}
        for name, matches_by_text in zip(_OUTPUT_COLS, (full_matches, partial_matches)):
            for text_no, matches_by_item in matches_by_text.items():
                columns[name][text_no] = _sort_matches(
                    {
                        (self._item_ids[i], *match)
                        for i, match in matches_by_item.items()
                    }
                )
        return columns

    def _passage_matches(self, words: Tokens) -> Iterator[tuple[int, int, int, int]]:
        yield from self._windows.matches(words)
        for text_no, line_no, *match in self._lines.matches(words):
            yield from (
                (text_no, item_no, *match) for item_no in self._items_of_line[line_no]
            )


class WindowIndex:
    """Index of the items' sliding word windows. Overlapping windows share segments, so there is one posting per word."""

    def __init__(self, texts: list[bytes], tolerance: MatchTolerance) -> None:
        items = _tokenize(texts)
        self._width = tolerance.window_words
        self._items = items.where((items.counts() >= self._width)[items.owners()])
        self._max_edits = tolerance.max_edits(self._width)
        self._piece_words = self._width // (self._max_edits + 1)
        segments = self._items.ngrams(self._piece_words)
        order = np.argsort(segments.hashes)
        self._postings = concat_ranges(self._items.bounds[:-1], segments.counts())[
            order
        ]
        self._pieces = HashIndex(segments.hashes)
        self._bounds = np.append(
            np.searchsorted(segments.hashes[order], self._pieces.hashes), len(order)
        )

    def matches(self, words: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text_no, item_no, distance, last_word) for at least the best window match per text and item."""
        hits, segment_nos = self._pieces.find(
            hash_ngrams(words.hashes, self._piece_words)
        )
        counts = self._bounds[segment_nos + 1] - self._bounds[segment_nos]
        for start, end in block_ranges(counts, _PAIRS_AT_ONCE):
            postings = self._postings[
                concat_ranges(self._bounds[segment_nos[start:end]], counts[start:end])
            ]
            verified = self._verified(
                words, np.repeat(hits[start:end], counts[start:end]), postings
            )
            verified = verified[:, np.lexsort(verified[::-1])]
            yield from zip(
                *verified[
                    :, is_run_start(verified[0]) | is_run_start(verified[1])
                ].tolist()
            )

    def _verified(
        self, words: Tokens, hits: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        """Verify each hit at every segment offset in a window. Return an array with one column per match."""
        text_nos = np.searchsorted(words.bounds, hits, "right") - 1
        item_nos = np.searchsorted(self._items.bounds, postings, "right") - 1
        offsets = np.arange(self._max_edits + 1) * self._piece_words
        pair_nos, segment_nos = np.nonzero(
            _is_within_text(
                self._items, item_nos, postings[:, None] - offsets, self._width
            )
        )
        windows = self._items.hashes[
            (postings[pair_nos] - offsets[segment_nos])[:, None]
            + np.arange(self._width)
        ]
        regions = (hits[pair_nos] - offsets[segment_nos])[:, None] + np.arange(
            -self._max_edits, self._width + self._max_edits
        )
        text_nos = text_nos[pair_nos]
        item_nos = item_nos[pair_nos]
        # Pad positions outside the text with zero, a sentinel hash that represents no word.
        region_hashes = words.hashes.take(regions, mode="clip") * _is_within_text(
            words, text_nos, regions, 1
        )
        distances, ends = best_matches(windows, region_hashes)
        candidates = np.stack(
            [
                text_nos,
                item_nos,
                distances,
                regions[:, 0] + ends - words.bounds[text_nos],
            ]
        )
        return candidates[:, distances <= self._max_edits]


class ItemIndex:
    """Inverted index of benchmark item segments, keyed by the hash of each segment's leading words."""

    def __init__(
        self, item_ids: list[int | None], texts: list[bytes], tolerance: MatchTolerance
    ) -> None:
        self._item_ids = item_ids
        self._items = _tokenize(texts)
        self._tolerance = tolerance
        self._pairs = self._items.ngrams(2)
        self._lookup_lengths: set[int] = set()
        postings = []
        for item_no in np.flatnonzero(
            self._items.counts() >= tolerance.min_words
        ).tolist():
            words = self._items.of(item_no)
            num_segments = tolerance.max_edits(len(words)) + 1
            length = min(len(words) // num_segments, _LOOKUP_WORDS)
            hashes, offsets = hash_ngrams(words, length), (
                i * len(words) // num_segments for i in range(num_segments)
            )
            postings += [(hashes[offset], item_no, offset) for offset in offsets]
            self._lookup_lengths.add(length)
        self._postings = np.sort(np.array(postings, _POSTING_DTYPE))
        self._pieces = HashIndex(self._postings["piece"])
        self._bounds = np.append(
            np.searchsorted(self._postings["piece"], self._pieces.hashes), len(postings)
        )

    def search(self, texts: list[bytes]) -> Columns:
        matches_by_text: list[set] = [set() for _ in texts]
        for text_no, *match in self.matches(_tokenize(texts)):
            matches_by_text[text_no].add(tuple(match))
        return {"benchmark_matches": list(map(_sort_matches, matches_by_text))}

    def matches(self, words: Tokens) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (text_no, item_id, distance, last_word) for every full-item match."""
        for text_no, hits in self._hits(words).items():
            yield from (
                (text_no, *match) for match in self._verified(words.of(text_no), hits)
            )

    def _hits(self, words: Tokens) -> dict[int, dict[int, list[int]]]:
        """Return the word positions of segment hits, grouped by text and segment hash."""
        hits = defaultdict(lambda: defaultdict(list))
        for length in self._lookup_lengths:
            ngrams = words.ngrams(length)
            hit_indices, _ = self._pieces.find(ngrams.hashes)
            text_nos = np.searchsorted(ngrams.bounds, hit_indices, "right") - 1
            positions = hit_indices - ngrams.bounds[text_nos]
            for text_no, position, segment in zip(
                text_nos.tolist(),
                positions.tolist(),
                ngrams.hashes[hit_indices].tolist(),
            ):
                hits[text_no][segment].append(position)
        return hits

    def _verified(
        self, text: np.ndarray, hits: dict[int, list[int]]
    ) -> Iterator[tuple[int | None, int, int]]:
        """Yield the verified matches for one text. Items are aligned one at a time to avoid O(hits * items) memory."""
        segments_by_item = defaultdict(list)
        for segment, item_no, offset in self._plausible_postings(
            text, np.array(list(hits), np.uint64)
        ).tolist():
            segments_by_item[item_no].append((segment, offset))
        for item_no, segments in segments_by_item.items():
            item = self._items.of(item_no).tolist()
            max_edits = self._tolerance.max_edits(len(item))
            starts = {
                position - offset
                for segment, offset in segments
                for position in hits[segment]
            }
            distance, last_word = min(
                best_match(item, text[start:end].tolist(), start)
                for start, end in _merge_candidate_regions(starts, len(item), max_edits)
            )
            if distance <= max_edits:
                yield self._item_ids[item_no], distance, last_word

    def _plausible_postings(self, text: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Return the segments' postings, pruned by bigram overlap with the text. An edit breaks at most two bigrams."""
        segment_nos = np.searchsorted(self._pieces.hashes, segments)
        postings = self._postings[
            concat_ranges(
                self._bounds[segment_nos],
                self._bounds[segment_nos + 1] - self._bounds[segment_nos],
            )
        ]
        item_nos, inverse_indices = np.unique(postings["item_no"], return_inverse=True)
        bigrams = self._pairs.take(item_nos)
        matched_indices, _ = HashIndex(hash_ngrams(text, 2)).find(bigrams.hashes)
        missing_counts = bigrams.counts() - np.diff(
            np.searchsorted(matched_indices, bigrams.bounds)
        )
        return postings[
            (missing_counts <= 2 * self._tolerance.max_edits(bigrams.counts() + 1))[
                inverse_indices
            ]
        ]


def best_match(
    pattern: Sequence[int], text: Sequence[int], start_position: int = 0
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the earliest end of such a span.

    The current column of the distance matrix is encoded as two bit vectors, for vertical deltas of +1 and -1.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, start_position - 1)
    for position, symbol in enumerate(text, start_position):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, position)
    return best


def best_matches(
    patterns: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`best_match` row-wise over ``patterns`` and ``texts``. Patterns are limited to 64 symbols."""
    count, length = patterns.shape
    row_bits = np.uint64(1) << np.arange(length, dtype=np.uint64)
    vert_pos = ~np.zeros(count, np.uint64)
    vert_neg = np.zeros(count, np.uint64)
    distance = np.full(count, length)
    best, ends = distance.copy(), np.full(count, -1)
    for position, symbols in enumerate(texts.T):
        match_mask = (patterns == symbols[:, None]) @ row_bits
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + (horiz_pos & row_bits[-1] > 0) - (horiz_neg & row_bits[-1] > 0)
        )
        vert_pos = horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)
        vert_neg = horiz_pos << 1 & diag_zero
        ends[distance < best] = position
        best = np.minimum(best, distance)
    return best, ends


def _is_within_text(
    words: Tokens, text_nos: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Check whether the ``length``-word span at each start is within the bounds of its row's text."""
    return (starts >= words.bounds[text_nos, None]) & (
        starts + length <= words.bounds[text_nos + 1, None]
    )


def _sort_matches(matches: set[Match]) -> list[Match]:
    return sorted(matches, key=lambda match: (match[0] is not None, match))


def _tokenize(texts: list[bytes]) -> Tokens:
    return split(casefold_texts(texts), NON_ALPHANUMERIC)


def _merge_candidate_regions(
    starts: set[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the text ranges to verify, merging overlaps so that no word is scanned twice."""
    sorted_starts = sorted(starts)
    region_start = sorted_starts[0]
    for start, next_start in zip(sorted_starts, [*sorted_starts[1:], None]):
        if next_start is None or next_start - start > length + 2 * max_edits:
            yield max(region_start - max_edits, 0), start + length + max_edits
            region_start = next_start

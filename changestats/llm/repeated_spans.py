"""Exact substring deduplication using a distributed suffix array.

A single array over the whole corpus would shuffle about 100 bytes per byte of text. Only suffixes that
start with the same window need to be adjacent, so the array is built in independent buckets:

1. Bucket suffixes by the anchor of their first window (see :mod:`changestats.llm.anchors`). If a bucket
   has only one run of suffixes, there is nothing to compare, so that run's text is not shuffled.
2. Shuffle the remaining runs as text segments. Identical segments are combined before the shuffle, and
   buckets that are still too large are split using longer anchors.
3. Sort each bucket's suffixes with the difference-cover algorithm and compare adjacent prefixes byte by
   byte to find the first occurrence of each window. Remove all other occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.llm.anchors import AnchorRuns, compute_anchor_runs
from changestats.llm.batches import (
    Columns,
    block_ranges,
    select_corpus_texts,
    map_blocks,
    encode_utf8,
)
from changestats.llm.columns import with_struct_fields
from changestats.llm.suffix_array import suffix_array
from changestats.llm.tables import stored, with_shuffle_join_hint
from changestats.llm.tokens import (
    counts_to_bounds,
    is_run_start,
    text_lengths,
    concat_ranges,
)
from changestats.storage import prepare_lookup

# Small buckets are batched into one suffix array of about this size.
_SORT_BATCH_SIZE = 2**16

_SEGMENT_SCHEMA = "anchor bigint, doc_id bigint, start int, text binary"
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. Substrings are matched against
    the original input and never cross documents. Adds ``removed_spans``, the maximal removed ranges
    ``[start, end)`` of the UTF-8 text, and ``kept_bytes``, which is binary because a removal may split a
    multi-byte character. ``max_bucket_bytes`` (at most 1 MiB) limits how much text must be sorted together
    and does not affect the result.

    Nothing is removed from null, empty or short texts, or from rows with a null id. Long texts are spread
    over many buckets. Among identical texts the one with the smallest id is kept, while duplicate rows all
    get the same result. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    if min_bytes < 2 or max_bucket_bytes > 2**20:
        raise ValueError(
            "min_bytes must be at least 2, and max_bucket_bytes at most 1 MiB"
        )
    texts = select_corpus_texts(docs).where(F.length("text") >= min_bytes)
    anchor_bytes = max(min_bytes // 3, 1)

    unique_spans = stored(
        _merge_spans(_find_unique_anchor_runs(texts, min_bytes, anchor_bytes))
    )
    segments = _extract_candidate_segments(texts, unique_spans, min_bytes, anchor_bytes)
    buckets = _in_bounded_buckets(segments, min_bytes, anchor_bytes, max_bucket_bytes)
    first_occurrences = (
        buckets.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_occurrences, window=min_bytes),
            "doc_id bigint, start int, end int",
        )
    )
    edges_by_doc = (
        unique_spans.unionByName(_merge_spans(first_occurrences))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("edges")).alias("removed_spans"))
    )
    # Store the first-occurrence edges under an output column name to avoid colliding with an input column.
    joined = docs.drop("removed_spans").join(
        with_shuffle_join_hint(edges_by_doc), "doc_id", "left"
    )
    edges = F.when(F.col("doc_id").isNotNull(), F.coalesce("removed_spans", F.array()))
    return with_struct_fields(
        joined, _remove_duplicate_windows(encode_utf8("text"), edges, min_bytes)
    )


def _find_unique_anchor_runs(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Find runs whose anchor occurs only once in the corpus, which guarantees that their windows are unique."""

    def extract_runs(block: pa.RecordBatch) -> Columns:
        runs = compute_anchor_runs(block["text"].to_pylist(), window, anchor_bytes)
        return {
            **runs._asdict(),
            "doc_id": block["doc_id"].take(runs.text_no),
            "span": runs.start << 32 | runs.end,
        }

    return (
        map_blocks(
            texts,
            extract_runs,
            "anchor bigint, doc_id bigint, span bigint, recurs boolean",
        )
        .groupBy("anchor")
        .agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("occurrences"),
            F.min("doc_id").alias("doc_id"),
            F.min("span").alias("span"),
        )
        .where("occurrences = 1")
        .selectExpr(
            "doc_id", "int(span >> 32) AS start", "int(span & 4294967295) AS end"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans per document into sorted ``edges`` (alternating starts and ends). Spans must be disjoint."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    edges = F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    return spans.groupBy("doc_id").agg(F.sort_array(edges).alias("edges"))


def _extract_candidate_segments(
    texts: DataFrame, unique_spans: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Extract the text segment of each run not covered by ``unique_spans``."""

    def extract_segments(block: pa.RecordBatch) -> Columns:
        texts = block["text"].to_pylist()
        runs = compute_anchor_runs(texts, window, anchor_bytes)
        text_indices = pc.list_parent_indices(block["edges"]).to_numpy()
        edges = text_indices << 32 | block["edges"].flatten().to_numpy()
        is_candidate = (
            np.searchsorted(edges, runs.text_no << 32 | runs.start, "right") % 2 == 0
        )
        return _pieces(block, texts, runs.take(is_candidate), window)

    joined = texts.join(with_shuffle_join_hint(unique_spans), "doc_id", "left")
    with_edges = joined.withColumn("edges", F.coalesce("edges", F.array()))
    candidate_docs = with_edges.where(
        F.col("edges") != F.array(F.lit(0), F.length("text") - window + 1)
    )
    return map_blocks(
        candidate_docs.withColumn("start", F.lit(0)), extract_segments, _SEGMENT_SCHEMA
    )


def _in_bounded_buckets(
    segments: DataFrame, window: int, anchor_bytes: int, max_bytes: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split oversized buckets using progressively longer anchors.

    Terminates at the latest when the anchor covers the whole window, since each bucket then holds a single string.
    """
    bounded_buckets = []
    while True:
        earliest = segments.groupBy("anchor", "text").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        segments = stored(
            earliest.select("anchor", "place.*", "text", F.length("text").alias("size"))
        )
        oversized = stored(
            segments.groupBy("anchor")
            .agg(F.sum("size").alias("size"))
            .where(F.col("size") > max_bytes)
        )
        if anchor_bytes == window or oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_buckets, segments).drop("size")
        oversized = prepare_lookup(oversized.select("anchor"))
        bounded_buckets.append(segments.join(oversized, "anchor", "left_anti"))
        anchor_bytes = (anchor_bytes + window + 1) // 2
        subdivide = partial(
            _subdivide_segments, window=window, anchor_bytes=anchor_bytes
        )
        segments = map_blocks(
            segments.join(oversized, "anchor", "left_semi"), subdivide, _SEGMENT_SCHEMA
        )


def _subdivide_segments(
    block: pa.RecordBatch, window: int, anchor_bytes: int
) -> Columns:
    texts = block["text"].to_pylist()
    return _pieces(
        block, texts, compute_anchor_runs(texts, window, anchor_bytes), window
    )


def _pieces(
    block: pa.RecordBatch, texts: list[bytes], runs: AnchorRuns, window: int
) -> Columns:
    spans = zip(runs.text_no.tolist(), runs.start.tolist(), runs.end.tolist())
    return {
        "anchor": runs.anchor,
        "doc_id": block["doc_id"].take(runs.text_no),
        "start": block["start"].to_numpy()[runs.text_no] + runs.start,
        "text": [
            texts[text_idx][start : end + window - 1] for text_idx, start, end in spans
        ],
    }


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offset ranges where windows occur for the first time. Segments must be sorted by anchor."""
    for buckets in _rebatch_by_bucket(batches):
        segments = buckets.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        segment_idx, start, end = _find_first_window_ranges(
            segments["text"].to_pylist(), window
        )
        offset = segments["start"].to_numpy()[segment_idx]
        columns = [
            segments["doc_id"].take(segment_idx),
            (offset + start).astype("i4"),
            (offset + end).astype("i4"),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(is_run_start(batch["anchor"].to_numpy()))
        sizes = np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), starts)
        for first, end in block_ranges(sizes[:-1], _SORT_BATCH_SIZE):
            yield batch[starts[first] : starts[end]]
        pending = [batch[starts[-1] :]]
    yield from pending


def _find_first_window_ranges(
    segments: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each first-occurrence range. Segments must be in corpus order."""
    text = b"".join(segments)
    lengths = text_lengths(segments)
    bounds = counts_to_bounds(lengths)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(bounds[:-1], lengths - window + 1)] = True

    suffixes = suffix_array(text)
    suffixes = suffixes[is_window_start[suffixes]]
    prefixes = np.ndarray(len(text) - window + 1, f"S{window}", text, strides=(1,))[
        suffixes
    ]
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start(prefixes)))] = (
        True
    )

    edges = np.flatnonzero(np.diff(is_first, prepend=False))
    segment_idx = np.searchsorted(bounds, edges[0::2], "right") - 1
    return (
        segment_idx,
        edges[0::2] - bounds[segment_idx],
        edges[1::2] - bounds[segment_idx],
    )


def _remove_duplicate_windows(
    text: Column, first_occurrence_edges: Column, window: int
) -> Column:
    """Remove windows that start outside the first-occurrence ranges. Null edges leave the text unchanged."""
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct(
        [("removed_spans", pa.list_(span_type)), ("kept_bytes", pa.binary())]
    )

    def deduplicate_text(
        text: bytes, edges: list[int] | None
    ) -> tuple[list[tuple[int, int]], bytes]:
        gaps = [] if edges is None else [0, *sorted(edges), len(text) - window + 1]
        removed: list[int] = []
        for start, end in zip(gaps[0::2], gaps[1::2]):
            if start < end and removed and start <= removed[-1]:
                removed[-1] = end + window - 1
            elif start < end:
                removed += [start, end + window - 1]
        kept_bytes = b"".join(
            text[start:end]
            for start, end in zip([0, *removed[1::2]], [*removed[0::2], len(text)])
        )
        return list(zip(removed[0::2], removed[1::2])), kept_bytes

    def deduplicate_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return pa.array(
            list(map(deduplicate_text, texts.to_pylist(), edges.to_pylist())),
            result_type,
        )

    return F.arrow_udf(deduplicate_batch, _RESULT_SCHEMA)(text, first_occurrence_edges)

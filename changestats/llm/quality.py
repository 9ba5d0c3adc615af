"""Quality filtering with count-based heuristics and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.llm.batches import Columns, map_texts
from changestats.llm.columns import with_struct_fields
from changestats.llm.learning import (
    SparseRows,
    collect_examples,
    optimize_with_adam,
    fit_calibration,
    sample_labelled_documents,
    sigmoid,
)
from changestats.llm.tokens import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    Tokens,
    counts_to_bounds,
    text_lengths,
    low_bytes_mask,
    sliding_uint64_view,
    concat_ranges,
    split,
)

SYMBOLS = b"#*$%&|<>"
# Removing these bytes from UTF-8 text leaves one byte per code point.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WORDS = 5

# Word unigrams, word bigrams and byte trigrams are each hashed into 2 ** _FAMILY_BITS features.
_FAMILIES, _FAMILY_BITS = 3, 15
# Chunk size for counting the byte trigrams of long texts.
_SLICE_BYTES = 2**20
_NUM_FOLDS = 3

_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, quality double, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_quality: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear model over n-gram features that predicts the calibrated log-odds of good quality."""

    weights: np.ndarray
    bias: float

    def probabilities(
        self, texts: list[bytes], words: Tokens | None = None
    ) -> np.ndarray:
        return sigmoid(_extract_features(texts, words).dot(self.weights) + self.bias)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> QualityModel:
    """Train a text-only classifier on up to ``max_examples`` of ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    The model averages the logistic regressions from three-fold cross-validation and is calibrated on their
    out-of-fold margins. Null labels are ignored and duplicate rows count once. If either class has fewer
    than three examples, training is skipped and the model always predicts the smoothed positive rate,
    which is 0.5 when there are no examples.
    """
    features, targets = collect_examples(
        sample_labelled_documents(docs, labels, max_examples), _extract_features
    )
    n_pos, n_neg = targets.sum(), (1 - targets).sum()
    if min(n_pos, n_neg) < _NUM_FOLDS:
        return QualityModel(
            np.zeros(_FAMILIES << _FAMILY_BITS, np.float32),
            float(np.log((n_pos + 1) / (n_neg + 1))),
        )

    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % _NUM_FOLDS
    fold_models = [
        _fit_regression(features, targets, np.flatnonzero(fold_ids != fold))
        for fold in range(_NUM_FOLDS)
    ]
    out_of_fold_margins = np.choose(
        fold_ids, [features.dot(weights) + bias for weights, bias in fold_models]
    )
    slope, intercept = fit_calibration(out_of_fold_margins, targets)
    weights, bias = (np.mean(params, axis=0) for params in zip(*fold_models))
    return QualityModel(slope * weights, slope * float(bias[0]) + intercept)


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, the model's ``quality`` score (0 to 1) and a ``kept`` flag in a single scan.

    Words are split on ASCII whitespace. The statistics are ``n_words``; ``word_chars``, the code points in
    those words; ``n_symbols``, occurrences of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an
    earlier line; and ``n_repeat_words``, words covered by a 5-gram that occurs more than once.
    ``base_failed`` flags documents with too few words or too many repeated words. All other documents are
    kept if their score meets the threshold.

    Null and empty texts get zero counts and fail. Long texts are not truncated. Ids are not read, and
    duplicate rows get identical results. Empty input returns no rows, and existing columns with the output
    names are overwritten.
    """

    def assess_batch(texts: list[bytes]) -> Columns:
        words = split(texts)
        n_words = words.counts()
        n_repeat_words = _count_repeated_words(words)
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        quality = model.probabilities(texts, words)
        return {
            "n_words": n_words,
            "word_chars": [
                len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "quality": quality,
            "kept": ~failed & (quality >= thresholds.min_quality),
        }

    return with_struct_fields(docs, map_texts(assess_batch, _ASSESSMENT_SCHEMA))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns unchanged."""
    assessed = assess_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, thresholds
    )
    return assessed.where("kept").select("row.*")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    ngrams = words.ngrams(_REPEAT_WORDS)
    per_text_keys = ngrams.hashes + ngrams.owners().view(np.uint64)
    _, ngram_ids, counts = np.unique(
        per_text_keys, return_inverse=True, return_counts=True
    )
    starts = concat_ranges(words.bounds[:-1], ngrams.counts())[counts[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[starts + offset] = True
    return words.totals(is_repeated)


def _extract_features(texts: list[bytes], words: Tokens | None = None) -> SparseRows:
    """Return the square root of each hashed n-gram's relative frequency, so each feature family has unit L2 norm."""
    words = split(texts) if words is None else words

    def hash_features(family_idx: int, ngrams: Tokens) -> tuple[np.ndarray, np.ndarray]:
        return (
            ngrams.owners(),
            (ngrams.hashes >> 64 - _FAMILY_BITS).view(np.int64)
            | family_idx << _FAMILY_BITS,
        )

    bigrams = words.ngrams(2)
    families = chain(
        [hash_features(0, words), hash_features(1, bigrams)],
        (hash_features(2, trigrams) for trigrams in _byte_trigrams(texts)),
    )
    rows = SparseRows.counted(families, len(texts))
    family_sizes = np.array([words.counts(), bigrams.counts(), text_lengths(texts)])
    return rows._replace(
        values=np.sqrt(
            rows.values / family_sizes[rows.features >> _FAMILY_BITS, rows.row_nos()]
        )
    )


def _byte_trigrams(texts: list[bytes]) -> Iterator[Tokens]:
    """Yield one trigram per byte, in chunks. Each text is padded with two newlines so no trigram spans two texts."""
    uint64_view = sliding_uint64_view(b"\n\n".join([*texts, b""]))
    bounds = counts_to_bounds(text_lengths(texts))
    for chunk_start in range(0, bounds[-1], _SLICE_BYTES):
        chunk_bounds = bounds.clip(chunk_start, chunk_start + _SLICE_BYTES)
        starts = concat_ranges(
            chunk_bounds[:-1] + 2 * np.arange(len(texts)), np.diff(chunk_bounds)
        )
        yield Tokens(
            (uint64_view[starts] & low_bytes_mask(3)) * GOLDEN_RATIO_64,
            chunk_bounds - chunk_start,
        )


def _fit_regression(
    features: SparseRows, labels: np.ndarray, train_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with an L2 penalty and return its weights and bias."""
    weights = np.zeros(_FAMILIES << _FAMILY_BITS, np.float32)
    bias = np.log([labels[train_indices].mean() / (1 - labels[train_indices].mean())])

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        batch = features.take(batch_indices)
        errors = (sigmoid(batch.dot(weights) + bias) - labels[batch_indices]) / len(
            batch_indices
        )
        loss_grad = np.bincount(
            batch.features, errors[batch.row_nos()] * batch.values, len(weights)
        ).astype(np.float32)
        return [
            loss_grad + weights * (0.02 / len(train_indices)),
            errors.sum(keepdims=True),
        ]

    optimize_with_adam(
        [weights, bias], compute_gradients, train_indices, steps=150, rate=0.2
    )
    return weights, bias

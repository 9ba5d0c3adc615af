"""Shared training utilities for text classifiers: bounded sampling, sparse rows, gradient descent and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.llm.batches import Columns, select_corpus_texts, map_blocks
from changestats.llm.tokens import (
    counts_to_bounds,
    is_run_start,
    counts_to_group_ids,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """Feature vectors in CSR format; row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls, chunks: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int
    ) -> SparseRows:
        """Build a feature count matrix with ``num_rows`` rows. Feature indices must be below 2 ** 32.

        Each chunk is a (row indices, feature indices) pair of occurrences. Chunks are counted one at a time.
        """
        chunk_counts = [
            np.unique(row_nos << 32 | features, return_counts=True)
            for row_nos, features in chunks
        ]
        keys, counts = map(np.concatenate, zip(*chunk_counts))
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(is_run_start(keys[order]))
        unique_keys = keys[order[starts]]
        bounds = np.searchsorted(unique_keys, np.arange(num_rows + 1) << 32)
        return cls(
            unique_keys & 0xFFFFFFFF, np.add.reduceat(counts[order], starts), bounds
        )

    def row_nos(self) -> np.ndarray:
        return counts_to_group_ids(np.diff(self.bounds))

    def take(self, row_nos: np.ndarray) -> SparseRows:
        counts = self.bounds[row_nos + 1] - self.bounds[row_nos]
        entry_indices = concat_ranges(self.bounds[row_nos], counts)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            counts_to_bounds(counts),
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per stored entry."""
        sums = np.zeros((len(self.bounds) - 1, *terms.shape[1:]))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(terms, self.bounds[nonempty_rows], axis=0)
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.features] * self.values)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``doc_id``, binary ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. If a document
    has multiple labels, the maximum is used.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.max(F.col("label").cast("int")).alias("label"))
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return select_corpus_texts(docs).join(F.broadcast(sampled_labels), "doc_id")


def collect_examples(
    sample: DataFrame, featurize: Callable[[list[bytes]], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Featurize :func:`sample_labelled_documents` output on executors and collect features and labels, sorted by id."""

    def featurize_block(block: pa.RecordBatch) -> Columns:
        rows = featurize(block["text"].to_pylist())
        return {
            "doc_id": block["doc_id"],
            "label": block["label"],
            "features": pa.ListArray.from_arrays(
                rows.bounds, rows.features.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                rows.bounds, rows.values.astype(np.float32)
            ),
        }

    schema = "doc_id bigint, label int, features array<int>, values array<float>"
    table = (
        map_blocks(sample, featurize_block, schema)
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    bounds = counts_to_bounds(pc.list_value_length(table["features"]).to_numpy())
    return SparseRows(features, values, bounds), table["label"].to_numpy().astype(float)


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[np.ndarray], Sequence[np.ndarray]],
    examples: np.ndarray,
    steps: int,
    rate: float,
    batch_size: int = 128,
) -> None:
    """Update ``parameters`` in place using Adam with learning rate decay, on seeded mini-batches of ``examples``."""
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(examples, min(batch_size, len(examples)), replace=False)
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, compute_gradients(batch), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            # The large epsilon keeps rare features from updating as fast as common ones.
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds, using Platt scaling (Platt, 1999).

    Targets are smoothed by class size, so the fit stays finite when the classes are separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # A quarter of the Gram matrix bounds the curvature of the loss, so these steps never overshoot.
    preconditioner = np.linalg.pinv(design_matrix.T @ design_matrix / 4)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += preconditioner @ (
            design_matrix.T @ (targets - sigmoid(design_matrix @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])

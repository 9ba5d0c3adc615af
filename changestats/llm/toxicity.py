"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short latent factor vector. The dot product of two terms' factors is their
interaction weight, so the model can learn that an insult is toxic when it co-occurs with the mention of
a group and harmless elsewhere, which a linear model cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.llm.batches import Columns, map_blocks, map_texts
from changestats.llm.columns import with_struct_fields
from changestats.llm.learning import (
    SparseRows,
    collect_examples,
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from changestats.llm.tables import stored
from changestats.llm.tokens import (
    NON_ALPHANUMERIC,
    HashIndex,
    Tokens,
    casefold_texts,
    locate_tokens,
    mix64,
    hash_spans,
)

# Prefixes of these byte lengths are also terms, so the model generalizes to other forms of a word.
_STEM_BYTES = (4, 6)
# Minimum G-test statistic (dependence on the label) for a term to be included in the vocabulary.
_MIN_TERM_SCORE = 12.0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute logits, with pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
        scaled = self.factors[rows.features] * rows.values[:, None]
        interactions = (rows.row_sums(scaled) ** 2).sum(axis=1) - rows.row_sums(
            (scaled**2).sum(axis=1)
        )
        return self.bias + rows.dot(self.weights) + interactions / 2

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int
    ) -> FactorizationMachine:
        """Minimize the logistic loss with L2 regularization. With ``rank`` 0 this is logistic regression."""
        prior = np.log([(labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)])
        model = cls(
            prior,
            np.zeros(n_features),
            np.random.default_rng(0).normal(0, 0.05, (n_features, rank)),
        )

        def gradients(indices: np.ndarray) -> list[np.ndarray]:
            batch = rows.take(indices)
            errors = (sigmoid(model.margins(batch)) - labels[indices]) / len(indices)
            row_indices = batch.row_nos()
            term_grads = errors[row_indices] * batch.values
            scaled = model.factors[batch.features] * batch.values[:, None]
            factor_grads = model.factors * (2.0 / len(labels))
            np.add.at(
                factor_grads,
                batch.features,
                term_grads[:, None] * (batch.row_sums(scaled)[row_indices] - scaled),
            )
            weight_grads = np.bincount(
                batch.features, term_grads, n_features
            ) + model.weights * (0.05 / len(labels))
            return [errors.sum(keepdims=True), weight_grads, factor_grads]

        if n_features:
            optimize_with_adam(
                [model.bias, model.weights, model.factors],
                gradients,
                np.arange(len(labels)),
                1500,
                0.1,
                256,
            )
        return model


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: HashIndex
    machine: FactorizationMachine

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.machine.margins(_extract_features(texts, self.vocabulary)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 4096,
    rank: int = 8,
) -> ToxicityModel:
    """Train a text-only model on at most ``max_examples`` of ``labels`` (``doc_id``, ``label`` 1 if toxic, else 0).

    Selection of the ``max_terms`` most informative terms and feature extraction run on the cluster; the
    model is then fitted to the resulting small matrix on the driver. Null labels are ignored and duplicate
    rows count once. Unless both classes are present, every text scores roughly the fraction of toxic
    examples, or 0.01 if there are no examples at all.
    """
    sample = stored(
        _deduplicate_sample(sample_labelled_documents(docs, labels, max_examples))
    )
    vocabulary = HashIndex(_select_informative_terms(sample, max_terms))
    rows, targets = collect_examples(
        sample, partial(_extract_features, vocabulary=vocabulary)
    )
    return ToxicityModel(
        vocabulary,
        FactorizationMachine.fit(rows, targets, len(vocabulary.hashes), rank),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic.

    Terms are weighted by their frequency over the full text, regardless of length. Null and empty texts
    score the same as a text with no vocabulary terms. Ids are not read, and duplicate rows get the same
    score. Empty input returns no rows. An existing ``toxicity`` column is overwritten.
    """
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: {"toxicity": model.probabilities(texts)}, "toxicity double"
        ),
    )


def _extract_terms(texts: list[bytes]) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the word tokens, plus the text index and hash of every term (word or stem)."""
    data, starts, ends, bounds = locate_tokens(casefold_texts(texts), NON_ALPHANUMERIC)
    words = Tokens(hash_spans(data, starts, ends), bounds)
    word_text_indices = words.owners()
    text_indices = [word_text_indices]
    hashes = [words.hashes]
    for stem_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(ends - starts > stem_bytes)
        text_indices.append(word_text_indices[long_words])
        hashes.append(
            mix64(hash_spans(data, starts[long_words], starts[long_words] + stem_bytes))
        )
    return words, np.concatenate(text_indices), np.concatenate(hashes)


def _extract_features(texts: list[bytes], vocabulary: HashIndex) -> SparseRows:
    """Compute log-scaled vocabulary term counts per 200 words, smoothed so one word cannot dominate a short text."""
    words, text_indices, hashes = _extract_terms(texts)
    match_positions, features = vocabulary.find(hashes)
    rows = SparseRows.counted([(text_indices[match_positions], features)], len(texts))
    return rows._replace(
        values=np.log1p(rows.values * 200 / (words.counts()[rows.row_nos()] + 100))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates by word trigram MinHash, so words in a heavily duplicated text do not appear predictive."""

    def add_signature(block: pa.RecordBatch) -> Columns:
        words = _extract_terms(block["text"].to_pylist())[0]
        trigrams = words.ngrams(3)
        signatures = [
            trigrams.of(i).min() if count else words.of(i).sum()
            for i, count in enumerate(trigrams.counts())
        ]
        return {
            **dict(zip(block.schema.names, block.columns)),
            "signature": np.array(signatures).view(np.int64),
        }

    with_signatures = map_blocks(
        sample, add_signature, "doc_id bigint, text binary, label int, signature bigint"
    )
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    return (
        with_signatures.groupBy("signature", "label")
        .agg(first_doc)
        .select("first.*", "label")
    )


def _select_informative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the hashes of the terms most associated with the label, ranked by G-test statistic."""

    def count_doc_frequencies(block: pa.RecordBatch) -> Columns:
        _, text_indices, hashes = _extract_terms(block["text"].to_pylist())
        terms, term_indices = np.unique(hashes, return_inverse=True)
        doc_terms = SparseRows.counted([(text_indices, term_indices)], len(block))
        is_toxic = block["label"].to_numpy()[doc_terms.row_nos()] == 1
        toxic, clean = (
            np.bincount(doc_terms.features[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        return {"term": terms.view(np.int64), "toxic": toxic, "clean": clean}

    toxic_fraction = sample.select(F.avg("label")).first()[0]
    if toxic_fraction in (None, 0, 1):
        return np.zeros(0, np.uint64)
    doc_frequency = F.col("toxic") + F.col("clean")
    g_statistic = 2 * sum(
        F.zeroifnull(
            F.col(count_col) * F.log(F.col(count_col) / (doc_frequency * class_prior))
        )
        for count_col, class_prior in (
            ("toxic", toxic_fraction),
            ("clean", 1 - toxic_fraction),
        )
    )
    top_terms = (
        map_blocks(
            sample, count_doc_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(g_statistic >= _MIN_TERM_SCORE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy().view(np.uint64)

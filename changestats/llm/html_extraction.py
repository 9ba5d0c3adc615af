"""Main-text extraction: a decision tree classifies each text block of a page as content or boilerplate.

The features are the word count and link density of a block and its two neighbours (Kohlschütter, Fankhauser
and Nejdl, 2010), plus markup hints, since counts alone cannot distinguish a one-line paragraph
from a one-line ad. Pages are never shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from importlib.resources import files
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from changestats.llm.batches import Columns, map_texts
from changestats.llm.columns import with_struct_fields
from changestats.llm.decision_tree import DecisionTree, fit_tree
from changestats.llm.html_blocks import (
    FEATURES,
    BlockAttributes,
    compute_block_features,
    extract_text_blocks,
)

MAX_DEPTH = 8
# A split that explains only one labelled block would overfit to that block.
MIN_GAIN = 1.0


def default_block_classifier() -> DecisionTree:
    """Train a classifier on the bundled dataset of hand-labelled blocks from typical page layouts."""
    csv_text = (files(__package__) / "labelled_blocks.csv").read_text(encoding="utf-8")
    return _fit_block_classifier(csv.DictReader(csv_text.splitlines()))


def train_block_classifier(
    blocks: DataFrame, max_blocks: int = 100_000
) -> DecisionTree:
    """Train a classifier on the first ``max_blocks`` rows of ``blocks``, ordered by ``page`` and ``block_no``.

    The other required columns are ``words``, ``link_words``, ``kind`` and ``region``, as in
    :class:`changestats.llm.html_blocks.BlockAttributes`, and the label ``is_main``. Rows with nulls are ignored,
    and empty input produces a tree that keeps every block.
    """
    labelled_df = (
        blocks.select("page", "block_no", *BlockAttributes._fields, "is_main")
        .dropna()
        .distinct()
    )
    return _fit_block_classifier(
        labelled_df.orderBy(*labelled_df.columns)
        .limit(max_blocks)
        .toArrow()
        .to_pylist()
    )


def extract_main_text(pages: DataFrame, classifier: DecisionTree) -> DataFrame:
    """Add ``text``: the blocks of each page's ``html`` that ``classifier`` keeps, in order, one per line.

    Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed to a
    single space. Scripts, styles, comments and hidden elements are always excluded.

    Null or empty pages, and pages without main text, produce an empty string. Long and deeply nested pages
    are parsed in full, in linear time. No other column is read, so duplicate rows get identical results.
    Empty input returns no rows, and an existing ``text`` column is overwritten.
    """

    def extract_batch(html_batch: list[bytes]) -> Columns:
        return {
            "text": [
                main_text(html.decode(errors="replace"), classifier)
                for html in html_batch
            ]
        }

    return with_struct_fields(pages, map_texts(extract_batch, "text string", "html"))


def main_text(html: str, classifier: DecisionTree) -> str:
    blocks = extract_text_blocks(html)
    blocks_with_features = zip(
        blocks, compute_block_features([block.shape for block in blocks])
    )
    return "\n".join(
        block.text
        for block, features in blocks_with_features
        if classifier.predict(features)
    )


def _fit_block_classifier(rows: Iterable[Mapping]) -> DecisionTree:
    features, labels = [], []
    for _, group in groupby(rows, key=lambda row: row["page"]):
        page_rows = list(group)
        features += compute_block_features(
            [
                BlockAttributes(
                    int(r["words"]), int(r["link_words"]), r["kind"], r["region"]
                )
                for r in page_rows
            ]
        )
        labels += [int(row["is_main"]) == 1 for row in page_rows]
    return fit_tree(
        np.array(features, float).reshape(-1, len(FEATURES)),
        np.array(labels, bool),
        MAX_DEPTH,
        MIN_GAIN,
    )

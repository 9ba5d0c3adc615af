"""Scanning texts for licence wordings through a positional index of rare words, with built-in functions only.

Each template is indexed under the two words of its key phrases that are rarest in the corpus. Where a
text has such a word, its postings say at which word each template would then start. A start that both
of a template's words agree on is verified against the key phrases. The index is part of the query
plan, so texts are never shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.llm.columns import let, with_struct_fields
from changestats.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

_POSTINGS_SCHEMA = (
    "map<string, array<struct<template_no: int, offset: int, rank: int>>>"
)
_TEMPLATES_SCHEMA = (
    "array<struct<name: string, label: string, "
    "words: array<struct<word: string, offset: int, is_key: boolean, weight: double>>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``license_matches``: every place where all key phrases of a template stand.

    A match has the ``start`` of the template in words from 0, the ``template``'s name, its ``label``, and a
    ``score``, the share of the template's words that are in place, weighted by their rarity. Matches are
    in order of their starts and may overlap. Words are compared with A-Z lower-cased and without ASCII
    punctuation. The texts are read twice, first to count how rare the templates' words are.

    Null and empty texts have no words and no matches, and work is linear in a text's length. Ids are
    not read, and repeated rows get equal results. Equally rare words are ranked by position. An empty
    table gives no rows, and columns named like the outputs are replaced.
    """
    rarity = inverse_document_frequencies(
        docs, {word for template in templates for word, _ in template.words()}
    )
    postings = _postings(templates, rarity)
    wordings = _typed_literal(
        [_serialize_template(template, rarity) for template in templates],
        _TEMPLATES_SCHEMA,
    )

    def scan(words: Column) -> Column:
        checked = F.transform(
            _find_candidates(words, postings),
            lambda found: _verified(
                words, found["start"], wordings[found["template_no"]]
            ),
        )
        matches = F.sort_array(F.filter(checked, lambda match: match.isNotNull()))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            matches.alias("license_matches"),
        )

    return with_struct_fields(docs, let(_tokenize(), scan))


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """How rare each word of the vocabulary is among all rows; always positive."""
    # Every row also counts for the empty word, which gives the number of rows in the same scan.
    present = F.array_append(
        F.array_intersect(_tokenize(), F.lit(sorted(vocabulary)).cast("array<string>")),
        "",
    )
    counts = dict(
        docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _postings(
    templates: Sequence[Template], rarity: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Only key words are indexed, so no match is lost. A single key word serves as both."""
    postings: dict[str, list[dict]] = {}
    for template_no, template in enumerate(templates):
        keys = sorted(
            (-rarity[word], offset, word)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        )
        for rank, (_, offset, word) in enumerate((keys * 2)[:2]):
            postings.setdefault(word, []).append(
                {"template_no": template_no, "offset": offset, "rank": rank}
            )
    return postings


def _serialize_template(template: Template, rarity: Mapping[str, float]) -> dict:
    total = sum(rarity[word] for word, _ in template.words())
    words = [
        {
            "word": word,
            "offset": offset,
            "is_key": is_key,
            "weight": rarity[word] / total,
        }
        for offset, (word, is_key) in enumerate(template.words())
    ]
    return {"name": template.name, "label": template.label, "words": words}


def _find_candidates(words: Column, postings: dict[str, list[dict]]) -> Column:
    """The ``template_no`` and ``start`` on which both rare words of a template agree."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)
    marked = F.transform(
        words, lambda word, position: F.when(word.isin(list(postings)), position)
    )

    def implied_starts(hits: Column, rank: int) -> Column:
        def from_hit(position: Column) -> Column:
            ranked = F.filter(
                index[words[position]], lambda posting: posting["rank"] == rank
            )
            return F.transform(
                ranked,
                lambda posting: F.struct(
                    posting["template_no"].alias("template_no"),
                    (position - posting["offset"]).alias("start"),
                ),
            )

        return F.flatten(F.transform(hits, from_hit))

    return let(
        F.filter(marked, lambda position: position.isNotNull()),
        lambda hits: _intersect_arrays(
            implied_starts(hits, 0), implied_starts(hits, 1)
        ),
    )


def _intersect_arrays(first: Column, second: Column) -> Column:
    """The common elements of two arrays without repeats. ``array_intersect`` would compare all pairs of structs."""
    return let(
        F.sort_array(F.concat(first, second)),
        lambda both: F.filter(
            both, lambda element, index: element == F.get(both, index + 1)
        ),
    )


def _verified(words: Column, start: Column, wording: Column) -> Column:
    """The match of a template at ``start``, or null if a key word is not in its place."""
    absent = F.filter(
        wording["words"],
        lambda one: ~F.get(words, start + one["offset"]).eqNullSafe(one["word"]),
    )
    score = F.aggregate(absent, F.lit(1.0), lambda score, one: score - one["weight"])
    match = F.struct(
        F.greatest(start, F.lit(0)).cast("bigint").alias("start"),
        wording["name"].alias("template"),
        wording["label"].alias("label"),
        score.alias("score"),
    )
    return F.when(~F.exists(absent, lambda one: one["is_key"]), match)

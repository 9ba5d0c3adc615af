"""Keyword search and facets over stored documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.json_fields import with_payload_fields
from changestats.functions.text import extract_terms
from changestats.operators.documents import filter_with_doc_id
from changestats.operators.ranking import top_per_group
from changestats.operators.records import ARRIVAL_ORDER
from changestats.storage import prepare_lookup, checkpoint_dataframe, written

TEXT_FIELDS = ("title", "comment")
FACETS = ("server_name", "type", "user", "log_type")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def _extract_string_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row of ``doc_id``, ``field_name`` and ``text`` per requested field that is a JSON string."""
    with_texts = with_payload_fields(
        documents, texts=lambda payload: F.array(*map(payload.string, fields))
    )
    text_by_field = F.map_from_arrays(F.lit(list(fields)), "texts")
    return with_texts.select(
        "doc_id", F.explode(text_by_field).alias("field_name", "text")
    ).dropna(subset="text")


def build_term_index(
    documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Build an inverted index with each term's ``frequency`` and ``first_position`` per document and field."""
    return (
        _extract_string_fields(documents, fields)
        .select(
            "doc_id",
            "field_name",
            F.posexplode(extract_terms(F.col("text"))).alias("position", "term"),
        )
        .groupBy("term", "doc_id", "field_name")
        .agg(
            F.count("*").alias("frequency"),
            F.min("position").cast("bigint").alias("first_position"),
        )
    )


def search_documents(
    searches: DataFrame,
    documents: DataFrame,
    limit: int = 10,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Return each search's top hits by BM25 score, among the documents that contain any of its terms.

    Scores equal to six decimals are treated as ties, so floating-point summation order cannot change a rank.
    """
    tokenized = with_payload_fields(
        documents,
        terms=lambda payload: extract_terms(
            F.concat_ws(" ", *map(payload.string, fields))
        ),
    )
    doc_terms = written(
        tokenized.select("doc_id", "terms", F.size("terms").alias("length"))
    )
    query_terms = searches.select(
        "search_id",
        F.explode(F.array_distinct(extract_terms(F.col("search_text")))).alias("term"),
    )
    postings = checkpoint_dataframe(
        doc_terms.select("doc_id", "length", F.explode("terms").alias("term"))
        .join(
            prepare_lookup(query_terms.select("term").distinct()), "term", "left_semi"
        )
        .groupBy("term", "doc_id", "length")
        .agg(F.count("*").alias("frequency"))
    )

    non_empty_docs = doc_terms.where(F.col("length") > 0)
    corpus_size = non_empty_docs.select(F.count("*")).scalar()
    avg_doc_length = non_empty_docs.select(F.avg("length")).scalar()
    doc_freq = F.col("holders")
    term_freq = F.col("frequency")
    idf = F.log1p((corpus_size - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)

    query_term_stats = query_terms.join(
        postings.groupBy("term").agg(F.count("*").alias("holders")), "term"
    )
    scores = (
        postings.join(prepare_lookup(query_term_stats), "term")
        .withColumn("term_score", idf * term_freq / (term_freq + length_norm))
        .groupBy("search_id", "doc_id")
        .agg(F.sum("term_score").alias("score"))
    )
    rank_order = [F.round("score", 6).desc(), F.asc("doc_id")]
    hits = top_per_group(scores, ["search_id"], rank_order, limit, "hit_rank")
    return hits.select("search_id", "hit_rank", "doc_id", "score")


def find_matching_changes(
    searches: DataFrame, records: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return ``search_id``, ``doc_id`` and the arrival columns of each record that contains all terms of a search.

    ``records`` may be a streaming DataFrame. The join key is each search's longest term, so a record is
    checked only against searches that it could match.
    """
    queries = searches.select(
        "search_id", extract_terms(F.col("search_text")).alias("wanted")
    ).where(F.size("wanted") > 0)
    longest_term = F.array_max(
        F.transform("wanted", lambda term: F.struct(F.length(term), term.alias("term")))
    )["term"]
    changes = filter_with_doc_id(
        records,
        terms=lambda payload: F.array_distinct(
            extract_terms(F.concat_ws(" ", *map(payload.string, fields)))
        ),
    )
    return (
        changes.select(
            "doc_id", *ARRIVAL_ORDER, "terms", F.explode("terms").alias("term")
        )
        .join(prepare_lookup(queries.withColumn("term", longest_term)), "term")
        .where(F.forall("wanted", lambda term: F.array_contains("terms", term)))
        .select("search_id", "doc_id", *ARRIVAL_ORDER)
    )


def index_facets(
    documents: DataFrame, facets: Sequence[str] = FACETS, limit: int = 10
) -> DataFrame:
    """Return each facet's most frequent string values and the number of documents with any other value."""
    value_counts = (
        _extract_string_fields(documents, facets)
        .groupBy(F.col("field_name").alias("facet"), F.col("text").alias("facet_value"))
        .agg(F.count("*").alias("document_count"))
    )
    totals = value_counts.groupBy("facet").agg(F.sum("document_count").alias("total"))
    top_values = (
        top_per_group(
            value_counts,
            ["facet"],
            [F.desc("document_count"), F.asc("facet_value")],
            limit,
            "facet_rank",
        )
        .groupBy("facet")
        .agg(
            F.collect_list(
                F.struct("facet_rank", "facet_value", "document_count")
            ).alias("values"),
            F.sum("document_count").alias("shown"),
        )
    )
    other_count = (F.col("total") - F.col("shown")).alias("other_count")
    return top_values.join(totals, "facet").select(
        "facet", F.inline("values"), other_count
    )

"""Predefined reports. Each runs one operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.llm.batches import encode_utf8
from changestats.llm.chat import format_conversations, messages_to_events
from changestats.llm.decontamination import find_contamination, is_contaminated
from changestats.llm.html_extraction import default_block_classifier, extract_main_text
from changestats.llm.license_templates import BASE_TEMPLATES
from changestats.llm.licenses import scan_licenses
from changestats.llm.line_dedup import remove_repeated_lines
from changestats.llm.mixing import MixConfig, plan_mix, repeating_weights
from changestats.llm.near_duplicates import find_near_duplicate_groups
from changestats.llm.quality import QualityModel, assess_quality, train_quality_model
from changestats.llm.repeated_spans import remove_repeated_spans
from changestats.llm.tables import read_corpus_table
from changestats.llm.toxicity import score_toxicity, train_toxicity_model

MIX_RECIPE = MixConfig(repeating_weights([3, 1, 2]), volume=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3
# A line that appears in at least this many documents is treated as boilerplate.
BOILERPLATE_MIN_DOCS = 5


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document when only the first occurrence of each 100-byte substring is kept."""
    spans = F.col("removed_spans")
    n_bytes = F.length(encode_utf8("text")).cast("bigint")
    return remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A deterministic 25% split is ``held_out`` of training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask that selects the assistant's messages."""
    return format_conversations(
        messages_to_events(read_corpus_table(spark, data_dir, "conversations"))
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text and removed line count after deduplicating line sequences and boilerplate."""
    n_lines = F.zeroifnull(F.regexp_count("text", F.lit("\n")) + 1).cast("bigint")
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", n_lines.alias("n_lines")
    )
    return remove_repeated_lines(docs, boilerplate_from=BOILERPLATE_MIN_DOCS).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "text",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum edit distance.

    Passage matches count as contamination, but their distance is used only if no item matches in full.
    """
    full_matches = F.col("benchmark_matches")
    passage_matches = F.col("passage_matches")
    matches = F.sort_array(F.concat(full_matches, passage_matches))
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        is_contaminated().alias("contaminated"),
        F.size(matches).cast("bigint").alias("n_items"),
        F.array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
        F.coalesce(
            F.array_min(full_matches["distance"]),
            F.array_min(passage_matches["distance"]),
        ).alias("min_distance"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix and how many times it is used."""
    plan = plan_mix(_read_documents(spark, data_dir), MIX_RECIPE)
    usage = plan.uses.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), F.count("*").alias("n_uses")
    )
    return plan.documents.join(usage, "doc_id", "left").fillna(0, ["taken", "n_uses"])


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, match positions for the three base templates, and best match score."""
    matches = F.col("license_matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in BASE_TEMPLATES]
        ),
    )

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(license_matches["label"])), ","
        )

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), default_block_classifier()
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, its probability of being high quality, and whether it is kept."""
    scored_docs = assess_quality(
        _read_documents(spark, data_dir), build_quality_model(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_docs.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    return train_quality_model(
        _read_documents(spark, data_dir), _read_labels(spark, data_dir, "quality")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )

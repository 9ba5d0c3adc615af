"""Build a training mix: quality filtering, line deduplication, near-duplicate removal, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last return the same columns as their input.

Every stage accepts nulls in any column, texts of any length and empty tables, and passes extra columns
through regardless of their names. Duplicate rows are kept or dropped together, and count once in the mix.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.llm.decontamination import (
    drop_contaminated,
    drop_contaminated_by_original,
)
from changestats.llm.line_dedup import drop_repeated_lines
from changestats.llm.mixing import mix_sources
from changestats.llm.near_duplicates import drop_near_duplicates
from changestats.llm.quality import drop_low_quality
from changestats.llm.queries import (
    BOILERPLATE_MIN_DOCS,
    MIX_RECIPE,
    build_quality_model,
)
from changestats.llm.tables import read_corpus_table
from changestats.session import build_session
from changestats.storage import new_work_dir, save_table, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the model, including null and empty texts.

    The model is trained on the labelled documents in ``data_dir``, so it does not depend on ``docs``.
    """
    return drop_low_quality(docs, build_quality_model(spark, data_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate line sequences and boilerplate, drop documents with no content left, and update ``n_chars``.

    Null and empty texts pass through unchanged, and a null text has a null ``n_chars``.
    """
    deduplicated = drop_repeated_lines(docs, boilerplate_from=BOILERPLATE_MIN_DOCS)
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or a null id are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one, before or after line deduplication.

    The benchmark is read from ``data_dir``. Null and empty texts never match it.
    """
    benchmark, originals = (
        read_corpus_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated_by_original(
        drop_contaminated(docs, benchmark), originals, benchmark
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its shard and position. Texts with no words are excluded."""
    return mix_sources(docs, MIX_RECIPE).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    Each stage's output is written as Parquet to the shared directory, then its intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables():
            docs = save_table(stage(spark, docs, data_dir), new_work_dir(spark, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the mix, with one subfolder per shard",
    )
    call = parser.parse_args()
    mix = (
        run(build_session(), call.input)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    mix.write.parquet(call.output, partitionBy="shard")

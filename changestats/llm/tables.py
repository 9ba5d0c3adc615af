"""Helpers for reading corpus tables and materializing intermediate results between operator steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestats.session import temporary_settings
from changestats.sources.tables import read_parquet
from changestats.storage import written

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, where they survive executor loss, and read them back.

    Spark cleans up the step's shuffle files immediately, so a job only needs enough disk for its largest step.
    """
    with temporary_settings(rows.sparkSession, _STEP_SETTINGS):
        return written(rows)


def with_shuffle_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so the plan is the same at any scale.

    Spark would otherwise estimate from file size, but ids and offsets are dozens of times larger in memory.
    """
    return rows.hint("merge")

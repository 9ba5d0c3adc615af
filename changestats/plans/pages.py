"""Queries on page edits, revisions and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestats.operators import pages, sketches
from changestats.sources.tables import read_table


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most edited pages of each website."""
    return pages.top_pages(read_table(spark, data_dir, "change_records"))


def heavy_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages (over 0.1% of all changes) without counting every page."""
    return sketches.find_heavy_hitter_pages(
        read_table(spark, data_dir, "change_records")
    )


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision back to its earliest ancestor in the log."""
    return pages.revision_chains(read_table(spark, data_dir, "change_records"))


def page_move_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rename to the page's final title."""
    return pages.page_move_targets(read_table(spark, data_dir, "change_records"))

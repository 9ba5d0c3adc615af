"""Parsing, validating and profiling raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changestats.jobs.loading import (
    TYPED_CHANGES_SCHEMA,
    load_by_id,
    load_typed_changes,
)
from changestats.operators import fields, payload_schema
from changestats.operators.records import POSITION_COLUMNS
from changestats.sources.schemas import REJECTED_RECORDS_SCHEMA
from changestats.sources.tables import read_parquet, read_table
from changestats.storage import new_work_dir


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label, website and document ID from each record, tolerating malformed JSON."""
    return fields.extract_fields(read_table(spark, data_dir, "change_records"))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into indexable and quarantined sets, and return the quarantined records."""
    work_dir = new_work_dir(spark, "split-rejects")
    load_by_id(
        read_table(spark, data_dir, "change_records"),
        f"{work_dir}/accepted",
        f"{work_dir}/quarantine",
    )
    return read_parquet(
        spark, f"{work_dir}/quarantine", REJECTED_RECORDS_SCHEMA
    ).select(*POSITION_COLUMNS, "reason", "payload")


def typed_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a typed table for analysis, partitioned by date."""
    work_dir = new_work_dir(spark, "typed-changes")
    load_typed_changes(
        read_table(spark, data_dir, "change_records"),
        f"{work_dir}/changes",
        f"{work_dir}/quarantine",
    )
    return read_parquet(spark, f"{work_dir}/changes", TYPED_CHANGES_SCHEMA).select(
        *StructType.fromDDL(TYPED_CHANGES_SCHEMA).names
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and type in the feed, with its first-seen and last-seen times."""
    return payload_schema.payload_field_profile(
        read_table(spark, data_dir, "change_records")
    )


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records in which a field's type differs from its first observed type."""
    return payload_schema.mapping_conflicts(
        read_table(spark, data_dir, "change_records")
    )

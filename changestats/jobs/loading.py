"""Load the raw log into plain Parquet tables and quarantine invalid records. Loads are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changestats.operators.fields import check_ids, split_rejects, parse_typed_changes
from changestats.operators.records import POSITION_COLUMNS
from changestats.sources.tables import append_missing
from changestats.storage import temporary_tables, written

TYPED_CHANGES_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, record_date date, change_id string, "
    "server_name string, change_type string, title string, user_name string, is_bot boolean, "
    "namespace_id bigint, old_length bigint, new_length bigint, event_ts timestamp"
)


def load_by_id(records: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write indexable records with their ``doc_id`` and quarantine the rest with a rejection ``reason``."""
    with temporary_tables():
        accepted_df, rejected_df = split_rejects(written(check_ids(records.distinct())))
        append_missing(accepted_df, accepted_path, POSITION_COLUMNS)
        append_missing(rejected_df, quarantine_path, POSITION_COLUMNS)


def load_typed_changes(
    records: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Write typed changes partitioned by date and quarantine records whose payload is not a JSON object."""
    # Null out valid payloads so that only quarantined ones go through the deduplication shuffle.
    typed_df = parse_typed_changes(records).withColumn(
        "payload", F.when(~F.col("is_readable"), F.col("payload"))
    )
    with temporary_tables():
        changes_df = written(typed_df.distinct())
        valid_df = changes_df.where("is_readable").select(
            *StructType.fromDDL(TYPED_CHANGES_SCHEMA).names
        )
        append_missing(
            valid_df, table_path, POSITION_COLUMNS, partition_by=["record_date"]
        )
        append_missing(
            changes_df.where(~F.col("is_readable")).select(*records.columns),
            quarantine_path,
            POSITION_COLUMNS,
        )

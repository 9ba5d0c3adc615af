"""Streaming deduplication that keeps the first record per change, or per search and matching change."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changestats.operators.fields import check_ids, split_rejects
from changestats.operators.records import ARRIVAL_ORDER
from changestats.operators.search import find_matching_changes
from changestats.session import temporary_settings
from changestats.sources.schemas import IDENTIFIED_RECORDS_SCHEMA
from changestats.sources.segments import SegmentFolder
from changestats.storage import written
from changestats.streaming.indexing import write_rejects
from changestats.streaming.runs import (
    OUT_OF_ORDER_MESSAGE,
    Run,
    Topic,
    start_foreach_batch,
)

_STAGING_SETTINGS = {
    # Keep a writer open for each of the few reasons; Spark would otherwise sort the payloads by reason.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Match the compression codec used by all topics.
    "spark.sql.parquet.compression.codec": "snappy",
}
# Spark's partition directory for rows whose reason is null.
_ACCEPTED_PARTITION = "/reason=__HIVE_DEFAULT_PARTITION__"


def deduplicated_topic(spark: SparkSession, path: str) -> SegmentFolder:
    """Return the topic of change records, with one record per ``doc_id``."""
    return SegmentFolder(spark, path, IDENTIFIED_RECORDS_SCHEMA)


def alerts_topic(spark: SparkSession, path: str) -> SegmentFolder:
    """Return the topic that holds the first matching record for each search and change."""
    record_schema = (
        "topic string, partition_id bigint, record_offset bigint, arrived_at timestamp"
    )
    return SegmentFolder(
        spark, path, f"search_id bigint, doc_id string, {record_schema}"
    )


def start_dedupe(
    records_df: DataFrame, output_topic: Topic, rejects: SegmentFolder, run_config: Run
) -> StreamingQuery:
    """Publish the first record per ID in arrival order and drop duplicates, however late they arrive.

    Each record without an ID is written to ``rejects`` once. The state store only identifies the records to
    emit; their unparsed payloads are unioned into the same batch, which keeps payloads out of state.

    Each batch is staged once, partitioned by ``reason``. The accepted partition is moved directly into a
    :func:`deduplicated_topic`; for any other topic, the accepted records are copied.
    """
    reject_key = F.when(F.col("doc_id").isNull(), F.struct(*ARRIVAL_ORDER))
    keys = ["doc_id", "reason", "reject"]
    first_arrivals_df = _deduplicate_by_arrival(
        check_ids(records_df).withColumn("reject", reject_key), keys, run_config
    ).drop("reject")
    content = F.struct("record_ts", "record_key", "payload").alias("content")
    columns = StructType.fromDDL(IDENTIFIED_RECORDS_SCHEMA).names
    can_move_files = (
        isinstance(output_topic, SegmentFolder)
        and output_topic.schema.names == columns
        and not output_topic.partition_by
    )
    staging_dir = f"{output_topic.path}/_staging" if can_move_files else None

    def stage_batch(batch_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in ("doc_id", "reason", "content")
        )
        deduplicated_df = (
            batch_df.groupBy(*ARRIVAL_ORDER)
            .agg(*agg_exprs)
            .dropna(how="all", subset=["doc_id", "reason"])
        )
        with temporary_settings(batch_df.sparkSession, _STAGING_SETTINGS):
            return written(
                deduplicated_df.select("*", "content.*").select(*columns, "reason"),
                "reason",
                within=staging_dir,
            )

    def publish_batch(batch_df: DataFrame, write_id: str) -> None:
        accepted_df, rejected_df = split_rejects(batch_df)
        write_rejects(rejected_df.where(F.col("reason").isNotNull()), rejects, write_id)
        if can_move_files and (accepted_dir := _find_accepted_partition(batch_df)):
            output_topic.adopt(accepted_dir, write_id)
        else:
            output_topic.append(accepted_df, write_id)

    combined_df = records_df.select(*ARRIVAL_ORDER, content).unionByName(
        first_arrivals_df, allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_df, publish_batch, run_config, output_mode="update", hold=stage_batch
    )


def start_search_alerts(
    records_df: DataFrame, searches_df: DataFrame, alerts: Topic, run_config: Run
) -> StreamingQuery:
    """Alert once per search and change, on the first record whose title or comment contains all search terms.

    Searches are loaded at job startup and apply only to records processed from then on.
    """
    first_matches_df = _deduplicate_by_arrival(
        find_matching_changes(searches_df, records_df),
        ["search_id", "doc_id"],
        run_config,
    )
    return start_foreach_batch(
        first_matches_df, alerts.append, run_config, output_mode="update"
    )


def _find_accepted_partition(staged_df: DataFrame) -> str | None:
    """Return the partition directory of the rows with a null ``reason``, or None if there are none."""
    partition_dirs = (
        unquote(file).rpartition("/")[0] for file in staged_df.inputFiles()
    )
    return next(
        (
            directory
            for directory in partition_dirs
            if directory.endswith(_ACCEPTED_PARTITION)
        ),
        None,
    )


def _deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], run_config: Run
) -> DataFrame:
    """Emit each key with its earliest arrival, in the micro-batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row within a batch and send all rows of a hot key to one task.
    Batches are identified by their timestamp, which Spark checkpoints and reuses on replay.
    """
    state_df = (
        df.withColumn("batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "batch")).alias("first"),
            F.min("batch").alias("since"),
            F.max("batch").alias("now"),
        )
    )
    is_new = F.col("since") == F.col("now")
    if not run_config.as_received:
        is_new = F.when(
            F.col("first.batch") != F.col("since"), F.raise_error(OUT_OF_ORDER_MESSAGE)
        ).otherwise(is_new)
    return state_df.where(is_new).select(*keys, "first.*").drop("batch")

"""Session and alert tables that stay exact with arbitrarily late data.

Spark's session windows and timers require a watermark, which drops late records and delays results for
open windows. These jobs instead pre-aggregate each micro-batch and merge the result into a table.
Each batch reads back only the rows from its own time range onward; timestamp filters skip older data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestats.functions.changes import PARSE_ERROR
from changestats.functions.json_fields import boolean_at, string_at, with_payload_fields
from changestats.functions.windows import MINUTE, plus_seconds, window_start
from changestats.operators.documents import filter_with_doc_id
from changestats.operators.fields import key_by_website
from changestats.operators.spans import merge_spans, build_partial_spans
from changestats.sources.keyed_table import KeyedTable
from changestats.sources.segments import SegmentFolder
from changestats.storage import min_timestamp_literal, written
from changestats.streaming.runs import Run, start_foreach_batch

_SPAN_SCHEMA = "span_start timestamp, span_end timestamp"


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of editor sessions, each spanning from its first record to its last."""
    schema = f"user_name string, {_SPAN_SCHEMA}, event_count bigint, bot_count bigint"
    return KeyedTable(spark, path, schema, ["user_name", "span_start"])


def silence_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of website inactivity alerts. An alert is open while ``resumed_at`` is null."""
    schema = "website string, last_seen timestamp, resumed_at timestamp"
    return KeyedTable(spark, path, schema, ["website", "last_seen"])


def burst_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of one-minute windows in which an editor not flagged as a bot edited at a bot-like rate."""
    schema = "user_name string, window_start timestamp, change_count bigint"
    return KeyedTable(spark, path, schema, ["user_name", "window_start"])


def start_editor_sessions(
    records_df: DataFrame,
    sessions: KeyedTable,
    run_config: Run,
    gap_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain each editor's sessions, including open ones. A late record may merge two sessions."""
    changes_df = with_payload_fields(
        records_df, user_name=string_at("user"), is_bot=boolean_at("bot")
    ).dropna(subset="user_name")
    count_exprs = [
        F.count("*").alias("event_count"),
        F.count_if("is_bot").alias("bot_count"),
    ]

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        new_spans_df = build_partial_spans(
            batch_df, "user_name", gap_seconds, *count_exprs
        )
        existing_df = _read_candidate_spans(
            sessions, new_spans_df, gap_seconds, write_id
        )
        merged_df = merge_spans(
            new_spans_df.unionByName(existing_df),
            "user_name",
            gap_seconds,
            ["event_count", "bot_count"],
        )
        sessions.revise(existing_df, merged_df, write_id)

    return start_foreach_batch(
        changes_df.select("user_name", "is_bot", "record_ts"), process_batch, run_config
    )


def start_silence_alerts(
    records_df: DataFrame,
    alerts: KeyedTable,
    run_config: Run,
    gap_seconds: int = 15 * MINUTE,
) -> StreamingQuery:
    """Open an alert when a website is inactive for more than ``gap_seconds``, and close it when activity resumes.

    The current time is the maximum ``record_ts`` seen. A late record can shorten, split or cancel an alert.
    """
    spark = records_df.sparkSession
    schema = f"website string, {_SPAN_SCHEMA}, last_seen timestamp"
    # State tables: each activity span with the previous span's end, and each website's latest event time.
    activity_table = KeyedTable(
        spark, f"{run_config.progress}/activity", schema, ["website", "span_start"]
    )
    last_seen_table = SegmentFolder(
        spark, f"{run_config.progress}/latest", "website string, last_seen timestamp"
    )

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        new_spans_df = build_partial_spans(batch_df, "website", gap_seconds)
        last_seen_df = last_seen_table.read(before=write_id)
        existing_df = _read_candidate_spans(
            activity_table, new_spans_df, gap_seconds, write_id
        )
        merged_df = merge_spans(
            new_spans_df.unionByName(existing_df.drop("last_seen")),
            "website",
            gap_seconds,
        )
        merged_df = written(_with_last_seen(merged_df, existing_df, last_seen_df))
        activity_table.revise(existing_df, merged_df, write_id)

        event_times_df = last_seen_df.unionByName(
            new_spans_df.withColumnRenamed("span_end", "last_seen"),
            allowMissingColumns=True,
        )
        last_seen_table.replace(
            event_times_df.groupBy("website").agg(
                F.max("last_seen").alias("last_seen")
            ),
            write_id,
        )
        updated_alerts_df = _find_silences(
            merged_df, last_seen_table.read_written(write_id), gap_seconds
        )
        alerts.revise(
            _find_silences(existing_df, last_seen_df, gap_seconds),
            updated_alerts_df,
            write_id,
        )

    return start_foreach_batch(
        key_by_website(records_df).select("website", "record_ts"),
        process_batch,
        run_config,
    )


def start_burst_alerts(
    records_df: DataFrame, alerts: KeyedTable, run_config: Run, min_changes: int = 5
) -> StreamingQuery:
    """Alert on editors flagged as human who make at least ``min_changes`` distinct changes in a one-minute window."""
    schema = "user_name string, window_start timestamp, doc_id string"
    seen_table = KeyedTable(
        records_df.sparkSession,
        f"{run_config.progress}/seen",
        schema,
        [*alerts.keys, "doc_id"],
    )
    changes_df = (
        filter_with_doc_id(
            records_df, user_name=string_at("user"), is_bot=boolean_at("bot")
        )
        .where(F.col("user_name").isNotNull() & ~F.col("is_bot"))
        .select(
            "user_name",
            window_start("record_ts", MINUTE).alias("window_start"),
            "doc_id",
        )
    )

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        is_recent = F.col("window_start") >= min_timestamp_literal(
            batch_df, "window_start"
        )
        existing_df = seen_table.read(
            among=batch_df.select(*alerts.keys), where=is_recent, before=write_id
        )
        seen_table.upsert(batch_df.distinct(), write_id)
        counts_df = (
            batch_df.unionByName(existing_df)
            .distinct()
            .groupBy(*alerts.keys)
            .agg(F.count("*").alias("change_count"))
        )
        alerts.upsert(counts_df.where(F.col("change_count") >= min_changes), write_id)

    return start_foreach_batch(changes_df, process_batch, run_config)


def _read_candidate_spans(
    table: KeyedTable, new_spans_df: DataFrame, gap_seconds: int, write_id: str
) -> DataFrame:
    """For the batch's keys, read the stored spans it could merge with and all later ones. ``span_end`` never decreases."""
    is_candidate = F.col("span_end") >= plus_seconds(
        min_timestamp_literal(new_spans_df, "span_start"), -gap_seconds
    )
    return table.read(
        among=new_spans_df.select(table.keys[0]), where=is_candidate, before=write_id
    )


def _with_last_seen(
    spans_df: DataFrame, existing_df: DataFrame, last_seen_df: DataFrame
) -> DataFrame:
    """Add the previous span's end as ``last_seen``.

    A website's first span takes the value from its earliest span in ``existing_df``, or from
    ``last_seen_df`` if there is no such span.
    """
    sort_key = F.struct(F.col("span_start").isNull(), "span_start")
    history_by_website = existing_df.unionByName(
        last_seen_df, allowMissingColumns=True
    ).groupBy("website")
    return (
        spans_df.join(
            history_by_website.agg(F.min_by("last_seen", sort_key).alias("before")),
            "website",
            "left",
        )
        .withColumn(
            "last_seen",
            F.lag("span_end").over(Window.partitionBy("website").orderBy("span_start")),
        )
        .withColumn("last_seen", F.coalesce("last_seen", "before"))
    )


def _find_silences(
    spans_df: DataFrame, last_seen_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the inactivity periods closed by ``spans_df`` and those still open after each website's last record."""
    # Unparseable records have no website, but they still advance event time.
    max_event_time = last_seen_df.select(F.max("last_seen")).scalar()
    closed_df = spans_df.dropna(subset="last_seen").select(
        "website", "last_seen", F.col("span_start").alias("resumed_at")
    )
    open_df = last_seen_df.where(
        max_event_time > plus_seconds("last_seen", gap_seconds)
    ).select("website", "last_seen")
    return closed_df.unionByName(open_df, allowMissingColumns=True).where(
        F.col("website") != PARSE_ERROR
    )

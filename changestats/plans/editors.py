"""Queries for editor activity and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestats.jobs.training import train_bot_classifier
from changestats.operators import bot_detection, editors, sketches
from changestats.sources.tables import read_table, stream_table
from changestats.storage import new_work_dir, save_table
from changestats.streaming.activity import (
    burst_alerts,
    sessions_table,
    start_burst_alerts,
    start_editor_sessions,
)
from changestats.streaming.runs import Run


def editor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each editor's changes across all websites."""
    return editors.editor_activity(read_table(spark, data_dir, "change_records"))


def editor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors not flagged as bots into connected components, linked by the pages they edit."""
    return editors.editor_groups(read_table(spark, data_dir, "change_records"))


def distinct_editors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a HyperLogLog sketch per website and hour, and estimate distinct editors from the sketches."""
    hourly = sketches.build_editor_sketches(
        read_table(spark, data_dir, "change_records")
    )
    return sketches.estimate_distinct_editors(
        save_table(hourly, new_work_dir(spark, "editor-sketches"))
    )


def editor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of editor sessions, which end after more than 30 minutes of inactivity."""
    work_dir = new_work_dir(spark, "sessions")
    sessions = sessions_table(spark, f"{work_dir}/sessions")
    records = stream_table(spark, data_dir, "change_records")
    start_editor_sessions(
        records, sessions, Run(f"{work_dir}/progress")
    ).awaitTermination()
    return sessions.read().withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )


def unflagged_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for editors not flagged as bots who make five or more changes in a minute."""
    work_dir = new_work_dir(spark, "bursts")
    alerts = burst_alerts(spark, f"{work_dir}/alerts")
    records = stream_table(spark, data_dir, "change_records")
    start_burst_alerts(records, alerts, Run(f"{work_dir}/progress")).awaitTermination()
    return alerts.read()


def unflagged_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank editors not flagged as bots by how bot-like their edit timing, comments and page selection are."""
    return bot_detection.score_unflagged_bots(
        read_table(spark, data_dir, "change_records")
    )


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier that detects bot changes from their content, and score every record."""
    return train_bot_classifier(
        read_table(spark, data_dir, "change_records"), new_work_dir(spark, "classifier")
    )

"""Detect changes that a collector captured but that are missing from the log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestats.functions.windows import HOUR, plus_seconds
from changestats.operators.documents import filter_with_doc_id
from changestats.operators.feed import (
    CAPTURE_COLUMN_MAPPING,
    ingest_feed,
    with_logged_at,
)
from changestats.operators.records import get_latest_per_key
from changestats.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from changestats.storage import min_timestamp_literal, written
from changestats.streaming.runs import Run, start_foreach_batch

_CHANGE_COLUMNS = ["capture_id", "doc_id", "captured_at"]
_LOGGED_COLUMNS = ["doc_id", "arrived_at"]
_CHANGE_SCHEMA = "capture_id bigint, doc_id string, captured_at timestamp"


def matches_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of captured changes and their log arrival times, which are null until matched."""
    return KeyedTable(
        spark, path, f"{_CHANGE_SCHEMA}, logged_at timestamp", _CHANGE_COLUMNS
    )


def lost_messages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of payloads to republish: the last message in the capture for each lost change."""
    return KeyedTable(spark, path, f"{_CHANGE_SCHEMA}, payload string", _CHANGE_COLUMNS)


def start_feed_loss(
    captures: DataFrame,
    records: DataFrame,
    matches: KeyedTable,
    lost: KeyedTable,
    run_config: Run,
    tolerance_seconds: int = 3 * HOUR,
) -> StreamingQuery:
    """Incrementally reconcile captures with the log. A change counts as lost until a matching record arrives.

    Spark's stream-stream join would pair every capture of a recurring id with every record of it, and
    report a loss only after the watermark has passed, so each batch uses an as-of lookup instead.
    """
    logged = KeyedTable(
        records.sparkSession,
        f"{run_config.progress}/logged",
        "doc_id string, arrived_at timestamp",
        _LOGGED_COLUMNS,
    )
    messages = filter_with_doc_id(ingest_feed(captures)).withColumnsRenamed(
        CAPTURE_COLUMN_MAPPING
    )
    combined = messages.select(*_CHANGE_COLUMNS, "message_no", "payload").unionByName(
        filter_with_doc_id(records).select("doc_id", "arrived_at"),
        allowMissingColumns=True,
    )
    return start_foreach_batch(
        combined,
        _Matcher(logged, matches, lost, tolerance_seconds).update,
        run_config,
        hold=written,
    )


@dataclass(frozen=True)
class _Matcher:
    logged: KeyedTable
    matches: KeyedTable
    lost: KeyedTable
    tolerance_seconds: int

    def update(self, batch: DataFrame, write_id: str) -> None:
        messages = batch.dropna(subset="capture_id")
        self.logged.upsert(
            batch.dropna(subset="arrived_at").select(*_LOGGED_COLUMNS).distinct(),
            write_id,
        )
        self._match(messages.select(*_CHANGE_COLUMNS), write_id)
        self._note_losses(messages, write_id)

    def _match(self, new_changes: DataFrame, write_id: str) -> None:
        """Match newly captured changes against the log, and rematch earlier ones whose id has new records."""
        arrivals = self.logged.folder.read_written(write_id)
        in_lookback = F.col("captured_at") >= self._reach_start(arrivals, "arrived_at")
        affected = self.matches.read(
            among=arrivals.select("doc_id"), where=in_lookback, before=write_id
        )
        changes = written(
            new_changes.unionByName(affected.select(*_CHANGE_COLUMNS)).distinct()
        )
        in_lookback = F.col("arrived_at") >= self._reach_start(changes, "captured_at")
        candidates = self.logged.read(among=changes.select("doc_id"), where=in_lookback)
        self.matches.upsert(
            with_logged_at(changes, candidates, self.tolerance_seconds), write_id
        )

    def _note_losses(self, messages: DataFrame, write_id: str) -> None:
        match_results = self.matches.folder.read_written(write_id)
        unmatched = messages.join(
            match_results.where(F.col("logged_at").isNull()),
            _CHANGE_COLUMNS,
            "left_semi",
        )
        newly_lost = get_latest_per_key(
            unmatched, _CHANGE_COLUMNS, ["message_no"]
        ).select(*self.lost.columns)
        is_recent = F.col("captured_at") >= min_timestamp_literal(
            match_results, "captured_at"
        )
        recovered = self.lost.read(
            match_results.dropna(subset="logged_at").select(*_CHANGE_COLUMNS),
            is_recent,
            before=write_id,
        )
        updates = newly_lost.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            recovered.withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        self.lost.upsert(updates, write_id)

    def _reach_start(self, df: DataFrame, timestamp_col: str) -> Column:
        """Return the earliest timestamp that can match a row of ``df``, so scans can skip older files."""
        return plus_seconds(
            min_timestamp_literal(df, timestamp_col), -self.tolerance_seconds
        )

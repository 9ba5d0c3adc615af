"""Tests that streaming jobs produce the expected results across incremental input, crashes and restarts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changestats.operators.consumers import job_lag
from changestats.operators.feed import CAPTURE_COLUMN_MAPPING
from changestats.operators.records import POSITION_COLUMNS
from changestats.operators.statistics import BOTS, GROUP_COLUMNS
from changestats.sources import segments
from changestats.sources.document_index import DocumentIndex
from changestats.sources.schemas import TABLE_SCHEMAS
from changestats.sources.tables import read_table
from changestats.streaming import (
    activity,
    dedupe,
    end_to_end,
    feed_loss,
    indexing,
    statistics,
    window_counts,
)
from changestats.streaming.commits import Committer, read_commits
from changestats.streaming.consume import Consumer, filter_since_subscription
from changestats.streaming.ingest import change_topic, feed_topic, start_feed_topic
from changestats.streaming.runs import Run, await_termination
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LandingZone,
    arrival,
    assert_matches_expected_sql,
    assert_sequential_offsets,
    timestamp_at,
    sort_rows,
    collect_rows,
    sql_rows,
)

NUM_INPUT_PARTS = 3


class CrashRecoveryHarness:
    """Writes the edge-case tables to landing zones in parts and runs a job to completion after each part.

    During the second part, every query crashes once, after writing its batch but before committing the checkpoint.
    """

    def __init__(self, spark, folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.run = Run(self.path("progress"))
        self._inputs: list[tuple[LandingZone, list[dict]]] = []

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def stream(self, table_name: str, in_arrival_order: bool = False):
        rows = generate_edge_case_tables()[table_name]
        landing = LandingZone(
            self.spark, self.folder / table_name, TABLE_SCHEMAS[table_name]
        )
        self._inputs.append(
            (landing, sorted(rows, key=arrival) if in_arrival_order else rows)
        )
        return landing.stream()

    def put_through(self, start_job, stages: int = 1) -> None:
        def run_to_completion():
            query_or_queries = start_job()
            await_termination(query_or_queries if stages > 1 else [query_or_queries])

        for part in range(NUM_INPUT_PARTS):
            for landing, rows in self._inputs:
                landing.land(
                    rows[
                        len(rows)
                        * part
                        // NUM_INPUT_PARTS : len(rows)
                        * (part + 1)
                        // NUM_INPUT_PARTS
                    ]
                )
            if part == 1:
                self._crash_each_query_once()
                for _ in range(stages):
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        run_to_completion()
            run_to_completion()

    def _crash_each_query_once(self) -> None:
        crashed_query_ids = set()
        original_foreach_batch = DataStreamWriter.foreachBatch

        def patched_foreach_batch(writer, process_batch):
            def process_and_crash(batch, batch_id):
                process_batch(batch, batch_id)
                query_id = self.spark.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                )
                if query_id not in crashed_query_ids:
                    crashed_query_ids.add(query_id)
                    raise RuntimeError("made-up crash")

            return original_foreach_batch(writer, process_and_crash)

        self.monkeypatch.setattr(
            DataStreamWriter, "foreachBatch", patched_foreach_batch
        )


@pytest.fixture
def ordeal(spark, tmp_path, monkeypatch) -> CrashRecoveryHarness:
    # Lower the segment limit so the crash occurs right after a compaction.
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 1)
    return CrashRecoveryHarness(spark, tmp_path, monkeypatch)


def test_statistics_without_grace_period(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records", in_arrival_order=True)
    topics = statistics.stat_topics(spark, ordeal.path("out"))
    ordeal.put_through(lambda: statistics.start_statistics(records, topics, ordeal.run))
    assert_matches_expected_sql(
        statistics.read_statistics(topics).select(*GROUP_COLUMNS, "event_count"),
        "change_stats_job",
        awkward_dir,
    )
    update_counts = Counter(
        collect_rows(statistics.read_updates(topics), *GROUP_COLUMNS, "event_count")
    )
    assert max(update_counts.values()) == 1


def test_feed_to_statistics(spark, ordeal, awkward_dir):
    captures = ordeal.stream("feed_captures")
    topic = change_topic(spark, ordeal.path("topic"))
    topics = statistics.stat_topics(spark, ordeal.path("out"))
    ordeal.put_through(
        lambda: end_to_end.start_feed_to_statistics(
            captures, topic, topics, ordeal.run
        ),
        stages=2,
    )
    messages = topic.read().withColumnsRenamed(CAPTURE_COLUMN_MAPPING)
    messages = messages.select(
        "capture_id", "message_no", "topic", "record_key", "payload"
    )
    assert_matches_expected_sql(messages, "feed_ingest_job", awkward_dir)
    assert_matches_expected_sql(
        statistics.read_statistics(topics).select(*GROUP_COLUMNS, "event_count"),
        "feed_to_stats",
        awkward_dir,
    )
    assert all(path.endswith(".snappy.parquet") for path in topic.read().inputFiles())


def test_feed_to_index(spark, ordeal, awkward_dir):
    captures = ordeal.stream("feed_captures")
    topic = change_topic(spark, ordeal.path("topic"))
    index = DocumentIndex(spark, ordeal.path("index"))
    rejects = indexing.rejects_folder(spark, ordeal.path("rejects"))
    ordeal.put_through(
        lambda: end_to_end.start_feed_to_index(
            captures, topic, index, rejects, ordeal.run
        ),
        stages=2,
    )
    documents = index.read().withColumnsRenamed(CAPTURE_COLUMN_MAPPING)
    assert_matches_expected_sql(
        documents.select("doc_id", "payload", "capture_id"),
        "feed_to_index",
        awkward_dir,
    )
    assert collect_rows(rejects.read(), "partition_id", "record_offset") == sql_rows(
        awkward_dir,
        "SELECT capture_id, message_no FROM feed_changes WHERE doc_id IS NULL",
    )


def test_indexing_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    index = DocumentIndex(spark, ordeal.path("index"))
    rejects = indexing.rejects_folder(spark, ordeal.path("rejects"))
    ordeal.put_through(
        lambda: indexing.start_indexing(records, index, rejects, ordeal.run)
    )
    assert_matches_expected_sql(
        index.read().select("doc_id", "payload"), "document_index_job", awkward_dir
    )
    assert_matches_expected_sql(
        rejects.read().select(*POSITION_COLUMNS, "reason", "payload"),
        "split_rejects",
        awkward_dir,
    )
    versions_sql = "SELECT doc_id, count(DISTINCT arrival) FROM changes WHERE doc_id IS NOT NULL GROUP BY ALL"
    assert collect_rows(index.read(), "doc_id", "doc_version") == sql_rows(
        awkward_dir, versions_sql
    )


def test_indexer_preserves_initial_subscription_time_across_restarts(
    spark, ordeal, awkward_dir
):
    records = ordeal.stream("change_records")
    index = DocumentIndex(spark, ordeal.path("index"))
    rejects = indexing.rejects_folder(spark, ordeal.path("rejects"))
    clock = iter(range(0, 10**6, 1000))

    def start_job():
        new_records = filter_since_subscription(
            records, F.lit(timestamp_at(next(clock))), ordeal.run.progress
        )
        return indexing.start_indexing(new_records, index, rejects, ordeal.run)

    ordeal.put_through(start_job)
    assert collect_rows(index.read(), "doc_id", "payload") == sql_rows(
        awkward_dir,
        "SELECT doc_id, payload FROM latest_changes WHERE arrived_at >= TIMESTAMP '2024-01-01'",
    )


def test_two_jobs_sharing_commits_table_reach_zero_lag(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records", in_arrival_order=True)
    commits_path = ordeal.path("commits")
    index = DocumentIndex(spark, ordeal.path("index"))
    rejects = indexing.rejects_folder(spark, ordeal.path("rejects"))
    topics = statistics.stat_topics(spark, ordeal.path("out"), [BOTS])

    def start_jobs():
        yield indexing.start_indexing(
            records,
            index,
            rejects,
            ordeal.run.stage("a"),
            Committer(spark, commits_path, "a"),
        )
        yield statistics.start_statistics(
            records, topics, ordeal.run.stage("b"), Committer(spark, commits_path, "b")
        )

    ordeal.put_through(start_jobs, stages=2)
    commits = read_commits(spark, commits_path)
    assert max(Counter(collect_rows(commits, "commit_id")).values()) == 1
    assert (
        len(set(collect_rows(commits, "group_name", "committed_at")))
        == 2 * NUM_INPUT_PARTS
    )
    lag = job_lag(["a", "b"], commits, read_table(spark, awkward_dir, "change_records"))
    assert set(collect_rows(lag, "group_name", "offset_lag", "unread_records")) == {
        ("a", 0, 0),
        ("b", 0, 0),
    }


def test_feed_offsets_are_sequential_within_fixed_partitions(
    spark, ordeal, awkward_dir
):
    captures = ordeal.stream("feed_captures")
    topic = feed_topic(spark, ordeal.path("topic"), partitions=3)
    ordeal.put_through(lambda: start_feed_topic(captures, topic, ordeal.run))
    messages = topic.read().select(
        "capture_id", "message_no", "topic", "record_key", "payload"
    )
    assert_matches_expected_sql(messages, "feed_ingest_job", awkward_dir)
    message_id_columns = ["capture_id", "message_no"]
    rows = collect_rows(
        topic.folder.read(),
        "partition_id",
        "record_offset",
        "segment",
        "record_ts",
        *message_id_columns,
    )
    assert {row[0] for row in rows} == {0, 1, 2}
    assert_sequential_offsets(
        [(partition, sort_key, offset) for partition, offset, *sort_key in rows]
    )


def test_search_alerts_are_emitted_exactly_once(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records", in_arrival_order=True)
    alerts = dedupe.alerts_topic(spark, ordeal.path("out"))
    searches = read_table(spark, awkward_dir, "saved_searches")
    ordeal.put_through(
        lambda: dedupe.start_search_alerts(records, searches, alerts, ordeal.run)
    )
    assert_matches_expected_sql(
        alerts.read().drop("segment"), "search_alerts_stream", awkward_dir
    )


def test_position_indexing_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    index = DocumentIndex(spark, ordeal.path("index"))
    ordeal.put_through(
        lambda: indexing.start_position_indexing(records, index, ordeal.run)
    )
    assert_matches_expected_sql(
        index.read().select("doc_id", "payload"), "coordinate_id_index", awkward_dir
    )


def test_latest_values_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("app_records")
    table = indexing.latest_values(spark, ordeal.path("values"))
    ordeal.put_through(lambda: indexing.start_latest_values(records, table, ordeal.run))
    hex_columns = [
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
    ]
    result = table.read().select("topic", *hex_columns, "partition_id", "record_offset")
    assert_matches_expected_sql(result, "latest_value_stream", awkward_dir)


def test_dedupe_retains_seen_ids_across_restarts(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records", in_arrival_order=True)
    deduped_topic = dedupe.deduplicated_topic(spark, ordeal.path("clean"))
    rejects = indexing.rejects_folder(spark, ordeal.path("rejects"))
    ordeal.put_through(
        lambda: dedupe.start_dedupe(records, deduped_topic, rejects, ordeal.run)
    )
    result = deduped_topic.read().select(
        "doc_id", *POSITION_COLUMNS, "record_ts", "payload"
    )
    assert_matches_expected_sql(result, "dedupe_changes_stream", awkward_dir)
    assert_matches_expected_sql(
        rejects.read().select(*POSITION_COLUMNS, "reason", "payload"),
        "split_rejects",
        awkward_dir,
    )


@pytest.mark.parametrize("in_arrival_order", [True, False])
def test_consumer_delivers_records_from_subscribed_topics_exactly_once(
    spark, ordeal, in_arrival_order
):
    records = ordeal.stream("app_records", in_arrival_order)
    consumer = Consumer(spark, ordeal.path("out"), "readers")
    ordeal.put_through(lambda: consumer.start(records, ["changes", "007"]))

    def decode_utf8(data):
        return None if data is None else data.decode(errors="replace")

    expected = {
        (
            *(row[name] for name in POSITION_COLUMNS),
            decode_utf8(row["key_bytes"]),
            decode_utf8(row["value_bytes"]),
        )
        for row in generate_edge_case_tables()["app_records"]
        if row["topic"] != "Changes"
    }
    assert collect_rows(
        consumer.records.read(), *POSITION_COLUMNS, "key_text", "value_text"
    ) == sort_rows(expected)
    end_offsets = {
        (topic, partition): offset + 1
        for topic, partition, offset, *_ in sort_rows(expected)
    }
    assert collect_rows(consumer.positions.read().drop("segment")) == [
        (*partition, end) for partition, end in end_offsets.items()
    ]


def test_hopping_counts_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    table = window_counts.counts_table(spark, ordeal.path("out"), "label")
    ordeal.put_through(
        lambda: window_counts.start_hopping_counts(records, table, ordeal.run)
    )
    assert_matches_expected_sql(table.read(), "hopping_counts_stream", awkward_dir)


def test_grace_counts_drop_only_rows_past_grace_period(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records", in_arrival_order=True)
    table = window_counts.counts_table(spark, ordeal.path("out"), "website")
    ordeal.put_through(
        lambda: window_counts.start_grace_counts(records, table, ordeal.run)
    )
    actual_counts = {
        row[:2]: row[2]
        for row in collect_rows(table.read(), "website", "window_start", "event_count")
    }
    bounds = sql_rows(
        awkward_dir,
        """SELECT website, minute, count(*) FILTER (minute + INTERVAL 3 MINUTE <= stream_time), count(*)
        FROM changes GROUP BY ALL""",
    )
    assert all(
        total - late <= actual_counts.pop((site, minute), 0) <= total
        for site, minute, late, total in bounds
    )
    assert not actual_counts


def test_sessions_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    sessions = activity.sessions_table(spark, ordeal.path("out"))
    ordeal.put_through(
        lambda: activity.start_editor_sessions(records, sessions, ordeal.run)
    )
    result = sessions.read().withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )
    assert_matches_expected_sql(result, "editor_sessions_stream", awkward_dir)


def test_silence_alerts_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    alerts = activity.silence_alerts_table(spark, ordeal.path("out"))
    ordeal.put_through(
        lambda: activity.start_silence_alerts(records, alerts, ordeal.run)
    )
    assert_matches_expected_sql(alerts.read(), "website_silence_stream", awkward_dir)


def test_burst_alerts_with_out_of_order_input(spark, ordeal, awkward_dir):
    records = ordeal.stream("change_records")
    alerts = activity.burst_alerts(spark, ordeal.path("out"))
    ordeal.put_through(lambda: activity.start_burst_alerts(records, alerts, ordeal.run))
    assert_matches_expected_sql(alerts.read(), "unflagged_burst_stream", awkward_dir)


def test_feed_loss_with_out_of_order_input(spark, ordeal, awkward_dir):
    captures = ordeal.stream("feed_captures")
    records = ordeal.stream("change_records")
    matches = feed_loss.matches_table(spark, ordeal.path("matches"))
    lost_messages = feed_loss.lost_messages_table(spark, ordeal.path("lost"))
    ordeal.put_through(
        lambda: feed_loss.start_feed_loss(
            captures, records, matches, lost_messages, ordeal.run
        )
    )
    result = (
        matches.read()
        .drop("captured_at")
        .withColumn("is_lost", F.col("logged_at").isNull())
    )
    assert_matches_expected_sql(result, "feed_loss_stream", awkward_dir)

    lost_keys = set(collect_rows(result.where("is_lost"), "capture_id", "doc_id"))
    latest_messages_sql = "SELECT capture_id, doc_id, arg_max(payload, message_no) FROM feed_changes GROUP BY ALL"
    expected = [
        row
        for row in sql_rows(awkward_dir, latest_messages_sql)
        if row[:2] in lost_keys
    ]
    assert (
        collect_rows(lost_messages.read(), "capture_id", "doc_id", "payload")
        == expected
    )

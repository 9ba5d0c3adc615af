"""Tests for streaming job output, state retention and checkpointing."""

from __future__ import annotations

import json
import struct
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changestats.operators.statistics import (
    BOTS,
    COUNTS_SCHEMA,
    GROUP_COLUMNS,
    TIMESERIES,
    WEBSITES,
    from_messages,
    to_messages,
)
from changestats.plans.expected import expected_sql
from changestats.plans.statistics import live_stats_updates
from changestats.sources.document_index import DocumentIndex
from changestats.sources.segments import SegmentFolder
from changestats.streaming import activity, dedupe, indexing, statistics, window_counts
from changestats.streaming.consume import Consumer
from changestats.streaming.runs import (
    Run,
    process_all_available,
    start_foreach_batch,
    stop_gracefully,
)
from tests.support import (
    LandingZone,
    timestamp_at,
    make_change_payload,
    make_dataframe,
    record,
    collect_rows,
    sql_rows,
)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "in")


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "progress"))


@pytest.mark.parametrize(
    "batches", [[[1, 9, 10, 5, 6, 25, 19, 21]], [[1], [9, 10], [5, 6], [25], [19, 21]]]
)
def test_late_record_handling_is_independent_of_batch_boundaries(
    spark, tmp_path, landing, run, batches
):
    offsets = iter(range(100))
    for seconds in batches:
        landing.land([record(next(offsets), sent=second) for second in seconds])
    topics = statistics.stat_topics(spark, str(tmp_path), [TIMESERIES])
    statistics.start_statistics(landing.stream(), topics, run).awaitTermination()

    counts = collect_rows(
        statistics.read_statistics(topics), "window_start", "event_count"
    )
    assert counts == [
        (timestamp_at(0), 2),
        (timestamp_at(10), 1),
        (timestamp_at(20), 2),
    ]


@pytest.mark.parametrize("job", ["statistics", "dedupe"])
def test_out_of_order_batches_fail_unless_as_received_is_set(
    spark, tmp_path, landing, job
):
    landing.land([record(100, make_change_payload("a"))])
    landing.land([record(1, make_change_payload("a"), partition_id=1)])

    def run_and_count_output(run_config: Run) -> int:
        topics = statistics.stat_topics(
            spark, f"{run_config.progress}-out", [TIMESERIES]
        )
        deduped_topic = dedupe.deduplicated_topic(spark, f"{run_config.progress}-clean")
        rejects = indexing.rejects_folder(spark, str(tmp_path / "no"))
        if job == "statistics":
            statistics.start_statistics(
                landing.stream(), topics, run_config
            ).awaitTermination()
            return topics[TIMESERIES].read().count()
        dedupe.start_dedupe(
            landing.stream(), deduped_topic, rejects, run_config
        ).awaitTermination()
        return deduped_topic.read().count()

    with pytest.raises(
        StreamingQueryException, match="arrived before one of an earlier batch"
    ):
        run_and_count_output(Run(str(tmp_path / "strict")))
    assert run_and_count_output(Run(str(tmp_path / "lenient"), as_received=True)) == 1


def test_live_subscriber_receives_every_intermediate_count(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(statistics, "_UPDATES_PER_RUN", 7)
    received = collect_rows(live_stats_updates(spark, data_dir))
    totals = sql_rows(data_dir, expected_sql("change_stats_job"))
    assert [row[:4] for row in received] == [
        (*group, count + 1) for *group, total in totals for count in range(total)
    ]
    assert all(0 <= row[4] < 600 for row in received)


def test_subscriber_receives_each_update_while_job_is_running(spark, tmp_path, landing):
    topics = statistics.stat_topics(spark, str(tmp_path), [BOTS, WEBSITES])
    run_config = Run(str(tmp_path / "progress"), interval="100 milliseconds")
    received = []

    def collect_batch(batch, _):
        received.extend(collect_rows(batch, "stat_key", "window_start", "event_count"))

    queries = [
        statistics.start_statistics(landing.stream(), topics, run_config.stage("job")),
        start_foreach_batch(
            statistics.subscribe(topics), collect_batch, run_config.stage("subscriber")
        ),
    ]

    def ingest_and_get_updates(new_record):
        received.clear()
        landing.land([new_record])
        process_all_available(queries)
        return set(received)

    try:
        payload = make_change_payload(bot=True, server_name="a")
        assert ingest_and_get_updates(record(0, payload)) == {
            ("bot", None, 1),
            ("a", timestamp_at(0), 1),
        }
        assert ingest_and_get_updates(record(60, payload)) == {
            ("bot", None, 2),
            ("a", timestamp_at(60), 1),
        }
        assert ingest_and_get_updates(record(61, payload, sent=1)) == {("bot", None, 3)}
    finally:
        stop_gracefully(queries)
    state_df = SegmentFolder(
        spark, f"{run_config.progress}/job/totals", COUNTS_SCHEMA
    ).read()
    assert collect_rows(state_df, "stat_key", "window_start") == [
        ("a", timestamp_at(60)),
        ("bot", None),
    ]


def test_messages_match_wire_format_and_round_trip(spark):
    before_1970 = timestamp_at(-60 * 60 * 24 * 365 * 60)
    counts = [
        ("bots", "non-bot", None, 3),
        ("timeseries", "key-to-group", timestamp_at(10), 2),
        ("website", 'ü"', before_1970, 2**40),
    ]
    window_fields = {
        "start_time": "2024-01-01T00:00:10Z",
        "end_time": "2024-01-01T00:00:20Z",
        "window_size": 10000,
    }
    values = [
        {"non-bot": 3},
        {**window_fields, "event_count": 2},
        {"website": 'ü"', "count": 2**40},
    ]

    for statistic, count, value in zip([BOTS, TIMESERIES, WEBSITES], counts, values):
        _, key, start, _ = count
        messages = to_messages(make_dataframe(spark, counts, COUNTS_SCHEMA), statistic)
        start_bytes = struct.pack(">q", int(start.timestamp()) * 1000) if start else b""
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        assert collect_rows(messages, "record_key", "payload") == [
            (key.encode() + start_bytes, compact_json)
        ]
        assert collect_rows(
            from_messages(messages, statistic), *GROUP_COLUMNS, "event_count"
        ) == [count]


def test_grace_counts_evict_closed_windows_from_state(
    spark, tmp_path, landing, run, use_setting
):
    use_setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    for offset, minute in enumerate([0, 2, 0, 10, 11, 0]):
        landing.land(
            [record(offset, make_change_payload(server_name="a"), sent=minute * 60)]
        )
    table = window_counts.counts_table(spark, str(tmp_path / "counts"), "website")
    query = window_counts.start_grace_counts(landing.stream(), table, run)
    query.awaitTermination()

    counts = collect_rows(table.read(), "window_start", "event_count")
    assert counts == [
        (timestamp_at(0), 2),
        (timestamp_at(120), 1),
        (timestamp_at(600), 1),
        (timestamp_at(660), 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_indexer_preserves_existing_index_and_skips_empty_batches(
    spark, tmp_path, landing, run
):
    index = DocumentIndex(spark, str(tmp_path / "index"))
    rejects = indexing.rejects_folder(spark, str(tmp_path / "rejects"))
    landing.land([])
    landing.land([record(0, make_change_payload())])
    indexing.start_indexing(
        landing.stream(), index, rejects, run.stage("first")
    ).awaitTermination()
    assert (
        (tmp_path / "index").is_dir()
        and len(index.segments.live_paths()) == 1
        and not index.read().inputFiles()
    )

    landing.land(
        [
            record(1, make_change_payload("a", extra=1)),
            record(2, make_change_payload("b")),
        ]
    )
    indexing.start_indexing(
        landing.stream(), index, rejects, run.stage("first")
    ).awaitTermination()
    # Batch IDs restart from zero for a new job, which must not be mistaken for a replay.
    other_landing = LandingZone(spark, tmp_path / "other")
    for offset, doc_id in enumerate("cda", start=3):
        other_landing.land([record(offset, make_change_payload(doc_id))])
    indexing.start_indexing(
        other_landing.stream(), index, rejects, run.stage("second")
    ).awaitTermination()

    assert collect_rows(index.read(), "doc_id", "payload") == [
        (doc_id, make_change_payload(doc_id)) for doc_id in "abcd"
    ]
    assert collect_rows(rejects.read(), "record_offset", "reason") == [
        (0, "missing_id")
    ]


def test_offsets_are_committed_only_after_write_succeeds(landing, run):
    landing.land([record(0)])
    attempts = []

    def fail_once(batch, write_id):
        attempts.append((write_id, batch.count()))
        if len(attempts) == 1:
            raise OSError("made-up outage")

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        start_foreach_batch(landing.stream(), fail_once, run).awaitTermination()
    for _ in range(2):
        start_foreach_batch(landing.stream(), fail_once, run).awaitTermination()
    assert len(attempts) == 2 and attempts[0] == attempts[1]


def test_graceful_stop_finishes_and_checkpoints_current_batch(landing, run):
    landing.land([record(0)])
    batch_started = threading.Event()
    batch_counts = []

    def process_slowly(batch, _):
        batch_started.set()
        time.sleep(1)
        batch_counts.append(batch.count())

    query = start_foreach_batch(
        landing.stream(), process_slowly, Run(run.progress, interval="1 second")
    )
    assert batch_started.wait(60)
    stop_gracefully([query])
    assert batch_counts == [1] and not query.isActive
    start_foreach_batch(landing.stream(), process_slowly, run).awaitTermination()
    assert batch_counts == [1]


def test_late_record_merges_two_sessions(spark, tmp_path, landing, run):
    sessions = activity.sessions_table(spark, str(tmp_path / "sessions"))

    def ingest_and_get_sessions(*seconds):
        landing.land(
            [record(0, make_change_payload(user="u"), sent) for sent in seconds]
        )
        activity.start_editor_sessions(
            landing.stream(), sessions, run
        ).awaitTermination()
        return collect_rows(sessions.read(), "span_start", "span_end", "event_count")

    assert ingest_and_get_sessions(0, 3600) == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(3600), timestamp_at(3600), 1),
    ]
    assert ingest_and_get_sessions(1800, 5400.000001) == [
        (timestamp_at(0), timestamp_at(3600), 3),
        (timestamp_at(5400.000001), timestamp_at(5400.000001), 1),
    ]


def test_silence_alert_is_opened_closed_and_retracted(spark, tmp_path, landing, run):
    alerts = activity.silence_alerts_table(spark, str(tmp_path / "alerts"))
    site_payload = make_change_payload(server_name="a")

    def ingest_and_get_alerts(*records):
        landing.land(records)
        activity.start_silence_alerts(landing.stream(), alerts, run).awaitTermination()
        return collect_rows(
            alerts.read().where(F.col("website") == "a"), "last_seen", "resumed_at"
        )

    assert ingest_and_get_alerts(record(0, site_payload), record(901, None)) == [
        (timestamp_at(0), None)
    ]
    assert ingest_and_get_alerts(record(1800, site_payload)) == [
        (timestamp_at(0), timestamp_at(1800))
    ]
    assert ingest_and_get_alerts(record(1801, site_payload, sent=900)) == []


def test_consumer_rejects_path_traversal_in_group_name(spark, tmp_path):
    with pytest.raises(ValueError, match="group name"):
        Consumer(spark, str(tmp_path), "../other")

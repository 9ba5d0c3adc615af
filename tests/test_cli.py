"""Test every CLI command end to end."""

from __future__ import annotations

import os
import signal
import threading
from pathlib import Path

import pytest

from changestats import cli
from changestats.sources import captures
from changestats.sources.bulk_files import read_bulk_files
from changestats.sources.document_index import read_documents
from changestats.streaming.runs import Run, start_foreach_batch
from changestats.streaming.statistics import read_statistics, stat_topics
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LandingZone, assert_matches_expected_sql, record, collect_rows

LOG_ARGS = "--input {data}/change_records.parquet"
FEED_ARGS = "--input {data}/feed_captures.parquet"
RAW_ARGS = "--input {data}/app_records.parquet"
GROUPS_ARGS = (
    "--groups {data}/consumer_groups.parquet --commits {data}/group_commits.parquet"
)
REQUESTS_ARGS = "--input {data}/document_requests.parquet"
PROGRESS_ARGS = "--progress {work}/progress"
REJECTS_ARGS = "--rejects {work}/rejects"

# Pairs of (command line, output subdirectory that must contain rows).
COMMANDS = [
    (f"ingest-feed {FEED_ARGS} {PROGRESS_ARGS}", ""),
    (f"relay {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (
        f"stats {LOG_ARGS} {PROGRESS_ARGS} --every-update --commit-to {{work}}/out/commits",
        "commits",
    ),
    (f"stats {LOG_ARGS} {PROGRESS_ARGS} --only bots --count-late", "bots"),
    (f"index-by-position {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (f"feed-to-stats {FEED_ARGS} {PROGRESS_ARGS} --topic {{work}}/topic", "website"),
    (
        f"feed-to-index {FEED_ARGS} {PROGRESS_ARGS} {REJECTS_ARGS} --topic {{work}}/topic",
        "",
    ),
    (
        f"find-losses {LOG_ARGS} {PROGRESS_ARGS} --captures {{data}}/feed_captures.parquet",
        "lost",
    ),
    (f"dedupe-changes {LOG_ARGS} {PROGRESS_ARGS} {REJECTS_ARGS}", ""),
    (f"consume {RAW_ARGS} --group readers --topics changes 007", "readers/records"),
    (f"latest-values {RAW_ARGS} {PROGRESS_ARGS}", ""),
    (f"hopping-counts {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (f"grace-counts {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (f"sessions {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (f"silence-alerts {LOG_ARGS} {PROGRESS_ARGS}", ""),
    (f"burst-alerts {LOG_ARGS} {PROGRESS_ARGS}", ""),
    ("publish --input {data}/outbox_messages.parquet --partitions 2", "receipts"),
    (f"rekey {LOG_ARGS} --partitions 2", ""),
    (f"resume-groups {LOG_ARGS} {GROUPS_ARGS}", "commits"),
    (f"backfill {LOG_ARGS}", "website"),
    (f"correct-counts {LOG_ARGS}", ""),
    (f"validate {LOG_ARGS} {REJECTS_ARGS}", ""),
    (
        f"search-alerts {LOG_ARGS} {PROGRESS_ARGS} --searches {{data}}/saved_searches.parquet",
        "",
    ),
    (f"trim-log {LOG_ARGS} {GROUPS_ARGS} --keep-hours 0.5", "report"),
    (f"lag {LOG_ARGS} --commits {{data}}/group_commits.parquet --jobs steady", ""),
    (f"train-classifier {LOG_ARGS}", "scores"),
    (f"load-typed {LOG_ARGS} {REJECTS_ARGS}", ""),
    ("query --name top_websites --input {data}", ""),
]


@pytest.fixture
def command(spark, awkward_dir, tmp_path):
    return lambda line: cli.main(
        [arg.format(data=awkward_dir, work=tmp_path) for arg in line.split()]
    )


@pytest.mark.parametrize(
    "line, place", COMMANDS, ids=[line.split()[0] for line, _ in COMMANDS]
)
def test_command_writes_rows(spark, command, tmp_path, line, place):
    command(line + " --output {work}/out")
    assert not spark.read.parquet(str(tmp_path / "out" / place)).isEmpty()


def test_archived_log_can_be_restored_indexed_compacted_and_exported(
    spark, command, awkward_dir, tmp_path
):
    command(f"archive-log {LOG_ARGS} --output {{work}}/archive")
    command("restore-log --input {work}/archive --output {work}/log")
    command(
        f"index --input {{work}}/log --output {{work}}/index {PROGRESS_ARGS} {REJECTS_ARGS} --batch-limit 4"
    )
    command("compact --of index --input {work}/index --output {work}/compacted")
    command("export-bulk --input {work}/compacted --output {work}/bulk")

    docs_df = read_documents(spark, str(tmp_path / "compacted")).select(
        "doc_id", "payload"
    )
    assert_matches_expected_sql(docs_df, "document_index_job", awkward_dir)
    assert spark.read.text(str(tmp_path / "bulk")).count() == 2 * docs_df.count()


def test_all_commands_share_one_index(spark, command, awkward_dir, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "log")
    records = generate_edge_case_tables()["change_records"]
    for batch_idx in range(3):
        landing_zone.land(records[batch_idx::4])
    existing_args = "--existing {data}/indexed_documents.parquet"
    command(
        f"index --input {{work}}/log --output {{work}}/index {existing_args} {PROGRESS_ARGS} {REJECTS_ARGS} --batch-limit 1"
    )
    command(f"merge-log {LOG_ARGS} --output {{work}}/index {existing_args}")

    for phase in ("before", "after"):
        command(
            f"put {REQUESTS_ARGS} --index {{work}}/index --output {{work}}/{phase}/written"
        )
        command(
            f"get {REQUESTS_ARGS} --index {{work}}/index --output {{work}}/{phase}/read"
        )
        command(f"export-bulk --input {{work}}/index --output {{work}}/{phase}/bulk")
        assert_matches_expected_sql(
            spark.read.parquet(str(tmp_path / phase / "read")),
            "index_serving_job",
            awkward_dir,
        )
        documents = collect_rows(
            read_documents(spark, str(tmp_path / "index")), "doc_id", "payload"
        )
        exported = collect_rows(
            read_bulk_files(spark, str(tmp_path / phase / "bulk")),
            "doc_id",
            "source_line",
        )
        assert exported == [
            (doc_id, payload.replace("\r", " ").replace("\n", " "))
            for doc_id, payload in documents
        ]
        command("compact --input {work}/index --output {work}/index")


def test_batch_limit_does_not_affect_results_with_one_file_per_partition(
    spark, command, awkward_dir, tmp_path
):
    landing_zone = LandingZone(spark, tmp_path / "log")
    records = generate_edge_case_tables()["change_records"]
    for partition in {row["partition_id"] for row in records}:
        landing_zone.land([row for row in records if row["partition_id"] == partition])
    command(
        "stats --input {work}/log --output {work}/stats --progress {work}/a --batch-limit 1"
    )
    command(
        f"dedupe-changes --input {{work}}/log --output {{work}}/clean {PROGRESS_ARGS} {REJECTS_ARGS} --batch-limit 1"
    )

    counts_df = read_statistics(stat_topics(spark, str(tmp_path / "stats")))
    assert_matches_expected_sql(
        counts_df.select("stat", "stat_key", "window_start", "event_count"),
        "change_stats_job",
        awkward_dir,
    )
    deduplicated_df = spark.read.parquet(str(tmp_path / "clean")).drop(
        "arrived_at", "record_key", "segment"
    )
    assert_matches_expected_sql(deduplicated_df, "dedupe_changes_stream", awkward_dir)


def test_ingest_feed_reads_text_file_captures(spark, command, tmp_path):
    # Synthetic capture with a truncated final frame.
    capture_path = Path(tmp_path, "captures", "collector-1", "connection-1.txt")
    capture_path.parent.mkdir(parents=True)
    capture_path.write_bytes(
        b':ok\r\n\r\nevent: message\nid: 1\ndata: {"a":\ndata: 1}\n\ndata:{"b":2}\r\rdata: {"c"'
    )
    command(
        f"ingest-feed --text-files --input {{work}}/captures --output {{work}}/topic {PROGRESS_ARGS}"
    )
    records_df = spark.read.parquet(str(tmp_path / "topic")).dropna(
        subset=["partition_id", "record_ts"]
    )
    assert collect_rows(records_df, "message_no", "record_key", "payload") == [
        (1, None, '{"a":\n1}'),
        (2, None, '{"b":2}'),
    ]


def test_oversized_capture_raises_error_with_filename(command, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "MAX_CAPTURE_BYTES", 5)
    Path(tmp_path, "captures").mkdir()
    Path(tmp_path, "captures", "large.txt").write_text("data: 1\n\n")
    with pytest.raises(Exception, match="split this capture.*large.txt"):
        command(
            f"ingest-feed --text-files --input {{work}}/captures --output {{work}}/topic {PROGRESS_ARGS}"
        )


def test_start_latest_skips_only_initial_backlog(spark, command, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "log")
    for records in (
        [record(0), record(1)],
        [record(1), record(2)],
        [record(0, partition_id=1)],
    ):
        landing_zone.land(records)
        command(
            f"relay --start latest --input {{work}}/log --output {{work}}/out {PROGRESS_ARGS}"
        )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")), "partition_id", "record_offset"
    ) == [(0, 2), (1, 0)]


def test_indexer_reads_topic_written_by_feed_ingestion(
    spark, command, awkward_dir, tmp_path
):
    command(
        f"ingest-feed {FEED_ARGS} --output {{work}}/topic --progress {{work}}/ingest"
    )
    command(
        f"index --input {{work}}/topic --output {{work}}/index {PROGRESS_ARGS} {REJECTS_ARGS}"
    )
    topic_df = spark.read.parquet(str(tmp_path / "topic")).select(
        "partition_id", "record_offset", "capture_id"
    )
    docs_df = read_documents(spark, str(tmp_path / "index")).join(
        topic_df, ["partition_id", "record_offset"]
    )
    assert_matches_expected_sql(
        docs_df.select("doc_id", "payload", "capture_id"), "feed_to_index", awkward_dir
    )


def test_sigint_stops_running_query(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "in")
    query = start_foreach_batch(
        landing_zone.stream(),
        print,
        Run(str(tmp_path / "progress"), interval="1 second"),
    )
    threading.Timer(1, os.kill, [os.getpid(), signal.SIGINT]).start()
    cli.await_queries([query])
    assert not query.isActive


def test_query_failure_stops_other_queries(spark, tmp_path):
    def fail(*_):
        raise OSError("made-up outage")

    landing_zone = LandingZone(spark, tmp_path / "in")
    run_config = Run(str(tmp_path / "progress"), interval="1 second")
    landing_zone.land([record(0)])
    healthy_query = start_foreach_batch(
        landing_zone.stream(), print, run_config.stage("healthy")
    )
    with pytest.raises(Exception, match="made-up outage"):
        cli.await_queries(
            [
                healthy_query,
                start_foreach_batch(
                    landing_zone.stream(), fail, run_config.stage("failing")
                ),
            ]
        )
    assert not healthy_query.isActive


def test_broker_output_uses_one_topic_per_statistic(spark):
    line = "stats --input in --progress p --output broker://a.example:1,b.example:2/stats --broker-option kafka.x=y=z"
    context = cli.build_parser().parse_args(line.split(), cli.Call(spark=spark))
    assert [
        (topic.servers, topic.name, topic.options)
        for topic in context.stat_topics().values()
    ] == [
        ("a.example:1,b.example:2", f"stats.{name}", {"kafka.x": "y=z"})
        for name in ("bots", "website", "timeseries")
    ]

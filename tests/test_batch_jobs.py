"""Test batch job output and idempotency."""

from __future__ import annotations

import gzip
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changestats.jobs import backfill, loading, publishing, retention
from changestats.jobs.consumer_groups import ConsumerGroupReader
from changestats.operators import ordered
from changestats.operators.consumers import with_is_needed
from changestats.operators.records import POSITION_COLUMNS
from changestats.plans import feed, logs
from changestats.sources import archive, bulk_files
from changestats.sources.schemas import (
    CHANGE_RECORDS_SCHEMA,
    CONSUMER_GROUPS_SCHEMA,
    GROUP_COMMITS_SCHEMA,
    OUTBOX_MESSAGES_SCHEMA,
)
from changestats.sources.tables import read_parquet, read_table
from tests.support import (
    assert_sequential_offsets,
    timestamp_at,
    make_change_payload,
    make_dataframe,
    record,
    collect_rows,
    sql_rows,
)

DAY = 24 * 3600


def fail(*_):
    raise OSError("made-up outage")


def test_feed_uses_all_partitions_and_preserves_order(spark, data_dir):
    rows = collect_rows(feed.feed_topic_job(spark, data_dir))
    assert [row[:4] for row in rows] == sql_rows(
        data_dir,
        "SELECT capture_id, message_no, payload, captured_at FROM feed_messages",
    )
    assert_sequential_offsets(
        (partition, (captured_at, capture_id, message_no), offset)
        for capture_id, message_no, _, captured_at, partition, offset in rows
    )
    assert len(rows) < 500 or {row[4] for row in rows} == set(range(16))
    assert sorted(rows, key=lambda row: row[3:]) == sorted(
        rows, key=lambda row: (row[3], *row[:2])
    )


@pytest.mark.parametrize(
    "job, keys",
    [(logs.publish_keyed_job, "IS NOT NULL"), (logs.publish_records_job, "IS NULL")],
)
def test_every_message_is_published_once_and_in_order(spark, data_dir, job, keys):
    messages = sql_rows(
        data_dir,
        f"""SELECT DISTINCT message_id, topic, payload, if(topic <> '', 'sent', 'failed'), created_at, record_key
        FROM outbox_messages WHERE record_key {keys}""",
    )
    rows = collect_rows(
        job(spark, data_dir),
        "message_id",
        "topic",
        "payload",
        "status",
        "partition_id",
        "record_offset",
    )
    assert [row[:4] for row in rows] == [message[:4] for message in messages]

    assignments = []
    partitions_by_key = defaultdict(set)
    for (message_id, topic, _, status, partition, offset), (*_, created_at, key) in zip(
        rows, messages
    ):
        if status == "failed":
            assert partition is None and offset is None
        else:
            assert 0 <= partition < 16
            assignments.append(((topic, partition), (created_at, message_id), offset))
            partitions_by_key[key].add(partition)
    assert_sequential_offsets(assignments)
    for key, partitions in partitions_by_key.items():
        assert len(partitions) > 12 if key is None else len(partitions) == 1


def test_publish_appends_to_log_and_recovers_from_partial_failure(
    spark, tmp_path, monkeypatch
):
    def make_outbox(size):
        return make_dataframe(
            spark,
            [
                (n, "out" if n else None, "key", "text", timestamp_at(n))
                for n in range(size)
            ],
            OUTBOX_MESSAGES_SCHEMA,
        )

    publisher = publishing.Publisher(spark, str(tmp_path), partitions=3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(publisher.receipts, "append", fail)
        publisher.publish(make_outbox(3))
    publisher.publish(make_outbox(5))

    receipts = collect_rows(
        publisher.receipts.read(), "message_id", "topic", "record_offset", "record_ts"
    )
    assert receipts == [(n, "out", n - 1, timestamp_at(n)) for n in range(1, 5)]
    assignment_columns = ["message_id", *POSITION_COLUMNS]
    assert collect_rows(publisher.log.read(), *assignment_columns) == collect_rows(
        publisher.receipts.read(), *assignment_columns
    )
    assert collect_rows(publisher.failures.read(), "message_id", "reason") == [
        (0, "no_topic")
    ]
    assert (
        len(
            {
                partition_dir.name
                for partition_dir in tmp_path.glob("log/*/topic=out/partition_id=*")
            }
        )
        == 1
    )


def test_rekeyed_log_has_each_website_in_one_partition_in_arrival_order(
    spark, data_dir
):
    records = sql_rows(
        data_dir,
        "SELECT DISTINCT topic, partition_id, record_offset, website, arrival FROM changes",
    )
    rows = collect_rows(logs.rekey_by_website(spark, data_dir))
    assert [row[:4] for row in rows] == [source[:4] for source in records]
    assert len({row[3:5] for row in rows}) == len({row[3] for row in rows})
    assert_sequential_offsets(
        [(row[4], source[4], row[5]) for row, source in zip(rows, records)]
    )


def test_incremental_rekey_appends_only_new_records_unchanged(spark, tmp_path):
    records = [
        record(offset, ' {"server_name" : "a"}', sent=-offset) for offset in range(4)
    ]
    log = publishing.website_log(spark, str(tmp_path))
    publishing.rekey_by_website(make_dataframe(spark, records[:2]), log)
    publishing.rekey_by_website(make_dataframe(spark, records), log)
    assert collect_rows(
        log.read(), "record_offset", "record_key", "payload", "record_ts"
    ) == [
        (row["record_offset"], "a", row["payload"], row["record_ts"]) for row in records
    ]


def test_rekey_limits_payload_bytes_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "BYTES_PER_SLICE", 50_000)
    payload = make_change_payload(server_name="a", comment="x" * 2000)
    count = 100 * spark.sparkContext.defaultParallelism
    log = publishing.website_log(spark, str(tmp_path))
    publishing.rekey_by_website(
        make_dataframe(spark, [record(offset, payload) for offset in range(count)]), log
    )
    assert collect_rows(log.read(), "source_offset", "record_offset", "payload") == [
        (n, n, payload) for n in range(count)
    ]
    # Each task writes one file per log partition, so bytes per file reflect bytes per task.
    file_sizes_df = (
        log.read().groupBy(F.input_file_name()).agg(F.sum(F.octet_length("payload")))
    )
    assert max(size for _, size in collect_rows(file_sizes_df)) <= 55_000


def test_consumer_groups_resume_at_new_records_after_future_dated_commit(
    spark, tmp_path
):
    groups_df = make_dataframe(
        spark, [("g", "changes", None, timestamp_at(0))], CONSUMER_GROUPS_SCHEMA
    )
    commits_df = make_dataframe(
        spark,
        [(9, "g", "changes", 0, 1, timestamp_at(100 * 365 * DAY))],
        GROUP_COMMITS_SCHEMA,
    )
    reader = ConsumerGroupReader(spark, str(tmp_path))

    def consume_offsets(log_size):
        return collect_rows(
            reader.resume(
                groups_df,
                commits_df,
                make_dataframe(spark, [record(n) for n in range(log_size)]),
            ),
            "record_offset",
        )

    assert consume_offsets(3) == [(1,), (2,)]
    assert consume_offsets(4) == [(3,)]


def test_is_needed_falls_back_to_reset_policy_and_ignores_unregistered_groups(spark):
    groups = [
        ("steady", "a", None, timestamp_at(0)),
        ("early", "b", "earliest", timestamp_at(9)),
        ("late", "c", None, timestamp_at(1)),
    ]
    commits = [
        (1, "steady", "a", 0, 2, timestamp_at(5)),
        (2, "unlisted", "a", 0, 0, timestamp_at(5)),
        (3, "steady", "b", 0, 3, timestamp_at(5)),
    ]
    records_df = make_dataframe(
        spark, [record(offset, topic=topic) for topic in "abcd" for offset in range(3)]
    )
    flagged_df = with_is_needed(
        make_dataframe(spark, groups, CONSUMER_GROUPS_SCHEMA),
        make_dataframe(spark, commits, GROUP_COMMITS_SCHEMA),
        records_df,
    )
    expected = [("a", 2), ("b", 0), ("b", 1), ("b", 2), ("c", 1), ("c", 2)]
    assert (
        collect_rows(flagged_df.where("is_needed"), "topic", "record_offset")
        == expected
    )


def test_retention_keeps_unconsumed_records_and_is_idempotent(spark, tmp_path):
    groups_df = make_dataframe(
        spark, [("g", "changes", None, timestamp_at(DAY))], CONSUMER_GROUPS_SCHEMA
    )
    commits_df = make_dataframe(
        spark, [(1, "g", "changes", 0, 2, timestamp_at(5))], GROUP_COMMITS_SCHEMA
    )
    log_df = make_dataframe(
        spark,
        [
            *map(record, [0, 0, 1, 2, 5, 100]),
            record(0, partition_id=1),
            record(90, partition_id=2),
        ],
    )
    report_df = retention.trim_log(
        log_df, groups_df, commits_df, str(tmp_path / "once"), keep_seconds=10
    )
    assert [row[1:] for row in collect_rows(report_df)] == [
        (0, 2, 2, 3, 2),
        (1, 1, 1, 0, 0),
        (2, 90, 0, 1, 0),
    ]

    trimmed_df = read_parquet(spark, str(tmp_path / "once"), CHANGE_RECORDS_SCHEMA)
    assert collect_rows(trimmed_df) == collect_rows(log_df.where("record_offset >= 2"))
    rerun_report_df = retention.trim_log(
        trimmed_df, groups_df, commits_df, str(tmp_path / "twice"), keep_seconds=10
    )
    assert collect_rows(rerun_report_df, "removed_records") == [(0,), (0,)]


def test_backfill_overwrites_only_covered_date_partitions(spark, tmp_path):
    store = backfill.StatisticsStore(spark, str(tmp_path))
    store.backfill(
        make_dataframe(
            spark,
            [
                record(0, make_change_payload(server_name="a")),
                record(DAY, make_change_payload(server_name="a")),
            ],
        )
    )
    late_records = [
        record(DAY + 61, make_change_payload(server_name="c"), sent=5),
        record(DAY + 62, make_change_payload(server_name="d"), sent=-60),
    ]
    store.backfill(
        make_dataframe(
            spark,
            [record(DAY + 60, make_change_payload(server_name="b")), *late_records],
        )
    )
    assert collect_rows(store.read()) == [
        ("bots", "parse-error", None, 3),
        ("timeseries", "key-to-group", timestamp_at(-60), 1),
        ("timeseries", "key-to-group", timestamp_at(0), 1),
        ("timeseries", "key-to-group", timestamp_at(DAY + 60), 1),
        ("website", "a", timestamp_at(0), 1),
        ("website", "b", timestamp_at(DAY + 60), 1),
        ("website", "d", timestamp_at(-60), 1),
    ]
    assert list(tmp_path.glob("website/*/window_date=2024-01-02/*.parquet"))


def test_upsert_late_counts_is_idempotent(spark, tmp_path):
    table = backfill.website_counts_table(spark, str(tmp_path))
    key_schema = "website string, window_start timestamp"
    backfill.upsert_live_counts(
        table,
        make_dataframe(
            spark,
            [("a", timestamp_at(0), 5), ("b", timestamp_at(0), 1)],
            f"{key_schema}, live_count bigint",
        ),
    )
    corrections_df = make_dataframe(
        spark,
        [("a", timestamp_at(0), 2), ("c", timestamp_at(0), 3)],
        f"{key_schema}, late_count bigint",
    )
    for _ in range(2):
        backfill.upsert_late_counts(table, corrections_df)
        assert collect_rows(table.read()) == [
            ("a", timestamp_at(0), 5, 2, 7),
            ("b", timestamp_at(0), 1, 0, 1),
            ("c", timestamp_at(0), 0, 3, 3),
        ]


@pytest.mark.parametrize(
    "load, is_accepted",
    [(loading.load_by_id, "doc_id"), (loading.load_typed_changes, "is_object")],
)
def test_reload_appends_only_missing_records(
    spark, awkward_dir, tmp_path, load, is_accepted
):
    records_df = read_table(spark, awkward_dir, "change_records")
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    load(records_df.where(F.col("partition_id") == 0), table_path, quarantine_path)
    load(records_df, table_path, quarantine_path)
    select_clause = "SELECT DISTINCT topic, partition_id, record_offset"
    assert collect_rows(spark.read.parquet(table_path), *POSITION_COLUMNS) == sql_rows(
        awkward_dir, f"{select_clause} FROM changes WHERE {is_accepted} IS NOT NULL"
    )
    assert collect_rows(
        spark.read.parquet(quarantine_path), *POSITION_COLUMNS, "payload"
    ) == sql_rows(
        awkward_dir,
        f"{select_clause}, payload FROM changes WHERE {is_accepted} IS NULL",
    )


def test_archive_is_partitioned_by_hour_and_verification_detects_missing_record(
    spark, tmp_path
):
    path = str(tmp_path / "archive")
    records = [record(0, "a\nb"), record(0, "a\nb"), record(DAY + 3600)]
    archive.write_archive(make_dataframe(spark, records), path)
    files = sorted((tmp_path / "archive").glob("*/*/*.json.gz"))
    assert [file.parts[-3:-1] for file in files] == [
        ("arrival_date=2024-01-01", "arrival_hour=0"),
        ("arrival_date=2024-01-02", "arrival_hour=1"),
    ]
    assert json.loads(gzip.decompress(files[0].read_bytes()))["payload"] == "a\nb"
    with pytest.raises(archive.IncompleteArchiveError):
        archive.verify_archive(make_dataframe(spark, [*records, record(5)]), path)


def test_bulk_files_contain_complete_line_pairs_and_round_trip(
    spark, data_dir, tmp_path
):
    docs_df = read_table(spark, data_dir, "indexed_documents")
    bulk_files.write_bulk_files(docs_df, str(tmp_path / "bulk"), max_bytes=100_000)
    line_pairs = []
    for file in (tmp_path / "bulk").glob("*.txt"):
        *lines, trailing_text = file.read_bytes().decode().split("\n")
        assert trailing_text == "" and file.stat().st_size <= 100_000
        line_pairs.extend(zip(lines[::2], lines[1::2], strict=True))

    rows = collect_rows(bulk_files.read_bulk_files(spark, str(tmp_path / "bulk")))
    assert sorted(row[1:] for row in rows) == sorted(line_pairs)
    assert [
        (doc_id, json.loads(action), source) for doc_id, action, source in rows
    ] == [
        (
            doc_id,
            {"index": {"_index": "changes", "_id": doc_id}},
            payload.replace("\r", " ").replace("\n", " "),
        )
        for doc_id, payload in collect_rows(docs_df, "doc_id", "payload")
    ]


def test_bulk_files_respect_max_bytes_for_large_documents(spark, tmp_path):
    docs_df = spark.range(600, numPartitions=1).selectExpr(
        "string(id) AS doc_id", "repeat('é', id * 50) AS payload"
    )
    bulk_files.write_bulk_files(docs_df, str(tmp_path / "bulk"), max_bytes=2**20)
    assert (
        max(file.stat().st_size for file in (tmp_path / "bulk").glob("*.txt")) <= 2**20
    )
    assert bulk_files.read_bulk_files(spark, str(tmp_path / "bulk")).count() == 600

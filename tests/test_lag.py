"""Consumer lag reports count each unread record once, in a single pass over the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changestats import storage
from changestats.operators.consumers import consumer_lag, job_lag
from changestats.sources.schemas import GROUP_COMMITS_SCHEMA
from tests.support import timestamp_at, make_dataframe, sort_rows, record, collect_rows


def with_read_count(df):
    """Return an instrumented ``df`` and an accumulator that is incremented each time Spark reads a row."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    count_read = F.udf(
        lambda _: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read("topic")), read_count


@pytest.mark.parametrize("by_name", [True, False])
def test_log_and_commits_are_read_once(spark, by_name):
    records, record_reads = with_read_count(
        make_dataframe(spark, [record(offset) for offset in range(200)])
    )
    commits = [
        (1, "a", "changes", 0, 10, timestamp_at(1)),
        (2, "a", "changes", 0, 70, timestamp_at(2)),
    ]
    commits, commit_reads = with_read_count(
        make_dataframe(spark, commits, GROUP_COMMITS_SCHEMA)
    )
    groups = make_dataframe(
        spark, [("a", "changes")], "group_name string, topic string"
    )
    lag = (
        job_lag(["a"], commits, records)
        if by_name
        else consumer_lag(groups, commits, records)
    )
    assert collect_rows(lag) == [
        ("a", "changes", 0, 200, 70, 130, 130, timestamp_at(70))
    ]
    assert (record_reads.value, commit_reads.value) == (200, 2)


@pytest.mark.parametrize("broadcast_limit", [10_000, 0])
def test_lag_across_bitmap_word_boundaries_with_offset_gaps_and_duplicates(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_BYTES", broadcast_limit)
    arrival_times = {
        offset: timestamp_at(offset * 37 % 101)
        for offset in (-3, 0, 5, 63, 64, 66, 127, 130, 140, 320, 321)
    }
    committed_offsets = dict(
        zip("abcdefghijkl", (-70, -2, 0, 5, 5, 6, 63, 64, 65, 200, 321, 999))
    )
    records = make_dataframe(
        spark,
        [record(offset, arrived_at=time) for offset, time in arrival_times.items()] * 2,
    )
    commits = [
        (commit_id, name, "changes", 0, committed, timestamp_at(0))
        for commit_id, (name, committed) in enumerate(committed_offsets.items())
    ]
    expected = []
    for name, committed in committed_offsets.items():
        unread = [time for offset, time in arrival_times.items() if offset >= committed]
        expected.append(
            (
                name,
                "changes",
                0,
                322,
                committed,
                322 - committed,
                len(unread),
                min(unread, default=None),
            )
        )
    assert (
        collect_rows(
            job_lag(
                list(committed_offsets),
                make_dataframe(spark, commits, GROUP_COMMITS_SCHEMA),
                records,
            )
        )
        == expected
    )


def test_null_join_keys_match_no_commit_and_null_offsets_are_ignored(spark):
    records = [
        record(1),
        record(2, arrived_at=None),
        record(3),
        record(0, record_offset=None),
    ]
    records += [
        record(4, topic=None),
        record(5, partition_id=None),
        record(6, partition_id=1),
    ]
    positions = [
        ("changes", 0, 2),
        (None, 0, 0),
        ("changes", None, 0),
        ("changes", 1, None),
        ("gone", 0, 0),
    ]
    commits = make_dataframe(
        spark,
        [
            (commit_id, "a", *position, timestamp_at(0))
            for commit_id, position in enumerate(positions)
        ],
        GROUP_COMMITS_SCHEMA,
    )
    assert collect_rows(
        job_lag(["a"], commits, make_dataframe(spark, records))
    ) == sort_rows(
        [
            ("a", "changes", 0, 4, 2, 2, 2, timestamp_at(3)),
            ("a", "changes", 1, 7, None, None, None, None),
            ("a", "changes", None, 6, None, None, None, None),
        ]
    )
    assert collect_rows(job_lag(["a"], commits, make_dataframe(spark, []))) == []

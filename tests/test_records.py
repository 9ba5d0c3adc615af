"""Test record decoding, reading from starting offsets and dropping late records."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changestats.functions.text import decode_utf8
from changestats.operators.lateness import drop_late
from changestats.operators.records import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    read_from_offsets,
)
from changestats.plans.consumers import consume_records_job
from changestats.plans.statistics import grace_counts_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    arrival,
    assert_matches_expected_sql,
    make_dataframe,
    record,
    collect_rows,
    sql_rows,
)


def test_malformed_utf8_is_replaced_per_unicode_standard(spark):
    rng = random.Random(6)
    boundary_bytes = (
        b"\x00a\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    )
    samples = {
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(20_000)
    }
    decoded = make_dataframe(
        spark, [(data,) for data in samples], "data binary"
    ).withColumn("text", decode_utf8(F.col("data")))
    for data, text in collect_rows(decoded):
        assert text == data.decode(errors="replace"), data


def test_consumer_decodes_every_record_as_text(spark, data_dir):
    def decode_bytes(data):
        return None if data is None else data.decode(errors="replace")

    raw_records_sql = "SELECT DISTINCT topic, partition_id, record_offset, key_bytes, value_bytes FROM app_records"
    expected = [
        (*position, decode_bytes(key), decode_bytes(value))
        for *position, key, value in sql_rows(data_dir, raw_records_sql)
    ]
    assert collect_rows(consume_records_job(spark, data_dir)) == expected


def test_grace_period_counts_drop_no_records_from_single_batch_backlog(spark, data_dir):
    assert_matches_expected_sql(
        grace_counts_stream(spark, data_dir), "website_counts", data_dir
    )


def test_read_from_offsets_reads_unlisted_partitions_in_full(spark):
    records = make_dataframe(
        spark,
        [
            record(offset, partition_id=partition)
            for partition in (0, 1)
            for offset in (4, 5)
        ],
    )
    starting_offsets = make_dataframe(
        spark,
        [("changes", 0, 5)],
        "topic string, partition_id bigint, next_offset bigint",
    )
    assert collect_rows(
        read_from_offsets(records, starting_offsets), "partition_id", "record_offset"
    ) == [(0, 5), (1, 4), (1, 5)]


@pytest.mark.parametrize("scope", [[], PARTITION_COLUMNS])
def test_drop_late_matches_sequential_reference(spark, scope):
    rows = generate_edge_case_tables()["change_records"]
    window_seconds = 7
    open_windows, on_time_positions = {}, []
    for row in sorted(rows, key=arrival):
        scope_key = tuple(row[name] for name in scope)
        window = int(row["record_ts"].timestamp()) // window_seconds
        if window >= open_windows.get(scope_key, window):
            open_windows[scope_key] = window
            on_time_positions.append(tuple(row[name] for name in POSITION_COLUMNS))
    assert collect_rows(
        drop_late(make_dataframe(spark, rows), window_seconds, scope), *POSITION_COLUMNS
    ) == sorted(on_time_positions)

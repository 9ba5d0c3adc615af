"""Document index writes are idempotent and independent of how the input is batched."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from changestats.jobs import index_upkeep
from changestats.sources.document_index import DocumentIndex
from changestats.sources.schemas import (
    DOCUMENT_REQUESTS_SCHEMA,
    INDEXED_DOCUMENTS_SCHEMA,
)
from changestats.sources.tables import read_table
from tests.support import (
    assert_matches_expected_sql,
    timestamp_at,
    make_change_payload,
    make_dataframe,
    record,
    collect_rows,
)


@pytest.mark.parametrize(
    "first_part",
    ["true", "arrived_at < '2024-01-01'", "partition_id > 0", "record_offset % 2 = 1"],
)
def test_partial_upsert_then_full_replay_matches_single_upsert(
    spark, awkward_dir, tmp_path, first_part
):
    records, existing = (
        read_table(spark, awkward_dir, name)
        for name in ("change_records", "indexed_documents")
    )
    batch_index, incremental_index = (
        DocumentIndex(spark, str(tmp_path / name)) for name in ("once", "parts")
    )
    batch_index.create(existing)
    assert_matches_expected_sql(
        index_upkeep.upsert_documents(batch_index, records),
        "upsert_documents",
        awkward_dir,
    )
    for batch in (records.where(first_part), records):
        incremental_index.create(existing)
        incremental_index.write_records(batch)
    assert collect_rows(incremental_index.read()) == collect_rows(batch_index.read())
    assert collect_rows(incremental_index.rejects()) == collect_rows(
        batch_index.rejects()
    )


def test_partitioned_write_separates_rejects_without_extra_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, partitionBy=None):
        if partitionBy:
            writer._df.limit(0).write.saveAsTable(
                "parts", partitionBy=partitionBy, path=str(tmp_path / "parts")
            )
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO parts SELECT * FROM {rows}", rows=writer._df
                ).first()[0]
            )
            spark.sql("DROP TABLE parts")
        original_write(writer, path, partitionBy=partitionBy)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    DocumentIndex(spark, str(tmp_path / "index")).write_records(
        make_dataframe(spark, [record(0, make_change_payload("a")), record(1)])
    )
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [part#" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_deduplicates_interleaved_documents_and_rejects(spark, tmp_path):
    # Synthetic payloads; every other one lacks a usable id.
    payloads = [
        make_change_payload("a", n=1),
        None,
        make_change_payload("b"),
        "",
        make_change_payload("a", n=2),
        make_change_payload(""),
    ]
    index = DocumentIndex(spark, str(tmp_path))
    records = [record(offset, payload) for offset, payload in enumerate(payloads)]
    for batch in ([], records * 2, records):
        index.write_records(make_dataframe(spark, batch))
    documents = collect_rows(index.read(), "doc_id", "payload", "doc_version")
    assert documents == [
        ("a", make_change_payload("a", n=2), 2),
        ("b", make_change_payload("b"), 1),
    ]
    rejects = collect_rows(index.rejects(), "record_offset", "reason")
    assert rejects == [(1, "no_payload"), (3, "no_payload"), (5, "unusable_id")]


def test_put_upserts_latest_valid_body(spark, tmp_path):
    index = DocumentIndex(spark, str(tmp_path))
    index.create(
        make_dataframe(
            spark,
            [
                ("a", make_change_payload(old=1), 4, timestamp_at(0)),
                ("b", make_change_payload(old=2), 1, timestamp_at(0)),
            ],
            INDEXED_DOCUMENTS_SCHEMA,
        )
    )
    requests = [
        (2, timestamp_at(1), "PUT", "a", make_change_payload(n=2)),
        (1, timestamp_at(1), "PUT", "a", make_change_payload(n=1)),
        (3, timestamp_at(2), "PUT", "a", "[]"),
        (4, timestamp_at(3), "PUT", "c", make_change_payload(n=4)),
    ]
    for _ in range(2):
        responses = index.put(
            make_dataframe(spark, requests * 2, DOCUMENT_REQUESTS_SCHEMA)
        )
        assert [response[2:] for response in collect_rows(responses)] == [
            ("updated", 5, None, None),
            ("updated", 6, None, None),
            ("rejected", None, "not_object", "[]"),
            ("created", 1, None, None),
        ]
    assert collect_rows(
        index.read(), "doc_id", "payload", "doc_version", "indexed_at"
    ) == [
        ("a", make_change_payload(n=2), 6, timestamp_at(1)),
        ("b", make_change_payload(old=2), 1, timestamp_at(0)),
        ("c", make_change_payload(n=4), 1, timestamp_at(3)),
    ]


def test_put_overwrites_earlier_records_and_is_overwritten_by_later_ones(
    spark, tmp_path
):
    index = DocumentIndex(spark, str(tmp_path))
    index.write_records(
        make_dataframe(spark, [record(50, make_change_payload("a", n=1))])
    )
    index.put(
        make_dataframe(
            spark,
            [(1, timestamp_at(9), "PUT", "a", make_change_payload(n=2))],
            DOCUMENT_REQUESTS_SCHEMA,
        )
    )
    index.compact()
    index.write_records(
        make_dataframe(spark, [record(50, make_change_payload("a", n=1))])
    )
    assert collect_rows(index.read(), "payload", "doc_version") == [
        (make_change_payload(n=2), 2)
    ]
    index.write_records(
        make_dataframe(spark, [record(3, make_change_payload("a", n=3))])
    )
    assert collect_rows(index.read(), "payload", "doc_version") == [
        (make_change_payload("a", n=3), 3)
    ]

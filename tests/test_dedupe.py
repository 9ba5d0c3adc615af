"""Test writing the first record of each change to the deduplicated topic. All payloads are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from changestats.sources.schemas import IDENTIFIED_RECORDS_SCHEMA
from changestats.sources.segments import SegmentFolder
from changestats.streaming.dedupe import deduplicated_topic, start_dedupe
from changestats.streaming.indexing import rejects_folder
from changestats.streaming.runs import Run
from tests.support import LandingZone, make_change_payload, record, collect_rows


@pytest.fixture
def dedupe(spark, tmp_path):
    """Provide a function that runs the deduplication job on the given batches and returns the rejected rows."""

    def run_dedupe(sink, *batches):
        landing_zone = LandingZone(spark, tmp_path / "in")
        rejects = rejects_folder(spark, str(tmp_path / "rejects"))
        for batch in batches:
            landing_zone.land(batch)
        start_dedupe(
            landing_zone.stream(), sink, rejects, Run(str(tmp_path / "progress"))
        ).awaitTermination()
        return collect_rows(rejects.read(), "record_offset", "reason", "payload")

    return run_dedupe


def test_accepted_records_are_written_once_with_topic_schema(
    spark, tmp_path, monkeypatch, dedupe
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    output_dir = tmp_path / "clean 100%20"
    sink = deduplicated_topic(spark, str(output_dir))
    assert (
        dedupe(
            sink,
            [
                record(0, make_change_payload("a")),
                record(1, make_change_payload("a")),
                record(2, make_change_payload("b")),
            ],
        )
        == []
    )

    assert collect_rows(sink.read(), "doc_id", "record_offset") == [("a", 0), ("b", 2)]
    assert {
        tuple(pq.read_schema(file).names) for file in output_dir.rglob("*.parquet")
    } == {tuple(sink.schema.names)}
    assert len(written_paths) == 1


def test_invalid_duplicate_and_empty_batches_leave_no_staging_files(
    spark, tmp_path, dedupe
):
    sink = deduplicated_topic(spark, str(tmp_path / "clean"))
    invalid_records = [
        record(0, None),
        record(1, "[]"),
        record(2, "{}"),
        record(3, make_change_payload("")),
    ]
    mixed_records = [
        record(4, make_change_payload("a"), topic=None),
        record(5, ""),
        record(6, make_change_payload("a", n=2)),
    ]

    assert dedupe(sink, invalid_records * 2, [], mixed_records * 2, mixed_records) == [
        (0, "no_payload", None),
        (1, "not_object", "[]"),
        (2, "missing_id", "{}"),
        (3, "unusable_id", make_change_payload("")),
        (5, "no_payload", ""),
    ]
    assert collect_rows(sink.read(), "doc_id", "topic", "payload") == [
        ("a", None, make_change_payload("a"))
    ]
    assert not list(tmp_path.glob("clean/_staging/*"))


@pytest.mark.parametrize(
    "schema, partition_by",
    [("payload string", []), (IDENTIFIED_RECORDS_SCHEMA, ["topic"])],
)
def test_preserves_custom_sink_schema_and_partitioning(
    spark, tmp_path, dedupe, schema, partition_by
):
    sink = SegmentFolder(spark, str(tmp_path / "clean"), schema, partition_by)
    dedupe(sink, [record(0, make_change_payload("a")), record(1, None)])
    assert collect_rows(sink.read(), "payload") == [(make_change_payload("a"),)]
    file_columns = {
        name
        for file in tmp_path.glob("clean/**/*.parquet")
        for name in pq.read_schema(file).names
    }
    assert file_columns == set(sink.schema.names) - set(partition_by)


def test_non_file_sink_receives_deduplicated_rows(dedupe):
    published = []
    sink = SimpleNamespace(
        append=lambda df, _: published.extend(
            collect_rows(df, "doc_id", "record_offset")
        )
    )
    dedupe(
        sink,
        [
            record(0, make_change_payload("a")),
            record(1, None),
            record(2, make_change_payload("a")),
        ],
    )
    assert published == [("a", 0)]

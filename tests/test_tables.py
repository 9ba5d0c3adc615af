"""Tests for segment folders, keyed tables and shared storage."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changestats import storage
from changestats.sources import segments
from changestats.sources.keyed_table import KeyedTable
from changestats.sources.segments import SegmentFolder, SegmentStore
from tests.support import make_dataframe, collect_rows

ROW_SCHEMA = "key string, version bigint, value string"
ROW_WITH_TOMBSTONE_SCHEMA = f"{ROW_SCHEMA}, is_deleted boolean"


def test_append_is_idempotent_and_replace_supersedes_earlier_segments(spark, tmp_path):
    folder = SegmentFolder(spark, str(tmp_path / "absent"), "id bigint")
    assert collect_rows(folder.read()) == []
    folder.append(spark.range(0, 1), "a")
    folder.append(spark.range(5, 6), "a")
    folder.append(spark.range(1, 2), "b")
    assert (
        collect_rows(folder.read(), "id")
        == collect_rows(spark.read.parquet(folder.path), "id")
        == [(0,), (1,)]
    )

    folder.replace(spark.range(2, 3), "c")
    assert collect_rows(folder.read(), "id") == [(2,)]
    assert collect_rows(folder.read(before="c"), "id") == [(0,), (1,)]
    assert collect_rows(folder.read_written("b"), "id") == [(1,)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    folder = SegmentFolder(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        folder.append(failing_df, "a")
    assert folder.is_new()
    folder.append(spark.range(8), "a")
    assert spark.read.parquet(folder.path).count() == 8


def test_append_rejects_path_traversal_in_write_id(spark, tmp_path):
    with pytest.raises(ValueError, match="write id"):
        SegmentFolder(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_upsert_keeps_highest_version_even_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ROW_SCHEMA, ["key"], ["version"])
    table.upsert(
        make_dataframe(
            spark, [("a", 1, "old"), ("a", 3, "new"), ("b", 1, "old")], ROW_SCHEMA
        ),
        "first",
    )
    table.upsert(
        make_dataframe(
            spark,
            [("a", 2, "stale", False), ("b", 2, None, True)],
            ROW_WITH_TOMBSTONE_SCHEMA,
        ),
        "second",
    )
    assert collect_rows(table.read()) == [("a", 3, "new")]

    compacted_table = KeyedTable(
        spark, str(tmp_path / "copy"), ROW_SCHEMA, ["key"], ["version"]
    )
    table.compact(compacted_table)
    compacted_table.upsert(
        make_dataframe(spark, [("b", 1, "old")], ROW_SCHEMA), "redelivered"
    )
    assert collect_rows(compacted_table.read()) == [("a", 3, "new")]


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.upsert(
        make_dataframe(
            spark,
            [("same", 1, None), ("changed", 1, "x"), ("gone", 1, "x")],
            ROW_SCHEMA,
        ),
        "first",
    )
    revised_rows = [("added", 1, "x"), ("changed", 1, None), ("same", 1, None)]
    table.revise(
        table.read(), make_dataframe(spark, revised_rows, ROW_SCHEMA), "second"
    )
    written_rows = collect_rows(
        table.folder.read_written("second"), "key", "is_deleted"
    )
    assert written_rows == [("added", False), ("changed", False), ("gone", True)]
    assert collect_rows(
        table.read(among=make_dataframe(spark, [("same",), ("gone",)], "key string"))
    ) == [("same", 1, None)]

    table.compact()
    assert (
        collect_rows(table.folder.read(), *table.columns)
        == collect_rows(table.read())
        == revised_rows
    )


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 2)
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.upsert(
        spark.range(20_000).selectExpr(
            "string(id) AS key", "id AS version", "md5(string(id)) AS value"
        )
    )
    for change in [("0", 1, None, True), ("1", 2, "x", False), ("1", 3, "y", False)]:
        table.upsert(make_dataframe(spark, [change], ROW_WITH_TOMBSTONE_SCHEMA))
        assert table.folder.live_paths()[:-1] == [table.folder.path_of(0)]
    assert collect_rows(table.read(where=F.col("key").isin("0", "1"))) == [
        ("1", 3, "y")
    ]


def test_compaction_bounds_write_amplification_and_segment_count(spark, tmp_path):
    store = SegmentStore(spark, str(tmp_path))
    written_bytes = 0

    def add_segment(size: int, num_replaced: int = 0) -> int:
        store.add(
            lambda path: storage.write_text(spark, f"{path}/rows", "x" * size),
            replacing=num_replaced,
        )
        return size

    for _ in range(150):
        written_bytes += add_segment(2000)
        if merge_paths := store.due_for_merging():
            written_bytes += add_segment(
                sum(
                    storage.size_in_bytes(spark, f"{path}/rows") for path in merge_paths
                ),
                len(merge_paths),
            )
        assert len(store.live_paths()) <= segments.MAX_SEGMENTS
    assert (
        sum(storage.size_in_bytes(spark, f"{path}/rows") for path in store.live_paths())
        == 150 * 2000
    )
    assert written_bytes < 5 * 150 * 2000


def test_storage_calls_per_write_are_independent_of_segment_count(
    spark, tmp_path, monkeypatch
):
    def count_storage_calls(num_segments: int) -> int:
        folder = SegmentFolder(spark, str(tmp_path / str(num_segments)), "id bigint")
        for number in range(num_segments):
            metadata_path = Path(folder.path_of(number), "_segment.json")
            metadata_path.parent.mkdir(parents=True)
            metadata_path.write_text(
                json.dumps(
                    {
                        "number": number,
                        "write_id": f"w{number}",
                        "live": [[0, number + 1]],
                    }
                )
            )
        folder.replace(spark.range(1), "first-since-restart")

        calls, original_locate = [], storage._locate
        with monkeypatch.context() as patch:
            patch.setattr(
                storage,
                "_locate",
                lambda session, path: calls.append(path)
                or original_locate(session, path),
            )
            folder.replace(folder.read(before="next"), "next")
        assert folder.path not in calls and folder.newest().number == num_segments + 1
        return len(calls)

    assert count_storage_calls(10) == count_storage_calls(10_000)


def test_temporary_tables_cleans_up_only_tables_created_in_context(spark):
    persistent_df = storage.written(spark.range(3))
    with storage.temporary_tables():
        temp_files = storage.written(persistent_df).inputFiles()
        assert all(storage.exists(spark, path) for path in temp_files)
    assert (
        not any(storage.exists(spark, path) for path in temp_files)
        and persistent_df.count() == 3
    )


def make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_dir_uses_cluster_checkpoint_dir():
    cluster_session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_work_dir(cluster_session, "step").startswith(
        "hdfs:///shared/changestats/step-"
    )


def test_work_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_work_dir(make_mock_cluster_session({}), "step")

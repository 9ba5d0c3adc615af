"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats import storage
from changestats.operators import (
    counts,
    documents,
    graphs,
    history,
    lateness,
    log_audit,
    pages,
    statistics,
    trends,
)
from changestats.operators.ordered import RangePartitionedWindow
from changestats.plans.catalog import all_queries
from changestats.sources.document_index import DocumentIndex
from changestats.sources.tables import read_table


@pytest.fixture(autouse=True)
def as_if_large(use_setting):
    """Disable auto-broadcast and lower AQE size thresholds so Spark plans small tables like large ones."""
    use_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    use_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    use_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "change_records")


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_statistics_use_one_scan_one_parse_and_one_pre_aggregated_shuffle(records):
    plan = get_executed_plan(statistics.count_statistics(records))
    assert (
        plan.count("FileScan")
        == plan.count("allowSingleQuotes")
        == count_shuffles(plan)
        == 1
    )
    assert "partial_count" in plan


def test_payload_filter_does_not_reparse_and_other_filters_are_pushed_down(records):
    plan = get_executed_plan(
        documents.filter_with_doc_id(records).where(
            (F.col("doc_id") != "x") & (F.col("partition_id") == 1)
        )
    )
    assert plan.count("allowSingleQuotes") == 1
    assert "EqualTo(partition_id,1)" in plan


@pytest.mark.parametrize(
    "operator",
    [counts.event_timeseries, trends.event_rate_smoothed, log_audit.delivery_report],
)
def test_unused_payload_column_is_pruned(records, operator):
    assert "payload" not in get_executed_plan(operator(records))


@pytest.mark.parametrize(
    "operator", [trends.count_changelog, trends.top_websites, trends.counts_rollup]
)
def test_reused_counts_are_computed_once(records, operator):
    assert get_executed_plan(operator(records)).count("FileScan") == 1


def test_drop_late_does_not_shuffle_records(records):
    plan = get_executed_plan(lateness.drop_late(records, 10))
    assert count_shuffles(plan[: plan.index("FileScan")]) == 0


def test_rankings_apply_window_group_limit_before_shuffle(records):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(pages.top_pages(records))
    )


def test_chained_windows_shuffle_rows_once(records):
    plan = get_executed_plan(history.document_history(records))
    assert count_shuffles(plan[: plan.index("FileScan")]) == 1


def test_only_rows_near_a_late_record_are_sorted(spark, monkeypatch):
    sorted_row_counts = []
    original_evenly = RangePartitionedWindow.evenly
    monkeypatch.setattr(
        RangePartitionedWindow,
        "evenly",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_evenly(df, *args),
    )
    log = spark.range(100_000).selectExpr(
        "'changes' AS topic",
        "id % 4 AS partition_id",
        "id AS record_offset",
        "timestamp_millis(id) AS arrived_at",
        "timestamp_millis(if(id = 50500, 0, id)) AS record_ts",
    )
    late_records = lateness.find_late_records(log).select(
        "record_offset", F.unix_millis("stream_time")
    )
    assert (
        late_records.collect() == [(50_500, 50_499)] and sum(sorted_row_counts) < 1200
    )


def test_high_volume_second_is_reduced_to_distinct_timestamps_before_sorting(
    spark, monkeypatch
):
    sorted_row_counts = []
    original_evenly = RangePartitionedWindow.evenly
    monkeypatch.setattr(
        RangePartitionedWindow,
        "evenly",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_evenly(df, *args),
    )
    log = spark.range(100_000).selectExpr(
        "'changes' AS topic",
        "0L AS partition_id",
        "id AS record_offset",
        "timestamp_seconds(61) AS arrived_at",
        "timestamp_millis(if(id = 50500, 0, 60000 + id div 1000)) AS record_ts",
    )
    late_records = lateness.find_late_records(log).select(
        "record_offset", F.unix_millis("stream_time")
    )
    assert late_records.collect() == [(50_500, 60_050)] and sorted_row_counts == [101]


def test_requests_for_hot_document_use_skew_join(spark, awkward_dir, tmp_path):
    index = DocumentIndex(spark, str(tmp_path))
    index.create(read_table(spark, awkward_dir, "indexed_documents"))
    skewed_id_expr = "if(id > 99, 'hot', string(id)) AS doc_id"
    requests = spark.range(30_000).selectExpr(
        "id AS request_id", "'GET' AS verb", skewed_id_expr
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(index.get(requests))


def test_edges_to_hot_root_use_skew_join(spark, monkeypatch, use_setting):
    use_setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    plans = []
    monkeypatch.setattr(
        graphs,
        "written",
        lambda df: plans.append(get_executed_plan(df)) or storage.written(df),
    )
    graphs.find_roots(
        spark.range(30_000).selectExpr("id AS node", "if(id > 0, 0, NULL) AS parent")
    )
    assert "SortMergeJoin(skew=true)" in plans[-1]


@pytest.mark.parametrize(
    "name",
    [
        "document_index_job",
        "dedupe_changes_stream",
        "consume_records_job",
        "split_rejects",
    ],
)
def test_payloads_are_never_cached_on_executors(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert not all_queries()[name](spark, awkward_dir).isEmpty()


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin(skew=true)")]
)
def test_lookup_uses_broadcast_join_if_small_and_skew_join_otherwise(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(storage, "MAX_BROADCAST_BYTES", limit)
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    assert join in get_executed_plan(
        skewed_df.join(storage.prepare_lookup(skewed_df.groupBy("key").count()), "key")
    )

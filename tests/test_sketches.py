"""Sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from changestats.operators import sketches
from changestats.plans.editors import distinct_editors_approx
from changestats.plans.pages import heavy_pages_approx
from changestats.plans.search import indexed_id_filter
from changestats.plans.trends import delay_quantiles_approx
from tests.support import collect_rows, sql_rows


def assert_editor_estimates(rows, exact_counts):
    estimates = {(site, hour): estimate for site, hour, estimate in rows}
    assert len(rows) == len(exact_counts) and estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(0.05 * count, 2)
        for group, count in exact_counts.items()
    )


def assert_heavy_pages(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {page for page, count in exact_counts.items() if count > total / 1000} <= {
        row[:2] for row in rows
    }
    for site, title, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[site, title] >= total / 2000
        assert abs(estimate - exact_counts[site, title]) <= total / 2000


def test_distinct_editor_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = sql_rows(
        data_dir,
        """SELECT server_name, hour, count(DISTINCT user_name) FROM changes
        WHERE server_name IS NOT NULL AND user_name IS NOT NULL GROUP BY server_name, ROLLUP (hour)""",
    )
    assert_editor_estimates(
        collect_rows(distinct_editors_approx(spark, data_dir)),
        {row[:2]: row[2] for row in exact_counts},
    )


def test_distinct_editor_estimates_with_high_cardinality_and_overlap_across_hours(
    spark,
):
    payload = F.to_json(
        F.struct(
            F.lit("a").alias("server_name"),
            (F.col("id") % 70_000).cast("string").alias("user"),
        )
    )
    record_ts = F.timestamp_seconds(F.floor(F.col("id") / 50_000) * 3600)
    records = spark.range(100_000).select(
        payload.alias("payload"), record_ts.alias("record_ts")
    )
    rows = collect_rows(
        sketches.estimate_distinct_editors(sketches.build_editor_sketches(records))
    )
    assert len(rows) == 3
    assert_editor_estimates(
        rows, {(site, hour): 50_000 if hour else 70_000 for site, hour, _ in rows}
    )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = sql_rows(
        data_dir,
        "SELECT server_name, title, count(*) FROM changes WHERE server_name || title IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_pages(
        collect_rows(heavy_pages_approx(spark, data_dir)),
        {row[:2]: row[2] for row in exact_counts},
    )


def test_finds_heavy_hitters_with_far_more_pages_than_counters(spark):
    # Odd rows each get a unique page; even rows go to pages with frequencies on both sides of the threshold.
    hot_page_id = F.floor(F.sqrt(F.pmod(F.xxhash64("id"), F.lit(600**2))))
    title = (
        F.when(F.col("id") % 2 == 0, hot_page_id).otherwise(-F.col("id")).cast("string")
    )
    pages = spark.range(300_000).select(
        F.lit("a").alias("server_name"), title.alias("title")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(pages.groupBy("server_name", "title").count())
    }
    rows = collect_rows(
        sketches.find_heavy_hitter_pages(
            pages.select(F.to_json(F.struct("*")).alias("payload"))
        )
    )
    assert len(rows) > 100
    assert_heavy_pages(rows, exact_counts)


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    for hour, delay in sql_rows(
        data_dir,
        """SELECT date_trunc('hour', arrived_at), floor((epoch_us(arrived_at) - epoch_us(record_ts)) / 1000)
        FROM deliveries""",
    ):
        delays[hour].append(delay)
    rows = collect_rows(delay_quantiles_approx(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (hour, pct, len(delays[hour])) for hour in delays for pct in (50, 95, 99)
    ]
    for hour, percentile, count, estimate in rows:
        assert estimate in delays[hour]
        assert (
            sum(delay < estimate for delay in delays[hour])
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            sum(delay <= estimate for delay in delays[hour])
            >= (percentile / 100 - 0.005) * count
        )


def test_id_filter_has_no_false_negatives(spark, data_dir):
    exact_membership = sql_rows(
        data_dir,
        """SELECT DISTINCT doc_id, doc_id IN (SELECT doc_id FROM indexed_documents)
        FROM document_requests WHERE doc_id IS NOT NULL""",
    )
    probe_results = collect_rows(indexed_id_filter(spark, data_dir))
    assert [doc_id for doc_id, _ in probe_results] == [
        doc_id for doc_id, _ in exact_membership
    ]
    pairs = [
        (is_indexed, maybe_indexed)
        for (_, is_indexed), (_, maybe_indexed) in zip(exact_membership, probe_results)
    ]
    assert (True, False) not in pairs
    assert pairs.count((False, True)) <= 0.02 * pairs.count((False, False)) + 3


def test_stored_id_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_doc_ids(start, end):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("doc_id")
        )

    sketches.build_id_filter(make_doc_ids(0, 50_000)).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 2 * 50_000 + 8192
    )
    stored_filter = spark.read.parquet(str(tmp_path / "filter"))
    assert (
        sketches.probe_id_filter(make_doc_ids(0, 50_000), stored_filter)
        .where("maybe_indexed")
        .count()
        == 50_000
    )
    assert (
        sketches.probe_id_filter(make_doc_ids(50_000, 100_000), stored_filter)
        .where("maybe_indexed")
        .count()
        < 500
    )

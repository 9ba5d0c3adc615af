"""Approximate aggregations using bounded-size sketches. Each task pre-aggregates, so only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.json_fields import string_at, with_payload_fields
from changestats.functions.windows import HOUR, micros_between, window_start

# 2**14 registers give a standard error of 0.8% in at most 8 KiB. Small groups need far less space.
EDITOR_SKETCH_PRECISION = 14
# A KLL sketch is exact up to this many rows. Beyond that, its rank error is about 0.1%.
QUANTILE_SKETCH_SIZE = 3_000
# Number of intermediate groups in the two-stage merge of per-task sketches.
MERGE_GROUPS = 64

# Each id sets one bit in each of the eight words of its Bloom filter block. At 12 bits per id, the
# false positive rate is about 1 in 250.
FILTER_WORDS = [f"word_{index}" for index in range(8)]
IDS_PER_BLOCK = 64 * len(FILTER_WORDS) // 12


def build_editor_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the editors per ``server_name`` and hour."""
    return (
        with_payload_fields(
            records, server_name=string_at("server_name"), user_name=string_at("user")
        )
        .dropna(subset=["server_name", "user_name"])
        .groupBy("server_name", window_start("record_ts", HOUR).alias("hour_start"))
        # Hash the name first, because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("user_name"), EDITOR_SKETCH_PRECISION).alias(
                "sketch"
            )
        )
    )


def estimate_distinct_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors per website and hour. Rows with a null hour hold each website's all-time estimate."""
    all_time = sketches.groupBy("server_name").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_time, allowMissingColumns=True).select(
        "server_name",
        "hour_start",
        F.hll_sketch_estimate("sketch").alias("editor_estimate"),
    )


def find_heavy_hitter_pages(
    records: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Find pages that account for more than ``1 / inverse_support`` of the rows, using a frequent-items sketch.

    With ``m`` counters, the error is at most ``3.5 / m`` of all rows, which here is under a quarter of the
    threshold. Filtering at 75% of the threshold therefore keeps every heavy hitter and no page below 50% of it.
    """
    num_counters = 16 * inverse_support
    pages = (
        with_payload_fields(
            records, server_name=string_at("server_name"), title=string_at("title")
        )
        .dropna(subset=["server_name", "title"])
        .select(
            F.to_json(F.struct("server_name", "title")).alias("page"), _merge_group()
        )
    )
    merged = (
        pages.groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(page, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant, because a global aggregation fails when there are no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
            "total_rows",
        )
        .where(F.col("count") * inverse_support >= F.col("total_rows") * 0.75)
        .withColumn("page", F.from_json("item", "server_name string, title string"))
        .select("page.*", F.col("count").alias("change_estimate"), "total_rows")
    )


def estimate_delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the send-to-arrival delay in milliseconds, per arrival hour."""
    delays = records.select(
        window_start("arrived_at", HOUR).alias("hour_start"),
        F.floor(micros_between("record_ts", "arrived_at") / 1000).alias("delay_ms"),
        _merge_group(),
    )
    hourly = (
        delays.groupBy("hour_start", "merge_group")
        .agg(
            F.kll_sketch_agg_bigint("delay_ms", QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("hour_start")
        .agg(
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.sum("rows").alias("row_count"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("quantile_pct", "delay_ms")
    return hourly.select("*", by_percentile).select(
        "hour_start", "quantile_pct", "row_count", "delay_ms"
    )


def build_id_filter(index: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over ``doc_id`` as a DataFrame, so it never has to fit on one machine."""
    block_count = index.count() // IDS_PER_BLOCK + 1
    return (
        index.groupBy(_block_index(F.lit(block_count)).alias("block"))
        .agg(*(F.bit_or(_bit_mask(word)).alias(word) for word in FILTER_WORDS))
        .withColumn("block_count", F.lit(block_count).cast("bigint"))
    )


def probe_id_filter(ids: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Return each distinct ``doc_id`` with a ``maybe_indexed`` flag, which has no false negatives."""
    block_count = id_filter.select(F.max("block_count")).scalar()
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(_bit_mask(word)) != 0 for word in FILTER_WORDS)
    )
    return (
        ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("block", _block_index(block_count))
        .join(id_filter, "block", "left")
        .select("doc_id", F.coalesce(all_bits_set, F.lit(False)).alias("maybe_indexed"))
    )


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")


def _block_index(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count)


def _bit_mask(word: str) -> Column:
    position = F.pmod(F.xxhash64(F.lit(word), "doc_id"), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

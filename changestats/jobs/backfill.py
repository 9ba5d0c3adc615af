"""Batch backfills and corrections for late records dropped by the streaming statistics."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.lateness import website_counts_by_lateness
from changestats.operators.statistics import (
    ALL_STATISTICS,
    COUNTS_SCHEMA,
    GROUP_COLUMNS,
    Statistic,
    explode_statistics,
    with_stat_keys,
)
from changestats.sources.keyed_table import KeyedTable
from changestats.sources.segments import DatePartitionedTable
from changestats.storage import written

_DATE_COL = "window_date"


class StatisticsStore:
    """Stores one table per statistic, partitioned by UTC date. All-time totals are summed across partitions."""

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{COUNTS_SCHEMA}, {_DATE_COL} date"
        self.tables = {
            stat.name: DatePartitionedTable(
                spark, f"{base_path}/{stat.name}", schema, _DATE_COL
            )
            for stat in ALL_STATISTICS
        }

    def backfill(
        self,
        records_df: DataFrame,
        first_date: date | None = None,
        last_date: date | None = None,
    ) -> None:
        """Recompute all counts and overwrite the partitions from ``first_date`` to ``last_date``, inclusive.

        The range defaults to the arrival dates in ``records_df``. The input has only partial data for other
        dates, so those partitions are written only if they do not exist yet. Set ``first_date`` if retention
        has removed part of a day.
        """
        exploded_df = explode_statistics(
            with_stat_keys(records_df, ALL_STATISTICS), ALL_STATISTICS
        )
        grouped_by_date = exploded_df.groupBy(
            *GROUP_COLUMNS, F.to_date("record_ts").alias(_DATE_COL)
        )
        counts_df = written(grouped_by_date.agg(F.count("*").alias("event_count")))
        arrival_range = records_df.select(
            F.min(F.to_date("arrived_at")), F.max(F.to_date("arrived_at"))
        ).first()
        is_in_range = F.col(_DATE_COL).between(
            F.lit(first_date or arrival_range[0]), F.lit(last_date or arrival_range[1])
        )
        for name, table in self.tables.items():
            partition_exists = F.col(_DATE_COL).cast("string").isin(table.dates())
            backfill_df = counts_df.where(
                (F.col("stat") == name) & (is_in_range | ~partition_exists)
            )
            table.replace_dates(backfill_df.hint("rebalance", _DATE_COL))

    def read(self) -> DataFrame:
        def read_statistic(statistic: Statistic) -> DataFrame:
            counts_df = self.tables[statistic.name].read().drop(_DATE_COL)
            totals_df = counts_df.groupBy(*GROUP_COLUMNS).agg(
                F.sum("event_count").alias("event_count")
            )
            return counts_df if statistic.window_seconds else totals_df

        return reduce(DataFrame.unionByName, map(read_statistic, ALL_STATISTICS))


def website_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the per-minute website counts table. Late counts are stored separately so corrections are idempotent."""
    schema = "website string, window_start timestamp, live_count bigint, late_count bigint, corrected_count bigint"
    return KeyedTable(spark, path, schema, ["website", "window_start"])


def upsert_live_counts(table: KeyedTable, counts_df: DataFrame) -> None:
    """Upsert ``live_count`` for the given windows."""
    _upsert_count_column(table, counts_df, "live_count", "late_count")


def upsert_late_counts(table: KeyedTable, counts_df: DataFrame) -> None:
    """Upsert ``late_count`` for the given windows."""
    _upsert_count_column(table, counts_df, "late_count", "live_count")


def correct_website_counts(table: KeyedTable, records_df: DataFrame) -> None:
    """Upsert the live website counts, then merge in the counts of records dropped as late."""
    counts_df = written(website_counts_by_lateness(records_df))
    upsert_live_counts(table, counts_df)
    upsert_late_counts(table, counts_df.where(F.col("late_count") > 0))


def _upsert_count_column(
    table: KeyedTable, counts_df: DataFrame, count_col: str, other_count_col: str
) -> None:
    existing_df = table.read().select(
        *table.keys, other_count_col, F.col(count_col).alias("stored")
    )
    changed_df = (
        counts_df.select(*table.keys, count_col)
        .join(existing_df, table.keys, "left")
        .fillna({"stored": 0, other_count_col: 0})
        .where(F.col(count_col) != F.col("stored"))
    )
    table.upsert(
        changed_df.withColumn(
            "corrected_count", F.col(count_col) + F.col(other_count_col)
        )
    )

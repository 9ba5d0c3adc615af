"""Resume consumer groups from their committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.consumers import (
    GROUP_PARTITION_KEY,
    build_new_commits,
    get_latest_commits,
    unread_records,
)
from changestats.sources.schemas import CHANGE_RECORDS_SCHEMA, GROUP_COMMITS_SCHEMA
from changestats.sources.segments import SegmentFolder


class ConsumerGroupReader:
    """Reads a log for multiple consumer groups and writes ``deliveries`` partitioned by group."""

    def __init__(self, spark: SparkSession, base_path: str):
        # Also store the group name as a data column: partition paths cannot distinguish an empty string from null.
        schema = f"group string, group_name string, {CHANGE_RECORDS_SCHEMA}, end_offset bigint"
        self.deliveries = SegmentFolder(
            spark, f"{base_path}/deliveries", schema, partition_by=["group"]
        )
        self.commits = SegmentFolder(
            spark, f"{base_path}/commits", GROUP_COMMITS_SCHEMA
        )

    def resume(
        self, groups_df: DataFrame, commits_df: DataFrame, records_df: DataFrame
    ) -> DataFrame:
        """Deliver each group's unread records, commit its new offsets and return the delivered records.

        Starting offsets come from ``commits_df`` and from previous calls. New offsets are derived from the
        persisted deliveries, so a failure between delivery and commit neither loses nor duplicates records.
        """
        self._save_positions(commits_df)
        unread_df = unread_records(groups_df, self._with_own(commits_df), records_df)
        self.deliveries.append(unread_df.withColumn("group", F.col("group_name")))
        self._save_positions(commits_df)
        return self.deliveries.read_written(self.deliveries.newest().write_id)

    def _with_own(self, commits_df: DataFrame) -> DataFrame:
        return commits_df.unionByName(self.commits.read().select(*commits_df.columns))

    def _save_positions(self, commits_df: DataFrame) -> None:
        """Commit offsets for all uncommitted deliveries."""
        for write_id in self.deliveries.writes_missing_from(self.commits):
            delivered_df = self.deliveries.read_written(write_id)
            prior_commits_df = self._with_own(commits_df)
            next_offsets_df = delivered_df.groupBy(*GROUP_PARTITION_KEY).agg(
                F.max("end_offset").alias("next_offset")
            )
            offsets_df = next_offsets_df.join(
                get_latest_commits(prior_commits_df).select(
                    *GROUP_PARTITION_KEY, "committed_at"
                ),
                GROUP_PARTITION_KEY,
                "left",
            )
            self.commits.append(
                build_new_commits(offsets_df, prior_commits_df), write_id
            )

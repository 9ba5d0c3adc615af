"""Offset commits that streaming jobs publish for lag reporting and retention.

A job resumes from its own checkpoint directory. These commits only report its progress to others.
"""

from __future__ import annotations

import itertools
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats import storage
from changestats.operators.consumers import build_new_commits
from changestats.operators.records import PARTITION_COLUMNS, end_offsets
from changestats.sources.schemas import GROUP_COMMITS_SCHEMA
from changestats.sources.segments import SegmentFolder
from changestats.sources.tables import read_parquet

# Each group allocates commit IDs from its own range, so jobs do not need to coordinate.
_IDS_PER_GROUP = 2**44


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read the commits of all consumer groups under ``path`` as a plain Parquet table."""
    return read_parquet(spark, path, GROUP_COMMITS_SCHEMA)


class Committer:
    """Writes one consumer group's offset commits to a table that several jobs may share."""

    def __init__(self, spark: SparkSession, path: str, group: str):
        self.group = group
        self._writer_no = _claim_writer_id(spark, path, group)
        self._commits = SegmentFolder(
            spark, f"{path}/writer={self._writer_no}", GROUP_COMMITS_SCHEMA
        )

    def commit(self, batch_df: DataFrame, write_id: str) -> None:
        """Commit the next offset for every partition seen so far. Call this after writing the batch's output."""
        previous_commits_df = self._commits.read_paths(
            self._commits.live_paths(before=write_id)
        )
        batch_offsets_df = end_offsets(batch_df).withColumnRenamed(
            "end_offset", "next_offset"
        )
        offsets_df = (
            batch_offsets_df.unionByName(previous_commits_df, allowMissingColumns=True)
            .groupBy(F.lit(self.group).alias("group_name"), *PARTITION_COLUMNS)
            .agg(
                F.max("next_offset").alias("next_offset"),
                F.max("committed_at").alias("committed_at"),
            )
        )
        # replace() only marks these offsets as current; readers of the table still see all commits.
        self._commits.replace(
            build_new_commits(
                offsets_df, previous_commits_df, self._writer_no * _IDS_PER_GROUP
            ),
            write_id,
        )


def _claim_writer_id(spark: SparkSession, path: str, group: str) -> int:
    """Return the ID of the first writer directory that ``group`` already owns or can claim."""
    for writer_id in itertools.count(1):
        writer_dir = f"{path}/writer={writer_id}"
        if not storage.exists(spark, writer_dir):
            staging_dir = f"{path}/_claiming-{uuid.uuid4().hex}"
            storage.write_text(spark, f"{staging_dir}/_group", group)
            # Another job may win the race; the _group file identifies the owner.
            with suppress(FileExistsError):
                storage.rename(spark, staging_dir, writer_dir)
        if storage.read_text(spark, f"{writer_dir}/_group") == group:
            return writer_id

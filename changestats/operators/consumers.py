"""Consumer group offsets, lag and commit history. Duplicate rows count as one record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestats.functions.windows import MICROS_PER_SECOND, micros_between
from changestats.operators.offsets import (
    WORD,
    compute_backlog,
    build_offset_runs,
    with_record_count_from,
    word_index,
)
from changestats.operators.ordered import (
    RangePartitionedWindow,
    max_as_of,
    previous_non_null,
    running_min,
)
from changestats.operators.records import (
    PARTITION_COLUMNS,
    end_offsets,
    get_latest_per_key,
)
from changestats.storage import prepare_lookup, checkpoint_dataframe

GROUP_PARTITION_KEY = ["group_name", *PARTITION_COLUMNS]
COMMIT_ORDER = ["committed_at", "commit_id"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if an earlier commit has a higher offset."""
    return get_latest_per_key(commits, GROUP_PARTITION_KEY, COMMIT_ORDER)


def get_partition_assignments(
    groups: DataFrame | Sequence[str], commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per group and subscribed partition, with its ``end_offset`` and latest commit, if any.

    Groups passed as a sequence of names subscribe to every topic.
    """
    partition_ends = end_offsets(records)
    if isinstance(groups, DataFrame):
        assignments = groups.join(partition_ends, "topic")
    else:
        assignments = partition_ends.dropna(subset="topic").withColumn(
            "group_name", F.explode(F.lit(list(groups)))
        )
    return assignments.join(get_latest_commits(commits), GROUP_PARTITION_KEY, "left")


def unread_records(
    groups: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the records each group would consume on restart, with its :func:`get_partition_assignments` columns.

    Without a commit, the ``earliest`` reset policy reads the whole partition. Any other policy reads the
    records that arrived since the group first subscribed.
    """
    is_unread = F.coalesce(
        F.col("record_offset") >= F.col("next_offset"),
        F.col("reset_policy").eqNullSafe("earliest")
        | (F.col("arrived_at") >= F.col("started_at")),
    )
    assignments = prepare_lookup(get_partition_assignments(groups, commits, records))
    # Filter and deduplicate before the join, so only records that some group needs are shuffled, and only once.
    needed_records = (
        _with_is_needed(assignments, records).where("is_needed").drop("is_needed")
    )
    return (
        needed_records.distinct().join(assignments, PARTITION_COLUMNS).where(is_unread)
    )


def with_is_needed(
    groups: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Add ``is_needed``: whether :func:`unread_records` would return the row for any of ``groups``."""
    return _with_is_needed(get_partition_assignments(groups, commits, records), records)


def _with_is_needed(assignments: DataFrame, records: DataFrame) -> DataFrame:
    from_offset = F.coalesce(
        "next_offset", F.when(F.col("reset_policy") == "earliest", -(2**63))
    )
    lower_bounds = assignments.groupBy(*PARTITION_COLUMNS).agg(
        F.min(from_offset).alias("from_offset"),
        F.min(F.when(from_offset.isNull(), F.col("started_at"))).alias("from_time"),
    )
    is_needed = (F.col("record_offset") >= F.col("from_offset")) | (
        F.col("arrived_at") >= F.col("from_time")
    )
    records_with_bounds = records.join(
        prepare_lookup(lower_bounds), PARTITION_COLUMNS, "left"
    )
    return records_with_bounds.select(
        *records.columns, is_needed.eqNullSafe(True).alias("is_needed")
    )


def build_new_commits(
    positions: DataFrame, existing_commits: DataFrame, min_last_id: int = 0
) -> DataFrame:
    """Build commits from ``positions``, one per group and partition, with ids above the highest existing id.

    The input's ``committed_at`` is the timestamp of the commit being superseded, if any. The new commit
    sorts after it even if clock skew put that timestamp in the future.
    """
    last_id = F.greatest(
        existing_commits.select(F.max("commit_id")).scalar(), F.lit(min_last_id)
    )
    numbered = positions.withColumn(
        "commit_id",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*GROUP_PARTITION_KEY)),
    )
    return numbered.withColumns(
        {
            "commit_id": last_id + F.col("commit_id"),
            "committed_at": F.greatest("committed_at", F.current_timestamp()),
        }
    )


def job_lag(
    group_names: Sequence[str], commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute :func:`consumer_lag` for jobs that read every topic of a log."""
    return consumer_lag(group_names, commits, records)


def consumer_lag(
    groups: DataFrame | Sequence[str], commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the lag for each row of :func:`get_partition_assignments`, or null where there is no commit.

    The commits and the log are scanned once. End offsets and backlogs are both derived from the log's offset runs.
    """
    latest_commits = checkpoint_dataframe(get_latest_commits(commits))
    offset_runs = checkpoint_dataframe(
        build_offset_runs(latest_commits, records, "next_offset")
    )
    backlog = compute_backlog(latest_commits, offset_runs, "next_offset")
    return (
        get_partition_assignments(groups, latest_commits, offset_runs)
        .join(backlog, [*PARTITION_COLUMNS, "next_offset"], "left")
        .select(
            *GROUP_PARTITION_KEY,
            "end_offset",
            "next_offset",
            (F.col("end_offset") - F.col("next_offset")).alias("offset_lag"),
            F.col("backlog_records").alias("unread_records"),
            F.col("backlog_since").alias("oldest_unread_at"),
        )
    )


def consumer_lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the end offset and lag as of each commit. Both are null before the partition's first record."""
    end_offset = (F.col("record_offset") + 1).alias("end_offset")
    end_offset_history = records.select(
        *PARTITION_COLUMNS, F.col("arrived_at").alias("committed_at"), end_offset
    )
    joined = max_as_of(
        commits,
        end_offset_history,
        PARTITION_COLUMNS,
        "committed_at",
        "end_offset",
        F.unix_seconds("committed_at"),
    )
    lag = F.col("end_offset") - F.col("next_offset")
    return joined.select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        "committed_at",
        "end_offset",
        lag.alias("offset_lag"),
    )


def find_offset_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Find commits that rewind a group's offset and count the records each one replays."""
    rewind_columns = ["commit_id", *GROUP_PARTITION_KEY, "from_offset", "to_offset"]
    rewinds = (
        RangePartitionedWindow.evenly(commits, GROUP_PARTITION_KEY, COMMIT_ORDER)
        .scan(from_offset=previous_non_null(F.col("next_offset")))
        .rows()
        .withColumnRenamed("next_offset", "to_offset")
        .where(F.col("to_offset") < F.col("from_offset"))
    )
    endpoints = rewinds.select(
        *rewind_columns, F.explode(F.array("from_offset", "to_offset")).alias("end")
    )
    return (
        with_record_count_from(endpoints, records, "end", "records_ahead")
        .groupBy(*rewind_columns)
        .agg(
            (F.max("records_ahead") - F.min("records_ahead")).alias("replayed_records")
        )
    )


def commit_latency(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the latency from a record's arrival to the first commit past its offset, per group and partition.

    Records and commits are joined on buckets of 64 offsets, so a record is compared with at most 64 commits.
    """
    record_buckets = records.groupBy(
        *PARTITION_COLUMNS, word_index("record_offset").alias("word")
    ).agg(F.collect_set(F.struct("record_offset", "arrived_at")).alias("records"))
    covering_commit_times = F.transform(
        "commits",
        lambda commit: F.when(
            commit["next_offset"] > F.col("record_offset"), commit["committed_at"]
        ),
    )
    covered_at = F.col("covered_at")
    latency_micros = F.when(
        covered_at.isNotNull(),
        F.greatest(micros_between("arrived_at", covered_at), F.lit(0)),
    )
    latencies = (
        _commits_by_run(commits, records)
        .join(record_buckets, WORD, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "commits",
            "first_commit_beyond",
            F.inline_outer("records"),
        )
        .withColumn(
            "covered_at",
            F.least(F.array_min(covering_commit_times), "first_commit_beyond"),
        )
        .withColumn(
            "wait",
            F.when(
                F.col("record_offset").isNotNull(), latency_micros / MICROS_PER_SECOND
            ),
        )
    )
    return latencies.groupBy(*GROUP_PARTITION_KEY).agg(
        F.count("wait").alias("covered_records"),
        (F.count("record_offset") - F.count("wait")).alias("pending_records"),
        F.avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )


def _commits_by_run(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Collect ``commits`` per group and offset bucket. ``first_commit_beyond`` is the earliest commit time in later buckets."""
    first_commits = commits.groupBy(*GROUP_PARTITION_KEY, "next_offset").agg(
        F.min("committed_at").alias("committed_at")
    )
    record_buckets = records.select(
        *PARTITION_COLUMNS, word_index("record_offset").alias("word")
    ).distinct()
    buckets = (
        record_buckets.join(
            prepare_lookup(commits.select(*GROUP_PARTITION_KEY).distinct()),
            PARTITION_COLUMNS,
        )
        .unionByName(
            first_commits.withColumn("word", word_index("next_offset")),
            allowMissingColumns=True,
        )
        .groupBy(*GROUP_PARTITION_KEY, "word")
        .agg(
            F.collect_list(F.struct("next_offset", "committed_at")).alias("commits"),
            F.min("committed_at").alias("first_commit"),
        )
    )
    suffix_min = running_min(F.col("first_commit"), inclusive=False, backward=True)
    return (
        RangePartitionedWindow.evenly(buckets, GROUP_PARTITION_KEY, ["word"])
        .scan(first_commit_beyond=suffix_min)
        .rows()
    )

"""Streaming statistics: counts are published as they change, without waiting for windows to close."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changestats.functions.windows import MICROS_PER_SECOND, micros_between
from changestats.operators.lateness import window_closings, with_is_late
from changestats.operators.records import ARRIVAL_ORDER, POSITION_COLUMNS
from changestats.operators.statistics import (
    ALL_STATISTICS,
    COUNTS_SCHEMA,
    GROUP_COLUMNS,
    MESSAGE_SCHEMA,
    Statistic,
    count_statistics,
    from_messages,
    get_latest_updates,
    explode_statistics,
    to_messages,
    with_stat_keys,
)
from changestats.sources.segments import SEGMENT_COLUMN, SegmentFolder
from changestats.streaming.commits import Committer
from changestats.streaming.runs import (
    OUT_OF_ORDER_MESSAGE,
    Run,
    Topic,
    start_foreach_batch,
)

# A single key's updates are distributed across tasks in chunks of this size.
_UPDATES_PER_RUN = 10_000


def stat_topics(
    spark: SparkSession, base_dir: str, statistics: Sequence[Statistic] = ALL_STATISTICS
) -> dict[Statistic, SegmentFolder]:
    """Return one topic folder per statistic, named after the statistic."""
    return {
        statistic: SegmentFolder(spark, f"{base_dir}/{statistic.name}", MESSAGE_SCHEMA)
        for statistic in statistics
    }


def write_updates(
    counts: DataFrame, topics: Mapping[Statistic, Topic], write_id: str
) -> None:
    """Publish each count as a keyed JSON message to its statistic's topic."""
    for statistic, topic in topics.items():
        topic.append(to_messages(counts, statistic), write_id)


def start_running_counts(
    records: DataFrame, topics: Mapping[Statistic, Topic], run_config: Run
) -> StreamingQuery:
    """Publish the statistics in ``topics`` without dropping late records. Spark's state store holds the totals."""

    def publish_batch(updated_counts: DataFrame, write_id: str) -> None:
        write_updates(updated_counts, topics, write_id)

    return start_foreach_batch(
        count_statistics(records, list(topics)),
        publish_batch,
        run_config,
        output_mode="update",
    )


def start_statistics(
    records: DataFrame,
    topics: Mapping[Statistic, Topic],
    run_config: Run,
    committer: Committer | None = None,
    every_update: bool = False,
) -> StreamingQuery:
    """Publish the statistics in ``topics`` using windows with no grace period, reading and parsing the log once.

    With a watermark, which late records are dropped would depend on batch boundaries. Here, lateness is
    exact as long as batches follow arrival order; see :class:`Run` for out-of-order batches.
    Totals that can still change are persisted between batches in a state table in the progress directory.
    Each batch publishes the totals it updated, including every intermediate value if ``every_update`` is set.
    """
    statistics = list(topics)
    window_sizes = sorted(
        {
            statistic.window_seconds
            for statistic in statistics
            if statistic.window_seconds
        }
    )
    totals = SegmentFolder(
        records.sparkSession,
        f"{run_config.progress}/totals",
        f"{COUNTS_SCHEMA}, added bigint",
    )

    def count_and_publish(batch: DataFrame, write_id: str) -> None:
        stat_rows = explode_statistics(batch, statistics)
        last_arrival = None
        if window_sizes:
            first_arrival, last_arrival = _get_arrival_range(batch)
            if not run_config.as_received and first_arrival < (
                totals.newest(before=write_id).notes.get("reached") or first_arrival
            ):
                raise ValueError(OUT_OF_ORDER_MESSAGE)
            stat_rows = with_is_late(
                stat_rows, window_closings(batch, window_sizes)
            ).where(~F.col("is_late"))
        batch_counts = stat_rows.groupBy(*GROUP_COLUMNS).agg(
            F.count("*").alias("event_count")
        )
        totals.replace(
            _add_to_open_windows(totals.read(before=write_id), batch_counts),
            write_id,
            reached=last_arrival,
        )
        updated_counts = totals.read_written(write_id).where("added > 0")
        write_updates(
            _expand_running_counts(updated_counts) if every_update else updated_counts,
            topics,
            write_id,
        )
        if committer:
            committer.commit(batch, write_id)

    key_columns = [statistic.name for statistic in statistics]
    keyed_records = with_stat_keys(records, statistics).select(
        *ARRIVAL_ORDER, "record_ts", *key_columns
    )
    return start_foreach_batch(keyed_records, count_and_publish, run_config)


def _get_arrival_range(batch: DataFrame) -> list[list]:
    """Return the first and last arrival as JSON-serializable lists that sort in arrival order."""
    arrival = F.struct(F.unix_micros("arrived_at"), *POSITION_COLUMNS)
    return [
        list(bound) for bound in batch.select(F.min(arrival), F.max(arrival)).first()
    ]


def _add_to_open_windows(earlier: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Merge batch counts into the totals, dropping closed windows: those before each statistic's latest in ``earlier``."""
    # One row per statistic, so it is small enough to broadcast.
    open_windows = earlier.groupBy("stat").agg(
        F.max("window_start").alias("open_window")
    )
    return (
        batch_counts.withColumn("added", F.col("event_count"))
        .unionByName(earlier.select(*batch_counts.columns, F.lit(0).alias("added")))
        .join(F.broadcast(open_windows), "stat", "left")
        .where(
            F.col("open_window").isNull()
            | (F.col("window_start") >= F.col("open_window"))
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("event_count").alias("event_count"), F.sum("added").alias("added"))
    )


def _expand_running_counts(updated_counts: DataFrame) -> DataFrame:
    """Explode each total into one row per ``added`` record, holding the running count after that record."""
    total = F.col("event_count")
    chunk_start = F.col("first")
    chunk_starts = F.sequence(
        total - F.col("added") + 1, total, F.lit(_UPDATES_PER_RUN)
    )
    chunks = updated_counts.withColumn("first", F.explode(chunk_starts))
    repartitioned = chunks.repartition(
        updated_counts.sparkSession.sparkContext.defaultParallelism,
        *GROUP_COLUMNS,
        chunk_start,
    )
    return repartitioned.withColumn(
        "event_count",
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + _UPDATES_PER_RUN - 1, total))
        ),
    )


def read_statistics(topics: Mapping[Statistic, SegmentFolder]) -> DataFrame:
    """Read and decode the latest published message for each key."""
    latest = (
        get_latest_updates(topic.read(), statistic, [SEGMENT_COLUMN, "record_ts"])
        for statistic, topic in topics.items()
    )
    return reduce(DataFrame.unionByName, latest)


def read_updates(topics: Mapping[Statistic, SegmentFolder]) -> DataFrame:
    """Read and decode all published messages. ``segment`` and ``event_count`` define each key's update order."""
    updates = (
        from_messages(topic.read(), statistic) for statistic, topic in topics.items()
    )
    return reduce(DataFrame.unionByName, updates)


def subscribe(topics: Mapping[Statistic, SegmentFolder]) -> DataFrame:
    """Return the streaming equivalent of :func:`read_updates`."""
    streams = (
        from_messages(topic.stream(), statistic) for statistic, topic in topics.items()
    )
    return reduce(DataFrame.unionByName, streams)


def received_updates_table(spark: SparkSession, path: str) -> SegmentFolder:
    """Return the table of decoded updates, with publish-to-receive latency in ``delay_seconds``."""
    return SegmentFolder(spark, path, f"{COUNTS_SCHEMA}, delay_seconds double")


def start_subscriber(
    topics: Mapping[Statistic, SegmentFolder], sink: Topic, run_config: Run
) -> StreamingQuery:
    """Subscribe to the topics and write each update once to ``sink``, a :func:`received_updates_table`."""
    updates = subscribe(topics).withColumn("received_at", F.current_timestamp())
    delay_seconds = micros_between("record_ts", "received_at") / MICROS_PER_SECOND
    return start_foreach_batch(
        updates.withColumn("delay_seconds", delay_seconds),
        sink.append,
        run_config,
        hold=None,
    )

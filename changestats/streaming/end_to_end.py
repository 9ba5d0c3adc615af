"""End-to-end pipelines that ingest raw feed captures into a topic, then compute statistics or index them.

Each stage has its own checkpoint, so it can fail and resume independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changestats.operators.statistics import Statistic
from changestats.sources.document_index import DocumentIndex
from changestats.sources.segments import SegmentFolder
from changestats.streaming.indexing import start_indexing
from changestats.streaming.ingest import start_feed_ingest
from changestats.streaming.runs import Run, Topic
from changestats.streaming.statistics import start_running_counts


def start_feed_to_statistics(
    captures_df: DataFrame,
    topic: SegmentFolder,
    stat_topics: Mapping[Statistic, Topic],
    run_config: Run,
) -> list[StreamingQuery]:
    """Count every feed message by capture time. Captures may arrive in any order, so none is treated as late."""
    return _start_ingest_and_reader(
        captures_df,
        topic,
        run_config,
        lambda records_df, stage_config: start_running_counts(
            records_df, stat_topics, stage_config
        ),
    )


def start_feed_to_index(
    captures_df: DataFrame,
    topic: SegmentFolder,
    index: DocumentIndex,
    rejects: SegmentFolder,
    run_config: Run,
) -> list[StreamingQuery]:
    """Index every feed message by ID, which deduplicates messages redelivered after a reconnect."""
    return _start_ingest_and_reader(
        captures_df,
        topic,
        run_config,
        lambda records_df, stage_config: start_indexing(
            records_df, index, rejects, stage_config
        ),
    )


def _start_ingest_and_reader(
    captures_df: DataFrame,
    topic: SegmentFolder,
    run_config: Run,
    start_reader: Callable[[DataFrame, Run], StreamingQuery],
) -> list[StreamingQuery]:
    ingest_query = start_feed_ingest(captures_df, topic, run_config.stage("ingest"))
    try:
        if run_config.interval is None:
            # The reader stops once it has consumed all available data, so ingestion must finish first.
            ingest_query.awaitTermination()
        return [ingest_query, start_reader(topic.stream(), run_config.stage("read"))]
    except BaseException:
        ingest_query.stop()
        raise

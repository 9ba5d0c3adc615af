"""Command-line interface with one subcommand per job.

A location is a folder on any Hadoop-compatible file system. Where a job reads or writes a topic, it may
also be broker://<servers>/<topic>.
"""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changestats.functions.windows import HOUR
from changestats.jobs import loading, publishing, retention, training
from changestats.jobs.backfill import (
    StatisticsStore,
    correct_website_counts,
    website_counts_table,
)
from changestats.jobs.consumer_groups import ConsumerGroupReader
from changestats.operators.consumers import job_lag
from changestats.operators.statistics import ALL_STATISTICS, MESSAGE_SCHEMA, Statistic
from changestats.plans.catalog import all_queries
from changestats.session import build_session
from changestats.sources import archive, bulk_files, schemas
from changestats.sources.broker import BrokerTopic, as_change_records
from changestats.sources.captures import stream_capture_files
from changestats.sources.document_index import DocumentIndex, read_documents
from changestats.sources.segments import SegmentFolder
from changestats.sources.tables import (
    files_in_arrival_order,
    read_parquet,
    stream_parquet,
)
from changestats.streaming import (
    activity,
    dedupe,
    end_to_end,
    feed_loss,
    indexing,
    ingest,
    window_counts,
)
from changestats.streaming.commits import Committer, read_commits
from changestats.streaming.consume import Consumer, skip_backlog
from changestats.streaming.runs import Run, Topic, stop_gracefully, await_termination
from changestats.streaming.statistics import start_running_counts, start_statistics

logger = logging.getLogger(__name__)

BROKER_PREFIX = "broker://"

# Tables that support on-demand compaction, keyed by the command that writes them.
_KEYED_TABLES = {
    "index": DocumentIndex,
    "latest-values": indexing.latest_values,
    "hopping-counts": partial(window_counts.counts_table, key="label"),
    "grace-counts": partial(window_counts.counts_table, key="website"),
    "burst-alerts": activity.burst_alerts,
}

# Keyword arguments to argparse's add_argument for each supported option.
_OPTIONS = {
    "input": {"required": True, "help": "where to read"},
    "output": {"required": True, "help": "where to write"},
    "progress": {
        "required": True,
        "help": "folder for the read position and state; reuse it to resume",
    },
    "rejects": {"required": True, "help": "folder for the records that cannot be used"},
    "captures": {"required": True, "help": "folder of feed captures"},
    "topic": {"required": True, "help": "folder for the topic between the two stages"},
    "groups": {"required": True, "help": "table of consumer groups"},
    "commits": {"required": True, "help": "table of the groups' commits"},
    "commit-to": {
        "help": "table in which to publish the job's read position, for lag reports and retention"
    },
    "commit-as": {
        "help": "group name under which to publish it (default: indexer or stats)"
    },
    "jobs": {
        "nargs": "+",
        "default": ["indexer", "stats"],
        "help": "group names (default: indexer and stats)",
    },
    "keep-hours": {
        "type": float,
        "default": 4,
        "help": "how long records are retained (default: %(default)s)",
    },
    "index": {"required": True, "help": "folder of the document index"},
    "existing": {
        "help": "table or index of the documents with which a new index starts"
    },
    "searches": {"required": True, "help": "table of saved searches"},
    "first-date": {
        "type": date.fromisoformat,
        "help": "first date to replace (default: that of the first arrival)",
    },
    "last-date": {
        "type": date.fromisoformat,
        "help": "last date to replace (default: that of the last arrival)",
    },
    "group": {"required": True, "help": "name of the consumer group"},
    "topics": {"nargs": "+", "help": "topics to read (default: all)"},
    "partitions": {
        "type": int,
        "default": 16,
        "help": "partitions per topic (default: %(default)s)",
    },
    "index-name": {
        "default": "changes",
        "help": "index on the search cluster (default: %(default)s)",
    },
    "of": {
        "choices": list(_KEYED_TABLES),
        "default": "index",
        "help": "the command that wrote the table",
    },
    "only": {
        "nargs": "+",
        "choices": [s.name for s in ALL_STATISTICS],
        "help": "statistics (default: all)",
    },
    "count-late": {
        "action": "store_true",
        "help": "never close windows; state then grows without bound",
    },
    "every-update": {
        "action": "store_true",
        "help": "publish a count for every record, not for every batch",
    },
    "as-received": {
        "action": "store_true",
        "help": "take the order of batches as arrival order, rather than stop",
    },
    "text-files": {
        "action": "store_true",
        "help": "captures are text files, one per connection",
    },
    "interval": {
        "help": "keep running and look for input this often, as in '5 seconds' (default: once)"
    },
    "batch-limit": {
        "type": int,
        "help": "most files, or records from a broker, in one micro-batch",
    },
    "start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a new job starts reading",
    },
    "broker-option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "for the connector",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_RATE_OPTIONS = ("interval", "batch-limit", "broker-option")
_STREAM_OPTIONS = ("input", "output", "progress", "start", *_RATE_OPTIONS)
_FEED_OPTIONS = ("input", "output", "progress", "text-files", *_RATE_OPTIONS)

_COMMANDS: list[tuple[Callable, Sequence[str]]] = []


def _command(*options: str) -> Callable:
    def register(func: Callable) -> Callable:
        _COMMANDS.append((func, options))
        return func

    return register


class Call(argparse.Namespace):
    """Parsed CLI options, with helpers to build the configured sources and sinks."""

    spark: SparkSession
    as_received = False
    existing = None

    @property
    def run(self) -> Run:
        return Run(self.progress, self.interval, self.as_received)

    def table(self, schema: str = schemas.CHANGE_RECORDS_SCHEMA) -> DataFrame:
        return read_parquet(self.spark, self.input, schema)

    def raw_records(self, checkpoint_dir: str) -> DataFrame:
        if self.input.startswith(BROKER_PREFIX):
            return self._broker(self.input).stream(self.start, self.batch_limit)
        return self._landed(schemas.RAW_RECORDS_SCHEMA, checkpoint_dir)

    def records(self) -> DataFrame:
        if self.input.startswith(BROKER_PREFIX):
            return as_change_records(self.raw_records(self.progress))
        return self._landed(schemas.CHANGE_RECORDS_SCHEMA, self.progress)

    def records_in_order(self) -> DataFrame:
        """Return :meth:`records` for order-sensitive jobs, disabling the batch limit if files overlap in arrival time."""
        needs_order_check = (
            self.batch_limit
            and not self.as_received
            and not self.input.startswith(BROKER_PREFIX)
        )
        if needs_order_check and not files_in_arrival_order(self.table()):
            logger.warning(
                "The files in %s overlap in arrival time, so --batch-limit is not applied.",
                self.input,
            )
            self.batch_limit = None
        return self.records()

    def document_index(self, location: str) -> DocumentIndex:
        index = DocumentIndex(self.spark, location)
        index.create(
            read_documents(self.spark, self.existing) if self.existing else None
        )
        return index

    def committer(self, default_group: str) -> Committer | None:
        return (
            Committer(self.spark, self.commit_to, self.commit_as or default_group)
            if self.commit_to
            else None
        )

    def feed(self, location: str) -> DataFrame:
        if self.text_files:
            return stream_capture_files(self.spark, location, self.batch_limit)
        return stream_parquet(
            self.spark, location, schemas.FEED_CAPTURES_SCHEMA, self.batch_limit
        )

    def output_topic(self, schema: str, name: str | None = None) -> Topic:
        if self.output.startswith(BROKER_PREFIX):
            return self._broker(f"{self.output}.{name}" if name else self.output)
        return SegmentFolder(
            self.spark, f"{self.output}/{name}" if name else self.output, schema
        )

    def stat_topics(self) -> dict[Statistic, Topic]:
        selected_stats = (
            statistic
            for statistic in ALL_STATISTICS
            if not self.only or statistic.name in self.only
        )
        return {
            statistic: self.output_topic(MESSAGE_SCHEMA, statistic.name)
            for statistic in selected_stats
        }

    def _landed(self, schema: str, checkpoint_dir: str) -> DataFrame:
        stream_df = stream_parquet(self.spark, self.input, schema, self.batch_limit)
        return (
            skip_backlog(stream_df, self.table(schema), checkpoint_dir)
            if self.start == "latest"
            else stream_df
        )

    def _broker(self, location: str) -> BrokerTopic:
        servers, _, topic = location.removeprefix(BROKER_PREFIX).partition("/")
        return BrokerTopic(
            self.spark,
            servers,
            topic,
            dict(option.split("=", 1) for option in self.broker_option),
        )


@_command(*_FEED_OPTIONS, "partitions")
def ingest_feed(ctx: Call):
    """Publish one record per message of the captured feed."""
    if ctx.output.startswith(BROKER_PREFIX):
        return ingest.start_feed_ingest(
            ctx.feed(ctx.input),
            ctx.output_topic(schemas.CHANGE_RECORDS_SCHEMA),
            ctx.run,
        )
    topic = ingest.feed_topic(ctx.spark, ctx.output, ctx.partitions)
    return ingest.start_feed_topic(ctx.feed(ctx.input), topic, ctx.run)


@_command(*_STREAM_OPTIONS)
def relay(ctx: Call):
    """Copy change records from a folder to a broker, or from a broker to a folder."""
    return ingest.start_relay(
        ctx.records(), ctx.output_topic(schemas.CHANGE_RECORDS_SCHEMA), ctx.run
    )


@_command(
    *_STREAM_OPTIONS,
    "only",
    "count-late",
    "every-update",
    "as-received",
    "commit-to",
    "commit-as",
)
def stats(ctx: Call):
    """Publish bot counts, website counts and the event time series to separate topics."""
    if not ctx.count_late:
        records_df = ctx.records_in_order()
        return start_statistics(
            records_df,
            ctx.stat_topics(),
            ctx.run,
            ctx.committer("stats"),
            ctx.every_update,
        )
    if ctx.commit_to or ctx.every_update:
        raise SystemExit(
            "--count-late cannot be combined with --commit-to or --every-update"
        )
    return start_running_counts(ctx.records(), ctx.stat_topics(), ctx.run)


@_command(*_STREAM_OPTIONS, "rejects", "existing", "commit-to", "commit-as")
def index(ctx: Call):
    """Maintain an index of the latest payload and version for each document id."""
    table = ctx.document_index(ctx.output)
    rejects = indexing.rejects_folder(ctx.spark, ctx.rejects)
    return indexing.start_indexing(
        ctx.records(), table, rejects, ctx.run, ctx.committer("indexer")
    )


@_command(*_STREAM_OPTIONS)
def index_by_position(ctx: Call):
    """Index each payload under an id derived from its log position."""
    return indexing.start_position_indexing(
        ctx.records(), ctx.document_index(ctx.output), ctx.run
    )


@_command(*_FEED_OPTIONS, "topic", "only")
def feed_to_stats(ctx: Call):
    """Run ingest-feed and the statistics job as one application."""
    topic = ingest.change_topic(ctx.spark, ctx.topic)
    return end_to_end.start_feed_to_statistics(
        ctx.feed(ctx.input), topic, ctx.stat_topics(), ctx.run
    )


@_command(*_FEED_OPTIONS, "topic", "rejects")
def feed_to_index(ctx: Call):
    """Run ingest-feed and the indexer as one application."""
    topic = ingest.change_topic(ctx.spark, ctx.topic)
    table = ctx.document_index(ctx.output)
    rejects = indexing.rejects_folder(ctx.spark, ctx.rejects)
    return end_to_end.start_feed_to_index(
        ctx.feed(ctx.input), topic, table, rejects, ctx.run
    )


@_command(*_STREAM_OPTIONS, "captures", "text-files")
def find_losses(ctx: Call):
    """Reconcile captured changes against the log, writing <output>/matches and <output>/lost."""
    matches_table = feed_loss.matches_table(ctx.spark, f"{ctx.output}/matches")
    lost_table = feed_loss.lost_messages_table(ctx.spark, f"{ctx.output}/lost")
    return feed_loss.start_feed_loss(
        ctx.feed(ctx.captures), ctx.records(), matches_table, lost_table, ctx.run
    )


@_command(*_STREAM_OPTIONS, "rejects", "as-received")
def dedupe_changes(ctx: Call):
    """Deduplicate by document id, publishing only the first record for each id."""
    topic = ctx.output_topic(schemas.IDENTIFIED_RECORDS_SCHEMA)
    rejects = indexing.rejects_folder(ctx.spark, ctx.rejects)
    return dedupe.start_dedupe(ctx.records_in_order(), topic, rejects, ctx.run)


@_command(*_STREAM_OPTIONS, "searches", "as-received")
def search_alerts(ctx: Call):
    """Alert once for every change that matches a saved search."""
    searches_df = read_parquet(ctx.spark, ctx.searches, schemas.SAVED_SEARCHES_SCHEMA)
    alerts_topic = dedupe.alerts_topic(ctx.spark, ctx.output)
    return dedupe.start_search_alerts(
        ctx.records_in_order(), searches_df, alerts_topic, ctx.run
    )


@_command("input", "output", "group", "topics", "start", *_RATE_OPTIONS)
def consume(ctx: Call):
    """Deliver raw records as text to <output>/<group>/records, exactly once."""
    consumer = Consumer(ctx.spark, ctx.output, ctx.group)
    return consumer.start(ctx.raw_records(consumer.progress), ctx.topics, ctx.interval)


@_command(*_STREAM_OPTIONS)
def latest_values(ctx: Call):
    """Materialize keyed topics as a table of the latest value per key."""
    table = indexing.latest_values(ctx.spark, ctx.output)
    return indexing.start_latest_values(ctx.raw_records(ctx.progress), table, ctx.run)


@_command(*_STREAM_OPTIONS)
def hopping_counts(ctx: Call):
    """Maintain bot counts over five-minute windows that slide every minute."""
    table = window_counts.counts_table(ctx.spark, ctx.output, "label")
    return window_counts.start_hopping_counts(ctx.records(), table, ctx.run)


@_command(*_STREAM_OPTIONS)
def grace_counts(ctx: Call):
    """Maintain per-minute website counts with a two-minute grace period."""
    table = window_counts.counts_table(ctx.spark, ctx.output, "website")
    return window_counts.start_grace_counts(ctx.records(), table, ctx.run)


@_command(*_STREAM_OPTIONS)
def sessions(ctx: Call):
    """Maintain a table of editor sessions."""
    return activity.start_editor_sessions(
        ctx.records(), activity.sessions_table(ctx.spark, ctx.output), ctx.run
    )


@_command(*_STREAM_OPTIONS)
def silence_alerts(ctx: Call):
    """Maintain a table of website inactivity alerts."""
    return activity.start_silence_alerts(
        ctx.records(), activity.silence_alerts_table(ctx.spark, ctx.output), ctx.run
    )


@_command(*_STREAM_OPTIONS)
def burst_alerts(ctx: Call):
    """Maintain a table of alerts for editors who edit at bot-like rates but are not flagged as bots."""
    return activity.start_burst_alerts(
        ctx.records(), activity.burst_alerts(ctx.spark, ctx.output), ctx.run
    )


@_command("input", "output", "partitions")
def publish(ctx: Call):
    """Publish outbox messages to <output>/log, with <output>/receipts and <output>/failures."""
    publishing.Publisher(ctx.spark, ctx.output, ctx.partitions).publish(
        ctx.table(schemas.OUTBOX_MESSAGES_SCHEMA)
    )


@_command("input", "output", "partitions")
def rekey(ctx: Call):
    """Republish the change log keyed by website."""
    publishing.rekey_by_website(
        ctx.table(), publishing.website_log(ctx.spark, ctx.output, ctx.partitions)
    )


@_command("input", "output", "groups", "commits")
def resume_groups(ctx: Call):
    """Deliver unread records to each consumer group and commit its new offsets."""
    groups_df = read_parquet(ctx.spark, ctx.groups, schemas.CONSUMER_GROUPS_SCHEMA)
    ConsumerGroupReader(ctx.spark, ctx.output).resume(
        groups_df, read_commits(ctx.spark, ctx.commits), ctx.table()
    )


@_command("input", "output", "commits", "jobs")
def lag(ctx: Call):
    """Report consumer lag per log partition for jobs that commit offsets."""
    job_lag(ctx.jobs, read_commits(ctx.spark, ctx.commits), ctx.table()).write.parquet(
        ctx.output
    )


@_command("input", "output", "groups", "commits", "keep-hours")
def trim_log(ctx: Call):
    """Drop expired records that every group has consumed, writing <output>/log and <output>/report."""
    groups_df = read_parquet(ctx.spark, ctx.groups, schemas.CONSUMER_GROUPS_SCHEMA)
    commits_df = read_commits(ctx.spark, ctx.commits)
    report_df = retention.trim_log(
        ctx.table(),
        groups_df,
        commits_df,
        f"{ctx.output}/log",
        round(ctx.keep_hours * HOUR),
    )
    report_df.write.parquet(f"{ctx.output}/report")


@_command("input", "output", "first-date", "last-date")
def backfill(ctx: Call):
    """Recompute the stored statistics for the log's arrival date range, including late records."""
    StatisticsStore(ctx.spark, ctx.output).backfill(
        ctx.table(), ctx.first_date, ctx.last_date
    )


@_command("input", "output")
def correct_counts(ctx: Call):
    """Maintain a table of live website counts corrected for late records."""
    correct_website_counts(website_counts_table(ctx.spark, ctx.output), ctx.table())


@_command("input", "output", "rejects")
def validate(ctx: Call):
    """Load change records that have a valid document id and quarantine the rest."""
    loading.load_by_id(ctx.table(), ctx.output, ctx.rejects)


@_command("input", "output", "rejects")
def load_typed(ctx: Call):
    """Load the change log into a typed table partitioned by date."""
    loading.load_typed_changes(ctx.table(), ctx.output, ctx.rejects)


@_command("input", "output", "existing")
def merge_log(ctx: Call):
    """Upsert the change log into an index in batch, skipping records that were already applied."""
    ctx.document_index(ctx.output).write_records(ctx.table())


@_command("input", "output", "index", "existing")
def put(ctx: Call):
    """Apply a table of write requests to an index and write the responses."""
    ctx.document_index(ctx.index).put(
        ctx.table(schemas.DOCUMENT_REQUESTS_SCHEMA)
    ).write.parquet(ctx.output)


@_command("input", "output", "index")
def get(ctx: Call):
    """Run a table of read requests against an index and write the responses."""
    index = DocumentIndex(ctx.spark, ctx.index)
    if index.segments.is_new():
        raise SystemExit(f"there is no index at {ctx.index}")
    index.get(ctx.table(schemas.DOCUMENT_REQUESTS_SCHEMA)).write.parquet(ctx.output)


@_command("input", "output", "of")
def compact(ctx: Call):
    """Compact a job's table to one version per row, into another folder or in place once the job has stopped."""
    open_table = _KEYED_TABLES[ctx.of]
    open_table(ctx.spark, ctx.input).compact(open_table(ctx.spark, ctx.output))


@_command("input", "output", "index-name")
def export_bulk(ctx: Call):
    """Export an index or a table of documents as bulk-load files for a search cluster."""
    bulk_files.write_bulk_files(
        read_documents(ctx.spark, ctx.input), ctx.output, ctx.index_name
    )


@_command("input", "output")
def archive_log(ctx: Call):
    """Archive the change log as compressed JSON Lines and verify the archive."""
    archive.write_archive(ctx.table(), ctx.output)


@_command("input", "output")
def restore_log(ctx: Call):
    """Restore a Parquet log from an archive."""
    archive.read_archive(ctx.spark, ctx.input).write.parquet(ctx.output)


@_command("input", "output")
def train_classifier(ctx: Call):
    """Train a classifier to detect bot changes, writing <output>/model, <output>/quality and <output>/scores."""
    training.train_bot_classifier(ctx.table(), ctx.output).write.parquet(
        f"{ctx.output}/scores"
    )


@_command("name", "input", "output")
def query(ctx: Call):
    """Run a predefined query over a folder of tables and write the result as Parquet."""
    all_queries()[ctx.name](ctx.spark, ctx.input).write.parquet(ctx.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="changestats", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS:
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate, stopping them all gracefully on SIGINT, SIGTERM or any query failure."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        while any(stream.isActive for stream in queries) and not any(
            stream.exception() for stream in queries
        ):
            if stop_requested.wait(0.2):
                break
        stop_gracefully(queries)
        await_termination(queries)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None) -> None:
    ctx = build_parser().parse_args(argv, Call())
    # Without this setting, a long-running job would accumulate checkpoints from every batch.
    ctx.spark = build_session(
        settings={"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    )
    queries = ctx.command(ctx)
    if queries:
        await_queries(queries if isinstance(queries, list) else [queries])

"""Utilities for Hadoop-compatible file systems and shared storage of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 2**20

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if exists(spark, directory)
        else []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changestats-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/changestats/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, clean up the tables that :func:`written` and :func:`cached` created within the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def cached(rows: DataFrame) -> DataFrame:
    """Eagerly cache ``rows`` on the executors. Lost partitions are recomputed. Not intended for payloads."""
    rows = rows.persist()
    if cleanup := _cleanup.get():
        cleanup.callback(rows.unpersist)
    rows.count()
    return rows


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def written(
    rows: DataFrame, partition_by: str | None = None, within: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet for column pruning and accurate join size estimates.

    Use this in loops: a checkpoint keeps its plan's size estimate, which is squared by every self-join.
    The table is written to a new directory under ``within``, or under the shared directory by default.
    """
    path = (
        f"{within}/step-{uuid.uuid4().hex}"
        if within
        else new_work_dir(rows.sparkSession, "step")
    )
    materialized_df = save_table(rows, path, partition_by)
    if cleanup := _cleanup.get():
        fs, hadoop_path = _locate(rows.sparkSession, path)
        cleanup.callback(lambda: fs.delete(hadoop_path, True))
    return materialized_df


def min_timestamp_literal(rows: DataFrame, column: str) -> Column:
    """Return the minimum of a timestamp column as a literal, so scans can skip data using file statistics."""
    return F.timestamp_micros(
        F.lit(rows.select(F.unix_micros(F.min(column))).first()[0]).cast("bigint")
    )


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` is small enough to broadcast, using its JSON size as a conservative estimate."""
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return rows.select(F.zeroifnull(size_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join whose other side may be very large and skewed.

    Broadcast it if it fits, since adaptive execution would only do so after shuffling the larger side.
    Otherwise force a fresh shuffle of both sides, which Spark requires for skew join optimization:
    it does not split hot keys when either side comes directly from an aggregation.
    """
    lookup_df = checkpoint_dataframe(rows)
    return (
        F.broadcast(lookup_df)
        if fits_in_broadcast(lookup_df)
        else lookup_df.hint("rebalance").hint("shuffle_merge")
    )

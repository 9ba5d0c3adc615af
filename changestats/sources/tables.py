"""Batch and streaming access to Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changestats import storage
from changestats.operators.records import ARRIVAL_ORDER
from changestats.session import configure
from changestats.sources.schemas import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exactly the columns in ``schema``, dropping any others added by partition discovery."""
    return (
        configure(spark)
        .read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory as files arrive, oldest first, or read a single file as a stream.

    ``max_files`` limits the files per micro-batch; without it the first batch reads the whole backlog.
    """
    reader = configure(spark).readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(*StructType.fromDDL(schema).names)


def files_in_arrival_order(records_df: DataFrame) -> bool:
    """Check whether streaming the files of ``records_df`` oldest first yields records in arrival order."""
    file_ranges_df = records_df.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max(F.struct(*ARRIVAL_ORDER)).alias("last"),
    )
    # Files with the same modification time may be read in any order, so assume the worst case.
    read_order = Window.partitionBy(F.lit(0)).orderBy(
        "file_modification_time", F.desc("first")
    )
    return (
        file_ranges_df.withColumn("reached", F.lag("last").over(read_order))
        .where("first < reached")
        .isEmpty()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream; see :func:`read_table`."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append only the rows whose keys are not yet in the table, making the load idempotent."""
    spark = df.sparkSession
    if storage.exists(spark, path):
        existing_keys_df = spark.read.schema(df.schema).parquet(path).select(*keys)
        df = df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
    if partition_by:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", *partition_by)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)

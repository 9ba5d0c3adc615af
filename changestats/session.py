"""Spark session configuration shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These affect correctness, so they are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key. Otherwise the whole payload fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and scalability, so existing cluster settings take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which extracting many fields in one stage can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Limit Python worker memory usage when rows contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Unlike the default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state may be larger than the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to an existing session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(
    app_name: str = "changestats", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources come from ``settings`` or spark-submit."""
    return configure(
        SparkSession.builder.appName(app_name).config(map=settings or {}).getOrCreate()
    )

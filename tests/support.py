"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import itertools
import json
import os
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from changestats.plans.expected import expected_sql, with_common_tables
from changestats.sources.schemas import CHANGE_RECORDS_SCHEMA, TABLE_SCHEMAS
from changestats.sources.tables import stream_parquet

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (midnight UTC) plus the given number of seconds."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_change_payload(doc_id=None, **fields) -> str:
    """Build a JSON payload with the given document ID and top-level fields."""
    return json.dumps(
        {**({} if doc_id is None else {"meta": {"id": doc_id}}), **fields}
    )


def record(
    offset: int, payload: str | None = "{}", sent: float | None = None, **overrides
) -> dict:
    """Build a change record whose send and arrival times default to ``offset`` seconds after ``BASE_TIMESTAMP``."""
    defaults = {
        "topic": "changes",
        "partition_id": 0,
        "arrived_at": timestamp_at(offset),
        "record_key": None,
    }
    record_ts = timestamp_at(offset if sent is None else sent)
    return {
        **defaults,
        "record_offset": offset,
        "record_ts": record_ts,
        "payload": payload,
        **overrides,
    }


def arrival(row: Mapping) -> tuple:
    return row["arrived_at"], row["topic"], row["partition_id"], row["record_offset"]


def make_arrow_table(rows: Sequence[Mapping | tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
            for r in rows
        ],
        arrow_schema,
    )


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[Mapping | tuple],
    schema: str = CHANGE_RECORDS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class LandingZone:
    """A streaming source directory that receives input files one at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = CHANGE_RECORDS_SCHEMA
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._clock = itertools.count(int(time.time()) - 3600)
        folder.mkdir(parents=True)

    def land(self, rows: Sequence[Mapping | tuple]) -> None:
        mtime = next(self._clock)
        staging_path = self.folder / f"_{mtime}"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{mtime}.parquet")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return stream_parquet(self.spark, str(self.folder), self.schema, max_files=1)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples with UTC timestamps. The sort key rounds floats to tolerate floating-point error."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else value.replace(tzinfo=timezone.utc)
            )
        return value

    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_sequential_offsets(assignments: Iterable[tuple]) -> None:
    """Assert that each partition's offsets are sequential from 0, given a (partition, sort key, offset) per record."""
    offsets_by_partition = defaultdict(list)
    for partition, _, offset in sorted(assignments):
        offsets_by_partition[partition].append(offset)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def _run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the input tables and parsed payloads, and return the sorted rows."""
    return _run_sql(data_dir, with_common_tables(statement))[1]


def assert_matches_expected_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the columns and rows returned by the query's reference SQL."""
    assert_matches_sql(result_df, expected_sql(query_name), data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = _run_sql(data_dir, sql)
    assert result_df.columns == columns
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert collect_rows(result_df) == expected_approx

"""Directories of immutable, sequentially numbered segments, each written at most once.

Writes with an ID are idempotent: a retry, such as a replayed micro-batch, finds the existing segment
and does nothing. A segment is written to a hidden staging path and then renamed, so readers never see
a partial write; like a streaming checkpoint, this requires atomic renames. Each segment's metadata
records the live segments, so no operation lists the directory, however many segments it accumulates.
Segments are never overwritten or deleted. A directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from changestats import storage
from changestats.sources.tables import empty_dataframe, stream_parquet

# The column that identifies a row's segment. Later segments have greater values.
SEGMENT_COLUMN = "segment"
# Tables compact their latest segments when the number of live segments exceeds this limit.
MAX_SEGMENTS = 12

_METADATA_FILE = "_segment.json"


@dataclass(frozen=True)
class SegmentMetadata:
    """Metadata for one segment. The defaults represent a store with no writes yet."""

    number: int = -1
    write_id: str = ""
    # Half-open ranges [start, end) of the segments that are live as of this one.
    live: list[list[int]] = field(default_factory=list)
    # A few writer-defined properties, carried forward from segment to segment.
    notes: dict = field(default_factory=dict)

    def live_numbers(self) -> list[int]:
        return [number for start, end in self.live for number in range(start, end)]


class SegmentStore:
    """Manages the segments in one directory, independent of their data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = -1

    def create(self) -> None:
        """Create the directory if it does not already exist."""
        storage.make_dir(self.spark, self.path)

    def is_new(self) -> bool:
        return not storage.exists(self.spark, self.path_of(0))

    def path_of(self, number: int) -> str:
        return f"{self.path}/{SEGMENT_COLUMN}={number:010d}"

    def newest(self, before: str | None = None) -> SegmentMetadata:
        """Return metadata for the latest segment, or for the one preceding write ``before`` if that write exists."""
        if before and (cutoff_segment := self.find(before)):
            return self._described(cutoff_segment.number - 1)
        # Segment numbers are contiguous, so an exponential search finds the last one.
        step = 1
        while step:
            if storage.exists(self.spark, self.path_of(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, step * 2
            else:
                step //= 2
        return self._described(self._last_seen)

    def find(self, write_id: str) -> SegmentMetadata | None:
        """Find the segment committed by ``write_id``, if any, using the segment numbers its attempts recorded."""
        attempted_numbers = map(
            int, storage.names(self.spark, f"{self.path}/_writes/{write_id}")
        )
        candidates = (
            self._described(number)
            for number in attempted_numbers
            if storage.exists(self.spark, self.path_of(number))
        )
        return next(
            (segment for segment in candidates if segment.write_id == write_id), None
        )

    def live_paths(self, before: str | None = None) -> list[str]:
        """Return the paths of the segments that are live now, or that were just prior to write ``before``."""
        return [self.path_of(number) for number in self.newest(before).live_numbers()]

    def writes_missing_from(self, follower: SegmentStore) -> list[str]:
        """Return the write IDs that ``follower`` has not applied, oldest first. It must apply writes in order."""
        last_applied = (
            -1 if follower.is_new() else self.find(follower.newest().write_id).number
        )
        return [
            self._described(number).write_id
            for number in range(last_applied + 1, self.newest().number + 1)
        ]

    def due_for_merging(self) -> list[str]:
        """Return the paths of the segments to compact, if more than ``MAX_SEGMENTS`` are live.

        Selects the latest two, then older ones until the next is more than twice their combined size.
        This keeps the number of rewrites per row logarithmic in the table size.
        """
        paths = self.live_paths()
        if len(paths) <= MAX_SEGMENTS:
            return []
        sizes = [storage.size_in_bytes(self.spark, path) for path in paths]
        count = 2
        while count < len(paths) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
            count += 1
        return paths[-count:]

    def add(
        self,
        write_fn: Callable[[str], None],
        write_id: str | None = None,
        replacing: int | None = 0,
        **notes,
    ) -> None:
        """Write a new segment with ``write_fn``, unless ``write_id`` is already committed.

        The segment supersedes the last ``replacing`` live segments, or all of them if ``replacing`` is None.
        """
        write_id = write_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w-]+", write_id):
            raise ValueError(
                f"a write id has only letters, digits, '_' and '-': {write_id!r}"
            )
        if self.find(write_id):
            return
        previous = self.newest()
        segment = SegmentMetadata(
            previous.number + 1,
            write_id,
            _live_ranges_after_write(previous, replacing),
            previous.notes | notes,
        )
        staging_dir = f"{self.path}/_writing-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        storage.write_text(
            self.spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(asdict(segment))
        )
        storage.make_dir(self.spark, f"{self.path}/_writes/{write_id}/{segment.number}")
        storage.rename(self.spark, staging_dir, self.path_of(segment.number))

    def _described(self, number: int) -> SegmentMetadata:
        if number < 0:
            return SegmentMetadata()
        return SegmentMetadata(
            **json.loads(
                storage.read_text(
                    self.spark, f"{self.path_of(number)}/{_METADATA_FILE}"
                )
            )
        )


def _live_ranges_after_write(
    previous: SegmentMetadata, replacing: int | None
) -> list[list[int]]:
    number = previous.number + 1
    if replacing == 0 and previous.live:
        return [*previous.live[:-1], [previous.live[-1][0], number + 1]]
    retained_numbers = previous.live_numbers()[:-replacing] if replacing else []
    return [[n, n + 1] for n in (*retained_numbers, number)]


class SegmentFolder(SegmentStore):
    """An append-only table or topic whose segments are Parquet directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)
        self.schema = StructType.fromDDL(schema)
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        partition_fields = [
            StructField(SEGMENT_COLUMN, StringType()),
            *(self.schema[name] for name in self.partition_by),
        ]
        self._stored_schema = StructType(data_fields + partition_fields)

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append ``rows`` unless ``write_id`` is already committed."""
        self.replace(rows, write_id, latest=0)

    def replace(
        self,
        rows: DataFrame,
        write_id: str | None = None,
        latest: int | None = None,
        **notes,
    ) -> None:
        """Replace all live segments, or only the last ``latest`` of them, with ``rows``; see :meth:`add`."""
        writer = (
            rows.select(*self.schema.names)
            .write.partitionBy(self.partition_by)
            .option("compression", "snappy")
        )
        self.add(writer.parquet, write_id, latest, **notes)

    def adopt(self, source_dir: str, write_id: str | None = None) -> None:
        """Like :meth:`append`, but move in a directory that has the segment layout and is on the same file system."""
        self.add(
            lambda staging_dir: storage.rename(self.spark, source_dir, staging_dir),
            write_id,
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the live segments, with an extra ``segment`` column; see :meth:`live_paths`."""
        return self.read_paths(self.live_paths(before))

    def read_written(self, write_id: str) -> DataFrame:
        """Read the rows committed by ``write_id``."""
        segment = self.find(write_id)
        return self.read_paths([self.path_of(segment.number)] if segment else [])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given segments, or partition directories within them."""
        if not paths:
            return empty_dataframe(self.spark, self._stored_schema)
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream every row ever written, including rows in superseded segments."""
        self.create()
        return stream_parquet(
            self.spark, self.path, self._stored_schema.toDDL(), max_files
        )


class DatePartitionedTable:
    """A date-partitioned table in which each write replaces only the partitions it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.folder = SegmentFolder(spark, path, schema, [date_column])
        self._prefix = f"{date_column}="

    def replace_dates(self, rows: DataFrame) -> None:
        self.folder.append(rows)

    def dates(self) -> list[str]:
        """Return the stored dates as sorted strings."""
        return sorted(self._latest_paths())

    def read(self) -> DataFrame:
        """Read the latest version of each date partition without opening superseded files."""
        return self.folder.read_paths(list(self._latest_paths().values())).select(
            *self.folder.schema.names
        )

    def _latest_paths(self) -> dict[str, str]:
        return {
            name.removeprefix(self._prefix): f"{path}/{name}"
            for path in self.folder.live_paths()
            for name in storage.names(self.folder.spark, path)
            if name.startswith(self._prefix)
        }

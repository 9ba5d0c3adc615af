"""The document index, populated by the streaming indexer, merged logs and direct writes.

The index is merge-on-read: a write stores the latest payload and write count per ID without merging in
existing documents. Readers take the latest payload and sum the counts to get the document version. Each
segment commits its source offsets and requests atomically with its documents, which makes replays
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changestats import storage
from changestats.functions.windows import HOUR, window_start
from changestats.operators import documents
from changestats.operators.fields import check_ids
from changestats.operators.offsets import WORD, bit_mask, word_index
from changestats.operators.records import (
    ARRIVAL_ORDER,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from changestats.session import configure, temporary_settings
from changestats.sources.schemas import (
    INDEXED_DOCUMENTS_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
)
from changestats.sources.segments import SegmentStore
from changestats.sources.tables import empty_dataframe, read_parquet

# Schemas of the tables in a segment. Log records are ordered by arrival time, regardless of write order.
# Direct writes have no arrival time, so each batch gets its own era (epoch number); higher eras take precedence.
_PART_SCHEMAS = {
    "documents": f"{INDEXED_DOCUMENTS_SCHEMA}, topic string, partition_id bigint, record_offset bigint, era int",
    "offsets": "topic string, partition_id bigint, word bigint, bits bigint, last_arrival timestamp",
    "rejects": REJECTED_RECORDS_SCHEMA,
    "answers": "request_id bigint, doc_id string, outcome string, doc_version bigint, reason string, payload string",
}
_VERSION_ORDER = ["era", "indexed_at", *POSITION_COLUMNS]
# Let each task write documents and rejects concurrently. Spark falls back to sorting by part at this many open files.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class DocumentIndex:
    """A document index stored in one directory (see the module docstring). Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.segments = SegmentStore(spark, path)

    def create(
        self, initial_documents: DataFrame | None = None, by_hour: bool = False
    ) -> None:
        """Create the index if it does not exist, seeded with any ``initial_documents``. Existing data is preserved.

        ``by_hour`` partitions the initial documents by the hour of ``indexed_at``.
        """
        self.segments.create()
        if initial_documents is not None and self.segments.is_new():
            df = initial_documents.select(
                *StructType.fromDDL(INDEXED_DOCUMENTS_SCHEMA).names,
                F.lit(0).alias("era"),
            )
            hourly_df = df.withColumn("hour", window_start("indexed_at", HOUR)).hint(
                "rebalance", "hour"
            )
            writer = hourly_df.write.partitionBy("hour") if by_hour else df.write
            self.segments.add(
                lambda segment_dir: writer.parquet(f"{segment_dir}/part=documents")
            )

    def write_records(
        self,
        records: DataFrame,
        write_id: str | None = None,
        assign_ids: Callable[[DataFrame], DataFrame] = check_ids,
    ) -> None:
        """Upsert unprocessed records by ``doc_id``, storing those without a valid ID as rejects.

        ``assign_ids`` adds the ``doc_id`` or a rejection ``reason``. Records may be out of order or duplicated.
        Payloads are parsed once and shuffled once, and hot IDs are spread across tasks by offset to limit skew.
        """

        def write_segment(segment_dir: str) -> None:
            has_id = F.col("doc_id").isNotNull()
            record = F.struct(
                "record_offset",
                "record_ts",
                "arrived_at",
                "record_key",
                "payload",
                "reason",
            )
            latest_record = F.max_by(record, F.struct(*ARRIVAL_ORDER))
            offset_bitmap = F.bit_or(bit_mask("record_offset"))
            aggregated = (
                assign_ids(
                    self._unseen(
                        records.withColumn("word", word_index("record_offset"))
                    )
                )
                .groupBy(
                    "doc_id",
                    *WORD,
                    F.when(~has_id, F.col("record_offset")).alias("reject"),
                )
                .agg(latest_record.alias("last"), offset_bitmap.alias("bits"))
                .select(
                    "doc_id",
                    *WORD,
                    "bits",
                    "last.*",
                    F.bit_count("bits").cast("bigint").alias("doc_version"),
                )
                .withColumns(
                    {"era": F.lit(self._era()), "indexed_at": F.col("arrived_at")}
                )
            )
            output_df = aggregated.withColumn(
                "part", F.when(has_id, "documents").otherwise("rejects")
            )
            with temporary_settings(
                output_df.sparkSession, _CONCURRENT_WRITER_SETTINGS
            ):
                output_df.write.parquet(segment_dir, partitionBy="part")
            written_records = self._files(
                aggregated.schema,
                [f"{segment_dir}/part=documents", f"{segment_dir}/part=rejects"],
            )
            processed_offsets = _merge_offset_bitmaps(
                written_records.withColumnRenamed("arrived_at", "last_arrival")
            )
            processed_offsets.write.parquet(f"{segment_dir}/part=offsets")

        self._add(write_segment, write_id)

    def put(self, requests: DataFrame) -> DataFrame:
        """Apply new ``PUT`` requests and return the responses to both new and replayed ones."""
        era = self._era()
        new_requests = documents.validate_writes(requests).join(
            self.answers(), "request_id", "left_anti"
        )

        def write_segment(segment_dir: str) -> None:
            with storage.temporary_tables():
                writes = storage.written(new_requests)
                documents.write_outcomes(writes, self.read(among=writes)).write.parquet(
                    f"{segment_dir}/part=answers"
                )
                latest_writes = documents.get_latest_writes(writes).withColumn(
                    "era", F.lit(era + 1)
                )
                latest_writes.write.parquet(f"{segment_dir}/part=documents")

        self._add(write_segment, era=era + 2)
        return self.answers().join(requests, "request_id", "left_semi")

    def get(self, requests: DataFrame) -> DataFrame:
        """Return the responses to the ``GET`` requests. Only the requested documents are shuffled."""
        # Spark needs a separate shuffle on this side of the join to split skewed requests for a hot ID.
        return documents.get_documents(
            requests, self.read(among=requests.where("verb = 'GET'")).hint("rebalance")
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return current documents with their source log positions, if any. ``among`` filters by ``doc_id``."""
        versions = self.stored_versions()
        if among is not None:
            versions = versions.join(
                storage.prepare_lookup(among.select("doc_id").distinct()),
                "doc_id",
                "left_semi",
            )
        return (
            versions
            if self.segments.newest().notes.get("is_compact")
            else _get_latest_versions(versions)
        ).drop("era")

    def stored_versions(self) -> DataFrame:
        """Return all stored document versions, including superseded ones."""
        return self._part("documents")

    def rejects(self, write_id: str | None = None) -> DataFrame:
        """Return the distinct records without a valid ID and their ``reason``, optionally for one ``write_id``."""
        return self._part(
            "rejects",
            write_id and [self.segments.path_of(self.segments.find(write_id).number)],
        )

    def answers(self) -> DataFrame:
        """Return all stored ``PUT`` responses. Rejected requests include their ``payload`` and a ``reason``."""
        return self._part("answers")

    def compact(self, target: DocumentIndex | None = None) -> None:
        """Overwrite ``target`` (this index by default) with the latest version of each document."""
        write_segment = self._merger(self.segments.live_paths())
        (target or self).segments.add(
            write_segment, replacing=None, era=self._era(), is_compact=True
        )

    def _add(
        self,
        write_segment: Callable[[str], None],
        write_id: str | None = None,
        **metadata,
    ) -> None:
        self.segments.add(write_segment, write_id, is_compact=False, **metadata)
        if paths_to_merge := self.segments.due_for_merging():
            self.segments.add(
                self._merger(paths_to_merge), replacing=len(paths_to_merge)
            )

    def _merger(self, paths: Sequence[str]) -> Callable[[str], None]:
        def write_segment(segment_dir: str) -> None:
            parts = {name: self._part(name, paths) for name in _PART_SCHEMAS}
            parts |= {
                "documents": _get_latest_versions(parts["documents"]),
                "offsets": _merge_offset_bitmaps(parts["offsets"]),
            }
            for name, df in parts.items():
                df.write.parquet(f"{segment_dir}/part={name}")

        return write_segment

    def _unseen(self, records: DataFrame) -> DataFrame:
        processed_offsets = self._part("offsets")
        if not processed_offsets.inputFiles():
            return records
        # Duplicates keep their original arrival time, so the scan can skip bitmaps that predate this batch.
        recent_offsets = processed_offsets.where(
            F.col("last_arrival")
            >= storage.min_timestamp_literal(records, "arrived_at")
        )
        joined = records.join(
            storage.prepare_lookup(_merge_offset_bitmaps(recent_offsets)), WORD, "left"
        )
        return joined.where(
            F.zeroifnull("bits").bitwiseAND(bit_mask("record_offset")) == 0
        ).select(*records.columns)

    def _era(self) -> int:
        return self.segments.newest().notes.get("era", 1)

    def _part(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        paths = self.segments.live_paths() if paths is None else paths
        return self._files(
            StructType.fromDDL(_PART_SCHEMAS[name]),
            [f"{path}/part={name}" for path in paths],
        )

    def _files(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if existing_paths := [
            path for path in paths if storage.exists(self.spark, path)
        ]:
            return (
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*existing_paths)
            )
        return empty_dataframe(self.spark, schema)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the current documents from a :class:`DocumentIndex` or a plain Parquet table at ``path``."""
    index = DocumentIndex(spark, path)
    return (
        read_parquet(spark, path, INDEXED_DOCUMENTS_SCHEMA)
        if index.segments.is_new()
        else index.read()
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct("payload", *_VERSION_ORDER), F.struct(*_VERSION_ORDER)
    ).alias("last")
    aggregated = versions.groupBy("doc_id").agg(
        latest_version, F.sum("doc_version").alias("doc_version")
    )
    return aggregated.select("doc_id", "doc_version", "last.*").select(
        *versions.columns
    )


def _merge_offset_bitmaps(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy(*PARTITION_COLUMNS, "word").agg(
        F.bit_or("bits").alias("bits"), F.max("last_arrival").alias("last_arrival")
    )

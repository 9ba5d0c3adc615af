"""Merge-on-read upserts and deletes on plain Parquet, which has no ``MERGE INTO``.

Each write appends only its own rows, so its cost is independent of table size. Readers keep the latest
version of each key. Writes periodically compact recent segments to limit how many a reader must open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestats.operators.records import get_latest_per_key
from changestats.sources.segments import SEGMENT_COLUMN, SegmentFolder
from changestats.storage import prepare_lookup

TOMBSTONE_COLUMN = "is_deleted"


class KeyedTable:
    """A table whose primary key is ``keys``.

    The version with the highest ``order`` values takes precedence, regardless of write order. Ties, and
    tables without an ``order``, use last-write-wins semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.folder = SegmentFolder(
            spark, path, f"{schema}, {TOMBSTONE_COLUMN} boolean"
        )
        self.columns = [
            name for name in self.folder.schema.names if name != TOMBSTONE_COLUMN
        ]
        self.keys = list(keys)
        self.order = list(order)

    def create(self) -> None:
        """Create the table if it does not exist. Existing data is preserved."""
        self.folder.create()

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self.folder.is_new()

    def upsert(self, df: DataFrame, write_id: str | None = None) -> None:
        """Insert or replace whole rows by key. A row whose optional ``is_deleted`` is true deletes its key.

        ``df`` may contain multiple rows per key only if the table has an ``order``.
        """
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        df = df.select(*self.columns, TOMBSTONE_COLUMN)
        self._append(
            get_latest_per_key(df, self.keys, self.order) if self.order else df,
            write_id,
        )

    def revise(self, old_rows: DataFrame, new_rows: DataFrame, write_id: str) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only inserts, updates and tombstones."""
        combined = (
            old_rows.select(*self.columns, F.lit(True).alias(TOMBSTONE_COLUMN))
            .unionByName(
                new_rows.select(*self.columns, F.lit(False).alias(TOMBSTONE_COLUMN))
            )
            .withColumn("_row", F.struct(*self.columns))
        )
        version_pairs = combined.groupBy(*self.keys).agg(
            F.first(
                F.when(F.col(TOMBSTONE_COLUMN), F.col("_row")), ignorenulls=True
            ).alias("_old"),
            F.first(
                F.when(~F.col(TOMBSTONE_COLUMN), F.col("_row")), ignorenulls=True
            ).alias("_new"),
        )
        changes = version_pairs.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
            F.coalesce("_new", "_old").alias("_row"),
            F.col("_new").isNull().alias(TOMBSTONE_COLUMN),
        )
        self._append(changes.select("_row.*", TOMBSTONE_COLUMN), write_id)

    def read(
        self,
        among: DataFrame | None = None,
        where: Column | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot just before the write with ID ``before``.

        ``among`` contains a subset of the key columns. Only matching keys are shuffled and returned. ``where`` is
        pushed down to the scan, so if it matches one version of a key, it must match all later versions.
        """
        paths = self.folder.live_paths(before)
        versions = self.folder.read_paths(paths).where(
            F.lit(True) if where is None else where
        )
        if paths and among is not None:
            versions = versions.join(
                prepare_lookup(among.distinct()), among.columns, "left_semi"
            )
        return (
            (self._last(versions) if len(paths) > 1 else versions)
            .where(~F.col(TOMBSTONE_COLUMN))
            .select(*self.columns)
        )

    def compact(self, target: KeyedTable | None = None) -> None:
        """Overwrite ``target`` (this table by default) with the latest version of each key."""
        versions = self._last(self.folder.read())
        # Tables with an order must retain tombstones so that redelivered older versions cannot restore deleted keys.
        (target or self).folder.replace(
            versions if self.order else versions.where(~F.col(TOMBSTONE_COLUMN))
        )

    def _append(self, versions: DataFrame, write_id: str | None) -> None:
        self.folder.append(versions, write_id)
        if paths_to_merge := self.folder.due_for_merging():
            self.folder.replace(
                self._last(self.folder.read_paths(paths_to_merge)),
                latest=len(paths_to_merge),
            )

    def _last(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(versions, self.keys, [*self.order, SEGMENT_COLUMN])

"""Skew-resistant running aggregates that do not require a key's rows to fit in one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which fails when the key is heavily
skewed or there is no key. Here the rows are range-partitioned into consecutive slices. Each slice is
scanned independently, and the aggregate of the preceding slices is carried over as one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from changestats.storage import prepare_lookup, written

# Use one slice per core, or more if each would otherwise exceed this many rows or bytes.
ROWS_PER_SLICE = 1_000_000
BYTES_PER_SLICE = 64 * 2**20
MAX_SLICES = 16_384
# Range bounds are chosen from a sample whose size is capped regardless of the table size.
SAMPLES_PER_SLICE = 500
MAX_SAMPLE_BYTES = 64 * 2**20

_SLICE_COL = "_slice"
_KEY_IS_SPLIT_COL = "_key_is_split"
_TIE_BREAKER_COL = "_tie_breaker"
_WEIGHT = "_row_weight"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the preceding rows, or over the following rows if ``backward`` is set."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool
    backward: bool

    def over(self, partition: Sequence[str], order: Sequence[str]) -> Column:
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition).orderBy(*map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.fold(self.value).over(frame)

    def slice_total(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, independent of the order its rows are read in."""
        return self.fold(self.value)


class _NearestNonNull(RunningAggregate):
    def slice_total(self, order: Sequence[str]) -> Column:
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def running_sum(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    """Return the cumulative sum, or 0 where there are no values to add."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
        inclusive,
        backward,
    )


def running_max(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, inclusive, backward)


def running_min(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, inclusive, backward)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value before the current row."""
    return _NearestNonNull(
        value, _last_non_null, F.coalesce, inclusive=False, backward=False
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null value after the current row."""
    return _NearestNonNull(
        value, _last_non_null, F.coalesce, inclusive=False, backward=True
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Rows range-partitioned into consecutive slices by ``order`` within each value of ``keys``.

    Key columns must not be null. Successive scans share one shuffle::

        RangePartitionedWindow.evenly(rows, ["doc_id"], ["arrived_at"]).scan(version_no=row_number()).rows()
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # If set, each slice gets its own task; otherwise slices are hash-partitioned across tasks.
    slice_count: int | None = None
    is_shuffled: bool = False

    @classmethod
    def evenly(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedWindow:
        """Partition at sampled quantiles, so slices have a similar, bounded size in bytes regardless of skew.

        Tied rows can also be split, in an arbitrary but stable order. ``rows`` is materialized as Parquet, so
        computing the range bounds and carry-over values reads only the required columns.
        """
        materialized = written(
            rows.withColumns(
                {
                    _TIE_BREAKER_COL: F.monotonically_increasing_id(),
                    _WEIGHT: _row_weight(rows),
                }
            )
        )
        order = [*order, _TIE_BREAKER_COL]
        bounds = _sample_range_bounds(
            materialized, F.struct(*keys, *order), F.col(_WEIGHT)
        )
        return cls(
            _with_slice_id(materialized.drop(_WEIGHT), keys, order, bounds),
            keys,
            order,
            slice_count=len(bounds) + 1,
        )

    @classmethod
    def in_blocks(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
    ) -> RangePartitionedWindow:
        """Partition by ``block``, for rows whose fixed granularity limits the size of each block.

        ``block`` must be non-decreasing in ``order``, e.g. the day of a window. This triggers no Spark job.
        """
        return cls(
            rows.withColumns({_SLICE_COL: block, _KEY_IS_SPLIT_COL: F.lit(True)}),
            keys,
            order,
        )

    def scan(self, **aggregates: RunningAggregate) -> RangePartitionedWindow:
        """Add one column per running aggregate."""
        # Including the flag in the window keys lets Spark push a later scan's filter on it below this shuffle.
        group_cols = [*self.keys, _SLICE_COL, _KEY_IS_SPLIT_COL]
        slice_totals = []
        carry_exprs = {}
        local_exprs = {}
        merged_exprs = {}
        for name, aggregate in aggregates.items():
            carry_col = f"_carried_{name}"
            slice_totals.append(aggregate.slice_total(self.order).alias(carry_col))
            carry_exprs[carry_col] = replace(
                aggregate, value=F.col(carry_col), inclusive=False
            ).over(self.keys, [_SLICE_COL])
            local_exprs[name] = aggregate.over(group_cols, self.order)
            merged_exprs[name] = aggregate.merge(F.col(name), F.col(carry_col))
        carry_values = (
            self.sliced.where(_KEY_IS_SPLIT_COL)
            .groupBy(*group_cols)
            .agg(*slice_totals)
            .withColumns(carry_exprs)
        )
        shuffled = self.sliced if self.is_shuffled else self._by_slice(self.sliced)
        scanned = shuffled.withColumns(local_exprs).join(
            self._by_slice(carry_values), group_cols, "left"
        )
        return replace(
            self,
            sliced=scanned.withColumns(merged_exprs).drop(*carry_exprs),
            is_shuffled=True,
        )

    def where(self, condition: Column) -> RangePartitionedWindow:
        """Filter the rows before the next scan."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL, _KEY_IS_SPLIT_COL, _TIE_BREAKER_COL)

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartitionById(self.slice_count, _SLICE_COL)
            if self.slice_count
            else rows
        )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_breakers: Sequence[str] = (),
    strictly: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same key up to and including its ``time``.

    Backward aggregates cover the facts from that time onward, and ``strictly`` excludes exact time matches.
    Both inputs must have the ``keys`` and ``time`` columns and share no others; ``tie_breakers`` orders facts
    with equal times. Probes are not joined to individual facts, so the cost is that of sorting both inputs.
    """
    directions = {aggregate.backward for aggregate in aggregates.values()}
    if len(directions) != 1:
        raise ValueError("the measures of an as-of lookup must all look the same way")
    probes_sort_first = directions.pop() != strictly
    probe_side = -1 if probes_sort_first else 1
    timeline = facts.withColumn("_side", F.lit(0)).unionByName(
        probes.withColumn("_side", F.lit(probe_side)), allowMissingColumns=True
    )
    scanned = (
        RangePartitionedWindow.evenly(timeline, keys, [time, "_side", *tie_breakers])
        .scan(**aggregates)
        .rows()
    )
    return scanned.where(F.col("_side") == probe_side).select(
        *probes.columns, *aggregates
    )


def max_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    block: Column,
) -> DataFrame:
    """For each probe row, add the maximum ``value`` among its key's facts up to and including its ``time``.

    ``block`` defines time buckets. Buckets with no probe are pre-aggregated to one row before any shuffle,
    so only facts that share a bucket with a probe are sorted.
    """
    probed_blocks = prepare_lookup(
        probes.select(
            *keys, block.alias("_block"), F.lit(True).alias("_is_probed")
        ).distinct()
    )
    aggregated_facts = (
        facts.withColumn("_block", block)
        .join(probed_blocks, [*keys, "_block"], "left")
        .groupBy(
            *keys, "_block", F.when(F.col("_is_probed"), F.col(time)).alias("_moment")
        )
        .agg(F.max(time).alias(time), F.max(value).alias("_value"))
        .select(*keys, time, "_value")
    )
    return aggregate_as_of(
        probes, aggregated_facts, keys, time, **{value: running_max(F.col("_value"))}
    )


def _row_weight(rows: DataFrame) -> Column:
    """Estimate a row's sort size in bytes, with a minimum such that ``ROWS_PER_SLICE`` rows fill a slice."""
    size_bytes = F.lit(8.0 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.greatest(size_bytes, F.lit(BYTES_PER_SLICE // ROWS_PER_SLICE))


def _sample_range_bounds(
    rows: DataFrame, sort_key: Column, weight: Column
) -> list[str]:
    """Return fewer than ``MAX_SLICES`` sorted bounds, evenly spaced by weight, as JSON so any type round-trips."""
    weighted_key_bytes = F.sum(weight * F.octet_length(F.to_json(sort_key))) / F.sum(
        weight
    )
    row_count, total_weight, avg_key_bytes = rows.select(
        F.count("*"), F.sum(weight), weighted_key_bytes
    ).first()
    if not row_count:
        return []
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    slice_count = min(
        max(parallelism, math.ceil(total_weight / BYTES_PER_SLICE)), MAX_SLICES
    )
    sample_size = min(
        slice_count * SAMPLES_PER_SLICE, MAX_SAMPLE_BYTES / avg_key_bytes, row_count
    )
    # Rows are sampled in proportion to their weight, so a very large row is sampled several times.
    draw_count = (weight * (sample_size / total_weight) + F.rand(seed=0)).cast("int")
    sampled_rows = rows.withColumn("_draws", draw_count).where(F.col("_draws") > 0)
    sample = sampled_rows.select(
        F.explode(F.array_repeat(sort_key, F.col("_draws"))).alias("point")
    )
    sorted_sample = sample.select(F.sort_array(F.collect_list("point")).alias("points"))
    stride = F.floor(F.size("points") / slice_count) + 1
    bounds = F.filter("points", lambda _, index: (index + 1) % stride == 0)
    return sorted_sample.select(
        F.transform(bounds, lambda bound: F.to_json(bound, _LOSSLESS_JSON_OPTIONS))
    ).first()[0]


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bounds: list[str]
) -> DataFrame:
    """Add each row's slice ID (the number of bounds below it) and whether its key matches either adjacent bound."""

    def parse_bounds(json_bounds: list[str], *columns: str) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_bounds)}]"),
            ArrayType(rows.select(*columns).schema),
            _LOSSLESS_JSON_OPTIONS,
        )

    slice_id = F.col(_SLICE_COL)
    sliced = rows.withColumns({"_point": F.struct(*keys, *order), _SLICE_COL: F.lit(0)})
    # Binary search with one projection per step, which Spark compiles; a lambda would be interpreted.
    # Each step embeds only the bounds it can compare against, so tasks receive each bound once.
    for bit in reversed(range(len(bounds).bit_length())):
        step = 1 << bit
        bound = F.get(
            parse_bounds(bounds[step - 1 :: 2 * step], *keys, *order),
            F.shiftright(slice_id, bit + 1),
        )
        sliced = sliced.withColumn(
            _SLICE_COL,
            F.when(bound < F.col("_point"), slice_id + step).otherwise(slice_id),
        )

    key_is_split = F.lit(True)
    if keys:
        key = F.struct(*keys)
        bound_keys = parse_bounds(bounds, *keys)
        key_is_split = key.eqNullSafe(F.get(bound_keys, slice_id)) | key.eqNullSafe(
            F.get(bound_keys, slice_id - 1)
        )
    # The generator stops Spark from inlining the search into filters, where each step would double its size.
    return sliced.select(
        *rows.columns,
        F.inline(F.array(F.struct(slice_id, key_is_split.alias(_KEY_IS_SPLIT_COL)))),
    )

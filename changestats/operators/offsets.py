"""Bitmaps of the offsets in a log, stored as 64-bit words with one bit per offset.

Counting distinct records would otherwise shuffle every position in the log. Tasks pre-aggregate their
rows into words, which deduplicates them and leaves up to 64 times fewer rows, evenly distributed
regardless of partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.operators.ordered import (
    RangePartitionedWindow,
    aggregate_as_of,
    next_non_null,
    previous_non_null,
    running_min,
    running_sum,
)
from changestats.operators.records import PARTITION_COLUMNS
from changestats.storage import prepare_lookup

WORD_SIZE = 64
WORD = [*PARTITION_COLUMNS, "word"]


def word_index(offset_col: Column | str) -> Column:
    return F.shiftright(offset_col, 6)


def bit_mask(offset_col: str) -> Column:
    """Return a 64-bit mask with only the offset's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _bit_position(offset_col)
    )


def _bit_position(offset_col: str) -> Column:
    return F.pmod(F.col(offset_col), F.lit(WORD_SIZE)).cast("int")


def build_offset_bitmaps(
    records: DataFrame, *aggregates: Column, split_by: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``bits``, ``record_count`` and any extra ``aggregates`` per partition, ``word`` and ``split_by``."""
    mask = bit_mask("record_offset")
    by_word = records.groupBy(
        *PARTITION_COLUMNS, word_index("record_offset").alias("word"), *split_by
    )
    return by_word.agg(F.bit_or(mask).alias("bits"), *aggregates).withColumn(
        "record_count", F.bit_count("bits")
    )


def count_records(records: DataFrame) -> int:
    """Return the number of distinct records."""
    return (
        build_offset_bitmaps(records)
        .agg(F.zeroifnull(F.sum("record_count")))
        .first()[0]
    )


def with_record_count_from(
    positions: DataFrame, records: DataFrame, offset_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of records in each position's partition at or after its ``offset_col``.

    The count is null where the offset is null.
    """
    bitmaps = build_offset_bitmaps(records)
    with_counts = aggregate_as_of(
        positions.withColumn("word", word_index(offset_col)),
        bitmaps,
        PARTITION_COLUMNS,
        "word",
        _from_word=running_sum(F.col("record_count"), backward=True),
        _first=next_non_null(
            F.when(F.col("bits").isNotNull(), F.struct("word", "bits"))
        ),
    )
    bits_from_offset = F.call_function(
        "shiftrightunsigned", F.col("_first.bits"), _bit_position(offset_col)
    )
    count_before_offset = F.when(
        F.col("_first.word") == F.col("word"),
        F.bit_count("_first.bits") - F.bit_count(bits_from_offset),
    )
    record_count = F.when(
        F.col(offset_col).isNotNull(),
        F.col("_from_word") - F.zeroifnull(count_before_offset),
    )
    return with_counts.select(*positions.columns, record_count.alias(output_col))


def build_offset_runs(
    positions: DataFrame, records: DataFrame, offset_col: str
) -> DataFrame:
    """Aggregate the log, in one pass, into runs of records that do not cross any offset in ``positions``.

    A run is a whole bitmap word, or a single record if its word contains one of those offsets. Each run has
    a ``record_count``, its maximum ``record_offset`` and its ``first_arrival``.
    """
    boundary_words = positions.select(
        *PARTITION_COLUMNS,
        word_index(offset_col).alias("word"),
        F.lit(True).alias("_is_marked"),
    ).distinct()
    runs = build_offset_bitmaps(
        records.withColumn("word", word_index("record_offset")).join(
            prepare_lookup(boundary_words), WORD, "left"
        ),
        F.max("record_offset").alias("record_offset"),
        F.min("arrived_at").alias("first_arrival"),
        split_by=[F.when(F.col("_is_marked"), F.col("record_offset"))],
    )
    return runs.select(
        *PARTITION_COLUMNS, "record_offset", "record_count", "first_arrival"
    )


def compute_backlog(
    positions: DataFrame, runs: DataFrame, offset_col: str
) -> DataFrame:
    """Return the count and earliest arrival of the records at or after each distinct position.

    Adds ``backlog_records`` and ``backlog_since``. ``runs`` must come from :func:`build_offset_runs` for
    the same ``positions``.
    """
    return aggregate_as_of(
        positions.select(*PARTITION_COLUMNS, offset_col).distinct(),
        runs.withColumnRenamed("record_offset", offset_col),
        PARTITION_COLUMNS,
        offset_col,
        backlog_records=running_sum(F.col("record_count"), backward=True),
        backlog_since=running_min(F.col("first_arrival"), backward=True),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two records of a partition."""
    bitmaps = build_offset_bitmaps(records, F.max("record_offset").alias("last_offset"))
    with_previous = (
        RangePartitionedWindow.evenly(bitmaps, PARTITION_COLUMNS, ["word"])
        .scan(offset_before=previous_non_null(F.col("last_offset")))
        .rows()
    )
    is_contiguous = (F.col("last_offset") - F.col("offset_before")).eqNullSafe(
        F.col("record_count")
    )

    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)),
        lambda bit: F.bit_get("bits", bit) == 1,
    )
    word_offsets = F.transform(set_bits, lambda bit: F.col("word") * WORD_SIZE + bit)
    offsets = F.col("offsets")
    candidate_gaps = F.transform(
        offsets,
        lambda offset, index: F.struct(
            (offset + 1).alias("first_missing"),
            (F.get(offsets, index + 1) - 1).alias("last_missing"),
        ),
    )
    return (
        with_previous.where(~is_contiguous)
        .select(
            *PARTITION_COLUMNS,
            F.array_prepend(word_offsets, F.col("offset_before")).alias("offsets"),
        )
        .select(*PARTITION_COLUMNS, F.inline(candidate_gaps))
        .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1)
        .where(F.col("missing_count") > 0)
    )

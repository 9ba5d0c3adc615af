"""Top-N ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles at
    most ``limit`` rows per group, regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= limit)

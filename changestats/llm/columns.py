"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as top-level columns, replacing any columns with the same names.

    The struct is expanded with a generator so that downstream filters do not evaluate it again.
    """
    field_names = df.select(struct_column.alias("result")).select("result.*").columns
    return df.select(
        *columns_except(df, *field_names), F.inline(F.array(struct_column))
    )


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``, quoted to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]

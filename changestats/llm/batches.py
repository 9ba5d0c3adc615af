"""Passing texts to numpy code on executors, as UTF-8 bytes in blocks small enough for the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**18

Columns = Mapping[str, Any]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_corpus_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded ``text`` from rows with a non-null id."""
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )


def block_ranges(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterable[tuple[int, int]]:
    """Split rows of the given sizes into index ranges that exceed ``block_bytes`` by at most their last row."""
    block_no = (np.cumsum(sizes, dtype=np.int64) - sizes) // block_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(block_no, prepend=-1)).tolist(), len(sizes)]
    )


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each block of ``df`` to any number of rows of ``schema``. Requires a binary ``text`` column."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in block_ranges(pc.binary_length(batch["text"]).to_numpy()):
                yield pa.RecordBatch.from_pydict(func(batch[start:end]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    func: Callable[[list[bytes]], Columns], schema: str, text: Column | str = "text"
) -> Column:
    """Build a struct column of ``schema`` from ``func``, which must return one value per text for each field."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(
                func(texts[start:end].to_pylist()), arrow_schema
            ).to_struct_array()
            for start, end in block_ranges(pc.binary_length(texts).to_numpy())
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(apply, schema)(encode_utf8(text))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))

"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

SYLLABLES = "ba do fi gu ha jo ke lu mi no pé ra so tü vi wa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): "the least id",
    -7: None,
    -6: None,
    -5: "",
    -4: " \t\r\n\x0b\x0c ",
    -3: "one",
    -2: "no break here \x00 \U0001f600 İ K ß",
    -1: "w" * 30_000,
    2**63 - 1: "\n".join(generate_text(1000 + line, 400) for line in range(150)),
}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], more: Iterable[tuple] = ()
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, shuffled so that rows are not in id order."""
    rows = [*texts.items(), *more]
    random.Random(0).shuffle(rows)
    return make_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the literal ``mine`` for each name, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect ``columns`` into a dict keyed by id, asserting that rows with the same id have equal values."""
    values_by_id = {}
    for row in df.toArrow().to_pylist():
        values = (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        assert values_by_id.setdefault(row[key], values) == values
    return values_by_id


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }

"""Removing runs of lines that already stand earlier in the corpus, with built-in functions only.

Lines are hashed and winnowed (Schleimer, Wilkerson and Aiken, 2003). A *window* is a run of a few lines
that is long enough to remove, and its least hash is its fingerprint. Equal runs are made of equal
windows, so they are sure to share a fingerprint. A single short line is in no such window, so boilerplate
is found by counting the documents that hold each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestats.llm.columns import WHITE_SPACE, WORD_PATTERN, let
from changestats.llm.tables import stored, with_shuffle_join_hint


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_bytes: int = 200,
    boilerplate_from: int | None = None,
) -> DataFrame:
    """Delete each run of at least ``min_lines`` lines or ``min_bytes`` bytes that also starts earlier.

    So a copied paragraph or a block of menu lines goes, while a short line that merely recurs, such as a
    heading, stays; ``min_lines=1`` removes those too. Earlier means in a document with a smaller id, or
    further up in the same one. Lines are compared without surrounding white space. Blank lines do not
    count, and go only from inside a run. Replaces ``text`` and adds ``removed_lines``, the sorted
    numbers of the deleted lines, from 0.

    A line that stands in at least ``boilerplate_from`` documents goes however short it is, but for its first copy.

    A null text stays null, an empty one empty, and a row without an id as it is. A text that loses every
    line is empty. Of equal texts the smallest id keeps its lines, while repeated rows all get the same
    result. Work is linear in a text's length. An empty table gives no rows, and a column named like
    the output is replaced.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    lines = stored(_lines(docs))
    positions = stored(_fingerprint_positions(_windows(lines, min_lines, min_bytes)))
    shared = stored(
        positions.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    runs = _find_duplicate_runs(positions.join(shared, "fingerprint")).select(
        "doc_id", "first", "last"
    )
    if boilerplate_from is not None:
        runs = runs.unionByName(
            stored(_find_boilerplate_duplicates(lines, boilerplate_from))
        )
    removed = (
        runs.groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.sequence("first", "last"))).alias("lines"))
        .select(
            "doc_id", F.sort_array(F.array_distinct("lines")).alias("removed_lines")
        )
    )
    numbers = F.col("removed_lines")
    return (
        docs.drop("removed_lines")
        .join(with_shuffle_join_hint(stored(removed)), "doc_id", "left")
        .withColumn(
            "text",
            F.when(numbers.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), numbers)
            ),
        )
        .withColumn("removed_lines", F.coalesce(numbers, F.array()))
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_bytes: int = 200,
    boilerplate_from: int | None = None,
) -> DataFrame:
    """:func:`remove_repeated_lines` as a filter: no column is added, and a document that loses all its words goes."""
    others = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    rows = remove_repeated_lines(
        docs.select(others, "doc_id", "text"), min_lines, min_bytes, boilerplate_from
    )
    remaining = rows.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _lines(docs: DataFrame) -> DataFrame:
    """``digest``, ``line_no`` and ``size`` of the lines that are not blank. A repeated row gives its lines again."""
    line = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            "doc_id",
            F.unhex(F.md5(line)).alias("digest"),
            "line_no",
            F.octet_length(line).alias("size"),
        )
        .where("size > 0")
    )


def _find_boilerplate_duplicates(lines: DataFrame, min_documents: int) -> DataFrame:
    """The later copies of the lines that so many documents hold, each as a run of one line."""
    firsts = lines.groupBy("digest", "doc_id").agg(F.min("line_no").alias("line_no"))
    place = F.struct("doc_id", "line_no")
    counted = firsts.groupBy("digest").agg(
        F.min(place).alias("earliest"), F.count("*").alias("documents")
    )
    common = stored(counted.where(F.col("documents") >= min_documents))
    later = lines.join(common, "digest").where(place > F.col("earliest"))
    return later.select(
        "doc_id", F.col("line_no").alias("first"), F.col("line_no").alias("last")
    )


def _windows(lines: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """One row per ``window``, which is an array of its lines' ``digest``, ``line_no`` and ``size``."""
    lines = lines.repartition("doc_id").distinct()
    # Windows of two lines are always needed, to cover the blank lines between them.
    from_here = (
        Window.partitionBy("doc_id")
        .orderBy("line_no")
        .rowsBetween(0, max(min_lines - 1, 1))
    )
    ahead = F.col("ahead")

    def is_enough(width: Column) -> Column:
        size = F.aggregate(
            F.slice(ahead["size"], 1, width), F.lit(0), lambda total, size: total + size
        )
        return (width >= min_lines) | (size >= min_bytes)

    widths = F.filter(F.sequence(F.lit(1), F.size(ahead)), is_enough)
    windows = F.transform(widths, lambda width: F.slice(ahead, 1, width))
    lines = lines.withColumn(
        "ahead", F.collect_list(F.struct("digest", "line_no", "size")).over(from_here)
    )
    return lines.select("doc_id", F.explode(windows).alias("window"))


def _fingerprint_positions(windows: DataFrame) -> DataFrame:
    """One row per selected line, with the ``windows`` around it whose minimum it is."""
    least = F.array_min("window")
    selected = windows.groupBy(
        "doc_id",
        least["line_no"].alias("line_no"),
        least["digest"].alias("fingerprint"),
    )
    return selected.agg(F.collect_list("window").alias("windows")).drop("line_no")


def _find_duplicate_runs(matches: DataFrame) -> DataFrame:
    """Extend matching fingerprints both ways, and give ``first`` and ``last`` line of the runs that are not new.

    Each position is extended to the ends of its windows and meets only the earliest position that extends
    alike, so a line that a third of the corpus shares makes no pairs. Overlapping windows add up to
    the whole repeated run.
    """
    runs = stored(
        matches.select("doc_id", F.explode("windows").alias("window")).select(
            F.col("window.digest").alias("digests"),
            "doc_id",
            F.array_min("window.line_no").alias("first"),
            F.array_max("window.line_no").alias("last"),
        )
    )
    place = F.struct("doc_id", "first")
    earliest = runs.groupBy("digests").agg(
        F.min(place).alias("earliest"), F.count("*").alias("copies")
    )
    return runs.join(stored(earliest.where("copies > 1")), "digests").where(
        place > F.col("earliest")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(kept, lambda line_no: lines[line_no]), "\n")

    return let(F.split(text, "\n"), remaining)

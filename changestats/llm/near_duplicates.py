"""An exact Jaccard self-join on word shingles that groups documents without enumerating each group's pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each set gets a parity sketch per size band (see :mod:`changestats.llm.parity_sketch`). Similar sets
   differ in at most ``d`` cells, so by the pigeonhole principle they share one of their ``d + 1`` rarest
   (prefix filtering). Most documents have that many unique cells and are ruled out here.
3. A shingle unique to one document adds to the symmetric difference of every pair with that document.
   A document is pruned from a cell if it has too many unique shingles to match even the cell's most
   central document. This reduces skew from passages quoted by many short documents.
4. The remaining candidates are joined on their cells in two passes. The first compares each document
   within the candidate cluster that most of its cells point to, resolving groups of copies in linear time.
   The second compares all documents that share a cell but not yet a group, so no edge between groups is missed.

Comparisons run in tiles of bounded size, first on bit sketches and then on the sets themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestats.llm.batches import Columns, select_corpus_texts, map_blocks
from changestats.llm.parity_sketch import (
    BAND_MASK,
    cell_keys,
    merge_groups,
    plan_sketches,
    shingle_sets,
)
from changestats.llm.tables import stored, with_shuffle_join_hint
from changestats.operators.graphs import connected_components


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``shingle_words``-word shingle sets meet the Jaccard ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by
    64-bit hashes.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not Fraction(1, 2) < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0.5 and at most 1"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.
    Each task compares two blocks of about ``block_bytes`` of text at a time, regardless of group size.

    Null texts and texts with no words have no shingles and match nothing; a text shorter than the shingle
    size is a single shingle. Rows are deduplicated by id, and rows with a null id are dropped. Empty input
    returns no rows. Only ``doc_id`` and ``text`` are read, so other column names cannot collide.
    """
    texts = select_corpus_texts(docs)
    sets = _summarize_shingle_sets(texts, config)
    candidate_ids = _find_candidate_documents(
        sets.where("doc_id = representative"), _compute_sketch_cells(texts, config)
    )
    candidates = stored(
        texts.join(
            with_shuffle_join_hint(candidate_ids), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
    )
    rarest_cells = _select_rarest_shared_cells(
        stored(_compute_sketch_cells(candidates, config))
    )
    join_keys = _prune_keys_by_slack(
        rarest_cells, _compute_slack(candidates, sets, config)
    )

    groups = stored(
        candidates.select(
            "doc_id", F.length("text").alias("size"), F.col("doc_id").alias("group")
        )
    )
    for assign_tiles in (_assign_tiles_by_centre, _assign_remaining_tiles):
        tiles = assign_tiles(join_keys, groups, block_bytes).join(candidates, "doc_id")
        groups = _merge_linked_groups(groups, _links(tiles, config))

    representative_groups = groups.select(
        F.col("doc_id").alias("representative"), "group"
    )
    return sets.join(representative_groups, "representative", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("group", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All of that document's rows and columns are preserved. Rows with a null id are also kept.
    """
    duplicates = find_near_duplicate_groups(docs, config).where(
        "doc_id != component_id"
    )
    return docs.join(
        with_shuffle_join_hint(stored(duplicates.select("doc_id"))),
        "doc_id",
        "left_anti",
    )


def _summarize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, ``sketches`` and the ``representative`` id for its shingle set."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"].to_pylist(), config.shingle_words)
        sketches: list[list[tuple[int, int]]] = [[] for _ in range(len(batch))]
        for set_idx, band, max_distance in np.transpose(
            plan_sketches(sets.counts(), config.threshold)
        ).tolist():
            sketches[set_idx].append((band, max_distance))
        digests = [
            blake2b(sets.of(set_idx), digest_size=16).digest()
            for set_idx in range(len(batch))
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.counts(),
            "digest": digests,
            "sketches": sketches,
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, sketches array<struct<band: bigint, max_distance: int>>"
    sets = stored(map_blocks(texts, summarize_batch, schema).dropDuplicates(["doc_id"]))
    duplicates = stored(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    representative = F.coalesce("first", "doc_id").alias("representative")
    return stored(
        sets.join(duplicates, "digest", "left").select(
            "doc_id", "n_shingles", "sketches", representative
        )
    )


def _compute_sketch_cells(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the join keys of all sketches. ``spare`` is how many of a sketch's keys prefix filtering can drop."""

    def extract_cells(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"].to_pylist(), config.shingle_words)
        sketches = plan_sketches(sets.counts(), config.threshold)
        keys = cell_keys(sets, sketches, config.threshold)
        return {
            "doc_id": np.repeat(
                batch["doc_id"].to_numpy()[sketches.set_no], keys.counts()
            ),
            "cell": keys.hashes,
            "spare": np.repeat(
                keys.counts() - sketches.max_distance - 1, keys.counts()
            ),
        }

    return map_blocks(texts, extract_cells, "doc_id bigint, cell bigint, spare int")


def _cell_band() -> Column:
    return F.col("cell").bitwiseAND(BAND_MASK)


def _find_singleton_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys that occur once, with their ``doc_id``. Avoids a join, so a hot key costs one row per task."""
    return (
        rows.groupBy(key)
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
    )


def _find_candidate_documents(sets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the ids of documents with too few unique cells to be ruled out as near-duplicates."""
    singleton_counts = (
        _find_singleton_keys(cells, "cell")
        .groupBy("doc_id", _cell_band().alias("band"))
        .count()
    )
    sketches = sets.select("doc_id", F.inline("sketches")).join(
        singleton_counts, ["doc_id", "band"], "left"
    )
    return stored(
        sketches.where(F.zeroifnull("count") <= F.col("max_distance")).select("doc_id")
    )


def _select_rarest_shared_cells(cells: DataFrame) -> DataFrame:
    """Drop each sketch's ``spare`` most frequent cells, along with cells that no other sketch shares."""
    shared_cells = stored(
        cells.groupBy("cell").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id", _cell_band()).orderBy(
        F.desc("holders"), "cell"
    )
    ranked = cells.join(shared_cells, "cell").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return ranked.where("rank > spare").select("doc_id", "cell")


def _compute_slack(
    texts: DataFrame, set_sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``slack``: each set's share of the allowed symmetric difference, minus the shingles unique to it.

    The slack values of two similar sets always sum to at least 0. Values are scaled to integers.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"].to_pylist(), config.shingle_words)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), sets.counts()),
            "shingle": sets.hashes.view(np.int64),
        }

    shingles = map_blocks(texts, extract_shingles, "doc_id bigint, shingle bigint")
    numer, denom = config.threshold.as_integer_ratio()
    slack = F.col("n_shingles") * (denom - numer) - F.zeroifnull("count") * (
        denom + numer
    )
    singleton_counts = (
        _find_singleton_keys(shingles, "shingle").groupBy("doc_id").count()
    )
    return set_sizes.join(singleton_counts, "doc_id", "left").select(
        "doc_id", slack.alias("slack")
    )


def _prune_keys_by_slack(keys: DataFrame, slack: DataFrame) -> DataFrame:
    """Add each key's ``centre``, its document with the most slack, and prune rows that cannot match even that."""
    keys = stored(keys.join(slack, "doc_id"))
    max_slack_doc = F.max(
        F.struct(F.col("slack").alias("most_slack"), F.col("doc_id").alias("centre"))
    ).alias("most")
    centres = (
        keys.groupBy("cell")
        .agg(max_slack_doc, F.count("*").alias("holders"))
        .where("holders > 1")
    )
    viable_keys = keys.join(stored(centres.select("cell", "most.*")), "cell").where(
        "slack + most_slack >= 0"
    )
    return stored(viable_keys.select("doc_id", "cell", "centre"))


def _assign_tiles_by_centre(
    keys: DataFrame, groups: DataFrame, block_bytes: int
) -> DataFrame:
    """Cluster documents by their most frequent centre and split clusters into tiles that each include the centre."""
    assignments = keys.groupBy("doc_id").agg(
        F.mode("centre", deterministic=True).alias("crowd")
    )
    members = stored(assignments.where("crowd != doc_id").join(groups, "doc_id"))
    clusters = stored(
        members.groupBy("crowd").agg(
            F.ceil(F.sum("size") / block_bytes).alias("blocks")
        )
    )
    member_tiles = members.join(clusters, "crowd").select(
        "crowd", _block("blocks").alias("left"), "doc_id"
    )
    centres = clusters.select(
        "crowd",
        F.explode(_index_range("blocks")).alias("left"),
        F.col("crowd").alias("doc_id"),
    )
    return member_tiles.unionByName(centres).withColumns(
        {"right": F.col("left"), "group": F.col("doc_id")}
    )


def _assign_remaining_tiles(
    keys: DataFrame, groups: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign tiles that cover every pair of documents sharing a key but not a group.

    Keys with the same dominant group form one cluster (``crowd``), so a pair sharing many keys is still
    compared only about once. The dominant group's blocks (``inner``) need not be compared with each other.
    """
    grouped_keys = stored(keys.select("doc_id", "cell").join(groups, "doc_id"))
    dominant = F.max_by("group", F.struct("count", "group")).alias("crowd")
    by_key = (
        grouped_keys.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(dominant, F.count("*").alias("groups"))
    )
    cross_group_keys = stored(by_key.where("groups > 1"))
    members = stored(
        grouped_keys.join(cross_group_keys, "cell")
        .select("crowd", "doc_id", "group", "size")
        .distinct()
    )

    in_dominant_group = F.col("group") == F.col("crowd")
    clusters = stored(
        members.groupBy("crowd").agg(
            F.ceil(
                F.sum(F.when(~in_dominant_group, F.col("size"))) / block_bytes
            ).alias("outer"),
            F.ceil(F.sum(F.when(in_dominant_group, F.col("size"))) / block_bytes).alias(
                "inner"
            ),
        )
    )
    # Blocks outside the dominant group are numbered first.
    block_idx = F.when(in_dominant_group, F.col("outer") + _block("inner")).otherwise(
        _block("outer")
    )
    paired_blocks = _index_range(
        F.col("outer") + F.when(in_dominant_group, 0).otherwise(F.col("inner"))
    )
    return (
        members.join(clusters, "crowd")
        .withColumn("other", F.explode(paired_blocks))
        .withColumns(
            {
                "left": F.least(block_idx, "other"),
                "right": F.greatest(block_idx, "other"),
            }
        )
        .select("crowd", "left", "right", "doc_id", "group")
    )


def _block(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count)


def _index_range(count: Column | str) -> Column:
    return F.sequence(F.lit(0), F.try_subtract(count, F.lit(1)))


def _links(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return an edge from each group to the smallest group id it is connected to within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].to_pylist(), config.shingle_words)
        ids, component_ids = merge_groups(
            sets, tile["group"].to_numpy(), config.threshold
        )
        return pa.table(
            {
                "node": ids[ids != component_ids],
                "neighbour": component_ids[ids != component_ids],
            }
        )

    return tiles.groupBy("crowd", "left", "right").applyInArrow(
        find_edges, "node bigint, neighbour bigint"
    )


def _merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    nodes = groups.where("doc_id = group").select(F.col("group").alias("node"))
    components = stored(connected_components(nodes, edges)).withColumnRenamed(
        "node", "group"
    )
    return stored(
        groups.join(components, "group").select(
            "doc_id", "size", F.col("leader").alias("group")
        )
    )

"""Mixing sources to target weights, into evenly mixed shards, with built-in functions only.

A source's documents stand in a random order, which is repeated for as many epochs as its target needs
and cut into blocks of equally many words. A splitting tree tells each shard how many blocks of each
source it gets. The shard takes that many from a permutation of the source's blocks, and shuffles the
documents that begin in them. Nothing is sorted across shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestats.llm.columns import word_count
from changestats.llm.splitting_tree import split_quotas
from changestats.llm.tables import stored, with_shuffle_join_hint
from changestats.storage import prepare_lookup

# The table of sources is ranked in one task and is one row of the splitting tree.
MAX_SOURCES = 20_000
# A prime above any source's number of blocks, so that multiplying by it permutes them.
_STRIDE = 2_654_435_761

# A source's weight, from its name and its number in order of names.
Weights = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Weights by the name of the source. Other sources, and the null source, get ``default``."""

    def weight(source: Column, _: Column) -> Column:
        named = (
            F.when(source == name, float(value)) for name, value in weights.items()
        )
        return F.coalesce(*named, F.lit(float(default)))

    return weight


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Weights that repeat over the sources in order of code points, with the null source last."""
    return lambda _, source_no: F.lit([float(weight) for weight in cycle])[
        source_no % len(cycle)
    ]


@dataclass(frozen=True)
class MixConfig:
    """The sources share ``volume`` times the corpus's words by their ``weights``.

    No source is used more than ``max_epochs`` times; what it cannot supply goes to the others by weight.
    A shard holds about ``block_words * blocks_per_shard`` words.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2**13
    blocks_per_shard: int = 2**8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "volume must not be negative, and epochs, blocks and shards not empty"
            )


@dataclass(frozen=True)
class MixPlan:
    # One row per document: doc_id, size, and its source's source_size and target, all in words.
    documents: DataFrame
    # One row per use of a document: doc_id, epoch, the words taken, its shard and its position there.
    uses: DataFrame


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Decide which documents the mix takes and where they go. No text is moved, and reruns agree.

    Each source gives exactly its target, rounded to a word: documents are taken whole, except for the one
    at which its source's target is reached.

    A null ``source`` is a source like any other. Null and wordless texts have size 0 and are never taken,
    nor is a source without a positive weight. A long text lies whole in the shard where it begins.
    Repeated rows count once, and rows without an id are left out. An empty table gives an empty plan.
    Only ``doc_id``, ``source`` and ``text`` are read.
    """
    identified = docs.where(F.col("doc_id").isNotNull())
    sized = identified.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    sizes = stored(sized.dropDuplicates(["doc_id"]))
    sources = stored(_compute_source_targets(sizes, recipe))
    source_count, block_count = sources.select(
        F.count("*"), F.zeroifnull(F.sum("blocks"))
    ).first()
    if source_count > MAX_SOURCES or block_count >= _STRIDE:
        raise ValueError(
            f"a mix holds at most {MAX_SOURCES} sources and {_STRIDE} blocks"
        )

    named = prepare_lookup(sources.withColumnRenamed("source", "name"))
    documents = sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
    shards = max(math.ceil(block_count / recipe.blocks_per_shard), 1)
    placed = _sample_documents(documents, recipe).join(
        _assign_blocks_to_shards(named, shards, recipe.seed), ["source_no", "block"]
    )
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(recipe.seed), "doc_id", "epoch"), "doc_id", "epoch"
    )
    position = (F.row_number().over(shuffled) - 1).cast("bigint").alias("position")
    return MixPlan(
        documents.select("doc_id", "size", "source_size", "target"),
        stored(placed.select("doc_id", "epoch", "taken", "shard", position)),
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix that :func:`plan_mix` plans, with each shard in one partition and in order.

    One row per use of a document, with its columns and ``epoch``, ``taken``, ``shard`` and ``position``,
    which replace any columns of those names. A ``text`` that is taken in part ends after ``taken`` words.
    """
    plan = plan_mix(docs, recipe)
    outputs = ["epoch", "taken", "shard", "position"]
    rows = docs.drop(*outputs).select("doc_id", F.struct("*").alias("row"))
    # A window drops repeated rows after the one shuffle that the join needs anyway.
    copy_no = F.count("*").over(
        Window.partitionBy("doc_id").orderBy("doc_id").rowsBetween(-1, 0)
    )
    once = rows.withColumn("copy_no", copy_no).where("copy_no = 1")
    uses = plan.uses.join(plan.documents.select("doc_id", "size"), "doc_id")

    text = F.col("row.text")
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    taken_text = F.when(F.col("taken") < F.col("size"), part).otherwise(text)
    return (
        once.join(with_shuffle_join_hint(uses), "doc_id")
        .withColumn("row", F.col("row").withField("text", taken_text))
        .select("row.*", *outputs)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each source's ``target`` by water-filling, and that as a whole number of ``words`` and of ``blocks``."""
    everything = Window.partitionBy(F.lit(0))
    weight = F.col("weight")
    cap = F.col("source_size") * float(recipe.max_epochs)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no",
            F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn(
            "weight",
            F.greatest(recipe.weights(F.col("source"), F.col("source_no")), F.lit(0.0)),
        )
    )
    # Suppose that the sources before this one are used up. The true words per weight are the most this gives.
    used_up_first = everything.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_no"
    )
    supplied = F.zeroifnull(
        F.sum(cap).over(used_up_first.rowsBetween(Window.unboundedPreceding, -1))
    )
    open_weight = F.sum(weight).over(
        used_up_first.rowsBetween(0, Window.unboundedFollowing)
    )
    wanted = F.sum("source_size").over(everything) * float(recipe.volume)
    return (
        sources.withColumn("level", F.try_divide(wanted - supplied, open_weight))
        .withColumn(
            "target",
            F.least(cap, weight * F.zeroifnull(F.max("level").over(everything))),
        )
        .withColumn("words", F.round("target").cast("bigint"))
        .withColumn("blocks", F.ceil(F.col("words") / recipe.block_words))
        .drop("weight", "level")
    )


def _sample_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Walk through each source until its words are taken, and note the ``block`` in which each use begins."""
    # Running sums within slices, and then over them, give each task about the square root of a source.
    order = F.xxhash64(F.lit(recipe.seed), "doc_id")
    sliced = documents.where("size > 0").withColumn(
        "slice", F.pmod(order, F.ceil(F.sqrt("source_size") / 16))
    )
    slices = sliced.groupBy("source_no", "slice").agg(F.sum("size").alias("size"))

    def words_before(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    slice_starts = slices.select(
        "source_no",
        "slice",
        words_before(Window.partitionBy("source_no").orderBy("slice")).alias(
            "slice_start"
        ),
    )
    offset = F.col("slice_start") + words_before(
        Window.partitionBy("source_no", "slice").orderBy(order, "doc_id")
    )
    return (
        sliced.join(slice_starts, ["source_no", "slice"])
        .withColumn("offset", offset)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("offset"))
        .where("start < words")
        .withColumn("taken", F.least("size", F.col("words") - F.col("start")))
        .withColumn("block", F.floor(F.col("start") / recipe.block_words))
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The ``shard`` of each source's every ``block``. Shards hold disjoint slots, which map to blocks one to one."""
    ranges = stored(split_quotas(sources, shards, seed))
    slot = F.explode(
        F.sequence("first_slot", F.col("first_slot") + F.col("blocks") - 1)
    )
    slots = ranges.select("shard", "source_no", slot.alias("slot")).join(
        sources, "source_no"
    )
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no"), "blocks")
    return slots.select(
        "shard",
        "source_no",
        F.pmod(F.col("slot") * _STRIDE + shift, "blocks").alias("block"),
    )

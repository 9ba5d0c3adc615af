"""Assign blocks from multiple sources to shards as a uniform shuffle would, without performing one.

The root of a binary tree holds the block count of each source. Each node assigns a multivariate
hypergeometric sample of its blocks to its left child and the rest to its right child, so per-source
totals stay exact and shard sizes differ by at most one block. Randomness is derived from hashes,
so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.llm.columns import let

_QUOTAS_SCHEMA = "array<struct<source_no: int, first_slot: bigint, blocks: bigint>>"
# Number of tree levels to expand before repartitioning the nodes across the cluster.
_LEVELS_PER_STAGE = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``blocks`` count of each ``source_no`` across shards.

    Returns ``shard``, ``source_no``, ``first_slot`` and ``blocks``. Slots are zero-based block indices
    within a source, and each falls in exactly one shard's range.
    """
    root_quota = F.struct("source_no", F.lit(0).alias("first_slot"), "blocks")
    nodes = quotas.where("blocks > 0").select(
        F.lit(0).cast("bigint").alias("shard"),
        F.lit(n_shards).cast("bigint").alias("shards"),
        F.sort_array(F.collect_list(root_quota)).cast(_QUOTAS_SCHEMA).alias("quotas"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).where("shards > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", F.inline("quotas"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many ``successes`` fall in ``draws`` from ``population`` without replacement, seeded by ``key``.

    Uses the Gumbel-max trick: add Gumbel noise to each likely outcome's log probability and take the argmax.
    """
    mean = draws * (successes / population)
    # The tail probability beyond this distance from the mean is below 1e-12.
    max_deviation = 8 * F.sqrt(mean) + 20
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            score.alias("score"),
            outcome.alias("outcome"),
        )

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, k), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - F.log(-F.log(uniform))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        best_outcome = F.when(score > acc["score"], k).otherwise(acc["outcome"])
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(score, acc["score"]),
            best_outcome,
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_argmax
    )["outcome"]


def _split_node(seed: int) -> Column:
    """Split a node into two children. The left child of a single-shard node has no shards or blocks."""
    shard = F.col("shard")
    n_shards = F.col("shards")
    quotas = F.col("quotas")
    n_left = F.shiftright(n_shards, 1)
    total_blocks = F.aggregate(
        quotas["blocks"], F.lit(0).cast("bigint"), lambda acc, blocks: acc + blocks
    )

    def make_state(
        population: Column, draws: Column, left: Column, right: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            draws.alias("draws"),
            left.alias("left"),
            right.alias("right"),
        )

    def split_source(acc: Column, quota: Column) -> Column:
        def update_state(n_drawn: Column) -> Column:
            left_quota = quota.withField("blocks", n_drawn)
            right_quota = quota.withField("first_slot", quota["first_slot"] + n_drawn)
            return make_state(
                acc["population"] - quota["blocks"],
                acc["draws"] - n_drawn,
                F.concat(acc["left"], F.array(left_quota)),
                F.concat(
                    acc["right"],
                    F.array(right_quota.withField("blocks", quota["blocks"] - n_drawn)),
                ),
            )

        key = F.xxhash64(F.lit(seed), shard, n_shards, quota["source_no"])
        return let(
            sample_hypergeometric(
                acc["population"], quota["blocks"], acc["draws"], key
            ),
            update_state,
        )

    def make_node(
        first_shard: Column, shard_count: Column, node_quotas: Column
    ) -> Column:
        nonzero_quotas = F.filter(node_quotas, lambda quota: quota["blocks"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("shards"),
            nonzero_quotas.alias("quotas"),
        )

    def make_children(acc: Column) -> Column:
        return F.array(
            make_node(shard, n_left, acc["left"]),
            make_node(shard + n_left, n_shards - n_left, acc["right"]),
        )

    empty = F.array().cast(_QUOTAS_SCHEMA)
    left_blocks = F.call_function("div", total_blocks * n_left, n_shards)
    return F.aggregate(
        quotas,
        make_state(total_blocks, left_blocks, empty, empty),
        split_source,
        make_children,
    )

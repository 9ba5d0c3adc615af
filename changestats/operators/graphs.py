"""Distributed graph algorithms whose iteration count is logarithmic in the size of the graph."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.storage import written


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by pointer jumping.

    ``forest`` must be acyclic, with one row per ``node`` whose ``parent`` is another node or null. Each
    iteration replaces an unresolved node's pointer with its ancestor's, which doubles the distance covered.
    Resolved nodes are not materialized again.
    """
    current = written(_compress_paths_in_batch(forest))
    resolved_dfs: list[DataFrame] = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, current)
        unresolved = current.where(~F.col("is_finished"))
        if unresolved.isEmpty():
            return all_nodes.drop("is_finished")
        resolved_dfs.append(current.where("is_finished"))
        current = written(
            unresolved.alias("own")
            .join(all_nodes.alias("above"), F.col("own.root") == F.col("above.node"))
            .select(
                "own.node",
                "above.root",
                (F.col("own.depth") + F.col("above.depth")).alias("depth"),
                "above.is_finished",
            )
        )


def _compress_paths_in_batch(forest: DataFrame) -> DataFrame:
    """Sort the nodes and point each one to its root, or to its first ancestor outside its Arrow batch.

    When linked nodes mostly sort close together, as in a frequently edited page's history, this shortens
    a chain by up to a factor of the batch size and saves about a dozen iterations.
    """

    def compress_paths(batches):
        for batch in batches:
            parent_idx = (
                pc.index_in(batch["parent_text"], batch["node_text"])
                .fill_null(-1)
                .to_numpy()
            )
            root_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
            depth = (parent_idx >= 0).astype(np.int64)
            while depth[root_idx].any():
                root_idx, depth = root_idx[root_idx], depth + depth[root_idx]
            external_ancestor = batch["parent"].take(root_idx)
            yield pa.RecordBatch.from_pydict(
                {
                    "node": batch["node"],
                    "root": pc.coalesce(
                        external_ancestor, batch["node"].take(root_idx)
                    ),
                    "depth": depth
                    + external_ancestor.is_valid().to_numpy(zero_copy_only=False),
                    "is_finished": external_ancestor.is_null(),
                }
            )

    node_type = forest.schema["node"].dataType.simpleString()
    endpoints = {name: F.col(name).cast(node_type) for name in ("node", "parent")}
    # Arrow does not support lookups on structs, so match nodes by their JSON representation.
    json_keys = {
        f"{name}_text": F.to_json(F.array(endpoint))
        for name, endpoint in endpoints.items()
    }
    sorted_forest = (
        forest.repartitionByRange("node")
        .sortWithinPartitions("node")
        .withColumns({**endpoints, **json_keys})
    )
    return sorted_forest.mapInArrow(
        compress_paths,
        f"node {node_type}, root {node_type}, depth bigint, is_finished boolean",
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``leader``, the smallest node in its connected component.

    ``edges`` has ``node`` and ``neighbour`` columns. Each iteration links every node to its smallest
    neighbour, if that is smaller than the node, and contracts each resulting tree to its root. Every two
    iterations at least halve the number of nodes that still have edges.
    """
    components = nodes.select("node", F.col("node").alias("leader"))
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        target_nodes = edges.select(F.col("neighbour").alias("node"))
        forest = (
            edges.unionByName(target_nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("neighbour").alias("parent"))
        )
        roots = find_roots(forest)
        components = _replace_by_root(components, "leader", roots)
        edges = _canonicalize_edges(
            _replace_by_root(_replace_by_root(edges, "node", roots), "neighbour", roots)
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, removing duplicates and self-loops."""
    endpoints = ["node", "neighbour"]
    non_loop_edges = edges.where(F.col("node") != F.col("neighbour"))
    return written(
        non_loop_edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
        ).distinct()
    )


def _replace_by_root(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), "root")
    return (
        rows.join(lookup, column, "left")
        .withColumn(column, F.coalesce("root", column))
        .drop("root")
    )

"""Test root finding and connected components against sequential graph traversal."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from changestats.operators.graphs import connected_components, find_roots
from changestats.plans.editors import editor_groups
from changestats.plans.pages import page_move_targets, revision_chains
from tests.support import (
    assert_matches_expected_sql,
    make_dataframe,
    sort_rows,
    collect_rows,
    sql_rows,
)


@pytest.fixture(params=[7, 10_000])
def batch_size(use_setting, request):
    """Set the Arrow batch size. With small batches, most edges cross batch boundaries, as in a large graph."""
    use_setting("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)


def reference_connected_components(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


@pytest.mark.usefixtures("batch_size")
def test_find_roots_handles_long_chain_star_and_isolated_node(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    star = [(1000, None), *((leaf, 1000) for leaf in range(1001, 1100))]
    result = find_roots(
        make_dataframe(
            spark, [*chain, *star, (5000, None)], "node bigint, parent bigint"
        )
    )
    assert collect_rows(result, "node", "root", "depth") == [
        *((node, 0, node) for node, _ in chain),
        *((node, 1000, int(node > 1000)) for node, _ in star),
        (5000, 5000, 0),
    ]


@pytest.mark.usefixtures("batch_size")
@pytest.mark.parametrize("query", [revision_chains, page_move_targets])
def test_graph_queries_handle_composite_node_keys(spark, awkward_dir, query):
    assert_matches_expected_sql(query(spark, awkward_dir), query.__name__, awkward_dir)


@pytest.mark.usefixtures("batch_size")
def test_components_of_random_paths_with_self_loops_and_duplicate_edges(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [(nodes[n], nodes[n + 1]) for n in range(190) if n % 70] * 2 + [
        (nodes[199], nodes[199])
    ]
    result = connected_components(
        make_dataframe(spark, [(node,) for node in nodes], "node bigint"),
        make_dataframe(spark, edges, "node bigint, neighbour bigint"),
    )
    assert dict(
        collect_rows(result, "node", "leader")
    ) == reference_connected_components(nodes, edges)


def test_editor_groups_match_components_of_pairwise_coeditor_graph(spark, data_dir):
    pairs = sql_rows(
        data_dir,
        """WITH visits AS (SELECT DISTINCT server_name, title, user_name FROM changes WHERE NOT is_bot)
        SELECT a.user_name AS one, b.user_name AS other
        FROM visits a JOIN visits b USING (server_name, title) WHERE a.user_name <= b.user_name""",
    )
    component_ids = reference_connected_components(
        {editor for editor, _ in pairs}, pairs
    )
    sizes = Counter(component_ids.values())
    expected = sort_rows(
        (name, component_id, sizes[component_id])
        for name, component_id in component_ids.items()
    )
    assert collect_rows(editor_groups(spark, data_dir)) == expected

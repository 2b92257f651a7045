import random

import pytest

from sunledger.operators import graph
from sunledger.operators.graph import connected_components, with_component


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shuffled_path(num_nodes):
    nodes = random.Random(1).sample(range(num_nodes), num_nodes)
    return list(zip(nodes, nodes[1:]))


def sparse_graph(num_nodes):
    rng = random.Random(2)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes))
        for _ in range(num_nodes * 2 // 3)
    ]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(3, 3), (4, 5), (5, 4)],
        shuffled_path(60),
        sparse_graph(200),
        [(199, node) for node in range(150)],
    ],
    ids=["empty", "loops and repeats", "path", "sparse", "hub"],
)
def test_component_id_is_smallest_reachable_node(spark, links):
    assert_components(spark, links)


def test_components_match_reference_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 40)
    assert_components(spark, sparse_graph(200))


def assert_components(spark, edges):
    components = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    labelled_df = with_component(spark.range(200), "id", components)
    assert dict(labelled_df.collect()) == reference_connected_components(
        range(200), edges
    )

import random

import pytest

from carespark.operators.components import connected_components
from tests.support import NO_BROADCAST_SETTINGS, settings


def collect_components(df) -> set[frozenset]:
    nodes_by_component = {}
    for node, component in df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in nodes_by_component.values())
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def brute_force_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_chunk", [40, 1_000_000])
def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, edges_per_chunk):
    rng = random.Random(1)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(600)] + [
        ("hub", f"spoke{i}") for i in range(500)
    ]
    edges += [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)
    ] + [("alone", "alone"), ("", "é")] * 2
    with settings(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "src string, dst string"), edges_per_chunk
        )
        assert collect_components(components_df) == brute_force_components(edges)


def test_no_edges(spark):
    assert (
        connected_components(
            spark.createDataFrame([], "src string, dst string")
        ).collect()
        == []
    )

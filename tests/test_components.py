"""Tests that ordered (minimum node ID) passes affect connected components cost, not results."""

from __future__ import annotations

from collections import defaultdict
from unittest import mock

from support import collect_sorted_tuples

from tillhouse.operators import graphs


def compute_components_and_passes(
    spark, edges: list, ordered_passes: int
) -> tuple[list, int]:
    edges_df = spark.createDataFrame(edges, "source long, target long")
    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        assignments = collect_sorted_tuples(
            graphs.connected_components(edges_df, ordered_passes)
        )
    nodes_by_component = defaultdict(list)
    for node, component in assignments:
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values())), materialize_spy.call_count


def test_star_graphs_centred_on_min_node_converge_in_one_ordered_pass(spark):
    stars = [list(range(centre, centre + 500)) for centre in (-700, 0, 1000)]
    edges = [(leaf, centre) for centre, *leaves in stars for leaf in leaves]
    assert compute_components_and_passes(spark, edges, ordered_passes=3) == (stars, 1)


def test_path_graph_converges_after_fallback_to_random_passes(spark):
    edges = [(node, node + 1) for node in range(39)] + [
        (50, 51),
        (51, 50),
        (50, 51),
        (60, 60),
    ]
    components, num_passes = compute_components_and_passes(
        spark, edges, ordered_passes=2
    )
    assert components == [list(range(40)), [50, 51], [60]]
    assert num_passes < 12

"""Tests comparing graph reachability with a breadth-first search from each origin."""

from collections import Counter, defaultdict
from random import Random

import pytest

from regsnap.operators import lookup
from regsnap.operators.graph import find_downstream_nodes
from regsnap.sources.scratch import checkpoint
from tests.made_up import make_df, count_values
from tests.sessions import LARGE_DATA_SETTINGS, new_isolated_session

FAN_OUT = 2_000


def brute_force_reachability(edges, origins) -> Counter:
    paths_by_node = defaultdict(list)
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    for origin in set(origins):
        visited, frontier, hops = set(), {origin}, 0
        while frontier:
            for node in frontier:
                paths_by_node[node].append((hops, origin))
            visited |= frontier
            frontier, hops = {
                target for node in frontier for target in adjacency[node]
            } - visited, hops + 1
    return Counter(
        (node, *min(paths), len(paths)) for node, paths in paths_by_node.items()
    )


def chain_edges(*nodes):
    return list(zip(nodes, nodes[1:], strict=False))


def random_graph(first_id: int, num_nodes: int, num_edges: int):
    rng = Random(first_id)
    ids = range(first_id, first_id + num_nodes)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(num_edges)], rng.choices(
        ids, k=6
    )


GRAPH_CASES = {
    "long chain": (chain_edges(*range(100, 170)), [100, 140]),
    "loop through an origin": (chain_edges(200, 201, 202, 200, 200), [201]),
    "loop that nothing reaches": (chain_edges(300, 301, 302, 300, 303, 304), []),
    "short cut": (chain_edges(*range(400, 410)) + chain_edges(410, 408), [400, 410]),
    "hourglass": (
        [e for n in range(501, 520) for e in chain_edges(n, 500, n + 50)],
        range(501, 520),
    ),
    "lone origin": ([], [600, 600]),
    "sparse": random_graph(1_000, 60, 70),
    "dense": random_graph(2_000, 30, 90),
}


def hub_graph():
    """Build a graph with origins upstream of, bypassing, downstream of and in a cycle with a hub."""
    upstream = range(6_001, 6_001 + FAN_OUT)
    downstream = range(4_000, 4_010)
    edges = [(node, 3_000) for node in upstream] + [
        (3_000, node) for node in downstream
    ]
    edges += (
        chain_edges(6_001, 4_001, 4_002, 6_002)
        + chain_edges(5_000, 4_005, 4_006)
        + chain_edges(6_003, 5_001)
    )
    return edges + [(5_000, 5_001)], [*upstream, 4_002, 4_006, 5_000]


def fan_out_graph():
    """Build a graph in which two origins link to the same ``FAN_OUT`` nodes."""
    origins = [3_000, 3_001]
    return [(origin, 6_000 + n) for origin in origins for n in range(FAN_OUT)], origins


@pytest.mark.parametrize(
    ("count_origins", "large"),
    [
        (True, []),
        (True, [hub_graph()]),
        (True, [fan_out_graph()]),
        (False, [hub_graph()]),
    ],
    ids=["counted", "counted-hub", "counted-fan", "nearest-hub"],
)
def test_reachability_matches_bfs_on_combined_graph(spark, count_origins, large):
    subgraphs = [*GRAPH_CASES.values(), *large]
    edges = [edge for subgraph_edges, _ in subgraphs for edge in subgraph_edges] * 2
    origins = [node for _, nodes in subgraphs for node in nodes]
    result_df = find_downstream_nodes(
        make_df(spark, "source long, target long", edges),
        make_df(spark, "node long", [(node,) for node in origins]),
        count_origins=count_origins,
    )
    num_columns = 4 if count_origins else 3
    assert count_values(result_df) == Counter(
        row[:num_columns] for row in brute_force_reachability(edges, origins)
    )


def test_state_size_stays_linear_with_multiple_hubs(spark, monkeypatch):
    edges, origins, checkpoint_sizes = [], [], []
    for hub in (10_000, 20_000, 30_000):
        origins += [*range(hub + 1, hub + 301), hub + 999]
        edges += [(origin, hub) for origin in origins[-301:-1]]
        edges += [
            (parent, hub + 1_000 + n) for parent in (hub, hub + 999) for n in range(300)
        ]
    edges += [(10_001, 20_000), (11_000, 30_000)]

    def checkpoint_spy(df):
        checkpoint_sizes.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(lookup, "checkpoint", checkpoint_spy)
    session = new_isolated_session(spark, LARGE_DATA_SETTINGS)
    result_df = find_downstream_nodes(
        make_df(session, "source long, target long", edges),
        make_df(session, "node long", [(node,) for node in origins]),
        count_origins=True,
    )
    assert count_values(result_df) == brute_force_reachability(edges, origins)
    assert max(checkpoint_sizes) < 2 * len(edges)
